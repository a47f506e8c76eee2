"""Vectorized BPE merging of many pieces using an inverted index of symbol pairs.

The pieces are concatenated into one linked list of symbols. The index maps the rank of each mergeable pair to all
its positions. Merges are applied in ascending rank order, each at all its positions in one step, and only the
position lists of newly created pairs are updated. Stale entries are dropped lazily on read.
"""

import heapq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tailgauge.llm.batches import to_byte_buffer, distinct, run_offsets
from tailgauge.llm.bpe.vocabulary import Vocabulary

BORDER, MERGED_AWAY = -1, -2
POSITIONS_PER_BATCH = 1 << 18


def encode_pieces(pieces: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Encode each piece into a list of token ids. The pieces must be distinct."""
    data, offsets = to_byte_buffer(pieces)
    symbols = vocabulary.byte_ids[data]
    for token, token_id in vocabulary.special_ids.items():
        if (piece_index := pc.index(pieces, token).as_py()) >= 0:
            symbols[offsets[piece_index] : offsets[piece_index + 1]] = MERGED_AWAY
            symbols[offsets[piece_index]] = token_id
    symbols = PairIndex(np.insert(symbols, offsets, BORDER), vocabulary).merge_all()
    id_offsets = np.flatnonzero(symbols == BORDER) - np.arange(len(offsets))
    return pa.ListArray.from_arrays(id_offsets, symbols[symbols != BORDER])


class PairIndex:
    """Index of mergeable pair positions in a symbol sequence whose pieces are enclosed by `BORDER` sentinels."""

    def __init__(self, symbols: np.ndarray, vocabulary: Vocabulary) -> None:
        self._symbols = symbols
        self._vocabulary = vocabulary
        positions = np.arange(len(symbols), dtype=np.int32)
        self._next = positions + 1
        self._previous = positions - 1
        self._positions_of_rank: dict[int, list[np.ndarray]] = {}
        self._active_ranks: list[int] = []
        for start in range(0, len(symbols) - 1, POSITIONS_PER_BATCH):
            self._enter(positions[:-1][start : start + POSITIONS_PER_BATCH])

    def merge_all(self) -> np.ndarray:
        """Merge until no mergeable pair remains, and return the resulting symbols and `BORDER` sentinels."""
        while self._active_ranks:
            self._apply(heapq.heappop(self._active_ranks))
        return self._symbols[self._symbols != MERGED_AWAY]

    def _apply(self, rank: int) -> None:
        left, right, merged = self._vocabulary.merges[rank].tolist()
        positions = np.concatenate(self._positions_of_rank.pop(rank))
        positions = positions[
            (self._symbols[positions] == left)
            & (self._symbols[self._next[positions]] == right)
        ]
        if not len(positions):
            return
        if left == right:
            positions = self._without_overlaps(distinct(positions))
        right_positions = self._next[positions]
        next_positions = self._next[right_positions]
        self._symbols[positions], self._symbols[right_positions] = merged, MERGED_AWAY
        self._next[positions], self._previous[next_positions] = (
            next_positions,
            positions,
        )
        self._enter(np.concatenate([self._previous[positions], positions]))

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs in a run of identical symbols by keeping every other pair, starting from the left."""
        indices = np.arange(len(positions))
        continues_run = np.concatenate(
            [[False], self._next[positions[:-1]] == positions[1:]]
        )
        return positions[
            (indices - np.maximum.accumulate(np.where(continues_run, 0, indices))) % 2
            == 0
        ]

    def _enter(self, positions: np.ndarray) -> None:
        ranks = self._vocabulary.ranks(
            self._symbols[positions], self._symbols[self._next[positions]]
        )
        mergeable = np.flatnonzero(ranks >= 0)
        rank_order = mergeable[ranks[mergeable].argsort()]
        ranks = ranks[rank_order]
        positions = positions[rank_order]
        offsets = run_offsets(ranks)
        for rank, start, end in zip(
            ranks[offsets[:-1]].tolist(), offsets[:-1].tolist(), offsets[1:].tolist()
        ):
            if rank not in self._positions_of_rank:
                self._positions_of_rank[rank] = []
                heapq.heappush(self._active_ranks, rank)
            self._positions_of_rank[rank].append(positions[start:end])
