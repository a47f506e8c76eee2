"""Find candidate regions where a text may align with an item, with no false negatives.

An alignment scores MATCH for its first matched word. Each later match adds MATCH if it directly follows the previous
one in both item and text, less if one word is skipped in either or both, and nothing if more are skipped. The word
pairs at most two positions apart that a passage shares with an item (its seeds) therefore bound its score from above.
"""

import numpy as np
import pyarrow as pa

from tailgauge.llm.batches import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    weighted_slices,
)
from tailgauge.llm.words import GOLDEN, Words, mix64

# The upper bound requires the penalty for two skipped words to be at least the match score.
MATCH, MISMATCH, GAP = 2, -1, -1
# An alignment with a positive score spans fewer than this many item lengths.
REACH = 1 + MATCH // -GAP
# Maximum score gain per seed, indexed by word distance. Single words are seeds only when one match is enough.
GAINS = np.array([MATCH, MATCH, MATCH + max(MISMATCH, GAP)])

STRETCHES = "array<struct<item: long, stretch: long>>"
HITS_AT_ONCE = 1 << 18
SLOTS_PER_SEED = 16


class SeedIndex:
    """An index of seeds, built from the items' ids, concatenated word hashes, lengths and minimum scores.

    An item's most frequent seeds, up to half its required gain, are assumed to match everywhere and are not looked up.
    This only loosens the upper bound, so the choice of seeds affects performance but not correctness.
    """

    def __init__(
        self,
        ids: np.ndarray,
        hashes: np.ndarray,
        lengths: np.ndarray,
        min_scores: np.ndarray,
    ):
        self._ids, self._lengths = ids, lengths
        self._distances = (0, 1, 2) if (min_scores <= MATCH).any() else (1, 2)
        word_to_item = parent_indices(lengths)
        required_gain = np.maximum(min_scores - MATCH, 1)
        first, distance = (
            grid.ravel()
            for grid in np.meshgrid(np.arange(len(hashes)), self._distances)
        )
        item = word_to_item[first]
        second = first + distance
        is_seed = (second < lengths_to_offsets(lengths)[item + 1]) & (
            (distance > 0) | (min_scores[item] <= MATCH)
        )
        first, second = first[is_seed], second[is_seed]

        _, word_ids, word_counts = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        frequency_order = np.lexsort(
            (
                -word_counts[word_ids[first]] * word_counts[word_ids[second]],
                word_to_item[first],
            )
        )
        first = first[frequency_order]
        second = second[frequency_order]
        item = word_to_item[first]
        gain = GAINS[second - first]
        pairs = _pair_hashes(hashes[first], hashes[second])
        cumulative_gain = lengths_to_offsets(gain)
        is_indexed = (
            cumulative_gain[1:] - cumulative_gain[item.searchsorted(item)]
            > required_gain[item] // 2
        )
        np.subtract.at(required_gain, item[~is_indexed], gain[~is_indexed])
        self._needed = required_gain

        self._seeds, seed = np.unique(pairs[is_indexed], return_inverse=True)
        entries, entry = np.unique(
            item[is_indexed] * len(self._seeds) + seed, return_inverse=True
        )
        self._entry_items, self._entry_seeds = np.divmod(entries, len(self._seeds))
        self._entry_bounds = self._entry_items.searchsorted(np.arange(len(ids) + 1))
        self._entry_gains = np.zeros(len(entries), np.int8)
        np.maximum.at(self._entry_gains, entry, gain[is_indexed].astype(np.int8))
        self._occupied = np.zeros(
            1 << (SLOTS_PER_SEED * len(self._seeds)).bit_length(), bool
        )
        self._occupied[self._seeds & (len(self._occupied) - 1)] = True

    def stretches(self, words: Words) -> pa.Array:
        """Return the candidate (item, stretch) pairs for each text.

        `stretch` is the index of an item-length segment of the text. Every alignment that reaches the item's minimum
        score overlaps a candidate, but some candidates are false positives.
        """
        hashes = words.hashes()
        word_to_text = parent_indices(words.counts())
        hits = np.concatenate(
            [
                self._hits(hashes, word_to_text, distance)
                for distance in self._distances
            ],
            axis=1,
        )
        seeds, positions, gains = hits[:, hits[0].argsort()]
        hits_per_seed = np.bincount(seeds, minlength=len(self._seeds))
        starts = lengths_to_offsets(hits_per_seed)[self._entry_seeds]
        counts = hits_per_seed[self._entry_seeds]

        candidates = [np.empty((3, 0), np.int64)]
        for item_slice in weighted_slices(
            np.diff(lengths_to_offsets(counts)[self._entry_bounds]), HITS_AT_ONCE
        ):
            entries = np.arange(
                self._entry_bounds[item_slice.start],
                self._entry_bounds[item_slice.stop],
            )
            hit = concat_ranges(starts[entries], counts[entries])
            entry = np.repeat(entries, counts[entries])
            gain = np.minimum(gains[hit], self._entry_gains[entry])
            candidates.append(
                self._promising(
                    self._entry_items[entry],
                    positions[hit],
                    gain,
                    word_to_text,
                    words.bounds,
                )
            )
        candidates = np.concatenate(candidates, axis=1)
        text, item, segment = candidates[:, candidates[0].argsort()]
        rows = pa.StructArray.from_arrays(
            [self._ids[item], segment], ["item", "stretch"]
        )
        return pa.ListArray.from_arrays(
            text.searchsorted(np.arange(len(words.bounds))), rows
        )

    def _hits(
        self, hashes: np.ndarray, word_to_text: np.ndarray, distance: int
    ) -> np.ndarray:
        """Return (seed, position, gain) for each pair of words `distance` apart in a text that matches a seed."""
        second_hashes = hashes[distance:]
        pairs = _pair_hashes(hashes[: len(second_hashes)], second_hashes)
        positions = np.flatnonzero(self._occupied[pairs & (len(self._occupied) - 1)])
        seed = self._seeds.searchsorted(pairs[positions], "right") - 1
        is_hit = (self._seeds[seed] == pairs[positions]) & (
            word_to_text[positions] == word_to_text[positions + distance]
        )
        return np.stack([seed, positions, np.full(len(positions), GAINS[distance])])[
            :, is_hit
        ]

    def _promising(
        self,
        item: np.ndarray,
        positions: np.ndarray,
        gain: np.ndarray,
        word_to_text: np.ndarray,
        text_bounds: np.ndarray,
    ) -> np.ndarray:
        """Return (text, item, segment) for hits that reach the required gain within the next REACH item lengths."""
        order = (item * len(word_to_text) + positions).argsort()
        item = item[order]
        positions = positions[order]
        cumulative_gain = lengths_to_offsets(gain[order])
        text = word_to_text[positions]
        length = self._lengths[item]
        key_base = item * len(word_to_text)
        window_ends = (key_base + positions).searchsorted(
            key_base + np.minimum(positions + REACH * length, text_bounds[text + 1])
        )
        candidates = np.flatnonzero(
            cumulative_gain[window_ends] - cumulative_gain[:-1] >= self._needed[item]
        )
        segment, offset = np.divmod(positions - text_bounds[text], length)
        return np.stack([text, item, segment])[
            :, candidates[run_offsets((key_base + positions - offset)[candidates])[:-1]]
        ]


def _pair_hashes(first_hashes: np.ndarray, second_hashes: np.ndarray) -> np.ndarray:
    return mix64(first_hashes * GOLDEN + second_hashes).view(np.int64)
