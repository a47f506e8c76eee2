"""Vectorised tokenization and word hashing for batches of text."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tailgauge.llm.batches import to_byte_buffer, concat_ranges

# Constants from the SplitMix64 generator.
GOLDEN, FIRST_MIXER, SECOND_MIXER = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)

# UTF-8 lead bytes: Latin-1 symbols, the punctuation and symbol blocks, and kana and ideographs.
LATIN_SIGN_LEAD = 0xC2
PUNCTUATION_LEAD = 0xE2
IDEOGRAPH_LEADS = range(0xE3, 0xEA)


class Words(NamedTuple):
    """A tokenized batch: each word's byte span in `data`, and each text's offsets into the word arrays."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.lengths)


def tokenize_whitespace(texts: pa.Array) -> Words:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    data, text_offsets = to_byte_buffer(pc.ascii_lower(texts))
    return _runs(
        data,
        (data != ord(" ")) & ~_in_range(data, range(9, 14)),
        text_offsets,
        walls=text_offsets,
    )


def tokenize_alphanumeric(texts: pa.Array) -> Words:
    """Split into lowercase alphanumeric tokens, dropping punctuation. Each kana or ideograph is a separate token."""
    data, text_offsets = to_byte_buffer(pc.utf8_lower(texts))
    is_token_byte = (
        _in_range(data, range(ord("a"), ord("z") + 1))
        | _in_range(data, range(ord("0"), ord("9") + 1))
        | (data > 0x7F)
    )
    for lead_byte, width in ((LATIN_SIGN_LEAD, 2), (PUNCTUATION_LEAD, 3)):
        is_token_byte[np.flatnonzero(data == lead_byte)[:, None] + np.arange(width)] = (
            False
        )
    ideograph_starts = np.flatnonzero(_in_range(data, IDEOGRAPH_LEADS))
    return _runs(
        data,
        is_token_byte,
        text_offsets,
        walls=np.concatenate([text_offsets, ideograph_starts, ideograph_starts + 3]),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * FIRST_MIXER
    values = (values ^ (values >> 27)) * SECOND_MIXER
    return values ^ (values >> 31)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each non-empty byte span, reading the full span in 8-byte chunks."""
    uint64_view = np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )

    def hash_chunks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        remaining_bytes = remaining_bytes.astype(np.uint64)
        return mix64(
            (uint64_view[positions] << (64 - 8 * np.minimum(remaining_bytes, 8)))
            + remaining_bytes * GOLDEN
        )

    hashes = hash_chunks(starts, lengths)
    multi_chunk_idx = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[multi_chunk_idx] - 1) // 8
    span_idx = np.repeat(multi_chunk_idx, n_extra_chunks)
    chunk_offsets = 8 * concat_ranges(1, n_extra_chunks)
    np.add.at(
        hashes,
        span_idx,
        hash_chunks(
            starts[span_idx] + chunk_offsets, lengths[span_idx] - chunk_offsets
        ),
    )
    return hashes


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each n-gram of `width` consecutive token hashes."""
    ngram_count = max(len(hashes) - width + 1, 0)
    combined = hashes[:ngram_count]
    for offset in range(1, width):
        combined = combined * GOLDEN + hashes[offset : offset + ngram_count]
    return mix64(combined)


def _in_range(data: np.ndarray, byte_range: range) -> np.ndarray:
    return (data >= byte_range.start) & (data < byte_range.stop)


def _runs(
    data: np.ndarray,
    is_token_byte: np.ndarray,
    text_offsets: np.ndarray,
    walls: np.ndarray,
) -> Words:
    continues_token = np.zeros(len(data) + 1, bool)
    continues_token[1:-1] = is_token_byte[1:] & is_token_byte[:-1]
    continues_token[walls] = False
    starts = np.flatnonzero(is_token_byte & ~continues_token[:-1])
    inclusive_ends = np.flatnonzero(is_token_byte & ~continues_token[1:])
    return Words(
        data, starts, inclusive_ends + 1 - starts, starts.searchsorted(text_offsets)
    )
