"""Select a small subset of rows from a large table without shuffling all of its text.

A fixed-size Bloom filter discards most non-matching rows. The remaining rows go through an exact join, so a
saturated filter slows the query down but never changes its result.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailgauge.llm.tables import text_or_empty

# A hash's low bits select a 64-bit word, and the 6-bit field at each of the three shifts selects a bit in that word.
BLOOM_FILTER_WORDS = 1 << 21
BIT_SHIFTS = (46, 52, 58)

OVERSAMPLE_MARGIN = 64


def row_key() -> Column:
    """Return a key that distinguishes documents even with null or duplicate ids. Keys sort by id, nulls last."""
    return F.struct(
        F.isnull("doc_id").alias("is_anonymous"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )


def sample_by_hash(df: DataFrame, sample_hash: Column, max_rows: int) -> DataFrame:
    """Return a training sample of up to `max_rows` rows with the smallest 64-bit `sample_hash` values.

    Pre-filtering by a hash threshold sends about twice the sample size to one task in total, rather than per partition.
    """
    fraction = (2 * max_rows + OVERSAMPLE_MARGIN) / max(df.count(), 1)
    return (
        df.where(sample_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(sample_hash)
        .limit(max_rows)
    )


def split_by_bloom_filter(
    df: DataFrame, key: Column, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible matches and definite non-matches against the single-column DataFrame `keys`."""
    words = _aggregate_bloom_words(keys, F.xxhash64(*keys.columns))
    word_index, mask = _bloom_word_and_mask(F.xxhash64(key))
    may_match = (word_index == words["word"]) & (words["bits"].bitwiseAND(mask) == mask)
    return df.join(F.broadcast(words), may_match, "left_semi"), df.join(
        F.broadcast(words), may_match, "left_anti"
    )


def with_texts(df: DataFrame, documents: DataFrame) -> DataFrame:
    """Join each document's `text` onto the materialized rows in `df` by `row_key`."""
    candidates, _ = split_by_bloom_filter(documents, row_key(), df.select("row_key"))
    texts = candidates.select(
        row_key().alias("row_key"), text_or_empty().alias("text")
    ).dropDuplicates(["row_key"])
    return df.join(texts, "row_key")


def build_bloom_filter(df: DataFrame, hashes: Column) -> np.ndarray:
    """Build a Bloom filter from a column of 64-bit hashes, for use inside tasks. Its size is fixed at 16 MB."""
    words = _aggregate_bloom_words(df, hashes).toArrow()
    bloom_filter = np.zeros(BLOOM_FILTER_WORDS, np.int64)
    bloom_filter[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bloom_filter


def probe_bloom_filter(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the signed hashes that may be in a filter from `build_bloom_filter`."""
    words = bloom_filter[hashes & (BLOOM_FILTER_WORDS - 1)]
    candidates = np.flatnonzero(words)
    for shift in BIT_SHIFTS:
        candidates = candidates[
            (words[candidates] >> ((hashes[candidates] >> shift) & 63)) & 1 == 1
        ]
    return candidates


def _aggregate_bloom_words(df: DataFrame, hashes: Column) -> DataFrame:
    word_index, mask = _bloom_word_and_mask(hashes)
    return df.groupBy(word_index.alias("word")).agg(F.bit_or(mask).alias("bits"))


def _bloom_word_and_mask(hashes: Column) -> tuple[Column, Column]:
    mask = F.lit(0).cast("long")
    for shift in BIT_SHIFTS:
        bit_index = F.shiftright(hashes, shift).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
        )
    return hashes.bitwiseAND(BLOOM_FILTER_WORDS - 1), mask
