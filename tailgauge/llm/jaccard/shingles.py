"""Shingle sets, the global shingle ordering used by the prefix index, and compact set profiles.

Any consistent global ordering gives the same exact result, but putting rare shingles first keeps posting lists short.
Shingles are ordered by log frequency, estimated with a count sketch over the whole corpus, then by descending length.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame

from tailgauge.llm.batches import (
    lengths_to_offsets,
    distinct,
    to_list_array,
    map_texts,
    text_slices,
)
from tailgauge.llm.selection import row_key
from tailgauge.llm.tables import text_or_empty
from tailgauge.llm.words import tokenize_whitespace, mix64, ngram_hashes

LENGTH_BITS = 7

SKETCH_CELLS, SKETCH_STRIPS = 1 << 22, 256
COLD_SHARE_OF_CELLS = 0.75
# Log-frequency threshold (level h is about 2**h documents). Posting lists at or above it are counted and split if long.
HOT = 10

BANDS, MINHASHES_PER_BAND = 8, 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle width (`words`) and the minimum Jaccard similarity (`percent`) for two texts to be linked."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the similarity must be from 1 to 100 percent"
            )

    @property
    def reach(self) -> float:
        """The maximum Jaccard distance between two linked sets."""
        return (100 - self.percent) / 100

    def needed_overlap(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the minimum number of shingles two sets must share to meet the similarity threshold."""
        return -(-self.percent * (size + other_size) // (100 + self.percent))


class ShingleProfile(NamedTuple):
    """A set's size, digest, prefix in the global ordering, and number of prefix shingles below the `HOT` threshold."""

    size: int
    digest: bytes
    prefix: np.ndarray
    n_cold: int


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit codes: inverted length in the high bits, then a hash."""
    words = tokenize_whitespace(texts)
    # Pad each text so that shingles never span two texts and a short text still yields one full-width shingle.
    pad_positions = np.repeat(words.bounds[1:], width - 1)
    hashes = ngram_hashes(np.insert(words.hashes(), pad_positions, 0), width)
    byte_offsets = lengths_to_offsets(np.insert(words.lengths, pad_positions, 0))
    inverted_lengths = np.maximum(
        2**LENGTH_BITS - 1 - (byte_offsets[width:] - byte_offsets[:-width]), 0
    ).astype(np.uint64)
    codes = (inverted_lengths << (64 - LENGTH_BITS)) | (hashes >> LENGTH_BITS)
    starts = words.bounds[:-1] + (width - 1) * np.arange(len(texts))
    counts = np.maximum(words.counts() - width + 1, words.counts() > 0)
    return [
        distinct(codes[start : start + count])
        for start, count in zip(starts.tolist(), counts.tolist())
    ]


def shingles_column(texts: Column, width: int) -> Column:
    """Return a column expression that applies `shingle_sets` to `texts`."""

    def compute_shingles(batch: pa.Array) -> pa.Array:
        return to_list_array(
            [shingles.view(np.int64) for shingles in shingle_sets(batch, width)]
        )

    return map_texts(texts, compute_shingles, "array<long>")


def profile_documents(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each document's `row_key`, `ShingleProfile`, and MinHash `bands`, which near-duplicates tend to share."""
    broadcast_sketch = documents.sparkSession.sparkContext.broadcast(
        _build_frequency_sketch(documents, similarity.words)
    )

    def build_profiles(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, similarity.words)
        sizes, digests, prefixes, cold_counts = zip(
            *(
                _build_profile(shingles, broadcast_sketch.value, similarity)
                for shingles in sets
            )
        )
        columns = (
            pa.array(sizes, pa.int32()),
            pa.array(digests),
            to_list_array(prefixes),
            pa.array(cold_counts, pa.int32()),
        )
        return pa.StructArray.from_arrays(
            [*columns, to_list_array(list(_bands(sets)))],
            [*ShingleProfile._fields, "bands"],
        )

    schema = (
        "size int, digest binary, prefix array<long>, n_cold int, bands array<long>"
    )
    profiled = documents.select(
        row_key().alias("row_key"),
        map_texts(text_or_empty(), build_profiles, schema).alias("set"),
    )
    return profiled.select("row_key", "set.*")


def _build_profile(
    shingles: np.ndarray, sketch: np.ndarray, similarity: SimilarityConfig
) -> ShingleProfile:
    log_counts = sketch[_sketch_indices(shingles)]
    prefix_indices = log_counts.argsort(kind="stable")[
        : len(shingles) * (100 - similarity.percent) // 100 + 1
    ]
    prefix = shingles[prefix_indices].view(np.int64)
    return ShingleProfile(
        len(shingles),
        xxhash.xxh3_128_digest(shingles),
        prefix,
        np.count_nonzero(log_counts[prefix_indices] < HOT),
    )


def _bands(sets: list[np.ndarray]) -> np.ndarray:
    """Compute LSH band hashes. Each MinHash is the first hash at or after an evenly spaced point on a hash ring."""
    points = np.linspace(0, 2**32, BANDS * MINHASHES_PER_BAND, endpoint=False).astype(
        np.uint32
    )
    minhashes = np.zeros((len(sets), len(points)), np.uint64)
    for signature, shingles in zip(minhashes, sets):
        if len(ring := np.sort(shingles.astype(np.uint32))):
            signature[:] = ring.take(ring.searchsorted(points), mode="wrap")
    bands = np.arange(BANDS, dtype=np.uint64)
    for band_minhashes in np.split(minhashes, MINHASHES_PER_BAND, axis=1):
        bands = mix64(mix64(bands) + band_minhashes)
    return bands.view(np.int64)


def _build_frequency_sketch(documents: DataFrame, width: int) -> np.ndarray:
    """Build a sketch with one byte per cell, holding the log of the cell's count above the collision noise floor."""
    count_partition = partial(_count_shingles, width=width)
    partial_counts = documents.select(text_or_empty()).mapInArrow(
        count_partition, "strip long, counts binary"
    )
    sketch = np.zeros((SKETCH_STRIPS, SKETCH_CELLS // SKETCH_STRIPS), np.uint8)
    for strip, log_counts in (
        partial_counts.repartition("strip")
        .mapInArrow(_quantise_strip_counts, "strip long, heat binary")
        .collect()
    ):
        sketch[strip] = np.frombuffer(log_counts, np.uint8)
    return sketch.ravel()


def _count_shingles(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(SKETCH_CELLS, np.float32)
    for (texts,) in (batch.columns for batch in batches):
        for chunk in text_slices(texts):
            np.add.at(
                counts,
                _sketch_indices(np.concatenate(shingle_sets(texts[chunk], width))),
                np.float32(1),
            )
    strips = counts.reshape(SKETCH_STRIPS, -1)
    if len(nonempty_strips := np.flatnonzero(strips.any(axis=1))):
        compressed = [
            pa.compress(strips[strip], "zstd", asbytes=True)
            for strip in nonempty_strips
        ]
        yield pa.record_batch({"strip": nonempty_strips, "counts": compressed})


def _quantise_strip_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(partial(np.zeros, SKETCH_CELLS // SKETCH_STRIPS))
    for batch in batches:
        for strip, compressed in zip(batch["strip"].to_pylist(), batch["counts"]):
            totals[strip] += np.frombuffer(
                pa.decompress(compressed.as_py(), 4 * len(totals[strip]), "zstd"),
                np.float32,
            )
    for strip, counts in totals.items():
        excess = np.maximum(counts - np.quantile(counts, COLD_SHARE_OF_CELLS), 0)
        yield pa.record_batch(
            {
                "strip": [strip],
                "heat": [np.ceil(np.log2(excess + 1)).astype(np.uint8).tobytes()],
            }
        )


def _sketch_indices(shingles: np.ndarray) -> np.ndarray:
    return shingles.view(np.int64) & (SKETCH_CELLS - 1)
