"""Index-level skipping: generate candidate family pairs from an inverted prefix index.

Each shingle has a posting list of the sets whose prefix contains it. Lists are split into blocks by set size, and
each block is sorted by the shingle's position. Two sets can only link if both have enough shingles remaining from
their first common shingle onwards. A probe therefore reads only blocks of compatible sizes (length filter), and
stops scanning each block at the first entry whose position is too high (positional filter).
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailgauge.llm.batches import (
    parent_indices,
    concat_ranges,
    run_offsets,
    weighted_slices,
    rebatch_by_key,
)
from tailgauge.llm.jaccard.shingles import SimilarityConfig
from tailgauge.operators.joins import salted_left_join
from tailgauge.storage.scratch import materialize

ENTRIES_PER_PART = 4096
PAIRS_AT_ONCE = 1 << 19


def find_candidate_families(
    prefixes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return distinct (left, right) family pairs to compare, given each set's (node, family, size, prefix, n_cold)."""
    return (
        _build_posting_lists(prefixes)
        .repartition("list")
        .sortWithinPartitions("list", "size", "position")
        .mapInArrow(
            partial(_probe_posting_lists, similarity=similarity),
            "left long, right long",
        )
        .distinct()
    )


def _build_posting_lists(prefixes: DataFrame) -> DataFrame:
    """Build the posting lists, deduplicating non-anchor and hot-shingle postings by family and size.

    Long lists are split into partitions that are compared pairwise.
    """
    postings = prefixes.select(
        "node",
        "family",
        "size",
        "n_cold",
        F.posexplode("prefix").alias("position", "shingle"),
    )
    is_hot = F.col("position") >= F.col("n_cold")
    needs_dedup = is_hot | (F.col("node") != F.col("family"))
    deduplicated = materialize(
        postings.where(needs_dedup)
        .groupBy("shingle", "family", "size", is_hot.alias("is_hot"))
        .agg(F.min("position").alias("position"))
    )
    part_counts = (
        deduplicated.where("is_hot")
        .groupBy("shingle")
        .agg(F.ceil(F.count("*") / ENTRIES_PER_PART).alias("parts"))
    )
    hot_postings = (
        salted_left_join(
            deduplicated.where("is_hot"), part_counts, "shingle", ["family"]
        )
        .withColumn("part", F.pmod(F.xxhash64("family", "size"), F.col("parts")))
        .withColumn("other_part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select(_posting_columns(F.col("part"), F.col("other_part")))
    )
    unsplit_columns = _posting_columns(F.lit(0), F.lit(0))
    return (
        postings.where(~needs_dedup)
        .select(unsplit_columns)
        .union(deduplicated.where(~F.col("is_hot")).select(unsplit_columns))
        .union(hot_postings)
    )


def _posting_columns(part: Column, other_part: Column) -> list[Column | str]:
    list_key = F.xxhash64(
        "shingle", F.least(part, other_part), F.greatest(part, other_part)
    )
    return [
        list_key.alias("list"),
        "size",
        "position",
        "family",
        F.sign(part - other_part).cast("byte").alias("side"),
    ]


def _probe_posting_lists(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for postings in rebatch_by_key(batches, "list"):
        lengths = np.diff(run_offsets(postings["list"].to_numpy()))
        non_singletons = postings.filter(np.repeat(lengths > 1, lengths))
        _, size, position, family, side = (
            column.to_numpy().astype(np.int64) for column in non_singletons.columns
        )
        for probe, candidate in reachable_entries(
            parent_indices(lengths[lengths > 1]), size, position, similarity
        ):
            is_valid_pair = (
                (candidate < probe)
                & (family[probe] != family[candidate])
                & (side[probe] + side[candidate] == 0)
            )
            family_pairs = (
                family[probe[is_valid_pair]],
                family[candidate[is_valid_pair]],
            )
            yield pa.record_batch(
                {"left": np.minimum(*family_pairs), "right": np.maximum(*family_pairs)}
            )


def reachable_entries(
    list_id: np.ndarray,
    size: np.ndarray,
    position: np.ndarray,
    similarity: SimilarityConfig,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (probe, candidate) index arrays for the postings that pass the length and positional filters.

    Postings must be sorted by (list_id, size, position). Each posting probes only sets no larger than its own.
    """
    list_base_key = list_id << 32
    percent = similarity.percent
    block_offsets = run_offsets(list_base_key + size)
    block_keys = (list_base_key + size)[block_offsets[:-1]]
    posting_keys = (parent_indices(np.diff(block_offsets)) << 32) + position

    min_size = -(-size * percent // 100)
    max_size = np.minimum(size, (size - position) * (100 + percent) // percent - size)
    start_block = block_keys.searchsorted(list_base_key + min_size)
    end_block = np.maximum(
        start_block, block_keys.searchsorted(list_base_key + max_size, "right")
    )

    for chunk in weighted_slices(
        block_offsets[end_block] - block_offsets[start_block], PAIRS_AT_ONCE
    ):
        n_blocks = end_block[chunk] - start_block[chunk]
        probe = chunk.start + parent_indices(n_blocks)
        block = concat_ranges(start_block[chunk], n_blocks)
        candidate_size = size[block_offsets[block]]
        max_position = candidate_size - similarity.needed_overlap(
            size[probe], candidate_size
        )
        n_candidates = (
            posting_keys.searchsorted((block << 32) + max_position, "right")
            - block_offsets[block]
        )
        yield np.repeat(probe, n_candidates), concat_ranges(
            block_offsets[block], n_candidates
        )
