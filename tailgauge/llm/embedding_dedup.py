"""Near-duplicate detection for embeddings by cosine similarity.

The default search is exact: all comparable vectors form one list and are compared pairwise, one tile at a time.
The cost is quadratic in the list size and is distributed evenly across tasks.

An optional pivot-permutation index (Chávez et al., 2008; Tellez et al., 2013) trades recall for speed. Each vector is
represented by its ranked nearest pivots and added to the inverted lists of the first few. Pairs that share a list and
enough pivots become candidates and are verified by exact cosine similarity. There are about 4 * sqrt(n) pivots for
n rows, so the list size and the cost per vector grow with sqrt(n).

Long lists are split into blocks that are compared pairwise. A large cluster of duplicates would still have quadratic
cost, but is almost certain to contain a sampled pivot. Vectors within half the threshold angle of a pivot (its ball)
are all linked to each other, so those links are counted without comparing the vectors.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tailgauge.llm.batches import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    weighted_slices,
    rebatch_by_key,
)
from tailgauge.llm.links import (
    LINK_SUMMARY_SCHEMA,
    summarise_links,
    summary_batches,
    with_components,
)
from tailgauge.llm.selection import sample_by_hash
from tailgauge.operators.joins import salted_left_join
from tailgauge.storage.scratch import materialize, materialize_with_count

VECTORS_PER_PART = 512
VECTORS_PER_TILE = 2048
NUMBERS_AT_ONCE = 1 << 20
NO_BALL = -1
ROUNDING = 1e-12


@dataclass(frozen=True)
class PivotIndex:
    """Approximate index configuration. At most `max_pivots` rows are sampled as pivots; every row is indexed.

    Recall can be low for large, loose clusters, which contain many pivots whose ranking is mostly noise.
    """

    permutation_length: int = 16
    lists_per_vector: int = 4
    min_shared_pivots: int = 4
    pivots_per_root: float = 4.0
    max_pivots: int = 32_768


def embedding_near_duplicates(
    embeddings: DataFrame,
    min_cosine: float = 0.93,
    within: str | None = "label",
    index: PivotIndex | None = None,
) -> DataFrame:
    """Cluster near duplicates, returning (vec_id, n_links, component_id, kept) for each row (vec_id, embedding).

    Vectors with the same dimension and `within` value are linked if their double-precision cosine similarity is at
    least `min_cosine`. The search is exact unless an approximate `index` is given. `component_id` is the lowest id in
    the connected component, and the row with that id is marked `kept`.

    A vector has no links if it is null, empty or zero, contains a null or non-finite value, or has a null in `within`.
    Duplicate rows are linked to each other. Rows with null ids are included, but `component_id` is null only if every
    id in the component is null. Other columns are ignored, and empty input produces empty output.
    """
    dim = F.when(
        F.forall("embedding", _is_finite) & F.exists("embedding", lambda x: x != 0),
        F.size("embedding"),
    )
    scope = F.col(within) if within else F.lit(0)
    group = F.when(
        F.isnotnull(scope) & F.isnotnull(dim), F.xxhash64(scope, F.size("embedding"))
    )
    rows = embeddings.select(
        "vec_id",
        "embedding",
        group.alias("group"),
        F.monotonically_increasing_id().alias("node"),
    )
    rows, n_valid = materialize_with_count(rows, F.isnotnull("group"))
    vectors = rows.where(F.isnotnull("group"))

    # Exact search only uses pivots to determine ball membership.
    config = index or PivotIndex(permutation_length=1)
    assignment = _assign_pivots(
        vectors,
        _choose_pivots(vectors, n_valid, min_cosine, config),
        min_cosine,
        config,
    )
    assignments = materialize(
        vectors.select("node", "group", assignment.alias("by")).select(
            "node", "group", "by.*"
        )
    )
    pairwise_summaries = (
        _route_to_buckets(assignments, index)
        .join(
            vectors.select("node", "embedding").join(assignments.drop("group"), "node"),
            "node",
        )
        .repartition("meeting")
        .sortWithinPartitions("meeting", "side")
        .mapInArrow(
            partial(_link_buckets, min_cosine=min_cosine, index=index),
            LINK_SUMMARY_SCHEMA,
        )
    )
    members = assignments.where(F.col("ball") != NO_BALL).select(
        "node", F.xxhash64("group", "ball").alias("crowd")
    )
    ball_stats = members.groupBy("crowd").agg(
        (F.count("*") - 1).alias("others"), F.min("node").alias("first")
    )
    ball_summaries = salted_left_join(members, ball_stats, "crowd", ["node"]).where(
        F.col("others") > 0
    )

    summaries = pairwise_summaries.union(
        ball_summaries.select("node", "others", "first")
    )
    return with_components(rows.select("node", "vec_id"), summaries, "vec_id").select(
        "vec_id",
        F.col("links").alias("n_links"),
        F.col("least").alias("component_id"),
        F.col("vec_id").eqNullSafe(F.col("least")).alias("kept"),
    )


def _is_finite(number: Column) -> Column:
    return F.abs(number) < math.inf


def _choose_pivots(
    vectors: DataFrame, n_vectors: int, min_cosine: float, index: PivotIndex
) -> np.ndarray:
    """Sample unit-length pivots by hash, dropping near duplicates of earlier ones so a tight cluster gets only one."""
    sample_size = min(
        math.ceil(index.pivots_per_root * math.sqrt(n_vectors)), index.max_pivots
    )
    if not sample_size:
        return np.ones((1, 1))
    sample_table = (
        sample_by_hash(vectors, F.xxhash64("vec_id", "embedding"), sample_size)
        .select("embedding")
        .toArrow()
    )
    if not sample_table.num_rows:
        sample_table = vectors.select("embedding").limit(1).toArrow()
    sample = _scaled_matrix(sample_table["embedding"].combine_chunks())
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    is_duplicate = [
        np.tril(
            sample[chunk] @ sample[: chunk.stop].T >= min_cosine - ROUNDING,
            chunk.start - 1,
        ).any(axis=1)
        for chunk in weighted_slices(np.full(len(sample), len(sample)), NUMBERS_AT_ONCE)
    ]
    return sample[~np.concatenate(is_duplicate)]


def _assign_pivots(
    vectors: DataFrame, pivots: np.ndarray, min_cosine: float, index: PivotIndex
) -> Column:
    """Return each vector's ranked nearest pivot ids and its ball: the nearest pivot's id, or `NO_BALL` if outside."""
    pivots_bc = vectors.sparkSession.sparkContext.broadcast(pivots)
    n_pivots = len(pivots)
    k = min(index.permutation_length, len(pivots))
    half_angle_cosine = math.sqrt((1 + min_cosine) / 2) + ROUNDING

    def assign_chunk(embeddings: pa.Array) -> pa.Array:
        matrix = _scaled_matrix(embeddings)
        dim = min(matrix.shape[1], pivots_bc.value.shape[1])
        distances = -matrix[:, :dim] @ pivots_bc.value[:, :dim].T
        nearest = distances.argpartition(k - 1)[:, :k]
        nearest = np.take_along_axis(
            nearest, np.take_along_axis(distances, nearest, 1).argsort(), 1
        ).astype(np.int32)
        in_ball = -distances.min(axis=1) >= half_angle_cosine * np.linalg.norm(
            matrix, axis=1
        )
        permutations = pa.ListArray.from_arrays(
            lengths_to_offsets(np.full(len(matrix), k)), nearest.ravel()
        )
        balls = np.where(in_ball, nearest[:, 0], NO_BALL)
        return pa.StructArray.from_arrays(
            [permutations, balls], ["permutation", "ball"]
        )

    @F.arrow_udf("permutation array<int>, ball int")
    def assign_batch(batch: pa.Array) -> pa.Array:
        chunks = weighted_slices(np.full(len(batch), n_pivots), NUMBERS_AT_ONCE)
        return pa.concat_arrays([assign_chunk(batch[chunk]) for chunk in chunks])

    return assign_batch("embedding")


def _route_to_buckets(assignments: DataFrame, index: PivotIndex | None) -> DataFrame:
    """Assign entries to one bucket per block pair, returning (node, pivot, meeting, side).

    `meeting` is the bucket key. A large ball gets dedicated blocks, which are never compared with each other.
    """
    pivot = (
        F.explode(F.slice("permutation", 1, index.lists_per_vector))
        if index
        else F.lit(0)
    )
    block_size = VECTORS_PER_PART if index else VECTORS_PER_TILE
    entries = assignments.select("node", "group", "ball", pivot.alias("pivot"))
    entries = entries.withColumn("cell", F.xxhash64("group", "pivot", "ball"))
    list_window = Window.partitionBy("group", "pivot")
    running_window = list_window.orderBy("section")
    sections = (
        entries.groupBy("group", "pivot", "ball", "cell")
        .count()
        .withColumn(
            "section",
            F.when(F.col("count") > block_size, F.col("ball")).otherwise(NO_BALL),
        )
        .groupBy("group", "pivot", "section")
        .agg(
            F.ceil(F.sum("count") / block_size).alias("parts"),
            F.collect_list("cell").alias("cells"),
        )
        .withColumns(
            {
                "end": F.sum("parts").over(running_window),
                "all_parts": F.sum("parts").over(list_window),
            }
        )
        .select(
            "section", "parts", "end", "all_parts", F.explode("cells").alias("cell")
        )
    )
    # Enumerate blocks cyclically from the end of the entry's section, so that section's own blocks come last.
    n_buckets = F.col("all_parts") - F.when(
        F.col("section") != NO_BALL, F.col("parts")
    ).otherwise(0)
    own_block = F.col("end") - 1 - F.pmod(F.xxhash64("node"), F.col("parts"))
    other_block = (F.col("end") + F.col("step")) % F.col("all_parts")
    bucket_key = F.xxhash64(
        "group",
        "pivot",
        F.least(own_block, other_block),
        F.greatest(own_block, other_block),
    )
    return (
        salted_left_join(entries, sections, "cell", ["node"])
        .withColumn(
            "step",
            F.explode(F.when(n_buckets > 0, F.sequence(F.lit(0), n_buckets - 1))),
        )
        .select(
            "node",
            "pivot",
            bucket_key.alias("meeting"),
            F.sign(own_block - other_block).cast("byte").alias("side"),
        )
    )


def _link_buckets(
    batches: Iterator[pa.RecordBatch], min_cosine: float, index: PivotIndex | None
) -> Iterator[pa.RecordBatch]:
    return summary_batches(
        _link_bucket(entries[start:end], min_cosine, index)
        for entries in rebatch_by_key(batches, "meeting")
        for start, end in pairwise(run_offsets(entries["meeting"].to_numpy()).tolist())
        if end - start > 1
    )


def _link_bucket(
    entries: pa.RecordBatch, min_cosine: float, index: PivotIndex | None
) -> np.ndarray:
    """Find a bucket's links in float32, rechecking pairs within rounding error of the threshold in float64."""
    side = entries["side"].to_numpy()
    ball = entries["ball"].to_numpy()
    left = slice(side.searchsorted(0, "right"))
    right = slice(side.searchsorted(0), None)
    matrix = _scaled_matrix(entries["embedding"])
    sq_norms = np.einsum("ij,ij->i", matrix, matrix)
    normalized = (matrix / np.sqrt(sq_norms)[:, None]).astype(np.float32)
    cosines = normalized[left] @ normalized[right].T
    tolerance = (matrix.shape[1] + 4) * float(np.finfo(np.float32).eps)
    is_candidate = cosines >= min_cosine - tolerance
    if index:
        is_candidate &= _candidate_mask(entries, left, right, index)

    src, dst = np.unravel_index(np.flatnonzero(is_candidate), is_candidate.shape)
    is_link = cosines[src, dst] >= min_cosine + tolerance
    dst = dst + right.start
    is_eligible = (src < dst) & ((ball[src] != ball[dst]) | (ball[src] == NO_BALL))
    borderline = np.flatnonzero(is_eligible & ~is_link)
    for chunk in weighted_slices(
        np.full(len(borderline), matrix.shape[1]), NUMBERS_AT_ONCE
    ):
        pairs = borderline[chunk]
        a, b = src[pairs], dst[pairs]
        is_link[pairs] = (
            np.einsum("ij,ij->i", matrix[a], matrix[b])
            / np.sqrt(sq_norms[a] * sq_norms[b])
            >= min_cosine
        )
    is_link &= is_eligible
    return summarise_links(
        entries["node"].to_numpy(), np.ones(len(entries)), src[is_link], dst[is_link]
    )


def _candidate_mask(
    entries: pa.RecordBatch, left: slice, right: slice, index: PivotIndex
) -> np.ndarray:
    """Return a mask of pairs that share enough pivots. A pair in several lists counts only for the lowest pivot."""
    permutations = entries["permutation"].flatten().to_numpy().reshape(len(entries), -1)
    pivots, col_idx = np.unique(permutations, return_inverse=True)
    row_idx = np.arange(len(entries))[:, None]
    has_pivot, in_list = np.zeros((2, len(entries), len(pivots)), np.float32)
    has_pivot[row_idx, col_idx] = in_list[
        row_idx, col_idx[:, : index.lists_per_vector]
    ] = 1
    in_lower_list = in_list[:, : pivots.searchsorted(entries["pivot"][0].as_py())]

    has_min_overlap = has_pivot[left] @ has_pivot[right].T >= min(
        index.min_shared_pivots, permutations.shape[1]
    )
    return has_min_overlap & (in_lower_list[left] @ in_lower_list[right].T == 0)


def _scaled_matrix(embeddings: pa.Array) -> np.ndarray:
    """Build a zero-padded float64 matrix, scaling each row by a power of two to keep its squared norm in range."""
    lengths = embeddings.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()))
    matrix[parent_indices(lengths), concat_ranges(0, lengths)] = (
        embeddings.flatten().to_numpy()
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
