"""Answer-level skipping: derive the intersection sizes of a family's sets from those of its anchor.

Only anchors are intersected in full. If S is anchor A plus the signed delta s, and T is anchor B plus t, then

    |S ∩ T| = |A ∩ B| + s·B + A·t + s·t

and the last three terms depend only on the few changed shingles. Families are partitioned into blocks of bounded
weight, and each task processes one block pair at a time. Sets in a family's core (those close to its centre) need no
pairwise comparison, because Jaccard distance satisfies the triangle inequality.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailgauge.llm.batches import parent_indices
from tailgauge.llm.jaccard.shingles import SimilarityConfig
from tailgauge.llm.links import LINK_SUMMARY_SCHEMA, summarise_links, summary_batches
from tailgauge.operators.joins import salted_left_join
from tailgauge.storage.scratch import materialize

# A set's weight is SET_WEIGHT plus its delta size, which limits a block to about 1,024 sets or 65,536 changes.
SET_WEIGHT, BLOCK_WEIGHT = 64, 1 << 16
SHINGLES_AT_ONCE = 2048
# Floating-point tolerance. Distances are only used for pruning, and this margin keeps the pruning conservative.
ROUNDING = 1e-12


class Block(NamedTuple):
    """A block of delta-encoded sets from one family. Each change has a set index, a shingle and a sign (+1 or -1)."""

    nodes: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    changed_set: np.ndarray
    changed_shingle: np.ndarray
    change: np.ndarray

    @classmethod
    def of(cls, members: pa.StructArray) -> Self:
        """Build a block from Arrow structs of (node, copies, size, added, removed)."""
        *numeric_columns, added, removed = members.flatten()
        set_indices = [
            parent_indices(deltas.value_lengths().to_numpy())
            for deltas in (added, removed)
        ]
        return cls(
            *(column.to_numpy().astype(np.int64) for column in numeric_columns),
            np.concatenate(set_indices),
            np.concatenate([added.flatten().to_numpy(), removed.flatten().to_numpy()]),
            np.repeat([1, -1], [len(indices) for indices in set_indices]),
        )

    def gain_against(self, only_own: np.ndarray, only_other: np.ndarray) -> np.ndarray:
        """Return each set's overlap with another anchor minus the overlap between the two anchors.

        `only_own` and `only_other` are the shingles unique to this block's anchor and to the other anchor.
        """
        shingles = self.changed_shingle
        in_other = np.where(
            self.change > 0, np.isin(shingles, only_other), ~np.isin(shingles, only_own)
        )
        return np.bincount(self.changed_set, self.change * in_other, len(self.nodes))

    def changes_among(self, shingles: np.ndarray) -> np.ndarray:
        """Return the signed delta matrix, with a row per set and a column per shingle. `shingles` must be sorted."""
        column_indices = shingles[:-1].searchsorted(self.changed_shingle)
        is_match = shingles[column_indices] == self.changed_shingle
        matrix = np.zeros((len(self.nodes), len(shingles)), np.float32)
        matrix[self.changed_set[is_match], column_indices[is_match]] = self.change[
            is_match
        ]
        return matrix


def derive_links(
    members: DataFrame,
    candidates: DataFrame,
    anchors: DataFrame,
    similarity: SimilarityConfig,
    count_links: bool,
) -> DataFrame:
    """Compute link summaries for all sets within each family and across candidate family pairs.

    Any two sets within `similarity.reach / 2` of the same centre are linked, so links within this core are counted
    without comparing the sets. If `count_links` is false, the counts only indicate whether a set has any links, and
    the core consists of all sets linked to the anchor.
    """
    members, radius = (
        (_with_centre_distance(members), similarity.reach / 2)
        if count_links
        else (members, similarity.reach)
    )
    members = members.withColumn(
        "is_core",
        F.col("offset" if count_links else "distance") <= max(radius - ROUNDING, 0),
    )
    family_stats = materialize(_compute_family_stats(members))
    member_hash = F.xxhash64("node", "family")
    non_core_parts = F.col("rim_parts")
    core_part = non_core_parts + F.pmod(member_hash, F.col("parts") - non_core_parts)
    part = F.when(F.col("is_core"), core_part).otherwise(
        F.pmod(member_hash, non_core_parts)
    )
    partitioned = materialize(
        salted_left_join(members, family_stats, "family", ["node"]).withColumn(
            "part", part
        )
    )

    core_members = partitioned.where(
        F.col("is_core") & (F.col("core_copies") > F.col("copies"))
    )
    member_struct = F.struct("node", "copies", "size", "added", "removed")
    blocks = partitioned.groupBy("family", "part").agg(F.collect_list(member_struct))
    comparisons = _intra_family_comparisons(family_stats).unionByName(
        _cross_family_comparisons(candidates, anchors, family_stats, similarity)
    )
    return (
        _join_block_pairs(comparisons, blocks)
        .mapInArrow(partial(_link_blocks, similarity=similarity), LINK_SUMMARY_SCHEMA)
        .union(
            core_members.select(
                "node", F.col("core_copies") - F.col("copies"), "core_node"
            )
        )
    )


def derive_overlaps(
    left: Block,
    right: Block,
    anchor_overlap: int,
    only_left: np.ndarray,
    only_right: np.ndarray,
) -> np.ndarray:
    """Compute the pairwise overlaps of two blocks from their anchors' overlap and set differences."""
    overlap_deltas = left.gain_against(only_left, only_right)[
        :, None
    ] + right.gain_against(only_right, only_left)
    overlaps = float(anchor_overlap) + overlap_deltas
    changed_in_both = np.intersect1d(left.changed_shingle, right.changed_shingle)
    for start in range(0, len(changed_in_both), SHINGLES_AT_ONCE):
        shingles = changed_in_both[start : start + SHINGLES_AT_ONCE]
        overlaps += left.changes_among(shingles) @ right.changes_among(shingles).T
    return overlaps


def _with_centre_distance(members: DataFrame) -> DataFrame:
    """Add `offset`, each set's Jaccard distance from its family's centre.

    The centre is the anchor plus the changes shared by two sampled non-anchor members. If the original of a group of
    near-duplicates is missing, this reverts the anchor's own edits and halves the distances.
    """

    def intersect_sampled_deltas(delta_column: str) -> Column:
        node_hash = F.xxhash64("node")
        return F.array_intersect(
            F.min_by(delta_column, node_hash), F.max_by(delta_column, node_hash)
        ).alias(f"all_{delta_column}")

    non_anchors = members.where(F.col("node") != F.col("family"))
    centres = non_anchors.groupBy("family").agg(
        intersect_sampled_deltas("added"), intersect_sampled_deltas("removed")
    )
    member_delta = F.concat("added", "removed")
    centre_delta = F.concat("all_added", "all_removed")
    diff_size = (
        F.size(member_delta)
        + F.size(centre_delta)
        - 2 * F.size(F.array_intersect(member_delta, centre_delta))
    )
    centre_size = (
        F.col("size")
        - F.size("added")
        + F.size("removed")
        + F.size("all_added")
        - F.size("all_removed")
    )
    distance = F.when(
        F.isnotnull("all_added"),
        2 * diff_size / (F.col("size") + centre_size + diff_size),
    ).otherwise(0)
    with_centres = salted_left_join(members, centres, "family", ["node"])
    return materialize(with_centres.select(*members.columns, distance.alias("offset")))


def _compute_family_stats(members: DataFrame) -> DataFrame:
    def count_blocks(condition: Column) -> Column:
        weight = SET_WEIGHT + F.size("added") + F.size("removed")
        return F.ceil(F.sum(F.when(condition, weight).otherwise(0)) / BLOCK_WEIGHT)

    is_core = F.col("is_core")
    return members.groupBy("family").agg(
        count_blocks(~is_core).alias("rim_parts"),
        (count_blocks(~is_core) + count_blocks(is_core)).alias("parts"),
        F.sum(F.when(is_core, F.col("copies"))).alias("core_copies"),
        F.min(F.when(is_core, F.col("node"))).alias("core_node"),
        F.max("distance").alias("radius"),
        F.max(F.col("size") - F.size("added") + F.size("removed")).alias("anchor_size"),
    )


def _intra_family_comparisons(family_stats: DataFrame) -> DataFrame:
    """Plan the comparison of each family's non-core blocks, which are numbered first, with all of its blocks."""
    return family_stats.where(F.col("rim_parts") > 0).select(
        F.col("family").alias("left"),
        F.col("family").alias("right"),
        F.col("rim_parts").alias("left_parts"),
        F.col("parts").alias("right_parts"),
        F.col("anchor_size").alias("overlap"),
        F.array().alias("only_left"),
        F.array().alias("only_right"),
    )


def _cross_family_comparisons(
    candidates: DataFrame,
    anchors: DataFrame,
    family_stats: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Plan comparisons between candidate families, pruning pairs whose anchors are too distant for any sets to link."""
    anchor_stats = anchors.join(family_stats, F.col("node") == F.col("family")).select(
        "family", "shingles", "parts", "radius"
    )
    left, right = (
        anchor_stats.toDF(side, f"{side}_set", f"{side}_parts", f"{side}_radius")
        for side in ("left", "right")
    )
    distance = 1 - F.col("overlap") / (
        F.size("left_set") + F.size("right_set") - F.col("overlap")
    )
    return (
        salted_left_join(candidates, left, "left", ["right"])
        .join(right, "right")
        # Wrapping the intersection in explode() stops the optimizer from recomputing it in the filter.
        .withColumn(
            "overlap",
            F.explode(F.array(F.size(F.array_intersect("left_set", "right_set")))),
        )
        .where(
            distance
            <= similarity.reach
            + F.col("left_radius")
            + F.col("right_radius")
            + ROUNDING
        )
        .withColumn("only_left", F.array_except("left_set", "right_set"))
        .withColumn("only_right", F.array_except("right_set", "left_set"))
        .drop("left_set", "right_set", "left_radius", "right_radius")
    )


def _join_block_pairs(comparisons: DataFrame, blocks: DataFrame) -> DataFrame:
    first_right_part = F.when(
        F.col("left") == F.col("right"), F.col("left_part")
    ).otherwise(0)
    return (
        comparisons.withColumn(
            "left_part", F.explode(F.sequence(F.lit(0), F.col("left_parts") - 1))
        )
        .join(blocks.toDF("left", "left_part", "left_block"), ["left", "left_part"])
        .withColumn(
            "right_part",
            F.explode(F.sequence(first_right_part, F.col("right_parts") - 1)),
        )
        .join(
            blocks.toDF("right", "right_part", "right_block"), ["right", "right_part"]
        )
        .withColumn(
            "is_same",
            (F.col("left") == F.col("right"))
            & (F.col("left_part") == F.col("right_part")),
        )
        .select(
            "left_block", "right_block", "is_same", "overlap", "only_left", "only_right"
        )
    )


def _link_blocks(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    def compare_blocks(
        left_block, right_block, is_same, anchor_overlap, only_left, only_right
    ) -> np.ndarray:
        left = Block.of(left_block.values)
        right = left if is_same.as_py() else Block.of(right_block.values)
        anchor_diffs = only_left.values.to_numpy(), only_right.values.to_numpy()
        overlaps = derive_overlaps(left, right, anchor_overlap.as_py(), *anchor_diffs)
        is_linked = overlaps >= similarity.needed_overlap(
            left.sizes[:, None], right.sizes
        )
        if right is left:
            return summarise_links(
                left.nodes, left.copies, *np.triu(is_linked, 1).nonzero()
            )
        left_indices, right_indices = is_linked.nonzero()
        nodes = np.concatenate([left.nodes, right.nodes])
        copies = np.concatenate([left.copies, right.copies])
        return summarise_links(
            nodes, copies, left_indices, len(left.nodes) + right_indices
        )

    return summary_batches(
        compare_blocks(*row) for batch in batches for row in zip(*batch.columns)
    )
