"""Cluster highly similar sets into families and delta-encode each set against its family's anchor set.

MinHash bands are only used to propose anchors. The join is exact for any assignment of sets to families, so a poor
proposal affects performance but not correctness.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tailgauge.llm.jaccard.shingles import SimilarityConfig, shingles_column
from tailgauge.llm.selection import with_texts
from tailgauge.operators.joins import NUM_SALT_BUCKETS, salted_left_join
from tailgauge.storage.scratch import materialize


def assign_families(
    sets: DataFrame, documents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign each set a `family`, with its `added` and `removed` shingles and `distance` relative to the anchor.

    A set joins its proposed anchor's family if it is within twice the maximum link distance, since the index cannot
    separate such sets anyway. Every other set is its own anchor.
    """
    proposals = materialize(_propose_anchors(sets))
    shingles = fetch_shingles(
        proposals.select(F.explode(F.array("node", "family"))),
        sets,
        documents,
        similarity,
    )
    anchors = shingles.select(
        F.col("node").alias("family"), F.col("shingles").alias("anchor")
    )
    deltas = (
        salted_left_join(proposals, anchors, "family", ["node"])
        .join(shingles, "node")
        .withColumns(
            {
                "added": F.array_except("shingles", "anchor"),
                "removed": F.array_except("anchor", "shingles"),
            }
        )
        .select("node", F.struct("family", "added", "removed").alias("proposed"))
    )
    n_added = F.size("proposed.added")
    n_removed = F.size("proposed.removed")
    distance = (n_added + n_removed) / (F.col("size") + n_removed)
    is_near_anchor = distance <= 2 * similarity.reach
    return sets.join(deltas, "node", "left").select(
        "node",
        "copies",
        "size",
        F.when(is_near_anchor, F.col("proposed.family"))
        .otherwise(F.col("node"))
        .alias("family"),
        F.when(is_near_anchor, F.col("proposed.added"))
        .otherwise(F.array())
        .alias("added"),
        F.when(is_near_anchor, F.col("proposed.removed"))
        .otherwise(F.array())
        .alias("removed"),
        F.when(is_near_anchor, distance).otherwise(0).alias("distance"),
    )


def fetch_shingles(
    nodes: DataFrame,
    sets: DataFrame,
    documents: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Materialize (node, shingles) for the sets listed in the single-column DataFrame `nodes`.

    These are the only sets that are ever written out in full.
    """
    requested_sets = sets.select("node", "row_key").join(
        nodes.toDF("node").distinct(), "node"
    )
    shingles = shingles_column(F.col("text"), similarity.words).alias("shingles")
    return materialize(with_texts(requested_sets, documents).select("node", shingles))


def _propose_anchors(sets: DataFrame) -> DataFrame:
    """Propose the most central set that shares a MinHash band with each set as its anchor.

    Centrality is the total size of a set's band buckets, excluding singleton buckets.
    """
    banded = sets.select(
        "node",
        F.pmod(F.xxhash64("node"), NUM_SALT_BUCKETS).alias("salt"),
        F.explode("bands").alias("band"),
    )
    bucket_sizes = (
        banded.groupBy("band", "salt")
        .count()
        .withColumn("count", F.sum("count").over(Window.partitionBy("band")))
    )
    bucket_members = materialize(
        banded.join(bucket_sizes.where(F.col("count") > 1), ["band", "salt"])
        .groupBy("node")
        .agg(F.sum("count").alias("centrality"), F.collect_list("band").alias("bands"))
        .select("node", "centrality", F.explode("bands").alias("band"))
    )
    bucket_anchors = bucket_members.groupBy("band").agg(
        F.max(F.struct("centrality", "node")).alias("leader")
    )
    return (
        salted_left_join(bucket_members, bucket_anchors, "band", ["node"])
        .groupBy("node")
        .agg(F.max("leader")["node"].alias("family"))
        .where(F.col("family") != F.col("node"))
    )
