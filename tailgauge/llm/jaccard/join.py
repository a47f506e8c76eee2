"""Jaccard similarity join, based on "Leveraging set relations in exact set similarity join" (Wang et al., 2017).

1. Collapse documents with identical shingle sets into one node, and cluster similar nodes into families (`families`).
2. Probe a prefix index with block-level skipping to find candidate family pairs (`index`).
3. Intersect the candidates' anchors, and derive all other overlaps from those results (`answers`).

The result is exact apart from hash collisions, which require two shingles of equal length to share a 57-bit hash.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailgauge.llm.jaccard.answers import derive_links
from tailgauge.llm.jaccard.families import fetch_shingles, assign_families
from tailgauge.llm.jaccard.index import find_candidate_families
from tailgauge.llm.jaccard.shingles import SimilarityConfig, profile_documents
from tailgauge.llm.links import with_components
from tailgauge.llm.selection import row_key, split_by_bloom_filter
from tailgauge.operators.joins import salted_left_join
from tailgauge.storage.scratch import materialize


def jaccard_join(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one (doc_id, n_shingles, component_id, n_links) row for each (doc_id, text) input row.

    Text is tokenized on ASCII whitespace, with A to Z lowercased. A text's set contains all its distinct shingles,
    regardless of length; a text shorter than the shingle width is treated as a single shingle. `n_links` counts the
    other rows whose similarity is at or above the threshold, and `component_id` is the minimum id in the row's
    connected component.

    Null or blank text has an empty set and no links. Duplicate rows link to each other. Rows with a null id are
    included, but `component_id` is null only if the component has no other id. Other columns are ignored, and empty
    input produces empty output.
    """
    return _find_components(documents, similarity, count_links=True).select(
        "row_key.doc_id",
        F.col("size").cast("long").alias("n_shingles"),
        F.col("least.doc_id").alias("component_id"),
        F.col("links").alias("n_links"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the minimum id in each `jaccard_join` component, preserving all columns.

    Rows with null or blank text are always kept. Ties between rows with the same id and text are broken arbitrarily.
    """
    components = _find_components(documents, similarity, count_links=False)
    keep_flags = materialize(
        components.where(F.col("links") > 0)
        .select("row_key", (F.col("row_key") == F.col("least")).alias("stays"))
        .distinct()
    )
    candidates, unique_rows = split_by_bloom_filter(
        documents, row_key(), keep_flags.select("row_key")
    )
    flagged = candidates.select(
        row_key().alias("row_key"), F.struct("*").alias("row")
    ).join(keep_flags, "row_key", "left")
    representatives = flagged.where("stays").dropDuplicates(["row_key"])
    return unique_rows.union(
        flagged.where(F.isnull("stays")).union(representatives).select("row.*")
    )


def _find_components(
    documents: DataFrame, similarity: SimilarityConfig, count_links: bool
) -> DataFrame:
    """Return each row's `row_key`, set `size`, number of `links`, and its component's minimum row key (`least`)."""
    profiles = materialize(
        profile_documents(documents, similarity).withColumn(
            "node", F.monotonically_increasing_id()
        )
    )
    sets = materialize(
        profiles.where(F.col("size") > 0)
        .groupBy("digest", "size")
        .agg(
            F.count("*").alias("copies"),
            F.min(F.struct("row_key", "node", "bands")).alias("first"),
        )
        .select("digest", "size", "copies", "first.*")
    )
    members = materialize(assign_families(sets, documents, similarity))
    prefixes = profiles.join(members.select("node", "family"), "node")
    candidates = materialize(find_candidate_families(prefixes, similarity))
    anchors = fetch_shingles(
        candidates.select(F.explode(F.array("left", "right"))),
        sets,
        documents,
        similarity,
    )
    summaries = derive_links(members, candidates, anchors, similarity, count_links)

    components = with_components(
        sets.select("node", "digest", "copies", "row_key"), summaries, "row_key"
    )
    components_by_digest = components.select(
        "digest", "least", (F.col("links") + F.col("copies") - 1).alias("links")
    )
    rows = salted_left_join(
        profiles.select("node", "row_key", "size", "digest"),
        components_by_digest,
        "digest",
        ["node"],
    )
    return rows.withColumns(
        {"least": F.coalesce("least", "row_key"), "links": F.zeroifnull("links")}
    )
