"""Compute link counts and connected components without materializing the full edge list.

Each task emits one summary row per node, with the number of links it found and one node in the same component.
These rows yield the same connected components as the links themselves.
"""

from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailgauge.operators.components import connected_components
from tailgauge.operators.joins import salted_left_join
from tailgauge.storage.scratch import materialize

LINK_SUMMARY_SCHEMA = "node long, links long, connected_to long"
SUMMARIES_PER_BATCH = 256


def summarise_links(
    nodes: np.ndarray, weights: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the (node, links, connected_to) columns for links given as `src` and `dst` indices into `nodes`.

    Each link adds the weight of the opposite endpoint to a node's count.
    """
    link_counts = np.bincount(src, weights[dst], len(nodes)) + np.bincount(
        dst, weights[src], len(nodes)
    )
    roots = _find_roots(len(nodes), src, dst)
    min_nodes = nodes.copy()
    np.minimum.at(min_nodes, roots, nodes)
    return np.stack([nodes, link_counts.astype(np.int64), min_nodes[roots]])[
        :, link_counts > 0
    ]


def summary_batches(summaries: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Combine `summarise_links` results into Arrow record batches."""
    for chunk in batched(summaries, SUMMARIES_PER_BATCH):
        yield pa.record_batch(
            list(np.concatenate(chunk, axis=1)), ["node", "links", "connected_to"]
        )


def with_components(
    nodes: DataFrame, summaries: DataFrame, label_column: str
) -> DataFrame:
    """Add each node's total link count (`links`) and the minimum of `label_column` in its component (`least`)."""
    summaries = materialize(summaries)
    link_counts = summaries.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(
        link_counts,
        summaries.select(F.col("node").alias("a"), F.col("connected_to").alias("b")),
    )
    assigned_nodes = materialize(
        nodes.join(components, "node", "left").withColumns(
            {
                "links": F.zeroifnull("links"),
                "component": F.coalesce("component", "node"),
            }
        )
    )
    component_labels = assigned_nodes.groupBy("component").agg(
        F.min(label_column).alias("least")
    )
    return salted_left_join(
        assigned_nodes, component_labels, "component", ["node"]
    ).drop("component")


def _find_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots
