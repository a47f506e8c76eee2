"""Label page blocks as content or boilerplate using a minimum cut (Greig, Porteous and Seheult, 1989).

A classifier assigns each block the log-odds of being content. Positive log-odds become the block's capacity from the
source, and negative log-odds its capacity to the sink. Adjacent blocks and DOM siblings are connected by edges, with
higher weights for closer blocks. The minimum cut is then the most likely labelling of the whole page: a short line
between paragraphs is kept as content, and a long sentence among menus is dropped as boilerplate.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailgauge.llm.batches import map_texts
from tailgauge.llm.learning import Adam, sigmoid
from tailgauge.llm.pages.blocks import Block, parse_page
from tailgauge.llm.pages.evidence import (
    PRIOR_WEIGHTS,
    MarkupLabel,
    extract_block_features,
)
from tailgauge.llm.pages.min_cut import solve_min_cut
from tailgauge.llm.selection import sample_by_hash
from tailgauge.llm.tables import text_or_empty

PRIOR = np.array(list(PRIOR_WEIGHTS.values()))
PRIOR_STRENGTH = 0.01
STEPS = 150
LEARNING_RATE = 0.1

# Log-odds per `MarkupLabel`, the clipping range for shape log-odds, and the cost of a cut between nearby blocks.
MARKUP_LOG_ODDS = np.array([-10.0, -5.0, 0.0, 3.5])
SHAPE_LOG_ODDS_RANGE = -6.0, 3.0
ADJACENCY_COST, SIBLING_COST = 2.0, 0.7
CAPACITY_UNIT = 0.01


def fit_block_classifier(
    pages: DataFrame, max_pages: int = 1000, max_blocks: int = 50_000
) -> np.ndarray:
    """Fit the shape feature weights on pages whose markup explicitly identifies article or boilerplate blocks.

    Trains a logistic regression on at most `max_blocks` blocks from at most `max_pages` pages, sampled by a hash of
    the page id. Weights are regularised towards the prior, which is returned if no page has such markup.
    """

    def extract_examples(pages_html: pa.Array) -> pa.Array:
        rows = (
            np.column_stack(extract_block_features(parse_page(html))).tolist()
            for html in pages_html.to_pylist()
        )
        return pa.array(rows, pa.list_(pa.list_(pa.float64())))

    sampled_ids = sample_by_hash(
        pages.select("page_id"), F.xxhash64("page_id"), max_pages
    )
    sample = (
        pages.join(F.broadcast(sampled_ids), "page_id", "left_semi")
        .groupBy("page_id")
        .agg(F.min("html").alias("html"))
    )
    blocks = (
        sample.select(
            F.explode(
                map_texts(
                    text_or_empty("html"), extract_examples, "array<array<double>>"
                )
            ).alias("block")
        )
        .where(F.col("block")[0] != int(MarkupLabel.UNMARKED))
        .orderBy(F.xxhash64("block"))
        .limit(max_blocks)
    )
    examples = (
        blocks.toArrow()["block"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, 1 + len(PRIOR))
    )
    is_content = examples[:, 0] == MarkupLabel.ARTICLE
    features = examples[:, 1:]

    weights = PRIOR.copy()
    optimiser = Adam([weights], LEARNING_RATE, STEPS)
    for _ in range(STEPS):
        errors = sigmoid(features @ weights) - is_content
        optimiser.step(
            [
                errors @ features / max(len(features), 1)
                + PRIOR_STRENGTH * (weights - PRIOR)
            ]
        )
    return weights


def extract_main_text(pages: DataFrame, weights: np.ndarray = PRIOR) -> DataFrame:
    """Add a `text` column with the content blocks of the full `html` in page order, decoded and whitespace-normalised.

    Handles pages of any length or depth, including malformed HTML. Null, empty and content-free pages produce an
    empty string. Exact ties are labelled as boilerplate. Duplicate rows, other columns and empty tables pass
    through; an existing `text` column is replaced.
    """

    def extract_batch(pages_html: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html, weights) for html in pages_html.to_pylist()], pa.string()
        )

    return pages.withColumn(
        "text", map_texts(text_or_empty("html"), extract_batch, "string")
    )


def main_text(html: str, weights: np.ndarray = PRIOR) -> str:
    """Extract the main text from a single HTML page."""
    page = parse_page(html)
    markup_labels, features = extract_block_features(page)
    log_odds = MARKUP_LOG_ODDS[markup_labels] + np.clip(
        features @ weights, *SHAPE_LOG_ODDS_RANGE
    )
    edges = (
        (a, b, round(cost / CAPACITY_UNIT))
        for a, b, cost in _smoothness_edges(page.blocks)
    )
    is_content = solve_min_cut(
        (log_odds / CAPACITY_UNIT).round().astype(int).tolist(), edges
    )
    return " ".join(block.text for block, keep in zip(page.blocks, is_content) if keep)


def _smoothness_edges(blocks: list[Block]) -> Iterator[tuple[int, int, float]]:
    """Yield weighted edges between adjacent blocks and between same-tag siblings, even non-adjacent ones."""
    last_sibling_index = {}
    for index, block in enumerate(blocks):
        if index:
            yield index - 1, index, ADJACENCY_COST / max(block.distance, 1)
        sibling_key = block.element.parent, block.element.tag
        if sibling_key in last_sibling_index:
            yield last_sibling_index[sibling_key], index, SIBLING_COST
        last_sibling_index[sibling_key] = index
