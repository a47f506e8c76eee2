"""Compute correlations between currency pairs held by the same desk, and cluster the strongly correlated ones.

The output has a row for every two pairs in a book, so it is quadratic in the size of the largest book. To keep the
work within that bound, each book is hash-partitioned into tiles of a few hundred pairs, and each combination of two
tiles is processed as its own group using matrix multiplication. This avoids generating a row per combination of
pairs and date, and no task has to hold an entire large book in memory.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailgauge.operators.components import connected_components
from tailgauge.operators.joins import salted_left_join
from tailgauge.risk.books import load_book_and_returns, with_return_series
from tailgauge.storage.scratch import materialize

MIN_COMMON_DAYS = 30
STRONG_CORRELATION = 0.6
PAIRS_PER_TILE = 512

# Below this fraction of the sum of squares, a variance computed from sums suffers catastrophic cancellation.
CANCELLATION_THRESHOLD = 1e-4


def pair_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the returns of every two pairs currently held by the same desk."""
    return correlate_holdings(*load_book_and_returns(spark, data_dir))


def correlated_pair_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster currently held pairs linked by strong correlations, directly or transitively, to show concentration."""
    return cluster_correlated_pairs(*load_book_and_returns(spark, data_dir))


def correlate_holdings(
    book: DataFrame, returns: DataFrame, pairs_per_tile: int = PAIRS_PER_TILE
) -> DataFrame:
    """Return the Pearson correlation of every two pairs held by the same desk, over the days both have a return."""
    return (
        _compute_desk_correlations(book, returns, pairs_per_tile)
        .groupBy(
            F.least("a", "b").alias("pair_a"), F.greatest("a", "b").alias("pair_b")
        )
        .agg(
            F.count("*").alias("shared_desks"),
            F.max("common_days").alias("common_days"),
            F.max("correlation").alias("correlation"),
        )
    )


def cluster_correlated_pairs(
    book: DataFrame, returns: DataFrame, threshold: float = STRONG_CORRELATION
) -> DataFrame:
    """Assign each held pair to a group, named after its first pair alphabetically. Isolated pairs are singletons."""
    edges = _compute_desk_correlations(book, returns, PAIRS_PER_TILE, weakest=threshold)
    nodes = book.groupBy(F.col("currency_pair").alias("node")).agg(
        F.sum("var_95_usd").alias("var_95_usd")
    )
    members = materialize(connected_components(nodes, edges))
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"),
        F.count("*").alias("group_size"),
        F.sum("var_95_usd").alias("group_var_usd"),
    )
    return salted_left_join(members, groups, "component", salt_by=["node"]).select(
        F.col("node").alias("currency_pair"), "group_id", "group_size", "group_var_usd"
    )


def _compute_desk_correlations(
    book: DataFrame,
    returns: DataFrame,
    pairs_per_tile: int,
    weakest: float | None = None,
) -> DataFrame:
    """Return a row (a, b, ...) per desk holding both pairs. Tasks drop absolute correlations below `weakest`, if set."""

    def correlate_group(key: tuple[pa.Scalar, ...], holdings: pa.Table) -> pa.Table:
        _, low_tile, high_tile = (part.as_py() for part in key)
        return _correlate_tiles(holdings, low_tile, high_tile, weakest)

    tile_counts = book.groupBy("desk").agg(
        F.ceil(F.count("*") / pairs_per_tile).cast("int").alias("tiles")
    )
    tiled_book = salted_left_join(
        book, tile_counts, "desk", salt_by=["currency_pair"]
    ).select(
        "desk",
        "currency_pair",
        F.pmod(F.hash("currency_pair"), F.col("tiles")).alias("tile"),
        F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other_tile"),
    )
    return (
        with_return_series(materialize(tiled_book), returns)
        .groupBy(
            "desk", F.least("tile", "other_tile"), F.greatest("tile", "other_tile")
        )
        .applyInArrow(
            correlate_group, "a string, b string, common_days int, correlation double"
        )
    )


def _correlate_tiles(
    holdings: pa.Table, low_tile: int, high_tile: int, weakest: float | None
) -> pa.Table:
    returns = _build_returns_matrix(holdings)
    tiles = holdings["tile"].to_numpy()
    left = np.flatnonzero(tiles == low_tile)
    right = np.flatnonzero(tiles == high_tile)
    common_days, correlation = _pearson(returns[left], returns[right])
    unique_mask = (left[:, None] < right) | (low_tile != high_tile)
    i, j = np.nonzero(
        unique_mask
        if weakest is None
        else unique_mask & (np.abs(correlation) >= weakest)
    )
    return pa.table(
        {
            "a": holdings["currency_pair"].take(left[i]),
            "b": holdings["currency_pair"].take(right[j]),
            "common_days": common_days[i, j].astype(np.int32),
            "correlation": pa.array(correlation[i, j], from_pandas=True),
        }
    )


def _build_returns_matrix(holdings: pa.Table) -> np.ndarray:
    """Build a holdings-by-days matrix of returns, with at least one column and NaN for missing days."""
    days = holdings["days"].combine_chunks()
    returns = holdings["returns"].combine_chunks()
    unique_days, column_indices = np.unique(
        days.flatten().to_numpy(), return_inverse=True
    )
    matrix = np.full((holdings.num_rows, max(len(unique_days), 1)), np.nan)
    matrix[days.value_parent_indices().to_numpy(), column_indices] = (
        returns.flatten().to_numpy()
    )
    return matrix


def _pearson(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the common day counts and Pearson correlations between the rows of two returns matrices."""
    (x, has_x), (y, has_y) = _shift_toward_zero(left), _shift_toward_zero(right)
    common_days = has_x @ has_y.T
    sum_x, sum_y = x @ has_y.T, has_x @ y.T
    sum_sq_x = (x * x) @ has_y.T
    sum_sq_y = has_x @ (y * y).T
    with np.errstate(divide="ignore", invalid="ignore"):
        sum_sq_dev_x = sum_sq_x - sum_x**2 / common_days
        sum_sq_dev_y = sum_sq_y - sum_y**2 / common_days
        correlation = (x @ y.T - sum_x * sum_y / common_days) / np.sqrt(
            sum_sq_dev_x * sum_sq_dev_y
        )
    is_defined = (common_days >= MIN_COMMON_DAYS) & (sum_sq_x > 0) & (sum_sq_y > 0)
    is_unstable = (sum_sq_dev_x < CANCELLATION_THRESHOLD * sum_sq_x) | (
        sum_sq_dev_y < CANCELLATION_THRESHOLD * sum_sq_y
    )
    for i, j in np.argwhere(is_defined & is_unstable):
        common_returns = np.stack([left[i], right[j]])[:, has_x[i] * has_y[j] > 0]
        correlation[i, j] = (
            np.corrcoef(common_returns)[0, 1]
            if np.ptp(common_returns, axis=1).all()
            else np.nan
        )
    return common_days, np.where(is_defined, correlation.clip(-1, 1), np.nan)


def _shift_toward_zero(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Subtract each row's value nearest to 0, so constant rows become exactly 0. Also return the non-NaN mask."""
    has_value = ~np.isnan(matrix)
    nearest_index = np.where(has_value, np.abs(matrix), np.inf).argmin(
        axis=1, keepdims=True
    )
    return np.where(
        has_value, matrix - np.take_along_axis(matrix, nearest_index, axis=1), 0.0
    ), has_value.astype(float)
