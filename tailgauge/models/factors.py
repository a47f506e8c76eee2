"""Extract the main common factors of all pairs' returns using principal component analysis (PCA).

Pairs far outnumber dates, so the decomposition uses the date-by-date Gram matrix, whose size is independent of the
number of pairs. Each task computes a partial sum of the matrix. A second pass projects each pair onto the factors.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailgauge.datasets import open_datasets
from tailgauge.market.returns import return_series
from tailgauge.models.series import SeriesBlock, iter_series_blocks
from tailgauge.storage.scratch import materialize

FACTORS = 3
MIN_RETURNS = 30
MIN_EXPLAINED_SHARE = 1e-9
PAIRS_PER_BLOCK = 1024

SCHEMA = "factor int, currency_pair string, loading double, explained_share double"


def return_principal_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the three main common factors of all pairs' returns, and each pair's loading on them."""
    return principal_factors(open_datasets(spark, data_dir).returns)


def principal_factors(returns_df: DataFrame, num_factors: int = FACTORS) -> DataFrame:
    """Return one row per factor and pair with at least 30 returns.

    Signs are normalised so that each factor's largest-magnitude loading is positive.
    """
    series_df = materialize(
        return_series(returns_df).where(F.size("returns") >= MIN_RETURNS)
    )
    calendar = np.sort(
        series_df.select(F.explode("days").alias("day"))
        .distinct()
        .toArrow()["day"]
        .to_numpy()
    )
    eigvals, eigvecs = np.linalg.eigh(_gram_matrix(series_df, calendar))
    total = eigvals.sum()
    top_idx = [
        i
        for i in np.argsort(-eigvals)[:num_factors]
        if total > 0 and eigvals[i] >= MIN_EXPLAINED_SHARE * total
    ]

    project = partial(
        _compute_loadings,
        calendar,
        eigvecs[:, top_idx] / np.sqrt(eigvals[top_idx]),
        eigvals[top_idx] / total,
    )
    loadings_df = series_df.mapInArrow(project, SCHEMA)
    sign = F.when(F.max("loading") >= -F.min("loading"), 1).otherwise(-1)
    signs_df = F.broadcast(loadings_df.groupBy("factor").agg(sign.alias("sign")))
    return (
        loadings_df.join(signs_df, "factor")
        .withColumn("loading", F.col("sign") * F.col("loading"))
        .drop("sign")
    )


def _gram_matrix(series_df: DataFrame, calendar: np.ndarray) -> np.ndarray:
    """Compute the lower triangle of the Gram matrix, which is all that `eigh` reads."""
    partials_df = series_df.mapInArrow(
        partial(_partial_gram_matrix, calendar), "place bigint, product double"
    )
    totals = (
        partials_df.groupBy("place").agg(F.sum("product").alias("product")).toArrow()
    )
    gram = np.zeros((len(calendar), len(calendar)))
    gram.flat[totals["place"].to_numpy()] = totals["product"].to_numpy()
    return gram


def _partial_gram_matrix(
    calendar: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    gram = np.zeros((len(calendar), len(calendar)))
    for block in iter_series_blocks(batches, PAIRS_PER_BLOCK):
        centred = _centre_returns(block, calendar)
        gram += centred.T @ centred
    flat_idx = np.flatnonzero(np.tril(gram))
    yield pa.record_batch({"place": flat_idx, "product": gram.flat[flat_idx]})


def _compute_loadings(
    calendar: np.ndarray,
    projection: np.ndarray,
    shares: np.ndarray,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in iter_series_blocks(batches, PAIRS_PER_BLOCK):
        loadings = _centre_returns(block, calendar) @ projection
        for factor_idx, share in enumerate(shares):
            yield pa.record_batch(
                {
                    "factor": np.full(len(loadings), factor_idx + 1, dtype=np.int32),
                    "currency_pair": block.pairs,
                    "loading": loadings[:, factor_idx],
                    "explained_share": np.full(len(loadings), share),
                }
            )


def _centre_returns(block: SeriesBlock, calendar: np.ndarray) -> np.ndarray:
    """Align each pair's returns to the calendar, fill missing dates with 0, and subtract the row mean."""
    dense = np.zeros((len(block.returns), len(calendar)))
    pair_idx, day_idx = np.nonzero(block.is_filled)
    dense[pair_idx, np.searchsorted(calendar, block.days[pair_idx, day_idx])] = (
        block.returns[pair_idx, day_idx]
    )
    return dense - dense.mean(axis=1, keepdims=True)
