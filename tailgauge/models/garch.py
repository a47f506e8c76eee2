"""GARCH(1,1) with variance targeting, fitted to each pair by maximum likelihood.

The variance follows h(t+1) = (1 - alpha - beta) * V + alpha * r(t)^2 + beta * h(t), starting from the mean squared
return V. The likelihood can have several local maxima, so a coarse grid search is followed by local refinement.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailgauge.datasets import open_datasets
from tailgauge.market.returns import return_series
from tailgauge.models.series import SeriesBlock, iter_series_blocks

MIN_RETURNS = 100
MAX_PERSISTENCE = 0.999
GRID_STEP = 0.05
REFINEMENTS = 8
PAIRS_PER_BLOCK = 128

SCHEMA = (
    "currency_pair string, return_count int, long_run_variance double, alpha double, beta double, "
    "log_likelihood double, next_volatility double"
)


def garch_volatility_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH(1,1) model to every pair and forecast its next day's volatility."""
    return fit_garch(open_datasets(spark, data_dir).returns)


def fit_garch(returns_df: DataFrame) -> DataFrame:
    """Return one row of fit results per pair with at least 100 returns, excluding all-zero series."""
    is_eligible = (F.size("returns") >= MIN_RETURNS) & F.exists(
        "returns", lambda value: value != 0
    )
    return return_series(returns_df).where(is_eligible).mapInArrow(_fit_batches, SCHEMA)


def _fit_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return map(_fit_block, iter_series_blocks(batches, PAIRS_PER_BLOCK))


def _fit_block(block: SeriesBlock) -> pa.RecordBatch:
    counts = block.is_filled.sum(axis=1)
    long_run_variance = (block.returns**2).sum(axis=1) / counts
    sq_returns = block.returns**2 / long_run_variance[:, None]

    grid_values = np.arange(0, MAX_PERSISTENCE, GRID_STEP)
    grid = np.array(
        [(a, b) for a in grid_values for b in grid_values if a + b <= MAX_PERSISTENCE]
    )
    offsets = np.array([(a, b) for a in (0, -1, 1) for b in (0, -1, 1, -2, 2)])
    params, loglik, next_variance = _select_best_params(
        np.tile(grid, (len(counts), 1, 1)), sq_returns, block.is_filled
    )
    for refinement in range(REFINEMENTS):
        neighbours = np.maximum(
            params[:, None] + offsets * GRID_STEP / 2 * 0.7**refinement, 0
        )
        candidates = np.where(
            neighbours.sum(axis=2, keepdims=True) <= MAX_PERSISTENCE,
            neighbours,
            params[:, None],
        )
        params, loglik, next_variance = _select_best_params(
            candidates, sq_returns, block.is_filled
        )

    return pa.record_batch(
        {
            "currency_pair": block.pairs,
            "return_count": counts.astype(np.int32),
            "long_run_variance": long_run_variance,
            "alpha": params[:, 0],
            "beta": params[:, 1],
            "log_likelihood": loglik - 0.5 * counts * np.log(long_run_variance),
            "next_volatility": np.sqrt(next_variance * long_run_variance),
        }
    )


def _select_best_params(
    candidates: np.ndarray, sq_returns: np.ndarray, is_filled: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each pair's best (alpha, beta) candidate, with its log-likelihood and next variance in units of V."""
    alpha = candidates[..., 0].copy()
    beta = candidates[..., 1].copy()
    omega = 1 - alpha - beta
    variance = np.ones_like(alpha)
    cost = np.zeros_like(alpha)
    final_variance = np.empty_like(alpha)
    final_cost = np.empty_like(alpha)
    last_day = is_filled.sum(axis=1) - 1
    for day in range(sq_returns.shape[1]):
        sq_return = sq_returns[:, day, None]
        cost += np.log(variance) + sq_return / variance
        variance = omega + alpha * sq_return + beta * variance
        is_last_day = last_day == day
        final_variance[is_last_day], final_cost[is_last_day] = (
            variance[is_last_day],
            cost[is_last_day],
        )
    best_idx = np.arange(len(alpha)), final_cost.argmin(axis=1)
    return candidates[best_idx], -0.5 * final_cost[best_idx], final_variance[best_idx]
