"""Detect calm and turbulent regimes with a two-state hidden Markov model (HMM) shared by all pairs.

Returns are normalised by each pair's volatility and modelled as Gaussian with a regime-dependent variance. Training
uses Baum-Welch: tasks compute sufficient statistics for their pairs, and only the eleven totals are collected to the
driver per iteration. A return of exactly 0 is treated as a stale quote that carries no information about the regime.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailgauge.datasets import open_datasets
from tailgauge.market.returns import return_series
from tailgauge.models.series import SeriesBlock, iter_series_blocks
from tailgauge.storage.scratch import materialize

# Regimes are indexed by ascending variance.
TURBULENT = 1

MOST_STEPS = 500
SMALLEST_GAIN_PER_RETURN = 1e-4
PAIRS_PER_BLOCK = 1024
DECIMALS = 6

# Grid of candidate daily volatilities for a pair, spaced about 20% apart.
POSSIBLE_VOLATILITIES = np.geomspace(1e-7, 1, 90)

# End offsets in the sufficient statistics vector: initial state counts, transition counts, day counts per regime,
# sums of squared returns per regime, and the log-likelihood.
COUNT_ENDS = [2, 6, 8, 10, 11]

SCHEMA = "date date, currency_pair string, daily_return double, turbulence_probability double, filtered_probability double"


class RegimeModel(NamedTuple):
    """HMM parameters per regime: initial probability, transition probabilities and relative variance."""

    start: np.ndarray
    transitions: np.ndarray
    variances: np.ndarray


FIRST_GUESS = RegimeModel(
    np.array([0.75, 0.25]), np.array([[0.97, 0.03], [0.09, 0.91]]), np.array([0.5, 2.5])
)


class _Posterior(NamedTuple):
    squares: np.ndarray
    smoothed: np.ndarray
    transition_counts: np.ndarray
    log_likelihood: float


def volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the regime model and return the probability of turbulence for each pair and day."""
    series_df = materialize(return_series(open_datasets(spark, data_dir).returns))
    return label_regimes(series_df, fit_regimes(series_df))


def fit_regimes(series_df: DataFrame) -> RegimeModel:
    """Fit the model to the output of `return_series`, with one pass per iteration.

    Raises `ArithmeticError` if the fit does not converge.
    """
    model, prev_loglik = FIRST_GUESS, -np.inf
    sums = [F.zeroifnull(F.sum(F.get("counts", i))) for i in range(COUNT_ENDS[-1])]
    for _ in range(MOST_STEPS):
        stats_df = series_df.mapInArrow(
            partial(_expectation_step, model), "counts array<double>"
        )
        starts, transitions, days, sum_sq, (loglik,) = np.split(
            np.array(stats_df.agg(*sums).first()), COUNT_ENDS[:-1]
        )
        model = _maximisation_step(starts, transitions.reshape(2, 2), days, sum_sq)
        if loglik - prev_loglik <= SMALLEST_GAIN_PER_RETURN * days.sum():
            order = np.argsort(model.variances)
            return RegimeModel(
                model.start[order],
                model.transitions[np.ix_(order, order)],
                model.variances[order],
            )
        prev_loglik = loglik
    raise ArithmeticError(
        f"the regime model has not converged after {MOST_STEPS} steps"
    )


def label_regimes(series_df: DataFrame, model: RegimeModel) -> DataFrame:
    """Return one row per daily return, labelled with its regime.

    `turbulence_probability` is smoothed using both past and future days. `filtered_probability` uses only the
    current and earlier days, including when estimating the pair's volatility.
    """
    probs_df = series_df.mapInArrow(
        partial(_compute_regime_probabilities, model), SCHEMA
    )
    return probs_df.withColumn(
        "regime",
        F.when(F.col("turbulence_probability") > 0.5, "turbulent").otherwise("calm"),
    )


def _maximisation_step(
    starts: np.ndarray, transitions: np.ndarray, days: np.ndarray, sum_sq: np.ndarray
) -> RegimeModel:
    """Re-estimate the parameters, using `FIRST_GUESS` as a pseudo-observation so no probability or variance is 0.

    The statistics are rounded to single precision so that summation order does not affect the model.
    """
    raw_stats = starts, transitions, days, sum_sq
    starts, transitions, days, sum_sq = (
        np.float32(stat).astype(float) for stat in raw_stats
    )
    starts = starts + FIRST_GUESS.start
    transitions = transitions + FIRST_GUESS.transitions
    variances = (sum_sq + FIRST_GUESS.variances) / (days + 1)
    return RegimeModel(
        starts / starts.sum(),
        transitions / transitions.sum(axis=1, keepdims=True),
        variances,
    )


def _expectation_step(
    model: RegimeModel, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_series_blocks(batches, PAIRS_PER_BLOCK):
        posterior = _forward_backward(model, block)
        nonzero = posterior.squares > 0
        stats = [
            posterior.smoothed[0].sum(axis=0),
            posterior.transition_counts.ravel(),
            posterior.smoothed[nonzero].sum(axis=0),
            posterior.squares[nonzero] @ posterior.smoothed[nonzero],
            [posterior.log_likelihood],
        ]
        yield pa.record_batch({"counts": [np.concatenate(stats)]})


def _compute_regime_probabilities(
    model: RegimeModel, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_series_blocks(batches, PAIRS_PER_BLOCK):
        posterior = _forward_backward(model, block)
        pair_idx, day_idx = np.nonzero(block.is_filled)
        yield pa.record_batch(
            {
                "date": pa.array(block.days[pair_idx, day_idx], pa.date32()),
                "currency_pair": block.pairs.take(pair_idx),
                "daily_return": block.returns[pair_idx, day_idx],
                "turbulence_probability": posterior.smoothed[
                    day_idx, pair_idx, TURBULENT
                ].round(DECIMALS),
                "filtered_probability": _compute_filtered_probabilities(model, block)[
                    day_idx, pair_idx
                ].round(DECIMALS),
            }
        )


def _compute_filtered_probabilities(
    model: RegimeModel, block: SeriesBlock
) -> np.ndarray:
    """Compute filtered turbulence probabilities by day and pair, estimating each pair's volatility online."""
    variances = POSSIBLE_VOLATILITIES[:, None] ** 2 * model.variances
    prior, probabilities = model.start, []
    for squares in block.returns.T[..., None, None] ** 2:
        log_density = -0.5 * (np.log(variances) + squares / variances) * (squares > 0)
        # Floor the prior so that a very unlikely volatility level can recover, e.g. if a currency peg breaks.
        joint = np.maximum(prior, 1e-30) * np.exp(
            log_density - log_density.max(axis=(1, 2), keepdims=True)
        )
        joint /= joint.sum(axis=(1, 2), keepdims=True)
        probabilities.append(joint[..., TURBULENT].sum(axis=1))
        prior = joint @ model.transitions
    return np.array(probabilities)


def _forward_backward(model: RegimeModel, block: SeriesBlock) -> _Posterior:
    """Compute posteriors by day, pair and regime. Zero padding and stale quotes count as missing observations."""
    squares = block.returns.T**2
    nonzero = squares > 0
    squares = np.divide(
        squares * nonzero.sum(axis=0),
        squares.sum(axis=0),
        out=np.zeros_like(squares),
        where=nonzero,
    )
    log_density = (
        -0.5
        * (np.log(model.variances) + squares[..., None] / model.variances)
        * nonzero[..., None]
    )
    max_log_density = log_density.max(axis=2, keepdims=True)
    emissions = np.exp(log_density - max_log_density)

    filtered = np.empty(emissions.shape)
    scale = np.empty(max_log_density.shape)
    prior = model.start
    for day in range(len(emissions)):
        joint = prior * emissions[day]
        scale[day] = joint.sum(axis=1, keepdims=True)
        filtered[day] = joint / scale[day]
        prior = filtered[day] @ model.transitions

    emissions /= scale
    backward = np.ones(emissions.shape)
    for day in range(len(emissions) - 1, 0, -1):
        backward[day - 1] = (emissions[day] * backward[day]) @ model.transitions.T

    next_state_weights = (emissions * backward * block.is_filled.T[..., None])[1:]
    transition_counts = model.transitions * (
        filtered[:-1].reshape(-1, 2).T @ next_state_weights.reshape(-1, 2)
    )
    return _Posterior(
        squares,
        filtered * backward,
        transition_counts,
        float((np.log(scale) + max_log_density).sum()),
    )
