"""Predict the probability that a position's loss exceeds its Value-at-Risk (VaR) on the next trading day.

Thirty returns is a small sample, so VaR is sometimes too low for the pair's true volatility and is then breached more
often. A logistic regression models this using the ratio of VaR to volatility over several horizons.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailgauge.datasets import open_datasets
from tailgauge.functions.money import HALF_A_CENT
from tailgauge.functions.windows import rolling_frame, pair_window, cumulative_frame
from tailgauge.market.returns import root_mean_square
from tailgauge.methodology import CONFIDENCE, TRAINING_CUTOFF
from tailgauge.models.regression import fit_linear_score
from tailgauge.risk.backtest import with_backtest_outcomes
from tailgauge.storage.scratch import materialize

CUSHIONS = ["week_cushion", "month_cushion", "past_cushion"]

# Cushion features are clipped at this many standard deviations; larger values make no further difference.
MAX_CUSHION = 4


def var_breach_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the VaR breach model and return each position's breach probability and actual outcome."""
    datasets = open_datasets(spark, data_dir)
    return predict_breaches(datasets.desk_positions, datasets.returns)


def predict_breaches(
    desk_positions: DataFrame, returns: DataFrame, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Train on outcomes known before `cutoff`, and score the dates on or after it.

    Falls back to the nominal 5% breach probability unless the training set contains both classes.
    """
    examples = materialize(_build_examples(desk_positions, returns))
    training_examples = examples.where(F.col("next_date") < cutoff)
    probability = F.lit(float(1 - CONFIDENCE))
    if training_examples.agg(F.bool_or("breach") & ~F.bool_and("breach")).first()[0]:
        logit = fit_linear_score(
            training_examples,
            [F.col(name) for name in CUSHIONS],
            F.col("breach"),
            "binomial",
        )
        probability = 1 / (1 + F.exp(-logit))
    return examples.where(F.col("date") >= cutoff).select(
        "date",
        "currency_pair",
        "desk",
        "breach",
        probability.alias("breach_probability"),
    )


def _build_examples(desk_positions: DataFrame, returns: DataFrame) -> DataFrame:
    """Return backtest rows with cushion features: the breach threshold divided by point-in-time volatility."""
    window = pair_window()
    frames = {
        "week": rolling_frame(window, 5),
        "month": rolling_frame(window, 20),
        "past": cumulative_frame(window),
    }
    volatilities = returns.withColumns(
        {horizon: root_mean_square(frame) for horizon, frame in frames.items()}
    )
    feature_cols = (
        _cushion(F.col(horizon)).alias(f"{horizon}_cushion") for horizon in frames
    )
    outcomes = with_backtest_outcomes(desk_positions, volatilities)
    return outcomes.select(
        "date", "currency_pair", "desk", "next_date", "breach", *feature_cols
    )


def _cushion(volatility: Column) -> Column:
    """Return the clipped breach threshold in standard deviations. Zero volatility yields `MAX_CUSHION`."""
    breach_threshold = (F.col("var_95_usd") + HALF_A_CENT) / F.abs("exposure_usd")
    return F.greatest(
        F.least(F.try_divide(breach_threshold, volatility), F.lit(MAX_CUSHION)),
        F.lit(-MAX_CUSHION),
    )
