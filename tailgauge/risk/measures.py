"""Additional position risk measures, each reported alongside one-day historical Value-at-Risk (VaR).

All of them use windows over the per-pair history, so they need no shuffles beyond those of the fact table.
"""

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailgauge.datasets import open_datasets
from tailgauge.functions.money import select_adverse, is_open, value_at_risk_usd
from tailgauge.functions.quantiles import high_tail, low_tail
from tailgauge.functions.windows import pair_window
from tailgauge.market.lookback import sorted_lookback_returns
from tailgauge.market.volatility import with_ewma_volatility
from tailgauge.methodology import CONFIDENCE, Lookback
from tailgauge.risk.fact import compute_var_history

GRID_CONFIDENCES = (Decimal("0.950"), Decimal("0.975"), Decimal("0.990"))
GRID_LOOKBACKS = (
    Lookback(rows=30, days=35),
    Lookback(rows=60, days=70),
    Lookback(rows=250, days=292),
)
HOLDING_DAYS = 10

# The 95th percentile of the standard normal distribution.
Z_SCORE_95 = 1.644854


def expected_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean loss over the worst 5% of each open position's scenarios."""
    return compute_expected_shortfall(open_datasets(spark, data_dir).history)


def var_parameter_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total daily VaR over a grid of confidence levels and lookbacks for sensitivity analysis."""
    return compute_var_grid(open_datasets(spark, data_dir).history)


def ten_day_var(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ten-day VaR from overlapping historical returns, alongside one-day VaR scaled by sqrt(10)."""
    return compute_ten_day_var(open_datasets(spark, data_dir).history)


def ewma_var(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute VaR from exponentially weighted (EWMA) volatility, which reacts faster than the 30-day lookback."""
    return compute_ewma_var(open_datasets(spark, data_dir).history)


def filtered_historical_var(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute historical VaR with each scenario rescaled from its historical volatility to the current day's."""
    return compute_filtered_historical_var(open_datasets(spark, data_dir).history)


def compute_expected_shortfall(history: DataFrame) -> DataFrame:
    """Compute expected shortfall per open position. The tail size is 5% of the scenario count, rounded up."""
    tail_count = F.col("tail_count")
    tail_mean = F.col("tail_mean_return")
    returns_worst_first = select_adverse(
        F.col("sorted_returns"), F.reverse("sorted_returns")
    )
    tail_sum = F.aggregate(
        F.slice(returns_worst_first, 1, tail_count), F.lit(0.0), lambda acc, x: acc + x
    )
    return (
        compute_var_history(history)
        .where(is_open())
        .withColumn(
            "tail_count",
            F.ceil(F.size("sorted_returns") * (1 - CONFIDENCE)).cast("int"),
        )
        .withColumn("tail_mean_return", F.try_divide(tail_sum, tail_count))
        .select(
            "date",
            "currency_pair",
            "var_95_usd",
            tail_count,
            tail_mean,
            value_at_risk_usd(tail_mean, tail_mean).alias("shortfall_usd"),
        )
    )


def compute_var_grid(
    history: DataFrame,
    confidences: Sequence[Decimal] = GRID_CONFIDENCES,
    lookbacks: Sequence[Lookback] = GRID_LOOKBACKS,
) -> DataFrame:
    """Compute VaR for all combinations in one pass. Each lookback is sorted once for all confidence levels."""
    scenarios = (
        F.struct(
            F.lit(lookback.rows).alias("lookback_rows"),
            sorted_lookback_returns("daily_return", lookback).alias("rising"),
        )
        for lookback in lookbacks
    )
    confidence = F.col("confidence")
    var_usd = value_at_risk_usd(
        low_tail("rising", confidence), high_tail("rising", confidence)
    )
    return (
        compute_var_history(history.withColumn("scenarios", F.array(*scenarios)))
        .select("*", F.inline_outer("scenarios"))
        .withColumn(
            "confidence",
            F.explode(F.lit(list(confidences)).cast("array<decimal(4,3)>")),
        )
        .withColumn("at_risk", var_usd)
        .groupBy("date", "confidence", "lookback_rows")
        .agg(
            F.sum("at_risk").alias("var_usd"),
            F.count("at_risk").alias("position_count"),
        )
    )


def compute_ten_day_var(history: DataFrame) -> DataFrame:
    """Compute ten-day VaR over the default lookback. Returns use a ten-row lag, regardless of date gaps."""
    lagged_close = F.lag("close_rate", HOLDING_DAYS).over(pair_window())
    ten_day_return = F.try_divide(
        (F.col("close_rate") - lagged_close).cast("double"), lagged_close.cast("double")
    )
    ten_day_history = history.withColumn("move", ten_day_return).withColumn(
        "moves", sorted_lookback_returns("move")
    )
    return compute_var_history(ten_day_history).select(
        "date",
        "currency_pair",
        value_at_risk_usd(low_tail("moves"), high_tail("moves")).alias("var_10d_usd"),
        (F.col("var_95_usd") * math.sqrt(HOLDING_DAYS)).alias("scaled_var_usd"),
    )


def compute_ewma_var(history: DataFrame) -> DataFrame:
    """Compute parametric VaR assuming normal returns with EWMA volatility, so longs and shorts use the same shock."""
    shock = Z_SCORE_95 * F.col("ewma_volatility")
    return compute_var_history(with_ewma_volatility(history)).select(
        "date",
        "currency_pair",
        "var_95_usd",
        "ewma_volatility",
        value_at_risk_usd(shock, shock).alias("ewma_var_usd"),
    )


def compute_filtered_historical_var(history: DataFrame) -> DataFrame:
    """Compute filtered historical VaR, which reacts as fast as EWMA but keeps empirical tails (Hull and White, 1998).

    `surprise` is the return standardized by the previous day's volatility, or null if that volatility was 0.
    """
    volatility = F.col("ewma_volatility")
    standardized_history = (
        with_ewma_volatility(history)
        .withColumn(
            "surprise",
            F.try_divide("daily_return", F.lag(volatility).over(pair_window())),
        )
        .withColumn("surprises", sorted_lookback_returns("surprise"))
    )
    var_usd = value_at_risk_usd(
        volatility * low_tail("surprises"), volatility * high_tail("surprises")
    )
    return compute_var_history(standardized_history).select(
        "date", "currency_pair", "var_95_usd", var_usd.alias("filtered_var_usd")
    )
