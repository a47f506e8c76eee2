"""Backtest Value-at-Risk against each position's profit and loss (P&L) on the next trading day."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailgauge.datasets import open_datasets
from tailgauge.functions.money import HALF_A_CENT
from tailgauge.functions.windows import (
    desk_window,
    holding_window,
    pair_window,
    cumulative_frame,
)
from tailgauge.methodology import CONFIDENCE
from tailgauge.risk.fact import filter_exposed, compute_position_var

# The 95th percentile of the chi-squared distribution with one degree of freedom.
KUPIEC_CRITICAL_VALUE = 3.841


def var_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's Value-at-Risk with the position's P&L on the next trading day."""
    data = open_datasets(spark, data_dir)
    outcomes = with_backtest_outcomes(data.desk_positions, data.returns)
    return outcomes.select(
        "date", "currency_pair", "desk", "next_date", "var_95_usd", "pnl_usd", "breach"
    )


def var_coverage_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the Value-at-Risk breach rate of each desk and pair is consistent with the confidence level."""
    return run_kupiec_test(var_backtest(spark, data_dir))


def desk_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each desk's daily P&L, cumulative P&L and drawdown from its running peak."""
    return compute_drawdowns(var_backtest(spark, data_dir))


def with_next_return(returns: DataFrame) -> DataFrame:
    """Add `next_date` and `next_return` from the pair's next row, regardless of gaps between dates."""
    window = pair_window()
    return returns.withColumns(
        {
            "next_date": F.lead("date").over(window),
            "next_return": F.lead("daily_return").over(window),
        }
    )


def is_breach(pnl: Column, value_at_risk: Column) -> Column:
    """Return whether the loss exceeds Value-at-Risk by more than half a cent."""
    return -pnl - value_at_risk > HALF_A_CENT


def with_backtest_outcomes(desk_positions: DataFrame, returns: DataFrame) -> DataFrame:
    """Return exposed positions that have a Value-at-Risk and a next return, with `next_date`, `pnl_usd` and `breach`."""
    value_at_risk = F.col("var_95_usd")
    pnl = F.col("exposure_usd") * F.col("next_return")
    return (
        filter_exposed(compute_position_var(desk_positions, with_next_return(returns)))
        .where(value_at_risk.isNotNull() & F.col("next_return").isNotNull())
        .withColumns({"pnl_usd": pnl, "breach": is_breach(pnl, value_at_risk)})
    )


def run_kupiec_test(backtest: DataFrame) -> DataFrame:
    """Run Kupiec's proportion-of-failures test for each holding, and find its longest streak of breaches."""
    observations = F.col("observations")
    breaches = F.col("breaches")

    def log_ratio_term(count: Column, expected_rate: Decimal) -> Column:
        # Use decimal arithmetic so the term is exactly 0 when the observed count equals the expected count.
        expected = (observations * expected_rate).cast("double")
        return F.when(count > 0, count * F.ln(count / expected)).otherwise(0.0)

    breach_rate = breaches / observations
    likelihood_ratio = 2 * (
        log_ratio_term(breaches, 1 - CONFIDENCE)
        + log_ratio_term(observations - breaches, CONFIDENCE)
    )
    verdict = (
        F.when(likelihood_ratio <= KUPIEC_CRITICAL_VALUE, "ok")
        .when(breach_rate > 1 - CONFIDENCE, "too_many")
        .otherwise("too_few")
    )
    # Gaps and islands: each non-breach day starts a group that includes the consecutive breaches after it.
    streak_id = F.count_if(~F.col("breach")).over(cumulative_frame(holding_window()))
    return (
        backtest.withColumn("spell", streak_id)
        .groupBy("desk", "currency_pair", "spell")
        .agg(F.count("*").alias("days"), F.count_if("breach").alias("run"))
        .groupBy("desk", "currency_pair")
        .agg(
            F.sum("days").alias("observations"),
            F.sum("run").alias("breaches"),
            F.max("run").alias("longest"),
        )
        .select(
            "desk",
            "currency_pair",
            "observations",
            "breaches",
            breach_rate.alias("breach_rate"),
            likelihood_ratio.alias("likelihood_ratio"),
            verdict.alias("verdict"),
            F.col("longest").cast("int").alias("longest_breach_run"),
        )
    )


def compute_drawdowns(backtest: DataFrame) -> DataFrame:
    """Compute the drawdown for each desk and day with P&L. The peak starts at 0, so an initial loss also counts."""
    cumulative_window = cumulative_frame(desk_window())
    return (
        backtest.groupBy("desk", F.col("next_date").alias("date"))
        .agg(F.sum("pnl_usd").alias("pnl_usd"))
        .withColumn("cumulative_pnl_usd", F.sum("pnl_usd").over(cumulative_window))
        .withColumn(
            "peak_pnl_usd",
            F.greatest(F.max("cumulative_pnl_usd").over(cumulative_window), F.lit(0.0)),
        )
        .withColumn("drawdown_usd", F.col("peak_pnl_usd") - F.col("cumulative_pnl_usd"))
    )
