"""Historical stress tests that replay the full return history against each desk's latest book."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tailgauge.functions.money import HALF_A_CENT
from tailgauge.functions.quantiles import low_tail
from tailgauge.functions.windows import desk_window, rolling_frame
from tailgauge.methodology import LOOKBACK
from tailgauge.risk.books import load_book_and_returns, replay_scenarios
from tailgauge.storage.scratch import materialize

NUM_WORST_DAYS = 10
MIN_HEDGE_SCENARIOS = 30
HEDGE_TIE_TOLERANCE = 1e-9


def historical_stress_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every past trading day against each desk's latest positions, and list its ten worst days."""
    return find_worst_days(
        compute_desk_pnl(replay_scenarios(*load_book_and_returns(spark, data_dir)))
    )


def stressed_var(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the historical 30-day window with the highest Value-at-Risk (VaR) for each desk's latest positions."""
    return find_worst_windows(
        compute_desk_pnl(replay_scenarios(*load_book_and_returns(spark, data_dir)))
    )


def best_hedge_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each desk's minimum-variance hedge using a single trade in a pair it already holds."""
    return find_best_hedges(replay_scenarios(*load_book_and_returns(spark, data_dir)))


def compute_desk_pnl(scenarios: DataFrame) -> DataFrame:
    """Compute P&L per desk and scenario date."""
    return scenarios.groupBy("desk", "scenario_date").agg(
        F.sum(F.col("exposure_usd") * F.col("scenario_return")).alias("pnl_usd"),
        F.count("*").alias("priced_positions"),
    )


def find_worst_days(desk_pnl: DataFrame, num_days: int = NUM_WORST_DAYS) -> DataFrame:
    """Return each desk's `num_days` days with the lowest P&L, ranked from 1. Ties are broken by earliest date."""
    rank = F.row_number().over(
        Window.partitionBy("desk").orderBy("pnl_usd", "scenario_date")
    )
    ranked = desk_pnl.select(
        "desk", rank.alias("loss_rank"), "scenario_date", "pnl_usd", "priced_positions"
    )
    return ranked.where(F.col("loss_rank") <= num_days)


def find_worst_windows(
    desk_pnl: DataFrame, window_size: int = LOOKBACK.rows
) -> DataFrame:
    """Find each desk's rolling window with the highest VaR.

    Overlapping windows often tie because they share their worst days; the earliest one is reported.
    """
    rolling_window = rolling_frame(desk_window("scenario_date"), window_size)
    window_var = F.col("value")
    is_among_worst = F.col("greatest_value") - window_var <= HALF_A_CENT
    return (
        desk_pnl.select(
            "desk",
            F.lag("scenario_date", window_size - 1)
            .over(desk_window("scenario_date"))
            .alias("first_day"),
            F.col("scenario_date").alias("last_day"),
            F.sort_array(F.collect_list("pnl_usd").over(rolling_window)).alias(
                "results"
            ),
        )
        .where(F.col("first_day").isNotNull())
        .withColumn("value", F.abs(low_tail("results")))
        .withColumn(
            "greatest_value", F.max(window_var).over(Window.partitionBy("desk"))
        )
        .groupBy("desk")
        .agg(
            F.max(window_var).alias("stressed_var_usd"),
            F.min(F.when(is_among_worst, F.col("first_day"))).alias("window_start"),
            F.min(F.when(is_among_worst, F.col("last_day"))).alias("window_end"),
            F.max_by(window_var, "last_day").alias("recent_var_usd"),
        )
    )


def find_best_hedges(scenarios: DataFrame) -> DataFrame:
    """Regress each desk's P&L on each held pair's returns, and keep the pair that explains the most variance."""
    candidates = materialize(_compute_hedge_candidates(scenarios))
    best_reductions = candidates.groupBy("desk").agg(
        F.max("variance_reduction").alias("best_reduction")
    )
    return (
        candidates.join(best_reductions, "desk")
        .where(
            F.col("best_reduction") - F.col("variance_reduction") <= HEDGE_TIE_TOLERANCE
        )
        .groupBy("desk")
        .agg(
            F.min(
                F.struct("currency_pair", "hedge_exposure_usd", "variance_reduction")
            ).alias("hedge")
        )
        .select("desk", "hedge.*")
    )


def _center_desk_pnl(scenarios: DataFrame) -> DataFrame:
    """Mean-center each desk's P&L, keeping only desks with enough scenarios and non-constant P&L."""
    window = Window.partitionBy("desk")
    pnl = F.col("pnl_usd")
    centered_pnl = compute_desk_pnl(scenarios).select(
        "desk",
        "scenario_date",
        (pnl - F.avg(pnl).over(window)).alias("deviation"),
        F.count("*").over(window).alias("dates"),
        F.var_pop(pnl).over(window).alias("desk_variance"),
        (F.min(pnl).over(window) < F.max(pnl).over(window)).alias("varies"),
    )
    return centered_pnl.where(F.col("varies") & (F.col("dates") >= MIN_HEDGE_SCENARIOS))


def _compute_hedge_candidates(scenarios: DataFrame) -> DataFrame:
    """Compute the hedge exposure and variance reduction for each desk and pair.

    A pair's missing returns on the desk's dates count as 0. The formulas account for these zeros without adding rows.
    """
    scenario_return = F.col("scenario_return")
    coverage = F.col("present")
    covariance = F.col("covariance")
    min_return = F.col("lowest")
    max_return = F.col("highest")
    variance = coverage * (F.col("spread") + (1 - coverage) * F.col("mean") ** 2)
    return (
        scenarios.join(_center_desk_pnl(scenarios), ["desk", "scenario_date"])
        .groupBy("desk", "currency_pair")
        .agg(
            (F.count("*") / F.max("dates")).alias("present"),
            F.avg(scenario_return).alias("mean"),
            F.var_pop(scenario_return).alias("spread"),
            (F.sum(scenario_return * F.col("deviation")) / F.max("dates")).alias(
                "covariance"
            ),
            F.max("desk_variance").alias("desk_variance"),
            F.min(scenario_return).alias("lowest"),
            F.max(scenario_return).alias("highest"),
        )
        .where((min_return < max_return) | ((coverage < 1) & (min_return != 0)))
        .select(
            "desk",
            "currency_pair",
            (-covariance / variance).alias("hedge_exposure_usd"),
            F.try_divide(
                covariance * covariance, variance * F.col("desk_variance")
            ).alias("variance_reduction"),
        )
    )
