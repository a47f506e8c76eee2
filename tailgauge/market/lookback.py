"""Trailing returns used as each day's historical scenarios, and their tail percentiles.

A sliding window collects each day's scenarios into a small array. It reuses the partitioning and sort order from
the returns calculation, so a lookback needs no join, shuffle or row explosion.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailgauge.functions.quantiles import high_tail, low_tail
from tailgauge.functions.windows import rolling_frame, pair_window
from tailgauge.methodology import LOOKBACK, REPORTING_START, Lookback


def sorted_lookback_returns(return_col: str, lookback: Lookback = LOOKBACK) -> Column:
    """Collect the non-null values of `return_col` in each row's lookback window, sorted ascending."""
    # Nulls count towards the row limit, but `collect_list` drops them, so use NaN as a placeholder until after slicing.
    trailing_returns = collect_lookback(
        f"coalesce({return_col}, double('NaN'))", lookback
    )
    return F.sort_array(F.array_remove(trailing_returns, float("nan")))


def filter_to_lookback(
    returns: DataFrame, start_date: Column | date, lookback: Lookback = LOOKBACK
) -> DataFrame:
    """Drop rows too old to fall in the lookback window of any date on or after `start_date`."""
    return returns.where(F.col("date") >= F.date_sub(F.lit(start_date), lookback.days))


def with_tail_percentiles(
    returns: DataFrame,
    start_date: date = REPORTING_START,
    lookback: Lookback = LOOKBACK,
) -> DataFrame:
    """Return rows on or after `start_date`, with `sorted_returns` and the 5th and 95th percentiles.

    Earlier rows are still used as scenarios.
    """
    return (
        filter_to_lookback(returns, start_date, lookback)
        .withColumn("sorted_returns", sorted_lookback_returns("daily_return", lookback))
        .where(F.col("date") >= start_date)
        .withColumns(
            {
                "percentile_5": low_tail("sorted_returns"),
                "percentile_95": high_tail("sorted_returns"),
            }
        )
    )


def list_scenarios(
    returns: DataFrame,
    start_date: date = REPORTING_START,
    lookback: Lookback = LOOKBACK,
) -> DataFrame:
    """Return one row per date, pair and scenario from `start_date` onwards. `recency` 1 is the same-day return."""
    return (
        filter_to_lookback(returns, start_date, lookback)
        .withColumn(
            "scenarios", collect_lookback("struct(date, daily_return)", lookback)
        )
        .where(F.col("date") >= start_date)
        .select(
            "date",
            "currency_pair",
            F.posexplode_outer("scenarios").alias("place", "scenario"),
        )
        .select(
            "date",
            "currency_pair",
            F.col("scenario.date").alias("scenario_date"),
            (F.col("place") + 1).alias("recency"),
            F.col("scenario.daily_return").alias("scenario_return"),
        )
    )


def with_returns_by_age(returns: DataFrame, lookback: Lookback = LOOKBACK) -> DataFrame:
    """Add `returns_by_age`, an array where index n holds the scenario return from n days earlier, if any.

    Arrays for the same date are aligned across pairs, so portfolio scenario P&L is their element-wise weighted sum.
    """
    window = pair_window()
    gap_days = F.least(
        F.datediff("date", F.lag("date").over(window)) - 1, F.lit(lookback.days)
    )
    padded = F.array_append(
        F.array_repeat(F.lit(None).cast("double"), gap_days), F.col("daily_return")
    )
    returns_by_day = F.flatten(
        F.collect_list("padded").over(rolling_frame(window, lookback.rows))
    )
    returns_by_age = F.slice(F.reverse(returns_by_day), 1, lookback.days + 1)
    return (
        returns.withColumn("padded", padded)
        .withColumn("returns_by_age", returns_by_age)
        .drop("padded")
    )


def collect_lookback(sql_expr: str, lookback: Lookback = LOOKBACK) -> Column:
    """Collect `sql_expr` over each row's lookback window, newest first.

    The window is written in SQL because the DataFrame API cannot express a range frame in days over a date column.
    """
    window_sql = (
        f"PARTITION BY currency_pair ORDER BY date RANGE {lookback.days} PRECEDING"
    )
    return F.slice(
        F.reverse(F.expr(f"collect_list({sql_expr}) OVER ({window_sql})")),
        1,
        lookback.rows,
    )
