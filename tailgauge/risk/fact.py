"""One-day 95% Value-at-Risk (VaR) per position, by historical simulation.

With one position per pair and day, positions are joined to the rates first, so the return, lookback and volatility
windows share one shuffle. At desk grain there can be many positions per pair and day, so tail percentiles are
computed before the join. In both cases return rows include the day's close, which avoids a separate join to rates.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailgauge.functions.money import (
    zero_unless_open,
    in_usd,
    apply_direction_sign,
    value_at_risk,
)
from tailgauge.functions.windows import holding_window, pair_window, unbounded_frame
from tailgauge.market.lookback import with_tail_percentiles, filter_to_lookback
from tailgauge.market.returns import rolling_volatility
from tailgauge.methodology import LOOKBACK, REPORTING_START, Lookback
from tailgauge.operators.joins import left_join_by_series
from tailgauge.risk.positions import get_latest_positions, clean_position_lines
from tailgauge.schemas import PAIR_DAY
from tailgauge.storage.scratch import materialize, materialize_with_metric

FACT_COLUMNS = [
    "date",
    "currency_pair",
    "desk",
    "position_size",
    "direction",
    "percentile_5",
    "percentile_95",
    "var_95_base_currency",
    "var_95_usd",
    "volatility_30d",
    "current_rate",
]

# Columns that can be computed without the position history that rolling volatility requires.
VALUED_COLUMNS = (
    *(name for name in FACT_COLUMNS if name != "volatility_30d"),
    "exposure_usd",
    "sorted_returns",
)


def with_positions(market_data: DataFrame, positions: DataFrame) -> DataFrame:
    """Left join positions to closes or returns by pair and day. `is_held` is true where a position exists.

    Returns joined with positions form a pair's "history". Days without a position are kept as scenarios.
    """
    held_positions = positions.select(
        *PAIR_DAY, "desk", "direction", "position_size", F.lit(True).alias("is_held")
    )
    return left_join_by_series(market_data, held_positions, "currency_pair", "date")


def compute_var_history(
    history: DataFrame, start: date = REPORTING_START, lookback: Lookback = LOOKBACK
) -> DataFrame:
    """Return the days with a position from `start` onward, with tail percentiles, rate, VaR and exposure.

    Extra columns pass through so that jobs can add their own measures. Spark prunes the unused ones.
    """
    return _with_var_and_exposure(
        with_tail_percentiles(history, start, lookback).where("is_held")
    )


def compute_position_var(
    positions: DataFrame,
    returns: DataFrame,
    start: date = REPORTING_START,
    lookback: Lookback = LOOKBACK,
) -> DataFrame:
    """Like `compute_var_history`, for any number of positions per pair and day. Drop those without a return row."""
    # Force a sort-merge join: Spark underestimates the bar count as the document count and might broadcast the bars.
    return _with_var_and_exposure(
        positions.join(
            with_tail_percentiles(returns, start, lookback).hint("merge"), PAIR_DAY
        )
    )


def compute_latest_var(
    lines: DataFrame, returns: DataFrame, keys: Sequence[str] = PAIR_DAY
) -> DataFrame:
    """Compute and materialize position VaR from raw lines, for the latest date on which a position has a return.

    That date is derived from the keys alone, in the same pass that collects one lookback per pair. Only that date's
    lines are then deduplicated and valued; the rest are skipped at scan time.
    """
    day, last_held = F.col("date"), F.col("last_held")
    held_days = (
        clean_position_lines(lines, keys)
        .groupBy("currency_pair")
        .agg(F.collect_set(day).alias("held_days"))
    )
    day_if_held = F.when(F.array_contains("held_days", day), day)
    flagged_returns = (
        returns.join(held_days.hint("merge"), "currency_pair")
        .withColumn("last_held", day_if_held)
        .drop("held_days")
    )
    lookback_returns = filter_to_lookback(
        flagged_returns.withColumn(
            "last_held", F.max(last_held).over(unbounded_frame(pair_window()))
        ),
        last_held,
    )
    percentiles, latest_date = materialize_with_metric(
        with_tail_percentiles(lookback_returns).where(day == last_held), F.max(day)
    )
    positions = get_latest_positions(
        lines.where(day == (latest_date or REPORTING_START).isoformat()), keys
    )
    return materialize(
        _with_var_and_exposure(
            positions.join(percentiles.hint("merge"), PAIR_DAY)
        ).select(*VALUED_COLUMNS)
    )


def build_fact(
    history: DataFrame, start: date = REPORTING_START, lookback: Lookback = LOOKBACK
) -> DataFrame:
    """Build the fact table by pair and day. Volatility uses the pair's last 30 fact rows (days with a position)."""
    var_history = compute_var_history(history, start, lookback)
    return var_history.withColumn(
        "volatility_30d", rolling_volatility(pair_window())
    ).select(*FACT_COLUMNS)


def build_desk_fact(
    desk_positions: DataFrame,
    returns: DataFrame,
    start: date = REPORTING_START,
    lookback: Lookback = LOOKBACK,
) -> DataFrame:
    """Build the fact table by desk, pair and day, with signed exposure. Volatility uses the holding's last 30 rows."""
    return (
        compute_position_var(desk_positions, returns, start, lookback)
        .withColumn("volatility_30d", rolling_volatility(holding_window()))
        .select(*FACT_COLUMNS, "exposure_usd")
    )


def filter_exposed(position_var: DataFrame) -> DataFrame:
    """Keep positions with non-null, non-zero exposure."""
    return position_var.where(F.col("exposure_usd") != 0)


def _with_var_and_exposure(positions: DataFrame) -> DataFrame:
    var_base = value_at_risk(F.col("percentile_5"), F.col("percentile_95"))
    return positions.withColumns(
        {
            "current_rate": F.col("close_rate"),
            "var_95_base_currency": zero_unless_open(var_base),
            "var_95_usd": zero_unless_open(in_usd(var_base, "close_rate")),
            "exposure_usd": apply_direction_sign(
                in_usd(F.col("position_size"), "close_rate")
            ),
        }
    )
