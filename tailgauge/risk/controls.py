"""Position controls: find positions missing from the fact table, flag invalid ones, and measure turnover."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailgauge.datasets import open_datasets
from tailgauge.functions.calendar import is_saturday, month_start
from tailgauge.functions.money import (
    FLAT,
    LONG,
    SHORT,
    is_open,
    apply_direction_sign,
    total_size,
)
from tailgauge.functions.windows import holding_window
from tailgauge.market.returns import is_valid_return, return_candidates
from tailgauge.methodology import REPORTING_START
from tailgauge.schemas import PAIR_DAY
from tailgauge.sources.instruments import load_valid_instruments

SIZE_BAND = Decimal("0.2")


def unpriced_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the positions that are silently dropped from the Value-at-Risk fact table, each with the reason."""
    data = open_datasets(spark, data_dir)
    return find_unpriced_positions(data.positions, data.closes)


def overwritten_desk_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the positions overwritten by another desk's because the deduplication key excludes the desk."""
    data = open_datasets(spark, data_dir)
    return summarize_overwritten_positions(data.desk_positions, data.positions)


def position_band_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check desk positions for a configured pair, a valid direction and a size within 20 percent of the base size."""
    return check_size_bands(
        open_datasets(spark, data_dir).desk_positions,
        load_valid_instruments(spark, data_dir),
    )


def position_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly turnover, direction reversals and flat days for each desk and pair."""
    return compute_monthly_turnover(open_datasets(spark, data_dir).desk_positions)


def find_unpriced_positions(
    positions: DataFrame, closes: DataFrame, start_date: date = REPORTING_START
) -> DataFrame:
    """Find positions on or after `start_date` with no matching return row, each with the first applicable reason."""
    day, is_valid = F.col("date"), F.col("is_valid")
    return_validity = return_candidates(closes).select(
        *PAIR_DAY, is_valid_return().alias("is_valid")
    )
    date_ranges = closes.groupBy("currency_pair").agg(
        F.min(day).alias("first_day"), F.max(day).alias("last_day")
    )
    reason = (
        F.when(F.col("first_day").isNull(), "unknown_pair")
        .when(~is_valid, "return_dropped")
        .when(is_saturday(day), "saturday")
        .when(~day.between(F.col("first_day"), F.col("last_day")), "outside_history")
        .otherwise("missing_rate")
    )
    return (
        positions.where(day >= start_date)
        .join(return_validity.hint("merge"), PAIR_DAY, "left")
        .where(~is_valid.eqNullSafe(True))
        .join(date_ranges, "currency_pair", "left")
        .select(
            "date",
            "currency_pair",
            "desk",
            "direction",
            "position_size",
            reason.alias("reason"),
        )
    )


def summarize_overwritten_positions(
    desk_positions: DataFrame, positions: DataFrame
) -> DataFrame:
    """Return one row per pair and day on which deduplication dropped other desks' positions."""
    retained_desks = positions.select(*PAIR_DAY, F.col("desk").alias("kept_desk"))
    return (
        desk_positions.join(retained_desks.hint("merge"), PAIR_DAY)
        .where(~F.col("desk").eqNullSafe(F.col("kept_desk")))
        .groupBy("date", "currency_pair", "kept_desk")
        .agg(
            F.count("*").alias("overwritten_desks"),
            total_size(LONG).alias("lost_long_size"),
            total_size(SHORT).alias("lost_short_size"),
        )
    )


def check_size_bands(
    desk_positions: DataFrame, instruments: DataFrame, tolerance: Decimal = SIZE_BAND
) -> DataFrame:
    """Return the positions that fail validation, with the first failed check as `finding`."""
    direction = F.col("direction")
    size = F.col("position_size")
    base_size = F.col("base_size")

    def compute_bound(factor: Decimal) -> Column:
        # Use decimal arithmetic when the base size fits the type, so a size exactly on a bound passes.
        return F.coalesce(
            (base_size.try_cast("decimal(32,15)") * factor).cast("double"),
            base_size * factor,
        )

    bands = instruments.withColumns(
        {
            "lowest": compute_bound(1 - tolerance),
            "highest": compute_bound(1 + tolerance),
        }
    )
    finding = (
        F.when(base_size.isNull(), "not_configured")
        .when(direction.isNull() | ~direction.isin(LONG, SHORT, FLAT), "bad_direction")
        .when(size.isNull(), "missing_size")
        .when(direction == FLAT, F.when(size != 0, "flat_with_size"))
        .when(size > F.col("highest"), "above_band")
        .when(size < F.col("lowest"), "below_band")
    )
    return (
        desk_positions.join(bands, "currency_pair", "left")
        .select(
            "date", "currency_pair", "desk", size, base_size, finding.alias("finding")
        )
        .where(F.col("finding").isNotNull())
    )


def compute_monthly_turnover(desk_positions: DataFrame) -> DataFrame:
    """Sum each holding's changes between consecutive valid rows by month, including across gaps and month ends."""
    window = holding_window()
    is_flat = F.col("direction") == FLAT
    signed_size = apply_direction_sign(F.col("position_size"))
    sign = apply_direction_sign(F.lit(1.0))
    changes = {
        "traded": F.abs(signed_size - F.lag(signed_size).over(window)),
        "is_reversal": sign * F.lag(sign).over(window) < 0,
    }
    return (
        desk_positions.where(is_flat | (is_open() & F.col("position_size").isNotNull()))
        .withColumns(changes)
        .groupBy("desk", "currency_pair", month_start("date").alias("month_start"))
        .agg(
            F.count("*").cast("int").alias("day_count"),
            F.count_if(is_flat).cast("int").alias("flat_days"),
            F.count_if("is_reversal").cast("int").alias("reversals"),
            F.zeroifnull(F.sum("traded")).alias("turnover"),
        )
    )
