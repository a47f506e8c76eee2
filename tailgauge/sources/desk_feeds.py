"""Quality checks for desk feeds. A missing or incorrect position file can understate VaR without failing any rule."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tailgauge.datasets import open_datasets
from tailgauge.functions.calendar import month_start, utc_day
from tailgauge.functions.money import apply_direction_sign
from tailgauge.functions.windows import unbounded_frame
from tailgauge.risk.positions import clean_position_lines
from tailgauge.schemas import DESK_PAIR_DAY
from tailgauge.sources.downloads import RUN_TIME, RUN_ZONE, get_run_date


def missing_desk_reports(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    zone: str = RUN_ZONE,
) -> DataFrame:
    """List the date ranges before the run date for which a desk has reported no valid position."""
    return find_feed_gaps(
        open_datasets(spark, data_dir).position_lines, get_run_date(run_time, zone)
    )


def position_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count, magnitude and delay of position restatements per desk and month."""
    return summarise_restatements(open_datasets(spark, data_dir).position_lines)


def find_feed_gaps(lines: DataFrame, run_date: date) -> DataFrame:
    """Find missing calendar days after each desk's first report. `is_ongoing` flags gaps that extend to `run_date`.

    Desk names are matched ignoring case and surrounding spaces. The output uses the spelling with the highest
    daily row count.
    """
    day = F.col("date")
    next_day = F.col("next_day")
    window = Window.partitionBy("folded").orderBy("date")
    daily_counts = (
        clean_position_lines(lines, DESK_PAIR_DAY)
        .where(day < run_date)
        .groupBy("desk", day)
        .count()
    )
    canonical_name = F.max(F.struct("count", "desk")).over(unbounded_frame(window))[
        "desk"
    ]
    return (
        daily_counts.withColumn("folded", F.lower(F.trim("desk")))
        .withColumns(
            {
                "next_day": F.lead(day, default=run_date).over(window),
                "desk": canonical_name,
            }
        )
        .select(
            "desk",
            F.date_add(day, 1).alias("from_date"),
            F.date_sub(next_day, 1).alias("to_date"),
            (F.datediff(next_day, day) - 1).alias("missing_days"),
            (next_day == run_date).alias("is_ongoing"),
        )
        .where(F.col("missing_days") > 0)
    )


def summarise_restatements(lines: DataFrame) -> DataFrame:
    """Summarise restatements: positions whose latest version differs from the original in direction or size.

    `largest_change` is the maximum relative change in signed size, ignoring positions whose original size is 0.
    """
    first, final = F.col("first"), F.col("final")

    def max_version_by(sort_key: Column) -> Column:
        reported_values = F.struct("direction", "position_size").alias("stated")
        signed_size = apply_direction_sign(F.col("position_size")).alias("amount")
        return F.max(
            F.struct(
                sort_key, "source_file", reported_values, signed_size, "ingestion_time"
            )
        )

    ingestion_micros = F.unix_micros("ingestion_time")
    is_restated = first["stated"] != final["stated"]
    delay_days = F.when(
        is_restated, F.datediff(utc_day(final["ingestion_time"]), "date")
    )
    return (
        clean_position_lines(lines, DESK_PAIR_DAY)
        .groupBy(*DESK_PAIR_DAY)
        .agg(
            max_version_by(-ingestion_micros).alias("first"),
            max_version_by(ingestion_micros).alias("final"),
        )
        .groupBy("desk", month_start("date").alias("month_start"))
        .agg(
            F.count("*").alias("position_count"),
            F.count_if(is_restated).alias("restated_count"),
            F.count_if(first["amount"] * final["amount"] < 0).alias("reversed_count"),
            F.max(
                F.abs(F.try_divide(final["amount"] - first["amount"], first["amount"]))
            ).alias("largest_change"),
            F.max(delay_days).alias("longest_delay_days"),
        )
    )
