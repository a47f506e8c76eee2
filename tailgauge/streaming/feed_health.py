"""Hourly ingestion metrics for the rates and positions feeds."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailgauge.functions.calendar import (
    parse_iso_date,
    utc_day,
    utc_day_of_millis,
    utc_hour,
)
from tailgauge.operators.expectations import Rule, violates_any
from tailgauge.rules import RAW_POSITION_RULES, RAW_RATE_RULES
from tailgauge.session import scoped_settings
from tailgauge.sources.feeds import watching
from tailgauge.storage.warehouse import open_tables
from tailgauge.streaming.flows import run_foreach_batch

SCHEMA = "feed string, window_start timestamp, row_count bigint, warned_rows bigint, late_rows bigint"
FEED_HOUR_KEYS = ["feed", "window_start"]


def stream_feed_health(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update and return each feed's hourly counts of ingested rows, rows with warnings and late rows.

    There is no watermark, because a row must count toward its hour however late it arrives. State stays small, at
    one row per feed and hour. Counts only increase, so the upsert treats the higher `row_count` as the newer record.
    """
    tables = open_tables(spark, warehouse)
    health_table = tables.table("feed_health", SCHEMA)
    one_state_store_per_core = {
        "spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism
    }
    with watching(spark, data_dir, files_per_batch) as source, scoped_settings(
        spark, one_state_store_per_core
    ):
        run_foreach_batch(
            compute_hourly_counts(source.rates(), source.positions()),
            lambda updates_df: health_table.upsert(
                updates_df, FEED_HOUR_KEYS, ["row_count"]
            ),
            tables.progress("feed_health", source.name),
            output_mode="update",
        )
    return health_table.read()


def compute_hourly_counts(
    raw_rates_df: DataFrame, raw_positions_df: DataFrame
) -> DataFrame:
    """Count rows per feed and UTC hour. A row is late if it was ingested after its business day ended."""
    latest_bar_day = F.array_max(F.transform("results.t", utc_day_of_millis))
    rates_df = _flag_arrivals("rates", raw_rates_df, RAW_RATE_RULES, latest_bar_day)
    positions_df = _flag_arrivals(
        "positions", raw_positions_df, RAW_POSITION_RULES, parse_iso_date(F.col("date"))
    )
    return (
        rates_df.unionByName(positions_df)
        .groupBy(*FEED_HOUR_KEYS)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if("is_warned").alias("warned_rows"),
            F.count_if("is_late").alias("late_rows"),
        )
    )


def _flag_arrivals(
    feed: str, df: DataFrame, rules: Sequence[Rule], business_day: Column
) -> DataFrame:
    return df.select(
        F.lit(feed).alias("feed"),
        utc_hour("ingestion_time").alias("window_start"),
        violates_any(rules, "warn").alias("is_warned"),
        (business_day < utc_day("ingestion_time")).alias("is_late"),
    )
