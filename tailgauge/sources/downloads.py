"""Download planning for the rate vendor. Plans list endpoints and landing files; no requests are sent."""

from datetime import UTC, date, datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailgauge.datasets import open_datasets
from tailgauge.functions.calendar import (
    is_saturday,
    trading_day_from_number,
    trading_day_number,
)
from tailgauge.functions.windows import pair_window, unbounded_frame
from tailgauge.methodology import REPORTING_START
from tailgauge.sources.instruments import load_valid_instruments

# Templates for the vendor endpoint and the landing file name, formatted with the pair, start date and end date.
ENDPOINT = "/v2/aggs/ticker/C:%s/range/1/day/%s/%s"
LANDING_FILE = "%s_%s_%s.json"

# A fixed default keeps plans reproducible. The CLI passes the current time instead.
RUN_TIME = datetime(2025, 12, 15, 23, tzinfo=UTC)
RUN_ZONE = "Europe/Madrid"


def rate_pull_plan(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    zone: str = RUN_ZONE,
) -> DataFrame:
    """Plan the next rate download: one request per configured pair, from the latest stored date to the run date."""
    instruments = load_valid_instruments(spark, data_dir)
    return plan_pull(
        instruments,
        open_datasets(spark, data_dir).newest_rate_date,
        get_run_date(run_time, zone),
    )


def pair_backfill_plan(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    zone: str = RUN_ZONE,
) -> DataFrame:
    """Plan one download for each gap in a configured pair's closes, since the daily pull never backfills."""
    instruments = load_valid_instruments(spark, data_dir)
    return plan_backfill(
        instruments, open_datasets(spark, data_dir).closes, get_run_date(run_time, zone)
    )


def get_run_date(run_time: datetime, zone: str) -> date:
    """Return the local date of `run_time` in the given time zone."""
    if run_time.tzinfo is None:
        raise ValueError("the run time needs a UTC offset")
    return run_time.astimezone(ZoneInfo(zone)).date()


def plan_pull(
    instruments: DataFrame,
    watermark: Column,
    until: date,
    start_date: date = REPORTING_START,
) -> DataFrame:
    """Plan one request per instrument, starting on the latest date across all pairs because its bar was incomplete."""
    ranges = instruments.select(
        "currency_pair",
        F.coalesce(watermark, F.lit(start_date)).alias("from_date"),
        F.lit(until).alias("to_date"),
    )
    return ranges.withColumns(
        {
            "endpoint": _format_request_template(ENDPOINT),
            "landing_file": _format_request_template(LANDING_FILE),
        }
    )


def plan_backfill(
    instruments: DataFrame,
    closes: DataFrame,
    until: date,
    start_date: date = REPORTING_START,
) -> DataFrame:
    """Return each range of trading days without a close, from a pair's first bar (or `start_date`) through `until`.

    Gaps are detected as jumps in the trading day number, which avoids generating a calendar. A sentinel row for
    the day after `until` terminates any trailing gap.
    """
    day, window = F.col("date"), pair_window()
    bars = closes.join(instruments, "currency_pair", "semi").select(
        "currency_pair",
        day,
        day.alias("bar_date"),
        (F.col("close").isNotNull() & (day <= until) & ~is_saturday(day)).alias(
            "is_there"
        ),
    )
    sentinels = instruments.select(
        "currency_pair",
        F.lit(until + timedelta(days=1)).alias("date"),
        F.lit(True).alias("is_there"),
    )
    actual = trading_day_number(day)
    expected = F.col("expected")
    return (
        bars.unionByName(sentinels, allowMissingColumns=True)
        .withColumn(
            "start",
            F.coalesce(
                F.min("bar_date").over(unbounded_frame(window)), F.lit(start_date)
            ),
        )
        .where("is_there")
        .withColumn(
            "expected",
            F.coalesce(F.lag(actual).over(window) + 1, trading_day_number("start")),
        )
        .where(expected < actual)
        .select(
            "currency_pair",
            trading_day_from_number(expected).alias("from_date"),
            trading_day_from_number(actual - 1).alias("to_date"),
            (actual - expected).alias("missing_days"),
        )
        .withColumn("landing_file", _format_request_template(LANDING_FILE))
    )


def _format_request_template(template: str) -> Column:
    date_strings = (F.col(name).cast("string") for name in ("from_date", "to_date"))
    return F.format_string(template, "currency_pair", *date_strings)
