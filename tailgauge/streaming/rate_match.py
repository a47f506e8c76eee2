"""Measure the delay between the arrival of each position and the rate for its date.

A stream-stream outer join would need a watermark, which drops late rows and delays the last unmatched ones.
It would also join every position to every poll of its rate. Instead, arrivals from both feeds are stored in one
timeline per pair and day, and each position is matched to a rate with a forward as-of lookup.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailgauge.functions.calendar import MICROS_PER_HOUR, MICROS_PER_SECOND
from tailgauge.market.rates import bar_versions
from tailgauge.operators.ordered import build_ordered_groups, lag_scan
from tailgauge.risk.positions import clean_position_lines
from tailgauge.schemas import DESK_PAIR_DAY, PAIR_DAY
from tailgauge.sources.feeds import watching
from tailgauge.storage.warehouse import open_tables
from tailgauge.streaming.flows import run_foreach_batch
from tailgauge.streaming.state import refresh_by_pair_day

MATCH_WINDOW_HOURS = 48

ARRIVALS_SCHEMA = (
    "date date, currency_pair string, desk string, ingestion_time timestamp"
)
MATCHES_SCHEMA = "date date, currency_pair string, desk string, position_time timestamp, rate_time timestamp, wait_seconds bigint"


def stream_position_rate_match(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Match each position delivery to the earliest close for its date that arrived within 48 hours of it."""
    tables = open_tables(spark, warehouse)
    arrivals = tables.table("rate_matches_state", ARRIVALS_SCHEMA, by_month=True)
    matches = tables.table("rate_matches", MATCHES_SCHEMA, by_month=True)

    def process_batch(batch: DataFrame) -> None:
        arrivals.upsert(batch, [*DESK_PAIR_DAY, "ingestion_time"], precedence=[])
        refresh_by_pair_day(
            matches, [*DESK_PAIR_DAY, "position_time"], arrivals, match_arrivals
        )

    with watching(spark, data_dir, files_per_batch) as source:
        run_foreach_batch(
            extract_arrivals(source.rates(), source.positions()),
            process_batch,
            tables.progress("rate_matches", source.name),
        )
    return matches.read()


def extract_arrivals(rate_documents: DataFrame, position_lines: DataFrame) -> DataFrame:
    """Return the ingestion time of each position and close. Close rows have a null desk."""
    positions = clean_position_lines(position_lines, DESK_PAIR_DAY).select(
        "date", "currency_pair", "desk", "ingestion_time"
    )
    closes = (
        bar_versions(rate_documents, ["close"])
        .where(F.col("close").isNotNull())
        .select(*PAIR_DAY, "ingestion_time")
    )
    return positions.unionByName(closes, allowMissingColumns=True)


def match_arrivals(
    distinct_arrivals: DataFrame, hours: int = MATCH_WINDOW_HOURS
) -> DataFrame:
    """Return one row per position arrival, matched to the earliest close within `hours` of it, if any.

    The timeline is scanned in descending time order, with each position placed at the start of its match window and
    after any close with that timestamp. The last close scanned is then the earliest at or after the window start.
    """
    window_micros = hours * MICROS_PER_HOUR
    is_close = F.col("desk").isNull()
    negated_micros = -F.unix_micros("ingestion_time")
    timeline = distinct_arrivals.withColumn(
        "place", negated_micros + F.when(is_close, 0).otherwise(window_micros)
    )
    wait_micros = negated_micros - F.col("next_close")
    wait_seconds = F.floor(F.greatest(wait_micros, F.lit(0)) / MICROS_PER_SECOND)
    return (
        build_ordered_groups(timeline, PAIR_DAY, ["place", "desk"])
        .with_columns(next_close=lag_scan(F.when(is_close, negated_micros)))
        .rows()
        .where(~is_close)
        .select(
            "date",
            "currency_pair",
            "desk",
            F.col("ingestion_time").alias("position_time"),
            F.when(
                wait_micros <= window_micros, F.timestamp_micros(-F.col("next_close"))
            ).alias("rate_time"),
            F.when(wait_micros <= window_micros, wait_seconds).alias("wait_seconds"),
        )
    )
