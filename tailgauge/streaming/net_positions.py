"""Streaming job that maintains firm-wide long, short and net positions from desk position records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailgauge import schemas
from tailgauge.functions.money import LONG, SHORT, total_size
from tailgauge.risk.positions import POSITION_PRECEDENCE, clean_position_lines
from tailgauge.sources.feeds import watching
from tailgauge.storage.warehouse import open_tables
from tailgauge.streaming.flows import run_foreach_batch
from tailgauge.streaming.state import refresh_by_pair_day

SCHEMA = "date date, currency_pair string, desk_count bigint, long_size double, short_size double, net_size double"


def stream_net_positions(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update firm-wide totals per date and pair as position records and corrections arrive.

    Affected pairs and dates are re-aggregated from the deduplicated records. Applying deltas would be cheaper,
    but it is not idempotent on batch replay and would leave floating-point error where a total should be 0.
    """
    tables = open_tables(spark, warehouse)
    state = tables.table("net_positions_state", schemas.POSITIONS, by_month=True)
    totals = tables.table("net_positions", SCHEMA, by_month=True)

    def process_batch(batch: DataFrame) -> None:
        state.upsert(
            clean_position_lines(batch, schemas.DESK_PAIR_DAY),
            schemas.DESK_PAIR_DAY,
            POSITION_PRECEDENCE,
        )
        refresh_by_pair_day(totals, schemas.PAIR_DAY, state, net_by_pair)

    with watching(spark, data_dir, files_per_batch) as source:
        run_foreach_batch(
            source.positions(),
            process_batch,
            tables.progress("net_positions", source.name),
        )
    return totals.read()


def net_by_pair(desk_positions: DataFrame) -> DataFrame:
    """Aggregate positions across desks by date and pair."""
    return (
        desk_positions.groupBy("date", "currency_pair")
        .agg(
            F.count("*").alias("desk_count"),
            total_size(LONG).alias("long_size"),
            total_size(SHORT).alias("short_size"),
        )
        .withColumn("net_size", F.col("long_size") - F.col("short_size"))
    )
