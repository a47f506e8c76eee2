"""Alerts for delivered closes that deviate implausibly from the previous day's close as of their ingestion time."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailgauge.functions.money import relative_change
from tailgauge.market.rates import CLOSE_PRECEDENCE, DELIVERY_KEY, close_versions
from tailgauge.methodology import IMPLAUSIBLE_MOVE
from tailgauge.operators.ordered import build_ordered_groups, lag_scan
from tailgauge.schemas import PAIR_DAY
from tailgauge.sources.feeds import watching
from tailgauge.storage.derived import compute_patch, get_start_dates, rows_since
from tailgauge.storage.scratch import materialize
from tailgauge.storage.warehouse import open_tables
from tailgauge.streaming.flows import run_foreach_batch
from tailgauge.streaming.state import refresh_from_state

DELIVERIES_SCHEMA = (
    "date date, currency_pair string, ingestion_time timestamp, source_file string, "
    "open decimal(18,6), close decimal(18,6)"
)
ALERTS_SCHEMA = (
    "date date, currency_pair string, ingestion_time timestamp, close decimal(18,6), "
    "prev_date date, prev_close decimal(18,6), move double"
)
PREVIOUS_DAY_KEYS = ["currency_pair", "prev_date"]


def stream_rate_jump_alerts(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Alert on each delivered close that differs by 15 percent or more from the previous day's close as of ingestion.

    All deliveries are kept in state, because an out-of-order delivery changes the as-of lookup for other deliveries.
    """
    tables = open_tables(spark, warehouse)
    deliveries = tables.table("jump_alerts_state", DELIVERIES_SCHEMA, by_month=True)
    alerts = tables.table("jump_alerts", ALERTS_SCHEMA)

    def build_patch(changed_keys: DataFrame) -> DataFrame:
        start_dates = get_start_dates(changed_keys)
        jumps = find_jumps(
            materialize(_get_relevant_deliveries(deliveries.read(), start_dates))
        )
        return compute_patch(
            rows_since(alerts.read(), start_dates),
            rows_since(jumps, start_dates),
            DELIVERY_KEY,
        )

    def process_batch(batch: DataFrame) -> None:
        deliveries.upsert(batch, DELIVERY_KEY, CLOSE_PRECEDENCE)
        refresh_from_state(alerts, DELIVERY_KEY, deliveries, find_jumps, build_patch)

    with watching(spark, data_dir, files_per_batch) as source:
        run_foreach_batch(
            close_versions(source.rates()),
            process_batch,
            tables.progress("jump_alerts", source.name),
        )
    return alerts.read()


def find_jumps(deliveries: DataFrame) -> DataFrame:
    """Return the price jump alerts for `deliveries`, which must be unique by date, pair and ingestion time.

    A close within the threshold of both the minimum and maximum close delivered for its previous day cannot be a
    jump. Only the few remaining candidates need the exact as-of lookup.
    """
    closes = deliveries.select(*DELIVERY_KEY, "close")
    previous_day = F.array_max(
        F.filter(
            "earlier_days", lambda day: day["first_seen"] <= F.col("ingestion_time")
        )
    )
    candidates = materialize(
        closes.join(_find_previous_day_candidates(closes).hint("merge"), PAIR_DAY)
        .withColumn("before", previous_day)
        .where(
            _is_price_jump(F.col("before.lowest"))
            | _is_price_jump(F.col("before.highest"))
        )
        .select(*closes.columns, F.col("before.date").alias("prev_date"))
    )
    previous_day_closes = closes.withColumnRenamed("date", "prev_date").join(
        candidates, PREVIOUS_DAY_KEYS, "semi"
    )
    # Previous-day deliveries have a null `date` here, so they sort before a candidate with the same ingestion time.
    timeline = candidates.unionByName(previous_day_closes, allowMissingColumns=True)
    is_candidate = F.col("date").isNotNull()
    prev_close = F.col("last_known.close")
    return (
        build_ordered_groups(timeline, PREVIOUS_DAY_KEYS, ["ingestion_time", "date"])
        .with_columns(
            last_known=lag_scan(
                F.when(~is_candidate, F.struct("ingestion_time", "close"))
            )
        )
        .rows()
        .where(is_candidate & (prev_close != 0) & _is_price_jump(prev_close))
        .select(
            "date",
            "currency_pair",
            "ingestion_time",
            "close",
            "prev_date",
            prev_close.alias("prev_close"),
            relative_change(F.col("close"), prev_close).cast("double").alias("move"),
        )
    )


def _get_relevant_deliveries(
    deliveries: DataFrame, start_dates: DataFrame
) -> DataFrame:
    """Return deliveries since each pair's start date, extended back to the last day known at their first ingestion."""
    day = F.col("date")
    ingestion_time = F.col("ingestion_time")
    affected = deliveries.join(start_dates, "currency_pair").where(
        day >= F.col("since")
    )
    first_arrivals = materialize(
        affected.groupBy(*start_dates.columns).agg(F.min(ingestion_time).alias("first"))
    )
    was_known = (day < F.col("since")) & (ingestion_time <= F.col("first"))
    lookback_start = F.coalesce(F.max(F.when(was_known, day)), F.min(day)).alias(
        "since"
    )
    lookback_starts = (
        deliveries.join(first_arrivals, "currency_pair")
        .groupBy("currency_pair")
        .agg(lookback_start)
    )
    return rows_since(deliveries, materialize(lookback_starts))


def _is_price_jump(prev_close: Column) -> Column:
    return F.abs(F.col("close") - prev_close) >= IMPLAUSIBLE_MOVE * F.abs(prev_close)


def _find_previous_day_candidates(closes: DataFrame) -> DataFrame:
    """For each pair and date, return the earlier days that could have been the latest one known at ingestion time.

    Usually the preceding day was first delivered no later than the current day, making it the only candidate.
    Otherwise the candidates extend back to the latest day that was. Each pair's array is bounded by the number
    of calendar days.
    """
    daily_stats = closes.groupBy(*PAIR_DAY).agg(
        F.min("ingestion_time").alias("first_seen"),
        F.min("close").alias("lowest"),
        F.max("close").alias("highest"),
    )
    sorted_days = F.sort_array(
        F.collect_list(F.struct("date", "first_seen", "lowest", "highest"))
    )

    def with_earlier_days(day: Column, index: Column) -> Column:
        def arrived_no_later(other: Column) -> Column:
            return other["first_seen"] <= day["first_seen"]

        days_desc = F.reverse(F.slice("days", 1, index))
        num_candidates = F.array_position(
            F.array_append(F.transform(days_desc, arrived_no_later), True), True
        ).cast("int")
        preceding = F.get("days", index - 1)
        candidates = F.when(arrived_no_later(preceding), F.array(preceding)).otherwise(
            F.slice(days_desc, 1, num_candidates)
        )
        return F.struct(day["date"].alias("date"), candidates.alias("earlier_days"))

    days_by_pair = daily_stats.groupBy("currency_pair").agg(sorted_days.alias("days"))
    return days_by_pair.select(
        "currency_pair", F.inline(F.transform("days", with_earlier_days))
    )
