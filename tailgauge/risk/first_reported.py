"""Point-in-time Value-at-Risk (VaR) as of the end of each day, alongside the final value after all corrections.

To avoid a day-by-day replay, each version of a close gets an end-of-day validity interval.
One sliding window per pair then selects the versions in effect on each day.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tailgauge.datasets import open_datasets
from tailgauge.functions.calendar import utc_day
from tailgauge.functions.money import value_at_risk_usd
from tailgauge.functions.quantiles import high_tail, low_tail
from tailgauge.market.rates import CLOSE_PRECEDENCE, close_versions
from tailgauge.methodology import LOOKBACK, REPORTING_START, Lookback
from tailgauge.operators.latest import get_latest_records
from tailgauge.risk.positions import POSITION_PRECEDENCE, clean_position_lines
from tailgauge.schemas import PAIR_DAY

# Sentinel for a row that has no return but still counts toward the lookback. Null marks a row to drop.
NO_RETURN = float("nan")


def var_as_first_reported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce each day's VaR using only data ingested by the end of that UTC day, alongside the final value."""
    datasets = open_datasets(spark, data_dir)
    first_var = compute_first_reported_var(
        datasets.position_lines, datasets.rate_documents
    )
    final_var = datasets.fact.select(
        *PAIR_DAY, F.col("var_95_usd").alias("final_var_95_usd")
    )
    return first_var.join(final_var.hint("merge"), PAIR_DAY, "left").select(
        *first_var.columns, "final_var_95_usd"
    )


def compute_first_reported_var(
    lines: DataFrame,
    rate_documents: DataFrame,
    start: date = REPORTING_START,
    lookback: Lookback = LOOKBACK,
) -> DataFrame:
    """Compute each fact row's position size, rate and VaR as known at the end of its own day."""
    day = F.col("date")
    on_time_lines = clean_position_lines(lines).where(
        (day >= start) & (utc_day("ingestion_time") <= day)
    )
    percentiles = _compute_tail_percentiles(
        _get_point_in_time_closes(_get_end_of_day_versions(rate_documents), lookback),
        lookback,
    )
    return (
        get_latest_records(on_time_lines, PAIR_DAY, POSITION_PRECEDENCE)
        .join(percentiles.hint("merge"), PAIR_DAY)
        .select(
            "date",
            "currency_pair",
            F.col("position_size").alias("first_position_size"),
            F.col("current_rate").alias("first_rate"),
            value_at_risk_usd(F.col("low_tail"), F.col("high_tail")).alias(
                "first_var_95_usd"
            ),
        )
    )


def _get_end_of_day_versions(rate_documents: DataFrame) -> DataFrame:
    """Return end-of-day close versions, each valid from `known_on` (inclusive) to `replaced_on` (exclusive).

    Each bar keeps at most one version per ingestion day, so downstream row counts per pair are bounded by date range.
    """
    versions = close_versions(rate_documents).withColumn(
        "known_on", F.greatest("date", utc_day("ingestion_time"))
    )
    replaced_on = F.lead("known_on").over(
        Window.partitionBy(*PAIR_DAY).orderBy("known_on")
    )
    return (
        get_latest_records(versions, [*PAIR_DAY, "known_on"], CLOSE_PRECEDENCE)
        .repartition("currency_pair")
        .select(*PAIR_DAY, "close", "known_on", replaced_on.alias("replaced_on"))
    )


def _get_point_in_time_closes(versions: DataFrame, lookback: Lookback) -> DataFrame:
    """Return the lookback `closes` and the preceding close (`before`) as known on each day whose bar arrived on time.

    Each version appears in the timeline twice: as `recent` on its own date, and as `aged` from the first day it is
    both known and outside the lookback. The latest aged version supplies the preceding close, regardless of its age.
    """
    day = F.col("day")
    close = F.col("close").cast("double").alias("close")
    null = F.lit(None)

    def is_not_superseded(replaced_on: Column) -> Column:
        return replaced_on.isNull() | (replaced_on > day)

    def is_effective(version: Column) -> Column:
        return (version["known_on"] <= day) & is_not_superseded(version["replaced_on"])

    recent = F.struct("known_on", "replaced_on", close)
    aged = F.struct("date", "known_on", close)
    aged_on = F.greatest("known_on", F.date_add("date", lookback.days + 1))
    timeline_entries = F.stack(
        F.lit(2), F.col("date"), recent, null, aged_on, null, aged
    )
    arrived_within_lookback = F.datediff("known_on", "date") <= lookback.days
    timeline_window = Window.partitionBy("currency_pair").orderBy(F.unix_date(day))
    return (
        versions.select("*", timeline_entries.alias("day", "recent", "aged"))
        .where(
            F.when(F.col("aged").isNull(), arrived_within_lookback).otherwise(
                is_not_superseded(F.col("replaced_on"))
            )
        )
        .select(
            "*",
            F.collect_list("recent")
            .over(timeline_window.rangeBetween(-lookback.days, 0))
            .alias("versions"),
            F.max("aged")
            .over(timeline_window.rangeBetween(Window.unboundedPreceding, 0))
            .alias("newest_aged"),
        )
        .where(F.col("recent.known_on") == day)
        .select(
            *PAIR_DAY,
            F.col("close").alias("current_rate"),
            F.filter("versions", is_effective)["close"].alias("closes"),
            F.col("newest_aged.close").alias("before"),
        )
    )


def _compute_tail_percentiles(
    point_in_time_closes: DataFrame, lookback: Lookback
) -> DataFrame:
    """Compute both tail percentiles of each day's lookback returns, dropping days whose own return is null."""

    def compute_return(prev_close: Column, close: Column) -> Column:
        return F.when(prev_close.isNull(), NO_RETURN).otherwise(
            F.try_divide(close - prev_close, prev_close)
        )

    prev_closes = F.slice(
        F.array_prepend("closes", F.col("before")), 1, F.size("closes")
    )
    returns = F.zip_with(prev_closes, "closes", compute_return)
    lookback_returns = F.slice(F.reverse(F.array_compact("returns")), 1, lookback.rows)
    # Explode a single-element array to stop Spark from re-evaluating the returns expression in the filter.
    return (
        point_in_time_closes.withColumn("returns", F.explode(F.array(returns)))
        .where(F.element_at("returns", -1).isNotNull())
        .withColumn("rising", F.sort_array(F.array_remove(lookback_returns, NO_RETURN)))
        .select(
            *PAIR_DAY,
            "current_rate",
            low_tail("rising").alias("low_tail"),
            high_tail("rising").alias("high_tail"),
        )
    )
