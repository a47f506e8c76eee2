"""Incremental refresh of derived tables, recomputing only the rows affected by input changes."""

from collections.abc import Callable, Collection, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tailgauge.functions.calendar import month_start
from tailgauge.schemas import PAIR_DAY
from tailgauge.storage.scratch import materialize
from tailgauge.storage.snapshots import SnapshotTable


def get_input_versions(inputs: Sequence[SnapshotTable]) -> dict[str, int]:
    """Return the current version of each input table, which a derived table records as its basis."""
    return {table.name: table.version() for table in inputs}


def get_pending_changes(
    target: SnapshotTable, inputs: Sequence[SnapshotTable]
) -> DataFrame | None:
    """Return the (currency pair, date) keys changed in the inputs since the last refresh, or None if unknown."""
    processed = target.basis() or {}
    changes = [
        table.changed_since(processed[table.name]) if table.name in processed else None
        for table in inputs
    ]
    if any(df is None for df in changes):
        return None
    return reduce(DataFrame.union, (df.select(*PAIR_DAY) for df in changes))


def refresh_derived_table(
    target: SnapshotTable,
    keys: Sequence[str],
    inputs: Sequence[SnapshotTable],
    build_full: Callable[[], DataFrame],
    build_patch: Callable[[DataFrame], DataFrame],
) -> None:
    """Patch the target with `build_patch(changed keys)`, or rebuild it with `build_full` if the changes are unknown."""
    input_versions = get_input_versions(inputs)
    if target.basis() == input_versions:
        return
    changed_keys_df = get_pending_changes(target, inputs)
    if changed_keys_df is None:
        target.replace(build_full(), input_versions)
    else:
        target.patch(build_patch(changed_keys_df), keys, input_versions)


def get_start_dates(df: DataFrame, lookback_days: int = 0) -> DataFrame:
    """Return each currency pair's earliest date minus `lookback_days` as `since`. The result is materialized."""
    return materialize(
        df.groupBy("currency_pair").agg(
            F.date_sub(F.min("date"), lookback_days).alias("since")
        )
    )


def rows_since(df: DataFrame, start_dates_df: DataFrame) -> DataFrame:
    """Return the rows on or after each pair's date from `get_start_dates`.

    The scan skips data before the earliest start date.
    """
    recent_df = df.where(F.col("date") >= start_dates_df.agg(F.min("since")).scalar())
    return (
        recent_df.join(start_dates_df, "currency_pair")
        .where(F.col("date") >= F.col("since"))
        .select(*df.columns)
    )


def get_preceding_rows(
    df: DataFrame,
    start_dates_df: DataFrame,
    min_rows: int,
    series_keys: Sequence[str] = ("currency_pair",),
) -> DataFrame:
    """Return at least the last `min_rows` rows of each series before its pair's start date, regardless of age.

    Monthly row counts determine the lookback, which avoids sorting the full history.
    """
    history_df = df.join(start_dates_df, "currency_pair").where(
        F.col("date") < F.col("since")
    )
    later_months = (
        Window.partitionBy(*series_keys)
        .orderBy(F.desc("month"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    lookback_df = materialize(
        history_df.groupBy(*series_keys, "since", month_start("date").alias("month"))
        .count()
        .withColumn("found", F.zeroifnull(F.sum("count").over(later_months)))
        .where(F.col("found") < min_rows)
        .groupBy(*series_keys, "since")
        .agg(F.min("month").alias("reach"))
    )
    in_lookback = (F.col("date") >= F.col("reach")) & (F.col("date") < F.col("since"))
    return (
        df.join(lookback_df, list(series_keys)).where(in_lookback).select(*df.columns)
    )


def compute_patch(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    ignored_cols: Collection[str] = (),
) -> DataFrame:
    """Return the upserts and deletes that turn `old_df` into `new_df`, excluding `ignored_cols` from the comparison."""
    values = F.struct(
        *(
            name
            for name in new_df.columns
            if name not in keys and name not in ignored_cols
        )
    )
    return (
        new_df.withColumn("new", values)
        .join(old_df.select(*keys, values.alias("old")), list(keys), "full")
        .where(~F.col("new").eqNullSafe(F.col("old")))
        .select(*new_df.columns, F.isnull("new").alias("is_deleted"))
    )
