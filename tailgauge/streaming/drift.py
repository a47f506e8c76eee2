"""Schema drift detection during ingestion, so that renamed or retyped fields don't silently become nulls."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailgauge.session import run_in_parallel
from tailgauge.sources.feeds import Source
from tailgauge.sources.inference import count_values
from tailgauge.sources.rescue import MALFORMED, rescue_files
from tailgauge.storage.scratch import materialize
from tailgauge.storage.snapshots import SnapshotTable
from tailgauge.storage.warehouse import Tables
from tailgauge.streaming.flows import run_foreach_batch_with_id

SHAPE_KEYS = ["feed", "path", "json_type"]


def record_schema_drift(tables: Tables, source: Source, run_number: int) -> None:
    """Append the values in new source files that don't fit the declared schemas, plus counts by path and JSON type."""

    def process_batch(files_df: DataFrame, batch_id: int) -> None:
        def append_once(
            table: SnapshotTable, build_df: Callable[[], DataFrame]
        ) -> None:
            last_batch_ids = table.basis() or {}
            if batch_id > last_batch_ids.get(source.name, -1):
                table.append(
                    build_df().select(F.lit(run_number).alias("run"), "*"),
                    last_batch_ids | {source.name: batch_id},
                )

        steps = (
            lambda: materialize(rescue_files(files_df)),
            lambda: count_values(files_df),
        )
        rescued_df, value_counts_df = run_in_parallel(tables.spark, *steps)
        append_once(tables.rescued_values, lambda: rescued_df)
        append_once(
            tables.feed_shapes, lambda: _count_shapes(value_counts_df, rescued_df)
        )

    run_foreach_batch_with_id(
        source.texts(), process_batch, tables.progress("feed_shapes", source.name)
    )


def schema_drift(tables: Tables) -> DataFrame:
    """Return each run's counts and status (new, present or absent) for every path and type seen up to that run."""
    counts_df = tables.feed_shapes.read()
    run, first_run = F.col("run"), F.col("first_run")
    expected_df = (
        counts_df.groupBy(*SHAPE_KEYS)
        .agg(F.min(run).alias("first_run"))
        .withColumn("run", F.explode(F.sequence(first_run, F.lit(tables.last_run()))))
    )
    totals = (
        F.zeroifnull(F.sum(name)).alias(name)
        for name in ("value_count", "rescued_count")
    )
    status = (
        F.when(run == F.max(first_run), "new")
        .when(F.sum("value_count") > 0, "present")
        .otherwise("absent")
    )
    combined_df = expected_df.unionByName(counts_df, allowMissingColumns=True)
    return combined_df.groupBy("run", *SHAPE_KEYS).agg(*totals, status.alias("status"))


def _count_shapes(value_counts_df: DataFrame, rescued_df: DataFrame) -> DataFrame:
    """Count total and rescued values by feed, path and JSON type.

    A malformed record has no parsed values, so the record itself counts as one value.
    """
    malformed_count = (F.col("reason") == MALFORMED).cast("long").alias("copies")
    rescued_counts_df = rescued_df.select(
        *SHAPE_KEYS, malformed_count, F.lit(1).alias("rescued")
    )
    return (
        rescued_counts_df.union(value_counts_df.select(*SHAPE_KEYS, "copies", F.lit(0)))
        .groupBy(*SHAPE_KEYS)
        .agg(
            F.sum("copies").alias("value_count"),
            F.sum("rescued").alias("rescued_count"),
        )
    )
