"""Helpers for writing streams to stored tables through the Parquet file sink or `foreachBatch`."""

import json
from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tailgauge.operators.expectations import (
    Rule,
    RuleMetrics,
    apply_expectations,
    parse_rule_metrics,
)
from tailgauge.storage import files

REPORT_INTERVAL_SECONDS = 2
_OBSERVATION_NAME = "quality"


def run_append_stream(
    stream_df: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    rules: Sequence[Rule] = (),
) -> list[RuleMetrics]:
    """Append the available rows to a Parquet folder exactly once and return their data quality metrics."""
    validated_df = (
        apply_expectations(stream_df, rules, _OBSERVATION_NAME) if rules else stream_df
    )
    query = _start_query(
        validated_df.writeStream.format("parquet").options(
            path=output_dir, compression=files.CODEC
        ),
        checkpoint_dir,
    )
    metrics_by_batch, terminated = {}, False
    try:
        # Spark retains only the last 100 progress updates, so poll for them while the query runs.
        while not terminated:
            terminated = query.awaitTermination(REPORT_INTERVAL_SECONDS)
            for progress in query.recentProgress if rules else ():
                if _OBSERVATION_NAME in progress.observedMetrics:
                    metrics_by_batch[progress.batchId] = Counter(
                        progress.observedMetrics[_OBSERVATION_NAME].asDict()
                    )
    finally:
        query.stop()
    return parse_rule_metrics(rules, sum(metrics_by_batch.values(), Counter()))


def run_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], object],
    checkpoint_dir: str,
    output_mode: str = "append",
) -> None:
    """Call `process_batch` on each available micro-batch.

    An interrupted batch is replayed on restart, so `process_batch` must be idempotent.
    """
    run_foreach_batch_with_id(
        stream_df,
        lambda batch_df, _: process_batch(batch_df),
        checkpoint_dir,
        output_mode,
    )


def run_foreach_batch_with_id(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    checkpoint_dir: str,
    output_mode: str = "append",
) -> None:
    """Like `run_foreach_batch`, but also pass the batch ID, which is stable across replays."""
    query = _start_query(
        stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        checkpoint_dir,
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_foreach_batch_with_name(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, str], object],
    checkpoint_dir: str,
) -> None:
    """Like `run_foreach_batch`, but also pass a batch name, stable on replay and unique across checkpoint resets."""

    def process_named_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads(
            files.read_text(stream_df.sparkSession, f"{checkpoint_dir}/metadata")
        )["id"]
        process_batch(batch_df, f"{query_id}-{batch_id}")

    run_foreach_batch_with_id(stream_df, process_named_batch, checkpoint_dir)


def _start_query(writer: DataStreamWriter, checkpoint_dir: str) -> StreamingQuery:
    return (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
