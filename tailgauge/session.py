"""SparkSession setup, with helpers for temporary config overrides and concurrent job submission."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    # Size the codegen cache for a full run, so later batches and jobs don't recompile generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every expression more than doubles the JVM calls needed to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Cluster and command-line settings take precedence over these defaults.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Time-series windows are CPU-intensive per byte, so even a small shuffle is worth spreading across cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# On a local file system, Spark's default checkpoint file manager spawns several processes per file rename.
LOCAL_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}

MAX_PARALLEL_STEPS = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a SparkSession with the project defaults. Job results don't depend on these defaults."""
    builder = SparkSession.builder.appName("tailgauge").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    overrides = dict(spark.sparkContext.getConf().getAll()) | dict(settings or {})
    defaults = SQL_DEFAULTS | (
        LOCAL_DEFAULTS if spark.sparkContext.master.startswith("local") else {}
    )
    for key, default in defaults.items():
        spark.conf.set(key, overrides.get(key, default))
    return spark


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, Any]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Submit independent steps to Spark concurrently. All steps finish before the first error is raised."""
    with ThreadPoolExecutor(max_workers=MAX_PARALLEL_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
