"""Materialization of intermediate results in the cluster's shared checkpoint folder, so they survive executor loss."""

import tempfile
from threading import Lock
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tailgauge.storage import files

_folder_of_application: dict[str, str] = {}
_lock = Lock()


def _get_shared_folder(spark: SparkSession) -> str:
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master == "local" or context.master.startswith("local["):
        return tempfile.gettempdir()
    raise ValueError(
        "set spark.checkpoint.dir to a folder that all executors can reach"
    )


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this application's scratch folder."""
    app_id = spark.sparkContext.applicationId
    with _lock:
        if app_id not in _folder_of_application:
            _folder_of_application[app_id] = files.make_temporary_folder(
                spark, _get_shared_folder(spark)
            )
    return f"{_folder_of_application[app_id]}/{label}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to Parquet and read them back, truncating lineage and giving the planner accurate size statistics."""
    return _read_materialized(new_scratch_path(rows.sparkSession, "rows"), rows)


def materialize_with_size(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize rows and return them with their size on disk in bytes."""
    path = new_scratch_path(rows.sparkSession, "rows")
    return (
        _read_materialized(path, rows),
        files.get_disk_usage(rows.sparkSession, path).size,
    )


def materialize_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize rows and compute an aggregate metric over them in the same pass."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, metric.alias("measure")))
    return materialized_df, observation.get["measure"]


def materialize_with_count(
    rows: DataFrame, condition: Column | bool = True
) -> tuple[DataFrame, int]:
    """Materialize rows and count those matching `condition` in the same pass."""
    return materialize_with_metric(rows, F.count_if(F.lit(condition)))


def _read_materialized(path: str, rows: DataFrame) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
