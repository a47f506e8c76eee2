"""Input table readers. Each table is `<name>.parquet` in a data directory, as a single file or a directory of files."""

from pyspark.sql import DataFrame, SparkSession

from tailgauge.schemas import INPUT_TABLES
from tailgauge.storage import files


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the input table exists in `data_dir`."""
    return files.exists(spark, f"{data_dir}/{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream: existing files first, then new files as they arrive."""
    reader = spark.readStream.schema(INPUT_TABLES[name]).options(
        **file_stream_options(files_per_batch)
    )
    # A file stream requires a directory or a glob. The braces form a glob that also matches a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def file_stream_options(files_per_batch: int | None = None) -> dict[str, str | int]:
    """Return stream options that include old files. By default, Spark skips files a week older than the latest seen."""
    return {"maxFileAge": "36500d"} | (
        {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    )
