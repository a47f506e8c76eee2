"""Readers for the corpus tables, each stored as a `<name>.parquet` file or directory in the data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: documents, labels, benchmark, pages, conversations or embeddings."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty(column_name: str = "text") -> Column:
    """Return a text column as all operators read it, replacing null with "" and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column_name), F.lit("")))
