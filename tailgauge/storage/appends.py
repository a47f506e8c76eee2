"""Append-only tables written by Spark's exactly-once Parquet sink."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tailgauge.storage import files


class AppendTable:
    """An append-only table with a directory per source, as Spark's file sink allows only one query per directory."""

    def __init__(self, spark: SparkSession, parent_dir: str, name: str, schema: str):
        self.spark = spark
        self.name = name
        self.path = f"{parent_dir}/{name}"
        self._schema = schema

    def sources(self) -> list[str]:
        """Return the names of the sources that have been loaded."""
        return files.list_names(self.spark, self.path)

    def folder(self, source: str) -> str:
        """Return the output directory for a source."""
        return f"{self.path}/{source}"

    def last_batch(self, source: str) -> int:
        """Return the last committed batch ID for a source, or -1 if there is none."""
        commits = files.list_names(self.spark, f"{self.folder(source)}/_spark_metadata")
        return max((int(name.partition(".")[0]) for name in commits), default=-1)

    def stream(self, source: str) -> DataFrame:
        """Read a source's committed rows as a stream."""
        return self.spark.readStream.schema(self._schema).parquet(self.folder(source))

    def read(self, source: str | None = None) -> DataFrame:
        """Read the committed rows of one source, or of all sources if `source` is None."""
        sources = [name for name in self.sources() if source in (None, name)]
        if not sources:
            return self.spark.createDataFrame([], self._schema).limit(0)
        source_dfs = (
            self.spark.read.schema(self._schema).parquet(self.folder(source))
            for source in sources
        )
        return reduce(DataFrame.unionByName, source_dfs)
