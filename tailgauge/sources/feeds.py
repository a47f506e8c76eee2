"""Sources for the rate and position feeds. Each source provides one stream of typed raw rows per feed."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailgauge.session import scoped_settings
from tailgauge.sources import records
from tailgauge.sources.tables import file_stream_options, read_table, stream_table
from tailgauge.storage import files

RATES_FOLDER = "landing/rates"
POSITIONS_FOLDER = "landing/positions"

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Estimated cost of opening a landed file, used when packing files into partitions. With Spark's default of 4 MB,
# each task would read only a few files and write a tiny output file.
OPEN_COST_BYTES = 32 * 1024

# Spark indexes a batch's files on a single thread, and re-indexes the last batch on every restart.
LANDED_FILES_PER_BATCH = 100_000

# Each task ranks all record versions in its split in memory, where they take about 15 times their Parquet size.
TABLE_SETTINGS = {"spark.sql.files.maxPartitionBytes": "16m"}

# Landed files have no Hadoop checksum files, and the checksum lookup fails on file names containing a colon.
NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}


@dataclass(frozen=True)
class Source:
    """Stream factories for both feeds in a folder, plus any session settings needed to read them.

    Checkpoints are keyed by `name`, so a name must always refer to the same location. JSON file sources also
    provide a stream of raw file contents (`texts`) and can list the files they ignored (`skipped`).
    """

    name: str
    folder: str
    rates: Callable[[], DataFrame]
    positions: Callable[[], DataFrame]
    texts: Callable[[], DataFrame] | None = None
    skipped: Callable[[], list[str]] | None = None
    settings: Mapping[str, int | str] = field(default_factory=dict)


def loaded_history(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> Source:
    """Create a source for the typed tables `rate_documents` and `position_lines`."""
    null_path = F.lit(None).cast("string")
    return Source(
        "loaded_history",
        data_dir,
        lambda: stream_table(spark, data_dir, "rate_documents", files_per_batch),
        lambda: stream_table(
            spark, data_dir, "position_lines", files_per_batch
        ).withColumn("file_path", null_path),
        settings=TABLE_SETTINGS,
    )


def landed_files(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> Source:
    """Create a source for the tables `rate_files` and `position_files`, which store one file's contents per row."""

    def read_stream(table: str) -> DataFrame:
        return stream_table(spark, data_dir, table, files_per_batch)

    return Source(
        "landed_files",
        data_dir,
        rates=lambda: records.rate_documents(read_stream("rate_files")),
        positions=lambda: records.position_lines(
            records.split_lines(read_stream("position_files"))
        ),
        texts=lambda: union_feeds(
            read_stream("rate_files"), read_stream("position_files")
        ),
        settings=records.JSON_SETTINGS,
    )


def landing_folders(
    spark: SparkSession, root: str, files_per_batch: int | None = None
) -> Source:
    """Create a source that recursively reads JSON files under `landing/rates` and `landing/positions`.

    Paths are relative to `root`. Rate documents may span lines, so they are read as whole files. Position files are
    read by line, so large ones can be split across tasks. A leading dot or underscore marks a file as incomplete;
    such files are reported as skipped instead of being loaded.
    """
    stream_options = file_stream_options(files_per_batch or LANDED_FILES_PER_BATCH)
    options = {**stream_options, **NO_CHECKSUM_OPTIONS, "recursiveFileLookup": True}

    # Defining a stream triggers a full file listing, so cache the definition. Each query start still finds new files.
    @cache
    def stream_whole_files(feed_dir: str) -> DataFrame:
        binary_files = spark.readStream.load(
            f"{root}/{feed_dir}", "binaryFile", BINARY_FILE_SCHEMA, **options
        )
        return _to_landed_files(binary_files, root, "content")

    def list_skipped_files() -> list[str]:
        folders = (f"{root}/{RATES_FOLDER}", f"{root}/{POSITIONS_FOLDER}")
        return [
            path.removeprefix(f"{root}/")
            for folder in folders
            for path in files.list_hidden_paths(spark, folder)
        ]

    @cache
    def stream_positions() -> DataFrame:
        lines = spark.readStream.load(
            f"{root}/{POSITIONS_FOLDER}", "text", "line string", lineSep="\n", **options
        )
        return records.position_lines(_to_landed_files(lines, root, "line"))

    small_file_settings = {
        "spark.sql.files.openCostInBytes": OPEN_COST_BYTES,
        # By default, Spark launches a separate listing task for each new file.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": spark.sparkContext.defaultParallelism,
    }
    return Source(
        "landing_folders",
        root,
        rates=lambda: records.rate_documents(stream_whole_files(RATES_FOLDER)),
        positions=stream_positions,
        texts=lambda: union_feeds(
            stream_whole_files(RATES_FOLDER), stream_whole_files(POSITIONS_FOLDER)
        ),
        skipped=list_skipped_files,
        settings=records.JSON_SETTINGS | small_file_settings,
    )


@contextmanager
def watching(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> Iterator[Source]:
    """Yield a source for the landing folders if present, otherwise the typed tables, with its settings applied."""
    source_factory = (
        landing_folders if _is_landing_root(spark, folder) else loaded_history
    )
    source = source_factory(spark, folder, files_per_batch)
    with scoped_settings(spark, source.settings):
        yield source


def read_landed_files(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read rate and position files, one row per file, from the landing folders if present, otherwise the tables."""
    if not _is_landing_root(spark, folder):
        return read_table(spark, folder, "rate_files"), read_table(
            spark, folder, "position_files"
        )

    def read_whole_files(feed_dir: str) -> DataFrame:
        reader = spark.read.options(**NO_CHECKSUM_OPTIONS, recursiveFileLookup=True)
        return _to_landed_files(
            reader.load(f"{folder}/{feed_dir}", "binaryFile", BINARY_FILE_SCHEMA),
            folder,
            "content",
        )

    return read_whole_files(RATES_FOLDER), read_whole_files(POSITIONS_FOLDER)


def union_feeds(rates: DataFrame, positions: DataFrame) -> DataFrame:
    """Union the two feeds, adding a `feed` column that identifies each row's origin."""
    return rates.withColumn("feed", F.lit("rates")).unionByName(
        positions.withColumn("feed", F.lit("positions"))
    )


def _is_landing_root(spark: SparkSession, folder: str) -> bool:
    return files.exists(spark, f"{folder}/{RATES_FOLDER}")


def _to_landed_files(df: DataFrame, root: str, body_col: str) -> DataFrame:
    """Select each row's text as `body`, with its file's relative path and modification time."""
    encoded_path = F.regexp_replace("_metadata.file_path", "^[^:/]+:(//[^/]*)?", "")
    # Spark reports paths as URIs, where "+" is literal. Escape it so that it isn't decoded as a space.
    path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    root_length = len(files.absolute_path(df.sparkSession, root).rstrip("/") + "/")
    return df.select(
        F.substr(path, F.lit(root_length + 1)).alias("file_path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col(body_col).cast("string").alias("body"),
    )
