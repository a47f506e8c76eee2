"""Warehouse layout: the locations of stored tables and their streaming checkpoints."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import SparkSession

from tailgauge import schemas
from tailgauge.storage import files
from tailgauge.storage.appends import AppendTable
from tailgauge.storage.quality_log import QualityLog
from tailgauge.storage.scratch import new_scratch_path
from tailgauge.storage.snapshots import SnapshotTable
from tailgauge.storage.versions import VersionLog


class VersionedFolder:
    """A folder that is replaced atomically by writing a new subfolder (an edition) and publishing a pointer to it."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root
        self._log = VersionLog(spark, f"{root}/versions")

    def current(self) -> str:
        """Return the path of the current edition."""
        return (
            f"{self._root}/{self._log.latest().content.get('folder', 'edition-first')}"
        )

    def superseded(self) -> list[str]:
        """Return the paths of editions that were replaced or never published."""
        names = (
            name
            for name in files.list_names(self._spark, self._root)
            if name.startswith("edition-")
        )
        return sorted({f"{self._root}/{name}" for name in names} - {self.current()})

    @contextmanager
    def renew(self) -> Iterator[str]:
        """Yield the path for a new edition and publish it if the block exits without an error."""
        base_version = self._log.latest()
        name = f"edition-{uuid4().hex}"
        yield f"{self._root}/{name}"
        self._log.publish(base_version, {"folder": name})


class Tables:
    """The catalog of tables in one warehouse edition."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.raw_rates = AppendTable(spark, folder, "raw_rates", schemas.RAW_RATES)
        self.raw_positions = AppendTable(
            spark, folder, "raw_positions", schemas.RAW_POSITIONS
        )
        self.staged_rates = AppendTable(
            spark, folder, "staged_rates", schemas.STAGED_RATES
        )
        self.rates = self.table("rates", schemas.RATES, by_month=True)
        self.positions = self.table("positions", schemas.POSITIONS, by_month=True)
        self.returns = self.table("returns", schemas.RETURNS, by_month=True)
        self.rejected_returns = self.table("rejected_returns")
        self.fact = self.table("fact", schemas.FACT, by_month=True)
        self.desk_positions = self.table(
            "desk_positions", schemas.POSITIONS, by_month=True
        )
        self.desk_fact = self.table("desk_fact", schemas.DESK_FACT, by_month=True)
        self.instruments = self.table(
            "instruments", schemas.INPUT_TABLES["instruments"]
        )
        self.desk_limits = self.table(
            "desk_limits", schemas.INPUT_TABLES["desk_limits"]
        )
        self.rescued_values = self.table("rescued_values", schemas.RESCUED_VALUES)
        self.feed_shapes = self.table("feed_shapes", schemas.FEED_SHAPES)
        self.skipped_files = self.table("skipped_files", "file_path string")
        self.pull_plans = self.table("pull_plans")
        self.pull_results = self.table("pull_results")
        self.monitor = VersionedFolder(spark, f"{folder}/monitor")
        self._runs = VersionLog(spark, f"{folder}/runs")
        self.quality_log = QualityLog(spark, f"{folder}/quality_log")

    def table(
        self, name: str, schema: str | None = None, by_month: bool = False
    ) -> SnapshotTable:
        """Return the named table in this edition."""
        return SnapshotTable(self.spark, f"{self.folder}/{name}", schema, by_month)

    def stored(self) -> list[SnapshotTable]:
        """Return every table that has data, including those of other jobs and the current monitor."""
        folders = (self.folder, self.monitor.current())
        paths = (
            f"{folder}/{name}"
            for folder in folders
            for name in files.list_names(self.spark, folder)
        )
        return [
            SnapshotTable(self.spark, path)
            for path in paths
            if files.exists(self.spark, f"{path}/data")
        ]

    def keeps_desks(self) -> bool:
        """Return whether desk-level positions are stored. Once they are, every run updates them."""
        return self.desk_positions.version() > 0

    def progress(self, table_name: str, source_name: str) -> str:
        """Return the checkpoint location of the stream that loads a table from a source."""
        return f"{self.folder}/progress/{table_name}/{source_name}"

    def start_run(self) -> int:
        """Record the start of a load and return its 1-based run number."""
        return self._runs.publish(
            self._runs.latest(), {"started_at": datetime.now(UTC).isoformat()}
        ).number

    def last_run(self) -> int:
        """Return the run number of the most recently started load."""
        return self._runs.latest().number


def open_tables(spark: SparkSession, warehouse: str | None = None) -> Tables:
    """Open a warehouse's current tables, or empty temporary tables scoped to the application if none is given."""
    return Tables(
        spark,
        VersionedFolder(
            spark, warehouse or new_scratch_path(spark, "warehouse")
        ).current(),
    )


def is_warehouse(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder is a warehouse, meaning it has a run log and no input tables."""
    has_input = files.exists(spark, f"{folder}/rate_documents.parquet")
    return not has_input and files.exists(
        spark, f"{VersionedFolder(spark, folder).current()}/runs"
    )
