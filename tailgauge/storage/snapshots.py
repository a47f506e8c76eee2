"""Tables with atomic replace, upsert and compaction, and snapshot isolation for readers.

Every change writes new Parquet folders and then publishes a version that lists the live folders. Nothing is
overwritten, so a job can safely stop at any point and readers keep the snapshot they started with. Keyed updates
are merge-on-read: only the changed rows are written, as a patch that readers apply until compaction merges it into
the base files. A batch large enough to trigger immediate compaction is merged directly instead (copy-on-write).
"""

import logging
from collections.abc import Callable, Collection, Iterable, Sequence
from itertools import accumulate
from threading import Lock
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tailgauge.functions.calendar import month_start
from tailgauge.operators.latest import get_latest_records
from tailgauge.storage import files
from tailgauge.storage.scratch import materialize_with_size
from tailgauge.storage.versions import Version, VersionLog

logger = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 1024 * 1024
# Routine compaction thresholds: the minimum mean file size and the maximum ratio of patch bytes to base file bytes.
TOLERATED_FILE_BYTES = 32 * 1024 * 1024
TOLERATED_PATCH_SHARE = 0.25
# Each file is written by a single task, so routine compaction targets a size just safely above the minimum.
UPKEEP_FILE_BYTES = TOLERATED_FILE_BYTES * 3 // 2
# Batches up to this size are always written as patches, regardless of table size.
SMALL_BATCH_BYTES = 1024 * 1024

# Data folders keyed by month start date, or by WHOLE_TABLE if the table is unpartitioned.
Folders = dict[str, list[str]]
WHOLE_TABLE = "all"

# Partition filter: month start dates, or None for all months.
Months = Collection[str] | None


class SnapshotTable:
    """A Parquet table with atomic commits. Only one application may write to it at a time.

    `schema` is used for reads before the first write. `by_month` partitions the table by the month of `date`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        by_month: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.name = path.rsplit("/", 1)[-1]
        self._schema = schema
        self._by_month = by_month
        self._log = VersionLog(spark, f"{path}/versions")
        self._append_lock = Lock()

    def version(self) -> int:
        """Return the number of published data changes, excluding compactions."""
        return _get_revision(self._log.latest())

    def basis(self) -> Any:
        """Return the lineage metadata recorded by the last change, such as input versions or a batch name, if any."""
        return self._log.latest().content.get("basis")

    def read(self, months: Months = None) -> DataFrame:
        """Read the current snapshot. Later changes don't affect the returned DataFrame."""
        return self._read(self._log.latest(), months)

    def read_last_month(self) -> DataFrame:
        """Read the latest non-empty month partition without scanning earlier ones."""
        snapshot = self._log.latest()
        for month in sorted(
            _get_folders(snapshot).keys() | _get_patched_months(snapshot), reverse=True
        ):
            month_df = self._read(snapshot, [month])
            if month not in _get_patched_months(snapshot) or not month_df.isEmpty():
                return month_df
        return self._read(snapshot, [])

    def read_unsettled(self) -> DataFrame:
        """Read all live base and patch files unmerged, including superseded and deleted rows. Requires no shuffle."""
        snapshot = self._log.latest()
        return self._scan(
            snapshot,
            [
                path
                for paths in (*_get_folders(snapshot).values(), _get_patches(snapshot))
                for path in paths
            ],
        )

    def changed_since(self, version: int) -> DataFrame | None:
        """Return the patch rows written after `version`, or None if the table was replaced or compacted past it."""
        snapshot = self._log.latest()
        if version < snapshot.content.get("folded", snapshot.number):
            return None
        return self._patch_rows(snapshot, _get_patches(snapshot)).where(
            F.col("version_made") > version
        )

    def replace(
        self,
        rows: DataFrame,
        basis: Any = None,
        approve: Callable[[], bool] = lambda: True,
    ) -> bool:
        """Replace all rows, publishing only if `approve` passes after the write. Return whether they were published."""
        snapshot = self._log.latest()
        new_folders = self._write(self._balanced(rows))
        approved = approve()
        if approved:
            self._publish_whole(snapshot, rows.schema, new_folders, basis)
        return approved

    def append(self, rows: DataFrame, basis: Any = None) -> None:
        """Append rows as new files. Raises ValueError if the table has patches from keyed updates."""
        new_folders = self._write(self._balanced(rows))
        with self._append_lock:
            snapshot = self._log.latest()
            if _get_patches(snapshot):
                raise ValueError(
                    f"{self.path} has been changed by key, so rows can't just be appended"
                )
            folders = _get_folders(snapshot)
            for month, new_paths in new_folders.items():
                folders[month] = folders.get(month, []) + new_paths
            self._publish_whole(snapshot, rows.schema, folders, basis)

    def patch(self, rows: DataFrame, keys: Sequence[str], basis: Any = None) -> None:
        """Write a patch that upserts rows by key and deletes those flagged `is_deleted`. Keys must not be null."""
        snapshot = self._log.latest()
        schema = self._read(snapshot, []).schema
        revision = _get_revision(snapshot) + 1
        is_deleted = (
            F.col("is_deleted") if "is_deleted" in rows.columns else F.lit(False)
        )
        patch_df = rows.select(
            *schema.names,
            is_deleted.alias("is_deleted"),
            F.lit(revision).alias("version_made"),
        )
        folder = self._write_folder(patch_df.hint("rebalance", "version_made"))
        months = self.months_touched_by(
            self.spark.read.schema(patch_df.schema).parquet(f"{self.path}/{folder}")
        )
        if months or basis is not None:
            patches = _get_patches(snapshot) | ({folder: months} if months else {})
            metadata = {
                "schema": schema.jsonValue(),
                "keys": list(keys),
                "patches": patches,
            }
            self._publish(snapshot, **metadata, basis=basis, revision=revision)

    def upsert(
        self,
        updates_df: DataFrame,
        keys: Sequence[str],
        precedence: Sequence[str],
        batch_name: str | None = None,
    ) -> None:
        """Upsert a batch, keeping the existing or incoming row that ranks highest by `precedence` for each key.

        The result is independent of arrival order, so late, duplicate and replayed updates are safe. A batch that is
        small relative to the table is written as a patch of its inserts and updates. A larger batch is merged into
        the affected month partitions, and `batch_name` is recorded so that a replay doesn't rewrite them.
        """
        if batch_name is not None and batch_name == self.basis():
            return
        updates_df = self.read([]).unionByName(updates_df)
        if self.version() == 0:
            self.replace(get_latest_records(updates_df, keys, precedence), batch_name)
            return
        updates_df, batch_bytes = materialize_with_size(updates_df)
        snapshot = self._log.latest()
        months = set(self.months_touched_by(updates_df))
        if (
            batch_bytes > SMALL_BATCH_BYTES
            and batch_bytes > TOLERATED_PATCH_SHARE * _total_size(self.usage_by_month())
        ):
            months |= _get_patched_months(snapshot)
            merged_df = get_latest_records(
                self._read(snapshot, months).unionByName(updates_df), keys, precedence
            )
            folders = _get_folders_excluding(snapshot, months) | self._write(
                self._balanced(merged_df)
            )
            self._publish_whole(snapshot, merged_df.schema, folders, batch_name)
            return
        matched_df = self._read(snapshot, months).join(
            updates_df.select(*keys).distinct(), list(keys), "semi"
        )
        candidates_df = updates_df.withColumn("is_stored", F.lit(False)).unionByName(
            matched_df.withColumn("is_stored", F.lit(True))
        )
        self.patch(
            get_latest_records(candidates_df, keys, precedence).where(
                ~F.col("is_stored")
            ),
            keys,
        )

    def months_touched_by(self, rows: DataFrame) -> list[str]:
        """Return the sorted partition values of the given rows."""
        month = (
            month_start("date").cast("string") if self._by_month else F.lit(WHOLE_TABLE)
        )
        return sorted(month for (month,) in rows.select(month).distinct().collect())

    def usage_by_month(self) -> dict[str, files.DiskUsage]:
        """Return the disk usage of each month partition, excluding patches."""
        return {
            month: self._usage(paths)
            for month, paths in _get_folders(self._log.latest()).items()
        }

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> None:
        """Merge patches into the base files and rewrite partitions that have too many files for their size."""
        snapshot = self._log.latest()
        usage = self.usage_by_month()
        fragmented = {
            month
            for month, month_usage in usage.items()
            if _is_fragmented(month_usage, target_bytes)
        }
        if months := fragmented | _get_patched_months(snapshot):
            self._publish_rewritten(
                snapshot,
                months,
                target_bytes,
                patches={},
                folded=_get_revision(snapshot),
            )

    def tidy(self) -> None:
        """Run routine compaction: merge patches into the base files once they are large, and combine small files."""
        snapshot = self._log.latest()
        usage = self.usage_by_month()
        patch_usage = self._usage(_get_patches(snapshot))
        if patch_usage.size > TOLERATED_PATCH_SHARE * _total_size(usage):
            months = _get_patched_months(snapshot) | _find_months_to_compact(
                snapshot, usage
            )
            self._publish_rewritten(
                snapshot,
                months,
                UPKEEP_FILE_BYTES,
                patches={},
                folded=_get_revision(snapshot),
            )
            self.tidy()
            return
        if _is_fragmented(patch_usage, TOLERATED_FILE_BYTES):
            merged_df = self._patch_rows(snapshot, _get_patches(snapshot)).repartition(
                _target_file_count(patch_usage.size, UPKEEP_FILE_BYTES)
            )
            snapshot = self._publish(
                snapshot,
                patches={
                    self._write_folder(merged_df): sorted(_get_patched_months(snapshot))
                },
            )
        if months := _find_months_to_compact(snapshot, usage):
            base_snapshot = Version(snapshot.number, snapshot.content | {"patches": {}})
            self._publish_rewritten(
                base_snapshot, months, UPKEEP_FILE_BYTES, patches=_get_patches(snapshot)
            )

    def live_folders(self) -> list[str]:
        """Return the data folders referenced by the current version."""
        snapshot = self._log.latest()
        return [
            f"{self.path}/{path}"
            for paths in (*_get_folders(snapshot).values(), _get_patches(snapshot))
            for path in paths
        ]

    def superseded_folders(self) -> list[str]:
        """Return data folders the current version doesn't reference. They can be deleted once no job is using them."""
        all_paths = []
        for name in files.list_names(self.spark, f"{self.path}/data"):
            all_paths += [
                path for (path,) in self._months_in(f"data/{name}").values()
            ] or [f"data/{name}"]
        return sorted(
            {f"{self.path}/{path}" for path in all_paths} - set(self.live_folders())
        )

    def _read(self, snapshot: Version, months: Months) -> DataFrame:
        selected_months = (
            _get_folders(snapshot).keys() | _get_patched_months(snapshot)
            if months is None
            else set(months)
        )

        def scan_base_files(partitions: set[str]) -> DataFrame:
            return self._scan(
                snapshot,
                [
                    path
                    for month in sorted(partitions)
                    for path in _get_folders(snapshot).get(month, ())
                ],
            )

        patched_months = selected_months & _get_patched_months(snapshot)
        if not patched_months:
            return scan_base_files(selected_months)
        patch_df = self._patch_rows(
            snapshot,
            [
                path
                for path, partitions in _get_patches(snapshot).items()
                if patched_months.intersection(partitions)
            ],
        )
        if self._by_month and months is not None:
            patch_df = patch_df.where(
                month_start("date").cast("string").isin(*patched_months)
            )
        unchanged_df = scan_base_files(patched_months).join(
            patch_df, snapshot.content["keys"], "anti"
        )
        upserted_df = patch_df.where(~F.col("is_deleted")).drop(
            "is_deleted", "version_made"
        )
        return upserted_df.unionByName(unchanged_df).unionByName(
            scan_base_files(selected_months - patched_months)
        )

    def _patch_rows(self, snapshot: Version, paths: Collection[str]) -> DataFrame:
        patch_df = self._scan(
            snapshot, paths, is_deleted="boolean", version_made="integer"
        )
        return (
            get_latest_records(patch_df, snapshot.content["keys"], ["version_made"])
            if len(paths) > 1
            else patch_df
        )

    def _scan(
        self, snapshot: Version, paths: Collection[str], **extra_columns: str
    ) -> DataFrame:
        if not snapshot.number and self._schema is None:
            raise FileNotFoundError(f"nothing has been published at {self.path}")
        schema = (
            StructType.fromJson(snapshot.content["schema"])
            if snapshot.number
            else StructType.fromDDL(self._schema)
        )
        for column in extra_columns.items():
            schema.add(*column)
        if not paths:
            return (
                self.spark.range(0)
                .selectExpr(f"inline(CAST(NULL AS array<{schema.simpleString()}>))")
                .limit(0)
            )
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{path}" for path in paths)
        )

    def _usage(self, paths: Iterable[str]) -> files.DiskUsage:
        return files.get_total_disk_usage(
            self.spark, [f"{self.path}/{path}" for path in paths]
        )

    def _balanced(self, rows: DataFrame) -> DataFrame:
        """Rebalance by month so each partition is written by as few tasks as possible; Spark splits skewed months."""
        return _with_month(rows).hint("rebalance", "month") if self._by_month else rows

    def _write(self, rows: DataFrame) -> Folders:
        if self._by_month:
            return self._months_in(self._write_folder(rows, partition_by="month"))
        return {WHOLE_TABLE: [self._write_folder(rows)]}

    def _write_folder(self, rows: DataFrame, partition_by: str | None = None) -> str:
        folder = f"data/{uuid4().hex}"
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        )
        writer.parquet(
            f"{self.path}/{folder}", partitionBy=partition_by, compression=files.CODEC
        )
        return folder

    def _months_in(self, folder: str) -> Folders:
        names = files.list_names(self.spark, f"{self.path}/{folder}")
        return {
            name.removeprefix("month="): [f"{folder}/{name}"]
            for name in names
            if name.startswith("month=")
        }

    def _patch_sizes(self, snapshot: Version) -> dict[str, int]:
        """Estimate the patch bytes per month. The latest month usually accounts for most of them."""
        total_bytes = self._usage(_get_patches(snapshot)).size
        months = _get_patched_months(snapshot)
        if len(months) <= 1 or total_bytes < TOLERATED_FILE_BYTES:
            return {month: total_bytes // len(months) for month in months}
        row_counts = dict(
            self._scan(snapshot, _get_patches(snapshot))
            .groupBy(month_start("date").cast("string"))
            .count()
            .collect()
        )
        return {
            month: total_bytes * count // sum(row_counts.values())
            for month, count in row_counts.items()
        }

    def _publish_rewritten(
        self, snapshot: Version, months: set[str], target_bytes: int, **metadata: Any
    ) -> None:
        patch_sizes = self._patch_sizes(snapshot)
        sizes = {
            month: self._usage(_get_folders(snapshot).get(month, ())).size
            + patch_sizes.get(month, 0)
            for month in months
        }
        file_counts = {
            month: _target_file_count(size, target_bytes)
            for month, size in sizes.items()
        }
        df = self._read(snapshot, months)
        df = (
            _repartition_by_file(df, file_counts)
            if self._by_month
            else df.repartition(file_counts[WHOLE_TABLE])
        )
        self._publish(
            snapshot,
            folders=_get_folders_excluding(snapshot, months) | self._write(df),
            **metadata,
        )

    def _publish_whole(
        self, snapshot: Version, schema: StructType, folders: Folders, basis: Any
    ) -> None:
        revision = _get_revision(snapshot) + 1
        metadata = {
            "schema": schema.jsonValue(),
            "folders": folders,
            "patches": {},
            "basis": basis,
        }
        self._publish(snapshot, **metadata, revision=revision, folded=revision)

    def _publish(self, snapshot: Version, **metadata: Any) -> Version:
        """Publish the next version. `revision` counts data changes; `folded` is the last revision not in a patch."""
        defaults = {"revision": snapshot.number, "folded": snapshot.number}
        published = self._log.publish(snapshot, defaults | snapshot.content | metadata)
        logger.info("Published version %d of %s", published.number, self.path)
        return published


def _get_revision(snapshot: Version) -> int:
    return snapshot.content.get("revision", snapshot.number)


def _get_folders(snapshot: Version) -> Folders:
    return dict(snapshot.content.get("folders", {}))


def _get_folders_excluding(snapshot: Version, months: set[str]) -> Folders:
    return {
        month: paths
        for month, paths in _get_folders(snapshot).items()
        if month not in months
    }


def _get_patches(snapshot: Version) -> dict[str, list[str]]:
    """Return a mapping from each patch folder to the months it affects."""
    return snapshot.content.get("patches", {})


def _get_patched_months(snapshot: Version) -> set[str]:
    return {month for months in _get_patches(snapshot).values() for month in months}


def _target_file_count(size: int, bytes_per_file: int) -> int:
    return max(1, size // bytes_per_file)


def _is_fragmented(disk_usage: files.DiskUsage, bytes_per_file: int) -> bool:
    return disk_usage.files > _target_file_count(disk_usage.size, bytes_per_file)


def _total_size(usage: dict[str, files.DiskUsage]) -> int:
    return sum(month_usage.size for month_usage in usage.values())


def _find_months_to_compact(
    snapshot: Version, usage: dict[str, files.DiskUsage]
) -> set[str]:
    """Return the month partitions whose small files are worth compacting.

    A write splits a large month across tasks, and compacting those files would funnel it back through one task.
    Months produced by a single write are therefore skipped unless their file count is high for the table's size.
    """
    folders = _get_folders(snapshot)
    max_files = _target_file_count(_total_size(usage), TOLERATED_FILE_BYTES)
    fragmented = (
        month
        for month, month_usage in usage.items()
        if _is_fragmented(month_usage, TOLERATED_FILE_BYTES)
    )
    return {
        month
        for month in fragmented
        if len(folders[month]) > 1 or usage[month].files > max_files
    }


def _repartition_by_file(rows: DataFrame, file_counts: dict[str, int]) -> DataFrame:
    """Repartition by explicit partition ID so that each output file gets its own task.

    Hash partitioning would assign several files to some tasks and none to others.
    """

    def lookup_by_month(values: Iterable[int]) -> Column:
        entries = (F.lit(item) for entry in zip(file_counts, values) for item in entry)
        return F.create_map(*entries).cast("map<date,int>")[F.col("month")]

    counts = file_counts.values()
    partition_id = lookup_by_month(accumulate(counts, initial=0)) + F.pmod(
        F.xxhash64(*rows.columns), lookup_by_month(counts)
    )
    return _with_month(rows).repartitionById(sum(counts), partition_id.cast("int"))


def _with_month(rows: DataFrame) -> DataFrame:
    return rows.withColumn("month", month_start("date"))
