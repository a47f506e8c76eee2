from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tailgauge.operators.expectations import RuleMetrics
from tailgauge.storage import files, scratch, snapshots
from tailgauge.storage.quality_log import QualityLog
from tailgauge.storage.snapshots import SnapshotTable
from tailgauge.storage.versions import VersionLog
from tailgauge.storage.warehouse import VersionedFolder
from tests.building import day, make_df
from tests.comparing import assert_rows

SCHEMA = "date date, version int, amount int"
JANUARY, FEBRUARY = "2025-01-01", "2025-02-01"


@pytest.fixture
def table(spark, tmp_path) -> SnapshotTable:
    return SnapshotTable(spark, str(tmp_path / "table"), SCHEMA, by_month=True)


def upsert(table: SnapshotTable, *rows: tuple) -> None:
    table.upsert(make_df(table.spark, rows, SCHEMA), ["date"], ["version"])


def test_upsert_writes_only_new_or_updated_rows(spark, table):
    upsert(table, (day(0), 1, 10), (day(40), 2, 20))
    january_files = table.read([JANUARY]).inputFiles()
    initial_folders = table.live_folders()
    upsert(table, (day(0), 1, 10), (day(40), 1, 99), (day(41), 1, 30))
    assert table.read([JANUARY]).inputFiles() == january_files
    assert_rows(table.read(), [(day(0), 1, 10), (day(40), 2, 20), (day(41), 1, 30)])
    (patch_path,) = set(table.live_folders()) - set(initial_folders)
    assert_rows(spark.read.parquet(patch_path).select("date"), [(day(41),)])
    assert table.superseded_folders() == []

    table.compact()
    assert table.read([JANUARY]).inputFiles() == january_files
    assert {Path(folder).name for folder in table.superseded_folders()} == {
        f"month={FEBRUARY}",
        Path(patch_path).name,
    }


def test_large_batch_is_merged_into_month_partitions_idempotently(
    spark, table, monkeypatch
):
    upsert(table, (day(0), 1, 10), (day(40), 2, 20), (day(41), 1, 30))
    upsert(table, (day(70), 1, 40))
    january_files = table.read([JANUARY]).inputFiles()
    monkeypatch.setattr(snapshots, "SMALL_BATCH_BYTES", 0)
    batch_df = make_df(
        spark,
        [(day(40), 1, 99), (day(41), 2, 31), (day(42), 1, None), (day(42), 1, None)],
        SCHEMA,
    )
    for _ in range(2):
        table.upsert(batch_df, ["date"], ["version"], "third")
        assert table.version() == len(table.live_folders()) == 3
        assert table.read([JANUARY]).inputFiles() == january_files
    expected = [
        (day(0), 1, 10),
        (day(40), 2, 20),
        (day(41), 2, 31),
        (day(42), 1, None),
        (day(70), 1, 40),
    ]
    assert_rows(table.read(), expected)


def test_tidy_merges_small_patches_and_compacts_large_ones(table, monkeypatch):
    rows = [(day(0), 1, 10), (day(0), 2, 20), (day(0), 3, 30), (day(40), 1, 40)]
    for row in rows:
        upsert(table, row)
    with monkeypatch.context() as patched:
        patched.setattr(snapshots, "TOLERATED_PATCH_SHARE", 100)
        table.tidy()
    assert len(table.read().inputFiles()) == 2
    assert_rows(table.changed_since(3).select("date"), [(day(40),)])
    assert_rows(table.read(), rows[2:])

    table.tidy()
    assert (
        table.changed_since(3) is None
        and table.changed_since(table.version()).isEmpty()
    )
    assert_rows(table.read(), rows[2:])


def test_reads_have_snapshot_isolation(table):
    upsert(table, (day(0), 1, 10))
    snapshot_df = table.read()
    upsert(table, (day(0), 2, 20))
    assert_rows(snapshot_df, [(day(0), 1, 10)])


def test_failed_or_rejected_write_leaves_table_unchanged(spark, table):
    upsert(table, (day(0), 1, 10))
    df = make_df(spark, [(day(0), 2, 20), (day(40), 2, 0)], SCHEMA)
    with pytest.raises(PySparkException, match="stopped"):
        table.replace(df.repartition(2).where("amount > 0 OR raise_error('stopped')"))
    assert not table.replace(df, approve=lambda: False)
    assert_rows(table.read(), [(day(0), 1, 10)])


def test_patch_can_delete_all_rows_in_partition(table):
    upsert(table, (day(0), 1, 10), (day(40), 1, 20))
    table.patch(table.read([FEBRUARY]).selectExpr("*", "true AS is_deleted"), ["date"])
    for _ in range(2):
        assert_rows(table.read(), [(day(0), 1, 10)])
        assert_rows(table.read_last_month(), [(day(0), 1, 10)])
        table.compact()


def test_compaction_merges_files_and_recovers_from_interruption(
    spark, table, monkeypatch
):
    rows = [(day(0), 1, 10), (day(0), 1, 10), (day(5), 1, None), (day(40), 1, 20)]
    for row in rows:
        table.append(make_df(spark, [row], SCHEMA))
    february_files = table.read([FEBRUARY]).inputFiles()

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(VersionLog, "publish", raise_interrupt)
        table.compact()
    assert_rows(table.read(), rows)
    assert table.usage_by_month()[JANUARY].files == 3

    table.compact()
    assert_rows(table.read(), rows)
    assert (
        table.usage_by_month()[JANUARY].files
        == len(table.read([JANUARY]).inputFiles())
        == 1
    )
    assert table.read([FEBRUARY]).inputFiles() == february_files


def test_large_partition_is_compacted_into_multiple_files(spark, table):
    for version in range(6):
        columns = (
            f"DATE '{JANUARY}' AS date",
            f"{version} AS version",
            "hash(id) AS amount",
        )
        table.append(spark.range(2000).selectExpr(*columns))
    table.compact(target_bytes=table.usage_by_month()[JANUARY].size // 3)
    assert 1 < table.usage_by_month()[JANUARY].files <= 3
    assert table.read().distinct().count() == table.read().count() == 12_000


def test_compaction_writes_one_file_per_task(table):
    for version in (1, 2):
        rows = [(day(31 * month), version, month) for month in range(12)]
        upsert(table, *rows)
    table.compact()
    task_ids = [Path(file).name.split("-")[1] for file in table.read().inputFiles()]
    assert len(task_ids) == len(set(task_ids)) == 12
    assert_rows(table.read(), rows)


def test_compacting_skewed_patch_allocates_most_files_to_largest_partition(
    spark, table, monkeypatch
):
    upsert(table, (day(0), 0, 0))
    rows = [(day(0), 0, 1), *((day(40), i, i) for i in range(3000))]
    table.patch(make_df(spark, rows, SCHEMA), ["date", "version"])
    monkeypatch.setattr(snapshots, "TOLERATED_FILE_BYTES", 4096)
    table.compact(
        target_bytes=files.get_total_disk_usage(spark, table.live_folders()).size // 5
    )
    assert table.usage_by_month()[FEBRUARY].files >= 4
    assert_rows(table.read(), rows)


def test_version_log_rejects_conflicting_commit(spark, tmp_path):
    log = VersionLog(spark, str(tmp_path))
    base = log.latest()
    log.publish(base, {"writer": "first"})
    with pytest.raises(FileExistsError):
        log.publish(base, {"writer": "second"})
    assert log.latest() == (1, {"writer": "first"})


def test_folder_version_becomes_current_only_after_commit(spark, tmp_path):
    versioned_folder = VersionedFolder(spark, str(tmp_path))
    initial_path = versioned_folder.current()
    with pytest.raises(KeyboardInterrupt), versioned_folder.renew():
        raise KeyboardInterrupt
    with versioned_folder.renew() as new_path:
        assert versioned_folder.current() == initial_path
    assert versioned_folder.current() == new_path


def test_quality_log_writes_are_idempotent(spark, tmp_path):
    log = QualityLog(spark, str(tmp_path / "log"))
    assert log.read().count() == 0
    for _ in range(2):
        log.record("batch-0", [RuleMetrics("valid_ticker", "warn", 5, 1)])
    assert_rows(
        log.read().dropna().drop("recorded_at"),
        [("batch-0", "valid_ticker", "warn", 5, 1)],
    )


def test_scratch_path_requires_and_uses_checkpoint_dir_on_cluster(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "_folder_of_application", {})
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", {}.get)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(spark, "rows")
    monkeypatch.setattr(spark.conf, "get", {"spark.checkpoint.dir": str(tmp_path)}.get)
    assert scratch.new_scratch_path(spark, "rows").startswith(f"{tmp_path}/")


def test_lists_hidden_paths_on_mount_without_jvm_call_per_folder(
    spark, tmp_path, monkeypatch
):
    hidden_paths = [
        ".a.json",
        "7/10:30 é,%20/_b.json",
        "8/c.json._COPYING_",
        "_redo/_d.json",
    ]
    for path in [*hidden_paths, "_day=1/e.json", *(f"{i}/e.json" for i in range(600))]:
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).touch()
    (tmp_path / "9/an/empty/folder").mkdir(parents=True)
    root = tmp_path.as_uri()
    client = spark.sparkContext._gateway._gateway_client
    calls = []
    original_send = client.send_command

    def count_and_send(command, *args, **kwargs):
        calls.append(command.startswith("c\n"))
        return original_send(command, *args, **kwargs)

    monkeypatch.setattr(client, "send_command", count_and_send)
    assert files.list_hidden_paths(spark, root) == [
        f"{root}/{path.removesuffix('/_d.json')}" for path in hidden_paths
    ]
    assert sum(calls) < 300
