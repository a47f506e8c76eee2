"""Tests that streaming output is independent of arrival order, micro-batch boundaries and restarts."""

import pytest
from pyspark.errors import StreamingQueryException

from tailgauge.jobs import JOBS
from tailgauge.session import scoped_settings
from tailgauge.sources.tables import stream_table
from tailgauge.storage import snapshots
from tailgauge.storage.snapshots import SnapshotTable
from tailgauge.storage.warehouse import open_tables
from tailgauge.streaming.flows import run_foreach_batch_with_name
from tests.building import (
    add_rows,
    make_timestamp,
    generate_edge_case_tables,
    make_bar,
    day,
    make_rate_document,
    make_position_line,
)
from tests.comparing import assert_matches_reference_sql, assert_rows


@pytest.fixture(scope="module")
def deliveries() -> list[dict]:
    """Split randomly ordered tables into two large batches and a small final one that affects only a few pairs."""
    tables = generate_edge_case_tables(seed=4, wild=True)
    bounds = {
        name: [0, len(rows) // 2, len(rows) - 4, len(rows)]
        for name, rows in tables.items()
    }
    return [
        {
            name: rows[bounds[name][i] : bounds[name][i + 1]]
            for name, rows in tables.items()
        }
        for i in range(3)
    ]


@pytest.mark.parametrize("name", ["stream_feed_health", "stream_latest_var"])
def test_processes_multiple_batches_in_one_run(
    spark, tmp_path, warehouse, deliveries, name
):
    for delivery in deliveries:
        data_dir = add_rows(tmp_path / "data", **delivery)
    assert_matches_reference_sql(
        JOBS[name](spark, data_dir, warehouse, files_per_batch=1), name, data_dir
    )
    assert open_tables(spark, warehouse).table(
        name.removeprefix("stream_")
    ).version() == len(deliveries)


def test_batch_name_is_reused_only_on_replay(spark, tmp_path):
    lines = stream_table(
        spark,
        add_rows(tmp_path / "data", position_lines=[make_position_line(0, "EURUSD")]),
        "position_lines",
    )
    batch_names = []

    def process_batch(batch_df, name):
        batch_names.append(name)
        if len(batch_names) == 1:
            raise RuntimeError("stopped after a write")

    with pytest.raises(StreamingQueryException, match="stopped after a write"):
        run_foreach_batch_with_name(lines, process_batch, str(tmp_path / "progress"))
    run_foreach_batch_with_name(lines, process_batch, str(tmp_path / "progress"))
    add_rows(tmp_path / "data", position_lines=[make_position_line(1, "EURUSD")])
    for checkpoint_dir in ("progress", "progress-anew"):
        run_foreach_batch_with_name(
            lines, process_batch, str(tmp_path / checkpoint_dir)
        )
    assert [batch_names.index(name) for name in batch_names] == [0, 0, 2, 3]


def test_single_row_batch_recomputes_only_affected_key(
    spark, tmp_path, warehouse, monkeypatch
):
    lines = [
        make_position_line(offset, pair)
        for offset in range(9)
        for pair in ("EURUSD", "USDJPY")
    ]
    data_dir = add_rows(tmp_path / "data", position_lines=lines)
    JOBS["stream_net_positions"](spark, data_dir, warehouse)
    add_rows(
        tmp_path / "data",
        position_lines=[make_position_line(3, "EURUSD", desk="Swaps")],
    )
    monkeypatch.setattr(SnapshotTable, "tidy", lambda table: None)
    JOBS["stream_net_positions"](spark, data_dir, warehouse)
    changes = open_tables(spark, warehouse).table("net_positions").changed_since(1)
    assert_rows(
        changes.select("date", "currency_pair", "net_size"), [(day(3), "EURUSD", 2000)]
    )


def test_latest_var_falls_back_or_is_deleted_when_return_is_dropped(
    spark, tmp_path, warehouse
):
    initial_documents = [
        make_rate_document(
            pair,
            [make_bar(offset, 1.0) for offset in (0, 199, 200)],
            make_timestamp(200),
        )
        for pair in ("EURUSD", "USDJPY")
    ]
    lines = [
        make_position_line(0, "EURUSD"),
        make_position_line(200, "EURUSD"),
        make_position_line(200, "USDJPY"),
    ]
    JOBS["stream_latest_var"](
        spark,
        add_rows(
            tmp_path / "data", rate_documents=initial_documents, position_lines=lines
        ),
        warehouse,
    )
    retractions = [
        make_rate_document(pair, [make_bar(200, None)], make_timestamp(201))
        for pair in ("EURUSD", "USDJPY")
    ]
    latest_var = JOBS["stream_latest_var"](
        spark, add_rows(tmp_path / "data", rate_documents=retractions), warehouse
    )
    assert_rows(latest_var.select("currency_pair", "date"), [("EURUSD", day(0))])


@pytest.mark.parametrize("name", ["stream_net_positions", "stream_position_rate_match"])
def test_month_partitions_written_by_multiple_tasks_are_not_rewritten(
    spark, tmp_path, warehouse, monkeypatch, name
):
    for pair in ("EURUSD", "USDJPY"):
        data_dir = add_rows(
            tmp_path / "data",
            position_lines=[make_position_line(offset, pair) for offset in range(360)],
        )
    monkeypatch.setattr(snapshots, "TOLERATED_FILE_BYTES", 8 * 1024)
    small_partition_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 100,
        "spark.sql.shuffle.partitions": 2,
    }
    with scoped_settings(
        spark,
        small_partition_conf
        | {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        assert_matches_reference_sql(
            JOBS[name](spark, data_dir, warehouse), name, data_dir
        )
    stored_tables = open_tables(spark, warehouse).stored()
    assert [table.superseded_folders() for table in stored_tables] == [[], []]
    assert any(
        usage.files > 1
        for table in stored_tables
        for usage in table.usage_by_month().values()
    )


def test_large_batches_update_latest_var_without_patches(
    spark, tmp_path, warehouse, deliveries, monkeypatch
):
    def fail_on_patch(*_):
        raise AssertionError("a patch was written")

    monkeypatch.setattr(snapshots, "SMALL_BATCH_BYTES", 0)
    monkeypatch.setattr(SnapshotTable, "patch", fail_on_patch)
    monkeypatch.setattr(snapshots, "TOLERATED_PATCH_SHARE", 0.01)
    for delivery in deliveries[:2]:
        data_dir = add_rows(tmp_path / "data", **delivery)
        assert_matches_reference_sql(
            JOBS["stream_latest_var"](spark, data_dir, warehouse),
            "stream_latest_var",
            data_dir,
        )
