import json
import os
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest

from tailgauge.cli import main
from tailgauge.plans import monitor
from tailgauge.plans.daily import run
from tailgauge.plans.fact_changes import merge_changes, var_fact_changes
from tailgauge.plans.refresh import ImplausibleReturnsError, try_refresh_returns
from tailgauge.sources.feeds import loaded_history
from tailgauge.sources.rescue import feed_field_rescue
from tailgauge.storage.warehouse import open_tables
from tailgauge.streaming.latest_var import stream_latest_var
from tests.building import (
    add_rows,
    make_timestamp,
    make_bar,
    make_closes_df,
    day,
    make_rate_document,
    landed,
    make_position_line,
)
from tests.comparing import assert_matches_reference_sql, assert_rows


def add_input_batch(
    folder: Path,
    pair: str,
    closes: dict[int, float],
    timestamp: datetime = make_timestamp(9),
) -> str:
    bars = [make_bar(day_offset, close) for day_offset, close in closes.items()]
    return add_rows(
        folder,
        rate_documents=[make_rate_document(pair, bars, timestamp)],
        position_lines=[make_position_line(n, pair) for n in closes],
    )


def write_landing_file(root: Path, path: str, text: str, modified_at: datetime) -> None:
    file = root / "landing" / path
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_bytes(text.encode())
    os.utime(file, (modified_at.timestamp(), modified_at.timestamp()))


def test_quality_gate_uses_exact_decimals_and_preserves_last_valid_table(
    spark, warehouse
):
    tables = open_tables(spark, warehouse)
    valid_df = make_closes_df(spark, EURUSD={0: "1", 1: "1.149999", 2: None})
    invalid_df = make_closes_df(
        spark, EURUSD={0: "1", 1: "1.15"}, USDJPY={0: "0.000001", 1: "999999999999"}
    )
    assert try_refresh_returns(tables, valid_df) == (True, 2, 1, 0)
    assert try_refresh_returns(tables, invalid_df) == (False, 4, 0, 2)
    stored_df = tables.returns.read()
    assert dict(stored_df.dtypes)["daily_return"] == "decimal(18,16)"
    actual_df = stored_df.select("daily_return", stored_df.processed_time.isNotNull())
    assert_rows(actual_df, [(None, True), (Decimal("0.149999"), True)])
    rejected_df = tables.rejected_returns.read().select("currency_pair", "date")
    assert_rows(rejected_df, [("EURUSD", day(1)), ("USDJPY", day(1))])


def test_implausible_return_blocks_returns_and_fact_updates_until_corrected(
    spark, tmp_path, warehouse
):
    sources = [
        loaded_history(
            spark, add_input_batch(tmp_path / "data", "EURUSD", {0: 1.0, 1: 1.01})
        )
    ]
    tables = run(spark, warehouse, sources)
    add_input_batch(tmp_path / "data", "EURUSD", {2: 2.0}, make_timestamp(10))
    for _ in range(2):
        with pytest.raises(ImplausibleReturnsError, match="EURUSD on 2025-01-03"):
            run(spark, warehouse, sources)
    assert tables.returns.read().count() == tables.fact.read().count() == 2
    add_input_batch(tmp_path / "data", "EURUSD", {2: 1.02}, make_timestamp(11))
    assert run(spark, warehouse, sources).fact.read().count() == 3


def test_full_refresh_drops_removed_input_and_incremental_run_resumes_from_it(
    spark, tmp_path, warehouse
):
    def get_fact_pairs() -> list[str]:
        return sorted(
            row.currency_pair
            for row in open_tables(spark, warehouse).fact.read().collect()
        )

    run(
        spark,
        warehouse,
        [loaded_history(spark, add_input_batch(tmp_path / "old", "EURUSD", {0: 1.0}))],
    )
    with pytest.raises(ImplausibleReturnsError):
        run(
            spark,
            warehouse,
            [
                loaded_history(
                    spark, add_input_batch(tmp_path / "bad", "USDJPY", {0: 1.0, 1: 9.0})
                )
            ],
            "full",
        )
    assert get_fact_pairs() == ["EURUSD"]

    sources = [
        loaded_history(spark, add_input_batch(tmp_path / "new", "GBPUSD", {0: 1.0}))
    ]
    run(spark, warehouse, sources, "full")
    add_input_batch(tmp_path / "new", "USDCHF", {0: 1.0})
    tables = run(spark, warehouse, sources)
    assert get_fact_pairs() == ["GBPUSD", "USDCHF"]
    append_tables = tables.raw_rates, tables.raw_positions, tables.staged_rates
    assert [table.read().count() for table in append_tables] == [2, 2, 2]


def test_merging_fact_changes_is_idempotent(spark, wild_data, warehouse):
    changes_df = var_fact_changes(spark, wild_data, warehouse)
    assert {row.change_type for row in changes_df.collect()} == {
        "insert",
        "update",
        "delete",
    }
    tables = open_tables(spark, warehouse)
    merge_changes(tables.fact, tables.table("fact_changes").read())
    assert_matches_reference_sql(tables.fact.read(), "daily_risk_run", wild_data)
    assert var_fact_changes(spark, wild_data, warehouse).count() == 0


def test_monitor_refresh_is_atomic(spark, tmp_path, wild_data, warehouse, monkeypatch):
    monitor.risk_monitor_refresh(spark, wild_data, warehouse)
    monkeypatch.setitem(monitor.DATASETS, "stress_loss", lambda fact: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        monitor.risk_monitor_refresh(
            spark, add_input_batch(tmp_path / "other", "EURUSD", {0: 1.0}), warehouse
        )
    for name, dataset in monitor.read_monitor(open_tables(spark, warehouse)).items():
        assert_matches_reference_sql(dataset, name, wild_data)


def test_rescues_fields_from_landing_files(spark, tmp_path):
    write_landing_file(
        tmp_path, "rates/daily/a.json", '{"ticker": 5}', make_timestamp(0)
    )
    write_landing_file(
        tmp_path, "positions/b.json", '{}\n\n{"book": "G10"}', make_timestamp(0)
    )
    assert_rows(
        feed_field_rescue(spark, str(tmp_path)),
        [
            ("rates", "landing/rates/daily/a.json", 1, "ticker", "mistyped", "5"),
            ("positions", "landing/positions/b.json", 3, "book", "unknown", '"G10"'),
        ],
    )


def test_streams_latest_var_from_landing_directories(spark, tmp_path, warehouse):
    write_landing_file(
        tmp_path,
        "positions/a.json",
        json.dumps(make_position_line(1, "USDJPY"), default=str),
        make_timestamp(1),
    )
    for arrival, close, expected_var in [(1, 101, 10), (2, 98, 20)]:
        response = {
            "ticker": "C:USDJPY",
            "results": [make_bar(0, 100), make_bar(1, close)],
        }
        write_landing_file(
            tmp_path,
            f"rates/daily/{arrival}.json",
            json.dumps(response),
            make_timestamp(arrival),
        )
        assert_rows(
            stream_latest_var(spark, str(tmp_path), warehouse).select("var_95_usd"),
            [(expected_var,)],
        )


def test_cli_runs_end_to_end_from_landing_files(spark, tmp_path, warehouse, capsys):
    def write_rate_file(name: str, closes: dict[int, float]) -> None:
        response = {
            "ticker": "C:USDJPY",
            "results": [
                make_bar(day_offset, close) for day_offset, close in closes.items()
            ],
        }
        write_landing_file(
            tmp_path, f"rates/daily/{name}", json.dumps(response), make_timestamp(5)
        )

    write_rate_file("first.json", {0: 100, 1: 101})
    write_landing_file(
        tmp_path,
        "positions/a.json",
        json.dumps(make_position_line(1, "USDJPY"), default=str),
        make_timestamp(5),
    )
    command = ["run", "--warehouse", warehouse, "--landing", str(tmp_path)]
    assert main(command) == 0
    assert "|2025-01-02|10.0 " in capsys.readouterr().out
    write_rate_file("second.json", {2: 1})
    assert main(command) == 1
    assert "USDJPY on 2025-01-03" in capsys.readouterr().err
    assert main(["audit", "tables", "--warehouse", warehouse]) == 0
    assert "|rates|3|1|202.0|" in capsys.readouterr().out.replace(" ", "")
    assert main(["audit", "dates", "--warehouse", warehouse]) == 0
    assert "|2025-01-03|1|0|0|0|NULL|" in capsys.readouterr().out.replace(" ", "")
    assert main(["compact", "--warehouse", warehouse]) == 0
    assert "/rates/data/" in capsys.readouterr().out


def test_cli_runs_single_job(spark, tmp_path, sample_data):
    output = str(tmp_path / "plan")
    command = [
        "job",
        "rate_pull_plan",
        "--data",
        sample_data,
        "--run-time",
        "2025-12-15T23:00Z",
        "--output",
        output,
    ]
    assert main(command) == 0
    assert_matches_reference_sql(
        spark.read.parquet(output), "rate_pull_plan", sample_data
    )
    with pytest.raises(SystemExit):
        main(["job", "total_var", "--data", sample_data, "--zone", "UTC"])
