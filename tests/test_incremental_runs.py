"""Check that incremental runs process only the affected data and match a full rebuild."""

import json
import random

import pytest
from tailgauge.plans.daily import load, run
from tailgauge.plans.monitor import read_monitor
from tailgauge.plans.pull_cycle import pull_and_run
from tailgauge.plans.refresh import ImplausibleReturnsError
from tailgauge.plans.upkeep import storage_report, find_unused_folders
from tailgauge.sources.feeds import landed_files, loaded_history
from tailgauge.storage.warehouse import open_tables
from tailgauge.streaming.drift import schema_drift
from tests.building import (
    add_rows,
    make_timestamp,
    make_bar,
    day,
    make_rate_document,
    landed,
    make_position_line,
)
from tests.comparing import assert_matches_reference_sql, assert_rows


def test_writes_only_changed_rows_after_restatement_dropped_return_and_trading_halt(
    spark, tmp_path, warehouse
):
    rng = random.Random(1)
    days = {
        "OLDUSD": range(300),
        "NILUSD": range(300),
        "GAPUSD": range(60),
        "RARUSD": range(300),
        "FIXUSD": range(300),
    }
    bars = {
        pair: [
            make_bar(day_offset, round(rng.uniform(1, 1.05), 5))
            for day_offset in days[pair]
        ]
        for pair in days
    }
    documents = [
        make_rate_document(pair, bars[pair], make_timestamp(300)) for pair in days
    ]
    lines = [
        make_position_line(n, pair, desk=f"Desk {n % 2}")
        for pair in days
        for n in days[pair][:: 7 if pair == "RARUSD" else 1]
    ]
    data_dir = add_rows(
        tmp_path / "data", rate_documents=documents, position_lines=lines
    )
    tables = run(spark, warehouse, [loaded_history(spark, data_dir)], by_desk=True)
    derived_tables = {
        "daily_returns": tables.returns,
        "var_fact": tables.fact,
        "desk_var_fact": tables.desk_fact,
    }
    rows_before = {
        name: set(table.read().drop("processed_time").collect())
        for name, table in derived_tables.items()
    }

    new_bars = {
        "OLDUSD": make_bar(20, 1.06),
        "NILUSD": make_bar(150, None),
        "GAPUSD": make_bar(300, 1.06),
        "RARUSD": make_bar(300, 1.06),
    }
    new_lines = [
        make_position_line(300, "GAPUSD", desk="Desk 0"),
        make_position_line(300, "RARUSD", desk="Desk 1"),
    ]
    new_documents = [
        make_rate_document(pair, [new_bars[pair]], make_timestamp(301))
        for pair in new_bars
    ]
    add_rows(tmp_path / "data", rate_documents=new_documents, position_lines=new_lines)
    run(spark, warehouse, [loaded_history(spark, data_dir)])

    assert tables.rates.changed_since(1).count() == len(new_bars)
    # A restated close affects 2 returns, 31 fact rows and 60 desk fact rows (30 per desk); a new close affects 1 row per table.
    for (name, table), affected_count in zip(
        derived_tables.items(), [2, 31, 60], strict=True
    ):
        df = table.read().drop("processed_time")
        changed_keys = {row[:2] for row in rows_before[name] ^ set(df.collect())}
        assert (
            table.changed_since(1).count()
            == len(changed_keys)
            == 2 * affected_count + 2
        )
        double_casts = (
            {"daily_return": df.daily_return.cast("double")}
            if table is tables.returns
            else {}
        )
        assert_matches_reference_sql(df.withColumns(double_casts), name, data_dir)
    assert_rows(
        storage_report(tables).select("max_month_files", "dead_files").distinct(),
        [(2, 0)],
    )


def test_rejected_return_fails_subsequent_runs_for_other_pairs(
    spark, tmp_path, warehouse
):
    def add_close_and_run(pair, day_offset, close):
        data_dir = add_rows(
            tmp_path / "data",
            rate_documents=[
                make_rate_document(
                    pair, [make_bar(day_offset, close)], make_timestamp(day_offset)
                )
            ],
        )
        run(spark, warehouse, [loaded_history(spark, data_dir)])

    add_close_and_run("EURUSD", 0, 1.0)
    for pair in ("EURUSD", "USDJPY"):
        with pytest.raises(ImplausibleReturnsError, match="EURUSD on 2025-04-11"):
            add_close_and_run(pair, 100, 2.0)


def test_rejected_pull_stores_pull_results_but_writes_no_returns(
    spark, tmp_path, warehouse
):
    instruments = [{"currency_pair": "EURUSD", "base_size": "5"}]
    initial_documents = [
        make_rate_document(
            "EURUSD",
            [make_bar(day_offset, 1.0) for day_offset in (0, 40, 80)],
            make_timestamp(80),
        )
    ]
    sources = [
        loaded_history(
            spark,
            add_rows(
                tmp_path / "data",
                instruments=instruments,
                rate_documents=initial_documents,
            ),
        )
    ]
    load(tables := open_tables(spark, warehouse), sources)

    def download(plan):
        add_rows(
            tmp_path / "data",
            rate_documents=[
                make_rate_document(
                    "EURUSD", [make_bar(40, 2.0), make_bar(41, 1.0)], make_timestamp(81)
                )
            ],
        )

    with pytest.raises(ImplausibleReturnsError, match="2 implausible returns"):
        pull_and_run(spark, warehouse, sources, make_timestamp(81), download)
    assert_rows(
        tables.pull_results.read().select("new_days", "revised_days", "last_date"),
        [(1, 1, day(80))],
    )
    assert tables.returns.live_folders() == tables.returns.superseded_folders() == []


def test_renamed_field_is_reported_as_schema_drift_and_files_are_processed_once(
    spark, tmp_path, warehouse
):
    for index, field_name in enumerate(["ticker", "symbol"]):
        rate_file = landed(
            f"rates/a/{index}.json", json.dumps({field_name: "C:EURUSD"})
        )
        data_dir = add_rows(tmp_path / "data", rate_files=[rate_file])
        tables = run(spark, warehouse, [landed_files(spark, data_dir)])
    run(spark, warehouse, [landed_files(spark, data_dir)])
    assert_rows(
        tables.rescued_values.read().select("run", "field", "raw_value"),
        [(2, "symbol", '"C:EURUSD"')],
    )
    assert_rows(
        schema_drift(tables).drop("feed", "json_type"),
        [
            (1, "ticker", 1, 0, "new"),
            (2, "ticker", 0, 0, "absent"),
            (2, "symbol", 1, 1, "new"),
            (3, "ticker", 0, 0, "absent"),
            (3, "symbol", 0, 0, "absent"),
        ],
    )


def test_pull_is_planned_from_warehouse_and_results_are_stored(
    spark, tmp_path, warehouse
):
    sizes = {"EURUSD": "5", "USDJPY": "5", "GBPUSD": ""}
    instruments = [
        {"currency_pair": pair, "base_size": size} for pair, size in sizes.items()
    ]
    initial_documents = [
        make_rate_document(
            "EURUSD", [make_bar(0, 1.0), make_bar(1, 1.0)], make_timestamp(1)
        )
    ]
    sources = [
        loaded_history(
            spark,
            add_rows(
                tmp_path / "data",
                instruments=instruments,
                rate_documents=initial_documents,
            ),
        )
    ]
    tables = run(spark, warehouse, sources)

    def download(plan):
        assert_rows(
            plan.select("currency_pair", "from_date"),
            [("EURUSD", day(1)), ("USDJPY", day(1))],
        )
        document = make_rate_document(
            "EURUSD",
            [make_bar(0, 1.0), make_bar(1, 1.01), make_bar(2, 1.0)],
            make_timestamp(2),
        )
        add_rows(tmp_path / "data", rate_documents=[document])

    pull_and_run(spark, warehouse, sources, make_timestamp(2), download)
    results_df = tables.pull_results.read().drop("from_date", "to_date", "landing_file")
    assert_rows(results_df, [(1, "EURUSD", 1, 1, day(2)), (1, "USDJPY", 0, 0, None)])
