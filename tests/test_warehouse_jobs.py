"""Tests that jobs run against a warehouse read its stored tables and return the same results as on the source data."""

from pathlib import Path

import pytest

from tailgauge import schemas
from tailgauge.datasets import open_datasets
from tailgauge.jobs import JOBS
from tailgauge.plans.daily import run
from tailgauge.sources.feeds import loaded_history
from tailgauge.storage.appends import AppendTable
from tailgauge.storage.warehouse import open_tables
from tests.comparing import assert_matches_reference_sql, assert_same_rows

# Together, these jobs cover every dataset.
READER_JOBS = [
    "rate_pull_plan",
    "rate_version_history",
    "suspect_rates",
    "unpriced_positions",
    "expected_shortfall",
    "current_var_rank",
    "cross_pair_var_usd",
    "desk_var_trend",
    "historical_stress_replay",
    "var_limit_usage",
]


@pytest.fixture(scope="module")
def loaded_warehouse(spark, awkward_data, tmp_path_factory) -> str:
    warehouse_dir = str(tmp_path_factory.mktemp("loaded"))
    run(spark, warehouse_dir, [loaded_history(spark, awkward_data)])
    return warehouse_dir


@pytest.mark.parametrize("name", READER_JOBS)
def test_job_on_warehouse_matches_reference_sql(
    spark, awkward_data, loaded_warehouse, name
):
    assert (
        assert_matches_reference_sql(
            JOBS[name](spark, loaded_warehouse), name, awkward_data
        )
        > 0
    )


def test_latest_fact_reads_only_latest_month_partition(spark, loaded_warehouse):
    input_files = [
        Path(file)
        for file in open_datasets(spark, loaded_warehouse).latest_fact.inputFiles()
    ]
    assert {(file.parents[3].name, file.parent.name) for file in input_files} == {
        ("fact", "month=2025-03-01")
    }


@pytest.mark.parametrize("name", ["rates", "positions", "returns", "fact"])
def test_stored_tables_match_declared_schemas(spark, loaded_warehouse, name):
    stored_df = getattr(open_tables(spark, loaded_warehouse), name).read()
    assert (
        stored_df.dtypes
        == spark.createDataFrame([], getattr(schemas, name.upper())).dtypes
    )


def test_var_sampling_error_does_not_read_raw_tables(
    spark, awkward_data, loaded_warehouse, monkeypatch
):
    monkeypatch.delattr(AppendTable, "read")
    job = JOBS["var_sampling_error"]
    warehouse_result, source_result = (
        job(spark, folder).toArrow() for folder in (loaded_warehouse, awkward_data)
    )
    assert_same_rows(warehouse_result, source_result)
