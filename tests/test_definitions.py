"""Check that every job with a reference SQL query returns the same rows as that query."""

import pytest

from tailgauge.jobs import JOBS
from tailgauge.plain_sql import find_sql_definitions
from tests.building import add_rows
from tests.comparing import assert_matches_reference_sql

JOBS_WITH_REFERENCE_SQL = sorted(JOBS.keys() & find_sql_definitions().keys())
QUALITY_GATED_JOBS = ["daily_returns", "daily_risk_run"]
ORDERED_SCAN_QUERIES = [
    "current_var_rank",
    "rate_version_history",
    "risk_concentration",
    "stream_position_rate_match",
    "stream_rate_jump_alerts",
]


@pytest.fixture(scope="module")
def empty_data(tmp_path_factory) -> str:
    return add_rows(
        tmp_path_factory.mktemp("empty"),
        instruments=[{"currency_pair": "EURUSD", "base_size": "5"}],
    )


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_matches_reference_sql_on_edge_cases(spark, awkward_data, wild_data, name):
    data_dir = awkward_data if name in QUALITY_GATED_JOBS else wild_data
    result_df = JOBS[name](spark, data_dir)
    assert assert_matches_reference_sql(result_df, name, data_dir) > 0


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_matches_reference_sql_on_sample_tables(spark, sample_data, name):
    assert (
        assert_matches_reference_sql(JOBS[name](spark, sample_data), name, sample_data)
        > 0
    )


@pytest.mark.parametrize("name", ORDERED_SCAN_QUERIES)
def test_matches_reference_sql_when_skewed_groups_are_split(
    spark, wild_data, every_group_is_hot, name
):
    assert_matches_reference_sql(JOBS[name](spark, wild_data), name, wild_data)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_handles_empty_feeds(spark, empty_data, name):
    result_df = JOBS[name](spark, empty_data)
    if name in JOBS_WITH_REFERENCE_SQL:
        assert_matches_reference_sql(result_df, name, empty_data)
    else:
        assert result_df.collect() == []
