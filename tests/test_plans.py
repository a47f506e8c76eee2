"""Tests for the physical plan properties that jobs rely on to scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailgauge.datasets import open_datasets
from tailgauge.jobs import JOBS
from tailgauge.operators.latest import get_latest_records
from tailgauge.risk import fact
from tailgauge.storage.scratch import materialize

HISTORY_WINDOW_QUERIES = [
    "daily_var_history",
    "expected_shortfall",
    "ten_day_var",
    "ewma_var",
    "filtered_historical_var",
]


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_latest_records_applies_partial_group_limit_before_shuffle(spark, plan_of):
    versions = spark.range(1000).select(
        F.least("id", F.lit(5)).alias("key"), F.col("id").alias("time")
    )
    _, before_shuffle = plan_of(get_latest_records(versions, ["key"], ["time"])).split(
        "Exchange"
    )
    assert re.search(r"WindowGroupLimit .* 1, Partial", before_shuffle)


@pytest.mark.parametrize("name", HISTORY_WINDOW_QUERIES)
def test_per_pair_measures_use_one_shuffle_per_feed_plus_one(
    spark, sample_data, plan_of, name
):
    plan = plan_of(JOBS[name](spark, sample_data))
    assert plan.count("Exchange") == 3
    assert plan.count("FileScan") == 2
    assert "Join" not in plan and "Python" not in plan


def test_fact_sorts_rows_and_lookback_arrays_only_once(spark, sample_data, plan_of):
    last_stage = plan_of(open_datasets(spark, sample_data).fact).split("Exchange")[0]
    assert last_stage.count("Sort [") == last_stage.count("sort_array") == 1


def test_closes_scan_prunes_unused_nested_fields(spark, sample_data, plan_of):
    plan = plan_of(open_datasets(spark, sample_data).closes, "formatted")
    assert "results:array<struct<t:bigint,o:double,c:double>>" in plan


def test_fact_filter_is_pushed_down_to_scan(spark, sample_data, plan_of):
    filtered_df = open_datasets(spark, sample_data).fact.where(
        F.col("currency_pair") == "EURUSD"
    )
    assert re.search(
        r"PushedFilters: .*EqualTo\(currency_pair,EURUSD\)",
        plan_of(filtered_df, "formatted"),
    )


def test_latest_book_pushes_down_date_filter(spark, sample_data, plan_of, monkeypatch):
    plans = []

    def materialize_spy(df: DataFrame) -> DataFrame:
        plans.append(plan_of(df, "formatted"))
        return materialize(df)

    monkeypatch.setattr(fact, "materialize", materialize_spy)
    assert not open_datasets(spark, sample_data).latest_book.isEmpty()
    (plan,) = plans
    assert re.search(r"PushedFilters: .*EqualTo\(date,2025-12-", plan)
    assert "Broadcast" not in plan


@pytest.mark.parametrize("dataset", ["fact", "desk_fact"])
def test_feeds_are_not_broadcast(spark, sample_data, plan_of, dataset):
    assert "Broadcast" not in plan_of(
        getattr(open_datasets(spark, sample_data), dataset)
    )
