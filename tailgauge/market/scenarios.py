"""Scenario reports for tracing each day's Value-at-Risk back to its underlying returns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailgauge.datasets import open_datasets
from tailgauge.market.lookback import list_scenarios, with_tail_percentiles


def trailing_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each day's Value-at-Risk scenarios: the latest 30 returns within 35 calendar days."""
    return list_scenarios(open_datasets(spark, data_dir).returns)


def lookback_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact 5th and 95th percentiles of each pair's trailing returns for every trading day."""
    return with_tail_percentiles(open_datasets(spark, data_dir).returns).select(
        "date",
        "currency_pair",
        "daily_return",
        F.size("sorted_returns").alias("return_count"),
        "percentile_5",
        "percentile_95",
    )
