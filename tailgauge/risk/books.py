"""Load each desk's latest book and build historical return scenarios for its holdings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailgauge.datasets import open_datasets
from tailgauge.market.returns import return_series
from tailgauge.operators.joins import salted_left_join


def load_book_and_returns(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the latest book, which is materialized, and the full return history from `data_dir`."""
    data = open_datasets(spark, data_dir).with_stored_closes()
    return (
        data.latest_book.select(
            "date", "desk", "currency_pair", "exposure_usd", "var_95_usd"
        ),
        data.returns,
    )


def with_return_series(holdings: DataFrame, returns: DataFrame) -> DataFrame:
    """Add the pair's `days` and `returns` arrays, or null if absent. The join is salted, as many desks may hold a pair."""
    return salted_left_join(
        holdings, return_series(returns), "currency_pair", salt_by=["desk"]
    )


def replay_scenarios(book: DataFrame, returns: DataFrame) -> DataFrame:
    """Return one row per holding and `scenario_date` on which its pair has a non-null `scenario_return`."""
    return (
        with_return_series(book, returns)
        .select(
            *book.columns,
            F.inline(F.arrays_zip("days", "returns")).alias("day", "scenario_return")
        )
        .select(
            *book.columns,
            F.date_from_unix_date("day").alias("scenario_date"),
            "scenario_return"
        )
    )
