"""Data quality checks for rates that pass return validation but would still distort Value-at-Risk."""

import operator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailgauge.datasets import open_datasets
from tailgauge.functions.money import base_currency, quote_currency
from tailgauge.functions.windows import pair_window
from tailgauge.market.conversion import CURRENCY_DAY_KEY, filter_valid_quotes, usd_edges
from tailgauge.methodology import REPORTING_CURRENCY

FROZEN_AFTER_ROWS = 4
CROSS_RATE_TOLERANCE = 0.005

PRICES = ["open", "close", "high", "low"]
TRADED_PRICES = ["open", "close", "vwap"]


def suspect_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag missing, invalid or stale prices in the latest version of each bar."""
    return find_suspect_bars(open_datasets(spark, data_dir).rates)


def cross_rate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each cross pair's close with the rate implied by its two USD legs on the same day."""
    return compare_crosses(open_datasets(spark, data_dir).with_stored_closes().closes)


def find_suspect_bars(
    rates: DataFrame, stale_after_rows: int = FROZEN_AFTER_ROWS
) -> DataFrame:
    """Return one row per bar and failed check."""
    close = F.col("close")
    high = F.col("high")
    low = F.col("low")
    window = pair_window()
    unchanged_conditions = (
        close == F.lag(close, offset).over(window)
        for offset in range(1, stale_after_rows + 1)
    )
    conditions = {
        "missing_price": reduce(operator.or_, map(F.isnull, PRICES)),
        "not_positive": F.least(*PRICES) <= 0,
        "inverted_range": high < low,
        "outside_range": (high >= low)
        & ((F.greatest(*TRADED_PRICES) > high) | (F.least(*TRADED_PRICES) < low)),
        "frozen": reduce(operator.and_, unchanged_conditions),
    }
    findings = F.array(
        *(F.when(condition, finding) for finding, condition in conditions.items())
    )
    return (
        rates.withColumn("findings", findings)
        .select(
            "date",
            "currency_pair",
            F.explode_outer("findings").alias("finding"),
            "close",
        )
        .where(F.col("finding").isNotNull())
    )


def compare_crosses(
    closes: DataFrame, tolerance: float = CROSS_RATE_TOLERANCE
) -> DataFrame:
    """Compare quoted and implied rates for each date and cross pair with both USD legs quoted that day.

    XUSD takes precedence over USDX. `closes` is scanned more than once, so it should be materialized.
    """
    quotes = filter_valid_quotes(closes)
    usd_rate = F.when(F.col("is_base"), F.col("close")).otherwise(1 / F.col("close"))
    usd_rates = (
        usd_edges(quotes)
        .where(F.col("currency") != REPORTING_CURRENCY)
        .groupBy(*CURRENCY_DAY_KEY)
        .agg(F.max_by(usd_rate, "is_base"))
    )
    implied_rate = F.col("base_value") / F.col("quote_value")
    rate_ratio = F.col("close").cast("double") / implied_rate
    return (
        quotes.withColumns({"base": base_currency(), "quote": quote_currency()})
        .join(usd_rates.toDF("date", "base", "base_value"), ["date", "base"])
        .join(usd_rates.toDF("date", "quote", "quote_value"), ["date", "quote"])
        .select(
            "date",
            "currency_pair",
            "close",
            implied_rate.alias("implied_rate"),
            rate_ratio.alias("rate_ratio"),
            (~rate_ratio.between(1 - tolerance, 1 + tolerance)).alias("flagged"),
        )
    )
