"""Resample daily bars to weekly and monthly frequency."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailgauge.datasets import open_datasets
from tailgauge.functions.calendar import month_start


def rate_bars_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each pair's daily bars to weeks (starting Sunday) and calendar months, including volume and VWAP."""
    return resample(open_datasets(spark, data_dir).rates)


def resample(rates: DataFrame) -> DataFrame:
    """Compute weekly and monthly bars in a single aggregation. Each metric ignores days on which it is null."""
    period_starts = {
        "week": F.date_sub("date", F.dayofweek("date") - 1),
        "month": month_start("date"),
    }
    periods = (
        F.struct(F.lit(name).alias("period"), start.alias("period_start"))
        for name, start in period_starts.items()
    )
    vwap_weight = F.when(
        F.isnotnull("vwap") & (F.col("trading_volume") > 0),
        F.col("trading_volume").cast("double"),
    )

    def date_if_not_null(price_col: str) -> Column:
        return F.when(F.isnotnull(price_col), F.col("date"))

    return (
        rates.select("*", F.inline(F.array(*periods)))
        .groupBy("currency_pair", "period", "period_start")
        .agg(
            F.count("*").cast("int").alias("bar_count"),
            F.min_by("open", date_if_not_null("open")).alias("open"),
            F.max_by("close", date_if_not_null("close")).alias("close"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.sum("number_of_transactions").alias("number_of_transactions"),
            F.sum(F.col("trading_volume").cast("decimal(38,0)")).alias(
                "trading_volume"
            ),
            (F.sum(F.col("vwap") * vwap_weight) / F.sum(vwap_weight)).alias("vwap"),
        )
    )
