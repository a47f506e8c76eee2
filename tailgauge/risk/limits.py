"""Value-at-Risk (VaR) limit usage and breaches per desk."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tailgauge.datasets import open_datasets
from tailgauge.functions.money import HALF_A_CENT
from tailgauge.functions.windows import desk_window, cumulative_frame
from tailgauge.storage.scratch import materialize
from tailgauge.storage.warehouse import open_tables

BREACH_STREAK_COLUMNS = ["spell_start", "spell_end", "spell_days"]


def var_limit_usage(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Compare each desk's daily VaR with its effective limit, and write the breach streaks to `limit_spells`."""
    datasets = open_datasets(spark, data_dir)
    usage = materialize(compare_with_limits(datasets.desk_fact, datasets.desk_limits))
    streaks = (
        usage.where(F.col("status") == "above")
        .groupBy("desk", *BREACH_STREAK_COLUMNS)
        .agg(F.max("usage").alias("peak_usage"))
    )
    open_tables(spark, warehouse).table("limit_spells").replace(streaks)
    return usage


def compare_with_limits(desk_fact: DataFrame, limits: DataFrame) -> DataFrame:
    """Compute limit usage per desk and day. A limit applies until superseded; the lowest of same-day limits is used.

    Limit changes are unioned with the daily totals and forward-filled within each desk.
    """
    var_usd = F.col("var_95_usd")
    limit_usd = F.col("var_limit_usd")
    daily_totals = (
        desk_fact.where(var_usd.isNotNull())
        .groupBy("date", "desk")
        .agg(F.sum(var_usd).alias("var_95_usd"))
    )
    limit_changes = (
        limits.dropna()
        .where((limit_usd >= 0) & (limit_usd < math.inf))
        .groupBy("desk", "valid_from")
        .agg(F.min(limit_usd).alias("var_limit_usd"))
        .select(
            "desk",
            F.col("valid_from").alias("date"),
            F.struct("valid_from", limit_usd).alias("limit"),
        )
    )
    forward_fill_window = cumulative_frame(
        Window.partitionBy("desk").orderBy("date", F.isnull("limit"))
    )
    status = (
        F.when(limit_usd.isNull(), "no_limit")
        .when(var_usd - limit_usd > HALF_A_CENT, "above")
        .otherwise("within")
    )
    return _with_breach_streaks(
        daily_totals.unionByName(limit_changes, allowMissingColumns=True)
        .withColumn(
            "limit", F.last("limit", ignorenulls=True).over(forward_fill_window)
        )
        .where(var_usd.isNotNull())
        .select("date", "desk", var_usd, "limit.*")
        .withColumns({"usage": F.try_divide(var_usd, limit_usd), "status": status})
    )


def _with_breach_streaks(daily_usage: DataFrame) -> DataFrame:
    is_breach = F.col("status") == "above"
    breach_date = F.when(is_breach, F.col("date"))
    streak_window = Window.partitionBy("desk", "stretch")
    start, end, length = (
        agg_func(breach_date).over(streak_window)
        for agg_func in (F.min, F.max, F.count)
    )
    metrics = start, end, length.cast("int")
    return (
        daily_usage.withColumn(
            "stretch", F.count_if(~is_breach).over(cumulative_frame(desk_window()))
        )
        .withColumns(
            {
                name: F.when(is_breach, metric)
                for name, metric in zip(BREACH_STREAK_COLUMNS, metrics, strict=True)
            }
        )
        .drop("stretch")
    )
