"""Desk-level Value-at-Risk analytics: change attribution, trends and monthly rollups."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailgauge.datasets import open_datasets
from tailgauge.functions.calendar import month_start
from tailgauge.functions.money import select_adverse, zero_unless_open, in_usd
from tailgauge.functions.windows import desk_window, holding_window, rolling_frame
from tailgauge.methodology import TREND_ROWS

MIN_EFFECT = 0.0001
STEADY_SLOPE_THRESHOLD = 0.005
ROLLUP_WILDCARD = "*"


def var_change_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each daily change in a position's Value-at-Risk to its size, its tail return and the exchange rate."""
    return attribute_var_changes(open_datasets(spark, data_dir).desk_fact)


def desk_var_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the Value-at-Risk trend for each desk and day, based on the desk's last 30 daily totals."""
    return compute_desk_trends(open_datasets(spark, data_dir).desk_fact)


def desk_var_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly mean, minimum, maximum and closing Value-at-Risk at holding, desk, pair and firm level."""
    return compute_monthly_rollup(open_datasets(spark, data_dir).desk_fact)


def attribute_var_changes(desk_fact: DataFrame) -> DataFrame:
    """Decompose changes in Value-at-Risk (size * tail * rate) into additive effects by varying one factor at a time."""
    factors = {
        "size": zero_unless_open(F.col("position_size")),
        "tail": F.abs(select_adverse(F.col("percentile_5"), F.col("percentile_95"))),
        "rate": in_usd(F.lit(1.0)),
    }
    window = holding_window()
    size, tail, rate = (F.col(name) for name in factors)
    prev_size, prev_tail, prev_rate = (F.col(f"previous_{name}") for name in factors)
    return (
        desk_fact.select(
            "date",
            "currency_pair",
            "desk",
            *(factor.alias(name) for name, factor in factors.items()),
        )
        .withColumns(
            {
                f"previous_{name}": F.lag(name).over(window)
                for name in ["date", *factors]
            }
        )
        .dropna()
        .select(
            "date",
            "currency_pair",
            "desk",
            "previous_date",
            _zero_if_negligible((size - prev_size) * prev_tail * prev_rate).alias(
                "size_effect"
            ),
            _zero_if_negligible(size * (tail - prev_tail) * prev_rate).alias(
                "tail_effect"
            ),
            _zero_if_negligible(size * tail * (rate - prev_rate)).alias("rate_effect"),
        )
    )


def compute_desk_trends(
    desk_fact: DataFrame, window_size: int = TREND_ROWS
) -> DataFrame:
    """Compute the rolling mean and least-squares slope of each desk's daily Value-at-Risk totals."""
    window = rolling_frame(desk_window(), window_size)
    total = F.col("var_95_usd")
    slope = F.col("slope_usd_per_day")
    return (
        desk_fact.groupBy("date", "desk")
        .agg(F.sum("var_95_usd").alias("var_95_usd"))
        .where(total.isNotNull())
        .select(
            "*",
            F.avg(total).over(window).alias("mean_var_usd"),
            F.regr_slope(total, F.unix_date("date"))
            .over(window)
            .alias("slope_usd_per_day"),
        )
        .withColumn(
            "trend",
            F.when(F.abs(slope) <= STEADY_SLOPE_THRESHOLD, "steady")
            .when(slope > 0, "rising")
            .when(slope < 0, "falling"),
        )
    )


def compute_monthly_rollup(desk_fact: DataFrame) -> DataFrame:
    """Aggregate all four levels in one pass over the fact table. Columns outside a grouping set are filled with "*"."""
    grouping_sets = [
        ("date", "desk", "currency_pair"),
        ("date", "desk"),
        ("date", "currency_pair"),
        ("date",),
    ]
    by_desk = F.grouping("desk") == 0
    by_pair = F.grouping("currency_pair") == 0
    level = (
        F.when(by_desk & by_pair, "holding")
        .when(by_desk, "desk")
        .when(by_pair, "pair")
        .otherwise("firm")
    )
    return (
        desk_fact.groupingSets(grouping_sets, "date", "desk", "currency_pair")
        .agg(level.alias("level"), F.sum("var_95_usd").alias("total"))
        .where(F.col("total").isNotNull())
        .fillna(ROLLUP_WILDCARD, ["desk", "currency_pair"])
        .groupBy(
            "level", "desk", "currency_pair", month_start("date").alias("month_start")
        )
        .agg(
            F.count("*").cast("int").alias("day_count"),
            F.avg("total").alias("mean_var_usd"),
            F.min("total").alias("low_var_usd"),
            F.max("total").alias("high_var_usd"),
            F.max_by("total", "date").alias("closing_var_usd"),
        )
    )


def _zero_if_negligible(effect: Column) -> Column:
    return F.when(F.abs(effect) < MIN_EFFECT, 0.0).otherwise(effect)
