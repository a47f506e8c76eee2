"""Market-wide tail quantiles of returns, pooled across all pairs."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailgauge.datasets import open_datasets
from tailgauge.functions.calendar import month_label, month_start
from tailgauge.market.returns import drop_null_returns

PROBABILITIES = tuple(map(Decimal, ("0.01", "0.05", "0.50", "0.95", "0.99")))

# Accuracy for `percentile_approx`: the rank error is at most the number of returns divided by this value.
ACCURACY = 5_000


def approx_return_tails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate return quantiles across all pairs, per month and over the full history."""
    return pooled_quantiles(open_datasets(spark, data_dir).returns)


def pooled_quantiles(
    returns: DataFrame, probabilities: Sequence[Decimal] = PROBABILITIES
) -> DataFrame:
    """Compute monthly and overall approximate quantiles of the pooled returns.

    Exact quantiles would shuffle an entire period into one task; here each task emits only a small sketch.
    """
    probability_array = F.lit(list(probabilities))
    return (
        drop_null_returns(returns)
        .withColumn("month", month_start("date"))
        .rollup("month")
        .agg(
            F.count("*").alias("return_count"),
            F.percentile_approx("daily_return", probability_array, ACCURACY).alias(
                "found"
            ),
        )
        .select("*", F.posexplode("found").alias("place", "quantile_return"))
        .select(
            F.coalesce(month_label(F.col("month")), F.lit("all")).alias("period"),
            F.get(probability_array, "place").cast("decimal(3,2)").alias("probability"),
            "return_count",
            "quantile_return",
        )
    )
