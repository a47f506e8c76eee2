"""Sampling error of Value-at-Risk (VaR) estimated from a small sample of returns.

The bootstrap standard error is computed exactly rather than by random resampling. A resample's percentile depends
on only two adjacent order statistics. The probability that these are the i-th and j-th smallest original returns
depends only on the sample size, so one small lookup table of probabilities covers every position.
"""

from collections.abc import Iterator
from math import comb

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailgauge.datasets import open_datasets
from tailgauge.functions.money import LONG, SHORT, select_adverse, in_usd
from tailgauge.methodology import CONFIDENCE, LOOKBACK


def var_sampling_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard error of each open position's latest VaR."""
    return compute_bootstrap_standard_errors(
        open_datasets(spark, data_dir).latest_scenarios
    )


def compute_bootstrap_standard_errors(
    position_var: DataFrame, max_sample_size: int = LOOKBACK.rows
) -> DataFrame:
    """Compute the standard deviation of each position's VaR over all bootstrap resamples of its scenarios."""
    reported_tail = F.abs(select_adverse(F.col("percentile_5"), F.col("percentile_95")))

    def compute_deviation(outcome: Column) -> Column:
        # Center on the reported percentile so identical returns give exactly 0, and to limit numerical cancellation.
        lower = F.get("sorted_returns", outcome["below"])
        upper = F.get("sorted_returns", outcome["above"])
        return F.abs(lower + F.col("fraction") * (upper - lower)) - reported_tail

    def compute_moment(power: int) -> Column:
        return F.aggregate(
            "outcomes",
            F.lit(0.0),
            lambda acc, outcome: acc
            + outcome["chance"] * compute_deviation(outcome) ** power,
        )

    stddev = F.sqrt(F.greatest(compute_moment(2) - compute_moment(1) ** 2, F.lit(0.0)))
    return (
        position_var.where(F.col("var_95_usd").isNotNull())
        .withColumn("return_count", F.size("sorted_returns"))
        .join(
            F.broadcast(
                _build_probability_table(position_var.sparkSession, max_sample_size)
            ),
            ["direction", "return_count"],
        )
        .select(
            "currency_pair",
            "var_95_usd",
            "return_count",
            (F.abs(in_usd(F.col("position_size"))) * stddev).alias(
                "standard_error_usd"
            ),
        )
    )


def iter_adjacent_rank_probabilities(
    n: int, index: int
) -> Iterator[tuple[int, int, float]]:
    """Yield (i, j, probability) that a sorted resample of n ranks has i at `index` and j at `index + 1` (0-based)."""
    lower_count = index + 1
    upper_count = n - index - 1

    def compute_cdf(i: int) -> float:
        p = (i + 1) / n
        return sum(
            comb(n, draws) * p**draws * (1 - p) ** (n - draws)
            for draws in range(lower_count, n + 1)
        )

    for i in range(n):
        lower_max_weight = comb(n, lower_count) * (
            ((i + 1) / n) ** lower_count - (i / n) ** lower_count
        )
        distinct_rank_probs = {
            j: lower_max_weight
            * (((n - j) / n) ** upper_count - ((n - j - 1) / n) ** upper_count)
            for j in range(i + 1, n)
        }
        yield i, i, max(
            compute_cdf(i) - compute_cdf(i - 1) - sum(distinct_rank_probs.values()), 0.0
        )
        yield from ((i, j, prob) for j, prob in distinct_rank_probs.items())


def _build_probability_table(spark: SparkSession, max_sample_size: int) -> DataFrame:
    """Build a lookup table with a long and a short row per sample size, independent of data volume."""
    rows = []
    for direction, quantile in {LONG: 1 - CONFIDENCE, SHORT: CONFIDENCE}.items():
        for n in range(1, max_sample_size + 1):
            index, fraction = divmod(quantile * (n - 1), 1)
            outcomes = [
                {"below": i, "above": j, "chance": prob}
                for i, j, prob in iter_adjacent_rank_probabilities(n, int(index))
            ]
            rows.append(
                {
                    "direction": direction,
                    "return_count": n,
                    "fraction": float(fraction),
                    "outcomes": outcomes,
                }
            )
    return spark.createDataFrame(pa.Table.from_pylist(rows))
