"""Rolling and exponentially weighted volatility of returns. Both are daily, not annualised."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tailgauge.datasets import open_datasets
from tailgauge.functions.windows import pair_window, cumulative_frame
from tailgauge.market.returns import rolling_volatility
from tailgauge.storage.scratch import materialize

EWMA_DECAY = 0.94

# Lower bound on the decay weight that squared returns are divided by, to prevent overflow.
MIN_DECAY_WEIGHT = 1e-100


def market_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 30-day volatility for every quoted pair, held or not, along with the daily market average."""
    return with_market_average(open_datasets(spark, data_dir).returns)


def with_market_average(returns: DataFrame) -> DataFrame:
    """Compute each pair's rolling volatility and join it to the daily average across pairs.

    The average is aggregated and joined back because a window partitioned by date would put all pairs in one task.
    It has one row per date, so the broadcast size is bounded by the date range.
    """
    volatility = rolling_volatility(pair_window()).alias("volatility_30d")
    pair_volatilities = materialize(returns.select("date", "currency_pair", volatility))
    market_averages = pair_volatilities.groupBy("date").agg(
        F.avg("volatility_30d").alias("market_volatility_30d")
    )
    return pair_volatilities.join(F.broadcast(market_averages), "date")


def with_ewma_volatility(returns: DataFrame, decay: float = EWMA_DECAY) -> DataFrame:
    """Add `ewma_volatility`: sqrt(v), where v = decay * v + (1 - decay) * r^2, seeded with the first squared return.

    The recurrence unrolls to a running sum of squared returns scaled by decay^-n. That factor would overflow on a
    very long series, so it resets for each block of returns and the totals of completed blocks are carried forward.
    No history is truncated.
    """
    block_size = int(math.log(MIN_DECAY_WEIGHT) / math.log(decay))
    daily_return = F.col("daily_return")
    return_count = F.col("seen")
    block_idx = F.col("block")
    block_sum = F.col("block_sum")
    pair_frame = cumulative_frame(pair_window())
    block_frame = cumulative_frame(
        Window.partitionBy("currency_pair", block_idx).orderBy("date")
    )

    decay_weight = F.pow(decay, return_count - block_idx * block_size)
    scaled_square = (
        F.when(return_count == 1, 1.0).otherwise(1 - decay)
        * daily_return
        * daily_return
        / decay_weight
    )
    is_block_end = daily_return.isNotNull() & (return_count % block_size == 0)
    prev_block_sums = F.slice(
        F.collect_list(F.when(is_block_end, block_sum)).over(pair_frame), 1, block_idx
    )
    carried_variance = F.aggregate(
        "earlier_blocks", F.lit(0.0), lambda acc, x: (acc + x) * decay**block_size
    )
    return (
        returns.withColumn("seen", F.count(daily_return).over(pair_frame))
        .withColumn(
            "block",
            F.floor(F.greatest(return_count - 1, F.lit(0)) / block_size).cast("int"),
        )
        .withColumn("block_sum", F.sum(scaled_square).over(block_frame))
        .withColumn("earlier_blocks", prev_block_sums)
        .select(
            *returns.columns,
            F.sqrt((carried_variance + block_sum) * decay_weight).alias(
                "ewma_volatility"
            )
        )
    )
