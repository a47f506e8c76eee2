"""Compute daily returns and prepare them as input for the risk jobs."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tailgauge.functions.money import relative_change
from tailgauge.functions.windows import rolling_frame, pair_window
from tailgauge.methodology import VOLATILITY_ROWS


def return_candidates(closes: DataFrame) -> DataFrame:
    """Compute unvalidated decimal returns against each pair's previous close, regardless of date gaps.

    The output includes both closes and preserves all other columns of `closes`.
    """
    close = F.col("close")
    prev_close = F.lag("close").over(pair_window())
    return closes.select(
        *(name for name in closes.columns if name != "close"),
        close.alias("close_rate"),
        prev_close.alias("prev_close_rate"),
        relative_change(close, prev_close).alias("daily_return"),
    )


def is_valid_return() -> Column:
    """Return the predicate for the `valid_return` rule. It checks the two closes to avoid a decimal division."""
    prev_close = F.col("prev_close_rate")
    return prev_close.isNull() | (F.col("close_rate").isNotNull() & (prev_close != 0))


def to_analysis_returns(returns: DataFrame) -> DataFrame:
    """Prepare computed or stored decimal returns for the risk jobs: cast to double and drop `processed_time`."""
    return returns.withColumn(
        "daily_return", F.col("daily_return").cast("double")
    ).drop("processed_time")


def compute_returns(closes: DataFrame) -> DataFrame:
    """Compute daily returns, dropping rows that fail `valid_return`. Implausibly large returns are kept."""
    return to_analysis_returns(return_candidates(closes).where(is_valid_return()))


def drop_null_returns(returns: DataFrame) -> DataFrame:
    """Drop rows with a null return and select the date, pair and return columns."""
    return returns.where(F.col("daily_return").isNotNull()).select(
        "date", "currency_pair", "daily_return"
    )


def return_series(returns: DataFrame) -> DataFrame:
    """Return one row per pair, with date-ordered arrays of non-null `returns` and their `days` since the Unix epoch.

    A pair has at most one return per day, so array size is bounded by the date range.
    """
    observations = F.sort_array(
        F.collect_list(F.struct(F.unix_date("date").alias("day"), "daily_return"))
    )
    return (
        drop_null_returns(returns)
        .groupBy("currency_pair")
        .agg(observations.alias("points"))
        .select(
            "currency_pair",
            F.col("points.day").alias("days"),
            F.col("points.daily_return").alias("returns"),
        )
    )


def rolling_volatility(window: WindowSpec, n_rows: int = VOLATILITY_ROWS) -> Column:
    """Compute the sample standard deviation of `daily_return` over the trailing `n_rows` rows."""
    return F.stddev_samp("daily_return").over(rolling_frame(window, n_rows))


def root_mean_square(frame: WindowSpec) -> Column:
    """Compute the root mean square (zero-mean volatility) of `daily_return` over a window frame."""
    daily_return = F.col("daily_return")
    return F.sqrt(F.avg(daily_return * daily_return).over(frame))
