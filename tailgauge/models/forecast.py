"""Forecast volatility over the next five trading days with a single model pooled across all pairs.

The model combines daily, weekly, monthly and full-history volatility (following Corsi, 2009). Features and labels
are normalised by each pair's baseline volatility, so low- and high-volatility pairs can share the same coefficients.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailgauge.datasets import open_datasets
from tailgauge.functions.windows import rolling_frame, pair_window, cumulative_frame
from tailgauge.market.returns import drop_null_returns, root_mean_square
from tailgauge.methodology import TRAINING_CUTOFF
from tailgauge.models.regression import fit_linear_score
from tailgauge.storage.scratch import materialize_with_count

HORIZON = 5
HISTORY = 30
PREDICTORS = [
    "last_move",
    "naive_volatility",
    "fortnight_volatility",
    "month_volatility",
    "month_mean_move",
]

# Cap training labels at this multiple of the baseline volatility so that outliers cannot dominate the fit.
MAX_SURPRISE = 10


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all pairs and return next week's predicted volatility with the actual value and naive forecast."""
    return forecast_volatility(open_datasets(spark, data_dir).returns)


def forecast_volatility(
    returns_df: DataFrame, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Train on outcomes known before `cutoff`, and forecast the dates on or after it."""
    baseline = (F.col("month_volatility") + F.col("past_volatility")) / 2
    is_training_row = (F.col("outcome_date") < cutoff) & (baseline > 0)
    examples_df, training_count = materialize_with_count(
        _build_examples(returns_df), is_training_row
    )
    forecast = F.col("naive_volatility")
    if training_count:
        features = [F.col(predictor) / baseline for predictor in PREDICTORS]
        label = F.least(F.col("actual_volatility") / baseline, F.lit(MAX_SURPRISE))
        score = fit_linear_score(
            examples_df.where(is_training_row), features, label, "gaussian"
        )
        forecast = F.when(
            baseline > 0, baseline * F.greatest(score, F.lit(0.0))
        ).otherwise(0.0)
    return examples_df.where(F.col("date") >= cutoff).select(
        "date",
        "currency_pair",
        "actual_volatility",
        "naive_volatility",
        forecast.alias("predicted_volatility"),
    )


def _build_examples(returns_df: DataFrame) -> DataFrame:
    window = pair_window()
    abs_return = F.abs("daily_return")
    examples_df = drop_null_returns(returns_df).select(
        "date",
        "currency_pair",
        F.row_number().over(window).alias("place"),
        F.lead("date", HORIZON).over(window).alias("outcome_date"),
        root_mean_square(window.rowsBetween(1, HORIZON)).alias("actual_volatility"),
        abs_return.alias("last_move"),
        root_mean_square(rolling_frame(window, HORIZON)).alias("naive_volatility"),
        root_mean_square(rolling_frame(window, 2 * HORIZON)).alias(
            "fortnight_volatility"
        ),
        root_mean_square(rolling_frame(window, HISTORY)).alias("month_volatility"),
        F.avg(abs_return).over(rolling_frame(window, HISTORY)).alias("month_mean_move"),
        root_mean_square(cumulative_frame(window)).alias("past_volatility"),
    )
    return examples_df.where(
        (F.col("place") >= HISTORY) & F.col("outcome_date").isNotNull()
    ).drop("place")
