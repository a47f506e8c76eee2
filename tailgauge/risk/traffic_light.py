"""The supervisory traffic-light backtest (Basel Committee, 1996), applied to each desk's portfolio.

Under a correct Value-at-Risk model, the number of breaches in the last 250 days is binomially distributed. The zone
is determined by the cumulative probability of the observed breach count.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tailgauge.datasets import open_datasets
from tailgauge.functions.windows import desk_window, rolling_frame
from tailgauge.market.lookback import with_returns_by_age
from tailgauge.methodology import CONFIDENCE
from tailgauge.risk.backtest import is_breach, with_backtest_outcomes
from tailgauge.risk.diversification import compute_diversified_var

BACKTEST_WINDOW_DAYS = 250
# With fewer observations than this, one or two chance breaches would determine the zone.
MIN_BACKTEST_DAYS = 60

# Cumulative probability thresholds for the yellow and red zones.
YELLOW_FROM, RED_FROM = 0.95, 0.9999


def desk_traffic_light(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each desk's diversified VaR as green, yellow or red by its breaches in the last 250 days."""
    datasets = open_datasets(spark, data_dir)
    return assign_zones(
        compute_desk_outcomes(datasets.desk_positions, datasets.returns)
    )


def compute_desk_outcomes(desk_positions: DataFrame, returns: DataFrame) -> DataFrame:
    """Compute each desk's daily diversified VaR, its P&L on its next trading day and a breach flag.

    VaR and P&L cover only the positions that can be backtested on that day. Pairs that next trade later are excluded.
    """
    outcomes = with_backtest_outcomes(desk_positions, with_returns_by_age(returns))
    var_usd = F.col("diversified_var_usd")
    pnl = F.col("pnl_usd")
    desk_outcomes = (
        compute_diversified_var(
            outcomes, ["date", "desk", "next_date"], pnl_usd=F.sum(pnl)
        )
        .withColumn(
            "previous_date",
            F.lag("date").over(Window.partitionBy("desk").orderBy("date", "next_date")),
        )
        .where(~F.col("date").eqNullSafe(F.col("previous_date")))
    )
    return desk_outcomes.select(
        "date", "desk", var_usd, pnl, is_breach(pnl, var_usd).alias("breach")
    )


def assign_zones(outcomes: DataFrame, days: int = BACKTEST_WINDOW_DAYS) -> DataFrame:
    """Add rolling `observations`, `breaches`, `cumulative_probability` and `zone` (null below 60 observations)."""
    window = rolling_frame(desk_window(), days)
    breaches = F.col("breaches")
    cdf = F.col("cumulative_probability")
    zone = (
        F.when((breaches == 0) | (cdf < YELLOW_FROM), "green")
        .when(cdf < RED_FROM, "yellow")
        .otherwise("red")
    )
    return (
        outcomes.withColumns(
            {
                "observations": F.count("*").over(window),
                "breaches": F.count_if("breach").over(window),
            }
        )
        .withColumn(
            "cumulative_probability",
            _binomial_cdf(breaches, F.col("observations"), float(1 - CONFIDENCE)),
        )
        .withColumn("zone", F.when(F.col("observations") >= MIN_BACKTEST_DAYS, zone))
    )


def _binomial_cdf(successes: Column, trials: Column, probability: float) -> Column:
    """Evaluate the binomial CDF in Horner form, using the ratio of consecutive terms to avoid factorials."""
    odds = probability / (1 - probability)
    horner_sum = F.aggregate(
        F.sequence(successes, F.lit(1)),
        F.lit(1.0),
        lambda acc, k: 1 + acc * odds * (trials - k + 1) / k,
    )
    return F.pow(1 - probability, trials) * F.when(successes > 0, horner_sum).otherwise(
        1.0
    )
