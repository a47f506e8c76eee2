"""Value-at-Risk (VaR) datasets and metrics for the risk dashboard.

The jobs at the top load the fact table from a data directory or warehouse. The transformations below them accept
any fact DataFrame, or the materialized rows for its latest date.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tailgauge.datasets import open_datasets
from tailgauge.functions.money import in_usd
from tailgauge.methodology import STRESS_MOVE, TREND_ROWS
from tailgauge.operators.ordered import build_ordered_groups, running_count, running_sum
from tailgauge.storage.scratch import materialize

# Display prefixes for an increase, a decrease and no change.
UP, DOWN, LEVEL = "↑ +", "↓ ", "→ "

NUM_TOP_PAIRS = 3

# 80%, minus a tolerance so that floating-point error does not exclude a share of exactly 80%.
CUMULATIVE_SHARE_THRESHOLD = 0.8 - 1e-13


def daily_var_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily VaR per pair and desk, with each holding's rows numbered newest first."""
    return number_history(open_datasets(spark, data_dir).fact)


def current_var_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank pairs and desks by their VaR on the latest date."""
    return rank_holdings(open_datasets(spark, data_dir).latest_fact)


def var_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total VaR per date, with the relative change from the previous date and its display text."""
    return daily_changes(open_datasets(spark, data_dir).fact)


def stress_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the loss in USD if every pair moves 1% against the latest positions."""
    return compute_shock_loss(open_datasets(spark, data_dir).latest_fact)


def var_by_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the latest VaR by pair, largest first, alongside the portfolio total."""
    return compute_pair_shares(open_datasets(spark, data_dir).latest_fact)


def volatility_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data for summed 30-day volatility per day, over each holding's latest 30 rows."""
    return compute_trend(
        daily_var_history(spark, data_dir),
        F.sum("volatility_30d").alias("volatility_30d_sum"),
    )


def var_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data for total VaR in USD per day, over each holding's latest 30 rows."""
    return compute_trend(
        daily_var_history(spark, data_dir), F.sum("var_95_usd").alias("var_95_usd")
    )


def total_var(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total portfolio VaR on the latest date as a single row."""
    return compute_portfolio_total(open_datasets(spark, data_dir).latest_fact)


def latest_var_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the display text for the latest change in total VaR, classified as up, down or flat."""
    return get_latest_change(var_delta(spark, data_dir))


def risk_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each day's total VaR is concentrated in the largest pairs."""
    return compute_concentration(open_datasets(spark, data_dir).fact)


def number_history(fact: DataFrame) -> DataFrame:
    """Return the fact rows with `days_ago`, a 1-based row number per holding, newest first."""
    recency_window = Window.partitionBy("currency_pair", "desk").orderBy(F.desc("date"))
    return fact.drop("percentile_5", "percentile_95").withColumn(
        "days_ago", F.row_number().over(recency_window)
    )


def rank_holdings(latest_fact: DataFrame) -> DataFrame:
    """Rank one date's holdings by descending VaR, nulls last. `var_rank` starts at 1."""
    holdings = latest_fact.select(
        "currency_pair", "desk", "var_95_base_currency", "var_95_usd"
    )
    ranked = build_ordered_groups(
        holdings, [], [*_order_by_var_desc(), "desk"]
    ).with_columns(var_rank=running_count())
    return ranked.rows().withColumn("var_rank", F.col("var_rank").cast("int"))


def daily_changes(fact: DataFrame) -> DataFrame:
    """Compute total VaR and its relative change per date. The unpartitioned window only processes one row per date."""
    recency_window = Window.orderBy(F.desc("date"))
    total = F.col("var_95_usd")
    change = F.col("var_95_usd_delta")
    prefix = F.when(change > 0, UP).when(change < 0, DOWN).otherwise(LEVEL)
    display_text = F.format_string("%s%.1f%%", prefix, F.round(100 * change, 1))
    return (
        fact.groupBy("date")
        .agg(F.sum("var_95_usd").alias("var_95_usd"))
        .select(
            "*",
            (F.try_divide(total, F.lead(total).over(recency_window)) - 1).alias(
                "var_95_usd_delta"
            ),
            F.row_number().over(recency_window).alias("days_ago"),
        )
        .withColumn(
            "var_change_display",
            F.when(change.isNotNull() & ~F.isnan(change), display_text),
        )
    )


def compute_shock_loss(latest_fact: DataFrame, shock: float = STRESS_MOVE) -> DataFrame:
    """Return the total stress loss as one row. The shock is adverse for every position, so direction is ignored."""
    return latest_fact.agg(
        F.sum(in_usd(F.col("position_size") * shock)).alias("stress_loss_1pct")
    )


def compute_portfolio_total(latest_fact: DataFrame) -> DataFrame:
    """Sum one date's VaR without netting between positions."""
    return latest_fact.agg(F.sum("var_95_usd").alias("total_var_95_usd"))


def compute_pair_shares(latest_fact: DataFrame) -> DataFrame:
    """Compute each pair's share of one date's total VaR, largest first."""
    pair_totals = latest_fact.groupBy("currency_pair").agg(
        F.sum("var_95_usd").alias("var_95_usd")
    )
    return (
        pair_totals.withColumn(
            "total_var_95_usd", compute_portfolio_total(latest_fact).scalar()
        )
        .withColumn("share", F.try_divide("var_95_usd", "total_var_95_usd"))
        .orderBy(*_order_by_var_desc())
    )


def compute_trend(
    history: DataFrame, agg_expr: Column, num_rows: int = TREND_ROWS
) -> DataFrame:
    """Aggregate by date over each holding's latest `num_rows` rows."""
    recent_history = history.where(F.col("days_ago") <= num_rows)
    return recent_history.groupBy("date").agg(
        agg_expr, F.count("*").alias("position_count")
    )


def get_latest_change(changes: DataFrame) -> DataFrame:
    """Return the latest change as one row, all null if the input is empty.

    `change_class` follows the displayed sign, so a decrease that rounds to 0.0 is flat.
    """
    display_text = F.col("var_change_display")
    change_class = (
        F.when(display_text.contains("+"), "up")
        .when(display_text.contains("-"), "down")
        .when(display_text.isNotNull(), "flat")
    )
    latest_change = changes.agg(
        F.max("date").alias("as_of_date"),
        F.max_by(display_text, "date").alias("var_change_display"),
    )
    return latest_change.withColumn("change_class", change_class)


def compute_concentration(fact: DataFrame) -> DataFrame:
    """Compute each date's top pair, top-three share, Herfindahl index and number of pairs covering 80% of VaR."""
    var_usd = F.col("var_95_usd")
    rank = F.col("place")
    total = F.col("total")
    pair_var = materialize(fact.select("date", "currency_pair", var_usd)).where(
        var_usd > 0
    )
    daily_totals = F.broadcast(
        pair_var.groupBy("date").agg(F.sum(var_usd).alias("total"))
    )
    share = var_usd / total
    return (
        build_ordered_groups(pair_var, ["date"], _order_by_var_desc())
        .with_columns(place=running_count(), leading=running_sum(var_usd))
        .rows()
        .join(daily_totals, "date")
        .groupBy("date")
        .agg(
            F.count("*").alias("pair_count"),
            F.min_by("currency_pair", rank).alias("top_pair"),
            F.sum(F.when(rank <= NUM_TOP_PAIRS, share)).alias("top3_share"),
            F.sum(share * share).alias("concentration_index"),
            F.min(
                F.when(F.col("leading") / total >= CUMULATIVE_SHARE_THRESHOLD, rank)
            ).alias("pairs_for_80pct"),
        )
    )


def _order_by_var_desc() -> list[Column]:
    return [F.desc("var_95_usd"), F.asc("currency_pair")]
