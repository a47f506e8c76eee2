"""Position valuation for cases not covered by the fact table's same-day rate and simplified USD conversion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailgauge.datasets import open_datasets
from tailgauge.functions.money import (
    base_currency,
    in_usd,
    is_open,
    is_well_formed_pair,
    quote_currency,
    apply_direction_sign,
)
from tailgauge.functions.windows import pair_window
from tailgauge.market.conversion import CURRENCY_DAY_KEY, find_usd_routes
from tailgauge.methodology import REPORTING_CURRENCY, STRESS_MOVE
from tailgauge.schemas import PAIR_DAY


def positions_asof_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value every desk position at the latest close on or before its date, and report the rate's age."""
    datasets = open_datasets(spark, data_dir)
    return value_at_last_close(datasets.desk_positions, datasets.closes)


def cross_pair_var_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert VaR to USD for cross pairs (no USD leg), which the fact table reports in the quote currency."""
    datasets = open_datasets(spark, data_dir).with_stored_closes()
    return convert_crosses(datasets.fact, find_usd_routes(datasets.closes))


def currency_shock_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net all desks' positions by currency and compute the USD P&L of a 1% fall in each currency in isolation."""
    datasets = open_datasets(spark, data_dir).with_stored_closes()
    return shock_currencies(datasets.desk_fact, find_usd_routes(datasets.closes))


def value_at_last_close(desk_positions: DataFrame, closes: DataFrame) -> DataFrame:
    """Value positions using an as-of join to the latest positive close, with no staleness limit.

    The close is forward-filled over the distinct dates on which a pair is held rather than over position rows, so
    window partitions don't grow with the number of desks holding the pair.
    """
    quote = F.struct(F.col("date").alias("rate_date"), F.col("close").alias("rate"))
    latest_quotes = (
        closes.where(F.col("close") > 0)
        .select(*PAIR_DAY, quote.alias("quote"))
        .unionByName(
            desk_positions.select(*PAIR_DAY).distinct(), allowMissingColumns=True
        )
        .withColumn("last_quote", F.last("quote", ignorenulls=True).over(pair_window()))
        .where(F.col("quote").isNull())
        .select(*PAIR_DAY, "last_quote.*")
    )
    return desk_positions.join(latest_quotes.hint("merge"), PAIR_DAY, "left").select(
        "date",
        "currency_pair",
        "desk",
        "rate_date",
        "rate",
        F.datediff("date", "rate_date").alias("rate_age_days"),
        apply_direction_sign(in_usd(F.col("position_size"), "rate")).alias("value_usd"),
    )


def convert_crosses(fact: DataFrame, routes: DataFrame) -> DataFrame:
    """Return each fact row's reported VaR, its VaR in USD and the method: direct, converted or no_route."""
    reported_var = F.col("var_95_usd")
    usd_per_unit = F.col("usd_per_unit")
    is_direct = (base_currency() == REPORTING_CURRENCY) | (
        quote_currency() == REPORTING_CURRENCY
    )
    converted_var = F.when(is_direct, reported_var).otherwise(
        F.col("var_95_base_currency") * usd_per_unit
    )
    method = (
        F.when(is_direct, "direct")
        .when(usd_per_unit.isNull(), "no_route")
        .otherwise("converted")
    )
    return (
        fact.withColumn("currency", base_currency())
        .join(routes, CURRENCY_DAY_KEY, "left")
        .select(
            "date",
            "currency_pair",
            reported_var.alias("reported_var_usd"),
            converted_var.alias("converted_var_usd"),
            method.alias("method"),
        )
    )


def shock_currencies(
    desk_fact: DataFrame, routes: DataFrame, shock_size: float = STRESS_MOVE
) -> DataFrame:
    """Net the positions' base and quote legs by date and currency, and compute the USD P&L of a downward shock."""
    size = F.col("position_size")
    rate = F.col("current_rate")
    signed_size = apply_direction_sign(size)
    legs = F.stack(
        F.lit(2),
        base_currency(),
        signed_size,
        quote_currency(),
        -signed_size * rate.cast("double"),
    )
    is_reporting_currency = F.col("currency") == REPORTING_CURRENCY
    shock_pnl = F.when(is_reporting_currency, 0.0).otherwise(
        -shock_size * F.col("net_amount") * F.col("usd_per_unit")
    )
    return (
        desk_fact.where(
            is_open() & size.isNotNull() & (rate > 0) & is_well_formed_pair()
        )
        .select("date", legs.alias("currency", "amount"))
        .groupBy(*CURRENCY_DAY_KEY)
        .agg(F.count("*").alias("leg_count"), F.sum("amount").alias("net_amount"))
        .join(routes, CURRENCY_DAY_KEY, "left")
        .select(
            *CURRENCY_DAY_KEY,
            "leg_count",
            "net_amount",
            shock_pnl.alias("shock_pnl_usd")
        )
    )
