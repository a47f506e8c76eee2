"""Diversified portfolio Value-at-Risk (VaR), where positions offset each other.

Each position stores its scenario returns in a short array indexed by age. Portfolio P&L is the exposure-weighted,
element-wise sum of these arrays, which Spark partially aggregates before the shuffle regardless of desk size.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailgauge.datasets import open_datasets
from tailgauge.functions.quantiles import low_tail
from tailgauge.market.lookback import with_returns_by_age, filter_to_lookback
from tailgauge.methodology import LOOKBACK
from tailgauge.operators.joins import salted_left_join
from tailgauge.risk.books import load_book_and_returns
from tailgauge.risk.fact import filter_exposed, compute_position_var
from tailgauge.storage.scratch import materialize


def diversified_desk_var(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each desk's daily diversified historical VaR alongside the sum of its position VaRs."""
    datasets = open_datasets(spark, data_dir)
    position_var = compute_position_var(
        datasets.desk_positions, with_returns_by_age(datasets.returns)
    )
    return compute_diversified_var(
        filter_exposed(position_var), summed_var_usd=F.sum("var_95_usd")
    )


def incremental_var_by_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the firm's diversified VaR on the latest date with each pair closed out in turn."""
    return compute_incremental_var(*load_book_and_returns(spark, data_dir))


def component_var(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each desk's latest diversified VaR by holding to identify risk drivers and hedges."""
    return compute_component_var(*load_book_and_returns(spark, data_dir))


def compute_diversified_var(
    position_var: DataFrame,
    group_keys: Sequence[str] = ("date", "desk"),
    **extra_aggs: Column
) -> DataFrame:
    """Compute diversified VaR and any `extra_aggs` per group, from valued positions with `returns_by_age`."""
    return (
        position_var.groupBy(*group_keys)
        .agg(
            F.count("*").alias("position_count"),
            _sum_pnl_by_age().alias("results"),
            *(agg_expr.alias(name) for name, agg_expr in extra_aggs.items()),
        )
        .withColumn("results", _sort_non_null("results"))
        .select(
            *group_keys,
            "position_count",
            F.size("results").alias("scenario_count"),
            F.abs(low_tail("results")).alias("diversified_var_usd"),
            *extra_aggs,
        )
    )


def compute_incremental_var(book: DataFrame, returns: DataFrame) -> DataFrame:
    """Compute firm VaR with and without each pair by summing firm P&L once and subtracting the pair's P&L.

    Each scenario's largest absolute P&L is summed separately from the rest to avoid catastrophic cancellation.
    """
    exposure = F.col("exposure_usd")
    net_exposures = book.groupBy("currency_pair").agg(
        F.sum(exposure).alias("exposure_usd")
    )
    pairs = materialize(
        net_exposures.join(_get_book_scenarios(book, returns), "currency_pair")
    )
    pairs = pairs.withColumn(
        "largest",
        pairs.agg(_aggregate_by_age(lambda pnl, _: F.max(F.abs(pnl)))).scalar(),
    )

    def is_largest(pnl: Column, age: Column | int) -> Column:
        return F.abs(pnl) == F.get("largest", age)

    def build_partial_sums(pnl: Column, age: int) -> Column:
        largest_pnl = F.when(is_largest(pnl, age), pnl)
        other_pnl = F.when(~is_largest(pnl, age), pnl)
        return F.struct(
            F.sum(largest_pnl).alias("leading"),
            F.zeroifnull(F.sum(other_pnl)).alias("lesser"),
        )

    def subtract_pair_pnl(sums: Column, age: Column) -> Column:
        return (
            sums["leading"] - F.zeroifnull(exposure * F.get("returns_by_age", age))
        ) + sums["lesser"]

    pnl_without_pair = F.transform("sums", subtract_pair_pnl)
    return (
        pairs.withColumn(
            "sums", pairs.agg(_aggregate_by_age(build_partial_sums)).scalar()
        )
        .withColumn(
            "firm", F.transform("sums", lambda sums: sums["leading"] + sums["lesser"])
        )
        .withColumns(
            {
                "with_pair": _sort_non_null("firm"),
                "without_pair": _sort_non_null(pnl_without_pair),
            }
        )
        .select(
            "currency_pair",
            exposure.alias("net_exposure_usd"),
            F.abs(low_tail("with_pair")).alias("firm_var_usd"),
            F.abs(low_tail("without_pair")).alias("var_without_pair_usd"),
        )
    )


def compute_component_var(book: DataFrame, returns: DataFrame) -> DataFrame:
    """Compute component VaR by interpolating each holding's P&L between the scenarios bracketing the desk percentile.

    Components sum to the desk's VaR and are negative for hedges. Scenarios with equal P&L are ordered newest first.
    """

    def attach_age(pnl: Column, age: Column) -> Column:
        return F.when(pnl.isNotNull(), F.struct(pnl.alias("result"), age.alias("age")))

    def compute_holding_pnl(age: Column) -> Column:
        return F.zeroifnull(F.col("exposure_usd") * F.get("returns_by_age", age))

    holdings = materialize(
        salted_left_join(
            book, _get_book_scenarios(book, returns), "currency_pair", salt_by=["desk"]
        )
    )
    desk_pnl = holdings.groupBy("desk").agg(_sum_pnl_by_age().alias("results"))
    ranked_desk_pnl = desk_pnl.select(
        "desk", _sort_non_null(F.transform("results", attach_age)).alias("ranked")
    )
    desk_tail = low_tail("ranked.result")
    return (
        salted_left_join(holdings, ranked_desk_pnl, "desk", salt_by=["currency_pair"])
        .withColumn("in_desk_order", F.transform("ranked.age", compute_holding_pnl))
        .select(
            "desk",
            "currency_pair",
            "var_95_usd",
            F.abs(desk_tail).alias("desk_var_usd"),
            (F.signum(desk_tail) * low_tail("in_desk_order")).alias(
                "component_var_usd"
            ),
        )
    )


def _get_book_scenarios(book: DataFrame, returns: DataFrame) -> DataFrame:
    """Return each pair's `returns_by_age` as of the book's date."""
    as_of = book.agg(F.max("date")).scalar()
    returns_by_age = with_returns_by_age(filter_to_lookback(returns, as_of))
    return returns_by_age.where(F.col("date") == as_of).select(
        "currency_pair", "returns_by_age"
    )


def _sum_pnl_by_age() -> Column:
    """Sum a group's P&L by scenario age. An element is null if no position in the group has that scenario."""
    return _aggregate_by_age(lambda pnl, _: F.sum(pnl))


def _aggregate_by_age(agg_func: Callable[[Column, int], Column]) -> Column:
    exposure = F.col("exposure_usd")
    returns = F.col("returns_by_age")
    return F.array(
        *(
            agg_func(exposure * F.get(returns, age), age)
            for age in range(LOOKBACK.days + 1)
        )
    )


def _sort_non_null(values: Column | str) -> Column:
    return F.sort_array(F.array_compact(values))
