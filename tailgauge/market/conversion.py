"""USD conversion rates, derived from the shortest path through each day's graph of quoted pairs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailgauge.datasets import open_datasets
from tailgauge.functions.money import base_currency, is_well_formed_pair, quote_currency
from tailgauge.methodology import REPORTING_CURRENCY
from tailgauge.storage.scratch import materialize, materialize_with_count

CURRENCY_DAY_KEY = ["date", "currency"]


def usd_conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each currency's daily USD rate via the shortest path of quoted pairs, with no hop limit."""
    return find_usd_routes(open_datasets(spark, data_dir).with_stored_closes().closes)


def filter_valid_quotes(closes: DataFrame) -> DataFrame:
    """Keep rows with a positive close and a well-formed pair of two currency codes."""
    return closes.where(is_well_formed_pair() & (F.col("close") > 0))


def currency_edges(quotes: DataFrame) -> DataFrame:
    """Expand each quote into two directed edges from `currency` to `neighbour`: base to quote, and quote to base."""
    base, quote = base_currency(), quote_currency()
    directions = F.stack(F.lit(2), base, quote, F.lit(True), quote, base, F.lit(False))
    return quotes.select(
        "date",
        "currency_pair",
        F.col("close").cast("double"),
        directions.alias("currency", "neighbour", "is_base"),
    )


def usd_edges(quotes: DataFrame) -> DataFrame:
    """Return the edges of pairs that include USD. Predicate pushdown lets the scan skip cross pairs."""
    pair = F.col("currency_pair")
    return currency_edges(
        quotes.where(
            pair.startswith(REPORTING_CURRENCY) | pair.endswith(REPORTING_CURRENCY)
        )
    )


def find_usd_routes(closes: DataFrame) -> DataFrame:
    """Return `hops`, `via_pair` and `usd_per_unit` per date and quoted currency, all null if USD is unreachable.

    Runs a breadth-first search from USD across all dates, with one join per hop. Most currencies are quoted directly
    against USD, so `closes`, which should be materialized, is scanned only twice: once for the first hop, and once to
    extract the few edges needed for later hops.
    """
    quotes = filter_valid_quotes(closes)
    direct_routes = materialize(_direct_routes(usd_edges(quotes)))
    remaining_edges = materialize(
        _with_neighbour_routes(
            currency_edges(quotes).join(direct_routes, CURRENCY_DAY_KEY, "anti"),
            direct_routes,
        )
    )
    indirect_routes = _select_shortest_routes(remaining_edges)
    prev_unresolved_count = None
    while True:
        candidate_routes = indirect_routes.unionByName(
            _with_neighbour_routes(remaining_edges, indirect_routes),
            allowMissingColumns=True,
        )
        indirect_routes, unresolved_count = materialize_with_count(
            _select_shortest_routes(candidate_routes), F.col("route").isNull()
        )
        if unresolved_count in (0, prev_unresolved_count):
            return direct_routes.union(indirect_routes).select(
                *CURRENCY_DAY_KEY, "route.*"
            )
        prev_unresolved_count = unresolved_count


def _direct_routes(edges: DataFrame) -> DataFrame:
    identity_route = _route_struct(F.lit(0), F.lit(None).cast("string"), F.lit(1.0))
    route = F.when(F.col("currency") == REPORTING_CURRENCY, identity_route).otherwise(
        _extend_route(identity_route)
    )
    return _select_shortest_routes(edges.withColumn("route", route))


def _with_neighbour_routes(edges: DataFrame, routes: DataFrame) -> DataFrame:
    """Add each edge's `route` to USD via its neighbour, or null if the neighbour has no route."""
    neighbour_route = F.col("onward")
    neighbours = routes.select(
        "date", F.col("currency").alias("neighbour"), F.col("route").alias("onward")
    )
    joined = edges.join(neighbours, ["date", "neighbour"], "left")
    return joined.withColumn(
        "route", F.when(neighbour_route.isNotNull(), _extend_route(neighbour_route))
    ).drop("onward")


def _extend_route(neighbour_route: Column) -> Column:
    """Extend the neighbour's route by one hop, applying the current edge's exchange rate."""
    neighbour_rate = neighbour_route["usd_per_unit"]
    close = F.col("close")
    usd_per_unit = F.when(F.col("is_base"), neighbour_rate * close).otherwise(
        neighbour_rate / close
    )
    return _route_struct(
        neighbour_route["hops"] + 1, F.col("currency_pair"), usd_per_unit
    )


def _route_struct(hops: Column, via_pair: Column, usd_per_unit: Column) -> Column:
    return F.struct(
        hops.alias("hops"),
        via_pair.alias("via_pair"),
        usd_per_unit.alias("usd_per_unit"),
    )


def _select_shortest_routes(candidate_routes: DataFrame) -> DataFrame:
    """Select the route with the fewest hops per date and currency, breaking ties alphabetically by pair."""
    return candidate_routes.groupBy(*CURRENCY_DAY_KEY).agg(
        F.min("route").alias("route")
    )
