"""Deduplicate to the latest record per key, or filter to the latest date."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any key column."""
    return df.where(reduce(operator.and_, map(F.isnotnull, keys)))


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest record per key, ranked by the `order_by` columns descending with nulls last.

    The remaining columns break ties, so the result does not depend on input order.

    Hot keys do not cause skew. Spark applies the rank filter both before and after the shuffle (the partial
    WindowGroupLimit in the plan), so each task emits one row per key regardless of how many versions it reads.
    """
    sort_cols = [
        name for name in dict.fromkeys([*order_by, *df.columns]) if name not in keys
    ]
    if not sort_cols:
        return df.distinct()
    window = Window.partitionBy(_sort_prefix(keys), *keys).orderBy(
        *map(F.desc, sort_cols)
    )
    return (
        df.withColumn("_rank", F.row_number().over(window))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def filter_latest_date(df: DataFrame) -> DataFrame:
    """Return the rows with the latest `date`. The input is read twice, so it should be materialized."""
    return df.where(F.col("date") == df.agg(F.max("date")).scalar())


def _sort_prefix(keys: Sequence[str]) -> Column:
    """Build a numeric sort prefix that is nearly unique per key and keeps the dates of a series together.

    Spark's sort compares the first eight bytes of the first column, and fetches the full rows only on a tie.
    With a currency pair or date as the leading column, most comparisons would tie.
    """
    series_hash = F.xxhash64(F.struct(*(key for key in keys if key != "date")))
    return (
        series_hash.bitwiseXOR(F.unix_date("date")) if "date" in keys else series_hash
    )
