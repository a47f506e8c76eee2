"""Join strategies for cases where Spark's default plan would cause extra shuffles or data skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NUM_SALT_BUCKETS = 1024


def left_join_by_series(
    left_df: DataFrame, right_df: DataFrame, series_col: str, order_col: str
) -> DataFrame:
    """Left join on (`series_col`, `order_col`). The join key must be unique and contain no nulls on either side.

    A regular join would shuffle both sides by both columns, and the first window over a series would shuffle them
    again. Instead, the inputs are unioned and shuffled once, and each left row finds its match with `lag`. The
    result is already partitioned and sorted for downstream windows over the series.
    """
    window = Window.partitionBy(series_col).orderBy(
        order_col, F.asc_nulls_first("_is_left")
    )
    has_match = F.lag(order_col).over(window) == F.col(order_col)
    right_value_cols = [
        name for name in right_df.columns if name not in (series_col, order_col)
    ]
    return (
        left_df.withColumn("_is_left", F.lit(True))
        .unionByName(right_df, allowMissingColumns=True)
        .withColumns(
            {
                name: F.when(has_match, F.lag(name).over(window))
                for name in right_value_cols
            }
        )
        .where("_is_left")
        .drop("_is_left")
    )


def salted_left_join(
    left_df: DataFrame, right_df: DataFrame, join_key: str, salt_by: Sequence[str]
) -> DataFrame:
    """Perform a many-to-one left join, salting the join key to spread hot keys across tasks.

    Spark's skew handling uses input sizes, but joining narrow left rows to wide right rows only inflates the output.
    Each key's left rows are therefore salted with a hash of `salt_by`, and its right row is replicated once per salt
    that occurs for that key. `left_df` is read twice, so it should be materialized.
    """
    salted_df = left_df.withColumn(
        "_salt", F.pmod(F.xxhash64(*salt_by), NUM_SALT_BUCKETS)
    )
    replicated_df = right_df.join(
        salted_df.select(join_key, "_salt").distinct(), join_key
    )
    return salted_df.join(
        replicated_df.hint("merge"), [join_key, "_salt"], "left"
    ).drop("_salt")
