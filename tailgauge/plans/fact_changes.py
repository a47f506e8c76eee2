"""Diff two snapshots of the fact table and merge only the changed rows into the stored table."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailgauge.datasets import Datasets, open_datasets
from tailgauge.functions.money import HALF_A_CENT
from tailgauge.market.rates import CLOSE_PRECEDENCE, close_versions
from tailgauge.market.returns import compute_returns
from tailgauge.operators.latest import get_latest_records
from tailgauge.plans.revisions import revalue, with_previous_row
from tailgauge.risk.positions import POSITION_PRECEDENCE, clean_position_lines
from tailgauge.schemas import PAIR_DAY
from tailgauge.session import run_in_parallel, scoped_settings
from tailgauge.sources import records
from tailgauge.sources.feeds import read_landed_files
from tailgauge.storage.derived import get_start_dates, rows_since
from tailgauge.storage.scratch import materialize
from tailgauge.storage.snapshots import SnapshotTable
from tailgauge.storage.warehouse import open_tables

# Absolute tolerances for detecting changes in computed columns. All other columns are compared exactly.
TOLERANCES = {
    "percentile_5": 1e-12,
    "percentile_95": 1e-12,
    "volatility_30d": 1e-12,
    "var_95_base_currency": HALF_A_CENT,
    "var_95_usd": HALF_A_CENT,
}


def var_fact_changes(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Compute the inserts, updates and deletes caused by the landed files and merge them into the fact table.

    Each affected pair is recomputed and compared only from its earliest landed date onward. If the fact table does
    not exist yet, it is first initialized from the loaded history.
    """
    tables = open_tables(spark, warehouse)
    history = open_datasets(spark, data_dir)
    if tables.fact.version() == 0:
        tables.fact.replace(history.fresh_fact())
    closes, positions = _load_landed_versions(spark, data_dir)
    start_dates = get_start_dates(
        closes.select(*PAIR_DAY).union(positions.select(*PAIR_DAY))
    )
    old_fact = tables.fact.read()
    changes = tables.table("fact_changes")
    changes.replace(
        diff_facts(
            rows_since(old_fact, start_dates),
            _recompute_changed_facts(old_fact, start_dates, history, closes, positions),
        )
    )
    merge_changes(tables.fact, changes.read())
    return changes.read().select(
        "date",
        "currency_pair",
        "change_type",
        F.col("old.var_95_usd").alias("old_var_95_usd"),
        F.col("new.var_95_usd").alias("new_var_95_usd"),
    )


def diff_facts(old_fact: DataFrame, new_fact: DataFrame) -> DataFrame:
    """Return one row per changed key, with its `change_type` and its values in the `old` and `new` structs."""
    value_columns = [name for name in old_fact.columns if name not in PAIR_DAY]

    def pack_values(fact: DataFrame, struct_name: str) -> DataFrame:
        return fact.select(*PAIR_DAY, F.struct(*value_columns).alias(struct_name))

    change_type = (
        F.when(F.col("old").isNull(), "insert")
        .when(F.col("new").isNull(), "delete")
        .when(reduce(operator.or_, map(_column_differs, value_columns)), "update")
    )
    return (
        pack_values(old_fact, "old")
        .join(pack_values(new_fact, "new"), PAIR_DAY, "full")
        .withColumn("change_type", change_type)
        .where(F.col("change_type").isNotNull())
    )


def merge_changes(fact: SnapshotTable, changes: DataFrame) -> None:
    """Merge the output of `diff_facts` into the fact table. The merge is idempotent."""
    fact.patch(
        changes.select(*PAIR_DAY, "new.*", F.isnull("new").alias("is_deleted")),
        PAIR_DAY,
    )


def _column_differs(name: str) -> Column:
    old = F.col(f"old.{name}")
    new = F.col(f"new.{name}")
    is_different = ~old.eqNullSafe(new)
    if name not in TOLERANCES:
        return is_different
    return is_different & ~(F.abs(new - old) <= TOLERANCES[name]).eqNullSafe(True)


def _load_landed_versions(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    rate_files, position_files = read_landed_files(spark, data_dir)
    with scoped_settings(spark, records.JSON_SETTINGS):
        return run_in_parallel(
            spark,
            lambda: materialize(close_versions(records.rate_documents(rate_files))),
            lambda: materialize(
                clean_position_lines(
                    records.position_lines(records.split_lines(position_files))
                )
            ),
        )


def _recompute_changed_facts(
    old_fact: DataFrame,
    start_dates: DataFrame,
    history: Datasets,
    closes: DataFrame,
    positions: DataFrame,
) -> DataFrame:
    def get_returns_since(lookback_starts: DataFrame) -> DataFrame:
        versions = with_previous_row(
            close_versions(history.rate_documents).union(closes), lookback_starts
        )
        return compute_returns(
            get_latest_records(versions, PAIR_DAY, CLOSE_PRECEDENCE).select(
                *PAIR_DAY, "close"
            )
        )

    position_lines = rows_since(
        clean_position_lines(history.position_lines).union(positions), start_dates
    )
    return revalue(
        old_fact,
        start_dates,
        get_latest_records(position_lines, PAIR_DAY, POSITION_PRECEDENCE),
        get_returns_since,
    )
