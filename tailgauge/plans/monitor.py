"""Publish the risk monitor's four datasets as one consistent snapshot."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tailgauge.datasets import open_datasets
from tailgauge.operators.latest import filter_latest_date
from tailgauge.risk import reports
from tailgauge.session import run_in_parallel
from tailgauge.storage.snapshots import SnapshotTable
from tailgauge.storage.warehouse import Tables, open_tables

DATASETS = {
    "daily_var_history": reports.number_history,
    "current_var_rank": lambda fact: reports.rank_holdings(filter_latest_date(fact)),
    "var_delta": reports.daily_changes,
    "stress_loss": lambda fact: reports.compute_shock_loss(filter_latest_date(fact)),
}


def risk_monitor_refresh(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Refresh the fact table, publish all report datasets from that snapshot, and return the three summary metrics."""
    tables = open_tables(spark, warehouse)
    tables.fact.replace(open_datasets(spark, data_dir).fresh_fact())
    publish_monitor(tables)
    return summarize_monitor(read_monitor(tables))


def publish_monitor(tables: Tables) -> None:
    """Publish all four datasets atomically from the current fact table, so readers never see mixed versions."""
    fact = tables.fact.read()
    with tables.monitor.renew() as folder:

        def write_dataset(name: str) -> None:
            SnapshotTable(tables.spark, f"{folder}/{name}").replace(
                DATASETS[name](fact)
            )

        run_in_parallel(
            tables.spark, *(partial(write_dataset, name) for name in DATASETS)
        )


def read_monitor(tables: Tables) -> dict[str, DataFrame]:
    """Return the published datasets, keyed by name."""
    folder = tables.monitor.current()
    return {
        name: SnapshotTable(tables.spark, f"{folder}/{name}").read()
        for name in DATASETS
    }


def summarize_monitor(datasets: dict[str, DataFrame]) -> DataFrame:
    """Return a single row with the total Value-at-Risk, the stress loss and the latest change."""
    return reports.get_latest_change(datasets["var_delta"]).select(
        "as_of_date",
        reports.compute_portfolio_total(datasets["current_var_rank"])
        .scalar()
        .alias("total_var_95_usd"),
        datasets["stress_loss"].scalar().alias("stress_loss_1pct"),
        "var_change_display",
        "change_class",
    )
