"""Daily ingestion cycle: plan downloads from the stored rates, load the responses, and record changes per pair."""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailgauge.plans.daily import load, update_downstream_tables
from tailgauge.schemas import PAIR_DAY
from tailgauge.sources.downloads import RUN_ZONE, rate_pull_plan
from tailgauge.sources.feeds import Source
from tailgauge.storage.derived import get_start_dates, rows_since
from tailgauge.storage.warehouse import open_tables


def pull_and_run(
    spark: SparkSession,
    warehouse: str,
    sources: Sequence[Source],
    run_time: datetime,
    download: Callable[[DataFrame], object],
    time_zone: str = RUN_ZONE,
) -> None:
    """Pull new rates and run the daily pipeline. `download` takes the plan and lands the responses in the sources.

    Plans are appended to `pull_plans`, with `run` numbered from 1. Their results are appended to `pull_results`,
    even if the quality gate later rejects the returns.
    """
    tables = open_tables(spark, warehouse)
    run_number = tables.pull_plans.version() + 1
    tables.pull_plans.append(
        rate_pull_plan(spark, warehouse, run_time, time_zone).select(
            F.lit(run_number).alias("run"), "*"
        )
    )
    plan = tables.pull_plans.read().where(F.col("run") == run_number)
    download(plan)

    old_rates = tables.rates.read()
    old_version = tables.rates.version()
    load(tables, sources)
    changes = tables.rates.changed_since(old_version)
    # Bars are never deleted, so superseded row versions don't affect a pair's last date.
    new_rates = (
        tables.rates.read() if changes is None else tables.rates.read_unsettled()
    )
    tables.pull_results.append(
        summarize_pull_changes(plan, old_rates, new_rates, changes)
    )
    update_downstream_tables(tables)


def summarize_pull_changes(
    plan: DataFrame,
    old_rates: DataFrame,
    new_rates: DataFrame,
    changes: DataFrame | None = None,
) -> DataFrame:
    """Return the counts of new days and revised closes, and the last date, for each planned pair.

    If `changes` is given, only those bars are compared, and `new_rates` is used only for the last dates.
    """
    if changes is not None:
        old_rates = rows_since(old_rates, get_start_dates(changes))
    old_closes = old_rates.select(
        *PAIR_DAY, F.col("close").alias("old_close"), F.lit(True).alias("was_stored")
    )
    counts = (
        (new_rates if changes is None else changes)
        .join(old_closes, PAIR_DAY, "left")
        .groupBy("currency_pair")
        .agg(
            F.count_if(F.isnull("was_stored")).alias("new_days"),
            F.count_if(
                F.col("was_stored") & ~F.col("close").eqNullSafe(F.col("old_close"))
            ).alias("revised_days"),
        )
    )
    last_dates = new_rates.groupBy("currency_pair").agg(
        F.max("date").alias("last_date")
    )
    day_counts = (
        F.zeroifnull(name).cast("int").alias(name)
        for name in ("new_days", "revised_days")
    )
    joined = plan.join(counts, "currency_pair", "left").join(
        last_dates, "currency_pair", "left"
    )
    return joined.select(
        "run",
        "currency_pair",
        "from_date",
        "to_date",
        "landing_file",
        *day_counts,
        "last_date"
    )
