"""The daily pipeline, from ingesting landed files to updating the Value-at-Risk fact table."""

import logging
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailgauge.plans.revisions import update_facts, update_returns
from tailgauge.plans.upkeep import run_maintenance
from tailgauge.session import run_in_parallel
from tailgauge.sources.feeds import Source, landed_files, loaded_history
from tailgauge.sources.instruments import validate_instruments
from tailgauge.sources.tables import has_table, read_table
from tailgauge.storage.scratch import new_scratch_path
from tailgauge.storage.snapshots import SnapshotTable
from tailgauge.storage.warehouse import VersionedFolder, Tables, open_tables
from tailgauge.streaming.ingest import Listener, ignore_change, ingest

logger = logging.getLogger(__name__)

Mode = Literal["incremental", "full"]


def daily_risk_run(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Backfill history from `data_dir` if needed, ingest newly landed files, and return the fact table."""
    warehouse = warehouse or new_scratch_path(spark, "warehouse")
    ingest(open_tables(spark, warehouse), [loaded_history(spark, data_dir)])
    return run(spark, warehouse, [landed_files(spark, data_dir)]).fact.read()


def run(
    spark: SparkSession,
    warehouse: str,
    sources: Sequence[Source],
    mode: Mode = "incremental",
    by_desk: bool = False,
    on_change: Listener = ignore_change,
) -> Tables:
    """Update all warehouse tables, stopping once the available input has been processed.

    An incremental run ingests only new data and writes only changed rows. If interrupted, it can be rerun to finish
    the work. A full run rebuilds everything from the current sources into a new version of the warehouse; readers
    see the previous version until it succeeds. In both modes, implausible returns raise an error before the returns
    or fact tables are modified.

    `by_desk` adds the desk-level positions and fact tables, which later incremental runs also keep up to date.
    """

    def update_tables(tables: Tables) -> Tables:
        load(tables, sources, by_desk, on_change)
        update_downstream_tables(tables)
        return tables

    if mode == "incremental":
        return update_tables(open_tables(spark, warehouse))
    if mode == "full":
        with VersionedFolder(spark, warehouse).renew() as version_dir:
            return update_tables(Tables(spark, version_dir))
    raise ValueError(f"the mode must be 'incremental' or 'full', not {mode!r}")


def load(
    tables: Tables,
    sources: Sequence[Source],
    by_desk: bool = False,
    on_change: Listener = ignore_change,
) -> None:
    """Run the ingestion stage: load both feeds, plus the instruments and desk limits in the source folders."""

    def load_reference_data() -> None:
        _copy_if_changed(tables.desk_limits, sources)
        if _copy_if_changed(tables.instruments, sources):
            invalid_count = (
                validate_instruments(tables.instruments.read())
                .where(F.col("status") != "ok")
                .count()
            )
            if invalid_count:
                logger.warning(
                    "%d configured pairs have no valid base size and are not pulled",
                    invalid_count,
                )

    run_in_parallel(
        tables.spark,
        lambda: ingest(tables, sources, by_desk, on_change),
        load_reference_data,
    )


def update_downstream_tables(tables: Tables) -> None:
    """Update the returns and fact tables after ingestion, then run maintenance even if the update fails."""
    try:
        update_returns(tables)
        update_facts(tables)
    finally:
        run_maintenance(tables)


def _copy_if_changed(table: SnapshotTable, sources: Sequence[Source]) -> bool:
    """Overwrite `table` from the last source with a non-empty table of the same name, if the checksum differs."""
    for source in reversed(sources):
        if has_table(table.spark, source.folder, table.name):
            df = read_table(table.spark, source.folder, table.name)
            (checksum,) = df.agg(
                F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")).cast("string")
            ).first()
            if checksum:
                return checksum != table.basis() and table.replace(df, checksum)
    return False
