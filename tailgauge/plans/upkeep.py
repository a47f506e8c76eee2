"""Table maintenance: compact small files and list files that are no longer referenced."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailgauge.functions.calendar import month_start
from tailgauge.session import run_in_parallel
from tailgauge.storage.files import DiskUsage, get_total_disk_usage
from tailgauge.storage.snapshots import SnapshotTable
from tailgauge.storage.versions import VersionLog
from tailgauge.storage.warehouse import VersionedFolder, Tables


def run_maintenance(tables: Tables) -> None:
    """Compact fragmented tables, and publish the list of unused folders to the `unused_folders` version log."""
    run_in_parallel(
        tables.spark, *(table.tidy for table in get_tables_to_compact(tables))
    )
    version_log = VersionLog(tables.spark, f"{tables.folder}/unused_folders")
    manifest = {"folders": find_unused_folders(tables)}
    if (latest := version_log.latest()).content != manifest:
        version_log.publish(latest, manifest)


def get_tables_to_compact(tables: Tables) -> list[SnapshotTable]:
    """Return the tables that the daily run adds files to."""
    keyed_tables = [
        tables.rates,
        tables.positions,
        tables.desk_positions,
        tables.returns,
        tables.fact,
        tables.desk_fact,
    ]
    return [
        *keyed_tables,
        tables.rescued_values,
        tables.feed_shapes,
        tables.pull_plans,
        tables.pull_results,
    ]


def storage_report(tables: Tables) -> DataFrame:
    """Report control totals, live and unused files, and maximum files per month for the rate and position tables."""
    value_columns = {
        tables.rates: "close",
        tables.positions: "position_size",
        tables.desk_positions: "position_size",
    }
    return reduce(
        DataFrame.union,
        (_get_storage_stats(table, column) for table, column in value_columns.items()),
    )


def compact_rates(tables: Tables) -> DataFrame:
    """Compact the rates table and return each month's resulting control totals and file counts before and after."""
    usage_before = tables.rates.usage_by_month()
    tables.rates.compact()
    usage_after = tables.rates.usage_by_month()
    return (
        tables.rates.read()
        .groupBy(month_start("date").alias("month_start"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("currency_pair").alias("pair_count"),
            F.sum("close").cast("decimal(38,6)").alias("close_sum"),
        )
        .withColumns(
            {
                "files_before": _monthly_file_count(usage_before),
                "files_after": _monthly_file_count(usage_after),
            }
        )
    )


def find_unused_folders(tables: Tables) -> list[str]:
    """List unreferenced folders: superseded table data, old reports and old warehouse versions."""
    warehouse = VersionedFolder(tables.spark, tables.folder.rpartition("/")[0])
    # Exclude the version that a full refresh may still be writing: it is in use, although not yet published.
    old_versions = [
        folder for folder in warehouse.superseded() if folder != tables.folder
    ]
    old_data_folders = [
        folder for table in tables.stored() for folder in table.superseded_folders()
    ]
    return [*old_versions, *tables.monitor.superseded(), *old_data_folders]


def _get_storage_stats(table: SnapshotTable, value_column: str) -> DataFrame:
    spark, folders = table.spark, table.live_folders()
    live_usage = get_total_disk_usage(spark, folders)
    dead_usage = get_total_disk_usage(spark, table.superseded_folders())
    max_month_files = F.lit(0)
    if folders:
        month_files = (
            spark.read.schema("date date")
            .parquet(*folders)
            .select(month_start("date"), "_metadata.file_path")
        )
        max_month_files = (
            month_files.distinct()
            .groupBy(month_files.columns[0])
            .count()
            .agg(F.zeroifnull(F.max("count")))
            .scalar()
        )
    file_stats = {
        "live_files": live_usage.files,
        "live_bytes": live_usage.size,
        "dead_files": dead_usage.files,
        "max_month_files": max_month_files,
    }
    totals = F.count("*").alias("row_count"), F.sum(value_column).cast("double").alias(
        "value_sum"
    )
    summary = table.read().agg(F.lit(table.name).alias("table_name"), *totals)
    return summary.withColumns(
        {name: F.lit(value).cast("long") for name, value in file_stats.items()}
    )


def _monthly_file_count(usage_by_month: dict[str, DiskUsage]) -> Column:
    file_counts = F.create_map(
        *(
            F.lit(item)
            for month, usage in usage_by_month.items()
            for item in (month, usage.files)
        )
    )
    return file_counts.cast("map<date,int>")[F.col("month_start")]
