"""Version history of closing rates, for auditing the inputs of past runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailgauge.datasets import open_datasets
from tailgauge.market.rates import CLOSE_PRECEDENCE, DELIVERY_KEY, close_versions
from tailgauge.operators.latest import get_latest_records
from tailgauge.operators.ordered import (
    lead_scan,
    build_ordered_groups,
    lag_scan,
    running_count,
)
from tailgauge.schemas import PAIR_DAY
from tailgauge.storage.scratch import materialize


def rate_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each close, with a validity interval per version."""
    return close_history(close_versions(open_datasets(spark, data_dir).rate_documents))


def close_history(versions: DataFrame) -> DataFrame:
    """Return one row per delivery that changed a close. The number of deliveries per bar is unbounded."""
    deliveries = materialize(
        get_latest_records(versions, DELIVERY_KEY, CLOSE_PRECEDENCE).drop("open")
    )
    is_change = F.col("before").isNull() | ~F.col("close").eqNullSafe(
        F.col("before.close")
    )
    return (
        build_ordered_groups(deliveries, PAIR_DAY, ["ingestion_time"])
        .with_columns(before=lag_scan(F.struct("ingestion_time", "close")))
        .where(is_change)
        .with_columns(
            version=running_count(), valid_to=lead_scan(F.col("ingestion_time"))
        )
        .rows()
        .select(
            "date",
            "currency_pair",
            F.col("version").cast("int"),
            "close",
            "source_file",
            F.col("ingestion_time").alias("valid_from"),
            "valid_to",
        )
    )
