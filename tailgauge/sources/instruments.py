"""Loading and validation of the configured currency pairs and their base position sizes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailgauge.datasets import open_datasets

# Matches the size format used in the configuration, such as 2_800_000 or 910000.5.
NUMBER_PATTERN = r"\A[+-]?[0-9][0-9_]*(\.[0-9]+)?\z"


def instrument_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate that at least one pair is configured and that each base size is a positive number."""
    return validate_instruments(open_datasets(spark, data_dir).instruments)


def load_valid_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the configured pairs that pass validation, with their numeric `base_size`."""
    valid_instruments = instrument_check(spark, data_dir).where(F.col("status") == "ok")
    return valid_instruments.select(
        "currency_pair", F.col("size_value").alias("base_size")
    )


def validate_instruments(instruments: DataFrame) -> DataFrame:
    """Parse each pair's base size and assign a status: missing, not_a_number, not_positive or ok."""
    if instruments.isEmpty():
        raise ValueError("no currency pairs are configured")
    raw_size = F.col("base_size")
    size = F.when(
        raw_size.rlike(NUMBER_PATTERN), F.translate(raw_size, "_", "").cast("double")
    )
    status = (
        F.when(raw_size.isNull() | (raw_size == ""), "missing")
        .when(size.isNull(), "not_a_number")
        .when(size <= 0, "not_positive")
        .otherwise("ok")
    )
    return instruments.select(
        "currency_pair", size.alias("size_value"), status.alias("status")
    )
