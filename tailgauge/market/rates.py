"""Parse rate documents into typed daily bars and deduplicate them to the latest version."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailgauge.functions.calendar import utc_day_of_millis
from tailgauge.functions.numbers import as_count, as_price, as_volume
from tailgauge.operators.latest import get_latest_records, drop_null_keys
from tailgauge.schemas import PAIR_DAY

# Maps each output column to its vendor field name and cast function.
BAR_COLUMNS = {
    "open": ("o", as_price),
    "close": ("c", as_price),
    "high": ("h", as_price),
    "low": ("l", as_price),
    "number_of_transactions": ("n", as_count),
    "trading_volume": ("v", as_volume),
    "vwap": ("vw", as_price),
}

# Deduplication keeps the most recently ingested version of a bar; the other columns are tie-breakers.
BAR_PRECEDENCE = [
    "ingestion_time",
    "source_file",
    "open",
    "close",
    "high",
    "low",
    "number_of_transactions",
    "trading_volume",
    "vwap",
]

# Versions that tie on these columns have the same close, so close-only jobs can prune the remaining fields.
CLOSE_PRECEDENCE = BAR_PRECEDENCE[: BAR_PRECEDENCE.index("close") + 1]

DELIVERY_KEY = [*PAIR_DAY, "ingestion_time"]


def flatten_bars(
    documents: DataFrame, columns: Sequence[str] = tuple(BAR_COLUMNS)
) -> DataFrame:
    """Explode rate documents into one typed row per bar. Values that cannot be cast become null.

    The fields for the requested columns are selected before the explode, so nested schema pruning skips the rest.
    """
    column_specs = {name: BAR_COLUMNS[name] for name in columns}
    fields = ["t", *(field for field, _ in column_specs.values())]
    bars = F.arrays_zip(*(F.col(f"results.{field}").alias(field) for field in fields))
    pair = F.get(F.split("ticker", ":"), 1)
    return (
        documents.withColumn("currency_pair", pair)
        .withColumn("bar", F.explode(bars))
        .select(
            utc_day_of_millis(F.col("bar.t")).alias("date"),
            "currency_pair",
            *(
                convert(F.col(f"bar.{field}")).alias(name)
                for name, (field, convert) in column_specs.items()
            ),
            "source_file",
            "ingestion_time",
        )
    )


def bar_versions(
    documents: DataFrame, columns: Sequence[str] = tuple(BAR_COLUMNS)
) -> DataFrame:
    """Return all bar versions with a non-null date and pair."""
    return drop_null_keys(flatten_bars(documents, columns), PAIR_DAY)


def close_versions(documents: DataFrame) -> DataFrame:
    """Return all close versions with a non-null date and pair, including the ordering columns for deduplication."""
    return bar_versions(documents, ["open", "close"])


def latest_bars(documents: DataFrame) -> DataFrame:
    """Return the latest bar version for each date and pair."""
    return get_latest_records(bar_versions(documents), PAIR_DAY, BAR_PRECEDENCE)


def latest_closes(documents: DataFrame) -> DataFrame:
    """Return the latest close for each date and pair."""
    latest_records = get_latest_records(
        close_versions(documents), PAIR_DAY, CLOSE_PRECEDENCE
    )
    return latest_records.select("date", "currency_pair", "close")
