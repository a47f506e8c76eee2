"""Clean raw position lines and deduplicate them to the latest version.

There are two grains. The pair/day grain keeps the latest line across all desks and feeds the main fact table and its
reports. The desk/pair/day grain keeps each desk's latest line and feeds the portfolio jobs.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailgauge.functions.calendar import parse_iso_date
from tailgauge.operators.latest import get_latest_records, drop_null_keys
from tailgauge.schemas import PAIR_DAY

# The latest ingestion time takes precedence; the other columns are only tie-breakers.
POSITION_PRECEDENCE = [
    "ingestion_time",
    "source_file",
    "desk",
    "direction",
    "position_size",
]


def clean_position_lines(lines: DataFrame, keys: Sequence[str] = PAIR_DAY) -> DataFrame:
    """Parse `date`, replace non-finite position sizes with null, and drop lines with a null in any key column."""
    size = F.col("position_size")
    typed_lines = lines.select(
        parse_iso_date(F.col("date")).alias("date"),
        "currency_pair",
        "desk",
        "direction",
        F.when(F.abs(size) < math.inf, size).alias("position_size"),
        "source_file",
        "ingestion_time",
    )
    return drop_null_keys(typed_lines, keys)


def get_latest_positions(lines: DataFrame, keys: Sequence[str] = PAIR_DAY) -> DataFrame:
    """Return the latest position for each key."""
    return get_latest_records(
        clean_position_lines(lines, keys), keys, POSITION_PRECEDENCE
    )
