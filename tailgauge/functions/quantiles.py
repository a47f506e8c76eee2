"""Exact percentiles over small, sorted arrays of daily scenarios."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tailgauge.methodology import CONFIDENCE


def percentile_of_sorted(values: Column | str, probability: Column | Decimal) -> Column:
    """Linearly interpolate an ascending array at index probability * (n - 1). Return null if it is empty."""
    index = F.lit(probability).cast("double") * (F.size(values) - 1)
    lower = F.get(values, F.floor(index).cast("int"))
    upper = F.get(values, F.ceil(index).cast("int"))
    return lower + (index - F.floor(index)) * (upper - lower)


def low_tail(values: Column | str, confidence: Column | Decimal = CONFIDENCE) -> Column:
    """Return the lower-tail percentile, which determines VaR for long positions."""
    return percentile_of_sorted(values, 1 - confidence)


def high_tail(
    values: Column | str, confidence: Column | Decimal = CONFIDENCE
) -> Column:
    """Return the upper-tail percentile, which determines VaR for short positions."""
    return percentile_of_sorted(values, confidence)
