"""Safe casts from raw numbers to the warehouse column types. Out-of-range values become null."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(18,6)"


def as_price(value: Column) -> Column:
    """Cast a double to a price, rounding its shortest decimal representation half up to six places.

    Spark's cast formats the double as a string and parses it. Nearly every price is an exact multiple of 0.000001
    with at most 15 digits, and for these an arithmetic fast path gives the same decimal in a third of the time.
    """
    millionths = F.rint(value * 1e6)
    is_exact = (millionths / 1e6 == value) & (F.abs(millionths) < 1e15)
    exact_price = millionths.cast("bigint").cast("decimal(15,0)") * Decimal("0.000001")
    return F.when(is_exact, exact_price.cast(PRICE_TYPE)).otherwise(
        value.try_cast(PRICE_TYPE)
    )


def as_count(value: Column) -> Column:
    """Cast an integral value to int, or null on overflow."""
    return value.try_cast("int")


def as_volume(value: Column) -> Column:
    """Truncate a double to a bigint. Without the bounds check, the cast would clamp 2^63 to the maximum bigint."""
    return F.when(value < 2.0**63, value.try_cast("bigint"))
