"""Date and time expressions that are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLIS_PER_DAY = 86_400_000
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND

# Epoch milliseconds of the first and last instant of the years 1 to 9999.
MIN_EPOCH_MILLIS = -62_135_596_800_000
MAX_EPOCH_MILLIS = 253_402_300_799_999

ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
REFERENCE_SUNDAY = date(1970, 1, 4)
SATURDAY = 7


def utc_day_of_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC date, or null outside the years 1 to 9999."""
    return F.when(
        millis.between(MIN_EPOCH_MILLIS, MAX_EPOCH_MILLIS),
        _epoch_millis_to_date(millis),
    )


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return _epoch_millis_to_date(F.unix_millis(timestamp))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, MICROS_PER_HOUR))


def parse_iso_date(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd string, returning null if it is malformed or not a valid date."""
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def month_label(date_col: Column) -> Column:
    """Format a date as yyyy-MM."""
    return F.substring(date_col.cast("string"), 1, len("yyyy-MM"))


def is_saturday(date_col: Column | str) -> Column:
    """Check whether a date is a Saturday, the only non-trading day of the week."""
    return F.dayofweek(date_col) == SATURDAY


def trading_day_number(date_col: Column | str) -> Column:
    """Map a date to a sequential trading day number. A Saturday gets the number of the following Sunday."""
    days = F.datediff(date_col, F.lit(REFERENCE_SUNDAY))
    return (days - F.floor(days / 7)).cast("int")


def trading_day_from_number(day_number: Column) -> Column:
    """Convert a `trading_day_number` back to a date."""
    return F.date_add(
        F.lit(REFERENCE_SUNDAY), (day_number + F.floor(day_number / 6)).cast("int")
    )


def _epoch_millis_to_date(millis: Column) -> Column:
    return F.date_from_unix_date(F.floor(millis / MILLIS_PER_DAY).cast("int"))
