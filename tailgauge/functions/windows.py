"""Window specifications for daily time series.

Use these only on tables with one row per series and date. Partition size is then bounded by the number of dates,
regardless of the raw row count per pair or desk, and parallelism scales with the number of series.
"""

from pyspark.sql import Window, WindowSpec


def pair_window() -> WindowSpec:
    """Return a window partitioned by currency pair and ordered by date."""
    return Window.partitionBy("currency_pair").orderBy("date")


def holding_window() -> WindowSpec:
    """Return a window partitioned by currency pair and desk and ordered by date."""
    return Window.partitionBy("currency_pair", "desk").orderBy("date")


def desk_window(date_col: str = "date") -> WindowSpec:
    """Return a window over daily totals, partitioned by desk and ordered by `date_col`."""
    return Window.partitionBy("desk").orderBy(date_col)


def rolling_frame(window: WindowSpec, num_rows: int) -> WindowSpec:
    """Set the frame to the trailing `num_rows` rows, including the current row."""
    return window.rowsBetween(1 - num_rows, Window.currentRow)


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Set the frame to the current row and all preceding rows."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def unbounded_frame(window: WindowSpec) -> WindowSpec:
    """Set the frame to the entire partition."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
