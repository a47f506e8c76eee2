"""Distributed running sums and lag/lead over arbitrarily large groups.

A window function sorts each group in a single task. That works for a series with one row per day, but not for all
versions of a frequently polled bar, or for a global ranking of pairs. This module range-partitions the rows into
consecutive slices, applies the window to each slice independently, and combines the results using a summary with
one row per slice of the group.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tailgauge.functions.windows import cumulative_frame, unbounded_frame
from tailgauge.storage.scratch import materialize


class Scan(NamedTuple):
    """A window function that can be computed per slice and then merged.

    `within` runs over the rows of a slice, `across` runs over each slice's `summary`, and `combine` merges the two.
    """

    value: Column
    within: Callable[[Column, WindowSpec], Column]
    summary: Callable[[Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> Scan:
    """Build a scan for the cumulative sum of a non-null value, including the current row."""
    return Scan(
        value,
        within=lambda column, window: F.sum(column).over(cumulative_frame(window)),
        summary=F.sum,
        across=lambda column, window: F.sum(column).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        combine=lambda local_sum, offset: local_sum + F.zeroifnull(offset),
    )


def running_count() -> Scan:
    """Build a scan for the 1-based row number within each group."""
    return running_sum(F.lit(1))


def lag_scan(value: Column) -> Scan:
    """Build a scan for the previous non-null value. Values must be ascending in the sort order."""

    def get_previous(column: Column, window: WindowSpec) -> Column:
        return F.last(column, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    return Scan(
        value,
        within=get_previous,
        summary=F.max,
        across=get_previous,
        combine=F.coalesce,
    )


def lead_scan(value: Column) -> Scan:
    """Build a scan for the next row's value. Values must be non-null and ascending in the sort order."""

    def get_next(column: Column, window: WindowSpec) -> Column:
        return F.lead(column).over(window)

    return Scan(
        value, within=get_next, summary=F.min, across=get_next, combine=F.coalesce
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by non-null keys and ordered within each group. Create with `build_ordered_groups`."""

    _rows: DataFrame
    _keys: Sequence[str]
    _order: Sequence[Column | str]

    def with_columns(self, **scans: Scan) -> Self:
        """Add a column for each scan."""
        window = Window.partitionBy(*self._keys, "_slice").orderBy(*self._order)
        scan_cols = {
            name: scan.combine(scan.within(scan.value, window), F.col(name))
            for name, scan in scans.items()
        }
        # Safe to broadcast: only a slice's first and last groups can span slices, so there are at most two rows
        # per shuffle partition.
        joined_df = self._rows.join(
            F.broadcast(self._from_other_slices(scans)), [*self._keys, "_slice"], "left"
        )
        return replace(
            self,
            _rows=joined_df.withColumns(scan_cols).select(*self._rows.columns, *scans),
        )

    def where(self, condition: Column) -> Self:
        """Filter the rows. Subsequent scans see only the matching rows."""
        return replace(self, _rows=self._rows.where(condition))

    def rows(self) -> DataFrame:
        """Return the DataFrame with all columns added so far."""
        return self._rows.drop("_slice")

    def _from_other_slices(self, scans: dict[str, Scan]) -> DataFrame:
        window = Window.partitionBy(*self._keys).orderBy("_slice")
        return (
            self._rows.groupBy(*self._keys, "_slice")
            .agg(
                *(scan.summary(scan.value).alias(name) for name, scan in scans.items())
            )
            .withColumns(
                {name: scan.across(F.col(name), window) for name, scan in scans.items()}
            )
            .withColumn("_slice_count", F.count("*").over(unbounded_frame(window)))
            .where(F.col("_slice_count") > 1)
        )


def build_ordered_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> OrderedGroups:
    """Range-partition the rows for scans. `order_by` must have no ties within a group.

    The input is read twice, first to sample the partition boundaries, so materialize it if it is expensive to compute.
    """
    # Materialize so that every later pass and task retry sees the same slices.
    partitioned_df = df.repartitionByRange(*keys, *order_by)
    return OrderedGroups(
        materialize(partitioned_df.withColumn("_slice", F.spark_partition_id())),
        keys,
        order_by,
    )
