"""Helpers for streaming jobs that store all their input in a keyed state table and derive their result from it."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tailgauge.storage.derived import refresh_derived_table
from tailgauge.storage.snapshots import SnapshotTable

Transform = Callable[[DataFrame], DataFrame]


def refresh_from_state(
    result: SnapshotTable,
    keys: Sequence[str],
    state: SnapshotTable,
    build_result: Transform,
    build_patch: Transform,
) -> None:
    """Build the initial result from the full state, then patch it incrementally for changed pairs and dates."""
    refresh_derived_table(
        result, keys, [state], lambda: build_result(state.read()), build_patch
    )
    state.tidy()
    result.tidy()


def refresh_by_pair_day(
    result: SnapshotTable,
    keys: Sequence[str],
    state: SnapshotTable,
    build_result: Transform,
) -> None:
    """Run `refresh_from_state` for a result whose rows each depend on a single pair and date and are never deleted."""

    def build_patch(changed_keys: DataFrame) -> DataFrame:
        return build_result(
            state.read(state.months_touched_by(changed_keys)).join(
                changed_keys, changed_keys.columns, "semi"
            )
        )

    refresh_from_state(result, keys, state, build_result, build_patch)
