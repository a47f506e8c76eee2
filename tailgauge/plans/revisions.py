"""Incrementally update the returns and fact tables from each pair's earliest changed date onward."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tailgauge.market.returns import to_analysis_returns, return_candidates
from tailgauge.methodology import LOOKBACK, VOLATILITY_ROWS
from tailgauge.operators.expectations import violates_any, count_violations
from tailgauge.plans.refresh import (
    to_returns_schema,
    raise_if_rejected,
    record_validation_result,
)
from tailgauge.risk.fact import build_desk_fact, build_fact, with_positions
from tailgauge.rules import RETURN_RULES
from tailgauge.schemas import DESK_PAIR_DAY, PAIR_DAY
from tailgauge.session import run_in_parallel
from tailgauge.storage import derived
from tailgauge.storage.scratch import materialize
from tailgauge.storage.snapshots import SnapshotTable
from tailgauge.storage.warehouse import Tables

POSITION_COLUMNS = ["date", "currency_pair", "desk", "direction", "position_size"]


def update_returns(tables: Tables) -> None:
    """Recompute, validate and store the returns affected by rate changes.

    Validation covers all rates, because changes remain pending until they pass it.
    """
    input_versions = derived.get_input_versions([tables.rates])
    closes = tables.rates.read().select("date", "currency_pair", "close")
    if tables.returns.basis() == input_versions:
        return
    changes = derived.get_pending_changes(tables.returns, [tables.rates])
    if changes is None:
        tables.returns.replace(
            _validate_returns(tables, return_candidates(closes)), input_versions
        )
        return
    start_dates = derived.get_start_dates(changes)
    new_returns = _validate_returns(
        tables,
        derived.rows_since(
            return_candidates(with_previous_row(closes, start_dates)), start_dates
        ),
    )
    old_returns = derived.rows_since(tables.returns.read(), start_dates)
    tables.returns.patch(
        derived.compute_patch(old_returns, new_returns, PAIR_DAY, ["processed_time"]),
        PAIR_DAY,
        input_versions,
    )


def update_facts(tables: Tables) -> None:
    """Propagate changes in returns and positions to the fact table and, if enabled, the desk-level fact table."""
    tasks = [
        lambda: _update_fact(tables.fact, tables.returns, tables.positions, PAIR_DAY)
    ]
    if tables.keeps_desks():
        tasks.append(
            lambda: _update_fact(
                tables.desk_fact, tables.returns, tables.desk_positions, DESK_PAIR_DAY
            )
        )
    run_in_parallel(tables.spark, *tasks)


def with_previous_row(closes: DataFrame, start_dates: DataFrame) -> DataFrame:
    """Return each pair's closes from its start date onward, plus the preceding close needed for the first return."""
    return derived.rows_since(closes, start_dates).union(
        derived.get_preceding_rows(closes, start_dates, 1)
    )


def revalue(
    fact: DataFrame,
    start_dates: DataFrame,
    positions: DataFrame,
    get_returns_since: Callable[[DataFrame], DataFrame],
    keys: Sequence[str] = PAIR_DAY,
) -> DataFrame:
    """Recompute the fact rows from each pair's start date onward, given the positions for that period.

    Earlier positions needed for the volatility window are read from the existing fact table.
    """
    partition_keys = [key for key in keys if key != "date"]
    prior_positions = derived.get_preceding_rows(
        fact.select(*POSITION_COLUMNS), start_dates, VOLATILITY_ROWS - 1, partition_keys
    )
    all_positions = materialize(
        prior_positions.union(positions.select(*POSITION_COLUMNS))
    )
    return derived.rows_since(
        _build_fact_for_keys(
            get_returns_since(derived.get_start_dates(all_positions, LOOKBACK.days)),
            all_positions,
            keys,
        ),
        start_dates,
    )


def _validate_returns(tables: Tables, candidates: DataFrame) -> DataFrame:
    """Return the valid rows to store. Candidates are computed once, and a rejection raises before the table write."""
    candidates = materialize(candidates)
    raise_if_rejected(
        tables,
        record_validation_result(
            tables, candidates, count_violations(candidates, RETURN_RULES)
        ),
    )
    return to_returns_schema(candidates.where(~violates_any(RETURN_RULES, "drop")))


def _update_fact(
    fact: SnapshotTable,
    returns: SnapshotTable,
    positions: SnapshotTable,
    keys: Sequence[str],
) -> None:
    def get_returns_since(start_dates: DataFrame) -> DataFrame:
        return derived.rows_since(to_analysis_returns(returns.read()), start_dates)

    def build_patch(changes: DataFrame) -> DataFrame:
        start_dates = derived.get_start_dates(changes)
        old_fact = fact.read()
        new_fact = revalue(
            old_fact,
            start_dates,
            derived.rows_since(positions.read(), start_dates),
            get_returns_since,
            keys,
        )
        return derived.compute_patch(
            derived.rows_since(old_fact, start_dates), new_fact, keys
        )

    def build_full_table() -> DataFrame:
        return _build_fact_for_keys(
            to_analysis_returns(returns.read()), positions.read(), keys
        )

    derived.refresh_derived_table(
        fact, keys, [returns, positions], build_full_table, build_patch
    )


def _build_fact_for_keys(
    returns: DataFrame, positions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return (
        build_desk_fact(positions, returns)
        if "desk" in keys
        else build_fact(with_positions(returns, positions))
    )
