"""Source datasets for the analytics jobs, loaded from an input directory or a warehouse.

For an input directory, each job derives the datasets from the raw tables. For a warehouse, it reads the tables
persisted by the daily run, so multiple reports can share one computation of the fact table.
"""

from copy import copy
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailgauge.market.rates import bar_versions, latest_bars, latest_closes
from tailgauge.market.returns import compute_returns, to_analysis_returns
from tailgauge.methodology import REPORTING_START
from tailgauge.operators.latest import filter_latest_date
from tailgauge.risk.fact import (
    build_desk_fact,
    build_fact,
    filter_exposed,
    compute_latest_var,
    compute_position_var,
    with_positions,
)
from tailgauge.risk.positions import get_latest_positions
from tailgauge.schemas import DESK_PAIR_DAY
from tailgauge.sources.tables import read_table
from tailgauge.storage.scratch import materialize
from tailgauge.storage.warehouse import is_warehouse, open_tables


class Datasets:
    """Datasets derived from a directory of input tables. Each query plan is built lazily on first access."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    @cached_property
    def rate_documents(self) -> DataFrame:
        """All raw rate documents."""
        return read_table(self._spark, self._folder, "rate_documents")

    @cached_property
    def position_lines(self) -> DataFrame:
        """All raw position lines."""
        return read_table(self._spark, self._folder, "position_lines")

    @cached_property
    def instruments(self) -> DataFrame:
        """The configured currency pairs, without normalization."""
        return read_table(self._spark, self._folder, "instruments")

    @cached_property
    def desk_limits(self) -> DataFrame:
        """The full history of desk limits."""
        return read_table(self._spark, self._folder, "desk_limits")

    @cached_property
    def rates(self) -> DataFrame:
        """The latest bar version for each currency pair and date."""
        return latest_bars(self.rate_documents)

    @cached_property
    def closes(self) -> DataFrame:
        """The latest closing rate for each currency pair and date."""
        return latest_closes(self.rate_documents)

    @cached_property
    def newest_rate_date(self) -> Column:
        """The latest bar date across all currency pairs, as a scalar subquery."""
        return bar_versions(self.rate_documents, columns=[]).agg(F.max("date")).scalar()

    @cached_property
    def returns(self) -> DataFrame:
        """Day-over-day returns as doubles."""
        return compute_returns(self.closes)

    @cached_property
    def positions(self) -> DataFrame:
        """The latest position for each currency pair and date."""
        return get_latest_positions(self.position_lines)

    @cached_property
    def desk_positions(self) -> DataFrame:
        """The latest position for each desk, currency pair and date."""
        return get_latest_positions(self.position_lines, DESK_PAIR_DAY)

    @cached_property
    def history(self) -> DataFrame:
        """Daily returns left-joined to positions on currency pair and date."""
        return compute_returns(with_positions(self.closes, self.positions))

    @cached_property
    def fact(self) -> DataFrame:
        """Value-at-Risk by currency pair and date."""
        return self.fresh_fact()

    @cached_property
    def desk_fact(self) -> DataFrame:
        """Value-at-Risk and exposure by desk, currency pair and date."""
        return self.fresh_desk_fact()

    @cached_property
    def latest_fact(self) -> DataFrame:
        """Positions and VaR amounts on the fact table's latest date. Materialized, so cheap to reuse."""
        return self.latest_scenarios

    @cached_property
    def latest_scenarios(self) -> DataFrame:
        """The positions in `latest_fact`, each with the `sorted_returns` used to compute its VaR."""
        return compute_latest_var(self.position_lines, self.returns)

    @cached_property
    def latest_book(self) -> DataFrame:
        """Exposed desk positions and their VaR amounts on the desk fact table's latest date. Also materialized."""
        return filter_exposed(
            compute_latest_var(self.position_lines, self.returns, DESK_PAIR_DAY)
        )

    def fresh_fact(self) -> DataFrame:
        """Recompute the fact table from the current closes and positions, ignoring any persisted version."""
        return build_fact(compute_returns(with_positions(self.closes, self.positions)))

    def fresh_desk_fact(self) -> DataFrame:
        """Recompute the desk fact table from the current closes and desk positions, ignoring any persisted version."""
        return build_desk_fact(self.desk_positions, compute_returns(self.closes))

    def with_stored_closes(self) -> Self:
        """Return a copy with `closes` materialized, for jobs that scan it more than once."""
        datasets = copy(self)
        datasets.closes = materialize(self.closes)
        return datasets


class StoredDatasets(Datasets):
    """Datasets read from the warehouse tables persisted by the daily run, where available."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._tables = open_tables(spark, folder)

    @cached_property
    def rate_documents(self) -> DataFrame:
        return self._tables.raw_rates.read().drop("run")

    @cached_property
    def position_lines(self) -> DataFrame:
        return self._tables.raw_positions.read().drop("file_path", "run")

    @cached_property
    def instruments(self) -> DataFrame:
        return self._tables.instruments.read()

    @cached_property
    def desk_limits(self) -> DataFrame:
        return self._tables.desk_limits.read()

    @cached_property
    def rates(self) -> DataFrame:
        return self._tables.rates.read()

    @cached_property
    def closes(self) -> DataFrame:
        return self.rates.select("date", "currency_pair", "close")

    @cached_property
    def newest_rate_date(self) -> Column:
        return self._tables.rates.read_last_month().agg(F.max("date")).scalar()

    @cached_property
    def returns(self) -> DataFrame:
        return to_analysis_returns(self._tables.returns.read())

    @cached_property
    def positions(self) -> DataFrame:
        return self._tables.positions.read()

    @cached_property
    def desk_positions(self) -> DataFrame:
        return (
            self._tables.desk_positions.read()
            if self._tables.keeps_desks()
            else super().desk_positions
        )

    @cached_property
    def history(self) -> DataFrame:
        return with_positions(self.returns, self.positions)

    @cached_property
    def fact(self) -> DataFrame:
        return self._tables.fact.read()

    @cached_property
    def desk_fact(self) -> DataFrame:
        return (
            self._tables.desk_fact.read()
            if self._tables.desk_fact.version()
            else super().desk_fact
        )

    @cached_property
    def latest_fact(self) -> DataFrame:
        return filter_latest_date(self._tables.fact.read_last_month())

    @cached_property
    def latest_scenarios(self) -> DataFrame:
        (latest_date,) = self.latest_fact.agg(
            F.coalesce(F.max("date"), F.lit(REPORTING_START))
        ).first()
        return compute_position_var(
            self.latest_fact.drop("percentile_5", "percentile_95"),
            self.returns,
            latest_date,
        )

    @cached_property
    def latest_book(self) -> DataFrame:
        if not self._tables.desk_fact.version():
            return super().latest_book
        return materialize(
            filter_exposed(filter_latest_date(self._tables.desk_fact.read_last_month()))
        )

    def with_stored_closes(self) -> Self:
        return self


def open_datasets(spark: SparkSession, folder: str) -> Datasets:
    """Return `StoredDatasets` if `folder` is a warehouse, otherwise `Datasets` derived from its input tables."""
    return (
        StoredDatasets(spark, folder)
        if is_warehouse(spark, folder)
        else Datasets(spark, folder)
    )
