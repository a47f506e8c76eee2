"""Refresh the derived tables, validating returns against the data quality rules before publishing them."""

from collections.abc import Sequence
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tailgauge.datasets import open_datasets
from tailgauge.market.returns import to_analysis_returns, return_candidates
from tailgauge.operators.expectations import (
    RuleMetrics,
    violates_any,
    count_violations,
    apply_expectations,
    parse_rule_metrics,
)
from tailgauge.rules import RAW_POSITION_RULES, RAW_RATE_RULES, RETURN_RULES
from tailgauge.session import run_in_parallel
from tailgauge.storage.warehouse import Tables, open_tables

MAX_ERROR_EXAMPLES = 10


class ImplausibleReturnsError(ValueError):
    """Raised when a refresh fails validation. The returns table is left unchanged."""


class RefreshResult(NamedTuple):
    """Status and row counts of an attempt to refresh the returns."""

    is_published: bool
    candidate_rows: int
    dropped_rows: int
    violating_rows: int


def daily_returns(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Refresh the stored day-over-day returns: drop rows that can't be computed, and fail on implausible moves."""
    tables = open_tables(spark, warehouse)
    refresh_returns(tables, open_datasets(spark, data_dir).closes)
    return to_analysis_returns(tables.returns.read())


def var_fact(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Refresh the fact table: one-day 95 percent historical Value-at-Risk per pair and day, with volatility."""
    fact = open_tables(spark, warehouse).fact
    fact.replace(open_datasets(spark, data_dir).fresh_fact())
    return fact.read()


def desk_var_fact(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Refresh the desk-level fact table, which includes signed exposure."""
    desk_fact = open_tables(spark, warehouse).desk_fact
    desk_fact.replace(open_datasets(spark, data_dir).fresh_desk_fact())
    return desk_fact.read()


def expectation_report(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Count and log the violations of each of the six data quality rules. Violations never fail this report."""
    data = open_datasets(spark, data_dir)
    metrics_by_table = run_in_parallel(
        spark,
        lambda: count_violations(data.position_lines, RAW_POSITION_RULES),
        lambda: count_violations(data.rate_documents, RAW_RATE_RULES),
        lambda: count_violations(return_candidates(data.closes), RETURN_RULES),
    )
    quality_log = open_tables(spark, warehouse).quality_log
    entry_id = f"report-{uuid4().hex}"
    quality_log.record(
        entry_id,
        [metric for table_metrics in metrics_by_table for metric in table_metrics],
    )
    return (
        quality_log.read().where(f"entry = '{entry_id}'").select(*RuleMetrics._fields)
    )


def try_refresh_returns(
    tables: Tables, closes: DataFrame, input_versions: Any = None
) -> RefreshResult:
    """Stage the returns, validating every row during the write, and publish them only if no move is implausible.

    Otherwise the last valid snapshot remains current, and the violating rows are written to `rejected_returns`.
    """
    candidates = return_candidates(closes)
    observation = Observation()

    def passes_validation() -> bool:
        return not _count_failed_rows(
            parse_rule_metrics(RETURN_RULES, observation.get), "fail"
        )

    tables.returns.replace(
        to_returns_schema(apply_expectations(candidates, RETURN_RULES, observation)),
        input_versions,
        approve=passes_validation,
    )
    return record_validation_result(
        tables, candidates, parse_rule_metrics(RETURN_RULES, observation.get)
    )


def to_returns_schema(returns: DataFrame) -> DataFrame:
    """Convert candidate returns to the schema of the returns table."""
    decimal_return = F.col("daily_return").try_cast("decimal(18,16)")
    return returns.withColumns(
        {"daily_return": decimal_return, "processed_time": F.current_timestamp()}
    )


def record_validation_result(
    tables: Tables, candidates: DataFrame, metrics: Sequence[RuleMetrics]
) -> RefreshResult:
    """Log the rule metrics, and write any candidates that fail the refresh to `rejected_returns`."""
    tables.quality_log.record(f"returns-{uuid4().hex}", metrics)
    dropped_rows = _count_failed_rows(metrics, "drop")
    violating_rows = _count_failed_rows(metrics, "fail")
    if violating_rows:
        tables.rejected_returns.replace(
            candidates.where(violates_any(RETURN_RULES, "fail"))
        )
    return RefreshResult(
        not violating_rows,
        metrics[0].checked_rows - dropped_rows,
        dropped_rows,
        violating_rows,
    )


def refresh_returns(
    tables: Tables, closes: DataFrame, input_versions: Any = None
) -> None:
    """Run `try_refresh_returns` and raise `ImplausibleReturnsError` if the refresh is rejected."""
    raise_if_rejected(tables, try_refresh_returns(tables, closes, input_versions))


def raise_if_rejected(tables: Tables, result: RefreshResult) -> None:
    """Raise `ImplausibleReturnsError`, listing the first violating rows, if the refresh was rejected."""
    if not result.is_published:
        example_rows = (
            tables.rejected_returns.read()
            .orderBy("date", "currency_pair")
            .take(MAX_ERROR_EXAMPLES)
        )
        examples = ", ".join(
            f"{row.currency_pair} on {row.date} ({row.daily_return:+.1%})"
            for row in example_rows
        )
        path_hint = f"All are listed in {tables.rejected_returns.path}"
        raise ImplausibleReturnsError(
            f"{result.violating_rows} implausible returns: {examples}. {path_hint}"
        )


def refresh_and_report(tables: Tables, closes: DataFrame) -> DataFrame:
    """Run `try_refresh_returns`, then return one row with its result and the current snapshot's control totals."""
    result = try_refresh_returns(tables, closes)
    return tables.returns.read().agg(
        F.lit("published" if result.is_published else "failed").alias("status"),
        F.lit(result.candidate_rows).cast("bigint").alias("candidate_rows"),
        F.lit(result.dropped_rows).cast("bigint").alias("dropped_rows"),
        F.lit(result.violating_rows).cast("bigint").alias("violating_rows"),
        F.count("*").alias("stored_rows"),
        F.zeroifnull(F.sum("close_rate"))
        .cast("decimal(38,6)")
        .alias("stored_close_sum"),
    )


def _count_failed_rows(metrics: Sequence[RuleMetrics], action: str) -> int:
    return sum(metric.failed_rows for metric in metrics if metric.action == action)
