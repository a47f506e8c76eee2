"""Data-quality rules that warn about a row, drop it, or fail the whole refresh."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

Action = Literal["warn", "drop", "fail"]


class Rule(NamedTuple):
    """A SQL condition that rows should meet."""

    name: str
    condition: str
    action: Action

    def is_broken(self) -> Column:
        """Return whether a row violates the rule. A condition that evaluates to null counts as a violation."""
        return ~F.expr(self.condition).eqNullSafe(True)


class RuleMetrics(NamedTuple):
    """Checked and failed row counts for a rule."""

    rule: str
    action: Action
    checked_rows: int
    failed_rows: int


def apply_expectations(
    df: DataFrame, rules: Sequence[Rule], observation: Observation | str
) -> DataFrame:
    """Record violation counts as observed metrics and filter out rows that violate a drop rule.

    Counting needs no extra pass. The metrics are available after the write: in the Observation for a batch, or
    under the given name in a streaming query's progress reports. Fail rules are not enforced here, so the caller
    must check the metrics before publishing the rows.
    """
    return df.observe(observation, *_build_metric_columns(rules)).where(
        ~violates_any(rules, "drop")
    )


def violates_any(rules: Sequence[Rule], action: Action) -> Column:
    """Return whether a row violates any rule with the given action."""
    return reduce(
        operator.or_,
        (rule.is_broken() for rule in rules if rule.action == action),
        F.lit(False),
    )


def count_violations(df: DataFrame, rules: Sequence[Rule]) -> list[RuleMetrics]:
    """Count violations of all rules in one pass, without applying their actions."""
    return parse_rule_metrics(
        rules, df.agg(*_build_metric_columns(rules)).first().asDict()
    )


def parse_rule_metrics(
    rules: Sequence[Rule], metrics: Mapping[str, int]
) -> list[RuleMetrics]:
    """Convert the metrics observed by `apply_expectations` into one `RuleMetrics` per rule."""
    return [
        RuleMetrics(rule.name, rule.action, metrics["checked_rows"], metrics[rule.name])
        for rule in rules
    ]


def _build_metric_columns(rules: Sequence[Rule]) -> list[Column]:
    return [
        F.count("*").alias("checked_rows"),
        *(F.count_if(rule.is_broken()).alias(rule.name) for rule in rules),
    ]
