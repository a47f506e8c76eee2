"""Persistent log of failed row counts for each data quality rule."""

import json
import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tailgauge.operators.expectations import RuleMetrics
from tailgauge.storage import files

logger = logging.getLogger(__name__)

SCHEMA = "entry string, recorded_at timestamp, rule string, action string, checked_rows bigint, failed_rows bigint"


class QualityLog:
    """Data quality metrics, stored as one small JSON Lines file per validated load or refresh."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def has(self, entry: str) -> bool:
        """Return whether metrics have been recorded for an entry."""
        return files.exists(self._spark, f"{self._path}/{entry}.json")

    def record(self, entry: str, metrics: Sequence[RuleMetrics]) -> None:
        """Record the metrics for an entry. Existing entries are skipped to avoid double counting."""
        if self.has(entry):
            return
        metadata = {"entry": entry, "recorded_at": datetime.now(UTC).isoformat()}
        lines = "".join(
            json.dumps(metadata | rule_metrics._asdict()) + "\n"
            for rule_metrics in metrics
        )
        files.write_text_atomically(self._spark, self._path, f"{entry}.json", lines)
        for rule, action, checked_rows, failed_rows in metrics:
            if failed_rows:
                logger.warning(
                    "%s: %d of %d rows break %s (%s)",
                    entry,
                    failed_rows,
                    checked_rows,
                    rule,
                    action,
                )

    def read(self) -> DataFrame:
        """Return the log with one row per entry and rule."""
        if not files.exists(self._spark, self._path):
            return self._spark.createDataFrame([], SCHEMA).limit(0)
        return self._spark.read.schema(SCHEMA).json(self._path)
