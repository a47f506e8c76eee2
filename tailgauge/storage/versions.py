"""A commit log of numbered JSON files, where the latest file defines the state visible to readers."""

import json
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from tailgauge.storage import files


class Version(NamedTuple):
    """A published version. Version 0 has no content and represents an empty log."""

    number: int
    content: dict[str, Any]


class VersionLog:
    """An append-only log that publishes each version as a single file, making commits atomic."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def latest(self) -> Version:
        """Return the latest published version."""
        names = files.list_names(self._spark, self._folder)
        if not names:
            return Version(0, {})
        text = files.read_text(self._spark, f"{self._folder}/{names[-1]}")
        return Version(int(names[-1].removesuffix(".json")), json.loads(text))

    def publish(self, base_version: Version, content: dict[str, Any]) -> Version:
        """Publish the version after `base_version`. Raises FileExistsError if another writer published it first."""
        new_version = Version(base_version.number + 1, content)
        files.write_text_atomically(
            self._spark,
            self._folder,
            f"{new_version.number:010d}.json",
            json.dumps(content),
        )
        return new_version
