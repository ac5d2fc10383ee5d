"""A durable progress log that lets an interrupted job resume."""

import json
from bisect import bisect_left
from typing import Any

from pyspark.sql import SparkSession

from tillwatch.sources.files import Location

Entry = dict[str, Any]


class Journal:
    """A single-writer, append-only log of small JSON entries, each in its own numbered file."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Location(spark, path)

    def count(self) -> int:
        """Count entries by exponential search, because listing years of entries is slow."""
        upper_bound = 1
        while self._file(upper_bound - 1).exists():
            upper_bound *= 2
        indices = range(upper_bound - 1)
        return bisect_left(
            indices, True, lo=upper_bound // 2, key=lambda i: not self._file(i).exists()
        )

    def entry(self, index: int) -> Entry:
        """Return the entry at the given zero-based index."""
        return json.loads(self._file(index).read_text())

    def entries(self) -> list[Entry]:
        """Return all entries, oldest first."""
        return [self.entry(index) for index in range(self.count())]

    def last(self) -> Entry:
        """Return the latest entry, or an empty dict if the journal is empty."""
        count = self.count()
        return self.entry(count - 1) if count else {}

    def append(self, **entry: Any) -> Entry:
        """Atomically append an entry and return it."""
        self._file(self.count()).create_text(json.dumps(entry))
        return entry

    def _file(self, index: int) -> Location:
        return self._folder / f"{index:08d}.json"
