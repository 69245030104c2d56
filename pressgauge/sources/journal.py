"""Append-only journal of job state for later runs. Entries are immutable, so they stay readable after a crash."""

from bisect import bisect_left
from dataclasses import dataclass

from pyspark.sql import SparkSession

from pressgauge.sources import files


@dataclass(frozen=True)
class Journal:
    """A log of JSON entries stored in ``folder``, numbered from 0 in write order."""

    spark: SparkSession
    folder: str

    def __len__(self) -> int:
        """Count the entries by exponential search, to avoid listing years of files."""
        upper_bound = 1
        while not self._lacks(upper_bound - 1):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound - 1), True, upper_bound // 2, key=self._lacks
        )

    def add(self, entry: dict) -> None:
        """Append an entry."""
        if not files.write_once(self.spark, self._path(len(self)), entry):
            raise OSError(f"another job is writing to {self.folder}")

    def latest(self) -> dict:
        """Return the latest entry, or an empty dict if there is none."""
        count = len(self)
        return files.read_json(self.spark, self._path(count - 1)) if count else {}

    def notes(self) -> list[dict]:
        """Return all entries, oldest first."""
        return [
            files.read_json(self.spark, self._path(number))
            for number in range(len(self))
        ]

    def _lacks(self, number: int) -> bool:
        return not files.exists(self.spark, self._path(number))

    def _path(self, number: int) -> str:
        return f"{self.folder}/{number:08}.json"
