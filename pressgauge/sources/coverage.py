"""Track the country and load date range covered by the stored layers.

The metadata lives in a hidden directory inside Bronze, so overwriting Bronze cannot leave stale metadata behind. Its
files are write-once, so it remains readable if a job is interrupted at any point.
"""

from dataclasses import dataclass
from datetime import date

from pressgauge.sources import files
from pressgauge.sources.layers import BRONZE, LayerStore
from pressgauge.sources.warehouse import ExtractionSpec


@dataclass(frozen=True)
class ExtractionCoverage:
    """Reads and writes the extraction metadata for the layers in ``store``."""

    store: LayerStore

    def note_extracted(self, extraction: ExtractionSpec) -> None:
        """Record a new Bronze extraction before Silver and Gold are updated."""
        self._write("extracted.json", extraction)

    def confirm(self) -> None:
        """Mark Silver and Gold as up to date with Bronze. No-op for an imported Bronze, which has no load dates."""
        if files.exists(self.store.spark, self._path("extracted.json")):
            self.advance(self._read(self._path("extracted.json")))

    def advance(self, extraction: ExtractionSpec) -> None:
        """Record that all three layers are complete up to the extraction's end date."""
        self._write(f"covered-{extraction.end}.json", extraction)

    def covered(self) -> ExtractionSpec:
        """Return the latest extraction for which all three layers are complete."""
        coverage_paths = files.matching(self.store.spark, self._path("covered-*.json"))
        if not coverage_paths:
            raise FileNotFoundError(
                f"the layers at {self.store.root} have no record of their load days"
            )
        return self._read(max(coverage_paths))

    def _path(self, name: str) -> str:
        return f"{self.store.parquet_path(BRONZE)}/_coverage/{name}"

    def _write(self, name: str, extraction: ExtractionSpec) -> bool:
        content = {
            "country": extraction.country,
            "start": str(extraction.start),
            "end": str(extraction.end),
        }
        return files.write_once(self.store.spark, self._path(name), content)

    def _read(self, path: str) -> ExtractionSpec:
        content = files.read_json(self.store.spark, path)
        return ExtractionSpec(
            content["country"],
            date.fromisoformat(content["start"]),
            date.fromisoformat(content["end"]),
        )
