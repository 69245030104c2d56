"""Versioning of the lookups used to label a store's Gold layer, persisted alongside the layers.

Gold holds a label and a language group for each event. Adding rows with different lookups would make the labels
inconsistent, and a repair would treat valid months as corrupt. The store therefore saves its codebook version, or
*edition*: small lookups inline, and large ones as tables named by a digest of their rows. It is stored outside Gold,
so it survives the loss of that layer.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressgauge.functions.values import null_safe_row_hash
from pressgauge.sources import files
from pressgauge.sources.codebook import DEFAULT_CODEBOOK, Codebook, LabelLookup
from pressgauge.sources.journal import Journal
from pressgauge.sources.layers import LayerStore

# The only marker rule set that Gold depends on.
RULE_SET = "language"


class CodebookMismatchError(ValueError):
    """Raised when a job would add rows to Gold using lookups that differ from those of the existing rows."""


@dataclass(frozen=True)
class GoldCodebookStore:
    """Tracks the codebook used to build the Gold layer of ``store``."""

    store: LayerStore

    def codebook(self, default: Codebook = DEFAULT_CODEBOOK) -> Codebook:
        """Return the saved codebook, or ``default`` if the store has none."""
        entry = self._notes.latest()
        return _CodebookSnapshot(self.store, entry["edition"]) if entry else default

    def agreed(self, codebook: Codebook | None) -> Codebook:
        """Validate ``codebook`` against the saved Gold lookups and return it. If None, return the store's codebook."""
        if codebook is None:
            return self.codebook()
        if (entry := self._notes.latest()) and entry["edition"] != _edition(
            _get_gold_lookups(codebook)
        ):
            raise CodebookMismatchError(
                f"Gold at {self.store.root} has other dictionaries: give none, or reword it first"
            )
        return codebook

    def unfinished_job(self) -> str | None:
        """Return the job that started a codebook change but did not complete it, if any."""
        return self._notes.latest().get("job")

    @contextmanager
    def changing_to(self, codebook: Codebook, job: str) -> Iterator[None]:
        """Save the codebook that ``job`` applies to all of Gold within the block, unless it is already saved."""
        lookups = _get_gold_lookups(codebook)
        edition = _edition(lookups)
        for name, lookup in lookups.items():
            if isinstance(lookup, DataFrame):
                path = _table_path(self.store, name, edition[name])
                if not files.is_complete(self.store.spark, path):
                    files.write_table(lookup, path)
        has_changed = self._notes.latest() != {"edition": edition}
        if has_changed:
            self._notes.add({"edition": edition, "job": job})
        yield
        if has_changed:
            self._notes.add({"edition": edition})

    @property
    def _notes(self) -> Journal:
        return Journal(self.store.spark, f"{self.store.root}/_wording")


class _CodebookSnapshot(Codebook):
    """A saved codebook version with the lookups needed to derive Gold. Its tables are loaded lazily."""

    def __init__(self, store: LayerStore, edition: dict):
        self._store = store
        self._edition = edition

    @cached_property
    def gold_labels(self) -> LabelLookup:
        table = self._table("labels")
        return self._edition["labels"] if table is None else table

    @cached_property
    def marker_table(self) -> DataFrame | None:
        return self._table("markers")

    @property
    def source_markers(self) -> dict[str, dict[str, list[str]]]:
        if self.marker_table is not None:
            raise ValueError(
                "these markers are too many for a mapping: use marker_table"
            )
        return {RULE_SET: self._edition["markers"]}

    def _table(self, name: str) -> DataFrame | None:
        if isinstance(self._edition[name], dict):
            return None
        path = _table_path(self._store, name, self._edition[name])
        if not files.is_complete(self._store.spark, path):
            raise FileNotFoundError(
                f"the kept dictionary {path} is lost: reword Gold with its source to restore it"
            )
        return self._store.spark.read.parquet(path)


def _get_gold_lookups(codebook: Codebook) -> dict[str, dict | DataFrame]:
    """Return the label and marker lookups that Gold depends on, each as a dict or a DataFrame."""
    if codebook.marker_table is None:
        markers = {
            group: sorted(set(values))
            for group, values in codebook.markers(RULE_SET).items()
            if values
        }
    else:
        markers = codebook.marker_table.filter(F.col("rule_set") == RULE_SET).distinct()
    labels = codebook.gold_labels
    return {
        "labels": labels.distinct() if isinstance(labels, DataFrame) else dict(labels),
        "markers": markers,
    }


def _edition(lookups: dict[str, dict | DataFrame]) -> dict[str, dict | str]:
    return {
        name: _compute_table_digest(lookup) if isinstance(lookup, DataFrame) else lookup
        for name, lookup in lookups.items()
    }


def _compute_table_digest(df: DataFrame) -> str:
    """Compute an order-independent digest of a DataFrame of distinct rows."""
    return df.agg(
        F.hex(F.zeroifnull(F.bit_xor(null_safe_row_hash(*df.columns))))
    ).first()[0]


def _table_path(store: LayerStore, name: str, digest: str) -> str:
    return f"{store.root}/dictionaries/{name}-{digest}"
