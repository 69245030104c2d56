"""Storage for the inputs to Silver and Gold: Bronze loads and merged late-arriving batches.

Both are stored raw, so the downstream layers can always be validated and rebuilt. Row counts are recorded for each,
because rebuilding from an input that has silently lost a file would drop valid events.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressgauge.functions.values import null_safe_row_hash
from pressgauge.sources import files, schemas
from pressgauge.sources.journal import Journal
from pressgauge.sources.layers import (
    BRONZE,
    CSV,
    INITIAL_LOAD,
    LOAD_COLUMN,
    LayerSize,
    LayerStore,
)

# Column that orders rows by source: 0 for Bronze, then the batches in merge order.
BATCH_COLUMN = "batch"

# Journal entry key that marks a batch as discarded.
DISCARDED = "forgotten"


@dataclass(frozen=True)
class RawEventStore:
    """Manages the raw events in a layer ``store``."""

    store: LayerStore

    def replace_bronze(self, df: DataFrame) -> LayerSize:
        """Overwrite Bronze with ``df`` as its initial load. Merged batches are retained."""
        size = self.store.write(BRONZE, df)
        self._loads.add({LOAD_COLUMN: INITIAL_LOAD, "rows": size.rows})
        return size

    def store_load(self, load_name: str, df: DataFrame) -> tuple[DataFrame, int]:
        """Write a load to both Bronze copies, replacing any earlier attempt. Return the stored rows and their count."""
        self.store.copy(BRONZE).write_part(load_name, df)
        stored_df = (
            self.store.read_stored(BRONZE)
            .filter(F.col(LOAD_COLUMN) == load_name)
            .drop(LOAD_COLUMN)
        )
        self.store.copy(BRONZE, CSV).write_part(load_name, stored_df)
        row_count = stored_df.count()
        self._loads.add({LOAD_COLUMN: load_name, "rows": row_count})
        return stored_df, row_count

    def checked_bronze(self) -> DataFrame:
        """Read Bronze, raising if it is missing or any load has fewer rows than recorded."""
        stored_df = self.store.read_stored(BRONZE)
        _validate_row_counts(
            stored_df, LOAD_COLUMN, self._loads.notes(), self.store.parquet_path(BRONZE)
        )
        return stored_df.drop(LOAD_COLUMN)

    def keep_batch(self, batch: DataFrame) -> DataFrame:
        """Store a late batch and read it back. A duplicate batch is rewritten only if its stored row count is wrong."""
        raw_df = batch.select(*schemas.BRONZE.names).to(schemas.BRONZE)
        checksum = F.sum(
            null_safe_row_hash(*raw_df.columns).cast("decimal(38,0)")
        ).cast("string")
        fingerprint = (
            raw_df.agg(F.count("*").alias("rows"), checksum.alias("digest"))
            .first()
            .asDict()
        )
        existing_number = next(
            (
                entry[BATCH_COLUMN]
                for entry in self.kept_batches()
                if fingerprint.items() <= entry.items()
            ),
            None,
        )
        number = existing_number or len(self._merges) + 1
        if (
            not existing_number
            or self._read_batches([number]).count() != fingerprint["rows"]
        ):
            files.write_table(raw_df, self._batch_path(number))
        if not existing_number:
            self._merges.add({BATCH_COLUMN: number} | fingerprint)
        return self._read_batches([number]).drop(BATCH_COLUMN)

    def kept_batches(self) -> list[dict]:
        """Return the journal entry of each active batch, including its number and row count, in merge order."""
        active_batches = []
        for entry in self._merges.notes():
            if DISCARDED in entry:
                active_batches = [
                    batch
                    for batch in active_batches
                    if batch[BATCH_COLUMN] != entry[DISCARDED]
                ]
            else:
                active_batches = [*active_batches, entry] if entry else []
        return active_batches

    def merged_batches(self) -> DataFrame | None:
        """Read all active batches with ``BATCH_COLUMN``. Return None if there are none; raise if rows are missing."""
        active_batches = self.kept_batches()
        return self._checked_batches(active_batches) if active_batches else None

    def other_batches(self, number: int) -> DataFrame:
        """Read all active batches except ``number``, with ``BATCH_COLUMN``. Raise if rows are missing."""
        return self._checked_batches(
            [entry for entry in self.kept_batches() if entry[BATCH_COLUMN] != number]
        )

    def batch(self, number: int) -> DataFrame | None:
        """Read a previously merged batch, or return None if its row count differs from the recorded one."""
        expected_counts = {
            entry[BATCH_COLUMN]: entry["rows"]
            for entry in self._merges.notes()
            if BATCH_COLUMN in entry
        }
        if number not in expected_counts:
            raise FileNotFoundError(
                f"no batch {number} was merged into {self.store.root}"
            )
        batch_df = self._read_batches([number], lenient=True)
        return (
            batch_df.drop(BATCH_COLUMN)
            if batch_df.count() == expected_counts[number]
            else None
        )

    def forget_batch(self, number: int) -> None:
        """Exclude a batch from future rebuilds without deleting its files."""
        if any(entry[BATCH_COLUMN] == number for entry in self.kept_batches()):
            self._merges.add({DISCARDED: number})

    def forget_batches(self) -> None:
        """Exclude all batches merged so far from future rebuilds without deleting their files."""
        self._merges.add({})

    @property
    def _merged_path(self) -> str:
        return f"{self.store.root}/merged"

    @property
    def _merges(self) -> Journal:
        return Journal(self.store.spark, f"{self.store.root}/_merges")

    @property
    def _loads(self) -> Journal:
        return Journal(self.store.spark, f"{self.store.parquet_path(BRONZE)}/_loads")

    def _checked_batches(self, entries: list[dict]) -> DataFrame:
        batches_df = self._read_batches([entry[BATCH_COLUMN] for entry in entries])
        _validate_row_counts(batches_df, BATCH_COLUMN, entries, self._merged_path)
        return batches_df

    def _batch_path(self, number: int) -> str:
        return f"{self._merged_path}/{BATCH_COLUMN}={number}"

    def _read_batches(
        self, batch_numbers: list[int], lenient: bool = False
    ) -> DataFrame:
        spark = self.store.spark
        paths = [
            path
            for path in map(self._batch_path, batch_numbers)
            if files.is_complete(spark, path)
        ]
        reader = spark.read.schema(
            schemas.schema_of(schemas.BRONZE, batch=schemas.LONG)
        )
        reader = reader.option("ignoreCorruptFiles", lenient)
        return (
            reader.option("basePath", self._merged_path) if paths else reader
        ).parquet(*paths)


def _validate_row_counts(
    df: DataFrame, partition_col: str, entries: list[dict], path: str
) -> None:
    actual_counts = dict(df.groupBy(partition_col).count().collect())
    for partition, expected_count in {
        entry[partition_col]: entry["rows"] for entry in entries
    }.items():
        if actual_counts.get(partition, 0) < expected_count:
            raise FileNotFoundError(
                f"{path}/{partition_col}={partition} has {actual_counts.get(partition, 0)} of its {expected_count} rows"
            )
