"""Parquet tables with exactly-once micro-batch updates.

Each batch writes its own folders, computed only from its input and the folders of earlier batches.
Replaying a batch after a failure is therefore idempotent. Readers see only completed batches, never
partial writes. Superseded folders expire a few batches later.
"""

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pressgauge.execution import cached
from pressgauge.operators.cleaning import deduplicate_deliveries
from pressgauge.operators.joins import filter_by_batch_keys
from pressgauge.sources import files
from pressgauge.sources.schemas import INGEST_SEQ, EVENT_ID, LONG, schema_of

# Maps each bucket (id range) to its folders, oldest first, as [batch id, approximate row count] pairs.
FolderManifest = dict[str, list[list[int]]]

# Sentinel bucket that buffers rows of any id until there are enough to partition by id range.
UNBUCKETED = "-1"


def find_last_completed_batch(
    spark: SparkSession, marker_glob: str, before: int | None = None
) -> int | None:
    """Return the latest batch id with a marker file matching ``marker_glob``, where ``*`` stands for the batch id.

    A running job finds its previous batch with one existence check. Only external readers list all the markers.
    """
    prefix, _, suffix = marker_glob.rpartition("*")
    if before and files.exists(spark, f"{prefix}{before - 1}{suffix}"):
        return before - 1
    batch_ids = (
        int(re.search(rf"(\d+){re.escape(suffix)}$", path)[1])
        for path in files.matching(spark, marker_glob)
    )
    return max(
        (batch_id for batch_id in batch_ids if before is None or batch_id < before),
        default=None,
    )


@dataclass
class RetentionPolicy:
    """Deletes a table's unreferenced paths after ``grace_batches`` batches, giving readers time to finish.

    Only paths registered with this instance are tracked, so files from earlier runs of the job are never deleted.
    """

    grace_batches: int = 10
    _last_used: dict[str, int] = field(default_factory=dict)

    def after_batch(
        self,
        spark: SparkSession,
        batch_id: int,
        created: Iterable[str],
        referenced: Iterable[str] = (),
    ) -> None:
        """Record a completed batch's ``created`` and still ``referenced`` paths, then delete the expired ones."""
        self._last_used |= dict.fromkeys(
            [*created, *filter(self._last_used.__contains__, referenced)], batch_id
        )
        for path, last_used in list(self._last_used.items()):
            if last_used < batch_id - self.grace_batches:
                fs, hadoop_path = files.get_file_system(spark, path)
                fs.delete(hadoop_path, True)
                del self._last_used[path]


@dataclass(frozen=True)
class SnapshotTable:
    """A small table that each micro-batch rewrites in full to its own Parquet folder under ``path``."""

    spark: SparkSession
    path: str
    schema: StructType
    expiry: RetentionPolicy = field(default_factory=RetentionPolicy)

    def write(self, batch_id: int, rows: DataFrame) -> None:
        """Overwrite the batch's snapshot."""
        files.write_table(rows.to(self.schema), self._folder(batch_id))
        self.expiry.after_batch(self.spark, batch_id, [self._folder(batch_id)])

    def read(self, batch_id: int | None) -> DataFrame:
        """Read a batch's snapshot, or return an empty DataFrame if ``batch_id`` is None."""
        return self.spark.read.schema(self.schema).parquet(
            *([] if batch_id is None else [self._folder(batch_id)])
        )

    def latest(self, before: int | None = None) -> DataFrame:
        """Read the snapshot of the last completed batch."""
        return self.read(
            find_last_completed_batch(
                self.spark, f"{self._folder('*')}/{files.COMPLETION_MARKER}", before
            )
        )

    def _folder(self, batch_id: int | str) -> str:
        return f"{self.path}/batch={batch_id}"


@dataclass(frozen=True)
class EventTable:
    """A table with one row per event, where a record with a lower ``ingest_seq`` replaces the stored one.

    A batch writes only its changes: inserts with ``sign`` 1, and retractions (id, ``ingest_seq`` and ``tracked``
    columns) with -1. Changes are partitioned into buckets of ``range_ids`` consecutive ids, modulo ``ranges``, and a
    batch reads only the buckets it affects. It also compacts each affected bucket's newest folders into its output,
    as long as each has at most twice the rows accumulated so far. A bucket of n rows therefore spans about log n
    folders, and each row is rewritten about log n times. A batch commits by writing its manifest of live folders.

    Small batches of scattered ids would create a small file in every bucket. To avoid this, rows are buffered in one
    sorted file per batch and only split into buckets once there are ``dealt_rows`` of them.
    """

    spark: SparkSession
    path: str
    schema: StructType
    tracked: Sequence[str] = ()
    range_ids: int = 2**22
    ranges: int = 1024
    dealt_rows: int = 2**22
    expiry: RetentionPolicy = field(default_factory=RetentionPolicy)

    def upsert(self, batch_id: int, events: DataFrame) -> None:
        """Upsert a batch that has one row per event. Retries and later revisions are ignored."""
        if files.exists(self.spark, self._listing(batch_id)):
            return
        manifest = self._live(before=batch_id)
        id_range = F.expr(f"pmod({EVENT_ID} div {self.range_ids}, {self.ranges})")
        with cached(
            events.to(self.schema).withColumn("id_range", id_range)
        ) as incoming_df:
            bucket_stats = (
                incoming_df.groupBy("id_range")
                .agg(F.count("*"), F.min(EVENT_ID), F.max(EVENT_ID))
                .collect()
            )
            row_counts = Counter(
                {str(bucket): count for bucket, count, *_ in bucket_stats}
            )
            candidate_folders = {
                bucket: list(manifest.get(bucket, ()))
                for bucket in (*row_counts, UNBUCKETED)
            }
            changes = incoming_df.withColumn("sign", F.lit(1))
            if bucket_stats and any(candidate_folders.values()):
                id_filter = " OR ".join(
                    f"({EVENT_ID} >= {low}L AND {EVENT_ID} <= {high}L)"
                    for *_, low, high in bucket_stats
                )
                changes = self._against(
                    self._read(candidate_folders).filter(id_filter), changes
                )
            changes = changes.withColumn("made_by", F.lit(batch_id))

            if (
                row_counts.total()
                + sum(count for _, count in candidate_folders[UNBUCKETED])
                < self.dealt_rows
            ):
                changes, row_counts = changes.withColumn(
                    "id_range", F.lit(int(UNBUCKETED))
                ), {UNBUCKETED: row_counts.total()}
            else:
                buffered_df = self._read(
                    {UNBUCKETED: manifest.pop(UNBUCKETED, [])}
                ).withColumn("id_range", id_range)
                row_counts.update(
                    {
                        str(bucket): count
                        for bucket, count in buffered_df.groupBy("id_range")
                        .count()
                        .collect()
                    }
                )
                changes = changes.unionByName(buffered_df)
            self._store(batch_id, changes, row_counts, manifest)

    def read(self) -> DataFrame:
        """Read the table as of the last completed batch."""
        changelog = self._read(self._live())
        retractions = changelog.filter("sign < 0").select(EVENT_ID, INGEST_SEQ)
        return (
            changelog.filter("sign > 0")
            .join(retractions, [EVENT_ID, INGEST_SEQ], "left_anti")
            .select(*self.schema.names)
        )

    def changes(self, batch_id: int) -> DataFrame:
        """Return a batch's changes to the tracked columns, with ``sign`` 1 for inserts and -1 for retractions."""
        changelog = self._reader().parquet(self._folder(batch_id))
        return changelog.filter(F.col("made_by") == batch_id).select(
            EVENT_ID, INGEST_SEQ, *self.tracked, "sign"
        )

    def live_folders(self) -> list[str]:
        """List the folders in the current manifest. Other folders left by earlier runs can be deleted."""
        return list(self._paths(self._live()))

    def _store(
        self,
        batch_id: int,
        changes: DataFrame,
        row_counts: dict[str, int],
        manifest: FolderManifest,
    ) -> None:
        """Write the changes together with the folders being compacted, then commit the updated ``manifest``."""
        to_compact, merged_counts = {}, {}
        for bucket, count in row_counts.items():
            to_compact[bucket], merged_counts[bucket] = _pop_folders_to_compact(
                manifest.setdefault(bucket, []), count
            )
        batch_folder = self._folder(batch_id)
        manifest_path = self._listing(batch_id)
        files.write_table(
            changes.unionByName(self._read(to_compact)),
            batch_folder,
            "id_range",
            sort_by=[EVENT_ID],
        )

        written_buckets = {
            folder.rpartition("=")[2]
            for folder in files.matching(self.spark, f"{batch_folder}/id_range=*")
        }
        for bucket in written_buckets:
            manifest[bucket].append([batch_id, merged_counts[bucket]])
        files.write_once(self.spark, manifest_path, manifest)

        created = [
            manifest_path,
            batch_folder,
            *self._paths({bucket: manifest[bucket][-1:] for bucket in written_buckets}),
        ]
        live_batch_folders = (
            self._folder(batch) for folders in manifest.values() for batch, _ in folders
        )
        self.expiry.after_batch(
            self.spark, batch_id, created, [*self._paths(manifest), *live_batch_folders]
        )

    def _against(self, existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        """Return the incoming rows to insert, plus retractions for the existing rows they supersede."""
        versions = existing_df.filter("sign > 0").select(
            EVENT_ID, INGEST_SEQ, *self.tracked
        )
        incoming_keys = incoming_df.select(
            EVENT_ID, "id_range", F.col(INGEST_SEQ).alias("_offered")
        )
        matched_df = deduplicate_deliveries(
            filter_by_batch_keys(versions, incoming_df, EVENT_ID)
        ).join(incoming_keys, EVENT_ID)
        is_superseded = F.col("_offered") < F.col(INGEST_SEQ)
        retractions = (
            matched_df.filter(is_superseded)
            .drop("_offered")
            .withColumn("sign", F.lit(-1))
        )
        inserts = incoming_df.join(
            matched_df.filter(~is_superseded), EVENT_ID, "left_anti"
        )
        return inserts.unionByName(retractions, allowMissingColumns=True)

    def _live(self, before: int | None = None) -> FolderManifest:
        batch_id = find_last_completed_batch(self.spark, self._listing("*"), before)
        return (
            {}
            if batch_id is None
            else files.read_json(self.spark, self._listing(batch_id))
        )

    def _read(self, manifest: FolderManifest) -> DataFrame:
        paths = list(self._paths(manifest))
        reader = (
            self._reader().option("basePath", f"{self.path}/changes")
            if paths
            else self._reader()
        )
        return reader.parquet(*paths).drop("batch")

    def _reader(self) -> DataFrameReader:
        return self.spark.read.schema(
            schema_of(self.schema, sign=LONG, made_by=LONG, id_range=LONG)
        )

    def _paths(self, manifest: FolderManifest) -> Iterable[str]:
        return (
            f"{self._folder(batch)}/id_range={bucket}"
            for bucket, folders in manifest.items()
            for batch, _ in folders
        )

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/changes/batch={batch_id}"

    def _listing(self, batch_id: int | str) -> str:
        return f"{self.path}/live/{batch_id}.json"


def _pop_folders_to_compact(
    folders: list[list[int]], rows: int
) -> tuple[list[list[int]], int]:
    """Pop the folders to compact into a batch of size ``rows``. Return them with the combined row count."""
    to_compact = []
    while folders and folders[-1][1] <= 2 * rows:
        to_compact.append(folders.pop())
        rows += to_compact[-1][1]
    return to_compact, rows
