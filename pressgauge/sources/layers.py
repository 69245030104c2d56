"""Storage for the Bronze, Silver and Gold layers, each written as Parquet for jobs and as CSV for other tools.

Both copies of a layer are partitioned: Bronze by load, and Silver and Gold by the month of recording. A job appends to
or overwrites only the partitions it changes, and a date range query reads only the matching months.

Spark lists a table's files when a read is planned, and no job modifies a file in place. Readers check that no write
was in progress during that listing, and never ignore a file that has since been deleted. A read therefore either
returns a consistent snapshot of the layer or fails.
"""

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pressgauge.execution import run_concurrently
from pressgauge.sources import csv_files, files, schemas
from pressgauge.sources.journal import Journal
from pressgauge.sources.schemas import TEXT, schema_of

log = logging.getLogger(__name__)

PARQUET, CSV = FILE_FORMATS = ("parquet", "csv")

MONTH_COLUMN = "period"
LOAD_COLUMN = "load"
INITIAL_LOAD = "first"

# Uncompressed CSV is about five times the size of Parquet, so copies above this row count are gzipped. The Spark
# setting ("none" or "gzip") overrides this. Multiline CSV is not splittable anyway, so readers lose no parallelism.
MOST_PLAIN_CSV_ROWS = 250_000
CSV_COMPRESSION_KEY = "spark.pressgauge.csv.compression"


@dataclass(frozen=True, eq=False)
class Layer:
    """A layer's published ``schema``, and the ``stored_schema`` of its Parquet copy, which may add metadata columns.

    ``part`` is the partition column. The CSV copy aliases it as ``csv_part``, because partition columns are omitted
    from data files and every CSV file must contain all published columns.
    """

    name: str
    schema: StructType
    stored_schema: StructType
    part: str = MONTH_COLUMN
    csv_part: str = "month"


BRONZE = Layer(
    "bronze",
    schemas.BRONZE,
    schema_of(schemas.BRONZE, load=TEXT),
    LOAD_COLUMN,
    LOAD_COLUMN,
)
SILVER = Layer(
    "silver", schemas.SILVER, schema_of(schemas.SILVER, origin=TEXT, period=TEXT)
)
GOLD = Layer("gold", schemas.GOLD, schemas.GOLD)


@dataclass(frozen=True)
class LayerSize:
    """Row count and Parquet size of a stored layer."""

    rows: int
    parquet_mb: float


@dataclass(frozen=True)
class LayerCopy:
    """A layer in one file format. Writes expect the layer's stored columns and do not repartition the input."""

    spark: SparkSession
    layer: Layer
    file_format: str
    path: str

    @property
    def part(self) -> str:
        """The name of the partition column."""
        return self.layer.part if self.file_format == PARQUET else self.layer.csv_part

    def is_complete(self) -> bool:
        """Return whether the copy has a completion marker."""
        return files.is_complete(self.spark, self.path)

    def write(self, rows: DataFrame) -> None:
        """Overwrite the whole copy."""
        with files.unsorted_writes(rows.sparkSession):
            files.configure_overwrite(self._writer(rows, anew=True)).save(self.path)

    def write_part(self, partition: str, rows: DataFrame) -> None:
        """Overwrite one partition. ``rows`` must not include the partition column."""
        self.require_folders()
        files.configure_overwrite(self._formatted(rows)).save(self._folder(partition))

    def append(self, rows: DataFrame) -> None:
        """Append rows to their partitions."""
        self.require_folders()
        with files.unsorted_writes(rows.sparkSession):
            files.configure_append(self._writer(rows)).save(self.path)

    def replace(self, rows: DataFrame, partitions: Collection[str]) -> None:
        """Overwrite ``partitions`` with their matching rows, emptying any that have none. Others are unchanged."""
        self.require_folders()
        replacement_df = rows.filter(F.col(self.layer.part).isin(list(partitions)))
        nonempty_partitions = replacement_df.agg(
            F.collect_set(self.layer.part)
        ).first()[0]
        with files.unsorted_writes(rows.sparkSession):
            self._writer(replacement_df).mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            ).save(self.path)
            for partition in set(partitions) - set(nonempty_partitions):
                files.configure_overwrite(self._writer(replacement_df.limit(0))).save(
                    self._folder(partition)
                )

    def read(self, lenient: bool = False) -> DataFrame:
        """Read the copy's current contents, including its partition column. In CSV, empty strings are read as null.

        Corrupt data fails the read unless ``lenient`` is set, in which case unreadable files are skipped and the raw
        text of malformed CSV records is returned in an extra ``unfit`` column.
        """
        schema = self.layer.stored_schema
        options = {"ignoreCorruptFiles": lenient, "ignoreMissingFiles": False}
        if self.file_format == CSV:
            schema = schema_of(self.layer.schema, **{self.part: TEXT})
            options = options | csv_files.STRICT_READ_OPTIONS
            if lenient:
                schema = schema_of(schema, unfit=TEXT)
                options |= {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "unfit"}
        paths = [self.path] if files.exists(self.spark, self.path) else []
        return self.spark.read.load(paths, self.file_format, schema, **options)

    def require_folders(self) -> None:
        """Raise if the table root has data files, which Spark would ignore once a partition directory is added."""
        if files.matching(self.spark, f"{self.path}/[!_.]*.{self.file_format}"):
            raise ValueError(
                f"{self.path} has no folder per {self.part}; store the layer anew"
            )

    def _writer(self, rows: DataFrame, anew: bool = False) -> DataFrameWriter:
        published_cols = [
            *self.layer.schema.names,
            F.col(self.layer.part).alias(self.part),
        ]
        columns = (
            published_cols
            if self.file_format == CSV
            else self.layer.stored_schema.names
        )
        return self._formatted(rows.select(*columns), anew).partitionBy(self.part)

    def _formatted(self, rows: DataFrame, anew: bool = False) -> DataFrameWriter:
        if self.file_format == PARQUET:
            return rows.write.format(PARQUET)
        compression_options = {
            "compression": self._csv_compression(rows, anew),
            "zlib.compress.level": "FOUR",
        }
        return rows.write.format(CSV).options(
            **csv_files.CSV_OPTIONS, **compression_options
        )

    def _csv_compression(self, rows: DataFrame, anew: bool) -> str:
        """Choose the compression codec. Incremental writes match existing files, so a copy never mixes codecs."""
        for codec, suffix in (("gzip", "csv.gz"), ("none", "csv")):
            if not anew and files.glob_exists(
                self.spark, f"{self._folder('*')}/[!_.]*.{suffix}"
            ):
                return codec
        return self.spark.conf.get(CSV_COMPRESSION_KEY, None) or (
            "gzip" if rows.count() > MOST_PLAIN_CSV_ROWS else "none"
        )

    def _folder(self, partition: str) -> str:
        return f"{self.path}/{self.part}={partition}"


@dataclass(frozen=True)
class LayerStore:
    """Reads and writes the layers under ``root``, stored as ``<layer>/parquet`` and ``<layer>/csv``."""

    spark: SparkSession
    root: str

    def copy(self, layer: Layer, file_format: str = PARQUET) -> LayerCopy:
        """Return the layer's copy in the given file format."""
        return LayerCopy(
            self.spark, layer, file_format, f"{self.root}/{layer.name}/{file_format}"
        )

    def copies(self, *layers: Layer) -> list[LayerCopy]:
        """Return the Parquet and CSV copies of each layer."""
        return [
            self.copy(layer, file_format)
            for layer in layers
            for file_format in FILE_FORMATS
        ]

    def parquet_path(self, layer: Layer) -> str:
        """Return the path of the layer's Parquet copy."""
        return self.copy(layer).path

    def csv_path(self, layer: Layer) -> str:
        """Return the path of the layer's CSV copy."""
        return self.copy(layer, CSV).path

    def changes(self, layer: Layer) -> Journal:
        """Return the layer's change journal. Jobs log each change beforehand and append an empty entry when done."""
        return _open_change_journal(self.spark, self.parquet_path(layer))

    def has(self, layer: Layer) -> bool:
        """Return whether the layer is fully written and has no pending change."""
        return self.copy(layer).is_complete() and not self.changes(layer).latest()

    def write(self, layer: Layer, rows: DataFrame, by_month: bool = False) -> LayerSize:
        """Overwrite both copies. The CSV is written from the stored Parquet, so ``rows`` is computed only once."""
        self.write_parquet(layer, rows, by_month)
        size, _ = run_concurrently(
            self.spark, lambda: self.size(layer), lambda: self.copy_to_csv(layer)
        )
        log.info(
            "%s: %d rows, %.1f MB of Parquet at %s",
            layer.name,
            size.rows,
            size.parquet_mb,
            self.root,
        )
        return size

    def write_parquet(
        self, layer: Layer, rows: DataFrame, by_month: bool = False
    ) -> None:
        """Overwrite only the Parquet copy. Set ``by_month`` to skip shuffling rows already partitioned by month."""
        if layer is BRONZE:
            rows = rows.withColumn(LOAD_COLUMN, F.lit(INITIAL_LOAD))
        elif not by_month:
            rows = rows.hint("rebalance", layer.part)
        self.copy(layer).write(rows)

    def copy_to_csv(self, layer: Layer) -> None:
        """Overwrite the CSV copy with the current contents of the Parquet copy."""
        self.copy(layer, CSV).write(self.read_stored(layer))

    def read_stored(self, layer: Layer, file_format: str = PARQUET) -> DataFrame:
        """Read a copy with its metadata columns. Raise if it is incomplete or being modified."""
        layer_copy = self.copy(layer, file_format)
        version = _get_copy_version(
            self.spark, self.parquet_path(layer), layer_copy.path
        )
        if layer_copy.is_complete() and not self.changes(layer).latest():
            df = layer_copy.read()
            if version == _get_copy_version(
                self.spark, self.parquet_path(layer), layer_copy.path
            ):
                return df
        raise FileNotFoundError(f"no complete {layer.name} layer at {layer_copy.path}")

    def read(self, layer: Layer) -> DataFrame:
        """Read the layer's published columns from its Parquet copy."""
        return self.read_stored(layer).select(*layer.schema.names)

    def read_csv(self, layer: Layer) -> DataFrame:
        """Read the layer's published columns from its CSV copy. Empty strings are read as null."""
        return self.read_stored(layer, CSV).select(*layer.schema.names)

    def size(self, layer: Layer) -> LayerSize:
        """Return the Parquet copy's row count and size in MB, using only file footers and the file listing."""
        return LayerSize(
            self.read_stored(layer).count(),
            files.get_data_size_bytes(self.spark, self.parquet_path(layer)) / 1e6,
        )


def read_gold(
    spark: SparkSession, candidates: str | Sequence[str], accept_unmarked: bool = False
) -> DataFrame:
    """Read Gold from the first candidate path that is a single file or a directory with a completion marker.

    A directory without the marker may hold a partial write and is skipped. Set ``accept_unmarked`` to read it anyway,
    e.g. for tools that write no marker. A layer with a pending change is always skipped. The stored schema is
    preserved: an externally produced table may have extra or missing columns, and the views derive only the missing
    ones.
    """
    candidates = [candidates] if isinstance(candidates, str) else list(candidates)
    for path in candidates:
        if files.is_file(spark, path):
            return files.read_as_stored(spark, path)
        version = _get_copy_version(spark, path, path)
        if _open_change_journal(spark, path).latest():
            continue
        is_complete = files.is_complete(spark, path)
        if is_complete or (accept_unmarked and files.exists(spark, path)):
            gold_df = files.read_as_stored(spark, path)
            if version != _get_copy_version(spark, path, path):
                continue
            if gold_df is not None:
                return gold_df
            if is_complete:
                return spark.read.schema(GOLD.schema).parquet(path)
    raise FileNotFoundError(f"no complete Gold layer at {' or '.join(candidates)}")


def _get_copy_version(
    spark: SparkSession, parquet_path: str, copy_path: str
) -> tuple[int, int | None]:
    """Return a version token that changes as soon as a job starts to modify or overwrite the copy."""
    return len(_open_change_journal(spark, parquet_path)), files.get_completion_time(
        spark, copy_path
    )


def _open_change_journal(spark: SparkSession, parquet_path: str) -> Journal:
    """Open the change journal, stored in a hidden directory of the layer so that a full overwrite resets it."""
    return Journal(spark, f"{parquet_path}/_changes")
