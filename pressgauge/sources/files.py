"""Path and Parquet table utilities, built on the Hadoop FileSystem API to support any cluster storage."""

import json
import re
import secrets
import threading
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pressgauge.sources.file_columns import (
    validate_file_columns,
    with_sentinel_defaults,
)
from pressgauge.sources.schemas import require_columns

# Spark creates this file in the output directory when a write completes.
COMPLETION_MARKER = "_SUCCESS"

# A task writing unsorted rows keeps up to this many files open. Beyond that, Spark sorts the remaining rows.
MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
MOST_OPEN_FILES = 32

# Per-session reference count of the ``unsorted_writes`` contexts that rely on this setting.
_ACTIVE_CONTEXTS = Counter()
_ACTIVE_CONTEXTS_LOCK = threading.Lock()


def get_file_system(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = get_file_system(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file."""
    fs, hadoop_path = get_file_system(spark, path)
    return fs.isFile(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the last write to ``folder`` completed."""
    return exists(spark, f"{folder}/{COMPLETION_MARKER}")


def get_completion_time(spark: SparkSession, folder: str) -> int | None:
    """Return when the last write to ``folder`` completed, in epoch milliseconds, or None if it did not complete."""
    fs, hadoop_path = get_file_system(spark, f"{folder}/{COMPLETION_MARKER}")
    return (
        fs.getFileStatus(hadoop_path).getModificationTime()
        if fs.exists(hadoop_path)
        else None
    )


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Create the completion marker in ``folder`` if it does not exist."""
    fs, hadoop_path = get_file_system(spark, f"{folder}/{COMPLETION_MARKER}")
    fs.createNewFile(hadoop_path)


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = get_file_system(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    fs, hadoop_path = get_file_system(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def decoded(uri: Column) -> Column:
    """Percent-decode a file URI reported by Spark."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def canonical(spark: SparkSession, path: str) -> str:
    """Normalize a path for comparison: fully qualified, with a single slash after the scheme."""
    fs, hadoop_path = get_file_system(spark, path)
    return re.sub(":/+", ":/", fs.makeQualified(hadoop_path).toString())


def canonical_uri(uri: Column) -> Column:
    """Normalize a file URI reported by Spark to the format of :func:`canonical`."""
    return F.regexp_replace(decoded(uri), ":/+", ":/")


def recursive_reader(spark: SparkSession) -> DataFrameReader:
    """Return a reader that loads files recursively, without inferring partitions from directory names."""
    return spark.read.option("recursiveFileLookup", True)


def list_data_files(spark: SparkSession, path: str) -> DataFrame:
    """List the data files under ``path`` with their ``length`` and partition values, without opening them."""
    return spark.read.format("binaryFile").load(path).drop("content")


def get_data_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the data files under ``path``, or 0 if there are none."""
    return (
        list_data_files(spark, path).agg(F.zeroifnull(F.sum("length"))).first()[0]
        if matching(spark, path)
        else 0
    )


def read_as_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """Read Parquet with an inferred schema. Return None if there are no data files, e.g. an empty partitioned table."""
    if not exists(spark, path):
        raise FileNotFoundError(f"no table at {path}")
    try:
        return spark.read.option("ignoreMissingFiles", False).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return None
        raise


def check_columns(
    spark: SparkSession, path: str, schema: StructType, partitions: Column | None = None
) -> None:
    """Raise if any file in the table, or in the selected ``partitions``, is missing a declared column."""
    stored_df = read_as_stored(spark, path)
    if stored_df is None:
        return
    if not is_file(spark, path):
        sentinel_df = spark.read.schema(with_sentinel_defaults(schema)).parquet(path)
        validate_file_columns(
            sentinel_df if partitions is None else sentinel_df.filter(partitions)
        )
    if partitions is None or is_file(spark, path):
        require_columns(stored_df, schema.names, path)


def read_parquet_with_schema(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read Parquet with a declared schema, after checking that the files have its columns."""
    check_columns(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


def write_table(
    rows: DataFrame, path: str, *partition_by: str, sort_by: Sequence[str] = ()
) -> None:
    """Overwrite the Parquet table at ``path``."""
    configure_overwrite(_writer(rows, partition_by, sort_by)).parquet(path)


def overwrite_partitions(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite only the partitions of the Parquet table at ``path`` that are present in ``rows``."""
    _writer(rows, partition_by).mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).parquet(path)


def rebalance_partitions(
    rows: DataFrame, *partition_by: str, sort_by: Sequence[str] = ()
) -> DataFrame:
    """Cluster rows by partition and split large partitions, so file counts depend on data size, not task count."""
    return rows.hint("rebalance", *partition_by).sortWithinPartitions(
        *partition_by, *sort_by
    )


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent writers, so write tasks keep one file open per partition instead of sorting.

    The sort holds all of a task's rows uncompressed, at ten times their Parquet size, and so spills to disk. Spark
    reads the setting at both planning and execution time, so it is unset only when the last concurrent context
    exits. A value already configured on the session is left unchanged.
    """
    session = spark._jsparkSession
    with _ACTIVE_CONTEXTS_LOCK:
        if (
            owns_setting := session in _ACTIVE_CONTEXTS
            or spark.conf.get(MAX_CONCURRENT_WRITERS_KEY, None) is None
        ):
            spark.conf.set(MAX_CONCURRENT_WRITERS_KEY, MOST_OPEN_FILES)
            _ACTIVE_CONTEXTS[session] += 1
    try:
        yield
    finally:
        if owns_setting:
            with _ACTIVE_CONTEXTS_LOCK:
                _ACTIVE_CONTEXTS[session] -= 1
                if not _ACTIVE_CONTEXTS[session]:
                    del _ACTIVE_CONTEXTS[session]
                    spark.conf.unset(MAX_CONCURRENT_WRITERS_KEY)


def configure_overwrite(writer: DataFrameWriter) -> DataFrameWriter:
    """Configure the writer for a full overwrite with a completion marker, regardless of cluster defaults."""
    overwrite_writer = writer.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    )
    return overwrite_writer.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )


def configure_append(writer: DataFrameWriter) -> DataFrameWriter:
    """Configure the writer to append files.

    By default all writes stage their files under the same attempt ID, so the completed tasks of a
    killed append would be committed along with the next one. A random attempt ID excludes them.
    """
    return writer.mode("append").option(
        "mapreduce.job.application.attempt.id", secrets.randbelow(2**31 - 1) + 1
    )


def store_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    write_table(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_once(spark: SparkSession, path: str, content: dict) -> bool:
    """Atomically write a small JSON file if it does not exist. Return whether it was written."""
    fs, hadoop_path = get_file_system(spark, path)
    if fs.exists(hadoop_path):
        return False
    _, temp_path = get_file_system(spark, f"{path}.{secrets.token_hex(8)}.draft")
    stream = fs.create(temp_path)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not store {path}")
    return True


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a JSON file written by :func:`write_once`."""
    fs, hadoop_path = get_file_system(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def _writer(
    rows: DataFrame, partition_by: Sequence[str], sort_by: Sequence[str] = ()
) -> DataFrameWriter:
    if not partition_by:
        return rows.write
    return rebalance_partitions(rows, *partition_by, sort_by=sort_by).write.partitionBy(
        *partition_by
    )
