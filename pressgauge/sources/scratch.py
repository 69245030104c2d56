"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from pressgauge.sources import files

# Maps each materialized DataFrame that is still in use to its scratch folder.
_MATERIALIZED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()

# Tables materialized in the innermost ``temporary_tables`` block.
_TEMP_TABLES: ContextVar[list[DataFrame]] = ContextVar("temporary_tables")


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may do without one."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pressgauge-"))
    return spark.sparkContext.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a uniquely named folder that is deleted when the Spark application exits."""
    folder = f"{get_scratch_root(spark)}/pressgauge-{purpose}-{uuid.uuid4().hex}"
    fs, hadoop_path = files.get_file_system(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def materialize(
    df: DataFrame, purpose: str, into: SparkSession | None = None
) -> DataFrame:
    """Write ``df`` to a scratch folder and read it back to truncate its lineage, using session ``into`` if given."""
    folder = create_scratch_folder(df.sparkSession, purpose)
    files.write_table(df, folder)
    materialized_df = (into or df.sparkSession).read.schema(df.schema).parquet(folder)
    _MATERIALIZED_PATHS[materialized_df] = folder
    _TEMP_TABLES.get([]).append(materialized_df)
    return materialized_df


def release(df: DataFrame) -> None:
    """Delete the files of a :func:`materialize` result, which must not be read again. No-op for other DataFrames."""
    if folder := _MATERIALIZED_PATHS.pop(df, None):
        fs, hadoop_path = files.get_file_system(df.sparkSession, folder)
        fs.delete(hadoop_path, True)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """On exit, release all tables materialized in the block or decorated job. Results must be stored elsewhere."""
    tables = []
    token = _TEMP_TABLES.set(tables)
    try:
        yield
    finally:
        _TEMP_TABLES.reset(token)
        for table in tables:
            release(table)
