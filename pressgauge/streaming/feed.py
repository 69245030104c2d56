"""Streaming source for Parquet files of raw events that land in a folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pressgauge.sources import files, schemas
from pressgauge.sources.file_columns import (
    fail_on_missing_columns,
    with_sentinel_defaults,
)


def read_feed(
    spark: SparkSession,
    path: str,
    schema: StructType = schemas.BRONZE,
    files_per_batch: int | None = 1000,
) -> DataFrame:
    """Read the folder or single file at ``path`` as a stream. A backlog is split across several micro-batches.

    A file with a missing column raises an error: immediately if it already exists, otherwise in the batch that reads it.
    """
    files.check_columns(spark, path, schema)
    reader = spark.readStream.schema(with_sentinel_defaults(schema))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if files.is_file(spark, path):
        # The file stream source requires a folder or a glob, so use a glob that matches only this file.
        folder, separator, file_name = path.rpartition("/")
        path = f"{folder}{separator}{{{file_name}}}"
    return fail_on_missing_columns(reader.parquet(path))
