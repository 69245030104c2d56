"""Helpers for comparing the Silver and Gold copies by monthly partition."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressgauge.functions.values import null_safe_row_hash
from pressgauge.sources import files, schemas
from pressgauge.sources.layers import CSV, MONTH_COLUMN, LayerCopy, Layer

PARTITION_KEYS = ["layer", "file_format", MONTH_COLUMN]


def partition_key_columns(layer_copy: LayerCopy) -> list[Column]:
    """Return the ``PARTITION_KEYS`` expressions for rows read from the copy."""
    values = (
        F.lit(layer_copy.layer.name),
        F.lit(layer_copy.file_format),
        F.col(layer_copy.part),
    )
    return [value.alias(name) for name, value in zip(PARTITION_KEYS, values)]


def list_copy_files(layer_copy: LayerCopy) -> DataFrame:
    """List the copy's data files with their ``PARTITION_KEYS`` and ``length``, without opening them."""
    partition_value = F.regexp_extract("path", f"/{layer_copy.part}=([^/]*)/[^/]*$", 1)
    return (
        files.list_data_files(layer_copy.spark, layer_copy.path)
        .withColumn(layer_copy.part, partition_value)
        .select(*partition_key_columns(layer_copy), "length")
    )


def content_digest(layer: Layer, file_format: str) -> Column:
    """Hash a row's published columns. For CSV, empty strings hash as null because it cannot distinguish the two."""
    csv_string_cols = {
        field.name
        for field in layer.schema
        if field.dataType == schemas.TEXT and file_format == CSV
    }
    return null_safe_row_hash(
        *(
            f"nullif({name}, '')" if name in csv_string_cols else name
            for name in layer.schema.names
        )
    )
