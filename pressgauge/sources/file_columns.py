"""Detect files that are missing a declared column, which Spark would silently fill with nulls.

Spark's Parquet and ORC readers accept a default value for missing columns. This module sets it to a *sentinel* that
never occurs in real data. The scan for sentinels runs on the executors and uses footer statistics to skip files that
have the columns.
"""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, IntegerType, StructField, StructType

from pressgauge.sources import schemas
from pressgauge.sources.schemas import MissingColumnError

# SQL literal for each data type, chosen to be outside the range of real data.
MISSING_COLUMN_SENTINELS = {
    schemas.LONG: "-9223372036854775801L",
    IntegerType(): "-2147483641",
    FloatType(): "-3.402821E38F",
    schemas.DOUBLE: "-1.7976931348623E308D",
    schemas.TEXT: "'\U0010ffff absent'",
    schemas.DATE: "DATE '+999999-12-31'",
}


def with_sentinel_defaults(fields: Iterable[StructField]) -> StructType:
    """Build a read schema in which columns missing from a file default to their type's sentinel."""
    metadata = {
        data_type: {"EXISTS_DEFAULT": sentinel}
        for data_type, sentinel in MISSING_COLUMN_SENTINELS.items()
    }
    return StructType(
        [
            StructField(field.name, field.dataType, True, metadata.get(field.dataType))
            for field in fields
        ]
    )


def validate_file_columns(df: DataFrame) -> None:
    """Raise with the file and column names if a scan using :func:`with_sentinel_defaults` contains a sentinel.

    Each data type is scanned separately, so a column without statistics (e.g. due to NaN) only forces a read of
    columns of the same type.
    """
    fields = _get_sentinel_fields(df)
    scans = []
    for data_type in {field.dataType for field in fields}:
        missing_conditions = {
            field.name: _is_column_missing(field)
            for field in fields
            if field.dataType == data_type
        }
        missing_names = F.concat_ws(
            ", ",
            *(
                F.when(condition, name)
                for name, condition in missing_conditions.items()
            ),
        )
        invalid_df = df.filter(reduce(operator.or_, missing_conditions.values()))
        scans.append(
            invalid_df.select(
                F.struct("_metadata.file_path", missing_names.alias("names")).alias(
                    "gap"
                )
            )
        )
    violation = reduce(DataFrame.union, scans).agg(F.min("gap")).first()[0]
    if violation:
        raise MissingColumnError(
            f"{violation.file_path} lacks the column(s) {violation.names}"
        )


def fail_on_missing_columns(df: DataFrame) -> DataFrame:
    """Make a :func:`with_sentinel_defaults` scan fail when a missing column is evaluated. Suitable for streaming."""

    def guard_column(field: StructField) -> Column:
        error = F.raise_error(
            F.concat("_metadata.file_path", F.lit(f" lacks the column(s) {field.name}"))
        )
        return (
            F.when(_is_column_missing(field), error)
            .otherwise(F.col(field.name))
            .alias(field.name)
        )

    return df.select(*map(guard_column, _get_sentinel_fields(df)))


def _get_sentinel_fields(df: DataFrame) -> list[StructField]:
    return [field for field in df.schema if field.dataType in MISSING_COLUMN_SENTINELS]


def _is_column_missing(field: StructField) -> Column:
    return F.expr(f"`{field.name}` = {MISSING_COLUMN_SENTINELS[field.dataType]}")
