"""Parse external CSV files whose headers may vary in column order and case, or include extra columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F

from pressgauge.sources.numbering import COUNTER, FILE, with_file_position
from pressgauge.sources.schemas import MissingColumnError
from pressgauge.sources.scratch import materialize

# Match a comma and the field after it: either quoted, with embedded quotes doubled, or unquoted up to the next comma.
QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"(?=,|\z)'
FIELD_PATTERN = f",({QUOTED_FIELD_PATTERN}|[^,]*+)"


def split_fields(line: Column) -> Column:
    """Split a CSV record into unquoted fields. Unlike Spark's parser, this accepts any number of fields."""

    def unquote(field: Column) -> Column:
        is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
        unescaped = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(is_quoted, unescaped).otherwise(field)

    return F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1),
        unquote,
    )


def count_fields(record: Column) -> Column:
    """Count the fields :func:`split_fields` would return: the number of commas outside quoted fields, plus one."""
    without_quoted_fields = F.regexp_replace(
        F.concat(F.lit(","), record), f",{QUOTED_FIELD_PATTERN}", ","
    )
    return F.octet_length(without_quoted_fields) - F.octet_length(
        F.replace(without_quoted_fields, F.lit(","))
    )


def column_positions(
    header_names: Column, column_aliases: Mapping[str, Sequence[str]]
) -> Column:
    """Return a struct with each column's zero-based index in ``header_names``, or null if none of its aliases match."""

    def find_position(aliases: Sequence[str]) -> Column:
        return (
            F.coalesce(
                *(
                    F.nullifzero(F.array_position(header_names, alias))
                    for alias in aliases
                )
            ).cast("int")
            - 1
        )

    return F.struct(
        *(
            find_position(aliases).alias(column)
            for column, aliases in column_aliases.items()
        )
    )


def read_headers(
    reader: DataFrameReader,
    path: str,
    column_aliases: Mapping[str, Sequence[str]],
    required: Sequence[Sequence[str]],
) -> DataFrame:
    """Return one row per ``FILE`` with its ``header`` line, field count (``width``) and column ``positions``.

    ``column_aliases`` maps each column to its accepted lowercase header names, and ``positions`` holds its index in
    the file, or null. Raises ``MissingColumnError`` if a file lacks all the columns of any ``required`` group.
    """
    lines = reader.text(path, lineSep="\n").filter("_metadata.file_block_start = 0")
    first_lines = (
        with_file_position(lines)
        .groupBy(FILE)
        .agg(F.min_by("value", COUNTER).alias("line"))
    )
    header = F.regexp_replace("line", r"\r\z", "")
    header_names = F.transform(split_fields(header), lambda name: F.lower(name))
    headers = first_lines.withColumn("names", header_names).select(
        FILE,
        header.alias("header"),
        F.size("names").alias("width"),
        column_positions(F.col("names"), column_aliases).alias("positions"),
    )
    headers = materialize(headers, "headers")

    missing_columns = (
        F.when(F.coalesce(*(f"positions.{name}" for name in group)).isNull(), group[0])
        for group in required
    )
    invalid_header = (
        headers.select(FILE, F.concat_ws(", ", *missing_columns).alias("names"))
        .filter("names <> ''")
        .orderBy(FILE)
        .first()
    )
    if invalid_header:
        raise MissingColumnError(
            f"{invalid_header[FILE]} lacks the column(s) {invalid_header.names}"
        )
    return headers
