"""Readers for labelled training events. CSV parsing tolerates invalid values but enforces the field count."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pressgauge.operators.joins import lookup_join
from pressgauge.sources import files, schemas
from pressgauge.sources.csv_files import parse_field
from pressgauge.sources.csv_headers import read_headers, split_fields
from pressgauge.sources.layers import read_gold
from pressgauge.sources.numbering import (
    BLOCK,
    COUNTER,
    FILE,
    IN_ALL,
    IN_FILE,
    renumber_block_rows,
    in_file_order,
    with_file_position,
)

# CSV files, a Parquet table of raw CSV lines, or a stored Gold layer.
FORMATS = ("csv", "lines", "gold")

HEADER_PREFIX = "date,event_category,"

# In addition to the training columns, a file may have fallback columns for the event day and the department.
FILE_RECORD_SCHEMA = schemas.schema_of(
    schemas.TRAINING_RECORD, dateadded=schemas.LONG, actiongeo_fullname=schemas.TEXT
)
HEADER_ALIASES = {name: [name] for name in FILE_RECORD_SCHEMA.names} | {
    "event_day": ["date", "event_day"]
}


def read_labelled_events(
    spark: SparkSession, path: str, input_format: str = "csv"
) -> DataFrame:
    """Read the well-formed records at ``path``, each with a ``row_id`` that follows input order.

    For CSV input, only columns present in at least one file are returned.
    """
    if input_format not in FORMATS:
        raise ValueError(f"the input format must be one of {', '.join(FORMATS)}")
    if input_format == "gold":
        return read_gold(spark, path).withColumnsRenamed(
            {schemas.EVENT_ID: "row_id", "pilier_label": "event_category"}
        )
    if input_format == "lines":
        records = parse_lines(
            files.read_parquet_with_schema(spark, path, schemas.TRAINING_LINES)
        )
        return (
            records.filter("well_formed")
            .drop("well_formed")
            .withColumnRenamed("line_id", "row_id")
        )
    records, headers = _read_numbered_records(spark, path)
    file_counts = headers.agg(
        *(F.count(f"positions.{name}") for name in HEADER_ALIASES)
    ).first()
    present_columns = [
        name for name, count in zip(HEADER_ALIASES, file_counts) if count
    ]
    return records.filter("well_formed").select(
        F.col(IN_ALL).alias("row_id"), *present_columns
    )


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read all records from a CSV file or folder, adding ``file_path`` and a 1-based ``record_no`` per file.

    Columns are resolved from each file's header. Records are single-line, so large files are read in parallel. Empty
    lines and headers are skipped, and a file without a date column is an error. Otherwise like :func:`parse_lines`.
    """
    records, _ = _read_numbered_records(spark, path)
    provenance_columns = [
        F.col(FILE).alias("file_path"),
        F.col(IN_FILE).alias("record_no"),
    ]
    return records.select(
        *provenance_columns, "well_formed", *schemas.TRAINING_RECORD.names
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line (``line_id``, ``line_text``) into a typed record, skipping empty lines and headers.

    A line with the wrong number of fields is kept, with ``well_formed`` set to false and null values.
    """
    names = schemas.TRAINING_RECORD.names
    positions = F.struct(
        *(F.lit(position).alias(name) for position, name in enumerate(names))
    )
    lines_with_layout = lines.withColumns(
        {"width": F.lit(len(names)), "positions": positions}
    )
    return _parse_records(
        lines_with_layout, F.col("line_text"), schemas.TRAINING_RECORD, "line_id"
    )


def _read_numbered_records(
    spark: SparkSession, path: str
) -> tuple[DataFrame, DataFrame]:
    if not files.matching(spark, path):
        raise FileNotFoundError(f"no training input at {path}")
    headers = read_headers(
        files.recursive_reader(spark),
        path,
        HEADER_ALIASES,
        required=[("event_day", "dateadded")],
    )
    lines = lookup_join(
        with_file_position(files.recursive_reader(spark).text(path)), headers, [FILE]
    ).filter("value <> header")
    return (
        in_file_order(
            renumber_block_rows(
                _parse_records(
                    lines, F.col("value"), FILE_RECORD_SCHEMA, FILE, BLOCK, COUNTER
                )
            )
        ),
        headers,
    )


def _parse_records(
    lines: DataFrame, text: Column, schema: StructType, *passthrough_columns: str
) -> DataFrame:
    """Parse CSV lines into records, using the header layout in their ``width`` and ``positions`` columns."""
    records = lines.filter((text != "") & ~text.startswith(HEADER_PREFIX))
    # Using a generator (explode) stops Spark from repeating the split for each field or filter that references it.
    split_df = records.withColumn("fields", F.explode(F.array(split_fields(text))))
    well_formed = F.size("fields") == F.col("width")
    raw_fields = (
        F.when(well_formed, F.get("fields", f"positions.{name}")).alias(name)
        for name in schema.names
    )
    raw_df = split_df.select(
        *passthrough_columns, well_formed.alias("well_formed"), *raw_fields
    )
    return raw_df.withColumns({field.name: parse_field(field) for field in schema})
