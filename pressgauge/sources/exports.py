"""Readers for raw events exported by other tools, with GDELT's original column names and no ingest sequence."""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pressgauge.operators.joins import lookup_join
from pressgauge.operators.running import with_preceding_aggregate
from pressgauge.sources import files, schemas
from pressgauge.sources.csv_files import parse_field
from pressgauge.sources.csv_headers import column_positions, count_fields, split_fields
from pressgauge.sources.csv_records import read_records
from pressgauge.sources.file_columns import (
    validate_file_columns,
    with_sentinel_defaults,
)
from pressgauge.sources.numbering import (
    FILE,
    IN_ALL,
    IN_FILE,
    in_file_order,
    with_file_position,
)
from pressgauge.sources.schemas import INGEST_SEQ, EVENT_ID
from pressgauge.sources.scratch import materialize, release

# Parquet files, CSV files with one header each, or CSV files that each concatenate several exports.
FORMATS = ("parquet", "csv", "joined")

EXPORT_FIELDS = [field for field in schemas.BRONZE if field.name != INGEST_SEQ]
HEADER_ALIASES = {field.name: [field.name] for field in EXPORT_FIELDS} | {
    "eventyear": ["year", "eventyear"]
}

LINEAGE_COLUMNS = ("file_path", "line_no", "header_line", "nb_fields")


@dataclass(frozen=True)
class Export:
    """An export parsed into Bronze ``rows``.

    CSV exports also report the number of ``headers`` and ``malformed`` records, row lineage keyed by ingest sequence
    (``origins``), and the ``rejects`` with their ``raw_text``. Both DataFrames include ``LINEAGE_COLUMNS``.
    """

    rows: DataFrame
    headers: int = 0
    malformed: int = 0
    origins: DataFrame | None = None
    rejects: DataFrame | None = None


def read_export(spark: SparkSession, path: str, file_format: str = "parquet") -> Export:
    """Read an export file or directory, matching column names case-insensitively. Raise if a file lacks a column.

    Ingest sequence numbers start at 1 and are ordered by file, then position, unless a Parquet export provides its
    own. No cleaning is applied. In CSV, empty records and repeated headers are skipped, records with the wrong field
    count are malformed, and empty fields and unparseable numbers become null. In concatenated (``joined``) exports,
    any record containing all column names is the header for the records that follow.
    """
    if file_format not in FORMATS:
        raise ValueError(f"the export's format must be one of {', '.join(FORMATS)}")
    if not files.matching(spark, path):
        raise FileNotFoundError(f"no export at {path}")
    if file_format == "parquet":
        return Export(_read_parquet(spark, path))
    return _read_csv(spark, path, joined=file_format == "joined")


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    export_df = files.recursive_reader(spark).parquet(path)
    schemas.require_columns(
        export_df.withColumnRenamed("year", "eventyear"), HEADER_ALIASES, path
    )
    required_fields = [
        field
        for field in export_df.schema
        if field.name.lower() in (*schemas.BRONZE.names, "year")
    ]
    validate_file_columns(
        files.recursive_reader(spark)
        .schema(with_sentinel_defaults(required_fields))
        .parquet(path)
    )
    if INGEST_SEQ not in schemas.column_types(export_df):
        export_df = in_file_order(with_file_position(export_df)).withColumnRenamed(
            IN_ALL, INGEST_SEQ
        )
    export_df = export_df.withColumnRenamed("year", "eventyear")
    source_types = schemas.column_types(export_df)
    fields_to_parse = [
        field
        for field in schemas.BRONZE
        if source_types[field.name] == schemas.TEXT != field.dataType
    ]
    typed_cols = {
        field.name: F.col(field.name).try_cast(field.dataType)
        for field in schemas.BRONZE
    }
    typed_cols |= {field.name: parse_field(field) for field in fields_to_parse}
    return export_df.select(*(value.alias(name) for name, value in typed_cols.items()))


def _read_csv(spark: SparkSession, path: str, joined: bool) -> Export:
    """Read a CSV export, resolving headers and sequence numbers on a narrow index to shuffle the text only once."""
    records_df = read_records(spark, path)
    index_df, layouts_df = _build_record_index(records_df, joined)
    is_malformed = ~F.col("is_header") & (F.col("nb_fields") != F.col("width"))
    min_headerless_line = F.min(
        F.when(~F.col("is_header") & F.isnull("width"), F.col(IN_ALL))
    )
    header_count, malformed_count, first_headerless_line = index_df.agg(
        F.count_if("is_header"), F.count_if(is_malformed), min_headerless_line
    ).first()
    if first_headerless_line:
        raise _build_missing_column_error(
            records_df.filter(F.col(IN_ALL) == first_headerless_line)
        )
    if not header_count:
        raise FileNotFoundError(f"the export at {path} has no file with a header")

    numbered_df = with_preceding_aggregate(
        index_df.filter(~F.col("is_header") & ~is_malformed),
        IN_ALL,
        INGEST_SEQ,
        F.sum,
        F.lit(1),
    )
    numbered_df = numbered_df.withColumn(INGEST_SEQ, F.zeroifnull(INGEST_SEQ) + 1)
    with_layout_df = lookup_join(
        numbered_df.join(records_df, IN_ALL), layouts_df, ["layout"], keys_from=index_df
    )
    # Use a generator (explode) to prevent Spark from re-splitting the record for each field.
    split_df = with_layout_df.withColumn(
        "fields", F.explode(F.array(split_fields(F.col("text"))))
    )
    raw_fields_df = split_df.select(
        *(F.get("fields", f"positions.{name}").alias(name) for name in HEADER_ALIASES),
        INGEST_SEQ,
    )
    parsed_df = raw_fields_df.withColumns(
        {field.name: parse_field(field) for field in EXPORT_FIELDS}
    )

    rejects_df = lookup_join(
        records_df, index_df.filter(is_malformed), [IN_ALL]
    ).filter(F.isnotnull("line_no"))
    rejects_df = rejects_df.select(*LINEAGE_COLUMNS, F.col("text").alias("raw_text"))
    return Export(
        parsed_df,
        header_count,
        malformed_count,
        numbered_df.select(*LINEAGE_COLUMNS, INGEST_SEQ),
        rejects_df,
    )


def _build_record_index(
    records_df: DataFrame, joined: bool
) -> tuple[DataFrame, DataFrame]:
    """Return an index of records with their header's ``width`` and ``layout``, and column ``positions`` per layout."""
    text, line_no = F.col("text"), F.col("line_no")
    # Run the cheap regex check first so that only the few candidate headers are parsed.
    header_names = F.when(
        text.rlike(f"(?i){EVENT_ID}") & _has_all_columns(_parse_header(text)),
        _parse_header(text),
    )
    metadata_df = records_df.select(
        IN_ALL,
        F.col(FILE).alias("file_path"),
        F.col(IN_FILE).alias("line_no"),
        count_fields(text).cast("bigint").alias("nb_fields"),
        header_names.alias("names"),
    )
    metadata_df = materialize(metadata_df, "shapes")
    layout_hash = F.when(F.isnotnull("names"), F.xxhash64("names"))
    file_start = F.col(IN_ALL) - line_no
    layouts_df = metadata_df.filter(F.isnotnull("names")).select("names").distinct()
    layouts_df = layouts_df.select(
        layout_hash.alias("layout"),
        column_positions(F.col("names"), HEADER_ALIASES).alias("positions"),
    )

    # The running max selects the file's latest header for concatenated exports, and its first header otherwise.
    precedence = (file_start.alias("file_start"), line_no if joined else -line_no)
    header_cols = (
        line_no.alias("header_line"),
        F.col("nb_fields").alias("width"),
        layout_hash.alias("layout"),
    )
    header_candidate = F.when(F.isnotnull("names"), F.struct(*precedence, *header_cols))
    with_header_df = with_preceding_aggregate(
        metadata_df, IN_ALL, "header", F.max, header_candidate
    )
    with_header_df = with_header_df.withColumn(
        "header", F.when(F.col("header.file_start") == file_start, F.col("header"))
    )
    is_header = F.isnotnull("names") & (
        F.lit(joined) | F.isnull("header") | (F.col("header.layout") == layout_hash)
    )
    record_cols = (
        IN_ALL,
        "file_path",
        "line_no",
        "nb_fields",
        is_header.alias("is_header"),
    )
    index_df = with_header_df.select(
        *record_cols, "header.header_line", "header.width", "header.layout"
    )
    index_df = materialize(index_df, "index")
    layouts_df = materialize(layouts_df, "layouts")
    release(metadata_df)
    return index_df, layouts_df


def _parse_header(text: Column) -> Column:
    """Split a header into lowercase names, stripping any byte order mark left by concatenating exports."""
    return split_fields(F.lower(F.ltrim(text, F.lit("\ufeff"))))


def _has_all_columns(header_names: Column) -> Column:
    def contains_required_columns(names: Column) -> Column:
        return reduce(
            operator.and_,
            (
                F.arrays_overlap(names, F.lit(aliases))
                for aliases in HEADER_ALIASES.values()
            ),
        )

    return F.exists(F.array(header_names), contains_required_columns)


def _build_missing_column_error(
    first_record_df: DataFrame,
) -> schemas.MissingColumnError:
    file_path, header_names = first_record_df.select(
        FILE, _parse_header(F.col("text"))
    ).first()
    missing_cols = [
        column
        for column, aliases in HEADER_ALIASES.items()
        if not set(aliases) & set(header_names)
    ]
    return schemas.MissingColumnError(
        f"the first record of {file_path} lacks the column(s) {', '.join(missing_cols)}"
    )
