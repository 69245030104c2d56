"""Read and write RFC 4180 CSV, the dialect that spreadsheets and other tools expect, rather than Spark's default."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from pressgauge.functions import dates, values
from pressgauge.sources import schemas

# UTF-8 with a header, preserving surrounding whitespace and carriage returns. Embedded quotes are doubled, and there
# is no other escape character: Spark's defaults would treat backslash and NUL as escapes.
CSV_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}

# Allow line breaks in quoted fields, and fail on any header or record that does not match the schema.
STRICT_READ_OPTIONS = CSV_OPTIONS | {
    "multiLine": "true",
    "enforceSchema": "false",
    "mode": "FAILFAST",
}

TYPE_PARSERS = {
    schemas.DATE: dates.iso_date,
    schemas.DOUBLE: values.parse_decimal,
    schemas.LONG: values.parse_count,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite the directory at ``path`` with one CSV file per partition, each with a header."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files written by :func:`write_csv`."""
    return spark.read.options(**STRICT_READ_OPTIONS).csv(path, schema)


def parse_field(field: StructField) -> Column:
    """Parse the field's string column to its data type. Empty or invalid values become null, and the row is kept."""
    parser = TYPE_PARSERS.get(field.dataType)
    return parser(field.name) if parser else F.nullif(field.name, F.lit(""))
