"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressgauge.functions.names import unique_column_name
from pressgauge.functions.values import ColumnOrName, as_column

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: ColumnOrName) -> Column:
    """Cast to string, replacing null with an empty string."""
    return F.coalesce(as_column(text).cast("string"), F.lit(""))


def to_utf8_bytes(text: ColumnOrName) -> Column:
    """Encode the text as UTF-8 bytes, treating null as empty."""
    return text_or_empty(text).cast("binary")


def split_words(text: ColumnOrName) -> Column:
    """Split the text into words, returning an empty array for null."""
    return F.regexp_extract_all(text_or_empty(text), F.lit(WORD_PATTERN), 0)


def word_count(text: ColumnOrName) -> Column:
    """Count the words in the text, returning 0 for null."""
    return F.size(split_words(text)).cast("bigint")


def count_characters(text: Column, character_class: str) -> Column:
    """Count the characters matching a regex character class, given without its brackets."""
    return F.length(F.regexp_replace(text, f"[^{character_class}]++", ""))


def total(numbers: Column) -> Column:
    """Sum an array of integers."""
    return F.aggregate(numbers, F.lit(0).cast("bigint"), lambda acc, x: acc + x)


def make_struct(**fields: Column) -> Column:
    """Build a struct from the given named fields."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it for every element of an array."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def with_expensive_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column via a generator so that the optimiser cannot inline it into downstream filters."""
    return df.withColumn(name, F.explode(F.array(value)))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Compute a struct once per row and add its fields as columns, replacing those of the same name."""
    name = unique_column_name(df, "fields")
    df = with_expensive_column(df, name, struct_col)
    return df.withColumns(
        {field: F.col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)
