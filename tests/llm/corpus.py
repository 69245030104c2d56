"""Helpers to build small test corpora. All texts are synthetic."""

import random
import string
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = {
    "aa": ["ka", "ta", "mo", "ri", "su", "ne"],
    "bb": ["sch", "ung", "ber", "lich", "ö", "ein"],
    "cc": ["ción", "ñe", "os", "la", "rr"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "One",
    "two WORDS",
    "ÉCOLE école\xa0x   𠮷",
    "a\0b",
    "12 + 3 = ?",
    "x" * 3000,
]

# Names that operators use for their output and intermediate columns, and some that need quoting.
CONFLICTING_COLUMN_NAMES = "score spans count size label row word pattern copies statistics kept _fields _salt _scan a.b c`d".split()

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def generate_text(rng: random.Random, num_words: int, language: str = "aa") -> str:
    """Generate sentences of random words built from the language's syllables."""
    random_words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in random_words
    ).strip()


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame via Arrow, so that reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    )


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its doc_id."""
    return table(spark, "doc_id bigint, text string", enumerate(texts))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names may collide or need quoting. Their map type can be neither hashed nor compared."""
    return df.withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.create_map(F.lit("k"), F.lit(1)))
    )


def collect_ordered_by_id(df: DataFrame, *columns: str) -> list:
    """Collect the values of one column, or tuples of several columns, ordered by doc_id."""
    sorted_rows = sorted(
        df.select("doc_id", *columns).collect(), key=lambda row: row[0]
    )
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in sorted_rows]


def assert_no_python_udf_or_shuffle(df: DataFrame) -> None:
    """Assert that the physical plan contains no Python UDF or exchange nodes."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "Arrow", "Pandas", "Exchange"))
