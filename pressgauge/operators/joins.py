"""Size-aware joins that broadcast a table when it is small enough and fall back to a shuffle otherwise."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DatetimeType,
    MapType,
    NumericType,
    StringType,
    StructType,
    VariantType,
)

from pressgauge.execution import get_shuffle_partitions
from pressgauge.functions.names import quoted, unique_column_name
from pressgauge.functions.values import lookup

# Maximum size of a broadcast table, as measured by ``size_in_bytes``.
BROADCAST_BYTES = 64 * 2**20

# A key is hot above this share of the rows, so there are at most 1 / HOT_KEY_SHARE hot keys. That many salts
# bring even the hottest key below the threshold, and adaptive query execution handles any remaining skew.
HOT_KEY_SHARE = 0.001
MAX_SALTS = 1000

# Column types used to compute the salt. Spark cannot hash maps or variants, at any nesting depth.
HASHABLE_TYPES = (BinaryType, BooleanType, DatetimeType, NumericType, StringType)

# Maximum number of 64-bit words in a key bitmap, small enough to always broadcast.
BITMAP_WORDS = 2**20

ROW_OVERHEAD_BYTES = 32
FIELD_BYTES = 8

# Nested values are measured as JSON, in which a field can be as short as a digit and a comma.
NESTED_TYPES = (ArrayType, MapType, StructType, VariantType)
BYTES_PER_JSON_BYTE = FIELD_BYTES // 2


def size_in_bytes(table: DataFrame) -> Column:
    """Build an aggregate that estimates a table's memory use in a join, measuring each variable-length value."""
    row_bytes = F.lit(estimate_numeric_bytes(1, len(table.columns))).cast("bigint")
    for field in table.schema:
        value = F.col(quoted(field.name))
        if isinstance(field.dataType, (BinaryType, StringType)):
            row_bytes += F.zeroifnull(F.octet_length(value))
        elif isinstance(field.dataType, NESTED_TYPES):
            row_bytes += BYTES_PER_JSON_BYTE * F.zeroifnull(
                F.octet_length(F.to_json(value))
            ).cast("bigint")
    return F.zeroifnull(F.sum(row_bytes))


def measure_table_bytes(table: DataFrame) -> int:
    """Run ``size_in_bytes`` over the table."""
    return table.agg(size_in_bytes(table)).first()[0]


def estimate_numeric_bytes(rows: int, columns: int) -> int:
    """Compute ``size_in_bytes`` for a fixed-width table from its row and column counts, without scanning it."""
    return rows * (ROW_OVERHEAD_BYTES + FIELD_BYTES * columns)


def fits_broadcast(table_bytes: int) -> bool:
    """Return whether a table of the given size is small enough to broadcast."""
    return table_bytes <= BROADCAST_BYTES


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    table_bytes: int | None = None,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Left-join ``rows`` to a lookup ``table`` with one row per join key. Key types must match on both sides.

    The table is measured, unless ``table_bytes`` is given, and broadcast if it is small.
    Otherwise both sides are shuffled, and the rows of each hot key are salted across partitions.
    Finding the hot keys takes a pass over ``rows``. Pass ``keys_from`` to scan a cheaper DataFrame
    with the same keys instead.
    """
    if fits_broadcast(
        measure_table_bytes(table) if table_bytes is None else table_bytes
    ):
        return rows.join(F.broadcast(table), list(on), "left")

    key_hash = F.xxhash64(*on)
    hashed_keys = (rows if keys_from is None else keys_from).select(
        key_hash.alias("key")
    )
    hot_keys = hashed_keys.freqItems(["key"], HOT_KEY_SHARE).first()[0]
    num_salts = F.when(
        key_hash.isin(hot_keys),
        min(MAX_SALTS, get_shuffle_partitions(rows.sparkSession)),
    ).otherwise(1)
    # The salt is deterministic per row, so a retried task sends each row to the same partition.
    hashable_cols = (
        quoted(field.name)
        for field in rows.schema
        if isinstance(field.dataType, HASHABLE_TYPES)
    )
    salt_col = unique_column_name(rows, "salt")
    salted_rows = rows.withColumn(
        salt_col, F.pmod(F.hash(*on, *hashable_cols), num_salts)
    )
    replicated_table = table.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_rows.join(
        replicated_table.hint("merge"), [*on, salt_col], "left"
    ).drop(salt_col)


def split_by_keys(
    rows: DataFrame, keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible matches and definite non-matches against ``keys``.

    The ``key`` column must have the same type on both sides. Keys are hashed into a bounded bitmap, as in a Bloom
    filter. False positives grow with the number of keys, so an exact check must follow. Matching is null-safe.
    """
    word_col = unique_column_name(rows, "word")
    bits_col = unique_column_name(rows, "bits")
    word_index = F.shiftrightunsigned(F.xxhash64(quoted(key)), 6) % BITMAP_WORDS
    bit_mask = F.expr(f"shiftleft(1L, int(xxhash64({quoted(key)}) & 63))")
    bitmap = keys.groupBy(word_index.alias(word_col)).agg(
        F.bit_or(bit_mask).alias(bits_col)
    )
    joined = rows.withColumn(word_col, word_index).join(
        F.broadcast(bitmap), word_col, "left"
    )
    is_set = F.zeroifnull(bits_col).bitwiseAND(bit_mask) != 0
    return joined.filter(is_set).drop(word_col, bits_col), joined.filter(~is_set).drop(
        word_col, bits_col
    )


def with_label(
    rows: DataFrame,
    name: str,
    code: str,
    labels: Mapping | DataFrame,
    default: Column | str,
) -> DataFrame:
    """Add or replace column ``name`` with the label for each ``code``, from a mapping or a table of any size."""
    if isinstance(labels, Mapping):
        return rows.withColumn(name, lookup(code, labels, default))
    label_col = unique_column_name(rows, "label")
    joined = lookup_join(
        rows,
        labels.toDF(code, label_col)
        .groupBy(code)
        .agg(F.max(label_col).alias(label_col)),
        [code],
    )
    reordered = joined.select(*map(quoted, rows.columns), label_col)
    return reordered.withColumn(name, F.coalesce(label_col, F.lit(default))).drop(
        label_col
    )


def filter_by_batch_keys(stored: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the rows of a large ``stored`` table whose numeric key occurs in ``batch``.

    The batch's key range is pushed down to the Parquet scan. A small batch's keys are broadcast to avoid
    shuffling the stored table; a large batch falls back to a shuffle join.
    """
    keys = batch.select(key)
    row_count, min_key, max_key = keys.agg(F.count("*"), F.min(key), F.max(key)).first()
    keys = (
        F.broadcast(keys)
        if fits_broadcast(estimate_numeric_bytes(row_count, 1))
        else keys.distinct()
    )
    return stored.filter(F.col(key).between(min_key, max_key)).join(
        keys, key, "left_semi"
    )
