"""Lenient parsing and null-safe arithmetic for scalar columns."""

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# A decimal number with optional sign, exponent and surrounding spaces. A plain cast would also
# accept "NaN", "Infinity", "1d" and hexadecimal.
DECIMAL_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)

# Characters with the Unicode White_Space property; ``trim`` only removes ASCII spaces.
WHITESPACE_CHARS = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A double represents every integer below this magnitude exactly.
MAX_EXACT_DOUBLE_INT = float(2**53)


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, passing Columns through unchanged."""
    return F.col(value) if isinstance(value, str) else value


def to_double(value: ColumnOrName) -> Column:
    """Cast to double. Unparseable values and NaN, which Spark sorts above every number, become null."""
    return F.nanvl(as_column(value).try_cast("double"), F.lit(None))


def is_decimal(text: ColumnOrName) -> Column:
    """Check whether the text is a decimal number."""
    return F.regexp_like(text, F.lit(DECIMAL_PATTERN))


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a decimal string as a double, returning null if it is invalid or not finite."""
    number = as_column(text).try_cast("double")
    return F.when(is_decimal(text) & (F.abs(number) < float("inf")), number)


def parse_count(text: ColumnOrName) -> Column:
    """Parse a decimal string as a bigint, truncating toward zero ("3.7" gives 3); null if invalid or out of range."""
    text = as_column(text)
    number = text.try_cast("double")
    truncated = F.when(
        F.abs(number) < MAX_EXACT_DOUBLE_INT, number.try_cast("bigint")
    ).when(F.abs(number) < 1e19, text.try_cast("decimal(38,18)").try_cast("bigint"))
    return F.when(is_decimal(text), truncated)


def uniform_name(text: ColumnOrName) -> Column:
    """Normalise a name by trimming Unicode whitespace and converting to uppercase."""
    return F.upper(F.btrim(text, F.lit(WHITESPACE_CHARS)))


def clip(value: ColumnOrName, low: float, high: float) -> Column:
    """Clip a value to ``[low, high]``. Preserves nulls, whereas ``least`` and ``greatest`` would return a bound."""
    value = as_column(value)
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def to_hundredths(value: ColumnOrName) -> Column:
    """Round the value's decimal representation half-even to two places, normalising negative zero."""
    return F.bround(value, 2) + 0.0


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if ``denominator`` is 0."""
    return F.try_divide(as_column(numerator) * 100.0, denominator)


def rescale(value: ColumnOrName, low: Column, high: Column) -> Column:
    """Min-max scale from ``[low, high]`` to ``[0, 100]`` with clipping; null if the bounds are equal."""
    return clip(percent(as_column(value) - low, high - low), 0.0, 100.0)


def lookup(key: ColumnOrName, mapping: Mapping, default: Column | str) -> Column:
    """Look up ``key`` in a small mapping by exact match, falling back to ``default``."""
    if not mapping:
        return F.lit(default)
    map_col = F.create_map(*map(F.lit, chain.from_iterable(mapping.items())))
    return F.coalesce(F.try_element_at(map_col, key), F.lit(default))


def null_safe_row_hash(*expressions: str) -> Column:
    """Return a 64-bit hash of SQL expressions. Spark's hash functions skip nulls, so null flags are hashed too."""
    return F.expr(
        f"xxhash64({', '.join(f'{value}, isnull({value})' for value in expressions)})"
    )
