"""JSON canonicalisation as native column expressions: equal values serialise to the same string."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from pressgauge.llm.columns import bind_once, make_struct

# Matches a string literal, a number, or the text between them.
TOKEN_PATTERN = r'"(?:[^"\\]++|\\.)*+"|-?[0-9][0-9.eE+-]*+|[^"0-9-]++'
NUMBER_PATTERN = r"\A(-?)([0-9]++)\.?([0-9]*+)[eE]?([+-]?[0-9]*+)\z"

# Spark parses numbers with an exponent or too many digits as doubles, and all others exactly.
INEXACT_NUMBER_PATTERN = "[0-9][eE]|[0-9.]{38}"

# Use scientific notation when the decimal point is more than this many places from the last significant digit.
MAX_DECIMAL_PLACES = 40


def canonical_json(text: Column) -> Column:
    """Return the JSON with recursively sorted keys and no whitespace, or null if invalid or a key is duplicated.

    Numbers keep full precision and are normalised: ``1e2``, ``100.0`` and ``100`` all become ``100``.
    """

    # Pass numbers through Spark's parser as strings, marked with the text's own hash, which cannot occur in the text.
    def canonicalize_losslessly(marker: Column) -> Column:
        marked = _rewrite_numbers(
            text, lambda number: F.format_string('"%s%s"', marker, number)
        )
        return F.regexp_replace(
            F.to_json(F.try_parse_json(marked)),
            F.format_string('"%s([^"]*)"', marker),
            "$1",
        )

    exact = F.when(
        text.rlike(INEXACT_NUMBER_PATTERN),
        bind_once(F.sha2(text, 256), canonicalize_losslessly),
    )
    return bind_once(
        F.to_json(F.try_parse_json(text)),
        lambda plain: F.when(plain.isNotNull(), F.coalesce(exact, plain)),
    )


def to_json_variant(text: Column) -> Column:
    """Parse JSON into a variant with normalised numbers, exact up to 38 digits. Return null if it is invalid."""
    is_inexact = text.rlike(INEXACT_NUMBER_PATTERN) & F.try_parse_json(text).isNotNull()
    return F.try_parse_json(
        F.when(is_inexact, _rewrite_numbers(text, lambda number: number)).otherwise(
            text
        )
    )


def to_json_string(text: Column) -> Column:
    """Encode the text as a JSON string literal, or as ``null`` for null input."""
    return bind_once(
        F.to_json(F.array(text)),
        lambda array: array.substr(F.lit(2), F.length(array) - 2),
    )


def _rewrite_numbers(text: Column, formatter: Callable[[Column], Column]) -> Column:
    def rewrite_token(token: Column) -> Column:
        return F.when(
            token.rlike(NUMBER_PATTERN), formatter(_canonical_number(token))
        ).otherwise(token)

    return F.array_join(
        F.transform(F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0), rewrite_token),
        "",
    )


def _canonical_number(token: Column) -> Column:
    """Normalise a numeric token by decomposing it into significant digits times ``10 ** shift``."""
    sign, integer, fraction, exponent = (
        F.regexp_extract(token, NUMBER_PATTERN, group) for group in range(1, 5)
    )
    trimmed = F.rtrim(F.concat(integer, fraction), F.lit("0"))
    power = F.when(exponent == "", 0).otherwise(exponent.try_cast("decimal(30,0)"))

    def format_number(number: Column) -> Column:
        digits = number.digits
        scale = -number.shift.try_cast("int")
        padded = F.lpad(digits, F.greatest(F.length(digits), scale + 1), "0")
        decimal = F.concat(
            F.left(padded, F.length(padded) - scale), F.lit("."), F.right(padded, scale)
        )
        fixed_point = F.when(
            scale <= 0, F.concat(digits, F.repeat(F.lit("0"), -scale))
        ).otherwise(decimal)
        scientific = F.concat(digits, F.lit("e"), number.shift.cast("string"))
        unsigned = F.when(
            F.abs(number.shift) <= MAX_DECIMAL_PLACES, fixed_point
        ).otherwise(scientific)
        return F.when(digits == "", "0").otherwise(
            F.coalesce(F.concat(sign, unsigned), token)
        )

    return bind_once(
        make_struct(
            digits=F.ltrim(trimmed, F.lit("0")),
            shift=power + F.length(integer) - F.length(trimmed),
        ),
        format_number,
    )
