"""Native column expressions for text spans. Offsets are zero-based, in code points, with an exclusive end.

The cost per text is linear in its length, or near-linear in its span count, so a long list of addresses stays cheap.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from pressgauge.llm.columns import bind_once, make_struct

# Maximum characters of context on each side of a match, and maximum earlier matches included in the left context.
CONTEXT_CHARS = 64
CONTEXT_MATCHES = 2

MATCHES_SCHEMA = (
    "array<struct<start: int, end: int, value: string, before: string, after: string>>"
)


def cumulative_aggregate(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Return the running sum or maximum of an array of non-negative numbers, using a prefix scan of O(log n) passes."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    return bind_once(
        values,
        lambda arr: F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.size(arr) + 1))), arr, scan_step
        ),
    )


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping regex matches as ``MATCHES_SCHEMA``.

    ``before`` and ``after`` hold the surrounding context; ``after`` stops at the next match.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        ends = cumulative_aggregate(
            F.transform(values, lambda value, i: F.length(gaps[i]) + F.length(value)),
            operator.add,
        )

        def build_match(end: Column, i: Column) -> Column:
            preceding = (
                F.get(texts, i - lag)
                for lag in range(CONTEXT_MATCHES, 0, -1)
                for texts in (gaps, values)
            )
            before = F.right(F.concat_ws("", *preceding, gaps[i]), F.lit(CONTEXT_CHARS))
            after = gaps[i + 1].substr(1, CONTEXT_CHARS)
            return make_struct(
                start=end - F.length(values[i]),
                end=end,
                value=values[i],
                before=before,
                after=after,
            )

        return F.transform(ends, build_match)

    def with_offsets(values: Column) -> Column:
        matches = bind_once(
            F.split(text, pattern), lambda gaps: build_matches(values, gaps)
        )
        return F.when(F.size(values) > 0, matches).otherwise(
            F.array().cast(MATCHES_SCHEMA)
        )

    return bind_once(F.regexp_extract_all(text, F.lit(pattern), 0), with_offsets)


def with_covered_offset(spans: Column) -> Column:
    """Pair each ``span`` with ``covered``, the maximum end offset of earlier spans. Spans must be sorted by start."""

    def attach_offsets(max_ends: Column) -> Column:
        return F.transform(
            spans,
            lambda span, i: make_struct(
                span=span, covered=F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            ),
        )

    return bind_once(cumulative_aggregate(spans.end, F.greatest), attach_offsets)


def replace_spans(
    text: Column, spans: Column, placeholder: Callable[[Column], Column]
) -> Column:
    """Replace each span with a placeholder, skipping those nested in an earlier span. Spans must be sorted by start."""

    def rebuild_text(characters: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            selected = F.transform(F.sequence(start, end - 1), lambda i: characters[i])
            return F.when(start < end, F.concat_ws("", selected)).otherwise("")

        outermost = F.filter(
            with_covered_offset(spans), lambda entry: entry.span.end > entry.covered
        )
        parts = F.transform(
            outermost,
            lambda entry: F.concat(
                slice_text(entry.covered, entry.span.start), placeholder(entry.span)
            ),
        )
        return F.concat_ws(
            "", parts, slice_text(F.array_max(spans.end), F.size(characters))
        )

    return F.when(
        F.size(spans) > 0, bind_once(F.split(text, ""), rebuild_text)
    ).otherwise(text)
