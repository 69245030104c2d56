"""Clean raw deliveries (Bronze) into one typed, valid row per event (Silver)."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, TimestampNTZType, TimestampType

from pressgauge.functions import dates, values
from pressgauge.operators.joins import split_by_keys
from pressgauge.sources.schemas import (
    INGEST_SEQ,
    EVENT_ID,
    column_types,
    require_columns,
)

# Scores are clipped to plus or minus these limits.
SCORE_BOUNDS = {"goldsteinscale": 10.0, "avgtone": 30.0}
COUNT_COLUMNS = ("nummentions", "numsources", "numarticles")
COORDINATE_COLUMNS = ("actiongeo_lat", "actiongeo_long")

# An event is invalid if any of these columns is null or its code exceeds the limit.
NON_NULL_COLUMNS = ("actor1name", "dateadded", "eventcode", "goldsteinscale")
MAX_EVENT_CODE = 2000

UNKNOWN_ACTOR = "UNKNOWN"

REQUIRED_COLUMNS = (
    EVENT_ID,
    INGEST_SEQ,
    *NON_NULL_COLUMNS,
    "sqldate",
    "actor2name",
    "avgtone",
    *COUNT_COLUMNS,
    *COORDINATE_COLUMNS,
)
TIME_TYPES = (DateType, TimestampNTZType, TimestampType)


def to_silver(
    bronze: DataFrame, max_code: int = MAX_EVENT_CODE, whole_rows: bool = False
) -> DataFrame:
    """Cast and validate raw deliveries, keep the first valid one per event, and normalize actor names.

    Validation runs before deduplication, so a later valid delivery replaces an invalid first one. Extra columns
    pass through unchanged. Only :func:`deduplicate_deliveries` shuffles rows; see that function for
    ``whole_rows``.
    """
    return normalize_actors(
        deduplicate_deliveries(
            valid_deliveries(bronze, max_code), whole_rows=whole_rows
        )
    )


def valid_deliveries(bronze: DataFrame, max_code: int = MAX_EVENT_CODE) -> DataFrame:
    """Return typed, valid deliveries without deduplicating them. Supports streaming DataFrames."""
    return cast_columns(bronze).filter(is_valid(max_code))


def cast_columns(bronze: DataFrame) -> DataFrame:
    """Cast dates, scores, counts and coordinates. Unparseable values become null; no rows are dropped."""
    require_columns(bronze, REQUIRED_COLUMNS, "the table of raw events")
    return coerce_numeric(
        fill_missing_counts(clip_scores(parse_dates(bronze))), *COORDINATE_COLUMNS
    )


def parse_dates(events: DataFrame) -> DataFrame:
    """Parse the recording timestamp and event date if present. Columns with a date or timestamp type are only cast."""
    types = column_types(events)
    parsers = {
        "dateadded": (dates.packed_timestamp, "timestamp_ntz"),
        "sqldate": (dates.packed_date, "date"),
    }
    return events.withColumns(
        {
            name: (
                F.col(name).cast(target_type)
                if isinstance(types[name], TIME_TYPES)
                else parse(name)
            )
            for name, (parse, target_type) in parsers.items()
            if name in types
        }
    )


def clip_scores(events: DataFrame) -> DataFrame:
    """Clip impact and tone scores to their valid ranges."""
    return events.withColumns(
        {
            name: values.clip(values.to_double(name), -limit, limit)
            for name, limit in SCORE_BOUNDS.items()
        }
    )


def fill_missing_counts(events: DataFrame) -> DataFrame:
    """Cast coverage counts to integers and fill nulls with 0."""
    types = column_types(events)

    def cast_count(name: str) -> Column:
        return (
            values.parse_count(name)
            if isinstance(types[name], StringType)
            else F.col(name).try_cast("bigint")
        )

    return events.withColumns(
        {name: F.zeroifnull(cast_count(name)) for name in COUNT_COLUMNS}
    )


def coerce_numeric(events: DataFrame, *names: str) -> DataFrame:
    """Cast the named columns to double if present. NaN and unparseable values become null."""
    existing_columns = column_types(events)
    return events.withColumns(
        {name: values.to_double(name) for name in names if name in existing_columns}
    )


def is_valid(max_code: int = MAX_EVENT_CODE) -> Column:
    """Check that a typed delivery is complete and has a valid event code. The result is never null."""
    return is_complete() & has_valid_code(max_code)


def is_complete() -> Column:
    """Check that a typed delivery has no nulls in ``NON_NULL_COLUMNS``. Empty strings count as present."""
    return reduce(operator.and_, map(F.isnotnull, NON_NULL_COLUMNS))


def has_valid_code(max_code: int = MAX_EVENT_CODE) -> Column:
    """Check that the event code parses as a number from 0 to ``max_code``. The column stays a string."""
    return values.is_decimal("eventcode") & _code_in_range(max_code)


def deduplicate_deliveries(
    events: DataFrame, *order_by: str, whole_rows: bool = False
) -> DataFrame:
    """Keep the first delivery of each event, ordered by the ``order_by`` columns and then by ingest sequence.

    Spark applies a ``row_number() = 1`` filter on both sides of the shuffle, so even a heavily duplicated id
    shuffles only one row per input partition.

    Set ``whole_rows`` if the job keeps all columns. File-backed rows are cheaper to rescan than to shuffle, so
    duplicate ids are then found first, which lets events delivered only once skip the shuffle.
    """
    if whole_rows and events.inputFiles():
        possible_duplicates, unique_events = split_by_keys(
            events,
            events.groupBy(EVENT_ID).count().filter(F.col("count") > 1),
            EVENT_ID,
        )
        return unique_events.union(
            deduplicate_deliveries(possible_duplicates, *order_by)
        )
    row_number = F.row_number().over(
        Window.partitionBy(EVENT_ID).orderBy(*order_by, INGEST_SEQ)
    )
    return (
        events.withColumn("_position", row_number)
        .filter("_position = 1")
        .drop("_position")
    )


def normalize_actors(events: DataFrame) -> DataFrame:
    """Trim and upper-case both actor names, and fill a missing target actor with ``UNKNOWN``."""
    return events.withColumns(
        {
            "actor1name": values.uniform_name("actor1name"),
            "actor2name": F.coalesce(
                values.uniform_name("actor2name"), F.lit(UNKNOWN_ACTOR)
            ),
        }
    )


def defect_conditions(max_code: int = MAX_EVENT_CODE) -> dict[str, Column]:
    """Map each reason for rejecting a typed delivery to a predicate that is never null."""
    is_numeric_code = F.coalesce(values.is_decimal("eventcode"), F.lit(False))
    return {
        "missing_actor1": F.isnull("actor1name"),
        "invalid_dateadded": F.isnull("dateadded"),
        "unreadable_code": ~is_numeric_code,
        "code_out_of_range": is_numeric_code & ~_code_in_range(max_code),
        "missing_impact": F.isnull("goldsteinscale"),
    }


def defect_counts(max_code: int = MAX_EVENT_CODE) -> list[Column]:
    """Build count aggregates for typed deliveries: total rows, three defect types that may overlap, and rejections."""
    conditions = defect_conditions(max_code)
    return [
        F.count("*").alias("rows_in"),
        F.count_if(conditions["missing_actor1"]).alias("missing_actor1"),
        F.count_if(conditions["invalid_dateadded"]).alias("invalid_dateadded"),
        F.count_if(conditions["code_out_of_range"]).alias("codes_out_of_range"),
        F.count_if(~is_valid(max_code)).alias("rows_rejected"),
    ]


def quality_audit(
    bronze: DataFrame, max_code: int = MAX_EVENT_CODE, rows_out: int | None = None
) -> DataFrame:
    """Return a single-row reconciliation of deliveries: ``rows_in = rows_rejected + duplicates_removed + rows_out``.

    If Silver has just been written, pass its row count as ``rows_out`` to avoid shuffling the ids again.
    """
    event_count = (
        F.count_distinct(F.when(is_valid(max_code), F.col(EVENT_ID)))
        if rows_out is None
        else F.lit(rows_out)
    )
    counts = cast_columns(bronze).agg(
        *defect_counts(max_code), event_count.cast("bigint").alias("_events")
    )
    return counts.withColumns(
        {
            "duplicates_removed": F.expr("rows_in - rows_rejected - _events"),
            "rows_out": F.col("_events"),
        }
    ).drop("_events")


def _code_in_range(max_code: int) -> Column:
    return F.col("eventcode").try_cast("double").between(0, max_code)
