"""Date parsing and calendar keys. Only DATE and TIMESTAMP_NTZ are used, so the session time zone has no effect."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pressgauge.functions.values import ColumnOrName, as_column

ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def packed_timestamp(name: str) -> Column:
    """Parse a column of 14-digit ``yyyyMMddHHmmss`` numbers as timestamps. Invalid values become null.

    Extracting the fields arithmetically is several times faster than formatting and parsing a string. Seconds
    are validated explicitly because Spark would roll 60 over to the next minute.
    """
    digits = f"try_cast(`{name}` AS BIGINT)"
    return F.expr(
        f"""CASE WHEN {digits} BETWEEN 10000000000000 AND 99999999999999 AND {digits} % 100 < 60
            THEN try_make_timestamp_ntz(
                {digits} div 10000000000, {digits} div 100000000 % 100, {digits} div 1000000 % 100,
                {digits} div 10000 % 100, {digits} div 100 % 100, {digits} % 100) END"""
    )


def packed_date(name: str) -> Column:
    """Parse a column of 8-digit ``yyyyMMdd`` numbers as dates. Invalid values become null."""
    digits = f"try_cast(`{name}` AS BIGINT)"
    return F.expr(f"""CASE WHEN {digits} BETWEEN 10000000 AND 99999999
            THEN date(try_make_timestamp_ntz({digits} div 10000, {digits} div 100 % 100, {digits} % 100, 0, 0, 0))
            END""")


def iso_date(text: ColumnOrName) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, or return null. A plain cast would accept ``2025`` or a trailing time."""
    text = as_column(text)
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def to_calendar_date(moment: ColumnOrName) -> Column:
    """Cast a date or timestamp to a date."""
    return as_column(moment).cast("date")


def month_label(moment: ColumnOrName) -> Column:
    """Format the month as ``yyyy-MM``."""
    return F.date_format(to_calendar_date(moment), "yyyy-MM")


def week_start(moment: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the Monday of its week."""
    return F.trunc(to_calendar_date(moment), "week")


def week_label(moment: ColumnOrName) -> Column:
    """The week's Monday and Sunday, such as ``2024-12-30/2025-01-05``."""
    monday = week_start(moment)
    return F.concat(
        monday.cast("string"), F.lit("/"), F.date_add(monday, 6).cast("string")
    )
