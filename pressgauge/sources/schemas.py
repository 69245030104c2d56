"""Explicit schemas. Codes are strings to preserve leading zeros, so types are never inferred from CSV."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
LONG = LongType()
TEXT = StringType()
TIMESTAMP = TimestampNTZType()

EVENT_ID = "globaleventid"
INGEST_SEQ = "ingest_seq"
LOAD_DAY = "partition_date"


class MissingColumnError(ValueError):
    """Raised when an input is missing a required column."""


def schema_of(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a nullable schema from ``base``, with ``columns`` overriding existing types or appending new fields."""
    types = {field.name: field.dataType for field in base or ()} | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def column_types(df: DataFrame) -> dict[str, DataType]:
    """Map lowercase column names to their types, since Spark column names are case-insensitive."""
    return {field.name.lower(): field.dataType for field in df.schema}


def require_columns(df: DataFrame, names: Iterable[str], source_name: str) -> None:
    """Fail fast with an error listing every required column that is missing from ``df``."""
    present = column_types(df)
    missing = [name for name in names if name not in present]
    if missing:
        raise MissingColumnError(
            f"{source_name} lacks the column(s) {', '.join(missing)}"
        )


BRONZE = schema_of(
    globaleventid=LONG,
    dateadded=LONG,
    sqldate=LONG,
    eventyear=LONG,
    monthyear=LONG,
    isrootevent=LONG,
    eventcode=TEXT,
    eventbasecode=TEXT,
    eventrootcode=TEXT,
    quadclass=LONG,
    goldsteinscale=DOUBLE,
    actor1name=TEXT,
    actor1countrycode=TEXT,
    actor1type1code=TEXT,
    actor2name=TEXT,
    actor2countrycode=TEXT,
    actor2type1code=TEXT,
    nummentions=LONG,
    numsources=LONG,
    numarticles=LONG,
    avgtone=DOUBLE,
    actiongeo_fullname=TEXT,
    actiongeo_type=LONG,
    actiongeo_countrycode=TEXT,
    actiongeo_adm1code=TEXT,
    actiongeo_lat=DOUBLE,
    actiongeo_long=DOUBLE,
    sourceurl=TEXT,
    ingest_seq=LONG,
)

WAREHOUSE = schema_of(BRONZE, partition_date=DATE)

SILVER = schema_of(BRONZE, dateadded=TIMESTAMP, sqldate=DATE)

GOLD = schema_of(
    SILVER,
    pilier=TEXT,
    pilier_label=TEXT,
    goldstein_label=TEXT,
    is_root_event=BOOLEAN,
    sentiment_proxy=TEXT,
    sentiment_score=DOUBLE,
    event_date=TIMESTAMP,
    period=TEXT,
    week_label=TEXT,
    source_domain=TEXT,
    media_lang_group=TEXT,
    has_geo=BOOLEAN,
)

TRAINING_RECORD = schema_of(
    event_day=DATE,
    event_category=TEXT,
    avgtone=DOUBLE,
    goldsteinscale=DOUBLE,
    numarticles=LONG,
    nummentions=LONG,
    department=TEXT,
    actor1countrycode=TEXT,
    actor2countrycode=TEXT,
    actor1name=TEXT,
    sentiment=TEXT,
)

TRAINING_EVENTS = schema_of(TRAINING_RECORD, row_id=LONG)

TRAINING_LINES = schema_of(line_id=LONG, line_text=TEXT)

ROOT_CODES = schema_of(root_code=TEXT, gold_label=TEXT, serving_label=TEXT)

ACTOR_TYPES = schema_of(type_code=TEXT, type_label=TEXT)

SOURCE_MARKERS = schema_of(rule_set=TEXT, media_group=TEXT, marker=TEXT)
