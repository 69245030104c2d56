"""Feature engineering: the ten features and the label shared by both models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressgauge.functions import labels
from pressgauge.operators import cleaning
from pressgauge.sources.schemas import (
    EVENT_ID,
    MissingColumnError,
    column_types,
    require_columns,
)

ROW_ID = "row_id"
LABEL = "sentiment"

# The label is derived from tone, so tone is kept for profiling but excluded from the features to avoid leakage.
CATEGORICAL_FEATURES = ("event_category", "department", "actor1name")
NUMERIC_FEATURES = ("goldsteinscale", "numarticles", "nummentions")
CALENDAR_FEATURES = ("day_of_week", "day_of_month", "month_num", "quarter_num")
FEATURES = (*CATEGORICAL_FEATURES, *NUMERIC_FEATURES, *CALENDAR_FEATURES)

SENTIMENT_CLASSES = ("Négatif", "Neutre", "Positif")
UNKNOWN_LOCATION = "inconnu"

# Candidate date columns, in order of preference.
DATE_COLUMNS = ("event_day", "date", "dateadded")


def calendar_features(df: DataFrame) -> DataFrame:
    """Add day of week (Monday is 0), day of month, month and quarter; a missing or invalid date gives -1, 0, 0 and 0."""
    date_column = next(
        (name for name in DATE_COLUMNS if name in column_types(df)), None
    )
    if date_column is None:
        raise MissingColumnError(
            f"the training input has none of the date columns {', '.join(DATE_COLUMNS)}"
        )
    day = F.col(date_column).try_cast("date")
    return (cleaning.parse_dates(df) if date_column == "dateadded" else df).withColumns(
        {
            "day_of_week": F.coalesce(F.weekday(day), F.lit(-1)),
            "day_of_month": F.zeroifnull(F.dayofmonth(day)),
            "month_num": F.zeroifnull(F.month(day)),
            "quarter_num": F.zeroifnull(F.quarter(day)),
        }
    )


def training_set(df: DataFrame, key: str = ROW_ID) -> DataFrame:
    """Build the unencoded training set, dropping rows with a missing feature or label.

    If the input has no ``department`` column, it is derived from the event location. If it has no label
    column, the label is derived from the tone.
    """
    input_columns = column_types(df)
    df = cleaning.coerce_numeric(calendar_features(df), "goldsteinscale", "avgtone")
    require_columns(
        df,
        [key, "event_category", "actor1name", *NUMERIC_FEATURES, "avgtone"],
        "the training input",
    )
    if "department" not in input_columns:
        location = (
            F.col("actiongeo_fullname")
            if "actiongeo_fullname" in input_columns
            else F.lit(None)
        )
        df = df.withColumn("department", F.coalesce(location, F.lit(UNKNOWN_LOCATION)))
    if LABEL not in input_columns:
        df = df.withColumn(LABEL, labels.SENTIMENT_CLASS_SCALE("avgtone"))
    return df.dropna(subset=[*CATEGORICAL_FEATURES, *NUMERIC_FEATURES, LABEL]).select(
        key, *FEATURES, "avgtone", LABEL
    )


def gold_training_set(gold: DataFrame, *extra_columns: str) -> DataFrame:
    """Build the same features and label for Gold events, dated by ``dateadded``, and keep ``extra_columns``."""
    labelled_df = gold.drop("event_day", "date").withColumns(
        {
            "event_category": F.col("pilier_label"),
            "department": F.coalesce("actiongeo_fullname", F.lit(UNKNOWN_LOCATION)),
            LABEL: labels.SENTIMENT_CLASS_SCALE("avgtone"),
        }
    )
    return calendar_features(labelled_df).select(
        EVENT_ID, *extra_columns, *FEATURES, "avgtone", LABEL
    )
