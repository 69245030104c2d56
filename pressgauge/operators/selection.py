"""The dashboard's global filter, filter options and event explorer table."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressgauge.functions.dates import to_calendar_date
from pressgauge.functions.scores import IMPACT_COL, TONE_COL
from pressgauge.functions.values import to_hundredths
from pressgauge.sources.schemas import column_types

# Explorer columns as (source column, table column name, export header).
EXPLORER_COLUMNS = (
    ("event_date", "event_date", "Date"),
    ("actor1name", "acteur_1", "Acteur 1"),
    ("actor2name", "acteur_2", "Acteur 2"),
    ("event_root_label", "event_type", "Type"),
    ("quad_class_label", "categorie", "Categorie"),
    ("pilier", "pilier", "Pilier"),
    ("avgtone", "ton", "Ton"),
    ("goldsteinscale", "goldstein", "Goldstein"),
    ("actiongeo_fullname", "lieu", "Lieu"),
    ("source_domain", "source_domain", "Source"),
)


@dataclass(frozen=True)
class Selection:
    """Filter criteria: an inclusive recording date range, pillars and sentiments. Empty criteria match all events."""

    first_day: date | None = None
    last_day: date | None = None
    pillars: Sequence[str] | None = None
    sentiments: Sequence[str] | None = None

    def matches(self) -> Column:
        """Build the filter predicate. ``event_date`` is not cast, which allows Parquet predicate pushdown."""
        conditions = []
        if self.first_day:
            conditions.append(
                F.col("event_date") >= F.lit(self.first_day).cast("timestamp_ntz")
            )
        if self.last_day:
            conditions.append(
                F.col("event_date")
                < F.date_add(F.lit(self.last_day), 1).cast("timestamp_ntz")
            )
        if self.pillars:
            conditions.append(F.col("pilier").isin(*self.pillars))
        if self.sentiments:
            conditions.append(F.col("sentiment_proxy").isin(*self.sentiments))
        return reduce(operator.and_, conditions, F.lit(True))


def filter_events(events: DataFrame, selection: Selection) -> DataFrame:
    """Filter events by the selection. The date range is also applied to ``period`` for partition pruning on Gold."""
    if "period" in events.columns:
        if selection.first_day:
            events = events.filter(
                F.col("period") >= selection.first_day.isoformat()[:7]
            )
        if selection.last_day:
            events = events.filter(
                F.col("period") <= selection.last_day.isoformat()[:7]
            )
    return events.filter(selection.matches())


def filter_options(events: DataFrame, selection: Selection = Selection()) -> DataFrame:
    """Return one row with the available date range, pillars and sentiments, and the total and selected event counts."""
    return events.agg(
        to_calendar_date(F.min("event_date")).alias("first_day"),
        to_calendar_date(F.max("event_date")).alias("last_day"),
        F.sort_array(F.collect_set("pilier")).alias("piliers"),
        F.sort_array(F.collect_set("sentiment_proxy")).alias("sentiments"),
        F.count("*").alias("total_events"),
        F.count_if(selection.matches()).alias("selected_events"),
    )


def event_explorer(events: DataFrame) -> DataFrame:
    """Format events for display: select the available explorer columns and round scores to two decimals."""
    dtypes = column_types(events)
    rounded = events.withColumns(
        {name: to_hundredths(name) for name in (TONE_COL, IMPACT_COL) if name in dtypes}
    )
    return rounded.select(
        *(
            F.col(source).alias(name)
            for source, name, _ in EXPLORER_COLUMNS
            if source in dtypes
        )
    )
