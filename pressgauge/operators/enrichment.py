"""Enrich clean events with derived columns to build the Gold layer and its two analysis views.

There are two time dimensions. Gold and the serving view use the time an event was recorded (``event_date``);
the event-day view uses the day it occurred (``event_day``). Nothing here shuffles unless a lookup table
is too large to inline in the query plan.
"""

from collections.abc import Callable
from itertools import groupby
from operator import attrgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressgauge.functions import dates, labels, outlets, places, scores
from pressgauge.functions.names import unique_column_name
from pressgauge.functions.values import lookup
from pressgauge.operators import cleaning
from pressgauge.operators.joins import with_label
from pressgauge.operators.substrings import with_best_marker
from pressgauge.sources import schemas
from pressgauge.sources.codebook import DEFAULT_CODEBOOK, Codebook

SERVING_YEAR = 2025

# Derived columns that map a code to a label: (code column, codebook mapping, default label).
LABEL_LOOKUPS = {
    "pilier_label": ("eventrootcode", attrgetter("gold_labels"), "Autre"),
    "event_root_label": ("eventrootcode", attrgetter("serving_labels"), "Autre"),
    "actor1_type_label": ("actor1type1code", attrgetter("actor_types"), "Non spécifié"),
}

# Expressions for all other derived columns. Those based on recording time require ``event_date``.
COLUMN_EXPRESSIONS: dict[str, Callable[[Codebook], Column]] = {
    "pilier": lambda codebook: labels.pillar("eventrootcode"),
    "goldstein_label": lambda codebook: labels.IMPACT_SCALE("goldsteinscale"),
    "is_root_event": lambda codebook: F.zeroifnull("isrootevent") != 0,
    "sentiment_proxy": lambda codebook: labels.SENTIMENT_SCALE("avgtone"),
    "sentiment_score": lambda codebook: scores.sentiment_score(),
    "period": lambda codebook: dates.month_label("event_date"),
    "week_label": lambda codebook: dates.week_label("event_date"),
    "source_domain": lambda codebook: outlets.source_domain("sourceurl"),
    "media_lang_group": lambda codebook: outlets.language_group(
        outlets.source_domain("sourceurl"), codebook.markers("language")
    ),
    "has_geo": lambda codebook: places.valid_coordinates(),
    "mois": lambda codebook: dates.month_label("event_date"),
    "semaine": lambda codebook: dates.week_start("event_date"),
    "quad_class_label": lambda codebook: labels.quad_class_label("quadclass"),
    "macro_zone": lambda codebook: places.MACRO_ZONE_SCALE(places.LATITUDE_COL),
    "source_type": lambda codebook: outlets.source_type(
        "sourceurl", codebook.national_markers()
    ),
    "stability_index": lambda codebook: scores.stability_index(),
    "event_day": lambda codebook: F.col("sqldate"),
    "event_month": lambda codebook: dates.month_label("sqldate"),
    "event_week": lambda codebook: dates.week_label("sqldate"),
    "goldstein_public": lambda codebook: labels.PUBLIC_IMPACT_SCALE("goldsteinscale"),
    "sentiment_fallback": lambda codebook: labels.FALLBACK_SENTIMENT_SCALE("avgtone"),
    "first_domain": lambda codebook: outlets.source_domain("sourceurl", "inconnu"),
    "first_lang_group": lambda codebook: outlets.language_group(
        outlets.source_domain("sourceurl", "inconnu"),
        codebook.markers("language_first"),
    ),
}

# Derived columns that match outlet markers by substring: (rule set, text to search). They are computed with a join
# when there are too many markers to inline in the expressions above.
SUBSTRING_LOOKUPS: dict[str, tuple[str, Callable[[], Column]]] = {
    "media_lang_group": ("language", lambda: outlets.source_domain("sourceurl")),
    "first_lang_group": (
        "language_first",
        lambda: outlets.source_domain("sourceurl", "inconnu"),
    ),
    "source_type": ("origin", lambda: F.col("sourceurl")),
}

# Gold columns that depend on the codebook, mapped to the stored column each is derived from.
LABEL_SOURCE_COLUMNS = {
    "pilier_label": "eventrootcode",
    "media_lang_group": "source_domain",
}

GOLD_COLUMNS = tuple(schemas.GOLD.names[len(schemas.SILVER) :])
SERVING_COLUMNS = ("mois", "semaine", "macro_zone", "stability_index")
SERVING_LABELS = (
    "event_root_label",
    "actor1_type_label",
    "quad_class_label",
    "source_type",
)
EVENT_DAY_COLUMNS = ("event_day", "event_month", "event_week", "source_type")


def derive_columns(
    events: DataFrame, *names: str, codebook: Codebook = DEFAULT_CODEBOOK
) -> DataFrame:
    """Add or replace the named columns, loading only the lookup tables they need."""

    def uses_lookup(name: str) -> bool:
        return name in LABEL_LOOKUPS or (
            name in SUBSTRING_LOOKUPS and codebook.marker_table is not None
        )

    for is_lookup, column_group in groupby(dict.fromkeys(names), uses_lookup):
        if is_lookup:
            for name in column_group:
                events = (
                    _with_codebook_label if name in LABEL_LOOKUPS else _with_media_group
                )(events, name, codebook)
        else:
            events = events.withColumns(
                {name: COLUMN_EXPRESSIONS[name](codebook) for name in column_group}
            )
    return events


def with_event_date(silver: DataFrame) -> DataFrame:
    """Add ``event_date`` from the recording timestamp, unless the column already exists."""
    if "event_date" in schemas.column_types(silver):
        return silver
    return silver.withColumn("event_date", F.col("dateadded"))


def to_gold(silver: DataFrame, codebook: Codebook = DEFAULT_CODEBOOK) -> DataFrame:
    """Add theme, impact, sentiment, calendar, outlet and location columns to every clean event."""
    derived_cols = [name for name in GOLD_COLUMNS if name != "event_date"]
    passthrough_cols = [
        name for name in silver.columns if name.lower() not in GOLD_COLUMNS
    ]
    return derive_columns(
        with_event_date(silver), *derived_cols, codebook=codebook
    ).select(*passthrough_cols, *GOLD_COLUMNS)


def refresh_labels(gold: DataFrame, *names: str, codebook: Codebook) -> DataFrame:
    """Recompute the named columns of ``LABEL_SOURCE_COLUMNS`` without reading the large ``sourceurl`` column."""
    if "pilier_label" in names:
        gold = _with_codebook_label(gold, "pilier_label", codebook)
    if "media_lang_group" not in names:
        return gold
    domain = F.col("source_domain")
    if codebook.marker_table is not None:
        return _with_media_group(gold, "media_lang_group", codebook, domain)
    return gold.withColumn(
        "media_lang_group", outlets.language_group(domain, codebook.markers("language"))
    )


def preserves_partitioning(codebook: Codebook) -> bool:
    """Return whether labeling preserves the partitioning of events. Joining a marker table may shuffle them."""
    return codebook.marker_table is None


def filter_by_year(events: DataFrame, year: int | None = SERVING_YEAR) -> DataFrame:
    """Filter events on ``eventyear``. Return all events if ``year`` is None or the column is missing."""
    if year is None or "eventyear" not in schemas.column_types(events):
        return events
    return events.filter(F.col("eventyear") == year)


def filter_known_day(events: DataFrame) -> DataFrame:
    """Keep the events whose day of occurrence is known."""
    return events.filter(F.isnotnull("sqldate"))


def serving_view(
    gold: DataFrame,
    codebook: Codebook = DEFAULT_CODEBOOK,
    year: int | None = SERVING_YEAR,
) -> DataFrame:
    """Return one year of Gold with the dashboard columns: month, week, labels, zone, source type and stability.

    Existing label columns are preserved. A missing ``event_date`` falls back to the day of occurrence,
    and a missing ``sentiment_proxy`` is computed from the fallback bins.
    """
    existing_columns = schemas.column_types(gold)
    if "event_date" not in existing_columns:
        schemas.require_columns(gold, ["sqldate"], "a Gold table without event_date")
        dated = cleaning.parse_dates(gold).withColumn(
            "event_date", F.col("sqldate").cast("timestamp_ntz")
        )
        gold = derive_columns(dated, "period")
    if "sentiment_proxy" not in existing_columns:
        gold = gold.withColumn(
            "sentiment_proxy", labels.FALLBACK_SENTIMENT_SCALE("avgtone")
        )
    missing_labels = [name for name in SERVING_LABELS if name not in existing_columns]
    return derive_columns(
        filter_by_year(gold, year), *SERVING_COLUMNS, *missing_labels, codebook=codebook
    )


def event_day_view(gold: DataFrame, codebook: Codebook = DEFAULT_CODEBOOK) -> DataFrame:
    """Return all years of Gold for exploration, dated by day of occurrence. Undated events are dropped."""
    typed = cleaning.coerce_numeric(
        cleaning.parse_dates(gold), *cleaning.SCORE_BOUNDS, *cleaning.COORDINATE_COLUMNS
    )
    return derive_columns(
        filter_known_day(typed), *EVENT_DAY_COLUMNS, codebook=codebook
    )


def _with_codebook_label(events: DataFrame, name: str, codebook: Codebook) -> DataFrame:
    code_col, get_labels, default = LABEL_LOOKUPS[name]
    return with_label(events, name, code_col, get_labels(codebook), default)


def _with_media_group(
    events: DataFrame, name: str, codebook: Codebook, text: Column | None = None
) -> DataFrame:
    rule_set, get_search_text = SUBSTRING_LOOKUPS[name]
    if rule_set == "origin":
        groups = [outlets.NATIONAL]
        default = outlets.INTERNATIONAL
        rank = F.lit(1)
    else:
        groups = list(outlets.LANGUAGES)
        default = outlets.OTHER_LANGUAGE
        rank = F.array_position(F.lit(groups), F.col("media_group")).cast("int")
    markers = codebook.marker_table.filter(
        (F.col("rule_set") == rule_set) & (rank > 0)
    ).withColumn("rank", rank)
    rank_col = unique_column_name(events, "rank")
    ranked = with_best_marker(
        events, rank_col, F.lower(get_search_text() if text is None else text), markers
    )
    return ranked.withColumn(
        name, lookup(rank_col, dict(enumerate(groups, 1)), default)
    ).drop(rank_col)
