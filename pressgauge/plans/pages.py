"""Publish the tables for the four dashboard pages and the CSV export.

Each job takes the serving view of stored events, applies the selection before computing any statistic, writes its
tables under ``output`` and returns the summary shown on the page. Column pruning limits each scan to the few Parquet
columns it needs, which is faster than caching all of them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressgauge.operators import actors, geography, media, overview, signals, stability
from pressgauge.operators.selection import (
    EXPLORER_COLUMNS,
    Selection,
    event_explorer,
    filter_events,
)
from pressgauge.plans.publishing import publish
from pressgauge.sources import csv_files
from pressgauge.sources.codebook import DEFAULT_CODEBOOK, Codebook

CROSSTAB_ROWS = 15


def signals_page(
    events: DataFrame, output: str, selection: Selection = Selection()
) -> DataFrame:
    """Publish the signals and stability page. Returns one row: the peak week and the change in stability.

    If either cannot be derived from the data, its columns are null.
    """
    selected = filter_events(events, selection)
    tables = {
        "headline_kpis": overview.headline_kpis(selected),
        "weekly_anomalies": signals.weekly_anomalies(selected),
        "monthly_stability": stability.monthly_stability(selected),
        "monthly_quad_counts": overview.monthly_quad_counts(selected),
        "monthly_sentiment_share": overview.monthly_sentiment_share(selected),
        "pillar_counts": selected.groupBy("pilier").agg(
            F.count("*").alias("nb_events")
        ),
    }
    published = publish(tables, output)
    peak = signals.peak_week(published["weekly_anomalies"])
    change = stability.stability_change(published["monthly_stability"])
    summary = peak.unionByName(change, allowMissingColumns=True)
    return summary.agg(*(F.max(name).alias(name) for name in summary.columns))


def influence_page(
    events: DataFrame,
    output: str,
    selection: Selection = Selection(),
    codebook: Codebook = DEFAULT_CODEBOOK,
    home: str = actors.HOME_COUNTRY,
) -> DataFrame:
    """Publish the actor page. Returns the top actor relations."""
    selected = filter_events(events, selection)
    crosstab = actors.actor_type_crosstab(selected, codebook)
    tables = {
        "top_actors": actors.top_actors(selected),
        "foreign_countries": actors.foreign_countries(selected, home=home),
        "actor_type_crosstab": crosstab.orderBy(
            F.desc("nb_events"), "a1_label", "a2_label"
        ).limit(CROSSTAB_ROWS),
        "top_relations": actors.top_relations(selected),
    }
    return publish(tables, output)["top_relations"]


def media_geo_page(
    events: DataFrame, output: str, selection: Selection = Selection()
) -> DataFrame:
    """Publish the media and geography page. Returns the zones with the most and the least conflict."""
    selected = filter_events(events, selection)
    tables = {
        "source_tone_gap": media.source_tone_gap(selected),
        "tone_by_language": media.tone_by_language(selected),
        "source_bias": media.source_bias(selected),
        "map_points": geography.map_points(selected),
        "zone_stats": geography.zone_stats(selected),
        "zone_monthly_tone": geography.zone_monthly_tone(selected),
    }
    return geography.zone_extremes(publish(tables, output)["zone_stats"])


def alert_page(
    events: DataFrame, output: str, selection: Selection = Selection()
) -> DataFrame:
    """Publish the alert feed and the event explorer. Returns one row with the alert counts and explorer row count."""
    selected = filter_events(events, selection)
    tables = {
        "alert_feed": signals.alert_feed(selected, stored=True),
        "event_explorer": event_explorer(selected),
    }
    published = publish(tables, output)
    explorer_rows = published["event_explorer"].agg(F.count("*")).scalar()
    return signals.alert_counts(published["alert_feed"]).withColumn(
        "explorer_rows", explorer_rows
    )


def export_events_csv(
    events: DataFrame, output: str, selection: Selection = Selection()
) -> DataFrame:
    """Write the event explorer to CSV with display names as headers, and return the records as read back."""
    explorer = event_explorer(filter_events(events, selection))
    headers = {name: header for _, name, header in EXPLORER_COLUMNS}
    export = explorer.toDF(*(headers[name] for name in explorer.columns))
    path = f"{output}/events_csv"
    csv_files.write_csv(export, path)
    return csv_files.read_csv(events.sparkSession, path, export.schema).toDF(
        *explorer.columns
    )
