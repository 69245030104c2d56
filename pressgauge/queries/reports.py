"""Publishing jobs for the dashboard pages, the CSV export and the exploratory analysis."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pressgauge.operators import actors, geography
from pressgauge.operators.enrichment import COLUMN_EXPRESSIONS, LABEL_LOOKUPS
from pressgauge.operators.selection import EXPLORER_COLUMNS, Selection, filter_events
from pressgauge.plans import cube, exploration, matrices, pages
from pressgauge.queries.inputs import (
    read_dated_events,
    resolve_output_folder,
    read_serving_events,
    store_gold,
)
from pressgauge.sources.codebook import StoredCodebook
from pressgauge.sources.layers import read_gold
from pressgauge.sources.schemas import INGEST_SEQ
from pressgauge.sources.scratch import materialize, temporary_tables

ALL_EVENTS = Selection()

# Input columns for each page. They are materialized so the raw events are cleaned only once for all of a page's tables.
MEASURE_COLUMNS = ("avgtone", "goldsteinscale", "quadclass")
RATING_COLUMNS = ("mois", "stability_index", "sentiment_proxy", "pilier")
SIGNALS_INPUT_COLUMNS = (
    *MEASURE_COLUMNS,
    *RATING_COLUMNS,
    "semaine",
    "quad_class_label",
)
INFLUENCE_INPUT_COLUMNS = (
    *MEASURE_COLUMNS,
    *actors.ACTOR_NAME_COLUMNS,
    *actors.ACTOR_TYPE_COLUMNS,
    "actor1countrycode",
    "actor2countrycode",
)
MEDIA_GEO_INPUT_COLUMNS = (
    *MEASURE_COLUMNS,
    *RATING_COLUMNS,
    *geography.MAP_COLUMNS,
    INGEST_SEQ,
    "source_type",
    "media_lang_group",
)
ALERT_INPUT_COLUMNS = (
    *MEASURE_COLUMNS,
    "semaine",
    *(source for source, _, _ in EXPLORER_COLUMNS),
)


@temporary_tables()
def signals_page(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    chosen: Selection = ALL_EVENTS,
) -> DataFrame:
    """Publish the signals and stability page, and return the peak week and the change in stability."""
    events = materialize(
        _read_filtered_events(spark, data_dir, chosen, SIGNALS_INPUT_COLUMNS), "events"
    )
    return pages.signals_page(events, resolve_output_folder(spark, output))


@temporary_tables()
def influence_page(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    chosen: Selection = ALL_EVENTS,
) -> DataFrame:
    """Publish the actor page, and return the top 15 actor relations."""
    events = materialize(
        _read_filtered_events(spark, data_dir, chosen, INFLUENCE_INPUT_COLUMNS),
        "events",
    )
    return pages.influence_page(
        events,
        resolve_output_folder(spark, output),
        codebook=StoredCodebook(spark, data_dir),
    )


@temporary_tables()
def media_geo_page(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    chosen: Selection = ALL_EVENTS,
) -> DataFrame:
    """Publish the media and geography page, and return the zones with the most and the least conflict."""
    events = materialize(
        _read_filtered_events(spark, data_dir, chosen, MEDIA_GEO_INPUT_COLUMNS),
        "events",
    )
    return pages.media_geo_page(events, resolve_output_folder(spark, output))


@temporary_tables()
def alert_page(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    chosen: Selection = ALL_EVENTS,
) -> DataFrame:
    """Publish the alert feed and the event explorer, and return alert counts by level."""
    events = materialize(
        _read_filtered_events(spark, data_dir, chosen, ALERT_INPUT_COLUMNS), "events"
    )
    return pages.alert_page(events, resolve_output_folder(spark, output))


def export_events_csv(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    chosen: Selection = ALL_EVENTS,
) -> DataFrame:
    """Export the event explorer as CSV, and return the records read back from the export."""
    return pages.export_events_csv(
        _read_filtered_events(spark, data_dir, chosen, ALERT_INPUT_COLUMNS),
        resolve_output_folder(spark, output),
    )


def exploration_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write Gold, publish the 14 exploratory analysis tables from it, and return their row counts."""
    output_dir = resolve_output_folder(spark, output)
    gold = read_gold(spark, store_gold(spark, data_dir, output_dir))
    return exploration.exploration_report(
        gold, output_dir, StoredCodebook(spark, data_dir)
    )


def publish_wide_matrices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the two heatmap matrices pivoted to one column per label, and return the stored rows."""
    events = read_dated_events(spark, data_dir, "event_month").select(
        "quadclass", "event_month", "avgtone", *actors.ACTOR_TYPE_COLUMNS
    )
    return matrices.publish_wide_matrices(
        materialize(events, "events"), resolve_output_folder(spark, output)
    )


def publish_dashboard_cube(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish aggregates by day, pillar and sentiment to serve any dashboard filter, and return the stored cube."""
    return cube.publish_cube(
        read_serving_events(spark, data_dir, *cube.CUBE_INPUT_COLUMNS),
        resolve_output_folder(spark, output),
    )


def _read_filtered_events(
    spark: SparkSession, data_dir: str, chosen: Selection, columns: Sequence[str]
) -> DataFrame:
    derived_columns = [
        name for name in columns if name in COLUMN_EXPRESSIONS or name in LABEL_LOOKUPS
    ]
    events = read_serving_events(
        spark, data_dir, "pilier", "sentiment_proxy", *derived_columns
    )
    return filter_events(events, chosen).select(*dict.fromkeys(columns))
