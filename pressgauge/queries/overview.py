"""Summary, breakdown, filter and stability queries for the home country's events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressgauge.operators import overview, selection, stability
from pressgauge.operators.enrichment import filter_by_year
from pressgauge.operators.selection import Selection
from pressgauge.queries.inputs import (
    WATCH_LIST,
    read_clean_events,
    read_country_events,
    read_dated_events,
    read_serving_events,
)
from pressgauge.sources.schemas import EVENT_ID


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the cleaned events: count, date range, mean Goldstein score and tone, and geolocated count."""
    return overview.dataset_summary(read_clean_events(spark, data_dir, "has_geo"))


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year's KPIs: volume, tone, stability and share of negative coverage."""
    return overview.headline_kpis(
        read_serving_events(spark, data_dir, "stability_index", "sentiment_proxy")
    )


def value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of the year's events by pillar, by sentiment and by source type."""
    dimensions = ("pilier", "sentiment_proxy", "source_type")
    return overview.value_distribution(
        read_serving_events(spark, data_dir, *dimensions), *dimensions
    )


def top_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten events by article count."""
    return overview.top_events(read_clean_events(spark, data_dir))


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate Goldstein score, tone and coverage volume by the month events were recorded."""
    return overview.monthly_summary(read_clean_events(spark, data_dir, "period"))


def monthly_quad_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by quad class (type of cooperation or conflict) and the month they were recorded."""
    return overview.monthly_quad_counts(
        read_serving_events(spark, data_dir, "mois", "quad_class_label")
    )


def quad_month_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a dense matrix of event counts by quad class and month of occurrence."""
    return overview.quad_month_matrix(read_dated_events(spark, data_dir, "event_month"))


def monthly_sentiment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shares of positive, neutral and negative coverage per month."""
    return overview.monthly_sentiment_share(
        read_serving_events(spark, data_dir, "mois", "sentiment_proxy")
    )


def filter_events(
    spark: SparkSession, data_dir: str, chosen: Selection = WATCH_LIST
) -> DataFrame:
    """Return the events that match the dashboard filters."""
    filtered_df = selection.filter_events(
        read_serving_events(spark, data_dir, "pilier", "sentiment_proxy"), chosen
    )
    return filtered_df.select(
        EVENT_ID, "event_date", "pilier", "sentiment_proxy", "avgtone"
    )


def filter_options(
    spark: SparkSession, data_dir: str, chosen: Selection = WATCH_LIST
) -> DataFrame:
    """Return the dashboard's filter options and the number of events matching the selection."""
    return selection.filter_options(
        read_serving_events(spark, data_dir, "pilier", "sentiment_proxy"), chosen
    )


def event_explorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year's events formatted for display, newest first."""
    events_df = read_serving_events(
        spark,
        data_dir,
        "event_root_label",
        "quad_class_label",
        "pilier",
        "source_domain",
    )
    return selection.event_explorer(events_df).orderBy(
        F.desc("event_date"), "acteur_1", "acteur_2", "ton"
    )


def reporting_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag in days between when events occur and when they are recorded."""
    return overview.reporting_lag(read_dated_events(spark, data_dir))


def monthly_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly stability index and the gap between Goldstein score and tone."""
    return stability.monthly_stability(
        read_serving_events(spark, data_dir, "mois", "stability_index")
    )


def hidden_tensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the months and pillars where media tone diverges from the Goldstein score."""
    return stability.hidden_tensions(
        read_serving_events(spark, data_dir, "mois", "pilier")
    )


def stability_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in the stability index from the first month to the last."""
    return stability.stability_change(monthly_stability(spark, data_dir))


def country_stability_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's stability index for the year and its change from the first month to the last."""
    return stability.stability_by(
        filter_by_year(read_country_events(spark, data_dir, "mois", "stability_index")),
        ["country"],
    )


def product_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's Goldstein score multiplied by its tone, both raw and scaled to 0-100."""
    return stability.product_score(read_dated_events(spark, data_dir)).select(
        EVENT_ID, "product_raw", "product_score"
    )


def current_product_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current product score, computed over the latest day and the preceding 30 days."""
    return stability.current_product_score(read_dated_events(spark, data_dir))


def monthly_product_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product score per month of occurrence."""
    return stability.monthly_product_score(
        read_dated_events(spark, data_dir, "event_month")
    )
