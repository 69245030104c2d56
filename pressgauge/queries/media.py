"""Queries that compare media coverage by source type (national or international), language group and outlet."""

from pyspark.sql import DataFrame, SparkSession

from pressgauge.operators import media
from pressgauge.queries.inputs import read_dated_events, read_serving_events


def tone_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event count and mean tone for national and international media."""
    return media.tone_by_source(read_serving_events(spark, data_dir, "source_type"))


def source_tone_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tone gap between international and national media, its direction and whether it is notable."""
    return media.source_tone_gap(read_serving_events(spark, data_dir, "source_type"))


def tone_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean tone per media language group."""
    return media.tone_by_language(
        read_serving_events(spark, data_dir, "media_lang_group")
    )


def source_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event count and mean tone by source type and thematic pillar."""
    return media.source_bias(
        read_serving_events(spark, data_dir, "source_type", "pilier")
    )


def source_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean tone, exact median tone, and article and event counts per source type."""
    return media.source_summary(
        media.tone_distribution(read_dated_events(spark, data_dir, "source_type"))
    )


def tone_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics for tone per source type."""
    return media.tone_box_stats(
        media.tone_distribution(read_dated_events(spark, data_dir, "source_type"))
    )


def monthly_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly difference between national and international mean tone."""
    return media.monthly_source_divergence(
        read_dated_events(spark, data_dir, "source_type", "event_month")
    )


def approx_outlet_tone_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate tone quartiles per outlet, to compare editorial slant."""
    return media.approx_outlet_tone_quartiles(
        read_serving_events(spark, data_dir, "source_domain")
    )


def approx_weekly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly distinct counts of articles, outlets and actors, to separate broad coverage from repetition."""
    return media.approx_weekly_reach(
        read_serving_events(spark, data_dir, "semaine", "source_domain")
    )
