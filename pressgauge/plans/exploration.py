"""Build the exploratory analysis tables from stored Gold, using the date each event occurred."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressgauge.execution import run_concurrently
from pressgauge.operators import (
    actors,
    enrichment,
    geography,
    media,
    overview,
    signals,
    stability,
)
from pressgauge.plans.publishing import publish
from pressgauge.sources.codebook import DEFAULT_CODEBOOK, Codebook


def exploration_report(
    gold: DataFrame, output: str, codebook: Codebook = DEFAULT_CODEBOOK
) -> DataFrame:
    """Overwrite the fourteen result tables under ``output``.

    Returns each table's row count, along with the input's event count and date range.
    """
    events = enrichment.event_day_view(gold, codebook)
    aggregates, quantiles = run_concurrently(
        gold.sparkSession,
        lambda: _publish_aggregates(events, output),
        lambda: _publish_quantiles(events, output),
    )
    published = aggregates | quantiles

    row_counts = [
        published[name].agg(
            F.lit(name).alias("report_table"), F.count("*").alias("nb_rows")
        )
        for name in published
    ]
    input_stats = F.struct(
        F.zeroifnull(F.sum("nb_events")).alias("input_events"),
        F.min("event_day").alias("first_day"),
        F.max("event_day").alias("last_day"),
    )
    report = reduce(DataFrame.union, row_counts).withColumn(
        "input", published["daily_anomalies"].agg(input_stats).scalar()
    )
    return report.select("report_table", "nb_rows", "input.*")


def _publish_aggregates(events: DataFrame, output: str) -> dict[str, DataFrame]:
    """Publish the tables that scan the events, then the tables derived from those results."""
    base_tables = {
        "daily_anomalies": signals.daily_anomalies(events),
        "current_product_score": stability.current_product_score(events),
        "monthly_product_score": stability.monthly_product_score(events),
        "quad_month_matrix": overview.quad_month_matrix(events),
        "actor_type_tone_matrix": actors.actor_type_tone_matrix(events),
        "actor_graph_edges": actors.actor_graph_edges(events),
        "monthly_source_divergence": media.monthly_source_divergence(events),
        "zone_tension": geography.zone_tension(events),
        "tension_index": geography.tension_index(events),
    }
    published = publish(base_tables, output)
    derived_tables = {
        "top_daily_peaks": signals.top_daily_peaks(published["daily_anomalies"]),
        "weak_signal": signals.weak_signal(published["daily_anomalies"]),
        "actor_degree": actors.actor_degree(published["actor_graph_edges"]),
    }
    return published | publish(derived_tables, output)


def _publish_quantiles(events: DataFrame, output: str) -> dict[str, DataFrame]:
    """Publish the two quantile tables, which share one ranked tone distribution."""
    tones = media.tone_distribution(events)
    tables = {
        "tone_box_stats": media.tone_box_stats(tones),
        "source_summary": media.source_summary(tones),
    }
    return publish(tables, output)
