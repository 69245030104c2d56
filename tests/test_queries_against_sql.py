"""Every query with an exact result matches its DuckDB reference SQL on sample, edge-case and empty datasets."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from pressgauge.queries import (
    actors,
    actors_sql,
    geography,
    geography_sql,
    layers,
    layers_sql,
    learning,
    learning_sql,
    media,
    media_sql,
    overview,
    overview_sql,
    reports,
    reports_sql,
    signals,
    signals_sql,
    streams,
    streams_sql,
)
from tests.comparing import assert_same_rows, run_sql

STATEMENTS = {
    layers.scan_events: layers_sql.EXTRACTED_EVENTS,
    layers.extract_bronze: layers_sql.EXTRACTED_EVENTS,
    layers.clean_silver: layers_sql.CLEAN_SILVER,
    layers.enrich_gold: layers_sql.ENRICH_GOLD,
    layers.run_layers: layers_sql.GOLD_SUMMARY,
    layers.quality_audit: layers_sql.QUALITY_AUDIT,
    layers.classify_sources: layers_sql.CLASSIFY_SOURCES,
    layers.variant_labels: layers_sql.VARIANT_LABELS,
    layers.serving_view: layers_sql.SERVING_VIEW,
    layers.event_day_view: layers_sql.EVENT_DAY_VIEW,
    layers.merge_late_events: layers_sql.MERGED_SILVER,
    layers.extend_gold: layers_sql.EXTENDED_GOLD_SUMMARY,
    layers.refresh_monthly_summary: layers_sql.REFRESHED_MONTHLY_SUMMARY,
    layers.catch_up_layers: layers_sql.CAUGHT_UP_GOLD,
    layers.reword_gold: layers_sql.WORDING_CHANGES,
    layers.quarantine_events: layers_sql.QUARANTINED_DELIVERIES,
    overview.dataset_summary: overview_sql.DATASET_SUMMARY,
    overview.headline_kpis: overview_sql.HEADLINE_KPIS,
    overview.value_distribution: overview_sql.VALUE_DISTRIBUTION,
    overview.top_events: overview_sql.TOP_EVENTS,
    overview.monthly_summary: overview_sql.MONTHLY_SUMMARY,
    overview.monthly_quad_counts: overview_sql.MONTHLY_QUAD_COUNTS,
    overview.quad_month_matrix: overview_sql.QUAD_MONTH_MATRIX,
    overview.monthly_sentiment_share: overview_sql.MONTHLY_SENTIMENT_SHARE,
    overview.filter_events: overview_sql.FILTER_EVENTS,
    overview.filter_options: overview_sql.FILTER_OPTIONS,
    overview.event_explorer: overview_sql.EVENT_EXPLORER,
    overview.reporting_lag: overview_sql.REPORTING_LAG,
    overview.monthly_stability: overview_sql.MONTHLY_STABILITY,
    overview.hidden_tensions: overview_sql.HIDDEN_TENSIONS,
    overview.stability_change: overview_sql.STABILITY_CHANGE,
    overview.country_stability_change: overview_sql.COUNTRY_STABILITY_CHANGE,
    overview.product_score: overview_sql.PRODUCT_SCORE,
    overview.current_product_score: overview_sql.CURRENT_PRODUCT_SCORE,
    overview.monthly_product_score: overview_sql.MONTHLY_PRODUCT_SCORE,
    signals.weekly_profile: signals_sql.WEEKLY_PROFILE,
    signals.weekly_anomalies: signals_sql.WEEKLY_ANOMALIES,
    signals.peak_week: signals_sql.PEAK_WEEK,
    signals.alert_feed: signals_sql.ALERT_FEED,
    signals.alert_counts: signals_sql.ALERT_COUNTS,
    signals.filtered_alert_feed: signals_sql.FILTERED_ALERT_FEED,
    signals.daily_profile: signals_sql.DAILY_PROFILE,
    signals.daily_anomalies: signals_sql.DAILY_ANOMALIES,
    signals.top_daily_peaks: signals_sql.TOP_DAILY_PEAKS,
    signals.weak_signal: signals_sql.WEAK_SIGNAL,
    signals.backtest_early_warning: signals_sql.REPLAYED_WARNINGS,
    signals.country_weekly_anomalies: signals_sql.COUNTRY_WEEKLY_ANOMALIES,
    signals.country_alert_feed: signals_sql.COUNTRY_ALERT_FEED,
    signals.country_weak_signals: signals_sql.COUNTRY_WEAK_SIGNALS,
    signals.country_warning_reliability: signals_sql.COUNTRY_WARNING_RELIABILITY,
    actors.top_actors: actors_sql.TOP_ACTORS,
    actors.actor_profiles: actors_sql.ACTOR_PROFILES,
    actors.actor_pairs: actors_sql.ACTOR_PAIRS,
    actors.top_relations: actors_sql.TOP_RELATIONS,
    actors.foreign_countries: actors_sql.FOREIGN_COUNTRIES,
    actors.actor_type_crosstab: actors_sql.ACTOR_TYPE_CROSSTAB,
    actors.top_actor_types: actors_sql.TOP_ACTOR_TYPES,
    actors.frequent_type_events: actors_sql.FREQUENT_TYPE_EVENTS,
    actors.actor_type_tone_matrix: actors_sql.ACTOR_TYPE_TONE_MATRIX,
    actors.actor_graph_edges: actors_sql.ACTOR_GRAPH_EDGES,
    actors.actor_degree: actors_sql.ACTOR_DEGREE,
    actors.actor_components: actors_sql.ACTOR_COMPONENTS,
    media.tone_by_source: media_sql.TONE_BY_SOURCE,
    media.source_tone_gap: media_sql.SOURCE_TONE_GAP,
    media.tone_by_language: media_sql.TONE_BY_LANGUAGE,
    media.source_bias: media_sql.SOURCE_BIAS,
    media.source_summary: media_sql.SOURCE_SUMMARY,
    media.tone_box_stats: media_sql.TONE_BOX_STATS,
    media.monthly_source_divergence: media_sql.MONTHLY_SOURCE_DIVERGENCE,
    geography.zone_stats: geography_sql.ZONE_STATS,
    geography.zone_extremes: geography_sql.ZONE_EXTREMES,
    geography.zone_monthly_tone: geography_sql.ZONE_MONTHLY_TONE,
    geography.map_points: geography_sql.MAP_POINTS,
    geography.tension_index: geography_sql.TENSION_INDEX,
    geography.zone_tension: geography_sql.ZONE_TENSION,
    geography.tension_grid: geography_sql.TENSION_GRID,
    reports.signals_page: reports_sql.SIGNALS_FINDINGS,
    reports.influence_page: actors_sql.TOP_RELATIONS,
    reports.media_geo_page: geography_sql.ZONE_EXTREMES,
    reports.alert_page: reports_sql.ALERT_PAGE_COUNTS,
    reports.export_events_csv: reports_sql.EXPORTED_EVENTS,
    reports.exploration_report: reports_sql.EXPLORATION_REPORT,
    reports.publish_dashboard_cube: reports_sql.DASHBOARD_CUBE,
    learning.read_training_csv: learning_sql.TRAINING_RECORDS,
    learning.training_set: learning_sql.TRAINING_SET,
    learning.gold_training_set: learning_sql.GOLD_TRAINING_SET,
    learning.ordinal_encode: learning_sql.ORDINAL_CODES,
    learning.class_weights: learning_sql.CLASS_WEIGHTS,
    learning.standardize_features: learning_sql.STANDARDIZED_FEATURES,
    streams.stream_gold_events: streams_sql.GOLD_EVENTS,
    streams.stream_weekly_alerts: streams_sql.WEEKLY_ALERTS,
    streams.stream_country_daily_volume: streams_sql.COUNTRY_DAILY_VOLUME,
    streams.stream_feed_quality: streams_sql.FEED_QUALITY,
}


@pytest.fixture(scope="module")
def folders(data_dir, awkward_dir, empty_dir) -> dict[str, str]:
    return {"given": data_dir, "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders) -> Iterator[dict[tuple, Future]]:
    """Submit the selected cases to a thread pool up front; run serially, these small queries leave most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_query(query, tables):
        return query(spark, folders[tables]).toArrow()

    pool = ThreadPoolExecutor(5)
    yield {
        (case["query"], case["tables"]): pool.submit(run_query, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["given", "awkward", "empty"])
@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(query, tables, results, folders):
    assert_same_rows(
        results[query, tables].result(), run_sql(STATEMENTS[query], folders[tables])
    )
