"""DuckDB SQL equivalents of the results returned by the publishing jobs."""

from pressgauge.queries import (
    actors_sql,
    geography_sql,
    media_sql,
    overview_sql,
    signals_sql,
)
from pressgauge.queries.inputs_sql import DATED_CTE, SERVING_CTE

SIGNALS_FINDINGS = f"""
SELECT peak.*, change.* FROM (SELECT 1)
LEFT JOIN ({signals_sql.PEAK_WEEK}) peak ON true
LEFT JOIN ({overview_sql.STABILITY_CHANGE}) change ON true
"""

ALERT_PAGE_COUNTS = f"""
SELECT *, (SELECT count(*) FROM ({overview_sql.EVENT_EXPLORER})) AS explorer_rows FROM ({signals_sql.ALERT_COUNTS})
"""

EXPORTED_EVENTS = f"""
SELECT * REPLACE (nullif(acteur_1, '') AS acteur_1, nullif(acteur_2, '') AS acteur_2,
                  nullif(event_type, '') AS event_type, nullif(lieu, '') AS lieu,
                  nullif(source_domain, '') AS source_domain)
FROM ({overview_sql.EVENT_EXPLORER})
"""

EXPLORATION_TABLES = {
    "daily_anomalies": signals_sql.DAILY_ANOMALIES,
    "top_daily_peaks": signals_sql.TOP_DAILY_PEAKS,
    "weak_signal": signals_sql.WEAK_SIGNAL,
    "current_product_score": overview_sql.CURRENT_PRODUCT_SCORE,
    "monthly_product_score": overview_sql.MONTHLY_PRODUCT_SCORE,
    "quad_month_matrix": overview_sql.QUAD_MONTH_MATRIX,
    "actor_type_tone_matrix": actors_sql.ACTOR_TYPE_TONE_MATRIX,
    "actor_graph_edges": actors_sql.ACTOR_GRAPH_EDGES,
    "actor_degree": actors_sql.ACTOR_DEGREE,
    "tone_box_stats": media_sql.TONE_BOX_STATS,
    "source_summary": media_sql.SOURCE_SUMMARY,
    "monthly_source_divergence": media_sql.MONTHLY_SOURCE_DIVERGENCE,
    "zone_tension": geography_sql.ZONE_TENSION,
    "tension_index": geography_sql.TENSION_INDEX,
}

_TABLE_SIZES = " UNION ALL ".join(
    f"SELECT '{name}' AS report_table, count(*) AS nb_rows FROM ({sql})"
    for name, sql in EXPLORATION_TABLES.items()
)

EXPLORATION_REPORT = f"""
SELECT * FROM ({_TABLE_SIZES}) LEFT JOIN (
    WITH {DATED_CTE} SELECT count(*) AS input_events, min(event_day) AS first_day, max(event_day) AS last_day FROM events
) ON true
"""

_CUBE_SLICES = " UNION ALL ".join(
    f"""SELECT event_date::DATE AS added_day, pilier, sentiment_proxy, '{dimension}' AS dimension, {dimension} AS item,
       count(*) AS nb_events, count(*) FILTER (quadclass IN (3, 4)) AS conflict_events, count(avgtone) AS toned_events,
       sum(goldsteinscale) AS goldstein_sum, coalesce(sum(avgtone), 0) AS tone_sum,
       coalesce(sum(stability_index), 0) AS stability_sum
FROM (SELECT *, 'all' AS total FROM events) GROUP BY ALL"""
    for dimension in (
        "total",
        "quad_class_label",
        "macro_zone",
        "source_type",
        "media_lang_group",
    )
)

DASHBOARD_CUBE = f"WITH {SERVING_CTE} {_CUBE_SLICES}"
