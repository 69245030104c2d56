"""DuckDB reference SQL for the layer queries."""

from pressgauge.queries.inputs_sql import (
    DATED_CTE,
    EXTRACTED_SUBQUERY,
    GOLD_CTE,
    SERVING_CTE,
    SILVER_CTE,
    gold,
    language_group_sql,
    build_silver_cte,
    week_span_sql,
)
from pressgauge.sources.codebook import ROOT_CODES, SOURCE_MARKERS

EXTRACTED_EVENTS = f"SELECT * FROM {EXTRACTED_SUBQUERY}"

CLEAN_SILVER = f"WITH {SILVER_CTE} SELECT * FROM silver"

ENRICH_GOLD = f"""
WITH {GOLD_CTE}
SELECT globaleventid, pilier, pilier_label, goldstein_label, is_root_event, sentiment_proxy, sentiment_score,
       event_date, period, week_label, source_domain, media_lang_group, has_geo
FROM gold
"""

_SUMMARY_AGGREGATES = """count(*) AS nb_events, 100e0 * count(*) / nullif((SELECT count(*) FROM gold), 0) AS pct,
    min(event_date)::DATE AS first_day, max(event_date)::DATE AS last_day,
    avg(goldsteinscale) AS goldstein_mean, avg(avgtone) AS tone_mean, count(*) FILTER (has_geo) AS geo_events"""

_SUMMARY_SECTIONS = f"""
SELECT 'total' AS section, 'gold' AS item, {_SUMMARY_AGGREGATES} FROM gold
UNION ALL SELECT 'pilier', pilier, {_SUMMARY_AGGREGATES} FROM gold GROUP BY pilier
UNION ALL SELECT 'sentiment', sentiment_proxy, {_SUMMARY_AGGREGATES} FROM gold GROUP BY sentiment_proxy
UNION ALL (
    SELECT 'acteur', actor1name, {_SUMMARY_AGGREGATES} FROM gold GROUP BY actor1name ORDER BY nb_events DESC, actor1name LIMIT 5
)
"""

GOLD_SUMMARY = (
    f"WITH {build_silver_cte(EXTRACTED_SUBQUERY)}, {gold()} {_SUMMARY_SECTIONS}"
)

DEFECT_COUNTS = """count(*) AS rows_in, count(*) FILTER (actor1name IS NULL) AS missing_actor1,
    count(*) FILTER (dateadded IS NULL) AS invalid_dateadded,
    count(*) FILTER (code < 0 OR code > 2000) AS codes_out_of_range, count(*) FILTER (NOT valid) AS rows_rejected"""

QUALITY_AUDIT = f"""
WITH {SILVER_CTE}
SELECT {DEFECT_COUNTS},
       count(*) FILTER (valid) - (SELECT count(*) FROM silver) AS duplicates_removed,
       (SELECT count(*) FROM silver) AS rows_out
FROM silver_typed
"""

CLASSIFY_SOURCES = f"WITH {GOLD_CTE} SELECT globaleventid, source_domain, media_lang_group, source_type FROM gold"

VARIANT_LABELS = f"""
WITH {GOLD_CTE}, named AS (SELECT *, if(source_domain = '', 'inconnu', source_domain) AS first_domain FROM gold)
SELECT globaleventid,
       upper(goldstein_label[1]) || replace(goldstein_label[2:], '_', ' ') AS goldstein_public,
       CASE WHEN avgtone <= -2 THEN 'négatif' WHEN avgtone <= 2 THEN 'neutre' WHEN avgtone > 2 THEN 'positif' END
           AS sentiment_fallback,
       first_domain,
       {language_group_sql("first_domain", "language_first")} AS first_lang_group
FROM named
"""

SERVING_VIEW = f"""
WITH {SERVING_CTE}
SELECT globaleventid, mois, semaine, event_root_label, actor1_type_label, quad_class_label, macro_zone, source_type,
       stability_index
FROM events
"""

EVENT_DAY_VIEW = f"""
WITH {DATED_CTE}
SELECT globaleventid, event_day, event_month, {week_span_sql("event_day")} AS event_week, source_type,
       avgtone, goldsteinscale, numarticles
FROM events
"""

_MERGED_CTE = f"""{SILVER_CTE}, {build_silver_cte("late_events", "late")}, merged AS (
    SELECT *, 'stored' AS origin FROM silver
    UNION ALL SELECT *, 'inserted' FROM late WHERE globaleventid NOT IN (SELECT globaleventid FROM silver)
)"""

MERGED_SILVER = f"""
WITH {_MERGED_CTE}
SELECT globaleventid, dateadded, actor1name, goldsteinscale, avgtone, numarticles, origin FROM merged
"""

EXTENDED_GOLD_SUMMARY = f"WITH {_MERGED_CTE}, {gold('merged')} {_SUMMARY_SECTIONS}"

REFRESHED_MONTHLY_SUMMARY = f"""
WITH {_MERGED_CTE}
SELECT strftime(dateadded, '%Y-%m') AS period, avg(goldsteinscale) AS goldstein_mean, avg(avgtone) AS tone_mean,
       sum(numarticles)::BIGINT AS articles_total, sum(nummentions)::BIGINT AS mentions_total, count(*) AS event_count,
       CASE WHEN bool_and(origin = 'stored') THEN 'kept' WHEN bool_and(origin = 'inserted') THEN 'inserted'
            ELSE 'updated' END AS row_action
FROM merged GROUP BY ALL
"""

MERGED_MONTHLY_TOTALS = f"""
WITH {_MERGED_CTE}
SELECT layer, file_format, strftime(dateadded, '%Y-%m') AS period, count(*) AS nb_events,
       sum(numarticles)::BIGINT AS articles_total
FROM merged, (VALUES ('silver'), ('gold')) layers(layer), (VALUES ('parquet'), ('csv')) formats(file_format)
GROUP BY ALL
"""

_EXTENDED_BRONZE = EXTRACTED_SUBQUERY.replace(" AND partition_date < '2025-12-31'", "")

CAUGHT_UP_GOLD = f"""
WITH {build_silver_cte(EXTRACTED_SUBQUERY, "starting")}, {build_silver_cte(_EXTENDED_BRONZE)}, {gold()}
SELECT globaleventid, gold.ingest_seq, gold.actor1name, gold.numarticles, event_date, pilier_label, media_lang_group,
       bronze_rows,
       CASE WHEN starting.ingest_seq IS NULL THEN 'inserted'
            WHEN starting.ingest_seq <> gold.ingest_seq THEN 'replaced' ELSE 'kept' END AS row_action
FROM gold
JOIN (SELECT globaleventid, count(*) AS bronze_rows FROM silver_typed GROUP BY ALL) USING (globaleventid)
LEFT JOIN starting USING (globaleventid)
"""

QUARANTINED_DELIVERIES = f"""
WITH {SILVER_CTE}
SELECT lost.ingest_seq, globaleventid,
       count(*) - (lost.ingest_seq IS NOT DISTINCT FROM kept.ingest_seq)::INT AS dropped_rows,
       any_value(list_filter([
           if(lost.actor1name IS NULL, 'missing_actor1', NULL),
           if(lost.dateadded IS NULL, 'invalid_dateadded', NULL),
           if(lost.code IS NULL, 'unreadable_code', NULL),
           if(lost.code NOT BETWEEN 0 AND 2000, 'code_out_of_range', NULL),
           if(lost.goldsteinscale IS NULL, 'missing_impact', NULL),
           if(lost.valid, 'duplicate', NULL)
       ], lambda reason: reason IS NOT NULL)) AS reasons,
       kept.ingest_seq AS kept_seq
FROM silver_typed lost LEFT JOIN silver kept USING (globaleventid)
GROUP BY lost.ingest_seq, globaleventid, kept.ingest_seq
HAVING dropped_rows > 0
"""


def _build_values_clause(rows: list[tuple[str, ...]]) -> str:
    return "VALUES " + ", ".join(
        f"({', '.join(f'$${value}$$' for value in row)})" for row in rows
    )


_BUILT_IN_CODES = _build_values_clause(
    [(code, *labels) for code, labels in ROOT_CODES.items()]
)
_BUILT_IN_MARKERS = _build_values_clause(
    [
        ("language", group, marker)
        for group, markers in SOURCE_MARKERS["language"].items()
        for marker in markers
    ]
)

WORDING_CHANGES = f"""
WITH {SILVER_CTE}, built_in AS (
    WITH root_codes(root_code, gold_label, serving_label) AS ({_BUILT_IN_CODES}),
         source_markers(rule_set, media_group, marker) AS ({_BUILT_IN_MARKERS}), {gold()}
    SELECT globaleventid, [pilier_label, media_lang_group] AS old_values FROM gold
), {gold()}, compared AS (
    SELECT period, unnest(['pilier_label', 'media_lang_group']) AS column_name, unnest(old_values) AS old_value,
           unnest([pilier_label, media_lang_group]) AS new_value
    FROM gold JOIN built_in USING (globaleventid)
)
SELECT *, count(*) AS nb_events FROM compared WHERE old_value <> new_value GROUP BY ALL
"""
