"""DuckDB SQL equivalents of the overview and stability queries."""

from pressgauge.queries.inputs_sql import (
    DATED_CTE,
    GOLD_CTE,
    SERVING_CTE,
    WATCH_LIST_FILTER,
    WATCH_LIST_CTE,
    WORLD_CTE,
    quad_class_label_sql,
)

_STABILITY_STATUS = """CASE WHEN avg_stability > 60 THEN 'Situation stable' WHEN avg_stability > 40 THEN 'Vigilance requise'
    WHEN avg_stability <= 40 THEN 'Situation critique' END AS stability_status"""

_STABILITY_CHANGE_COLUMNS = """CASE WHEN first_month < last_month THEN abs(last_stability - first_stability) END AS stability_change,
    CASE WHEN stability_change IS NOT NULL THEN if(last_stability > first_stability, 'progresse', 'recule') END
        AS direction"""

_FIRST_LAST_AGGREGATES = """min(mois) AS first_month, max(mois) AS last_month,
    first(stability ORDER BY mois) AS first_stability, last(stability ORDER BY mois) AS last_stability"""

DATASET_SUMMARY = f"""
WITH {GOLD_CTE}
SELECT count(*) AS nb_events, min(event_date)::DATE AS first_day, max(event_date)::DATE AS last_day,
       avg(goldsteinscale) AS goldstein_mean, avg(avgtone) AS tone_mean, count(*) FILTER (has_geo) AS geo_events
FROM gold
"""

HEADLINE_KPIS = f"""
WITH {SERVING_CTE}
SELECT count(*) AS nb_events, avg(avgtone) AS avg_tone, avg(stability_index) AS avg_stability, {_STABILITY_STATUS},
       count(*) FILTER (avgtone < -2) AS negative_events,
       100e0 * negative_events / nullif(nb_events, 0) AS pct_negative,
       avg_tone < 0 AS tone_is_negative, pct_negative > 50 AS mostly_negative
FROM events
"""

VALUE_DISTRIBUTION = f"""
WITH {SERVING_CTE}, items AS (
    SELECT 'pilier' AS dimension, pilier AS item FROM events
    UNION ALL SELECT 'sentiment_proxy', sentiment_proxy FROM events
    UNION ALL SELECT 'source_type', source_type FROM events
)
SELECT dimension, item, count(*) AS nb_events, 100e0 * count(*) / (SELECT count(*) FROM events) AS pct
FROM items GROUP BY dimension, item
"""

TOP_EVENTS = f"""
WITH {GOLD_CTE}
SELECT (row_number() OVER (ORDER BY numarticles DESC, globaleventid))::INT AS ranking, globaleventid, event_date,
       eventrootcode, actor1name, actor2name, goldsteinscale, avgtone, numarticles, actiongeo_fullname, sourceurl
FROM gold QUALIFY ranking <= 10
"""

MONTHLY_SUMMARY = f"""
WITH {GOLD_CTE}
SELECT period, avg(goldsteinscale) AS goldstein_mean, avg(avgtone) AS tone_mean,
       sum(numarticles)::BIGINT AS articles_total, sum(nummentions)::BIGINT AS mentions_total, count(*) AS event_count
FROM gold GROUP BY period
"""

MONTHLY_QUAD_COUNTS = f"WITH {SERVING_CTE} SELECT mois, quad_class_label, count(*) AS nb_events FROM events GROUP BY ALL"

QUAD_MONTH_MATRIX = f"""
WITH {DATED_CTE},
cells AS (SELECT {quad_class_label_sql("Autre")} AS label, event_month, count(*) AS n FROM events GROUP BY ALL),
grid AS (SELECT unnest((SELECT list(DISTINCT label) FROM cells)) AS label, event_month FROM cells GROUP BY event_month)
SELECT label AS quad_class_label, event_month, coalesce(n, 0) AS nb_events
FROM grid LEFT JOIN cells USING (label, event_month)
"""

MONTHLY_SENTIMENT_SHARE = f"""
WITH {SERVING_CTE}
SELECT mois, sentiment_proxy, count(*) AS nb_events,
       round_even(100e0 * count(*) / sum(count(*)) OVER (PARTITION BY mois), 1) AS pct
FROM events GROUP BY mois, sentiment_proxy
"""

FILTER_EVENTS = f"WITH {WATCH_LIST_CTE} SELECT globaleventid, event_date, pilier, sentiment_proxy, avgtone FROM events"

FILTER_OPTIONS = f"""
WITH {SERVING_CTE}
SELECT min(event_date)::DATE AS first_day, max(event_date)::DATE AS last_day,
       coalesce(list(DISTINCT pilier ORDER BY pilier), []) AS piliers,
       coalesce(list(DISTINCT sentiment_proxy ORDER BY sentiment_proxy), []) AS sentiments,
       count(*) AS total_events, count(*) FILTER ({WATCH_LIST_FILTER}) AS selected_events
FROM events
"""

EVENT_EXPLORER = f"""
WITH {SERVING_CTE}
SELECT event_date, actor1name AS acteur_1, actor2name AS acteur_2, event_root_label AS event_type,
       quad_class_label AS categorie, pilier, round_even(avgtone, 2) AS ton, round_even(goldsteinscale, 2) AS goldstein,
       actiongeo_fullname AS lieu, source_domain
FROM events
"""

REPORTING_LAG = f"""
WITH {DATED_CTE},
lags AS (SELECT (event_date::DATE - event_day)::INT AS lag_days, count(*) AS nb_events FROM events GROUP BY 1)
SELECT *, 100e0 * sum(nb_events) OVER (ORDER BY lag_days) / sum(nb_events) OVER () AS pct_recorded FROM lags
"""

HIDDEN_TENSIONS = f"""
WITH {SERVING_CTE}
SELECT mois, pilier, count(t) AS nb_toned, count(*) FILTER (g - t > 40) AS covered_harshly,
       count(*) FILTER (t - g > 40) AS covered_kindly,
       100e0 * (covered_harshly + covered_kindly) / nullif(nb_toned, 0) AS pct_penalised
FROM events GROUP BY mois, pilier
"""

MONTHLY_STABILITY = f"""
WITH {SERVING_CTE}
SELECT mois, avg(goldsteinscale) AS goldstein, avg(avgtone) AS tone, avg(stability_index) AS stability,
       abs(goldstein - tone) AS gap
FROM events GROUP BY mois
"""

STABILITY_CHANGE = f"SELECT *, {_STABILITY_CHANGE_COLUMNS} FROM (SELECT {_FIRST_LAST_AGGREGATES} FROM ({MONTHLY_STABILITY}) HAVING count(*) > 1)"

COUNTRY_STABILITY_CHANGE = f"""
WITH {WORLD_CTE},
yearly AS (SELECT * FROM events WHERE eventyear = 2025),
overall AS (SELECT country, count(*) AS nb_events, avg(stability_index) AS avg_stability FROM yearly GROUP BY country),
months AS (SELECT country, mois, avg(stability_index) AS stability FROM yearly GROUP BY country, mois),
ends AS (SELECT country, {_FIRST_LAST_AGGREGATES} FROM months GROUP BY country)
SELECT overall.*, {_STABILITY_STATUS}, ends.* EXCLUDE (country), {_STABILITY_CHANGE_COLUMNS} FROM overall JOIN ends USING (country)
"""

_SCORED_CTE = f"""{DATED_CTE}, products AS (SELECT *, goldsteinscale * avgtone AS p FROM events),
scored AS (
    SELECT *, 100 * (p - min(p) OVER ()) / nullif(max(p) OVER () - min(p) OVER (), 0) AS score FROM products
)"""

PRODUCT_SCORE = f"WITH {_SCORED_CTE} SELECT globaleventid, p AS product_raw, score AS product_score FROM scored"

CURRENT_PRODUCT_SCORE = f"""
WITH {_SCORED_CTE}
SELECT max(event_day) AS latest_day, count(*) AS nb_events, avg(score) AS current_score,
       CASE WHEN current_score < 20 THEN 'Critique' WHEN current_score < 40 THEN 'Instable'
            WHEN current_score < 60 THEN 'Fragile' WHEN current_score < 80 THEN 'Stable'
            WHEN current_score >= 80 THEN 'Très stable' END AS current_label
FROM scored WHERE event_day >= (SELECT max(event_day) FROM scored) - 30
"""

MONTHLY_PRODUCT_SCORE = f"""
WITH {_SCORED_CTE}
SELECT event_month, avg(score) AS product_score, avg(avgtone) AS avg_tone, avg(goldsteinscale) AS avg_goldstein,
       count(*) AS nb_events
FROM scored GROUP BY event_month
"""
