"""DuckDB reference SQL for the exact (non-approximate) media queries."""

from pressgauge.queries.inputs_sql import DATED_CTE, SERVING_CTE

_TONE_AGGREGATES = "count(*) AS nb_events, avg(avgtone) AS tone_moyen"
_NATIONAL_FILTER = "FILTER (source_type = 'Nationale')"
_INTERNATIONAL_FILTER = "FILTER (source_type = 'Internationale')"

TONE_BY_SOURCE = f"WITH {SERVING_CTE} SELECT source_type, {_TONE_AGGREGATES} FROM events GROUP BY source_type"

SOURCE_TONE_GAP = f"""
WITH {SERVING_CTE}
SELECT count(*) {_NATIONAL_FILTER} AS national_events, count(*) {_INTERNATIONAL_FILTER} AS international_events,
       avg(avgtone) {_NATIONAL_FILTER} AS national_tone, avg(avgtone) {_INTERNATIONAL_FILTER} AS international_tone,
       abs(national_tone - international_tone) AS gap, gap > 0.5 AS notable,
       CASE WHEN gap IS NOT NULL THEN if(international_tone < national_tone, 'plus negative', 'plus positive') END
           AS direction
FROM events
"""

TONE_BY_LANGUAGE = f"""
WITH {SERVING_CTE} SELECT media_lang_group, {_TONE_AGGREGATES} FROM events GROUP BY media_lang_group HAVING count(*) >= 10
"""

SOURCE_BIAS = f"WITH {SERVING_CTE} SELECT source_type, pilier, {_TONE_AGGREGATES} FROM events GROUP BY source_type, pilier"

SOURCE_SUMMARY = f"""
WITH {DATED_CTE}
SELECT source_type, avg(avgtone) AS avg_tone, median(avgtone) AS median_tone,
       sum(numarticles)::BIGINT AS nb_articles, count(*) AS nb_events
FROM events GROUP BY source_type
"""

TONE_BOX_STATS = f"""
WITH {DATED_CTE}, boxes AS (
    SELECT source_type, quantile_cont(avgtone, 0.25) AS q1, median(avgtone) AS median_tone,
           quantile_cont(avgtone, 0.75) AS q3
    FROM events GROUP BY source_type
), tones AS (
    SELECT boxes.*, avgtone, avgtone BETWEEN q1 - 1.5e0 * (q3 - q1) AND q3 + 1.5e0 * (q3 - q1) AS inside
    FROM events JOIN boxes USING (source_type) WHERE avgtone IS NOT NULL
)
SELECT source_type, count(*) AS nb_toned, q1, median_tone, q3, min(avgtone) FILTER (inside) AS whisker_low,
       max(avgtone) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS nb_outliers
FROM tones GROUP BY ALL
"""

MONTHLY_SOURCE_DIVERGENCE = f"""
WITH {DATED_CTE}
SELECT event_month, avg(avgtone) {_NATIONAL_FILTER} AS nationale, avg(avgtone) {_INTERNATIONAL_FILTER} AS internationale,
       nationale - internationale AS ecart
FROM events GROUP BY event_month
"""
