"""DuckDB reference SQL for the geography queries."""

from pressgauge.queries.inputs_sql import DATED_CTE, PCT_CONFLICT, SERVING_CTE

ZONE_STATS = f"""
WITH {SERVING_CTE}
SELECT macro_zone, instr('LSCN', macro_zone[1])::INT AS zone_order, count(*) AS nb_events, avg(avgtone) AS tone_moyen,
       avg(goldsteinscale) AS goldstein_moyen, avg(stability_index) AS stability_moyen, {PCT_CONFLICT} AS pct_conflit,
       100e0 * count(*) FILTER (avgtone < -2) / count(*) AS pct_negatif,
       CASE WHEN pct_conflit > 40 THEN 'Eleve' WHEN pct_conflit > 25 THEN 'Modere' ELSE 'Faible' END AS tension
FROM events WHERE actiongeo_lat IS NOT NULL GROUP BY macro_zone
"""

ZONE_EXTREMES = f"""
WITH zones AS ({ZONE_STATS})
SELECT extreme, macro_zone, pct_conflit, tone_moyen, stability_moyen FROM (
    (SELECT 'highest' AS extreme, * FROM zones ORDER BY pct_conflit DESC, zone_order LIMIT 1)
    UNION ALL (SELECT 'lowest', * FROM zones ORDER BY pct_conflit, zone_order LIMIT 1)
)
"""

ZONE_MONTHLY_TONE = f"""
WITH {SERVING_CTE}
SELECT mois, macro_zone, avg(avgtone) AS tone_moyen FROM events WHERE actiongeo_lat IS NOT NULL GROUP BY ALL
"""

MAP_POINTS = f"""
WITH {SERVING_CTE}
SELECT globaleventid, actiongeo_lat, actiongeo_long, macro_zone, actiongeo_fullname, pilier, avgtone, event_date,
       actor1name
FROM events WHERE actiongeo_lat IS NOT NULL AND actiongeo_long IS NOT NULL ORDER BY ingest_seq LIMIT 5000
"""

_POINTS_CTE = f"""{DATED_CTE}, located AS (
    SELECT *, -goldsteinscale - coalesce(avgtone, 0) AS r,
           CASE WHEN actiongeo_lat >= 10 THEN 'Nord' WHEN actiongeo_lat >= 7.5 THEN 'Centre' ELSE 'Sud' END AS lat_zone
    FROM events WHERE actiongeo_lat IS NOT NULL AND actiongeo_long IS NOT NULL
), points AS (
    SELECT *, 100 * (r - min(r) OVER ()) / nullif(max(r) OVER () - min(r) OVER (), 0) AS tension FROM located
)"""

TENSION_INDEX = f"""
WITH {_POINTS_CTE}
SELECT globaleventid, actiongeo_lat, actiongeo_long, lat_zone, r AS tension_raw, tension AS tension_index FROM points
"""

ZONE_TENSION = f"""
WITH {_POINTS_CTE}
SELECT lat_zone, count(*) AS nb_events, count(*) / max(count(*)) OVER () AS relative_size,
       avg(tension) AS tension_index, avg(avgtone) AS avg_tone, avg(goldsteinscale) AS avg_goldstein,
       avg(actiongeo_lat) AS lat, avg(actiongeo_long) AS lon,
       CASE WHEN tension_index < 25 THEN 'Faible' WHEN tension_index < 50 THEN 'Modéré'
            WHEN tension_index < 75 THEN 'Élevé' WHEN tension_index >= 75 THEN 'Très élevé' END AS tension_level
FROM points GROUP BY lat_zone
"""

TENSION_GRID = f"""
WITH {_POINTS_CTE}
SELECT floor(actiongeo_lat * 4)::BIGINT AS cell_lat, floor(actiongeo_long * 4)::BIGINT AS cell_lon,
       count(*) AS nb_events, sum(tension) AS tension_sum, avg(tension) AS tension_mean
FROM points WHERE has_geo GROUP BY ALL
"""
