"""DuckDB reference SQL for the actor queries."""

from pressgauge.queries.inputs_sql import DATED_CTE, PCT_CONFLICT, SERVING_CTE, mode_sql

TOP_ACTORS = f"""
WITH {SERVING_CTE}
SELECT (row_number() OVER (ORDER BY count(*) DESC, actor1name))::INT AS ranking, actor1name, count(*) AS nb_events
FROM events GROUP BY actor1name QUALIFY ranking <= 12
"""

_SAME_ACTOR_CONDITION = "e.actor1name = totals.actor1name"

ACTOR_PROFILES = f"""
WITH {SERVING_CTE}, totals AS (
    SELECT actor1name, count(*) AS nb_events, avg(avgtone) AS tone_moyen, {PCT_CONFLICT} AS pct_conflit
    FROM events GROUP BY actor1name
)
SELECT *, {mode_sql("event_root_label", "events", _SAME_ACTOR_CONDITION)} AS type_dominant,
       {mode_sql("actor2name", "events", _SAME_ACTOR_CONDITION)} AS cible_principale,
       {mode_sql("actiongeo_fullname", "events", _SAME_ACTOR_CONDITION)} AS lieu_principal
FROM totals
"""

_PAIRS_CTE = f"""{SERVING_CTE}, pairs AS (
    SELECT actor1name, actor2name, count(*) AS interactions, avg(avgtone) AS tone_moyen,
           avg(goldsteinscale) AS goldstein_moyen, {PCT_CONFLICT} AS pct_conflit
    FROM events GROUP BY actor1name, actor2name
)"""

ACTOR_PAIRS = f"WITH {_PAIRS_CTE} SELECT * FROM pairs WHERE interactions >= 5"

TOP_RELATIONS = f"""
WITH {_PAIRS_CTE}, ranked AS (
    SELECT (row_number() OVER (ORDER BY interactions DESC, actor1name, actor2name))::INT AS ranking,
           actor1name, actor2name, actor1name || '  >  ' || actor2name AS paire, interactions, tone_moyen, pct_conflit,
           CASE WHEN tone_moyen < -2 THEN 'Relation tendue' WHEN tone_moyen > 2 THEN 'Cooperation'
                WHEN tone_moyen IS NOT NULL THEN 'Relation neutre' END AS nature
    FROM pairs WHERE interactions >= 3 QUALIFY ranking <= 15
)
SELECT *, ranking IS NOT DISTINCT FROM (SELECT min(ranking) FROM ranked WHERE tone_moyen < -2) AS most_tense
FROM ranked
"""

FOREIGN_COUNTRIES = f"""
WITH {SERVING_CTE},
sides AS (SELECT actor1countrycode AS pays FROM events UNION ALL SELECT actor2countrycode FROM events)
SELECT (row_number() OVER (ORDER BY count(*) DESC, pays))::INT AS ranking, pays, count(*) AS mentions
FROM sides WHERE pays NOT IN ('', 'BEN') GROUP BY pays QUALIFY ranking <= 10
"""

ACTOR_TYPE_CROSSTAB = f"""
WITH {SERVING_CTE}
SELECT coalesce(a.type_label, actor1type1code) AS a1_label, coalesce(b.type_label, actor2type1code) AS a2_label,
       count(*) AS nb_events, avg(avgtone) AS tone_moyen
FROM events
LEFT JOIN actor_types a ON a.type_code = actor1type1code
LEFT JOIN actor_types b ON b.type_code = actor2type1code
WHERE actor1type1code <> '' AND actor2type1code <> '' GROUP BY ALL
"""

_FREQUENT_TYPES_CTE = f"""{DATED_CTE}, typed AS (
    SELECT globaleventid, actor1type1code, actor2type1code, avgtone FROM events
    WHERE actor1type1code IS NOT NULL AND actor2type1code IS NOT NULL AND avgtone IS NOT NULL
), top_types AS (
    SELECT (row_number() OVER (ORDER BY count(*) DESC, type_code))::INT AS ranking, type_code, count(*) AS mentions
    FROM (SELECT actor1type1code AS type_code FROM typed UNION ALL SELECT actor2type1code FROM typed)
    GROUP BY type_code QUALIFY ranking <= 10
), frequent AS (
    SELECT * FROM typed
    WHERE actor1type1code IN (SELECT type_code FROM top_types) AND actor2type1code IN (SELECT type_code FROM top_types)
)"""

TOP_ACTOR_TYPES = f"WITH {_FREQUENT_TYPES_CTE} SELECT * FROM top_types"

FREQUENT_TYPE_EVENTS = f"WITH {_FREQUENT_TYPES_CTE} SELECT * FROM frequent"

ACTOR_TYPE_TONE_MATRIX = f"""
WITH {_FREQUENT_TYPES_CTE}, grid AS (
    SELECT actor1type1code, unnest((SELECT list(DISTINCT actor2type1code) FROM frequent)) AS actor2type1code
    FROM frequent GROUP BY actor1type1code
)
SELECT actor1type1code, actor2type1code, count(avgtone) AS nb_events, avg(avgtone) AS avg_tone
FROM grid LEFT JOIN frequent USING (actor1type1code, actor2type1code) GROUP BY ALL
"""

ACTOR_GRAPH_EDGES = f"""
WITH {DATED_CTE}, heaviest AS (
    SELECT least(actor1name, actor2name) AS actor_a, greatest(actor1name, actor2name) AS actor_b,
           count(*) AS weight, avg(avgtone) AS avg_tone,
           row_number() OVER (ORDER BY count(*) DESC, actor1name, actor2name) AS place
    FROM events GROUP BY actor1name, actor2name QUALIFY place <= 30
)
SELECT * EXCLUDE (place) FROM heaviest QUALIFY place = max(place) OVER (PARTITION BY actor_a, actor_b)
"""

ACTOR_DEGREE = f"""
SELECT actor, count(*) AS degree FROM (SELECT unnest([actor_a, actor_b]) AS actor FROM ({ACTOR_GRAPH_EDGES}))
GROUP BY actor
"""

ACTOR_COMPONENTS = f"""
WITH RECURSIVE {DATED_CTE}, edges AS (
    SELECT DISTINCT least(actor1name, actor2name) AS a, greatest(actor1name, actor2name) AS b
    FROM events WHERE actor1name NOT IN ('UNKNOWN', '') AND actor2name NOT IN ('UNKNOWN', '')
), ends AS MATERIALIZED (
    SELECT a AS actor, b AS neighbour FROM edges UNION ALL SELECT b, a FROM edges
), smallest(actor, component) USING KEY (actor) AS (
    SELECT DISTINCT actor, actor FROM ends
    UNION ALL
    SELECT ends.neighbour, min(changed.component)
    FROM smallest changed JOIN ends USING (actor) JOIN recurring.smallest known ON known.actor = ends.neighbour
    WHERE changed.component < known.component GROUP BY ends.neighbour
)
SELECT actor, degree, component, count(*) OVER (PARTITION BY component) AS component_size
FROM smallest JOIN (SELECT actor, count(*) AS degree FROM ends GROUP BY actor) USING (actor)
"""
