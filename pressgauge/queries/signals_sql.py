"""DuckDB SQL equivalents of the signal queries. Home-country queries reuse the per-country SQL with a constant key."""

from pressgauge.queries.inputs_sql import (
    DATED_CTE,
    PCT_CONFLICT,
    SERVING_CTE,
    WATCH_LIST_CTE,
    WORLD_CTE,
    mode_sql,
)

_DAILY_ALERT_LEVEL = """CASE WHEN lead >= 4 * spread THEN 'ALERTE' WHEN lead >= spread THEN 'SURVEILLANCE'
    WHEN lead < spread THEN 'NORMAL' END"""


def _build_z_score_cte(table: str, volume_column: str) -> str:
    """Build the ``rated`` CTE, adding the z-score ``z`` and ``z * abs(z)`` as the integer ratio ``lead / spread``."""
    return f"""moments AS (
    SELECT *, count(*) OVER own AS n, sum({volume_column}) OVER own AS total,
           sum({volume_column}::HUGEINT * {volume_column}) OVER own AS squares,
           avg({volume_column}) OVER own AS mean, stddev_samp({volume_column}) OVER own AS deviation
    FROM {table} WINDOW own AS (PARTITION BY country)
), rated AS (
    SELECT *, (n * {volume_column} - total) * abs(n * {volume_column} - total) * (n - 1) AS lead,
           nullif(n * (n * squares - total * total), 0) AS spread,
           CASE WHEN spread IS NOT NULL THEN ({volume_column} - mean) / deviation END AS z
    FROM moments
)"""


def _build_weekly_cte(events_cte: str, country_expr: str = "''") -> str:
    return f"""{events_cte}, placed AS (SELECT *, {country_expr} AS place FROM events), profile AS (
    SELECT place AS country, semaine, count(*) AS volume, avg(avgtone) AS tone_moyen,
           avg(goldsteinscale) AS goldstein_moyen, avg(stability_index) AS stability_moyen,
           {PCT_CONFLICT} AS pct_conflit
    FROM placed GROUP BY place, semaine
), {_build_z_score_cte("profile", "volume")}, weeks AS (
    SELECT *, coalesce(z, 0) AS z_score,
           avg(volume) OVER (PARTITION BY country ORDER BY semaine ROWS 3 PRECEDING) AS volume_ma4,
           CASE WHEN lead > 9 * spread THEN 'Alerte' WHEN lead > 4 * spread THEN 'Vigilance'
                WHEN lead < -4 * spread THEN 'Creux inhabituel' ELSE 'Normal' END AS alerte
    FROM rated
)"""


def _build_alert_feed_cte(events_cte: str, country_expr: str = "''") -> str:
    same_week = "e.place = kept.country AND e.semaine = kept.semaine"
    return f"""{_build_weekly_cte(events_cte, country_expr)}, kept AS (
    SELECT *, (row_number() OVER (PARTITION BY country ORDER BY lead DESC, semaine))::INT AS ranking
    FROM weeks WHERE 4 * abs(lead) > 9 * spread QUALIFY ranking <= 10
), feed AS (
    SELECT country, semaine, ranking, volume, z_score, tone_moyen, pct_conflit, alerte,
           {mode_sql("event_root_label", "placed", same_week)} AS type_dominant,
           {mode_sql("actor1name", "placed", same_week)} AS acteur_principal,
           {mode_sql("actiongeo_fullname", "placed", same_week)} AS lieu_principal,
           {mode_sql("pilier", "placed", same_week)} AS pilier
    FROM kept
)"""


def _build_daily_cte(events_cte: str, country_expr: str = "''") -> str:
    return f"""{events_cte}, profile AS (
    SELECT {country_expr} AS country, event_day, sum(numarticles)::BIGINT AS volume_articles, count(*) AS nb_events,
           avg(avgtone) AS avg_tone, avg(goldsteinscale) AS avg_goldstein
    FROM events WHERE event_day IS NOT NULL GROUP BY ALL
), {_build_z_score_cte("profile", "volume_articles")}, days AS (
    SELECT *, avg(volume_articles) OVER (PARTITION BY country ORDER BY event_day ROWS 6 PRECEDING) AS rolling_7j,
           z AS z_score, row_number() OVER (PARTITION BY country ORDER BY event_day DESC) AS age
    FROM rated
), trends AS (
    SELECT country, avg(volume_articles) FILTER (age <= 7) AS last_7d,
           avg(volume_articles) FILTER (age BETWEEN least(n, 14) - 6 AND 14) AS previous_7d
    FROM days GROUP BY country
), latest AS (
    SELECT *, if(previous_7d = 0, 0, 100 * (last_7d - previous_7d) / previous_7d) AS trend_pct,
           {_DAILY_ALERT_LEVEL} AS alert_status
    FROM days JOIN trends USING (country) WHERE age = 1
)"""


def _build_replay_query(events_cte: str, country_expr: str = "''") -> str:
    """Build the backtest query: the early warning as of each recording date, using all events recorded by then."""
    point_in_time_cte = f"""live AS (WITH {events_cte} SELECT *, {country_expr} AS place FROM events WHERE event_day IS NOT NULL),
events AS (
    SELECT live.*, as_of FROM live JOIN (SELECT DISTINCT place, event_date::DATE AS as_of FROM live) recorded
    ON live.place = recorded.place AND event_date::DATE <= as_of
)"""
    return f"""
WITH warned AS (WITH {_build_daily_cte(point_in_time_cte, "struct_pack(place, as_of)")} SELECT * FROM latest),
hindsight AS (WITH {_build_daily_cte(events_cte, country_expr)} SELECT *, {_DAILY_ALERT_LEVEL} AS status FROM days)
SELECT hindsight.country, warned.country.as_of AS as_of, warned.n AS known_days, warned.event_day,
       warned.volume_articles, warned.z_score, trend_pct, alert_status, hindsight.volume_articles AS final_volume,
       hindsight.z_score AS final_z, status AS final_status, alert_status IS DISTINCT FROM status AS revised
FROM warned JOIN hindsight ON warned.country.place = hindsight.country AND warned.event_day = hindsight.event_day
"""


_ROUNDED_FEED = """SELECT * EXCLUDE (country) REPLACE (round_even(z_score, 1) AS z_score,
    round_even(tone_moyen, 2) AS tone_moyen, round_even(pct_conflit, 0) AS pct_conflit) FROM feed"""

WEEKLY_PROFILE = (
    f"WITH {_build_weekly_cte(SERVING_CTE)} SELECT * EXCLUDE (country) FROM profile"
)

WEEKLY_ANOMALIES = f"""
WITH {_build_weekly_cte(SERVING_CTE)}
SELECT semaine, volume, tone_moyen, goldstein_moyen, stability_moyen, pct_conflit, z_score, volume_ma4, alerte
FROM weeks
"""

PEAK_WEEK = f"""
WITH {_build_weekly_cte(SERVING_CTE)}
SELECT semaine AS peak_week, volume AS peak_volume, z_score AS peak_z, volume / mean AS peak_ratio,
       alerte = 'Alerte' AS peak_severe
FROM weeks WHERE alerte IN ('Alerte', 'Vigilance') ORDER BY lead DESC, semaine LIMIT 1
"""

ALERT_FEED = f"""
WITH {_build_alert_feed_cte(SERVING_CTE)}
SELECT *, if(alerte IN ('Alerte', 'Vigilance'), upper(alerte), 'SIGNAL') AS badge,
       CASE WHEN pct_conflit > 50 THEN 'Dominante conflictuelle' WHEN pct_conflit > 30 THEN 'Mixte'
            ELSE 'Dominante cooperative' END AS tension
FROM ({_ROUNDED_FEED})
"""

ALERT_COUNTS = f"""
SELECT count(*) AS nb_periods, count(*) FILTER (alerte = 'Alerte') AS nb_alertes,
       count(*) FILTER (alerte = 'Vigilance') AS nb_vigilances
FROM ({ALERT_FEED})
"""

FILTERED_ALERT_FEED = f"WITH {_build_alert_feed_cte(WATCH_LIST_CTE)} {_ROUNDED_FEED}"

DAILY_PROFILE = (
    f"WITH {_build_daily_cte(DATED_CTE)} SELECT * EXCLUDE (country) FROM profile"
)

DAILY_ANOMALIES = f"""
WITH {_build_daily_cte(DATED_CTE)}
SELECT event_day, volume_articles, nb_events, avg_tone, avg_goldstein, rolling_7j, z_score,
       mean + 2 * deviation AS volume_threshold, coalesce(lead > 4 * spread, false) AS is_anomaly
FROM days
"""

TOP_DAILY_PEAKS = f"""
SELECT (row_number() OVER (ORDER BY volume_articles DESC, event_day))::INT AS ranking,
       event_day, volume_articles, z_score
FROM ({DAILY_ANOMALIES}) WHERE is_anomaly QUALIFY ranking <= 5
"""

WEAK_SIGNAL = f"""
WITH {_build_daily_cte(DATED_CTE)}
SELECT event_day, volume_articles, rolling_7j, z_score, last_7d, previous_7d, trend_pct, alert_status FROM latest
"""

COUNTRY_WEEKLY_ANOMALIES = f"""
WITH {_build_weekly_cte(WORLD_CTE, "country")} SELECT country, semaine, volume, z_score, volume_ma4, alerte FROM weeks
"""

COUNTRY_ALERT_FEED = (
    f"WITH {_build_alert_feed_cte(WORLD_CTE, 'country')} SELECT * FROM feed"
)

COUNTRY_WEAK_SIGNALS = f"""
WITH {_build_daily_cte(WORLD_CTE, "country")}
SELECT country, event_day, volume_articles, z_score, last_7d, previous_7d, trend_pct, alert_status FROM latest
"""

REPLAYED_WARNINGS = (
    f"SELECT * EXCLUDE (country) FROM ({_build_replay_query(DATED_CTE)})"
)

COUNTRY_WARNING_RELIABILITY = f"""
SELECT country, count(*) AS nb_days, count(*) FILTER (revised) AS nb_revised,
       count(*) FILTER (raised AND due) AS confirmed_warnings, count(*) FILTER (raised AND NOT due) AS false_warnings,
       count(*) FILTER (due AND NOT raised) AS missed_warnings,
       100e0 * confirmed_warnings / nullif(count(*) FILTER (raised), 0) AS pct_confirmed,
       100e0 * confirmed_warnings / nullif(count(*) FILTER (due), 0) AS pct_caught
FROM (
    SELECT *, coalesce(alert_status <> 'NORMAL', false) AS raised, coalesce(final_status <> 'NORMAL', false) AS due
    FROM ({_build_replay_query(WORLD_CTE, "country")})
) GROUP BY country
"""
