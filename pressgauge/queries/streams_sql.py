"""DuckDB batch SQL equivalents of the streaming jobs' results after all input has been processed."""

from pressgauge.queries.inputs_sql import GOLD_CTE, WORLD_CTE, build_silver_cte
from pressgauge.queries.layers_sql import DEFECT_COUNTS
from pressgauge.queries.signals_sql import WEEKLY_ANOMALIES

GOLD_EVENTS = f"""
WITH {GOLD_CTE}
SELECT globaleventid, ingest_seq, actor1name, avgtone, numarticles, event_date, pilier, pilier_label, sentiment_proxy,
       source_domain, media_lang_group, has_geo
FROM gold
"""

WEEKLY_ALERTS = (
    f"SELECT semaine, volume, pct_conflit, z_score, alerte FROM ({WEEKLY_ANOMALIES})"
)

COUNTRY_DAILY_VOLUME = f"""
WITH {WORLD_CTE}
SELECT country, event_day, count(*) AS nb_events, sum(numarticles)::BIGINT AS volume_articles,
       avg(avgtone) AS avg_tone, avg(goldsteinscale) AS avg_goldstein
FROM events WHERE event_day IS NOT NULL GROUP BY country, event_day
"""

FEED_QUALITY = f"""
WITH {build_silver_cte("world_events")}
SELECT coalesce(partition_date::VARCHAR, 'inconnu') AS load_day, {DEFECT_COUNTS} FROM silver_typed GROUP BY ALL
"""
