"""Shared query inputs as DuckDB CTEs over views named after the raw tables."""

DECIMAL_PATTERN = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"
TRIM_PATTERN = r"'^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$'"

PCT_CONFLICT = "100e0 * count(*) FILTER (quadclass IN (3, 4)) / count(*)"

WATCH_LIST_FILTER = """event_date::DATE BETWEEN '2025-02-01' AND '2025-11-30'
    AND pilier IN ('securite', 'social') AND sentiment_proxy IN ('négatif', 'neutre')"""

EXTRACTED_SUBQUERY = """(
    SELECT * EXCLUDE (partition_date, actor1geo_fullname, actor2geo_fullname) FROM world_events
    WHERE partition_date >= '2025-01-01' AND partition_date < '2025-12-31'
      AND actiongeo_countrycode = 'BN' AND goldsteinscale IS NOT NULL AND numarticles > 0
)"""


def number(expr: str) -> str:
    """Return SQL mapping NaN to null. DuckDB would optimize ``isnan`` away, as Parquet statistics omit NaN."""
    return f"CASE WHEN {expr}::VARCHAR NOT LIKE '%nan' THEN {expr} END"


def clip_sql(expr: str, limit: int) -> str:
    """Return SQL that clips a double to ``[-limit, limit]``, yielding null for null or NaN."""
    return f"CASE WHEN {number(expr)} IS NOT NULL THEN least(greatest({expr}, -{limit}), {limit}) END"


def parse_timestamp_sql(expr: str, fmt: str, num_digits: int) -> str:
    """Return SQL that parses a numeric timestamp, yielding null unless it round-trips through ``fmt``."""
    parsed = f"try_strptime({expr}::VARCHAR, '{fmt}')"
    return f"""CASE WHEN length({expr}::VARCHAR) = {num_digits} AND strftime({parsed}, '{fmt}') = {expr}::VARCHAR
        THEN {parsed} END"""


def contains_marker_sql(text_expr: str, rule_set: str, media_group: str) -> str:
    """Return a SQL predicate for whether the lowercased text contains any marker of the media group."""
    return f"""EXISTS (SELECT 1 FROM source_markers
        WHERE rule_set = '{rule_set}' AND media_group = '{media_group}' AND contains(lower({text_expr}), marker))"""


def language_group_sql(domain_expr: str, rule_set: str) -> str:
    """Return SQL that maps a domain to its language group."""
    return f"""CASE WHEN {contains_marker_sql(domain_expr, rule_set, "francophone")} THEN 'francophone'
        WHEN {contains_marker_sql(domain_expr, rule_set, "anglophone")} THEN 'anglophone' ELSE 'autre' END"""


def week_span_sql(date_expr: str) -> str:
    """Return SQL that formats a date's week as a ``Monday/Sunday`` date range."""
    monday = f"date_trunc('week', {date_expr})::DATE"
    return f"{monday}::VARCHAR || '/' || ({monday} + 6)::VARCHAR"


def quad_class_label_sql(default_label: str) -> str:
    """Return SQL that maps ``quadclass`` to its label."""
    return f"""CASE quadclass WHEN 1 THEN 'Coopération verbale' WHEN 2 THEN 'Coopération matérielle'
        WHEN 3 THEN 'Conflit verbal' WHEN 4 THEN 'Conflit matériel' ELSE '{default_label}' END"""


def mode_sql(column: str, source: str, group_condition: str) -> str:
    """Return SQL for the mode of ``column`` over rows of ``source`` (aliased ``e``) matching ``group_condition``."""
    return f"""coalesce((SELECT e.{column} FROM {source} e WHERE {group_condition} AND e.{column} IS NOT NULL
        GROUP BY e.{column} ORDER BY count(*) DESC, e.{column} LIMIT 1), 'N/A')"""


def build_silver_cte(source: str = "news_events", name: str = "silver") -> str:
    """Build the CTEs ``<name>_typed`` (all rows with a validity flag) and ``<name>`` (valid, deduplicated events)."""
    return f"""
{name}_typed AS (
    SELECT *, coalesce(actor1name IS NOT NULL AND dateadded IS NOT NULL AND goldsteinscale IS NOT NULL
                       AND code BETWEEN 0 AND 2000, false) AS valid
    FROM (
        SELECT * REPLACE (
                   {parse_timestamp_sql("dateadded", "%Y%m%d%H%M%S", 14)} AS dateadded,
                   ({parse_timestamp_sql("sqldate", "%Y%m%d", 8)})::DATE AS sqldate,
                   {clip_sql("goldsteinscale", 10)} AS goldsteinscale,
                   {clip_sql("avgtone", 30)} AS avgtone,
                   coalesce(nummentions, 0) AS nummentions,
                   coalesce(numsources, 0) AS numsources,
                   coalesce(numarticles, 0) AS numarticles,
                   {number("actiongeo_lat")} AS actiongeo_lat,
                   {number("actiongeo_long")} AS actiongeo_long),
               CASE WHEN regexp_full_match(eventcode, {DECIMAL_PATTERN}) THEN try_cast(trim(eventcode) AS DOUBLE) END AS code
        FROM {source}
    )
), {name} AS MATERIALIZED (
    SELECT * EXCLUDE (code, valid) REPLACE (
               upper(regexp_replace(actor1name, {TRIM_PATTERN}, '', 'g')) AS actor1name,
               upper(regexp_replace(coalesce(actor2name, 'UNKNOWN'), {TRIM_PATTERN}, '', 'g')) AS actor2name)
    FROM {name}_typed WHERE valid
    QUALIFY row_number() OVER (PARTITION BY globaleventid ORDER BY ingest_seq) = 1
)"""


def gold(source: str = "silver") -> str:
    """Build the ``gold`` CTE, which adds the Gold, serving view and event-day view columns to ``source``."""
    return f"""addressed AS (
    SELECT *,
           coalesce(replace(regexp_extract(sourceurl, '^([A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)', 2), 'www.', ''), '')
               AS source_domain,
           (goldsteinscale + 10) / 20 * 100 AS g,
           ({clip_sql("avgtone", 15)} + 15) / 30 * 100 AS t
    FROM {source}
), gold AS MATERIALIZED (
    SELECT addressed.*,
           CASE WHEN eventrootcode IN ('18', '19', '20') THEN 'securite'
                WHEN eventrootcode IN ('03', '04', '05', '06') THEN 'economie'
                WHEN eventrootcode IN ('11', '12', '14') THEN 'social' ELSE 'autre' END AS pilier,
           coalesce(gold_label, 'Autre') AS pilier_label,
           CASE WHEN goldsteinscale >= 5 THEN 'stabilisant' WHEN goldsteinscale >= 1 THEN 'légèrement_positif'
                WHEN goldsteinscale >= -1 THEN 'neutre' WHEN goldsteinscale >= -5 THEN 'déstabilisant'
                ELSE 'très_déstabilisant' END AS goldstein_label,
           coalesce(isrootevent <> 0, false) AS is_root_event,
           CASE WHEN avgtone > 2 THEN 'positif' WHEN avgtone < -2 THEN 'négatif' ELSE 'neutre' END AS sentiment_proxy,
           {clip_sql("avgtone", 10)} / 10 AS sentiment_score,
           dateadded AS event_date,
           strftime(dateadded, '%Y-%m') AS period,
           {week_span_sql("dateadded")} AS week_label,
           {language_group_sql("source_domain", "language")} AS media_lang_group,
           coalesce(actiongeo_lat BETWEEN -90 AND 90 AND actiongeo_long BETWEEN -180 AND 180, false) AS has_geo,
           strftime(dateadded, '%Y-%m') AS mois,
           date_trunc('week', dateadded)::DATE AS semaine,
           coalesce(serving_label, 'Autre') AS event_root_label,
           coalesce(type_label, 'Non spécifié') AS actor1_type_label,
           {quad_class_label_sql("Inconnu")} AS quad_class_label,
           CASE WHEN actiongeo_lat IS NULL THEN 'Non localisé' WHEN actiongeo_lat >= 10 THEN 'Nord . Zone frontaliere'
                WHEN actiongeo_lat >= 8 THEN 'Centre . Borgou / Collines'
                WHEN actiongeo_lat >= 6.8e0 THEN 'Sud . Plateau / Zou'
                ELSE 'Littoral . Cotonou / Porto-Novo' END AS macro_zone,
           CASE WHEN {contains_marker_sql("sourceurl", "origin", "Nationale")} THEN 'Nationale' ELSE 'Internationale' END
               AS source_type,
           CASE WHEN t IS NOT NULL THEN least(greatest(0.6e0 * g + 0.4e0 * t - if(abs(g - t) > 40, 10, 0), 0), 100) END
               AS stability_index,
           sqldate AS event_day,
           strftime(sqldate, '%Y-%m') AS event_month
    FROM addressed
    LEFT JOIN root_codes ON root_code = eventrootcode
    LEFT JOIN actor_types ON type_code = actor1type1code
)"""


SILVER_CTE = build_silver_cte()
GOLD_CTE = f"{SILVER_CTE}, {gold()}"

# Each chain ends in an ``events`` CTE: the serving view, its watch list, the event-day view, and all countries.
SERVING_CTE = f"{GOLD_CTE}, events AS (SELECT * FROM gold WHERE eventyear = 2025)"
WATCH_LIST_CTE = f"{GOLD_CTE}, events AS (SELECT * FROM gold WHERE eventyear = 2025 AND {WATCH_LIST_FILTER})"
DATED_CTE = f"{GOLD_CTE}, events AS (SELECT * FROM gold WHERE sqldate IS NOT NULL)"
WORLD_CTE = f"""{build_silver_cte("world_events")}, {gold()},
events AS (SELECT *, actiongeo_countrycode AS country FROM gold WHERE actiongeo_countrycode <> '')"""
