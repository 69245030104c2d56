"""DuckDB reference SQL for the preprocessing queries. Fitted models are tested by their properties instead."""

from pressgauge.queries.inputs_sql import DECIMAL_PATTERN, GOLD_CTE, number

_CATEGORY_CODE_COLUMNS = {
    "event_category": "category_code",
    "department": "department_code",
    "actor1name": "actor_code",
}
_NUMERIC_FEATURES = (
    "goldsteinscale",
    "numarticles",
    "nummentions",
    "day_of_week",
    "day_of_month",
    "month_num",
    "quarter_num",
)


def _calendar_features_sql(date_expr: str) -> str:
    return f"""coalesce(isodow({date_expr}) - 1, -1)::INT AS day_of_week, coalesce(day({date_expr}), 0)::INT AS day_of_month,
        coalesce(month({date_expr}), 0)::INT AS month_num, coalesce(quarter({date_expr}), 0)::INT AS quarter_num"""


def _parse_number_sql(field_index: int) -> str:
    parsed = f"try_cast(trim(f[{field_index}]) AS DOUBLE)"
    return f"CASE WHEN regexp_full_match(f[{field_index}], {DECIMAL_PATTERN}) AND isfinite({parsed}) THEN {parsed} END"


def _standardize_sql(feature: str) -> str:
    return f"""if(min({feature}) OVER () = max({feature}) OVER (), 0,
        ({feature} - avg({feature}) OVER ()) / stddev_pop({feature}) OVER ()) AS z_{feature}"""


TRAINING_RECORDS = f"""
WITH split AS (
    SELECT line_id, regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1) AS written
    FROM training_csv WHERE line_text <> '' AND NOT starts_with(line_text, 'date,event_category,')
), unquoted AS (
    SELECT line_id, len(written) = 11 AS well_formed,
           CASE WHEN well_formed THEN
               [nullif(if(starts_with(w, '"'), replace(w[2:-2], '""', '"'), w), '') FOR w IN written] END AS f
    FROM split
)
SELECT line_id, well_formed,
       CASE WHEN regexp_full_match(f[1], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND f[1] >= '0001'
            THEN try_cast(f[1] AS DATE) END AS event_day,
       f[2] AS event_category, {_parse_number_sql(3)} AS avgtone, {_parse_number_sql(4)} AS goldsteinscale,
       try_cast(trunc({_parse_number_sql(5)}) AS BIGINT) AS numarticles, try_cast(trunc({_parse_number_sql(6)}) AS BIGINT) AS nummentions,
       f[7] AS department, f[8] AS actor1countrycode, f[9] AS actor2countrycode, f[10] AS actor1name, f[11] AS sentiment
FROM unquoted
"""

TRAINING_SET = f"""
SELECT row_id, event_category, department, actor1name, goldsteinscale, numarticles, nummentions,
       {_calendar_features_sql("event_day")}, {number("avgtone")} AS avgtone, sentiment
FROM training_events
WHERE event_category IS NOT NULL AND department IS NOT NULL AND actor1name IS NOT NULL
  AND {number("goldsteinscale")} IS NOT NULL
  AND numarticles IS NOT NULL AND nummentions IS NOT NULL AND sentiment IS NOT NULL
"""

GOLD_TRAINING_SET = f"""
WITH {GOLD_CTE}
SELECT globaleventid, pilier_label AS event_category, coalesce(actiongeo_fullname, 'inconnu') AS department,
       actor1name, goldsteinscale, numarticles, nummentions, {_calendar_features_sql("dateadded")}, avgtone,
       CASE WHEN avgtone > 1 THEN 'Positif' WHEN avgtone < -1 THEN 'Négatif' ELSE 'Neutre' END AS sentiment
FROM gold
"""

_CODE_JOINS = "\n".join(
    f"LEFT JOIN (SELECT DISTINCT {name}, dense_rank() OVER (ORDER BY {name}) - 1 AS {code} FROM known) USING ({name})"
    for name, code in _CATEGORY_CODE_COLUMNS.items()
)

ORDINAL_CODES = f"""
WITH known AS ({TRAINING_SET})
SELECT globaleventid, {", ".join(f"coalesce({code}, -1) AS {code}" for code in _CATEGORY_CODE_COLUMNS.values())}
FROM ({GOLD_TRAINING_SET}) {_CODE_JOINS}
"""

CLASS_WEIGHTS = f"""
WITH classes AS (
    SELECT sentiment, count(*) AS class_rows, count(*) - (count(*) + 2) // 5 AS train_rows
    FROM ({TRAINING_SET}) GROUP BY sentiment
)
SELECT sentiment, class_rows, round_even(100e0 * class_rows / sum(class_rows) OVER (), 1) AS class_pct, train_rows,
       sum(train_rows) OVER () / (count(*) OVER () * train_rows) AS class_weight
FROM classes
"""

STANDARDIZED_FEATURES = f"""
WITH encoded AS (
    SELECT * REPLACE ({", ".join(f"dense_rank() OVER (ORDER BY known.{name}) - 1 AS {name}" for name in _CATEGORY_CODE_COLUMNS)})
    FROM ({TRAINING_SET}) known
)
SELECT row_id, {", ".join(map(_standardize_sql, (*_CATEGORY_CODE_COLUMNS, *_NUMERIC_FEATURES)))} FROM encoded
"""
