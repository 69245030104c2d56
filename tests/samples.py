"""Test data builders. All names, URLs and data quality issues are synthetic."""

import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pressgauge.ml import features
from pressgauge.operators import cleaning, enrichment
from pressgauge.sources import schemas

NAN = float("nan")

TABLE_SCHEMAS = {
    "news_events": schemas.BRONZE,
    "late_events": schemas.BRONZE,
    "world_events": schemas.schema_of(
        schemas.WAREHOUSE,
        actor1geo_fullname=schemas.TEXT,
        actor2geo_fullname=schemas.TEXT,
    ),
    "training_events": schemas.TRAINING_EVENTS,
    "training_csv": schemas.TRAINING_LINES,
    "root_codes": schemas.ROOT_CODES,
    "actor_types": schemas.ACTOR_TYPES,
    "source_markers": schemas.SOURCE_MARKERS,
}

VALID_RAW_EVENT = {
    "dateadded": 20250305101500,
    "sqldate": 20250305,
    "eventyear": 2025,
    "monthyear": 202503,
    "isrootevent": 1,
    "eventcode": "042",
    "eventbasecode": "042",
    "eventrootcode": "04",
    "quadclass": 1,
    "goldsteinscale": 2.0,
    "actor1name": "MAYOR",
    "actor2name": "FARMER",
    "nummentions": 4,
    "numsources": 1,
    "numarticles": 2,
    "avgtone": 0.5,
    "actiongeo_fullname": "Riverside",
    "actiongeo_countrycode": "BN",
    "actiongeo_lat": 7.0,
    "actiongeo_long": 2.0,
    "sourceurl": "https://www.daily.example/story",
    "partition_date": date(2025, 3, 5),
}

ACTOR_NAMES = [
    "mayor",
    " Mayor\t",
    "\xa0FARMER\u3000",
    "guild",
    "",
    " ",
    "unknown",
    "lycée",
    "lycée",
    "Ｚ",
    "𠮷",
    None,
]
ACTOR_NAMES += ['say "no", twice', "two\nlines", "back\\slash"]
TYPE_CODES = [
    "GOV",
    "GOV",
    "BUS",
    "MNC",
    "gov",
    "",
    " GOV",
    "Firms",
    None,
    *(f"T{n}" for n in range(6)),
]
COUNTRY_CODES = ["BEN", "ben", "", None, *(f"X{n}" for n in range(12))]
COUNTS = [None, 0, 1, 1, 2, 5, 40, -3, 10**12]

EDGE_CASE_VALUES = {
    "eventyear": [2025] * 8 + [2024, None],
    "isrootevent": [0, 1, 2, -1, None],
    "eventrootcode": ["01", "03", "3", "11", "13", "14", "18", "19", "20", "--", None],
    "quadclass": [0, 1, 2, 3, 4, 2**32 + 1, None],
    "avgtone": [
        -35.0,
        -15.0,
        -9.5,
        -2.0,
        -1.0,
        -0.001,
        0.0,
        0.125,
        0.375,
        1.0,
        2.0,
        2.5,
        float("inf"),
        NAN,
        None,
    ],
    "actor1name": ACTOR_NAMES,
    "actor2name": ACTOR_NAMES,
    "actor1type1code": TYPE_CODES,
    "actor2type1code": TYPE_CODES,
    "actor1countrycode": COUNTRY_CODES,
    "actor2countrycode": COUNTRY_CODES,
    "nummentions": COUNTS,
    "numsources": COUNTS,
    "numarticles": COUNTS,
    "actiongeo_fullname": [
        "Riverside",
        " Hill, North ",
        '"Port"',
        "a\r\nb",
        "c\rd",
        "end\\",
        "#1",
        '""',
        "",
        None,
    ],
    "actiongeo_countrycode": ["BN"] * 5 + ["bn", " BN", "TO", "", None],
    "actiongeo_lat": [6.75, 6.8, 7.5, 8.0, 10.0, 11.3, -0.1, 90.0, 96.5, NAN, None],
    "actiongeo_long": [2.0, 2.25, -0.1, 180.0, -181.0, NAN, None],
    "sourceurl": [
        "https://www.daily.bj.example/a",
        "HTTP://user@WWW.Wire.COM.example:8080?x=1",
        "//news.www.site.net.example#top",
        "git+ssh://www./a b|c",
        "https://wire.uk.example/HOMEPRESS",
        "https://wire_bj.example/",
        "daily.fr.example/no-scheme",
        " https://daily.fr.example/",
        "",
        None,
    ],
}

# Most of these values make a raw event invalid or leave it without a date, so they are sampled less often.
INVALID_VALUES = {
    "dateadded": [
        None,
        0,
        20250607,
        20250230101500,
        20250714241500,
        20250714235960,
        -20250101000000,
        2**62,
    ],
    "sqldate": [None, 0, 20250431, 20250229, 2025011, 19250101, 20240229, 202501011],
    "eventcode": [
        None,
        "",
        "---",
        "NaN",
        "1d",
        "0x10",
        "\t42",
        "-1",
        "2000.5",
        "1e999",
        " 042 ",
        "+2e3",
        ".5",
        "7.",
    ],
    "goldsteinscale": [None, NAN, 14.0, float("-inf")],
}

# Timestamps on date filter boundaries, on year boundaries, and in the DST gap of some time zones.
BOUNDARY_TIMESTAMPS = [
    20250201000000,
    20251130235959,
    20251201000000,
    20241231235959,
    20260101000000,
    20250309023000,
]


def make_raw_events(*overrides: dict) -> list[dict]:
    """Build one raw event per override, applied on top of valid defaults with a unique ID and ingest sequence."""
    return [
        VALID_RAW_EVENT | {"globaleventid": n, "ingest_seq": n} | override
        for n, override in enumerate(overrides, 1)
    ]


def create_df(spark: SparkSession, rows: list[dict], schema: StructType) -> DataFrame:
    """Create a DataFrame from dicts, filling missing columns with null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def table(spark: SparkSession, schema_ddl: str, *rows: tuple) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(schema_ddl)
    return create_df(spark, [dict(zip(schema.names, row)) for row in rows], schema)


def create_bronze_df(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Create a bronze DataFrame from :func:`make_raw_events`."""
    return create_df(spark, make_raw_events(*overrides), schemas.BRONZE)


def events(
    spark: SparkSession, overrides: list[dict], *derived_columns: str
) -> DataFrame:
    """Create cleaned events from :func:`make_raw_events` and add the given derived columns."""
    return enrichment.derive_columns(
        enrichment.with_event_date(
            cleaning.to_silver(create_bronze_df(spark, *overrides))
        ),
        *derived_columns,
    )


def create_training_df(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Create a training set with one row per override, applied on top of valid defaults with a unique ID."""
    defaults = VALID_RAW_EVENT | {
        "event_category": "Talks",
        "department": "Riverside",
        "sentiment": "Neutre",
    }
    rows = [
        defaults | {"row_id": row_id} | override
        for row_id, override in enumerate(overrides, 1)
    ]
    return features.training_set(create_df(spark, rows, schemas.TRAINING_EVENTS))


def encode_date_as_int(day: date, with_time: bool = False) -> int:
    """Encode a date in the raw tables' integer format: yyyyMMdd, or yyyyMMddHHmmss at noon if ``with_time``."""
    return int(day.strftime("%Y%m%d120000" if with_time else "%Y%m%d"))


def write_parquet(path: Path, rows: list[dict], schema: StructType) -> str:
    """Write rows to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)
    return str(path)


def write_data_dir(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every input table to a data directory. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet(data_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)


def generate_edge_case_raw_events(
    rng: random.Random, count: int, ids: range, start_date: date, num_days: int
) -> list[dict]:
    """Generate shuffled raw events with repeated IDs, exact duplicates, a weekly volume spike and one skewed ID."""
    rows = []
    for ingest_seq in rng.sample(range(-count, 10 * count), count):
        day = start_date + timedelta(
            rng.randrange(num_days) if rng.random() < 0.85 else num_days // 3
        )
        row = VALID_RAW_EVENT | {
            name: rng.choice(values) for name, values in EDGE_CASE_VALUES.items()
        }
        row |= {
            "globaleventid": rng.choice(ids) if rng.random() < 0.9 else ids[0],
            "ingest_seq": ingest_seq,
            "dateadded": (
                encode_date_as_int(day, with_time=True)
                if rng.random() < 0.95
                else rng.choice(BOUNDARY_TIMESTAMPS)
            ),
            "sqldate": encode_date_as_int(day),
            "goldsteinscale": rng.choice([-10.0, -5.0, -1.0, 0.0, 1.0, 2.8, 5.0, 8.0]),
            "partition_date": rng.choice(
                [day] * 6 + [date(2025, 1, 1), date(2025, 12, 31), None]
            ),
        }
        row |= {
            name: rng.choice(values)
            for name, values in INVALID_VALUES.items()
            if rng.random() < 0.08
        }
        rows += [row] * rng.choice([1] * 9 + [3])
    return rng.sample(rows, len(rows))


def generate_edge_case_training_events(rng: random.Random, count: int) -> list[dict]:
    """Generate labelled events with missing values, rare classes, and names whose code point and UTF-16 orders differ."""
    values = {
        "event_day": [
            date(2025, 1, 6),
            date(2025, 6, 15),
            date(2024, 2, 29),
            date(2025, 12, 31),
            None,
        ],
        "event_category": ["Talks", "talks", "Clashes", "Autre", ""] * 3 + [None],
        "avgtone": [-3.5, 0.0, 2.25, NAN, None],
        "goldsteinscale": [-12.0, -4.0, 0.5, 7.0] * 4 + [NAN, None],
        "numarticles": [0, 1, 7, 300] * 4 + [None],
        "nummentions": [5],
        "department": EDGE_CASE_VALUES["actiongeo_fullname"][1:] + ["inconnu"],
        "actor1name": [*ACTOR_NAMES, "MAYOR", "GUILD"],
        "sentiment": ["Négatif"] * 9
        + ["Neutre"] * 5
        + ["Positif"] * 5
        + ["positif ", "", None],
    }
    ids = rng.sample(range(-count, 10 * count), count)
    return [
        {"row_id": row_id}
        | {name: rng.choice(options) for name, options in values.items()}
        for row_id in ids
    ]


def generate_edge_case_training_lines(rng: random.Random, count: int) -> list[dict]:
    """Generate CSV lines with invalid values, quoted fields, wrong field counts, headers and empty lines."""
    dates = [
        "2025-01-06",
        '"2024-02-29"',
        "2025-02-29",
        "2025-1-6",
        "2025",
        " 2025-01-06",
        "2025-01-06T10",
        "",
    ]
    numbers = [
        "3",
        "12.0",
        "3.7",
        "-3.7",
        " 1e2 ",
        "+.5",
        "nan",
        "Infinity",
        "1e999",
        '"3,4"',
        "7d",
        "1e30",
        '""',
        "",
    ]
    strings = [
        "Talks",
        " padded ",
        '"a, b"',
        '"say ""no"""',
        '""""',
        "back\\",
        '"back\\"',
        "#1",
        "null",
        " ",
        '""',
        "",
    ]
    field_options = [
        dates,
        strings,
        numbers,
        numbers,
        numbers,
        numbers,
        strings,
        strings,
        strings,
        strings,
        strings,
    ]
    lines = [
        None,
        "",
        " ",
        "date,event_category,AvgTone",
        "," * 9,
        "," * 10,
        "," * 11,
        "," * 30_000,
    ]
    for _ in range(count):
        fields = [rng.choice(options) for options in field_options]
        lines.append(
            ",".join(
                rng.choice(
                    [fields] * 6 + [fields[:-1], [*fields, "more"], [*fields, ""]]
                )
            )
        )
    return [
        {"line_id": 3 * index, "line_text": line} for index, line in enumerate(lines)
    ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate edge-case rows for every input table."""
    rng = random.Random(seed)
    markers = [(".bj", "origin", "Nationale"), ("homepress", "origin", "Nationale")]
    markers += [(marker, "language", "francophone") for marker in (".bj", ".fr", ".ne")]
    markers += [
        (marker, "language", "anglophone") for marker in (".com", ".net", ".uk")
    ]
    markers += [
        (".bj", "language_first", "francophone"),
        ("conn", "language_first", "anglophone"),
    ]
    root_codes = [
        ("01", "Talks", "Words"),
        ("03", "Talks", "Pledge"),
        ("18", "Clashes", "Force"),
        ("19", "Raids", "Force"),
    ]
    return {
        "news_events": generate_edge_case_raw_events(
            rng, 1200, range(-5, 1500), date(2024, 12, 20), 380
        ),
        "late_events": generate_edge_case_raw_events(
            rng, 150, range(1400, 1600), date(2025, 12, 1), 90
        ),
        "world_events": generate_edge_case_raw_events(
            rng, 500, range(700), date(2025, 2, 20), 40
        ),
        "training_events": generate_edge_case_training_events(rng, 300),
        "training_csv": generate_edge_case_training_lines(rng, 400),
        "root_codes": [dict(zip(schemas.ROOT_CODES.names, row)) for row in root_codes],
        "actor_types": [
            {"type_code": code, "type_label": label}
            for code, label in {"GOV": "State", "BUS": "Firms", "MNC": "Firms"}.items()
        ],
        "source_markers": [
            dict(zip(("marker", "rule_set", "media_group"), marker))
            for marker in markers
        ],
    }
