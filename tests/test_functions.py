"""Test column expressions on edge cases against hand-computed results. All values are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from pressgauge.functions import dates, labels, outlets, places, scores, values
from pressgauge.sources.codebook import DEFAULT_CODEBOOK
from tests.samples import NAN, table


def evaluate_expression(spark, expression, types: str, inputs) -> list:
    """Evaluate the expression on each input, given as a value or a tuple matching the comma-separated types."""
    names = [f"c{index}" for index in range(types.count(",") + 1)]
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in zip(names, types.split(","))
    )
    df = table(
        spark, schema, *(row if isinstance(row, tuple) else (row,) for row in inputs)
    )
    return [row[0] for row in df.select(expression(*names)).collect()]


def assert_evaluates_to(spark, expression, types: str, expected: dict) -> None:
    assert (
        dict(zip(expected, evaluate_expression(spark, expression, types, expected)))
        == expected
    )


def test_packed_timestamp_returns_null_for_invalid_values(spark):
    invalid = [
        20250230000000,
        20250101240000,
        20250101006000,
        20250101000060,
        20250101,
        0,
        -1,
        2**63 - 1,
        None,
    ]
    valid = {
        20250102030405: datetime(2025, 1, 2, 3, 4, 5),
        20250309023000: datetime(2025, 3, 9, 2, 30),
    }
    assert_evaluates_to(
        spark, dates.packed_timestamp, "bigint", valid | dict.fromkeys(invalid)
    )


def test_packed_date_returns_null_for_invalid_values(spark):
    invalid = [20250229, 20250431, 20251301, 2025011, 202501011, None]
    assert_evaluates_to(
        spark,
        dates.packed_date,
        "bigint",
        {20240229: date(2024, 2, 29)} | dict.fromkeys(invalid),
    )
    assert_evaluates_to(
        spark, dates.packed_date, "string", {"19250101": date(1925, 1, 1), "soon": None}
    )


def test_weeks_run_monday_to_sunday_across_year_boundary(spark):
    assert_evaluates_to(
        spark,
        dates.week_label,
        "date",
        {date(2025, 1, 5): "2024-12-30/2025-01-05", None: None},
    )
    assert_evaluates_to(
        spark,
        dates.week_start,
        "timestamp_ntz",
        {datetime(2025, 1, 5, 23, 59, 59): date(2024, 12, 30)},
    )
    assert_evaluates_to(
        spark, dates.month_label, "timestamp_ntz", {datetime(2025, 1, 1): "2025-01"}
    )


def test_decimals_are_parsed_strictly(spark):
    invalid = [
        "NaN",
        "Infinity",
        "1d",
        "0x1p3",
        "3,4",
        "1e999",
        "\t1",
        "1\n",
        ".",
        "",
        None,
    ]
    assert_evaluates_to(
        spark,
        values.parse_decimal,
        "string",
        {" +1e2 ": 100.0, "-.5": -0.5, "7.": 7.0} | dict.fromkeys(invalid),
    )


def test_counts_are_truncated_and_exact_up_to_64_bits(spark):
    exact = {str(number): number for number in (2**53 + 1, 2**63 - 1, -(2**63))}
    truncated = {
        "3.7": 3,
        "-3.7": -3,
        " 1e2": 100,
        "1e-999999999": 0,
        f"{2**63 - 1}.9": 2**63 - 1,
    }
    assert_evaluates_to(
        spark,
        values.parse_count,
        "string",
        exact | truncated | dict.fromkeys([str(2**63), "1e999999999", "few"]),
    )


def test_clipping_preserves_null_and_nan_becomes_null(spark):
    expected = {35.0: 30.0, float("-inf"): -30.0, 1.5: 1.5, None: None, NAN: None}
    assert_evaluates_to(
        spark,
        lambda tone: values.clip(values.to_double(tone), -30.0, 30.0),
        "double",
        expected,
    )


def test_to_hundredths_rounds_half_to_even(spark):
    assert_evaluates_to(
        spark,
        values.to_hundredths,
        "double",
        {0.125: 0.12, 0.375: 0.38, -2.666: -2.67, None: None},
    )
    assert_evaluates_to(
        spark, values.to_hundredths, "double", {0.545: 0.54, 1.015: 1.02, 1.245: 1.24}
    )
    assert (
        str(evaluate_expression(spark, values.to_hundredths, "double", [-0.001]))
        == "[0.0]"
    )


def test_names_are_stripped_and_upper_cased_by_unicode_rules(spark):
    expected = {
        "\xa0 élan\n\u3000": "ÉLAN",
        "straße": "STRASSE",
        "a  b": "A  B",
        "é": "É",
        "\t": "",
    }
    assert_evaluates_to(
        spark,
        values.uniform_name,
        "string",
        expected | {"\u200bx": "\u200bX", None: None},
    )


def test_impact_labels(spark):
    assert_evaluates_to(
        spark,
        labels.PUBLIC_IMPACT_SCALE,
        "double",
        {7.5: "Stabilisant", 0.0: "Neutre", -5.0: "Déstabilisant"},
    )
    expected = {
        5.0: "stabilisant",
        1.0: "légèrement_positif",
        -1.0: "neutre",
        -5.25: "très_déstabilisant",
    }
    assert_evaluates_to(
        spark, labels.IMPACT_SCALE, "double", expected | {None: "très_déstabilisant"}
    )


def test_sentiment_scales_differ_at_minus_two_and_null(spark):
    assert_evaluates_to(
        spark,
        labels.SENTIMENT_SCALE,
        "double",
        {-2.0: "neutre", 2.0: "neutre", None: "neutre"},
    )
    assert_evaluates_to(
        spark,
        labels.FALLBACK_SENTIMENT_SCALE,
        "double",
        {-2.0: "négatif", 2.0: "neutre", None: None},
    )
    assert_evaluates_to(
        spark,
        labels.SENTIMENT_CLASS_SCALE,
        "double",
        {-2.0: "Négatif", 1.0: "Neutre", None: "Neutre"},
    )


@pytest.mark.parametrize(
    ("scale", "expected"),
    [
        (
            labels.WEEKLY_ALERT_SCALE,
            {
                3.1: "Alerte",
                3: "Vigilance",
                2: "Normal",
                -2: "Normal",
                -2.1: "Creux inhabituel",
            },
        ),
        (labels.DAILY_ALERT_SCALE, {2: "ALERTE", 1: "SURVEILLANCE", 0.9: "NORMAL"}),
        (
            labels.STABILITY_STATUS_SCALE,
            {61: "Situation stable", 60: "Vigilance requise", 40: "Situation critique"},
        ),
        (
            labels.PRODUCT_STATUS_SCALE,
            {
                19: "Critique",
                20: "Instable",
                40: "Fragile",
                60: "Stable",
                80: "Très stable",
            },
        ),
        (
            labels.TENSION_LEVEL_SCALE,
            {24: "Faible", 25: "Modéré", 50: "Élevé", 75: "Très élevé"},
        ),
        (labels.ZONE_CONFLICT_SCALE, {41: "Eleve", 40: "Modere", 25: "Faible"}),
        (
            labels.WEEKLY_CONFLICT_SCALE,
            {51: "Dominante conflictuelle", 50: "Mixte", 30: "Dominante cooperative"},
        ),
        (
            labels.RELATION_SCALE,
            {
                -2.1: "Relation tendue",
                -2: "Relation neutre",
                2: "Relation neutre",
                2.1: "Cooperation",
            },
        ),
        (places.LATITUDE_ZONE_SCALE, {7.25: "Sud", 7.5: "Centre", 10: "Nord"}),
    ],
)
def test_status_scales_handle_boundary_values_and_preserve_null(spark, scale, expected):
    assert_evaluates_to(spark, scale, "double", expected | {None: None})


def test_code_lookups_require_exact_match(spark):
    assert_evaluates_to(
        spark,
        labels.pillar,
        "string",
        {"03": "economie", "3": "autre", "13": "autre", None: "autre"},
    )
    assert_evaluates_to(
        spark,
        labels.quad_class_label,
        "bigint",
        {4: "Conflit matériel", 2**32 + 4: "Inconnu", None: "Inconnu"},
    )
    assert_evaluates_to(
        spark,
        lambda code: values.lookup(code, {}, F.col(code)),
        "string",
        {"GOV": "GOV"},
    )


def test_zones_are_ordered_from_south_to_north(spark):
    expected = {6.75: 1, 6.8: 2, 8.0: 3, 10.0: 4, 96.5: 4}
    assert_evaluates_to(
        spark,
        lambda latitude: places.zone_order(places.MACRO_ZONE_SCALE(latitude)),
        "double",
        expected,
    )
    assert_evaluates_to(
        spark, places.MACRO_ZONE_SCALE, "double", {None: "Non localisé"}
    )
    assert_evaluates_to(
        spark,
        places.valid_coordinates,
        "double,double",
        {(90, -180): True, (90.5, 0): False, (None, 0): False},
    )


def test_source_domain_preserves_case_port_and_userinfo(spark):
    expected = {
        "https://news.www.site.example/a b|c": "news.site.example",
        "https://me@WWW.Site.example:8080?x": "me@WWW.Site.example:8080",
        "no-scheme/story": "",
        None: "",
    }
    assert_evaluates_to(spark, outlets.source_domain, "string", expected)
    assert_evaluates_to(
        spark,
        lambda url: outlets.source_domain(url, "inconnu"),
        "string",
        {"//www./": "inconnu", None: "inconnu"},
    )


@pytest.mark.parametrize(
    ("rule_set", "groups"),
    [
        ("language", ["francophone", "anglophone", "autre", "anglophone"]),
        ("language_first", ["francophone", "francophone", "anglophone", "autre"]),
    ],
)
def test_default_language_markers_match_substrings(spark, rule_set, groups):
    domains = ["example.net", "AfricaNews.com", "daily.ng", "example.org"]
    markers = DEFAULT_CODEBOOK.markers(rule_set)
    assert_evaluates_to(
        spark,
        lambda domain: outlets.language_group(domain, markers),
        "string",
        dict(zip(domains, groups)),
    )


def test_origin_markers_match_anywhere_in_url(spark):
    expected = {
        "https://example.org/LaNation": "Nationale",
        "https://x_bj.example": "Internationale",
    }
    markers = DEFAULT_CODEBOOK.national_markers()
    assert_evaluates_to(
        spark,
        lambda url: outlets.source_type(url, markers),
        "string",
        expected | {None: "Internationale"},
    )


def test_stability_is_penalised_only_above_divergence_threshold(spark):
    expected = {
        (0, 0): 50,
        (10, 15): 100,
        (10, 30): 100,
        (10, -15): 50,
        (8, 0): 74,
        (-10, -15): 0,
        (0, None): None,
    }
    assert_evaluates_to(spark, scores.stability_index, "double,double", expected)
