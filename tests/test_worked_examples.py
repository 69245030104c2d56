"""Query tests against hand-computed results for five synthetic events, including ties and nulls."""

from datetime import date

import pytest

from pressgauge.operators import enrichment
from pressgauge.operators import geography as places
from pressgauge.operators import overview as summaries
from pressgauge.operators import signals as weeks
from pressgauge.operators import stability
from pressgauge.plans import matrices
from pressgauge.queries import actors, geography, media, overview, reports, signals
from tests import samples
from tests.comparing import assert_same_rows, collect_sorted_rows

HOME = "https://www.daily.bj.example/a"
JANUARY_DATE_FIELDS = {"dateadded": 20250106120000, "sqldate": 20250106}

# Only the last event has a null tone, latitude or event date.
EVENTS = [
    JANUARY_DATE_FIELDS
    | {
        "avgtone": -15.0,
        "goldsteinscale": 10.0,
        "actor1type1code": "GOV",
        "actor2type1code": "BUS",
    },
    JANUARY_DATE_FIELDS
    | {
        "avgtone": 3.0,
        "goldsteinscale": 2.0,
        "sourceurl": HOME,
        "numarticles": 9,
        "actor1name": "guild",
    },
    {
        "avgtone": 15.0,
        "goldsteinscale": -10.0,
        "actor1type1code": "GOV",
        "actor2type1code": "MNC",
        "numarticles": 9,
    },
    {
        "avgtone": 0.0,
        "goldsteinscale": 0.0,
        "actor1type1code": "gov",
        "actor2type1code": "",
        "sqldate": 20250301,
    },
    {
        "avgtone": None,
        "goldsteinscale": 3.0,
        "actor1name": "Guild ",
        "actiongeo_lat": None,
        "sqldate": None,
    },
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    """Write the input tables: world_events has the five BN events, plus one TO event a week for nine weeks and nine in the tenth."""
    mondays = [date.fromisocalendar(2025, min(week, 11), 1) for week in range(2, 20)]
    date_fields = [
        {
            "dateadded": samples.encode_date_as_int(day, True),
            "sqldate": samples.encode_date_as_int(day),
        }
        for day in mondays
    ]
    other_country_events = [
        fields | {"actiongeo_countrycode": "TO", "actor1name": name}
        for fields, name in zip(date_fields, "ZA" * 8 + "ZM")
    ]
    tables = {
        "news_events": samples.make_raw_events(*EVENTS),
        "world_events": samples.make_raw_events(*EVENTS, *other_country_events),
    }
    return samples.write_data_dir(
        tmp_path_factory.mktemp("worked"), samples.generate_edge_case_tables() | tables
    )


@pytest.mark.parametrize(
    "query, columns, expected",
    [
        (
            overview.dataset_summary,
            "*",
            [(5, date(2025, 1, 6), date(2025, 3, 5), 1.0, 0.75, 4)],
        ),
        (
            overview.hidden_tensions,
            "mois nb_toned covered_harshly covered_kindly",
            [("2025-01", 2, 1, 0), ("2025-03", 2, 0, 1)],
        ),
        (overview.reporting_lag, "*", [(0, 3, 75.0), (4, 1, 100.0)]),
        (
            overview.top_events,
            "ranking globaleventid",
            [(1, 2), (2, 3), (3, 1), (4, 4), (5, 5)],
        ),
        (
            actors.top_actors,
            "ranking actor1name nb_events",
            [(1, "MAYOR", 3), (2, "GUILD", 2)],
        ),
        (actors.actor_type_crosstab, "*", [("State", "Firms", 2, 0.0)]),
        (
            media.monthly_source_divergence,
            "event_month ecart",
            [("2025-01", 18.0), ("2025-03", None)],
        ),
        (geography.map_points, "globaleventid", [(1,), (2,), (3,), (4,)]),
        (
            signals.country_alert_feed,
            "country semaine volume acteur_principal",
            [("TO", date(2025, 3, 10), 9, "A")],
        ),
        (
            signals.country_weak_signals,
            "country volume_articles alert_status",
            [("BN", 9, "NORMAL"), ("TO", 18, "ALERTE")],
        ),
        (
            overview.country_stability_change,
            "country nb_events last_month",
            [("BN", 5, "2025-03"), ("TO", 18, "2025-03")],
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_query_matches_hand_computed_result(spark, folder, query, columns, expected):
    assert collect_sorted_rows(query(spark, folder), *columns.split()) == expected


def test_sentiment_shares_count_null_tone_as_neutral(spark, folder):
    expected_shares = [
        ("négatif", 1, 50.0),
        ("positif", 1, 50.0),
        ("neutre", 2, 66.7),
        ("positif", 1, 33.3),
    ]
    assert [
        row[1:]
        for row in collect_sorted_rows(overview.monthly_sentiment_share(spark, folder))
    ] == expected_shares
    assert ("neutre", 2, 40.0) in [
        row[1:4]
        for row in collect_sorted_rows(overview.value_distribution(spark, folder))
    ]


def test_headline_kpis_and_filter_options(spark, folder):
    # The stability indices are 60 - 10, 60, 40 - 10 and 50.
    kpis = overview.headline_kpis(spark, folder).first()
    assert kpis[:3] == pytest.approx((5, 0.75, 47.5)) and {
        "Vigilance requise",
        20.0,
    } <= set(kpis)
    options = overview.filter_options(spark, folder).first()
    assert options[:4] == (
        date(2025, 1, 6),
        date(2025, 3, 5),
        ["economie"],
        ["neutre", "négatif", "positif"],
    )


def test_wide_matrices_preserve_empty_and_case_sensitive_labels(
    spark, folder, tmp_path
):
    actor2_types = ["", "BUS", "MNC"]
    assert collect_sorted_rows(
        reports.publish_wide_matrices(spark, folder, str(tmp_path))
    ) == [
        ("actor_type_tone", "GOV", actor2_types, [None, -15.0, 15.0]),
        ("actor_type_tone", "gov", actor2_types, [0.0, None, None]),
        ("quad_month", "Coopération verbale", ["2025-01", "2025-03"], [2.0, 2.0]),
    ]
    matrix_df = spark.read.parquet(str(tmp_path / "actor_type_tone"))
    assert matrix_df.columns == ["actor1type1code", "c0_", "c1_BUS", "c2_MNC"]
    assert (
        matrices.column_label(matrices.make_safe_column_name(3, "a_b.`é %"))
        == "a_b.`é %"
    )


def test_matrices_are_written_for_empty_input(spark, empty_dir, tmp_path):
    assert reports.publish_wide_matrices(spark, empty_dir, str(tmp_path)).isEmpty()
    assert {path.name for path in tmp_path.iterdir()} == {
        "quad_month",
        "actor_type_tone",
    }


def test_tone_by_language_counts_null_tones_toward_ten_event_minimum(spark, tmp_path):
    events = (
        [{"sourceurl": HOME, "avgtone": None}] * 8
        + [{"sourceurl": HOME}] * 2
        + [{}] * 9
    )
    input_dir = samples.write_data_dir(
        tmp_path,
        samples.generate_edge_case_tables()
        | {"news_events": samples.make_raw_events(*events)},
    )
    assert collect_sorted_rows(media.tone_by_language(spark, input_dir)) == [
        ("francophone", 10, 0.5)
    ]


def test_top_daily_peaks_breaks_ties_by_earliest_date(spark):
    daily_events = [
        {"sqldate": 20250100 + day, "numarticles": 50 if day in (4, 17) else None}
        for day in range(1, 21)
    ]
    peaks_df = weeks.top_daily_peaks(
        weeks.daily_anomalies(samples.events(spark, daily_events, "event_day"))
    )
    assert collect_sorted_rows(peaks_df, "ranking", "event_day") == [
        (1, date(2025, 1, 4)),
        (2, date(2025, 1, 17)),
    ]


def test_map_points_selects_lowest_ingest_seq_across_partitions(spark, many_partitions):
    events_df = samples.events(
        spark, [{"ingest_seq": -n} for n in range(60)], "macro_zone", "pilier"
    )
    assert collect_sorted_rows(
        places.map_points(events_df, limit=3), "globaleventid"
    ) == [(58,), (59,), (60,)]


def test_weekly_and_monthly_aggregates_exclude_undated_events_in_external_gold(spark):
    dated_events = [
        {
            "sqldate": samples.encode_date_as_int(
                date.fromisocalendar(2025, min(week, 12), 1)
            )
        }
        for week in range(2, 18)
    ]
    with_undated_df, dated_only_df = (
        enrichment.serving_view(
            enrichment.to_gold(samples.events(spark, rows)).drop("event_date")
        )
        for rows in (dated_events + [{"sqldate": None}] * 4, dated_events)
    )
    # Ten weeks have one event each and one week has six, so the peak's z-score is 10 / sqrt(11).
    for stored in (False, True):
        alerts_df = weeks.unusual_weeks(with_undated_df, stored=stored)
        assert collect_sorted_rows(alerts_df, "z_score", "alerte") == [
            (pytest.approx(10 / 11**0.5), "Alerte")
        ]
    monthly_analyses = (
        stability.monthly_stability,
        summaries.monthly_quad_counts,
        places.zone_monthly_tone,
    )
    for analysis in (
        weeks.weekly_anomalies,
        summaries.monthly_summary,
        *monthly_analyses,
    ):
        assert_same_rows(analysis(with_undated_df), analysis(dated_only_df))
