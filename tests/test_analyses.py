"""Test the analyses on small, hand-checkable inputs: ties, missing data, constant values and exact thresholds."""

import statistics
from datetime import date, timedelta

import pytest

from pressgauge.operators import actors, geography, media, overview, signals, stability
from pressgauge.operators.grouping import pivot_matrix
from pressgauge.operators.series import with_z_score
from tests.comparing import collect_sorted_rows
from tests.samples import events, encode_date_as_int, table

MONDAY = date(2025, 1, 6)


def rate_weekly_volumes(spark, volumes: list[int], every: int = 1):
    weeks = [
        (MONDAY + timedelta(weeks=every * index), volume)
        for index, volume in enumerate(volumes)
    ]
    return signals.score_weeks(
        table(spark, "semaine date, volume bigint", *weeks)
    ).orderBy("semaine")


def create_weekly_events_df(spark, volumes: list[int]):
    overrides = [
        {
            "dateadded": encode_date_as_int(
                MONDAY + timedelta(weeks=week), with_time=True
            ),
            "actiongeo_fullname": None,
        }
        for week, volume in enumerate(volumes)
        for _ in range(volume)
    ]
    return events(spark, overrides, "semaine", "event_root_label", "pilier")


def compute_daily_anomalies(spark, volumes: list[int]):
    overrides = [
        {"sqldate": encode_date_as_int(MONDAY + timedelta(2 * n)), "numarticles": v}
        for n, v in enumerate(volumes)
    ]
    return signals.daily_anomalies(events(spark, overrides, "event_day"))


def create_pair_events_df(spark, *pairs: tuple[str, str, int, float]):
    overrides = [
        {"actor1name": a, "actor2name": b, "avgtone": tone}
        for a, b, count, tone in pairs
        for _ in range(count)
    ]
    return events(spark, overrides)


@pytest.mark.parametrize("volumes", [[5], [5, 5, 5]])
def test_constant_weekly_volumes_are_rated_normal(spark, volumes):
    assert set(
        collect_sorted_rows(rate_weekly_volumes(spark, volumes), "z_score", "alerte")
    ) == {(0.0, "Normal")}


def test_spike_triggers_alert_and_is_peak_week(spark):
    weekly_df = rate_weekly_volumes(spark, [1] * 10 + [12])
    assert weekly_df.collect()[-1].alerte == "Alerte"
    assert collect_sorted_rows(
        signals.peak_week(weekly_df), "peak_volume", "peak_ratio", "peak_severe"
    ) == [(12, 6.0, True)]
    assert signals.peak_week(rate_weekly_volumes(spark, [1, 2, 3])).isEmpty()


def test_moving_average_skips_missing_weeks(spark):
    averages = [
        week.volume_ma4
        for week in rate_weekly_volumes(spark, [1, 2, 3, 4, 10], every=3).collect()
    ]
    assert averages == [1, 1.5, 2, 2.5, 4.75]


@pytest.mark.parametrize(
    ("shape", "limit"),
    [
        ([0, 1, 2], 1.0),
        ([0, 0, 0, 1], 1.5),
        ([0, 0, 0, 0, 1, 5], 2.0),
        ([0] * 9 + [1, 10], 3.0),
    ],
)
def test_z_scores_at_threshold_are_exact_at_any_magnitude(spark, shape, limit):
    affine_transforms = [(1, 0), (7, 3), (987_654_321, 12_345), (3, 10**12)]
    rows = [
        (n, offset + factor * volume)
        for n, (factor, offset) in enumerate(affine_transforms)
        for volume in shape
    ]
    scored_df = with_z_score(
        table(spark, "series int, volume bigint", *rows), "volume", by=["series"]
    )
    assert collect_sorted_rows(
        scored_df.groupBy("series").max("z_score").drop("series")
    ) == [(limit,)] * len(affine_transforms)


def test_z_scores_handle_volumes_that_overflow_exact_arithmetic(spark):
    volumes = [2**63 - 1, 2**63 - 1, 2**62, 5]
    scored_df = with_z_score(
        table(spark, "volume bigint", *((volume,) for volume in volumes)), "volume"
    )
    expected = sorted(
        (volume - statistics.mean(volumes)) / statistics.stdev(volumes)
        for volume in volumes
    )
    assert [z for (z,) in collect_sorted_rows(scored_df, "z_score")] == pytest.approx(
        expected
    )


def test_alert_feed_excludes_week_exactly_at_threshold(spark):
    assert signals.alert_feed(create_weekly_events_df(spark, [1, 1, 1, 2])).isEmpty()


def test_alert_feed_truncates_dips_first_and_marks_missing_context(spark):
    events_df = create_weekly_events_df(spark, [1, 6, 6, 6, 6, 6, 6, 10])
    feed = collect_sorted_rows(
        signals.alert_feed(events_df), "ranking", "volume", "badge", "lieu_principal"
    )
    assert feed == [(1, 10, "SIGNAL", "N/A"), (2, 1, "SIGNAL", "N/A")]
    assert collect_sorted_rows(signals.alert_feed(events_df, limit=1), "volume") == [
        (10,)
    ]


def test_conflict_share_denominator_includes_null_quad_class(spark):
    events_df = events(
        spark,
        [{"quadclass": 3}, {"quadclass": 1}, {"quadclass": None}],
        "semaine",
        "stability_index",
    )
    assert signals.weekly_profile(events_df).first().pct_conflit == pytest.approx(
        100 / 3
    )


@pytest.mark.parametrize(
    ("volumes", "expected"),
    [
        (range(1, 11), (7, 4, 75, "SURVEILLANCE")),
        (range(1, 21), (17, 10, 70, "SURVEILLANCE")),
        ([1, 2, 3], (2, 2, 0, "SURVEILLANCE")),
        ([0] * 13 + [7], (1, 0, 0, "ALERTE")),
        ([4, 4], (4, 4, 0, None)),
    ],
)
def test_weak_signal_on_short_and_long_series(spark, volumes, expected):
    signal_df = signals.weak_signal(compute_daily_anomalies(spark, list(volumes)))
    assert collect_sorted_rows(
        signal_df, "last_7d", "previous_7d", "trend_pct", "alert_status"
    ) == [expected]


def test_current_score_covers_31_days_but_is_scaled_over_full_history(spark):
    scores = {20250101: (-10.0, -10.0), 20250102: (0.0, 0.0), 20250201: (10.0, -10.0)}
    overrides = [
        {"sqldate": day, "goldsteinscale": goldstein, "avgtone": tone}
        for day, (goldstein, tone) in scores.items()
    ]
    events_df = events(spark, overrides, "event_day")
    assert collect_sorted_rows(
        stability.product_score(events_df), "globaleventid", "product_score"
    ) == [(1, 100), (2, 50), (3, 0)]
    assert collect_sorted_rows(stability.current_product_score(events_df)) == [
        (date(2025, 2, 1), 2, 25, "Instable")
    ]


def test_constant_metric_yields_null_score_and_label(spark):
    constant_df = events(spark, [{}, {}], "event_day")
    assert collect_sorted_rows(
        stability.current_product_score(constant_df), "current_score", "current_label"
    ) == [(None, None)]
    assert collect_sorted_rows(
        geography.zone_tension(constant_df), "tension_index", "tension_level"
    ) == [(None, None)]
    assert collect_sorted_rows(geography.tension_grid(constant_df)) == [
        (28, 8, 2, None, None)
    ]


def test_stability_change_requires_two_non_null_monthly_means(spark):
    def compute_change(*months):
        return collect_sorted_rows(
            stability.stability_change(
                table(spark, "mois string, stability double", *months)
            )
        )

    assert compute_change(("2025-01", 40)) == []
    assert compute_change(("2025-02", 40), ("2025-01", None)) == [
        ("2025-01", "2025-02", None, 40, None, None)
    ]
    assert compute_change(("2025-02", 40), ("2025-01", 40)) == [
        ("2025-01", "2025-02", 40, 40, 0, "recule")
    ]


@pytest.mark.parametrize("limit", [30, None])
def test_edge_uses_lower_weight_direction_and_self_loop_counts_twice(spark, limit):
    events_df = create_pair_events_df(
        spark, ("a", "b", 5, 1.0), ("b", "a", 3, 2.0), ("a", "a", 2, 3.0)
    )
    edges_df = actors.actor_graph_edges(events_df, limit)
    assert collect_sorted_rows(edges_df) == [("A", "A", 2, 3.0), ("A", "B", 3, 2.0)]
    assert collect_sorted_rows(actors.actor_degree(edges_df)) == [("A", 3), ("B", 1)]


def test_most_tense_flags_most_frequent_tense_pair_not_lowest_tone(spark):
    events_df = create_pair_events_df(
        spark,
        ("a", "b", 5, 3.0),
        ("a", "c", 4, -3.0),
        ("a", "d", 3, -9.0),
        ("a", "e", 2, -9.0),
    )
    assert collect_sorted_rows(
        actors.top_relations(events_df), "paire", "nature", "most_tense"
    ) == [
        ("A  >  B", "Cooperation", False),
        ("A  >  C", "Relation tendue", True),
        ("A  >  D", "Relation tendue", False),
    ]


def test_country_shared_by_both_actors_counts_twice(spark):
    overrides = [
        {"actor1countrycode": a, "actor2countrycode": b}
        for a, b in [("XAA", "XAA"), ("BEN", ""), (None, None)]
    ]
    assert collect_sorted_rows(actors.foreign_countries(events(spark, overrides))) == [
        (1, "XAA", 2)
    ]
    assert collect_sorted_rows(
        actors.foreign_countries(events(spark, overrides), home="XAA")
    ) == [(1, "BEN", 1)]


def test_zone_ties_resolve_to_southern_zone(spark):
    overrides = [{"actiongeo_lat": latitude} for latitude in (11.0, 7.0, 9.0)]
    zones_df = geography.zone_stats(
        events(spark, overrides, "macro_zone", "stability_index", "sentiment_proxy")
    )
    extremes = collect_sorted_rows(
        geography.zone_extremes(zones_df), "extreme", "macro_zone"
    )
    assert extremes == [
        ("highest", "Sud . Plateau / Zou"),
        ("lowest", "Sud . Plateau / Zou"),
    ]


def test_sources_with_null_tone_have_no_median_box_stats_or_tone_gap(spark):
    overrides = [{"sourceurl": "https://daily.bj.example", "avgtone": None}]
    overrides += [{"avgtone": tone} for tone in (1.0, 1.0, 2.0, 3.0, 4.0, 20.0)]
    events_df = events(spark, overrides, "source_type")
    tones_df = media.tone_distribution(events_df)
    assert collect_sorted_rows(
        media.source_summary(tones_df), "nb_events", "median_tone"
    ) == [(1, None), (6, 2.5)]
    assert collect_sorted_rows(media.tone_box_stats(tones_df)) == [
        ("Internationale", 6, 1.25, 2.5, 3.75, 1.0, 4.0, 1)
    ]
    assert collect_sorted_rows(
        media.source_tone_gap(events_df), "gap", "notable", "direction"
    ) == [(None, None, None)]


def test_matrix_pivots_to_wide_format(spark):
    events_df = events(
        spark, [{"quadclass": 4, "sqldate": 20250101}, {}, {}], "event_month"
    )
    wide_df = pivot_matrix(
        overview.quad_month_matrix(events_df),
        "quad_class_label",
        "event_month",
        "nb_events",
    )
    assert wide_df.columns == ["quad_class_label", "2025-01", "2025-03"]
    assert collect_sorted_rows(wide_df) == [
        ("Conflit matériel", 1, 0),
        ("Coopération verbale", 0, 2),
    ]
