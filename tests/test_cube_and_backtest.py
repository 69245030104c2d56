"""Test that cube metrics match event-level metrics and that the early-warning backtest is point-in-time correct."""

from datetime import date, timedelta
from functools import partial

import pytest

from pressgauge.execution import run_concurrently
from pressgauge.operators import backtest, signals
from pressgauge.operators.selection import Selection, filter_events
from pressgauge.plans import cube
from pressgauge.queries.inputs import WATCH_LIST, read_serving_events
from pressgauge.sources.scratch import materialize
from tests import samples
from tests.comparing import assert_same_rows, collect_sorted_rows

SELECTIONS = {
    "everything": Selection(),
    "the watch list": WATCH_LIST,
    "one day": Selection(date(2025, 11, 30), date(2025, 11, 30)),
    "nothing": Selection(pillars=["absent"]),
}


@pytest.fixture(scope="module")
def published(spark, awkward_dir, tmp_path_factory):
    events_df = materialize(
        read_serving_events(
            spark, awkward_dir, *cube.CUBE_INPUT_COLUMNS, "mois", "semaine"
        ),
        "events",
    )
    output_dir = str(tmp_path_factory.mktemp("cube"))
    cube.publish_cube(events_df, output_dir)
    return events_df, output_dir


def create_recorded_events_df(spark, *reports: tuple[int, int, int]):
    """Create events from (event day, recorded day, article count) tuples, with days as offsets from 2025-01-01."""
    rows = (
        (*(date(2025, 1, 1) + timedelta(day) for day in days), articles, 0.0, 0.0)
        for *days, articles in reports
    )
    schema = "event_day date, event_date date, numarticles long, avgtone double, goldsteinscale double"
    return samples.table(spark, schema, *rows)


@pytest.mark.parametrize("selection", SELECTIONS)
def test_cube_metrics_read_only_the_cube_and_match_filtered_events(
    spark, published, selection
):
    (events_df, output_dir), event_filter = published, SELECTIONS[selection]
    metrics = cube.query_cube_metrics(spark, output_dir, event_filter)
    filtered_df = filter_events(events_df, event_filter)
    assert all(
        output_dir in path
        for metric_df in metrics.values()
        for path in metric_df.inputFiles()
    )
    checks = [
        partial(assert_same_rows, metrics[name], metric_fn(filtered_df))
        for name, (metric_fn, _) in cube.CUBE_METRICS.items()
    ]
    run_concurrently(spark, *checks)


def test_cube_metrics_require_published_cube(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no complete cube"):
        cube.query_cube_metrics(spark, str(tmp_path))


def test_score_at_threshold_triggers_warning_and_late_data_revises_it(spark):
    backtest_df = backtest.backtest_early_warning(
        create_recorded_events_df(spark, (0, 0, 1), (1, 1, 2), (2, 2, 3), (0, 5, 40))
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            backtest_df,
            "as_of",
            "known_days",
            "alert_status",
            "final_status",
            "revised",
        )
    ] == [
        (1, None, "SURVEILLANCE", True),
        (2, "NORMAL", "NORMAL", False),
        (3, "SURVEILLANCE", "NORMAL", True),
        (3, "NORMAL", "NORMAL", False),
    ]
    assert collect_sorted_rows(backtest.warning_reliability(backtest_df)) == [
        (4, 2, 0, 1, 1, 0.0, 0.0)
    ]


def test_backtest_matches_live_warning_for_volumes_too_large_for_exact_arithmetic(
    spark,
):
    events_df = create_recorded_events_df(
        spark, *((day, 30 - day, 4 * 10**18 - day**2 * 10**16) for day in range(20))
    )
    common_columns = [
        "event_day",
        "volume_articles",
        "z_score",
        "trend_pct",
        "alert_status",
    ]
    latest_df = backtest.backtest_early_warning(events_df).filter(
        "as_of = '2025-01-31'"
    )
    assert_same_rows(
        latest_df.select(common_columns),
        signals.weak_signal(signals.daily_anomalies(events_df)).select(common_columns),
    )
