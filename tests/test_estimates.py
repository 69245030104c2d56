"""Test that sketch-based queries stay within their error bounds of the exact results."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressgauge.operators import media
from pressgauge.queries import media as queries
from pressgauge.queries.inputs import read_serving_events


def assert_quartiles_within_one_percent(
    estimates_df: DataFrame, events_df: DataFrame
) -> None:
    tones_by_domain = defaultdict(list)
    for domain, tone in events_df.select("source_domain", "avgtone").dropna().collect():
        tones_by_domain[domain].append(tone)
    rows = estimates_df.collect()
    assert {row.source_domain: row.nb_toned for row in rows} == {
        domain: len(tones) for domain, tones in tones_by_domain.items()
    }
    for domain, count, *quartiles in rows:
        tones = np.array(tones_by_domain[domain])
        assert (
            tones.min() <= quartiles[0] <= quartiles[1] <= quartiles[2] <= tones.max()
        )
        for quantile, estimate in zip((0.25, 0.5, 0.75), quartiles):
            assert (tones < estimate).sum() <= (quantile + 0.01) * count + 1
            assert (tones <= estimate).sum() >= (quantile - 0.01) * count - 1


def assert_reach_within_five_percent(
    estimates_df: DataFrame, events_df: DataFrame
) -> None:
    distinct_counts = [
        F.count_distinct(F.nullif(name, F.lit("")))
        for name in ("sourceurl", "source_domain", "actor1name")
    ]
    exact_rows = sorted(
        events_df.groupBy("semaine").agg(F.count("*"), *distinct_counts).collect()
    )
    for actual, expected in zip(
        sorted(estimates_df.collect()), exact_rows, strict=True
    ):
        assert actual[:2] == expected[:2]
        for estimate, exact_count in zip(actual[2:], expected[2:]):
            assert abs(estimate - exact_count) <= (
                max(2, 0.05 * exact_count) if exact_count else 0
            )


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir", "empty_dir"])
def test_approximate_queries_stay_within_error_bounds(request, spark, tables):
    input_dir = request.getfixturevalue(tables)
    events_df = read_serving_events(spark, input_dir, "source_domain", "semaine")
    assert_quartiles_within_one_percent(
        queries.approx_outlet_tone_quartiles(spark, input_dir), events_df
    )
    assert_reach_within_five_percent(
        queries.approx_weekly_reach(spark, input_dir), events_df
    )


def test_error_bounds_hold_for_groups_exceeding_sketch_capacity(spark):
    events_df = spark.range(0, 300_000, 1, 16).selectExpr(
        "date_add(DATE'2025-01-06', 7 * int(id % 3)) AS semaine",
        "concat('outlet', int(log2(id + 1))) AS source_domain",
        "concat('story/', id) AS sourceurl",
        "if(id % 3 = 0, '', string(id % 5000)) AS actor1name",
        "10 * sin(id) AS avgtone",
    )
    assert_quartiles_within_one_percent(
        media.approx_outlet_tone_quartiles(events_df), events_df
    )
    assert_reach_within_five_percent(media.approx_weekly_reach(events_df), events_df)
