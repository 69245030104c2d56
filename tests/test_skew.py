"""Generic operators return exact results and balance work across tasks when keys are skewed."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pressgauge.operators import joins
from pressgauge.operators.grouping import profile_groups
from pressgauge.operators.ranking import quantile, with_group_positions
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.samples import table

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def nothing_fits(monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)


def test_large_lookup_join_distributes_hot_keys_and_preserves_rows(spark, nothing_fits):
    skewed_df = spark.range(9000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END AS key"
    )
    lookup_df = spark.range(6000).selectExpr(
        "id AS key", "concat('label ', id) AS label"
    )
    joined_df = joins.lookup_join(skewed_df, lookup_df, ["key"])
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", "left"))
    partition_sizes = Counter(
        row[0] for row in joined_df.select(F.spark_partition_id(), "label").collect()
    )
    assert max(partition_sizes.values()) < 3000


def test_table_size_includes_string_bytes(spark):
    assert (
        joins.measure_table_bytes(table(spark, "name string", ("é" * 5000,), (None,)))
        > 10_000
    )


@pytest.mark.parametrize(
    "value",
    [
        "binary(space(9000))",
        "array_repeat(id, 1200)",
        "struct(space(9000))",
        "map(id, space(9000))",
    ],
)
def test_table_size_includes_binary_and_nested_values(spark, value):
    assert (
        joins.measure_table_bytes(
            spark.range(2).selectExpr(f"if(id = 0, {value}, NULL) AS `a.b`")
        )
        > 9000
    )


@pytest.mark.parametrize("limit", [0, joins.BROADCAST_BYTES])
def test_filter_by_batch_keys_is_exact_at_any_broadcast_threshold(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    batch_df = table(spark, "id bigint", (3,), (3,), (8,), (500,))
    assert collect_sorted_rows(
        joins.filter_by_batch_keys(spark.range(100), batch_df, "id")
    ) == [(3,), (8,)]
    assert joins.filter_by_batch_keys(
        spark.range(100), batch_df.filter("id < 0"), "id"
    ).isEmpty()


def test_group_positions_are_consecutive_across_range_partitions(spark):
    skewed_df = spark.range(2000).selectExpr(
        "if(id % 100 = 0, 'small', 'large') AS kind", "xxhash64(id) AS draw"
    )
    ranked_df = with_group_positions(skewed_df, ["kind"], "draw")
    assert len(ranked_df.inputFiles()) == 8
    expected = [("large", n, 1980) for n in range(1980)] + [
        ("small", n, 20) for n in range(20)
    ]
    assert [
        (kind, position, size)
        for kind, _, position, size in collect_sorted_rows(ranked_df)
    ] == expected


def test_frequency_weighted_quantiles_match_quantiles_of_raw_values(spark):
    rng = random.Random(3)
    groups = {
        n: [rng.choice([0.0, rng.gauss(0, 3), rng.random()]) for _ in range(n)]
        for n in (1, 2, 5, 600)
    }
    value_counts = [
        (size, value, count)
        for size, values in groups.items()
        for value, count in Counter(values).items()
    ]
    ranked_df = with_group_positions(
        table(spark, "size int, value double, times bigint", *value_counts),
        ["size"],
        "value",
        "times",
    )
    probabilities = [0.0, 0.25, 0.5, 0.9, 1.0]
    for size, *actual in (
        ranked_df.groupBy("size")
        .agg(*(quantile("value", p, "times") for p in probabilities))
        .collect()
    ):
        assert actual == pytest.approx(np.quantile(groups[size], probabilities))


def test_group_mode_ignores_nulls_and_breaks_ties_by_code_point(spark):
    rows = [
        ("a", "𠮷", 1.0),
        ("a", "Ｚ", None),
        ("a", None, 3.0),
        ("a", None, None),
        ("b", None, None),
    ]
    df = table(spark, "key string, name string, tone double", *rows).repartition(4)
    profiles_df = profile_groups(
        df, ["key"], {"usual": "name", "own": "key"}, {"mean": "tone"}
    )
    assert collect_sorted_rows(profiles_df) == [
        ("a", 4, 2.0, "Ｚ", "a"),
        ("b", 1, None, "N/A", "b"),
    ]
