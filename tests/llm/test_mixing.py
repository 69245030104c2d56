"""Test mixing targets against iterative redistribution, flows against exhaustive search, and sampling invariants."""

import random
from collections import Counter
from itertools import product
from math import sumprod
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pressgauge.llm import mixing, queries
from pressgauge.llm.flow import STEPS_PER_EPOCH, solve_word_flow
from pressgauge.llm.stretch_ends import adjust_stretch_boundaries
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import collect_ordered_by_id, table, add_conflicting_columns


def reference_capped_allocation(sizes: list[int], weights: list[int]) -> list[float]:
    capped_sources = set()
    while True:
        remaining_words = sum(sizes) - sum(
            3 * sizes[source] for source in capped_sources
        )
        words_per_weight = remaining_words / sum(
            weight
            for source, weight in enumerate(weights)
            if source not in capped_sources
        )
        sources_over_cap = {
            source
            for source, weight in enumerate(weights)
            if weight * words_per_weight > 3 * sizes[source]
        }
        if sources_over_cap <= capped_sources:
            return [
                (
                    3 * size
                    if source in capped_sources
                    else weights[source] * words_per_weight
                )
                for source, size in enumerate(sizes)
            ]
        capped_sources |= sources_over_cap


def test_assigns_shared_pattern_to_source_that_would_otherwise_be_upsampled():
    sources_by_pattern = {"both": ["a", "b"], "only a": ["a"], "only b": ["b"]}
    flow = solve_word_flow(
        {"both": 100, "only a": 100, "only b": 20},
        sources_by_pattern,
        {"a": 100, "b": 120},
        3,
    )
    assert flow == pytest.approx(
        {("only a", "a"): 100, ("both", "b"): 100, ("only b", "b"): 20}
    )


@pytest.mark.parametrize("seed", range(12))
def test_finds_min_cost_max_flow(seed):
    rng = random.Random(seed)
    sizes = {pattern: rng.randint(1, 3) for pattern in ("a", "ab", "bc", "c")}
    quotas = {source: rng.randint(0, 5) for source in "abc"}
    arcs = [(pattern, source) for pattern in sizes for source in pattern]

    def score_flow(flow: dict) -> tuple[float, float]:
        outflow, inflow = Counter(), Counter()
        for (pattern, source), amount in flow.items():
            outflow[pattern] += amount
            inflow[source] += amount
        is_feasible = all(outflow[p] <= 2 * sizes[p] for p in sizes) and all(
            inflow[s] <= quotas[s] for s in quotas
        )
        return (
            (outflow.total(), -sum(outflow[p] ** 2 / sizes[p] for p in sizes))
            if is_feasible
            else (-1, 0)
        )

    best_score = max(
        score_flow(dict(zip(arcs, amounts)))
        for amounts in product(*(range(quotas[s] + 1) for _, s in arcs))
    )
    actual_score = score_flow(
        solve_word_flow(sizes, {pattern: list(pattern) for pattern in sizes}, quotas, 2)
    )
    assert actual_score[0] == best_score[0] and actual_score[1] >= best_score[1] - 0.02


def test_many_overlapping_patterns_fill_quotas_with_balanced_epochs():
    rng, sources = random.Random(1), range(40)
    sources_by_pattern = {
        pattern: rng.sample(sources, rng.randint(1, 4)) for pattern in range(20_000)
    }
    sizes = {pattern: rng.randint(1, 1000) for pattern in sources_by_pattern}
    quotas = {source: rng.choice([1, 2, 5]) * 100_000 for source in sources}
    epochs, inflow = Counter(), Counter()
    flow = solve_word_flow(sizes, sources_by_pattern, quotas, 3)
    for (pattern, source), num_words in flow.items():
        epochs[pattern] += num_words / sizes[pattern]
        inflow[source] += num_words
    assert inflow == pytest.approx(quotas)
    min_epochs = {
        source: min(
            epochs[p] for p in sources_by_pattern if source in sources_by_pattern[p]
        )
        for source in sources
    }
    assert all(
        epochs[pattern] <= min_epochs[source] + 1.001 / STEPS_PER_EPOCH
        for pattern, source in flow
    )


@pytest.mark.parametrize("seed", range(30))
def test_boundary_adjustment_minimizes_quota_error_with_whole_documents(seed):
    rng = random.Random(seed)
    sizes = [int(20 * rng.paretovariate(0.7)) for _ in range(5)]
    quota = rng.uniform(0.1, 1) * sum(sizes)
    stretch = {
        "stop": quota,
        "epochs": 0,
        "last_draw": 1,
        "shortfall": quota - sum(sizes[:2]),
    }
    (adjusted_stretch,) = adjust_stretch_boundaries(
        [stretch],
        [{"draw": index, "size": size} for index, size in enumerate(sizes)],
        3,
    )
    sampled_words = sum(
        size * adjusted_stretch["passes"].get(index, index <= 1)
        for index, size in enumerate(sizes)
    )
    min_error = min(
        abs(sumprod(sizes, copies) - quota) for copies in product(range(4), repeat=5)
    )
    assert abs(sampled_words - quota) <= min_error + 0.015 * quota


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_sample_sources_are_within_five_percent_of_target(spark, data_dir, scale):
    source_totals = (
        queries.source_mix(spark, str(Path(data_dir).with_name(scale)))
        .groupBy("source", "target")
        .sum("taken")
    )
    assert all(
        sampled_words == pytest.approx(target, rel=0.05)
        for _, target, sampled_words in source_totals.collect()
    )


def test_duplicate_rows_share_assignment_and_small_overlaps_meet_quotas(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, rng.sample("abcd", rng.randint(1, 4)), int(9 * rng.paretovariate(1)))
        for doc_id in range(80)
    ]
    docs = table(
        spark, "doc_id bigint, sources array<string>, size bigint", rows + rows[:20]
    )
    quota = 0.4 * sum(size for _, _, size in rows)
    plan = mixing.plan_mix(
        docs,
        table(
            spark, "source string, target double", [(name, quota) for name in "abcd"]
        ),
    )
    assert plan.assign(docs).select("doc_id", "taken_for").distinct().count() == 80
    assert [
        num_words
        for _, num_words in plan.mix(docs).groupBy("taken_for").sum("size").collect()
    ] == [pytest.approx(quota, rel=0.1)] * 4


def test_each_source_approximates_target_within_three_epoch_cap(spark, tmp_path):
    rng = random.Random(1)
    doc_counts = {"": 3, "B": 600, "a": 40, "z": 25, "Ｚ": 90, "𠮷": 200, None: 150}
    rows = [
        ("w " * rng.randint(0, 40), source)
        for source, count in doc_counts.items()
        for _ in range(count)
    ]
    rows += [(None, "a"), ("w\n" * 5000, "B")]
    docs = table(
        spark,
        "doc_id bigint, text string, source string",
        [(doc_id, *row) for doc_id, row in enumerate(rows)],
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    mix_rows = queries.source_mix(spark, str(tmp_path)).collect()
    sizes = [
        sum(
            len((text or "").split())
            for text, doc_source in rows
            if doc_source == source
        )
        for source in doc_counts
    ]
    assert len(mix_rows) == len(rows)
    for source, size, target in zip(
        doc_counts, sizes, reference_capped_allocation(sizes, [5, 2, 1, 5, 2, 1, 5])
    ):
        source_rows = [row for row in mix_rows if row.source == source]
        assert all(
            (row.source_size, row.target) == pytest.approx((size, target))
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert max(row.copies for row in source_rows) <= min(
            3, min(row.copies for row in source_rows) + 1
        )


def test_overlapping_sources_meet_targets_regardless_of_partitioning(spark):
    memberships = (
        [["a"]] * 100
        + [["b", "a", "b"], ["a", "b"]] * 50
        + [["b"]] * 20
        + [[], None, ["unwanted"]]
    )
    docs = table(spark, "doc_id bigint, sources array<string>", enumerate(memberships))
    targets = table(
        spark,
        "source string, target double",
        [("a", 1000.0), ("b", 2400.0), ("absent", 5.0)],
    )
    plan, repartitioned_plan = (
        mixing.plan_mix(df, targets, size=F.lit(10))
        for df in (docs, docs.repartition(5))
    )

    mixed_df = plan.mix(add_conflicting_columns(docs))
    assert Counter(row.taken_for for row in mixed_df.collect()) == {"a": 100, "b": 240}
    assert (
        collect_ordered_by_id(plan.assign(docs), "copies")
        == [1] * 100 + [2] * 120 + [0] * 3
    )
    assert collect_sorted_rows(repartitioned_plan.stretches) == collect_sorted_rows(
        plan.stretches
    )


def test_targets_are_capped_by_available_data_and_require_positive_weight(spark):
    rows = [("a", 10, 1.0), ("b", 0, 4.0), ("c", 90, 0.0), ("d", 50, None)]
    sources = table(spark, "source string, source_size bigint, weight double", rows)
    assert collect_sorted_rows(
        mixing.with_capped_targets(sources), "source", "target"
    ) == [("a", 30), ("b", 0), ("c", 0), ("d", 0)]


def test_targets_for_many_skewed_sources_match_reference_across_partitions(
    spark, many_partitions
):
    rng = random.Random(2)
    sizes = [int(rng.paretovariate(0.9)) for _ in range(3000)]
    names = [f"s{index:04}" for index in range(len(sizes) - 1)] + [None]
    targets = queries.compute_source_targets(
        table(spark, "source string, size bigint", zip(names, sizes))
    )
    expected = reference_capped_allocation(sizes, [5, 2, 1] * 1000)
    assert dict(targets.select("source", "target").collect()) == pytest.approx(
        dict(zip(names, expected))
    )


def test_targets_handle_empty_sources_and_empty_input(spark):
    sources = table(
        spark,
        "source string, source_size bigint, weight double",
        [("a", None, 1.0), ("b", 0, 2.0)],
    )
    assert collect_sorted_rows(
        mixing.with_capped_targets(sources), "source", "target"
    ) == [("a", 0), ("b", 0)]
    assert mixing.with_capped_targets(sources.limit(0)).isEmpty()
