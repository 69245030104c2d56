"""Test benchmark overlap detection against a brute-force n-gram search."""

import hashlib
import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import Broadcast

from pressgauge.llm import queries, queries_sql
from pressgauge.llm.decontamination import (
    OverlapThresholds,
    decontaminate,
    find_overlaps,
)
from pressgauge.llm.suffix_automaton import SuffixAutomaton, normalised_words
from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_ordered_by_id,
    create_documents_df,
    generate_text,
    table,
    add_conflicting_columns,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"

short_text_strategy = st.lists(st.sampled_from(["a", "b", "c"]), max_size=14).map(
    " ".join
)


def brute_force_contamination(
    text: str | None, items: list[tuple], window_size: int = 13
) -> tuple[int, set[int], list[str]]:
    def tokenize(raw_text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(raw_text))

    tokens = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize(item)
        ngram_size = min(window_size, len(item))
        ngrams = (
            {
                tuple(item[start : start + ngram_size])
                for start in range(len(item) - ngram_size + 1)
            }
            if item
            else set()
        )
        for start in range(len(tokens) - ngram_size + 1):
            if tuple(tokens[start : start + ngram_size]) in ngrams:
                matched_positions |= set(range(start, start + ngram_size))
                matched_ids.add(item_id)
    return len(tokens), matched_positions, sorted(map(str, matched_ids - {None}))


def build_contaminated_corpus() -> tuple[list, list]:
    rng = random.Random(2)
    items = [
        (item_id, generate_text(rng, rng.choice([6, 13, 14, 40])))
        for item_id in range(12)
    ]
    items += [
        items[3],
        (100, items[2][1]),
        (None, generate_text(rng, 20)),
        (13, None),
        (14, "?!"),
    ]
    texts = [*EDGE_CASE_TEXTS, f"{generate_text(rng, 30_000)} {items[0][1]}"]
    for _ in range(60):
        excerpts = [
            " -- ".join((text or "").split()[rng.choice([0, 0, 1, 9]) :])
            for _, text in rng.sample(items, 3)
        ]
        texts.append(
            f"{excerpts[0].upper()} {generate_text(rng, rng.choice([1, 900]))} {excerpts[1]}_{excerpts[2]}"
        )
    return texts, items


@settings(max_examples=500, deadline=None)
@given(
    st.lists(short_text_strategy, max_size=5), short_text_strategy, st.integers(1, 5)
)
def test_suffix_automaton_matches_brute_force(item_texts, text, window_size):
    items = [(str(item_id), item) for item_id, item in enumerate(item_texts)]
    automaton = SuffixAutomaton(
        [(item_id, item.encode()) for item_id, item in items], window_size
    )
    spans, matched_ids = automaton.scan(normalised_words(text.encode()))
    assert (
        {position for span in spans for position in range(*span)},
        sorted(matched_ids),
    ) == brute_force_contamination(text, items, window_size)[1:]
    assert len(automaton.moves) <= 1 + 2 * sum(len(item.split()) for item in item_texts)


def test_overlap_report_matches_brute_force(spark, tmp_path):
    texts, items = build_contaminated_corpus()
    create_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    table(spark, BENCHMARK_SCHEMA, items).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    expected = [
        (
            num_words,
            len(positions),
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            20 * len(positions) >= max(num_words, 1),
        )
        for num_words, positions, ids in (
            brute_force_contamination(text, items) for text in texts
        )
    ]
    report = queries.benchmark_overlaps(spark, str(tmp_path))
    assert (
        collect_ordered_by_id(
            report, "n_words", "n_hit", "n_items", "items_sha256", "contaminated"
        )
        == expected
    )


def test_overlap_report_matches_sql_on_sample_tables(spark, data_dir):
    assert_same_rows(
        queries.benchmark_overlaps(spark, data_dir),
        run_sql(queries_sql.BENCHMARK_OVERLAPS_SQL, data_dir),
    )


def test_sharded_benchmark_matches_unsharded_result(spark):
    texts, items = build_contaminated_corpus()
    docs = add_conflicting_columns(create_documents_df(spark, texts + texts[-1:]))
    benchmark = table(spark, BENCHMARK_SCHEMA, items)
    unsharded_df, sharded_df = (
        find_overlaps(docs, benchmark, OverlapThresholds(shard_bytes=size))
        for size in (10**6, 900)
    )
    assert unsharded_df.columns == sharded_df.columns
    assert collect_ordered_by_id(
        sharded_df, "spans", "item_ids", "clean_text"
    ) == collect_ordered_by_id(unsharded_df, "spans", "item_ids", "clean_text")


def test_many_shards_match_brute_force_in_two_scans_and_retain_one_broadcast(
    spark, monkeypatch
):
    texts, items = build_contaminated_corpus()
    items += [
        (200 + size, " ".join(texts[-size].split()[2 : 2 + size]))
        for size in range(1, 14)
    ]
    rows_read = spark.sparkContext.accumulator(0)
    broadcast_values = []
    destroyed_broadcasts = []
    original_broadcast = spark.sparkContext.broadcast
    original_destroy = Broadcast.destroy
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda value: broadcast_values.append(value) or original_broadcast(value),
    )
    monkeypatch.setattr(
        Broadcast,
        "destroy",
        lambda shard: destroyed_broadcasts.append(shard) or original_destroy(shard),
    )
    docs = create_documents_df(spark, texts)
    docs = docs.mapInArrow(
        lambda batches: (rows_read.add(len(batch)) or batch for batch in batches),
        docs.schema,
    )

    overlaps = find_overlaps(
        docs, table(spark, BENCHMARK_SCHEMA, items), OverlapThresholds(shard_bytes=250)
    )

    expected = [
        (num_words, len(positions), ids)
        for num_words, positions, ids in (
            brute_force_contamination(text, items) for text in texts
        )
    ]
    assert collect_ordered_by_id(overlaps, "n_words", "n_hit", "item_ids") == expected
    assert (
        rows_read.value == 2 * len(texts)
        and len(broadcast_values) - 1 == len(destroyed_broadcasts) >= 8
    )


def test_drops_documents_at_coverage_threshold_and_removes_overlaps_below_it(spark):
    benchmark = table(spark, BENCHMARK_SCHEMA, [(1, "Qué hora es?")])
    docs = add_conflicting_columns(
        create_documents_df(
            spark,
            [None, "", "(Qué, HORA es)" + " w" * 57, "(Qué, HORA es)" + " w" * 58],
        )
    )
    cleaned_df = decontaminate(docs, benchmark)
    assert cleaned_df.columns == docs.columns
    assert collect_ordered_by_id(cleaned_df, "text") == [None, "", "()" + " w" * 58]
    assert decontaminate(docs, benchmark.limit(0)).count() == 4
