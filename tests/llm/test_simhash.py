"""Test SimHash fingerprints, near-duplicate pairs and connected components against brute-force references."""

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from pressgauge.llm import hamming, queries, simhash
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_ordered_by_id,
    create_documents_df,
    generate_text,
    table,
    add_conflicting_columns,
    words,
)


def brute_force_fingerprint(text: str | None) -> int:
    tokens = words(ascii_lower(text))
    shingles = (
        [
            " ".join(tokens[start : start + 3])
            for start in range(max(1, len(tokens) - 2))
        ]
        if tokens
        else []
    )
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], dtype=np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * ((hashes >> bit) & 1).sum() > len(hashes)
    )


def reference_component_labels(adjacency: np.ndarray) -> list[int]:
    labels = np.arange(len(adjacency))
    while (
        (min_neighbour_labels := np.where(adjacency, labels, len(labels)).min(axis=1))
        < labels
    ).any():
        labels = np.minimum(labels, min_neighbour_labels)
    return labels.tolist()


def within(keys: np.ndarray, max_distance: int) -> np.ndarray:
    return np.bitwise_count(keys[:, None] ^ keys) <= max_distance


def generate_clustered_keys(count: int) -> np.ndarray:
    """Generate sorted unique keys by flipping 1-5 bits of earlier keys, so many pairs are at the distance threshold."""
    rng = random.Random(3)
    keys = [0, 2**64 - 1, 2**63]
    while len(keys) < count:
        keys.append(
            rng.choice(keys)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    return np.unique(np.array(keys, dtype=np.uint64))


@pytest.mark.parametrize("distance", [0, 1, 3, 6])
def test_trie_join_finds_each_pair_exactly_once(monkeypatch, distance):
    monkeypatch.setattr(hamming, "PAIRS_PER_STEP", 100)
    keys = generate_clustered_keys(600)
    batches = hamming.PatriciaTries(keys, np.array([0])).links(distance)
    actual = sorted(
        sorted(pair) for left, right in batches for pair in zip(left, right)
    )
    assert actual == np.argwhere(np.triu(within(keys, distance), 1)).tolist()


@pytest.mark.parametrize("distance, subtrie_rows", [(4, 10_000), (3, 60)])
def test_splitting_oversized_subtries_preserves_connected_components(
    spark, distance, subtrie_rows
):
    keys = generate_clustered_keys(900)
    signed_keys = keys.view(np.int64).tolist()
    edges = hamming.find_spanning_edges(
        table(spark, "fingerprint bigint", zip(signed_keys)), distance, subtrie_rows
    )
    adjacency = np.zeros((len(keys), len(keys)), dtype=bool)
    for src, dst in edges.distinct().collect():
        adjacency[signed_keys.index(src), signed_keys.index(dst)] = True
    assert reference_component_labels(
        adjacency | adjacency.T
    ) == reference_component_labels(within(keys, distance))


def test_fingerprints_and_components_match_brute_force(spark, tmp_path):
    rng = random.Random(1)
    originals = [generate_text(rng, 300) for _ in range(15)]
    variants = [
        f"{text} {generate_text(rng, suffix_length)}".upper()
        for text in originals
        for suffix_length in (0, 2, 5, 9, 20)
    ]
    texts = [
        *originals,
        *variants,
        *EDGE_CASE_TEXTS,
        "a b c d",
        generate_text(rng, 70_000),
    ]
    create_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))

    keys = np.array(list(map(brute_force_fingerprint, texts)), dtype=np.uint64)
    components = reference_component_labels(within(keys, 3))
    assert any(
        keys[doc_id] != keys[component_id]
        for doc_id, component_id in enumerate(components)
    )
    actual = collect_ordered_by_id(
        queries.near_duplicates(spark, str(tmp_path)), "fingerprint", "component_id"
    )
    assert actual == [
        (f"{key:016x}", component_id) for key, component_id in zip(keys, components)
    ]


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    rows = [
        (5, "same old text"),
        (2, "Same old  text"),
        (2, "Same old  text"),
        (7, None),
        (8, ""),
        (None, "no id"),
    ]
    docs = add_conflicting_columns(table(spark, "doc_id bigint, text string", rows))
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(str(row.doc_id) for row in deduplicated_df.collect()) == [
        "2",
        "7",
        "None",
    ]


def test_deduplication_is_deterministic_for_rows_with_same_id_and_text(spark):
    rows = [(1, "same text", source) for source in ("web", "books", "news")]
    for ordered_rows in (rows, rows[::-1]):
        deduplicated_df = simhash.drop_near_duplicates(
            table(spark, "doc_id bigint, text string, source string", ordered_rows)
        )
        assert collect_ordered_by_id(deduplicated_df, "source") == ["books"]
