"""Check connected components and PageRank against brute-force implementations.

The synthetic graph includes a hub, a long chain, cycles and self-loops.
"""

import random
from collections import Counter

import numpy as np
import pytest

from pressgauge.operators import joins, network
from pressgauge.queries import actors
from pressgauge.queries.inputs import read_dated_events
from tests.comparing import collect_sorted_rows
from tests.samples import table

PLACEHOLDER_ACTORS = {"UNKNOWN", ""}


def generate_edges() -> list[tuple[str, str]]:
    rng = random.Random(5)
    chain = [f"LINK {n}" for n in rng.sample(range(1000), 150)]
    edges = list(zip(chain, chain[1:]))
    edges += [("HUB", f"LEAF {n}") for n in range(90)] + [
        (f"LEAF {n}", "HUB") for n in range(0, 90, 2)
    ] * 3
    edges += [
        ("𠮷", "Ｚ"),
        ("Ｚ", "𠮷"),
        ("X", "Y"),
        ("Y", "Z"),
        ("Z", "X"),
        ("Z", "Z"),
        ("ALONE", "ALONE"),
    ]
    return edges + [("HUB", "UNKNOWN"), ("UNKNOWN", "X"), ("", "ALONE"), ("UNSEEN", "")]


def expected_components(edges: list[tuple[str, str]]) -> list[tuple]:
    undirected_edges = {
        tuple(sorted(edge)) for edge in edges if not PLACEHOLDER_ACTORS & set(edge)
    }
    degrees = Counter(actor for edge in undirected_edges for actor in edge)
    components = {actor: {actor} for actor in degrees}
    for a, b in undirected_edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return sorted(
        (actor, degrees[actor], min(component), len(component))
        for actor, component in components.items()
    )


def expected_pagerank(edges: list[tuple[str, str]]) -> dict[str, float]:
    edges = [edge for edge in edges if not PLACEHOLDER_ACTORS & set(edge)]
    node_index = {
        actor: index
        for index, actor in enumerate({actor for edge in edges for actor in edge})
    }
    n = len(node_index)
    weights = np.zeros((n, n))
    for src, dst in edges:
        weights[node_index[src], node_index[dst]] += 1
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    return dict(
        zip(
            node_index,
            np.linalg.solve(
                np.eye(n) - 0.85 * transition_matrix.T, np.full(n, 0.15 / n)
            ),
        )
    )


@pytest.fixture(params=["small", "as if large"])
def linked(request, spark, monkeypatch):
    if request.param == "as if large":
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
        monkeypatch.setattr(network, "EDGES_PER_SHARD", 20)
    return table(spark, "actor1name string, actor2name string", *generate_edges())


def test_connected_components_match_brute_force(linked):
    assert collect_sorted_rows(network.actor_components(linked)) == expected_components(
        generate_edges()
    )


def test_pagerank_is_within_tolerance_of_exact_solution(spark, linked):
    ranks = dict(collect_sorted_rows(network.actor_influence_rank(linked)))
    assert ranks == pytest.approx(expected_pagerank(generate_edges()), rel=1e-3, abs=0)
    assert sum(ranks.values()) == pytest.approx(1)
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def test_graph_queries_match_brute_force_on_sample_data(spark, data_dir):
    edges = collect_sorted_rows(
        read_dated_events(spark, data_dir), "actor1name", "actor2name"
    )
    assert collect_sorted_rows(
        actors.actor_components(spark, data_dir)
    ) == expected_components(edges)
    ranks = dict(collect_sorted_rows(actors.actor_influence_rank(spark, data_dir)))
    assert ranks == pytest.approx(expected_pagerank(edges), rel=1e-3, abs=0)


def test_empty_input_returns_no_actors(spark, empty_dir):
    assert actors.actor_components(spark, empty_dir).isEmpty()
    assert actors.actor_influence_rank(spark, empty_dir).isEmpty()
