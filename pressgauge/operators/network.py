"""Graph algorithms on the network of named actors: connected components and PageRank.

Both algorithms iterate with joins and aggregations over an edge table and write intermediate results to the
shared checkpoint directory. Adjacency lists are never collected, so high-degree nodes are safe to process.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressgauge.execution import (
    TaskRowLimits,
    cached,
    create_non_adaptive_session,
    repartition_and_sort,
)
from pressgauge.operators.actors import ACTOR_NAME_COLUMNS
from pressgauge.operators.cleaning import UNKNOWN_ACTOR
from pressgauge.operators.joins import (
    lookup_join,
    estimate_numeric_bytes,
    size_in_bytes,
)
from pressgauge.sources.scratch import materialize, release

# Actors with more outgoing edges than this are sharded across tasks to limit skew.
EDGES_PER_SHARD = 250_000
EDGES_PER_TASK = TaskRowLimits(fewest=20_000, most=2_000_000)

# Number of PageRank iterations between checkpoints and convergence checks.
STEPS_PER_CHECK = 14


@dataclass(frozen=True)
class Network:
    """Graph of ``actors`` (node, actor) and ``links`` (src, dst, weight), with numeric IDs to avoid shuffling names."""

    actors: DataFrame
    links: DataFrame
    nb_actors: int
    nb_links: int

    @classmethod
    def of(cls, events: DataFrame) -> Self:
        """Build initiator-to-target edges weighted by event count, excluding unknown and empty actor names."""
        has_initiator, has_target = (
            ~F.col(name_col).isin(UNKNOWN_ACTOR, "") for name_col in ACTOR_NAME_COLUMNS
        )
        pairs = (
            events.filter(has_initiator & has_target)
            .groupBy(*ACTOR_NAME_COLUMNS)
            .agg(F.count("*").alias("weight"))
        )
        pairs = materialize(pairs, "pairs")
        names = pairs.select(
            F.explode(F.array(*ACTOR_NAME_COLUMNS)).alias("actor")
        ).distinct()
        actors = materialize(
            names.select(F.monotonically_increasing_id().alias("node"), "actor"),
            "actors",
        )
        actor_count, actor_bytes = actors.agg(
            F.count("*"), size_in_bytes(actors)
        ).first()
        links = pairs
        for name_col, endpoint in zip(ACTOR_NAME_COLUMNS, ("src", "dst")):
            links = lookup_join(
                links,
                actors.toDF(endpoint, name_col),
                [name_col],
                actor_bytes,
                keys_from=pairs,
            )
        return cls(
            actors, links.select("src", "dst", "weight"), actor_count, pairs.count()
        )


def actor_components(events: DataFrame) -> DataFrame:
    """Return each actor's degree and connected component, identified by the component's smallest actor name."""
    network = Network.of(events)
    edges = materialize(_to_undirected(network.links), "edges")
    degrees = (
        edges.select(F.explode(F.array("src", "dst")).alias("node"))
        .groupBy("node")
        .count()
    )
    members = (
        network.actors.join(degrees, "node")
        .join(connected_components(edges), "node", "left")
        .select(
            "actor",
            F.col("count").alias("degree"),
            F.coalesce("leader", "node").alias("circle"),
        )
    )
    members = materialize(members, "members")
    components = members.groupBy("circle").agg(
        F.min("actor").alias("component"), F.count("*").alias("component_size")
    )
    return lookup_join(members, components, ["circle"]).drop("circle")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` with an edge (src, dst) to another node to its component's representative, ``leader``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): nodes merge into nearby leaders until no
    edges remain. Each level shrinks the graph by a constant factor on average, so the number of levels
    is logarithmic even for a path graph.
    """
    levels = []
    remaining_edges = edges.filter("src <> dst")
    while edge_count := remaining_edges.count():
        level_bytes = estimate_numeric_bytes(2 * edge_count, 2)
        leaders = materialize(
            _choose_leaders(remaining_edges, len(levels), level_bytes), "leaders"
        )
        levels.append((leaders, level_bytes))
        previous_edges = remaining_edges
        remaining_edges = materialize(
            _contract_edges(remaining_edges, leaders, level_bytes), "edges"
        )
        release(previous_edges)
    if not levels:
        return remaining_edges.select(
            F.col("src").alias("node"), F.col("dst").alias("leader")
        )

    roots, roots_bytes = levels.pop()
    for leaders, level_bytes in reversed(levels):
        joined = lookup_join(
            leaders, roots.toDF("leader", "final"), ["leader"], roots_bytes
        )
        roots = joined.select("node", F.coalesce("final", "leader").alias("leader"))
        roots_bytes = level_bytes
    return roots


def actor_influence_rank(
    events: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Return each actor's weighted PageRank as ``influence``, with a relative error of at most ``tolerance``."""
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError("damping must be in [0, 1) and tolerance positive")
    network = Network.of(events)
    visits = _expected_visits(network, damping, tolerance / (1 + tolerance))
    influence = F.col("visits") / visits.agg(F.sum("visits")).scalar()
    return network.actors.join(visits, "node").select(
        "actor", influence.alias("influence")
    )


def _to_undirected(links: DataFrame) -> DataFrame:
    return links.select(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
    ).distinct()


def _choose_leaders(edges: DataFrame, level: int, level_bytes: int) -> DataFrame:
    """Choose each node's leader: its lowest-hash neighbour, or that neighbour's candidate if its hash is lower.

    The extra hop lets a hub and all its leaves get the same leader in one round.
    """

    def hash_node(node_col: str) -> Column:
        return F.xxhash64(F.lit(level), node_col)

    neighbours = edges.selectExpr("stack(2, src, dst, dst, src) AS (node, neighbour)")
    candidates = neighbours.groupBy("node").agg(
        F.min_by("neighbour", hash_node("neighbour")).alias("pick")
    )
    candidate_pairs = lookup_join(
        candidates, candidates.toDF("pick", "next_pick"), ["pick"], level_bytes
    )
    leader = F.when(
        hash_node("pick") <= hash_node("next_pick"), F.col("pick")
    ).otherwise(F.col("next_pick"))
    return candidate_pairs.select("node", leader.alias("leader"))


def _contract_edges(
    edges: DataFrame, leaders: DataFrame, level_bytes: int
) -> DataFrame:
    """Replace each endpoint with its leader, dropping self-loops and duplicate edges."""
    joined = edges
    for endpoint in ("src", "dst"):
        joined = lookup_join(
            joined,
            leaders.toDF(endpoint, f"{endpoint}_leader"),
            [endpoint],
            level_bytes,
            keys_from=edges,
        )
    return _to_undirected(
        joined.selectExpr("src_leader AS src", "dst_leader AS dst").filter("src <> dst")
    )


def _expected_visits(network: Network, damping: float, shortfall: float) -> DataFrame:
    """Compute expected visits per node when a random walk starts at every node and stops instead of teleporting.

    PageRank is proportional to the result, which avoids a global sum over dangling nodes in each iteration.
    Visits increase monotonically. If the latest iteration added at most ``g`` times each node's value after the
    first, all later iterations together add at most ``2 * g`` of its limit. This bound is the convergence criterion.
    """
    spark = network.actors.sparkSession
    num_partitions = EDGES_PER_TASK.partitions(
        spark, network.nb_actors + network.nb_links
    )
    iteration_session = create_non_adaptive_session(spark, num_partitions)
    transitions = materialize(
        _build_transitions(network, damping), "moves", into=iteration_session
    )
    visits = transitions.filter("shards > 0").select(
        "node", F.lit(1.0).alias("visits"), F.col("shards").alias("copies")
    )
    # If no node is sharded, aggregated visits stay co-partitioned with transitions: one shuffle per iteration.
    join_keys = ["node"] if visits.filter("copies > 1").isEmpty() else ["node", "shard"]

    with cached(
        repartition_and_sort(transitions, num_partitions, *join_keys)
    ) as transitions:
        while True:
            previous_visits = visits
            for _ in range(STEPS_PER_CHECK):
                visits = _run_pagerank_step(visits, transitions, join_keys)
            visits = materialize(visits, "visits")
            release(previous_visits)
            if visits.filter(2 * F.col("growth") > shortfall).isEmpty():
                return materialize(
                    visits.select("node", "visits"), "visits", into=spark
                )


def _build_transitions(network: Network, damping: float) -> DataFrame:
    """Build transition probabilities (``chance``) from ``node`` to ``dst``, sharding the edges of high-degree nodes.

    Each node also gets a zero-probability self-loop, its only row with ``shards`` above 0. This keeps
    nodes without incoming edges in the result of every iteration.
    """
    links = materialize(network.links, "links")
    outgoing_stats = links.groupBy("src").agg(
        F.sum("weight").alias("total"),
        F.ceil(F.count("*") / EDGES_PER_SHARD).cast("int").alias("shards"),
    )
    self_loops = network.actors.join(
        outgoing_stats, F.col("node") == F.col("src"), "left"
    ).selectExpr(
        "node",
        "0 AS shard",
        "node AS dst",
        "0D AS chance",
        "coalesce(shards, 1) AS shards",
    )
    transitions = lookup_join(
        links, outgoing_stats, ["src"], estimate_numeric_bytes(network.nb_actors, 3)
    ).select(
        "src",
        F.pmod(F.hash("dst"), "shards"),
        "dst",
        damping * F.col("weight") / F.col("total"),
        F.lit(0),
    )
    return self_loops.union(transitions)


def _run_pagerank_step(
    visits: DataFrame, transitions: DataFrame, keys: list[str]
) -> DataFrame:
    if "shard" in keys:
        visits = visits.withColumn(
            "shard", F.explode(F.expr("sequence(0, copies - 1)"))
        )
    contributions = transitions.join(visits.hint("merge"), keys).groupBy(
        F.expr("dst AS node")
    )
    return contributions.agg(
        F.expr("1 + sum(visits * chance) AS visits"),
        F.expr("max(shards) AS copies"),
        F.expr(
            "(1 + sum(visits * chance) - max(if(shards > 0, visits, 0))) / (1 + sum(chance)) AS growth"
        ),
    )
