"""Mix sources to target weights, where a document may belong to several sources.

Documents are aggregated by *pattern*, the set of sources they belong to. A min-cost flow allocates each pattern's
words to the source quotas, with an increasing cost for repetition. Within a pattern, documents are ordered cyclically
by a seeded hash (``draw``), and sources are assigned consecutive segments. Each segment is stored as its boundary hash
plus a few overrides, so sampling takes one comparison per document. No text is sorted, and a source of any size is
distributed across all tasks.
"""

import json
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pressgauge.functions.names import unique_column_name
from pressgauge.functions.values import ColumnOrName, as_column
from pressgauge.llm.columns import make_struct
from pressgauge.llm.flow import solve_word_flow
from pressgauge.llm.stretch_ends import TOLERANCE, adjust_stretch_boundaries
from pressgauge.operators.joins import lookup_join
from pressgauge.operators.network import connected_components
from pressgauge.operators.ranking import with_group_positions
from pressgauge.sources.scratch import materialize, release

# Each source's segment ends after ``epochs`` full passes plus the documents up to ``last_draw``. ``passes`` overrides
# the cumulative copy count at that boundary for individual documents, keyed by sampling hash.
SEGMENTS_SCHEMA = "array<struct<source: string, epochs: int, last_draw: bigint, passes: map<string, int>>>"

# Number of documents near each segment boundary that may be sampled out of order to meet the quota.
NEARBY_DOCUMENTS = 32


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan built with ``sources`` and ``seed``. ``stretches`` holds the segments, one row per pattern."""

    stretches: DataFrame
    sources: Column
    seed: int

    def assign(self, docs: DataFrame) -> DataFrame:
        """Add ``copies``, the document's copy count in the mix, and ``taken_for``, the source of each copy."""
        pattern_col = unique_column_name(docs, "pattern")
        segments_col = unique_column_name(docs, "stretches")
        keyed = docs.withColumn(pattern_col, _pattern(self.sources))
        joined = lookup_join(
            keyed, self.stretches.toDF(pattern_col, segments_col), [pattern_col]
        )
        joined = joined.withColumn(
            segments_col,
            F.from_json(F.coalesce(segments_col, F.lit("[]")), SEGMENTS_SCHEMA),
        )

        def add_copies(acc: Column, segment: Column) -> Column:
            default_passes = segment.epochs + F.when(
                _sampling_hash(self.seed) <= segment.last_draw, 1
            ).otherwise(0)
            passes = F.coalesce(
                F.try_element_at(
                    segment.passes, _sampling_hash(self.seed).cast("string")
                ),
                default_passes,
            )
            return F.concat(acc, F.array_repeat(segment.source, passes - F.size(acc)))

        assigned = joined.withColumn(
            "taken_for",
            F.aggregate(segments_col, F.array().cast("array<string>"), add_copies),
        )
        return assigned.withColumn("copies", F.size("taken_for")).drop(
            pattern_col, segments_col
        )

    def mix(self, docs: DataFrame) -> DataFrame:
        """Return one row per sampled copy, with its zero-based ``copy`` index and its source in ``taken_for``."""
        copies_col = unique_column_name(docs, "copies")
        indexed_copies = F.transform(
            "taken_for", lambda source, index: make_struct(copy=index, taken_for=source)
        )
        exploded = self.assign(docs).withColumn(copies_col, F.explode(indexed_copies))
        return exploded.withColumns(
            {name: F.col(copies_col)[name] for name in ("copy", "taken_for")}
        ).drop(copies_col)


def with_capped_targets(
    sources: DataFrame, fraction: float = 1.0, max_epochs: int = 3
) -> DataFrame:
    """Add ``target`` to a table with one row per source and its ``source_size`` and ``weight``.

    The budget, a ``fraction`` of all words, is allocated by weight. Each source is capped at ``max_epochs`` times its
    size, and any excess is redistributed to the others by weight. Sources with a null size, or a null or non-positive
    weight, get a target of 0.

    Each redistribution is a single aggregation, so this scales to any number of sources. It is a Newton step on the
    words per unit of weight, and the set of capped sources converges in a few iterations.
    """
    weight = F.greatest(F.nanvl(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    size = F.zeroifnull("source_size")
    cap = F.when(weight > 0, max_epochs * size).otherwise(0).cast("double")
    bounds = materialize(
        sources.select(size.alias("size"), weight.alias("weight"), cap.alias("cap")),
        "sources",
    )

    rate, prev_nb_capped = 0.0, None
    while True:
        is_capped = F.col("cap") <= F.col("weight") * rate
        remaining_budget = fraction * F.sum("size") - F.sum(
            F.when(is_capped, F.col("cap")).otherwise(0)
        )
        candidate_rate = F.try_divide(
            remaining_budget, F.sum(F.when(~is_capped, F.col("weight")))
        )
        nb_capped, next_rate = bounds.agg(
            F.count_if(is_capped), F.greatest(candidate_rate, F.lit(rate))
        ).first()
        if nb_capped == prev_nb_capped:
            release(bounds)
            return sources.withColumn("target", F.least(cap, weight * rate))
        rate, prev_nb_capped = next_rate, nb_capped


def plan_mix(
    docs: DataFrame,
    targets: DataFrame,
    sources: ColumnOrName = "sources",
    size: ColumnOrName = "size",
    max_epochs: int = 3,
    seed: int = 42,
) -> MixPlan:
    """Plan how many times to sample each document, based on its ``doc_id``, ``sources`` array and ``size``.

    ``targets`` holds each ``source`` and its ``target`` in words. Targets that are infeasible within ``max_epochs``
    are met as far as possible. Documents are never split. Each segment is within 1% of its allocated words, or as
    close as the documents near its boundary allow. The plan is deterministic regardless of input partitioning.

    Null is a valid source, and a null size counts as 0. Documents without sources, or whose sources have no target or
    no words, are not sampled. Within a pattern, rows with the same id (including null) are sampled as a unit.
    """
    sources = as_column(sources)
    keyed = docs.select(
        _pattern(sources).alias("pattern"),
        _sampling_hash(seed).alias("draw"),
        as_column(size).alias("size"),
    )
    doc_sizes = keyed.groupBy("pattern", "draw").agg(
        F.zeroifnull(F.sum("size")).alias("size")
    )
    doc_sizes = materialize(doc_sizes, "draws")
    patterns = materialize(
        doc_sizes.groupBy("pattern").agg(F.sum("size").alias("pattern_size")),
        "patterns",
    )
    allocations = materialize(
        _allocate_patterns(patterns, targets, max_epochs), "routes"
    )
    segments = materialize(
        _build_segments(doc_sizes, allocations, max_epochs), "stretches"
    )
    for table in (doc_sizes, patterns, allocations):
        release(table)
    return MixPlan(segments, sources, seed)


def _build_segments(
    doc_sizes: DataFrame, allocations: DataFrame, max_epochs: int
) -> DataFrame:
    """Build each pattern's ``SEGMENTS_SCHEMA`` JSON, assigning hash-ordered documents to segments by midpoint."""
    ordered = with_group_positions(doc_sizes, ["pattern"], "draw", "size")
    boundary_offset = F.col("rows_before") + F.col("size") / 2 - F.col("rest")

    def join_boundaries(segments: DataFrame) -> DataFrame:
        boundaries = segments.groupBy("pattern").agg(
            F.collect_set("rest").alias("rests")
        )
        return lookup_join(
            ordered, boundaries, ["pattern"], keys_from=doc_sizes
        ).withColumn("rest", F.explode("rests"))

    cutoffs = (
        join_boundaries(allocations)
        .filter(boundary_offset < 0)
        .groupBy("pattern", "rest")
    )
    cutoffs = cutoffs.agg(
        F.max("draw").alias("last_draw"), F.sum("size").alias("taken")
    )
    initial = allocations.join(cutoffs, ["pattern", "rest"], "left").withColumn(
        "shortfall", F.expr("rest - zeroifnull(taken)")
    )
    initial = materialize(initial, "stretches")

    candidates = join_boundaries(
        initial.filter(F.abs("shortfall") > TOLERANCE * F.col("words"))
    ).filter("size > 0")
    distance_rank = F.row_number().over(
        Window.partitionBy("pattern", "rest").orderBy(F.abs(boundary_offset), "draw")
    )
    nearby = candidates.withColumn("nearness", distance_rank).filter(
        F.col("nearness") <= NEARBY_DOCUMENTS
    )
    nearby = nearby.groupBy("pattern").agg(
        F.sort_array(F.collect_set(F.struct("draw", "size"))).alias("nearby")
    )

    @F.arrow_udf("string")
    def adjust_boundaries(segments_batch: pa.Array, nearby_batch: pa.Array) -> pa.Array:
        patterns = (
            (segments.as_py(), docs.as_py() or [])
            for segments, docs in zip(segments_batch, nearby_batch)
        )
        return pa.array(
            [
                json.dumps(adjust_stretch_boundaries(segments, docs, max_epochs))
                for segments, docs in patterns
            ]
        )

    sorted_segments = F.sort_array(
        F.collect_list(F.struct("stop", "source", "epochs", "last_draw", "shortfall"))
    )
    grouped = (
        initial.groupBy("pattern")
        .agg(sorted_segments.alias("stretches"))
        .join(nearby, "pattern", "left")
    )
    return grouped.select(
        "pattern", adjust_boundaries("stretches", "nearby").alias("stretches")
    )


def _pattern(sources: Column) -> Column:
    """Serialize the set of sources as JSON to produce a non-null join key."""
    return F.coalesce(
        F.to_json(F.sort_array(F.array_distinct(sources.cast("array<string>")))),
        F.lit("[]"),
    )


def _sampling_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id")


def _allocate_patterns(
    patterns: DataFrame, targets: DataFrame, max_epochs: int
) -> DataFrame:
    """Allocate words to sources, solving each connected component of overlapping sources independently."""
    members = F.from_json("pattern", "array<string>")
    arcs = patterns.select(
        "*",
        F.xxhash64(F.get(members, 0)).alias("node"),
        F.explode(members).alias("source"),
    )
    overlaps = arcs.select(
        F.col("node").alias("src"), F.xxhash64("source").alias("dst")
    ).distinct()
    arcs = arcs.join(connected_components(overlaps), "node", "left").withColumn(
        "leader", F.coalesce("leader", "node")
    )
    quotas = targets.groupBy(F.col("source").cast("string").alias("wanted")).agg(
        F.sum("target").alias("target")
    )
    arcs = arcs.join(quotas, F.col("source").eqNullSafe(F.col("wanted"))).filter(
        F.col("target") > 0
    )

    def solve(table: pa.Table) -> pa.Table:
        return _solve_component(table, max_epochs)

    schema = "pattern string, source string, words double, stop double, epochs int, rest double"
    return (
        arcs.withColumn("target", F.col("target").cast("double"))
        .groupBy("leader")
        .applyInArrow(solve, schema)
    )


def _solve_component(table: pa.Table, max_epochs: int) -> pa.Table:
    """Solve the flow and assign consecutive segments per pattern. ``stop`` is ``epochs`` full passes plus ``rest``."""
    sizes, members, quotas = {}, {}, {}
    for arc in sorted(
        table.to_pylist(), key=lambda arc: (arc["pattern"], json.dumps(arc["source"]))
    ):
        sizes[arc["pattern"]], quotas[arc["source"]] = (
            arc["pattern_size"],
            arc["target"],
        )
        members.setdefault(arc["pattern"], []).append(arc["source"])

    stops, rows = dict.fromkeys(sizes, 0.0), []
    for (pattern, source), words in solve_word_flow(
        sizes, members, quotas, max_epochs
    ).items():
        stop = stops[pattern] = min(
            stops[pattern] + words, float(max_epochs * sizes[pattern])
        )
        epochs, remainder = divmod(stop, sizes[pattern])
        rows.append((pattern, source, words, stop, int(epochs), remainder))
    string, double = pa.string(), pa.float64()
    fields = {
        "pattern": string,
        "source": string,
        "words": double,
        "stop": double,
        "epochs": pa.int32(),
        "rest": double,
    }
    return pa.Table.from_struct_array(pa.array(rows, pa.struct(fields)))
