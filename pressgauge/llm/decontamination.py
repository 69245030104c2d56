"""Detect and remove benchmark passages in training documents using a suffix automaton of the benchmark items.

Each task builds an automaton from the broadcast items and streams its documents through it, so the corpus is scanned
once and never shuffled. A benchmark too large for one automaton is split into size-bounded shards. An extra scan then
prefilters the few texts that might overlap each additional shard, and only those go through that shard's automaton.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressgauge.execution import run_concurrently
from pressgauge.functions.names import unique_column_name
from pressgauge.llm.columns import (
    make_struct,
    to_utf8_bytes,
    with_expensive_column,
    with_struct_fields,
)
from pressgauge.llm.screening import find_candidate_pairs
from pressgauge.llm.suffix_automaton import (
    SuffixAutomaton,
    merge_spans,
    normalised_words,
    remove_spans,
)
from pressgauge.operators.joins import ROW_OVERHEAD_BYTES, lookup_join
from pressgauge.operators.ranking import with_group_positions
from pressgauge.sources.scratch import materialize, release

MATCH_FIELDS_DDL = "spans: array<array<int>>, item_ids: array<string>"
SCAN_SCHEMA = (
    f"struct<n_words: bigint, n_hit: bigint, {MATCH_FIELDS_DDL}, remainder: binary>"
)
SCAN_ARROW_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "spans": pa.list_(pa.list_(pa.int32())),
        "item_ids": pa.list_(pa.string()),
        "remainder": pa.binary(),
    }
)


@dataclass(frozen=True)
class OverlapThresholds:
    """Overlap detection settings. A match must span at least ``window`` words or an entire item.

    A document is contaminated if matches cover at least ``coverage_percent`` of its words. Each automaton indexes at
    most ``shard_bytes`` of items plus one item, and uses about 100 times that much memory per Python worker. One scan
    prefilters ``shards_per_screen`` additional shards, whose anchors take about a third of the shards' size.
    """

    window: int = 13
    coverage_percent: int = 5
    shard_bytes: int = 2 * 2**20
    shards_per_screen: int = 100


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: OverlapThresholds = OverlapThresholds(),
) -> DataFrame:
    """Match each document's full ``text`` against ``benchmark`` (item_id, text), ignoring case and punctuation.

    Adds ``n_words``; ``n_hit``, the number of matched words; ``spans``, their [start, end) word offsets; ``item_ids``,
    deduplicated and sorted as strings; ``contaminated``; and ``clean_text``, the text with matches removed.

    Null and empty texts in either table have no words and are left unchanged. An empty benchmark matches nothing.
    Duplicate items count once, and an item with a null id is matched but omitted from ``item_ids``.
    """
    scanned, scan_col = _scan_documents(docs, benchmark, thresholds)
    scan = F.col(scan_col)
    results = {
        field: scan[field] for field in ("n_words", "n_hit", "spans", "item_ids")
    }
    results |= {
        "contaminated": _is_contaminated(scan, thresholds),
        "clean_text": _clean_text(scan),
    }
    return with_struct_fields(scanned, make_struct(**results)).drop(scan_col)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: OverlapThresholds = OverlapThresholds(),
) -> DataFrame:
    """Drop contaminated documents and remove matched spans from the ``text`` of the rest. Adds no columns."""
    scanned, scan_col = _scan_documents(docs, benchmark, thresholds)
    return (
        scanned.filter(~_is_contaminated(F.col(scan_col), thresholds))
        .withColumn("text", _clean_text(F.col(scan_col)))
        .drop(scan_col)
    )


def _is_contaminated(scan: Column, thresholds: OverlapThresholds) -> Column:
    return (scan.n_hit > 0) & (
        100 * scan.n_hit >= thresholds.coverage_percent * scan.n_words
    )


def _clean_text(scan: Column) -> Column:
    return F.coalesce(scan.remainder.cast("string"), "text")


def _scan_documents(
    docs: DataFrame, benchmark: DataFrame, thresholds: OverlapThresholds
) -> tuple[DataFrame, str]:
    """Scan documents against all shards. Return them with an added ``SCAN_SCHEMA`` column, and that column's name."""
    items = _assign_item_shards(benchmark, thresholds.shard_bytes)
    first_shard, *other_shards = sorted(
        items.agg(F.collect_set("shard")).first()[0]
    ) or [0]
    scan_col, digest_col, prior_hits_col = (
        unique_column_name(docs, name) for name in ("scan", "digest", "earlier")
    )
    scan_udf = _make_scan_udf(_broadcast_shard(items, first_shard), thresholds.window)
    if not other_shards:
        return (
            with_expensive_column(
                docs, scan_col, scan_udf(to_utf8_bytes("text"), _null_matches())
            ),
            scan_col,
        )

    hit_dfs = (
        _find_shard_matches(docs, items, shards, thresholds.window)
        for shards in batched(other_shards, thresholds.shards_per_screen)
    )
    hits_by_digest = (
        reduce(DataFrame.union, hit_dfs)
        .groupBy("digest")
        .agg(F.collect_list("hits"))
        .toDF(digest_col, prior_hits_col)
    )
    docs = lookup_join(
        docs.withColumn(digest_col, F.sha2("text", 256)),
        materialize(hits_by_digest, "overlaps"),
        [digest_col],
    )
    return (
        with_expensive_column(
            docs, scan_col, scan_udf(to_utf8_bytes("text"), F.col(prior_hits_col))
        ).drop(digest_col, prior_hits_col),
        scan_col,
    )


def _find_shard_matches(
    docs: DataFrame, items: DataFrame, shards: Sequence[int], window: int
) -> DataFrame:
    """Return a (digest, hits) row for each distinct text and shard that match, scanning the documents once."""
    candidates = find_candidate_pairs(
        docs.select(to_utf8_bytes("text").alias("text")),
        items.filter(F.col("shard").isin(*shards)),
        window,
    )

    def materialize_hits(shard: int) -> DataFrame:
        broadcast_items = _broadcast_shard(items, shard)
        texts = candidates.filter(F.col("shard") == shard)
        matched = with_expensive_column(
            texts,
            "scan",
            _make_scan_udf(broadcast_items, window)("text", _null_matches()),
        ).filter("scan.n_hit > 0")
        hits = matched.select(
            F.sha2("text", 256).alias("digest"),
            F.struct("scan.spans", "scan.item_ids").alias("hits"),
        )
        materialized = materialize(hits, "overlaps")
        broadcast_items.destroy()
        return materialized

    hit_dfs = run_concurrently(
        docs.sparkSession, *(partial(materialize_hits, shard) for shard in shards)
    )
    release(candidates)
    return reduce(DataFrame.union, hit_dfs)


def _null_matches() -> Column:
    return F.lit(None).cast(f"array<struct<{MATCH_FIELDS_DDL}>>")


def _assign_item_shards(benchmark: DataFrame, shard_bytes: int) -> DataFrame:
    """Deduplicate the items and assign each a ``shard`` based on the cumulative size of the preceding items."""
    items = benchmark.select(
        F.col("item_id").cast("string"), to_utf8_bytes("text").alias("text")
    ).distinct()
    size = (
        F.length("text") + F.zeroifnull(F.octet_length("item_id")) + ROW_OVERHEAD_BYTES
    )
    with_sizes = items.withColumns(
        {
            "all": F.lit(0),
            "item": F.struct("item_id", F.sha2("text", 256)),
            "size": size,
        }
    )
    with_offsets = with_group_positions(with_sizes, ["all"], "item", "size")
    return materialize(
        with_offsets.select(
            "item_id", "text", F.expr(f"rows_before div {shard_bytes} AS shard")
        ),
        "items",
    )


def _broadcast_shard(items: DataFrame, shard: int) -> Broadcast:
    rows = items.filter(F.col("shard") == shard).collect()
    return items.sparkSession.sparkContext.broadcast(
        [(row.item_id, bytes(row.text)) for row in rows]
    )


def _make_scan_udf(
    broadcast_items: Broadcast, window: int
) -> Callable[[Column, Column], Column]:
    """Build a UDF that scans a text's bytes for the broadcast items and merges in its hits from other shards."""

    @F.arrow_udf(SCAN_SCHEMA)
    def scan_texts(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        automaton = None
        for texts, prior_hits in batches:
            automaton = automaton or SuffixAutomaton(broadcast_items.value, window)
            scans = [
                _scan_text(automaton, text.as_py(), hits)
                for text, hits in zip(texts, prior_hits.to_pylist())
            ]
            yield pa.array(scans, SCAN_ARROW_TYPE)

    return scan_texts


def _scan_text(
    automaton: SuffixAutomaton, text: bytes, prior_hits: list[dict] | None
) -> tuple:
    words = normalised_words(text)
    spans, item_ids = automaton.scan(words)
    for hits in prior_hits or ():
        spans = merge_spans([*spans, *map(tuple, hits["spans"])])
        item_ids.update(hits["item_ids"])
    remainder = remove_spans(text, spans) if spans else None
    return (
        len(words),
        sum(end - start for start, end in spans),
        spans,
        sorted(item_ids),
        remainder,
    )
