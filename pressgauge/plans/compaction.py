"""Compact the small files that incremental loads and late batches leave in Silver and Gold month partitions.

Each of those jobs adds a file to every partition it touches, so file-open overhead eventually dominates reads.
A partition is rewritten only if its average file size is small. This bounds the bytes rewritten per file eliminated and
avoids rewriting a large partition for a few small files. Bronze and the archived batches are never compacted.
"""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pressgauge.plans import rewording, updates
from pressgauge.sources.inventory import (
    PARTITION_KEYS,
    content_digest,
    list_copy_files,
    partition_key_columns,
)
from pressgauge.sources.layers import (
    CSV,
    GOLD,
    MONTH_COLUMN,
    PARQUET,
    SILVER,
    Layer,
    LayerStore,
)
from pressgauge.sources.scratch import materialize, release

log = logging.getLogger(__name__)

LAYERS = (SILVER, GOLD)

# Well below the size at which Spark splits a partition on rebalance, so a compacted month is not selected again.
SMALL_FILE_BYTES = 8 * 2**20


class CopyMismatchError(RuntimeError):
    """The Parquet and CSV copies of a partition contain different rows, so neither can safely overwrite the other."""


def file_layout(store: LayerStore, small_bytes: int = SMALL_FILE_BYTES) -> DataFrame:
    """Return ``nb_files``, ``size_bytes`` and a ``fragmented`` flag per copy and month, without opening any file.

    A layer's month is fragmented if either copy has multiple files and the Parquet size divided by the higher file
    count is below ``small_bytes``.
    """
    for layer in LAYERS:
        if not store.has(layer):
            raise FileNotFoundError(
                f"no complete {layer.name} layer at {store.parquet_path(layer)}"
            )
    file_listing = reduce(
        DataFrame.union,
        (list_copy_files(copy) for copy in store.copies(*LAYERS) if copy.is_complete()),
    )
    partition_stats = file_listing.groupBy(*PARTITION_KEYS).agg(
        F.count("*").alias("nb_files"), F.sum("length").alias("size_bytes")
    )
    month_window = Window.partitionBy("layer", MONTH_COLUMN)
    max_file_count = F.max("nb_files").over(month_window)
    parquet_bytes = F.sum(
        F.when(F.col("file_format") == PARQUET, F.col("size_bytes")).otherwise(0)
    ).over(month_window)
    is_fragmented = (max_file_count > 1) & (
        parquet_bytes < max_file_count * small_bytes
    )
    return materialize(
        partition_stats.withColumn("fragmented", is_fragmented), "layout"
    )


def compact_layers(store: LayerStore, small_bytes: int = SMALL_FILE_BYTES) -> DataFrame:
    """Compact the fragmented month partitions in both copies of Silver and Gold without changing their rows.

    Returns ``files_before``, ``files_after`` and a ``compacted`` flag per partition. Raises before rewriting anything
    if the copies of a fragmented partition differ; repair the layers first. An interrupted compaction is safe to
    rerun. If it had started replacing partitions, the next job on the store completes the replacement.
    """
    rewording.recover_and_resolve_codebook(store)
    before = file_layout(store, small_bytes)
    fragmented_months = dict(
        before.filter("fragmented")
        .groupBy("layer")
        .agg(F.collect_set(MONTH_COLUMN))
        .collect()
    )
    months_by_layer = {
        layer: sorted(fragmented_months[layer.name])
        for layer in LAYERS
        if layer.name in fragmented_months
    }
    for layer, months in months_by_layer.items():
        _require_equal_copies(store, layer, months)
    for layer, months in months_by_layer.items():
        updates.replace_months(
            store,
            layer,
            store.read_stored(layer).filter(F.col(MONTH_COLUMN).isin(months)),
            months,
        )
        log.info("%s: compacted %s", layer.name, ", ".join(months))

    after = file_layout(store, small_bytes)
    counts = before.select(
        *PARTITION_KEYS,
        F.col("fragmented").alias("compacted"),
        F.col("nb_files").alias("files_before"),
    )
    counts = counts.join(
        after.select(*PARTITION_KEYS, F.col("nb_files").alias("files_after")),
        PARTITION_KEYS,
        "left",
    )
    report = materialize(counts.fillna(0, "files_after"), "compaction")
    release(before)
    release(after)
    return report


def monthly_totals(store: LayerStore) -> DataFrame:
    """Return ``nb_events`` and ``articles_total`` per month, read back from each copy of Silver and Gold."""
    copies = (
        store.read_stored(copy.layer, copy.file_format).select(
            *partition_key_columns(copy), "numarticles"
        )
        for copy in store.copies(*LAYERS)
    )
    totals = (
        F.count("*").alias("nb_events"),
        F.sum("numarticles").alias("articles_total"),
    )
    return reduce(DataFrame.union, copies).groupBy(*PARTITION_KEYS).agg(*totals)


def _require_equal_copies(
    store: LayerStore, layer: Layer, months: Sequence[str]
) -> None:
    """Raise ``CopyMismatchError`` if the Parquet and CSV copies differ in any of ``months``.

    Row digests are added for one copy and subtracted for the other, so only per-month sums are shuffled.
    """
    if not store.copy(layer, CSV).is_complete():
        return
    digest = content_digest(layer, CSV).cast("decimal(20,0)")
    signed_digests = (
        copy.read().select(
            F.col(copy.part).alias(MONTH_COLUMN), (sign * digest).alias("digest")
        )
        for copy, sign in zip(store.copies(layer), (1, -1))
    )
    digests_by_month = (
        reduce(DataFrame.union, signed_digests)
        .filter(F.col(MONTH_COLUMN).isin(list(months)))
        .groupBy(MONTH_COLUMN)
    )
    mismatches = digests_by_month.agg(F.sum("digest").alias("balance")).filter(
        F.col("balance") != 0
    )
    if mismatched_months := mismatches.agg(
        F.sort_array(F.collect_list(MONTH_COLUMN))
    ).first()[0]:
        raise CopyMismatchError(
            f"the copies of {layer.name} differ in {', '.join(mismatched_months)}: repair the layers first"
        )
