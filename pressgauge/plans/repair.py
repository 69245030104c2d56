"""Reconcile every stored copy of Silver and Gold against the raw data, and rebuild only the damaged month partitions.

Each row is reduced to a digest of its columns before any shuffle. Partitions are compared by row count and digest sum,
and only mismatched partitions are compared row by row. Full rows are shuffled only for duplicate events and for the
partitions being rebuilt.
"""

import logging
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from pressgauge.execution import run_concurrently
from pressgauge.operators import enrichment
from pressgauge.operators.cleaning import deduplicate_deliveries
from pressgauge.plans import layers, monthly
from pressgauge.sources import files
from pressgauge.sources.codebook import Codebook
from pressgauge.sources.deliveries import BATCH_COLUMN, RawEventStore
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
    SILVER,
    LayerCopy,
    LayerStore,
)
from pressgauge.sources.schemas import INGEST_SEQ, EVENT_ID
from pressgauge.sources.scratch import materialize, release
from pressgauge.sources.wording import GoldCodebookStore

log = logging.getLogger(__name__)

COUNT_COLUMNS = ["rows_found", "rows_missing", "rows_surplus"]


def check_layers(store: LayerStore, codebook: Codebook | None = None) -> DataFrame:
    """Compare each month partition of each copy with the rows expected from Bronze and the merged batches. Read-only.

    ``rows_missing`` counts expected rows that are not stored and ``rows_surplus`` counts extra stored rows; a modified
    row counts as both. ``dead_files`` counts files that yield no rows. A partition with any of the three is
    ``damaged``. If ``codebook`` is omitted, Gold is validated against the stored codebook.
    """
    expected_digests = _compute_expected_digests(
        store,
        _load_silver_candidates(store),
        codebook or GoldCodebookStore(store).codebook(),
    )
    findings = _reconcile_copies(store, expected_digests)
    release(expected_digests)
    return findings


def repair_layers(store: LayerStore, codebook: Codebook | None = None) -> DataFrame:
    """Overwrite each damaged month partition of each copy with its expected rows, including merged events.

    Returns the counts from :func:`check_layers`, a ``repaired`` flag, and each partition's row count and mean tone as
    read back. Fails before any change if part of Bronze or a merged batch is missing. The repair depends only on stored
    data, so it also recovers from an interrupted update and is safe to rerun if interrupted. Gold keeps its labels
    unless a different ``codebook`` is given, which then becomes the stored codebook.
    """
    candidates = _load_silver_candidates(store)
    codebook_store = GoldCodebookStore(store)
    codebook = codebook or codebook_store.codebook()
    expected_digests = _compute_expected_digests(store, candidates, codebook)
    findings = _reconcile_copies(store, expected_digests)
    damaged = findings.filter("damaged").select(*PARTITION_KEYS).collect()
    months_by_copy = {
        copy: [
            month
            for *copy_key, month in damaged
            if copy_key == [copy.layer.name, copy.file_format]
        ]
        for copy in store.copies(SILVER, GOLD)
    }
    log.info("damaged: %s", ", ".join(map(" ".join, sorted(damaged))) or "nothing")
    with codebook_store.changing_to(codebook, "repair"):
        if damaged:
            rows = _build_expected_rows(
                candidates, [row[MONTH_COLUMN] for row in damaged]
            )
            _replace_months(store, rows, months_by_copy, codebook)
            release(rows)
        _commit_pending_changes(store)
    release(expected_digests)

    metrics = (F.count("*").alias("rows_after"), F.avg("avgtone").alias("tone_after"))
    stored = reduce(
        DataFrame.union,
        (
            copy.read().select(*partition_key_columns(copy), "avgtone")
            for copy in months_by_copy
        ),
    )
    report = findings.join(
        stored.groupBy(*PARTITION_KEYS).agg(*metrics), PARTITION_KEYS, "left"
    ).fillna(0, "rows_after")
    report = report.select(
        *PARTITION_KEYS,
        *COUNT_COLUMNS,
        F.col("damaged").alias("repaired"),
        "rows_after",
        "tone_after",
    )
    return materialize(report, "repair")


def _load_silver_candidates(store: LayerStore) -> DataFrame:
    raw_store = RawEventStore(store)
    return layers.build_silver_candidates(
        raw_store.checked_bronze(), raw_store.merged_batches()
    )


def _compute_expected_digests(
    store: LayerStore, candidates: DataFrame, codebook: Codebook
) -> DataFrame:
    """Return one deduplicated row per event, with its month and its expected ``digests`` in the four copies."""
    digests = F.array(*map(_row_digest, store.copies(SILVER, GOLD))).alias("digests")
    hashed = enrichment.to_gold(candidates, codebook).select(
        EVENT_ID, BATCH_COLUMN, INGEST_SEQ, MONTH_COLUMN, digests
    )
    return materialize(deduplicate_deliveries(hashed, BATCH_COLUMN), "digests")


def _reconcile_copies(store: LayerStore, expected_digests: DataFrame) -> DataFrame:
    copies = store.copies(SILVER, GOLD)
    actual = reduce(DataFrame.union, map(_read_stored_digests, copies))
    digests = F.col("digests")
    copy_digests = (
        F.struct(*partition_key_columns(copy)[:2], digests[index].alias("digest"))
        for index, copy in enumerate(copies)
    )
    expected = expected_digests.select(
        MONTH_COLUMN, EVENT_ID, F.inline(F.array(*copy_digests))
    )
    file_listings = [
        list_copy_files(copy) for copy in copies if files.exists(store.spark, copy.path)
    ]

    checksums = materialize(
        _compute_partition_checksums(actual, expected, file_listings), "balances"
    )
    mismatched_keys = (
        checksums.filter("rows_found != rows_due OR balance != 0 OR rows_unfit > 0")
        .select(*PARTITION_KEYS)
        .collect()
    )
    partition_filter = _build_partition_filter(mismatched_keys)
    differences = _count_row_differences(
        actual.filter(partition_filter), expected.filter(partition_filter)
    )
    totals = _sum_by_partition([checksums, differences], *COUNT_COLUMNS, "dead_files")
    is_damaged = F.expr("rows_missing + rows_surplus + dead_files > 0")
    findings = materialize(totals.withColumn("damaged", is_damaged), "findings")
    release(checksums)
    return findings


def _compute_partition_checksums(
    actual: DataFrame, expected: DataFrame, file_listings: list[DataFrame]
) -> DataFrame:
    """Compute row counts, ``dead_files`` and the actual minus expected digest sum for each partition of each copy."""
    decimal_digest = F.col("digest").cast("decimal(20,0)")
    file_stats = actual.groupBy(*PARTITION_KEYS, "file").agg(
        F.count("*").alias("rows_found"),
        F.count_if(F.isnull("digest")).alias("rows_unfit"),
        F.sum(decimal_digest).alias("balance"),
        F.lit(-1).alias("dead_files"),
    )
    expected_stats = expected.groupBy(*PARTITION_KEYS).agg(
        F.count("*").alias("rows_due"), (-F.sum(decimal_digest)).alias("balance")
    )
    stats = [
        file_stats,
        expected_stats,
        *(
            listing.select(*PARTITION_KEYS, F.lit(1).alias("dead_files"))
            for listing in file_listings
        ),
    ]
    return _sum_by_partition(
        stats, "rows_found", "rows_unfit", "rows_due", "balance", "dead_files"
    )


def _count_row_differences(actual: DataFrame, expected: DataFrame) -> DataFrame:
    grouped = actual.unionByName(expected, allowMissingColumns=True).groupBy(
        *PARTITION_KEYS, EVENT_ID, "digest"
    )
    net_counts = grouped.agg(
        F.sum(F.when(F.isnull("file"), -1).otherwise(1)).alias("excess")
    )
    return net_counts.selectExpr(
        *PARTITION_KEYS,
        "greatest(-excess, 0) AS rows_missing",
        "greatest(excess, 0) AS rows_surplus",
    )


def _sum_by_partition(dfs: list[DataFrame], *columns: str) -> DataFrame:
    grouped = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), dfs
    ).groupBy(*PARTITION_KEYS)
    return grouped.agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in columns))


def _build_partition_filter(keys: list[Row]) -> Column:
    """Build a predicate matching these ``PARTITION_KEYS`` values that allows partition pruning in each copy."""
    predicate = F.lit(False)
    for layer, file_format in sorted({key[:2] for key in keys}):
        months = [key[MONTH_COLUMN] for key in keys if key[:2] == (layer, file_format)]
        in_copy = (F.col("layer") == layer) & (F.col("file_format") == file_format)
        predicate |= in_copy & (
            F.col(MONTH_COLUMN).isin(months)
            | (F.isnull(MONTH_COLUMN) & F.lit(None in months))
        )
    return predicate


def _read_stored_digests(copy: LayerCopy) -> DataFrame:
    """Read a copy's row digests. Malformed CSV records get a null digest, so they match no expected row."""
    copy.require_folders()
    digest = (
        F.when(F.isnull("unfit"), _row_digest(copy))
        if copy.file_format == CSV
        else _row_digest(copy)
    )
    file_name = F.col("_metadata.file_name").alias("file")
    return copy.read(lenient=True).select(
        *partition_key_columns(copy), EVENT_ID, digest.alias("digest"), file_name
    )


def _row_digest(copy: LayerCopy) -> Column:
    return content_digest(copy.layer, copy.file_format)


def _build_expected_rows(candidates: DataFrame, months: list[str]) -> DataFrame:
    rows = deduplicate_deliveries(candidates, BATCH_COLUMN, whole_rows=True).filter(
        F.col(MONTH_COLUMN).isin(months)
    )
    return materialize(files.rebalance_partitions(rows, MONTH_COLUMN), "months")


def _replace_months(
    store: LayerStore,
    silver: DataFrame,
    months_by_copy: dict[LayerCopy, list[str]],
    codebook: Codebook,
) -> None:
    rows_by_layer = {SILVER: silver, GOLD: enrichment.to_gold(silver, codebook)}
    damaged_copies = [copy for copy in months_by_copy if months_by_copy[copy]]
    for layer in {copy.layer for copy in damaged_copies}:
        pending_months = store.changes(layer).latest().get("replaced", [])
        store.changes(layer).add(
            {
                "job": "repair",
                "replaced": sorted(
                    {*pending_months, *months_by_copy[store.copy(layer)]}
                ),
            }
        )
    run_concurrently(
        store.spark,
        *(
            partial(copy.replace, rows_by_layer[copy.layer], months_by_copy[copy])
            for copy in damaged_copies
        ),
    )


def _commit_pending_changes(store: LayerStore) -> None:
    """Commit the pending changes from this job or an interrupted one."""
    for copy in store.copies(SILVER, GOLD):
        files.mark_complete(store.spark, copy.path)
    if (log_entry := store.changes(SILVER).latest()) and monthly.has_summary(store):
        monthly.refresh_monthly_summary(store, changed=log_entry["replaced"])
    for layer in (GOLD, SILVER):
        if store.changes(layer).latest():
            store.changes(layer).add({})
