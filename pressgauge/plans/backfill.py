"""Backfill records that arrived in the warehouse after their load day was extracted.

A load day may still be incomplete when the incremental load reads it, and a row may be assigned its load day later. The
incremental load never revisits past days, so it would permanently miss both. Gap detection reads only the ingest
sequence number and the extraction filter columns; full rows are read only for load days with missing records.
"""

import logging
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressgauge.operators.joins import lookup_join, filter_by_batch_keys
from pressgauge.plans import catch_up, rewording
from pressgauge.sources.codebook import Codebook
from pressgauge.sources.coverage import ExtractionCoverage
from pressgauge.sources.deliveries import RawEventStore
from pressgauge.sources.journal import Journal
from pressgauge.sources.layers import BRONZE, LOAD_COLUMN, LayerStore
from pressgauge.sources.schemas import INGEST_SEQ, LOAD_DAY
from pressgauge.sources.scratch import materialize, release, temporary_tables
from pressgauge.sources.warehouse import ExtractionSpec, Warehouse

log = logging.getLogger(__name__)


def find_gaps(
    store: LayerStore, warehouse: Warehouse, since: date | None = None
) -> DataFrame:
    """Count warehouse records (``nb_deliveries``) and those not in Bronze (``nb_missing``) per covered ``load_day``.

    Records are deduplicated by ingest sequence number and counted on their earliest load day. ``since`` limits the
    search to recent days. The layers are not modified.
    """
    deliveries = _flag_missing_deliveries(
        warehouse,
        _backfill_window(ExtractionCoverage(store).covered(), since),
        store.read_stored(BRONZE),
    )
    gaps = _count_per_load_day(deliveries)
    release(deliveries)
    return gaps


def backfill_layers(
    store: LayerStore,
    warehouse: Warehouse,
    codebook: Codebook | None = None,
    since: date | None = None,
) -> DataFrame:
    """Append missing records to Bronze as a new load, update Silver and Gold, and return the gaps that were filled.

    Silver and Gold then match a full rebuild. Nothing is written if there are no gaps, and warehouse deletes are not
    propagated. An interrupted backfill is safe to rerun; the retry looks back at least as far as the previous attempt.
    """
    window = _backfill_window(catch_up.get_validated_coverage(store), since)
    codebook = rewording.recover_and_resolve_codebook(store, codebook)
    journal = Journal(store.spark, f"{store.parquet_path(BRONZE)}/_backfills")
    if pending := journal.latest():
        window = replace(
            window, start=min(window.start, date.fromisoformat(pending["since"]))
        )
    load_id = pending.get(LOAD_COLUMN, f"backfill-{len(journal)}")

    # Rows written by an interrupted attempt may not have reached Silver, so treat them as still missing.
    deliveries = _flag_missing_deliveries(
        warehouse,
        window,
        store.read_stored(BRONZE).filter(F.col(LOAD_COLUMN) != load_id),
    )
    gaps = _count_per_load_day(deliveries)
    load_days = (
        gaps.filter(F.col("nb_missing") > 0).agg(F.collect_list("load_day")).first()[0]
    )
    if load_days or pending:
        journal.add({LOAD_COLUMN: load_id, "since": str(window.start)})
        with temporary_tables():
            missing_keys = deliveries.filter("missing").select(INGEST_SEQ, "missing")
            missing_rows = lookup_join(
                warehouse.extract(window, load_days), missing_keys, [INGEST_SEQ]
            ).filter("missing")
            ingested, ingested_count = RawEventStore(store).store_load(
                load_id, missing_rows.select(*BRONZE.schema.names)
            )
            new_event_count = catch_up.refine_load(store, ingested, codebook)
        journal.add({})
        log.info(
            "%d rows of %d load days brought %d new events",
            ingested_count,
            len(load_days),
            new_event_count,
        )
    release(deliveries)
    return gaps


def _backfill_window(coverage: ExtractionSpec, since: date | None) -> ExtractionSpec:
    return replace(coverage, start=max(coverage.start, since or coverage.start))


def _flag_missing_deliveries(
    warehouse: Warehouse, window: ExtractionSpec, bronze: DataFrame
) -> DataFrame:
    """Return each ingest sequence number in the window with its earliest ``load_day`` and a ``missing`` flag."""
    warehouse.check_columns(window)
    expected = (
        warehouse.rows()
        .filter(window.takes())
        .groupBy(INGEST_SEQ)
        .agg(F.min(LOAD_DAY).alias("load_day"))
    )
    expected = materialize(expected, "deliveries")
    existing = filter_by_batch_keys(
        bronze.select(INGEST_SEQ).distinct(), expected, INGEST_SEQ
    ).withColumn("missing", F.lit(False))
    flagged = materialize(
        expected.join(existing, INGEST_SEQ, "left").fillna(True, "missing"),
        "deliveries",
    )
    release(expected)
    return flagged


def _count_per_load_day(deliveries: DataFrame) -> DataFrame:
    counts = (
        F.count("*").alias("nb_deliveries"),
        F.count_if("missing").alias("nb_missing"),
    )
    return materialize(deliveries.groupBy("load_day").agg(*counts), "gaps")
