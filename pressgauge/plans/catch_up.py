"""Scheduled incremental load of new warehouse load days into the stored layers.

Each run reads only the new partitions, appends them to Bronze as a new load, and updates only the Silver and Gold month
partitions that gain or lose an event. Every step is idempotent, so an interrupted run is safe to retry.
"""

import logging
from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressgauge.operators.joins import filter_by_batch_keys
from pressgauge.plans import layers, rewording, updates
from pressgauge.sources.codebook import Codebook
from pressgauge.sources.coverage import ExtractionCoverage
from pressgauge.sources.deliveries import RawEventStore
from pressgauge.sources.layers import BRONZE, GOLD, MONTH_COLUMN, SILVER, LayerStore
from pressgauge.sources.schemas import INGEST_SEQ, EVENT_ID
from pressgauge.sources.scratch import materialize, temporary_tables
from pressgauge.sources.warehouse import ExtractionSpec, Warehouse

log = logging.getLogger(__name__)

LAYERS = (BRONZE, SILVER, GOLD)


@dataclass(frozen=True)
class CatchUpResult:
    """The ``load_days`` ingested by a run and the ``rows_added`` to each layer, net of replaced rows."""

    load_days: list[date]
    rows_added: dict[str, int]


@temporary_tables()
def catch_up_layers(
    store: LayerStore, warehouse: Warehouse, codebook: Codebook | None = None
) -> CatchUpResult:
    """Extract the load days after the covered range and update both copies of each layer.

    Silver and Gold then match a rebuild from Bronze and the merged batches. Nothing is written if no load day is new.
    """
    coverage = get_validated_coverage(store)
    codebook = rewording.recover_and_resolve_codebook(store, codebook)
    load_days = warehouse.load_days(since=coverage.end)
    if not load_days:
        return CatchUpResult([], {layer.name: 0 for layer in LAYERS})

    new_coverage = replace(coverage, end=load_days[-1] + timedelta(days=1))
    new_rows = warehouse.extract(replace(new_coverage, start=coverage.end))
    ingested, ingested_count = RawEventStore(store).store_load(
        f"from-{coverage.end}", new_rows
    )
    new_event_count = refine_load(store, ingested, codebook)
    ExtractionCoverage(store).advance(new_coverage)

    result = CatchUpResult(
        load_days,
        {
            BRONZE.name: ingested_count,
            SILVER.name: new_event_count,
            GOLD.name: new_event_count,
        },
    )
    log.info(
        "%d load days from %s to %s added %s",
        len(load_days),
        load_days[0],
        load_days[-1],
        result.rows_added,
    )
    return result


def get_validated_coverage(store: LayerStore) -> ExtractionSpec:
    """Return the extraction range covered by the layers. Raises unless both copies of each layer are complete."""
    coverage = ExtractionCoverage(store).covered()
    if incomplete_paths := [
        copy.path for copy in store.copies(*LAYERS) if not copy.is_complete()
    ]:
        raise FileNotFoundError(f"no complete layer at {' or '.join(incomplete_paths)}")
    return coverage


def refine_load(store: LayerStore, ingested: DataFrame, codebook: Codebook) -> int:
    """Upsert a Bronze load into Silver and Gold, and return the number of newly inserted events."""
    upserts = materialize(_events_to_upsert(store, ingested), "winners")
    new_event_count, replaced_months = upserts.agg(
        F.count_if(F.isnull("_left_month")), F.collect_set("_left_month")
    ).first()
    updates.update_layers(store, upserts, codebook, replaced=replaced_months)
    return new_event_count


def _events_to_upsert(store: LayerStore, ingested: DataFrame) -> DataFrame:
    """Return the events to upsert into Silver, each with the month partition of the row it replaces, if any.

    A Bronze record replaces an existing row that has a higher ingest sequence number or came only from a late batch.
    """
    existing = filter_by_batch_keys(store.read_stored(SILVER), ingested, EVENT_ID)
    existing_seq = F.when(F.col("origin") == layers.STORED, F.col(INGEST_SEQ))
    existing_versions = existing.select(
        EVENT_ID, existing_seq.alias("_rival"), F.col(MONTH_COLUMN).alias("_left_month")
    )
    candidates = layers.build_silver_rows(ingested).join(
        existing_versions, EVENT_ID, "left"
    )
    return candidates.filter(F.isnull("_rival") | (F.col(INGEST_SEQ) < F.col("_rival")))
