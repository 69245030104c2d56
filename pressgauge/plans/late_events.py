"""Merge a batch of late-arriving raw events into the stored layers without a full rebuild."""

from pyspark.sql import DataFrame

from pressgauge.operators.joins import filter_by_batch_keys
from pressgauge.plans import monthly, rewording, updates
from pressgauge.plans.layers import INSERTED, build_silver_rows
from pressgauge.sources.codebook import Codebook
from pressgauge.sources.deliveries import RawEventStore
from pressgauge.sources.layers import BRONZE, SILVER, LayerStore
from pressgauge.sources.schemas import EVENT_ID, require_columns


def merge_late_events(
    store: LayerStore, batch: DataFrame, codebook: Codebook | None = None
) -> DataFrame:
    """Clean the batch and insert the events not yet in Silver into every stored copy of Silver and Gold.

    Returns Silver with each row's ``origin``. The merge is insert-only, so no file is rewritten and only Silver's ID
    column is read. The raw batch is archived alongside Bronze so that its events survive a rebuild or repair.
    The merge is idempotent: it is safe to retry after an interruption or to apply the same batch twice.
    """
    require_columns(batch, BRONZE.schema.names, "the late batch")
    codebook = rewording.recover_and_resolve_codebook(store, codebook)
    existing_ids = store.read(SILVER).select(EVENT_ID)
    archived_batch = RawEventStore(store).keep_batch(batch)
    new_events = build_silver_rows(archived_batch, INSERTED).join(
        filter_by_batch_keys(existing_ids, archived_batch, EVENT_ID),
        EVENT_ID,
        "left_anti",
    )
    updates.update_layers(store, new_events, codebook)
    return store.read_stored(SILVER)


def merge_and_summarize(
    store: LayerStore, batch: DataFrame, codebook: Codebook | None = None
) -> DataFrame:
    """Merge the batch and return the monthly summary with the affected months refreshed."""
    codebook = rewording.recover_and_resolve_codebook(store, codebook)
    if not monthly.has_summary(store):
        monthly.store_monthly_summary(store)
    merge_late_events(store, batch, codebook)
    return monthly.read_monthly_summary(store)
