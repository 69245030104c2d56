"""Apply crash-safe incremental updates to the month partitions of every stored copy of Silver and Gold.

An update first stages its rows and records the affected months in the change log. Partitions that lose an event are
overwritten, and partitions that only gain events are appended to. Readers reject the layers until the update commits.
The next job resumes an interrupted update from the staged rows without touching other partitions.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressgauge.execution import run_concurrently
from pressgauge.operators import enrichment
from pressgauge.operators.joins import split_by_keys
from pressgauge.plans import monthly
from pressgauge.sources import files
from pressgauge.sources.codebook import Codebook
from pressgauge.sources.layers import (
    GOLD,
    MONTH_COLUMN,
    SILVER,
    LayerCopy,
    Layer,
    LayerStore,
)
from pressgauge.sources.schemas import EVENT_ID

# Job names recorded in the change log, for an update of both layers or of a single layer.
UPDATE_OPERATION = "update"
LAYER_UPDATE_OPERATIONS = {SILVER: "silver update", GOLD: "gold update"}


def update_layers(
    store: LayerStore,
    inserts: DataFrame,
    codebook: Codebook,
    replaced: Sequence[str] = (),
    deletes: DataFrame | None = None,
) -> None:
    """Add ``inserts``, which use the stored Silver schema, to every existing copy.

    In the ``replaced`` months, events whose IDs are in ``deletes`` (or in ``inserts``, if omitted) are removed. The
    remaining events in those months are copied without a shuffle, unless their hash collides with a deleted ID's.
    """
    inserts = inserts.select(*SILVER.stored_schema.names)
    if replaced:
        stored = store.read_stored(SILVER).filter(
            F.col(MONTH_COLUMN).isin(list(replaced))
        )
        delete_ids = (inserts if deletes is None else deletes).select(
            F.col(EVENT_ID).cast(SILVER.schema[EVENT_ID].dataType)
        )
        candidates, unchanged = split_by_keys(stored, delete_ids, EVENT_ID)
        to_rebalance = inserts.unionByName(
            candidates.join(delete_ids, EVENT_ID, "left_anti")
        )
        _stage_rows(
            store,
            SILVER,
            to_rebalance.hint("rebalance", MONTH_COLUMN).unionByName(unchanged),
        )
    else:
        _stage_rows(store, SILVER, inserts.hint("rebalance", MONTH_COLUMN))
    staged_months = {
        folder.rpartition("=")[2]
        for folder in files.matching(
            store.spark, f"{_staging_path(store)}/{MONTH_COLUMN}=*"
        )
    }
    if staged_months or replaced:
        log_entry = {
            "job": UPDATE_OPERATION,
            "replaced": sorted(replaced),
            "extended": sorted(staged_months - set(replaced)),
        }
        store.changes(SILVER).add(log_entry)
        _apply_update(store, log_entry, codebook, resumed=False)


def replace_months(
    store: LayerStore,
    layer: Layer,
    rows: DataFrame,
    months: Sequence[str],
    by_month: bool = False,
) -> None:
    """Overwrite the given ``months`` in each copy of a layer with ``rows``, which may be derived from those partitions.

    Set ``by_month`` to skip the rebalance when the rows are still partitioned by month, as read from a layer.
    """
    rows = rows.select(*layer.stored_schema.names)
    _stage_rows(
        store, layer, rows if by_month else rows.hint("rebalance", MONTH_COLUMN)
    )
    store.changes(layer).add(
        {"job": LAYER_UPDATE_OPERATIONS[layer], "replaced": sorted(months)}
    )
    _apply_layer_update(store, layer, months)


def resume_interrupted_update(store: LayerStore, codebook: Codebook) -> None:
    """Complete the update that an earlier job left unfinished, if there is one."""
    log_entries = {layer: store.changes(layer).latest() for layer in (SILVER, GOLD)}
    if other_jobs := {entry["job"] for entry in log_entries.values() if entry} - {
        UPDATE_OPERATION,
        *LAYER_UPDATE_OPERATIONS.values(),
    }:
        raise FileNotFoundError(
            f"the layers at {store.root} are not complete: run the {other_jobs.pop()} again"
        )
    if log_entries[SILVER].get("job") == UPDATE_OPERATION:
        _apply_update(store, log_entries[SILVER], codebook, resumed=True)
    for layer, job in LAYER_UPDATE_OPERATIONS.items():
        if log_entries[layer].get("job") == job:
            _apply_layer_update(store, layer, log_entries[layer]["replaced"])


def _apply_update(
    store: LayerStore, log_entry: dict, codebook: Codebook, resumed: bool
) -> None:
    """Write the staged rows to each copy. Silver's log entry covers the whole update, so it is committed last."""
    silver = store.spark.read.schema(SILVER.stored_schema).parquet(_staging_path(store))
    has_gold = store.copy(GOLD).is_complete()
    rows_by_layer = {SILVER: silver} | (
        {GOLD: enrichment.to_gold(silver, codebook)} if has_gold else {}
    )

    def update_copy(copy: LayerCopy) -> None:
        if log_entry["replaced"]:
            copy.replace(rows_by_layer[copy.layer], log_entry["replaced"])
        if log_entry["extended"]:
            to_append = rows_by_layer[copy.layer].filter(
                F.col(MONTH_COLUMN).isin(log_entry["extended"])
            )
            if resumed:
                to_append = to_append.join(
                    copy.read().filter(F.col(copy.part).isin(log_entry["extended"])),
                    EVENT_ID,
                    "left_anti",
                )
            copy.append(to_append)

    if has_gold:
        store.changes(GOLD).add(log_entry)
    run_concurrently(
        store.spark,
        *(
            partial(update_copy, copy)
            for copy in store.copies(*rows_by_layer)
            if copy.is_complete()
        ),
    )
    if has_gold:
        store.changes(GOLD).add({})
    if monthly.has_summary(store):
        monthly.refresh_monthly_summary(
            store,
            changed=log_entry["replaced"],
            among=log_entry["replaced"] + log_entry["extended"],
        )
    store.changes(SILVER).add({})


def _apply_layer_update(store: LayerStore, layer: Layer, months: Sequence[str]) -> None:
    rows = store.spark.read.schema(layer.stored_schema).parquet(
        _staging_path(store, layer)
    )
    copies = [copy for copy in store.copies(layer) if copy.is_complete()]
    run_concurrently(
        store.spark, *(partial(copy.replace, rows, months) for copy in copies)
    )
    store.changes(layer).add({})


def _stage_rows(store: LayerStore, layer: Layer, rows: DataFrame) -> None:
    with files.unsorted_writes(rows.sparkSession):
        files.configure_overwrite(rows.write.partitionBy(MONTH_COLUMN)).parquet(
            _staging_path(store, layer)
        )


def _staging_path(store: LayerStore, layer: Layer = SILVER) -> str:
    return f"{store.root}/{layer.name}/last_update"
