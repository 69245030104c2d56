"""Roll back a merged batch whose data was wrong or whose files are lost.

An event inserted by the batch may also appear in a later batch. That record was skipped as a duplicate at the time and
now takes its place. Only month partitions with deleted or inserted events are touched.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressgauge.functions.values import null_safe_row_hash
from pressgauge.operators.cleaning import deduplicate_deliveries
from pressgauge.operators.joins import lookup_join, filter_by_batch_keys
from pressgauge.plans import layers, rewording, updates
from pressgauge.sources.codebook import Codebook
from pressgauge.sources.deliveries import BATCH_COLUMN, RawEventStore
from pressgauge.sources.layers import MONTH_COLUMN, SILVER, LayerStore
from pressgauge.sources.schemas import EVENT_ID
from pressgauge.sources.scratch import materialize, release


def withdraw_batch(
    store: LayerStore, number: int, codebook: Codebook | None = None
) -> DataFrame:
    """Roll back batch ``number`` in every copy of Silver and Gold, as if it had never been merged.

    Returns the deleted (``nb_left``) and inserted (``nb_entered``) event counts per changed month. The batch's files
    are kept but ignored by rebuilds; merging it again makes it the latest batch. The rollback is idempotent and safe to
    rerun if interrupted. Fails before any change if the batch never existed or another batch is incomplete.
    """
    raw_store = RawEventStore(store)
    withdrawn = raw_store.batch(number)
    other_batches = raw_store.other_batches(number)
    codebook = rewording.recover_and_resolve_codebook(store, codebook)

    # If the batch's rows are unavailable, any event inserted by a merge could have come from it.
    merged_rows = store.read_stored(SILVER).filter(F.col("origin") == layers.INSERTED)
    candidates = (
        merged_rows
        if withdrawn is None
        else filter_by_batch_keys(merged_rows, withdrawn, EVENT_ID)
    )
    digest = null_safe_row_hash(*SILVER.schema.names).alias("digest")
    stored = materialize(candidates.select(EVENT_ID, MONTH_COLUMN, digest), "suspects")
    matched = lookup_join(other_batches, stored.drop(MONTH_COLUMN), [EVENT_ID]).filter(
        F.isnotnull("digest")
    )
    replacements = deduplicate_deliveries(
        layers.build_batch_candidates(matched), BATCH_COLUMN
    )
    expected = materialize(replacements.withColumn("digest", digest), "successors")

    join_keys = [EVENT_ID, "digest"]
    deletes = stored.join(expected, join_keys, "left_anti")
    inserts = expected.join(stored, join_keys, "left_anti")
    changes = deletes.select(MONTH_COLUMN, F.lit(True).alias("leaves")).union(
        inserts.select(MONTH_COLUMN, F.lit(False))
    )
    counts = (
        F.count_if("leaves").alias("nb_left"),
        F.count_if(~F.col("leaves")).alias("nb_entered"),
    )
    report = materialize(changes.groupBy(MONTH_COLUMN).agg(*counts), "withdrawal")
    if (
        months_with_deletes := report.filter(F.col("nb_left") > 0)
        .agg(F.collect_list(MONTH_COLUMN))
        .first()[0]
    ):
        updates.update_layers(store, inserts, codebook, months_with_deletes, deletes)
    raw_store.forget_batch(number)
    release(stored)
    release(expected)
    return report
