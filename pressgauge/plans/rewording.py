"""Apply codebook changes (labels or outlet markers) to stored Gold without a full rebuild.

Change detection reads four narrow columns and runs the lookups once per month and code or outlet, rather than once per
event. Full rows are read and files are rewritten only for the month partitions in which a value changes.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressgauge.operators.enrichment import (
    LABEL_SOURCE_COLUMNS,
    preserves_partitioning,
    refresh_labels,
)
from pressgauge.plans import updates
from pressgauge.sources.codebook import Codebook
from pressgauge.sources.layers import GOLD, MONTH_COLUMN, LayerStore
from pressgauge.sources.scratch import materialize, release
from pressgauge.sources.wording import GoldCodebookStore

CHANGE_KEYS = [MONTH_COLUMN, "column_name", "old_value", "new_value"]

RELABEL_OPERATION = "rewording"


def compute_label_changes(gold: DataFrame, codebook: Codebook) -> DataFrame:
    """Count the events the codebook changes from ``old_value`` to ``new_value``, per month and ``column_name``."""

    def compute_column_changes(name: str) -> DataFrame:
        stored = gold.groupBy(
            MONTH_COLUMN, LABEL_SOURCE_COLUMNS[name], F.col(name).alias("old_value")
        ).count()
        changed = refresh_labels(stored, name, codebook=codebook).filter(
            ~F.col(name).eqNullSafe(F.col("old_value"))
        )
        return changed.withColumns(
            {"column_name": F.lit(name), "new_value": F.col(name)}
        ).select(*CHANGE_KEYS, "count")

    return (
        reduce(DataFrame.union, map(compute_column_changes, LABEL_SOURCE_COLUMNS))
        .groupBy(*CHANGE_KEYS)
        .agg(F.sum("count").alias("nb_events"))
    )


def reword_gold(store: LayerStore, codebook: Codebook) -> DataFrame:
    """Relabel both Gold copies to match a rebuild with ``codebook``; return the :func:`compute_label_changes` report.

    The codebook is stored for later jobs. Silver has no labels and is not rewritten, nor are unchanged partitions. If
    interrupted, the job is safe to rerun; otherwise the next job on the store completes it.
    """
    codebook_store = GoldCodebookStore(store)
    if (job := codebook_store.unfinished_job()) not in (None, RELABEL_OPERATION):
        raise FileNotFoundError(
            f"the layers at {store.root} are not complete: run the {job} again"
        )
    # Resume with the old codebook: one copy may already hold the update's rows with the old labels, and both must match.
    updates.resume_interrupted_update(store, codebook_store.codebook(default=codebook))
    gold = store.read(GOLD)
    changes = materialize(compute_label_changes(gold, codebook), "rewording")
    with codebook_store.changing_to(codebook, RELABEL_OPERATION):
        if months := changes.agg(F.collect_set(MONTH_COLUMN)).first()[0]:
            rows = refresh_labels(
                gold.filter(F.col(MONTH_COLUMN).isin(months)),
                *LABEL_SOURCE_COLUMNS,
                codebook=codebook,
            )
            updates.replace_months(
                store, GOLD, rows, months, preserves_partitioning(codebook)
            )
    return changes


def recover_and_resolve_codebook(
    store: LayerStore, codebook: Codebook | None = None
) -> Codebook:
    """Resume any interrupted update or relabelling, and return the stored codebook to use for new Gold rows.

    Fails before any change if the given ``codebook`` would label Gold differently from the stored one.
    """
    codebook_store = GoldCodebookStore(store)
    codebook = codebook_store.agreed(codebook)
    if codebook_store.unfinished_job():
        release(reword_gold(store, codebook))
    else:
        updates.resume_interrupted_update(store, codebook)
    return codebook
