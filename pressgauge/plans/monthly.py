"""Store the monthly summary of Silver and incrementally refresh the months that changed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressgauge.operators import overview
from pressgauge.sources import files, schemas
from pressgauge.sources.layers import MONTH_COLUMN, SILVER, LayerStore

SUMMARY_SCHEMA = schemas.schema_of(
    period=schemas.TEXT,
    goldstein_mean=schemas.DOUBLE,
    tone_mean=schemas.DOUBLE,
    articles_total=schemas.LONG,
    mentions_total=schemas.LONG,
    event_count=schemas.LONG,
    row_action=schemas.TEXT,
)


def summary_path(store: LayerStore) -> str:
    """Return the summary path, in a hidden directory under Silver so that a rebuild cannot leave a stale summary."""
    return f"{store.parquet_path(SILVER)}/_derived/monthly_summary"


def has_summary(store: LayerStore) -> bool:
    """Return whether a summary has been written since Silver was last rebuilt."""
    return files.is_complete(store.spark, summary_path(store))


def store_monthly_summary(store: LayerStore) -> None:
    """Recompute the monthly summary from all of Silver and overwrite the stored table."""
    summary = overview.monthly_summary(store.read_stored(SILVER)).withColumn(
        "row_action", F.lit("kept")
    )
    files.write_table(summary, summary_path(store), MONTH_COLUMN)


def refresh_monthly_summary(
    store: LayerStore, changed: Sequence[str] = (), among: Sequence[str] = ()
) -> DataFrame:
    """Recompute the months that gained events or are listed in ``changed``, and return the summary.

    Merges are insert-only, so a month is stale exactly when its event count differs. Counting reads no data columns
    and can be limited to the months in ``among``. Recomputation reads only the stale partitions.
    """
    in_scope = F.col(MONTH_COLUMN).isin(list(among)) if among else F.lit(True)
    current_counts = (
        store.copy(SILVER).read().filter(in_scope).groupBy(MONTH_COLUMN).count()
    )
    compared = current_counts.join(
        read_monthly_summary(store).filter(in_scope), MONTH_COLUMN, "full"
    )
    stale = compared.filter(
        ~F.col("count").eqNullSafe(F.col("event_count"))
        | F.col(MONTH_COLUMN).isin(list(changed))
    )
    unmatched_month_aggs = (
        F.collect_list(F.when(F.isnull(count_column), F.col(MONTH_COLUMN)))
        for count_column in ("event_count", "count")
    )
    stale_months, new_months, empty_months = stale.agg(
        F.collect_list(MONTH_COLUMN), *unmatched_month_aggs
    ).first()
    if stale_months:
        _replace_months(store, stale_months, new_months, empty_months)
    return read_monthly_summary(store)


def read_monthly_summary(store: LayerStore) -> DataFrame:
    """Read the monthly summary, which is empty until it is first written or refreshed."""
    paths = (
        [summary_path(store)] if files.exists(store.spark, summary_path(store)) else []
    )
    return (
        store.spark.read.schema(SUMMARY_SCHEMA)
        .parquet(*paths)
        .select(*SUMMARY_SCHEMA.names)
    )


def _replace_months(
    store: LayerStore,
    stale_months: Sequence[str],
    new_months: Sequence[str],
    empty_months: Sequence[str],
) -> None:
    summary = overview.monthly_summary(
        store.copy(SILVER).read().filter(F.col(MONTH_COLUMN).isin(stale_months))
    )
    upserts = summary.withColumn(
        "row_action",
        F.when(F.col(MONTH_COLUMN).isin(new_months), "inserted").otherwise("updated"),
    )
    files.overwrite_partitions(upserts, summary_path(store), MONTH_COLUMN)
    for month in empty_months:
        files.write_table(
            upserts.limit(0),
            f"{summary_path(store)}/{MONTH_COLUMN}={month}",
            MONTH_COLUMN,
        )
