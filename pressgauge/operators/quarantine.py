"""Quarantine for raw records rejected during cleaning, with rejection reasons so they can be repaired."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressgauge.operators import cleaning
from pressgauge.operators.joins import (
    fits_broadcast,
    lookup_join,
    measure_table_bytes,
    split_by_keys,
)
from pressgauge.sources.schemas import INGEST_SEQ, EVENT_ID
from pressgauge.sources.scratch import materialize


def discarded_deliveries(
    bronze: DataFrame, max_code: int = cleaning.MAX_EVENT_CODE
) -> DataFrame:
    """Return one raw row per record with at least one copy dropped in cleaning. Copies share an ingest sequence number.

    ``dropped_rows`` counts the dropped copies. ``reasons`` lists the failed validations, or just ``duplicate`` for a
    valid record. ``kept_seq`` is the sequence number Silver retains for the event, or null if it retains none.

    Affected events are identified from a narrow projection first, so only their rows are shuffled at full width. If
    there are too many to broadcast, a bitmap of their IDs still filters out most other rows before the join.
    """
    typed = cleaning.cast_columns(bronze.withColumn("_raw", F.struct(*bronze.columns)))
    first_valid_seq = F.min(F.when(cleaning.is_valid(max_code), F.col(INGEST_SEQ)))
    event_stats = typed.groupBy(EVENT_ID).agg(
        first_valid_seq.alias("kept_seq"), F.count("*").alias("_rows")
    )
    affected_events = materialize(
        event_stats.filter("_rows > 1 OR kept_seq IS NULL"), "losses"
    )
    affected_bytes = measure_table_bytes(affected_events)
    candidates = (
        typed
        if fits_broadcast(affected_bytes)
        else split_by_keys(typed, affected_events, EVENT_ID)[0]
    )

    defects = F.array_compact(
        F.array(
            *(
                F.when(condition, name)
                for name, condition in cleaning.defect_conditions(max_code).items()
            )
        )
    )
    affected_rows = lookup_join(
        candidates, affected_events, [EVENT_ID], affected_bytes, keys_from=bronze
    ).filter(F.isnotnull("_rows"))
    records = affected_rows.groupBy(INGEST_SEQ, "kept_seq").agg(
        F.first("_raw").alias("_raw"),
        F.first(defects).alias("_defects"),
        F.count("*").alias("_copies"),
    )
    dropped_count = F.col("_copies") - F.col("kept_seq").eqNullSafe(
        F.col(INGEST_SEQ)
    ).cast("int")
    reasons = F.when(F.size("_defects") > 0, F.col("_defects")).otherwise(
        F.lit(["duplicate"])
    )
    annotated = records.select(
        "_raw.*",
        dropped_count.alias("dropped_rows"),
        reasons.alias("reasons"),
        "kept_seq",
    )
    return annotated.filter("dropped_rows > 0")
