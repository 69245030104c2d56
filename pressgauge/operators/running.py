"""Running aggregates over a whole table, avoiding the single task that an unpartitioned window would use."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Number of consecutive positions sorted together as a segment. The single-task stage handles one row per segment.
SEGMENT_POSITIONS = 2**18


def with_preceding_aggregate(
    rows: DataFrame,
    position: str,
    name: str,
    agg_func: Callable[[str], Column],
    value: Column,
) -> DataFrame:
    """Add column ``name`` with ``agg_func`` of ``value`` over all rows with a lower ``position``, or null if none exist.

    Positions must be distinct integers without very large gaps. ``agg_func`` must be able to merge its own partial
    results, like ``sum`` and ``max``, because each segment is seeded with an extra row aggregating all earlier segments.
    ``rows`` is read twice.
    """
    segmented = rows.withColumns(
        {"_segment": F.expr(f"{position} div {SEGMENT_POSITIONS}"), name: value}
    )

    def aggregate_preceding(window: Window) -> Column:
        return agg_func(name).over(window.rowsBetween(Window.unboundedPreceding, -1))

    segment_totals = segmented.groupBy("_segment").agg(agg_func(name).alias(name))
    seed_rows = segment_totals.withColumn(
        name, aggregate_preceding(Window.orderBy("_segment"))
    )
    seeded = segmented.unionByName(seed_rows, allowMissingColumns=True)
    accumulated = seeded.withColumn(
        name, aggregate_preceding(Window.partitionBy("_segment").orderBy(position))
    )
    return accumulated.filter(F.isnotnull(position)).drop("_segment")
