"""Top-k reports, and exact positions and quantiles within groups of any size."""

from collections.abc import Sequence
from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pressgauge.execution import get_shuffle_partitions
from pressgauge.functions.values import ColumnOrName
from pressgauge.sources.scratch import materialize


def top_n(df: DataFrame, limit: int, *order_by: ColumnOrName) -> DataFrame:
    """Return the first ``limit`` rows in the given order, with a 1-based ``ranking`` column.

    Each partition keeps only its own top rows, which avoids a global sort.
    """
    ranking = F.row_number().over(Window.orderBy(*order_by)).alias("ranking")
    return df.orderBy(*order_by).limit(limit).select(ranking, "*")


def nth_smallest(df: DataFrame, value_col: str, n: int) -> Column:
    """Return a scalar subquery for the column's n-th smallest value, or its maximum if it has fewer than n values.

    Each task emits up to n candidates. They are merged in two stages so that no single task receives them all.
    """
    num_groups = isqrt(get_shuffle_partitions(df.sparkSession))
    values = df.select(
        value_col, (F.spark_partition_id() % num_groups).alias("_group")
    ).filter(F.isnotnull(value_col))
    ranked = values.withColumn(
        "_rank", F.row_number().over(Window.partitionBy("_group").orderBy(value_col))
    )
    return (
        ranked.filter(F.col("_rank") <= n)
        .orderBy(value_col)
        .limit(n)
        .agg(F.max(value_col))
        .scalar()
    )


def with_group_positions(
    df: DataFrame, keys: Sequence[str], order_by: str, weight: str | None = None
) -> DataFrame:
    """Add ``rows_before``, the number of preceding rows in the group, and ``group_rows``, the group size.

    ``keys`` must not be null and ``order_by`` must be unique within a group. ``weight`` names an optional
    frequency column giving the number of times each row counts.

    A window over the group would sort it in a single task. Instead, rows are range-partitioned, numbered
    within each partition, and offset by the sizes of the preceding partitions. The partitioned data is
    materialized because Spark would sample different range boundaries on each recomputation.
    """
    partitioned = df.repartitionByRange(*keys, order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned = materialize(partitioned, "ranges")
    row_weight = F.col(weight) if weight else F.lit(1)

    group_window = Window.partitionBy(*keys)
    range_sizes = partitioned.groupBy(*keys, "_range").agg(
        F.sum(row_weight).alias("_size")
    )
    offsets = range_sizes.select(
        *keys,
        "_range",
        (F.sum("_size").over(group_window.orderBy("_range")) - F.col("_size")).alias(
            "_offset"
        ),
        F.sum("_size").over(group_window).alias("group_rows"),
    )

    running_window = (
        Window.partitionBy(*keys, "_range")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    numbered = partitioned.withColumn(
        "_within", F.sum(row_weight).over(running_window) - row_weight
    ).join(offsets, [*keys, "_range"])
    return numbered.select(
        *df.columns, F.expr("_offset + _within").alias("rows_before"), "group_rows"
    )


def value_at(value_col: str, position: Column, weight: str | None = None) -> Column:
    """Aggregate :func:`with_group_positions` output to the group's value at a 0-based position; null if out of range."""
    start = F.col("rows_before")
    contains_position = (start <= position) & (
        position < start + (F.col(weight) if weight else 1)
    )
    return F.max(F.when(contains_position, F.col(value_col)))


def quantile(value_col: str, probability: float, weight: str | None = None) -> Column:
    """Aggregate :func:`with_group_positions` output to an exact quantile, using linear interpolation."""
    position = probability * (F.col("group_rows") - 1)
    lower = value_at(value_col, F.floor(position), weight)
    upper = value_at(value_col, F.ceil(position), weight)
    return lower + (upper - lower) * F.max(position - F.floor(position))
