"""Min-max scaling of a measure to 0-100 over the whole input."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pressgauge.functions.values import ColumnOrName, rescale


def minmax_scale(df: DataFrame, measure: str, output_col: str) -> DataFrame:
    """Add the scaled measure as ``output_col``, which is null if the measure is constant.

    The minimum and maximum come from a scalar subquery, since an unpartitioned window would run in a single task.
    """
    bounds = df.agg(
        F.struct(F.min(measure).alias("low"), F.max(measure).alias("high"))
    ).scalar()
    scaled = rescale(measure, F.col("_extremes.low"), F.col("_extremes.high"))
    return (
        df.withColumn("_extremes", bounds)
        .withColumn(output_col, scaled)
        .drop("_extremes")
    )


def scaled_means(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    measure: Column,
    output_col: str,
    *extra_aggs: Column
) -> DataFrame:
    """Return each group's mean of the scaled measure as ``output_col``, along with ``extra_aggs``.

    Scaling is linear, so scaling each group's mean gives the mean of its scaled values, and the input
    is read once rather than twice. The grouping keys must have bounded cardinality, such as days or zones.
    """
    group_stats = df.groupBy(*keys).agg(
        F.avg(measure).alias(output_col),
        F.min(measure).alias("_low"),
        F.max(measure).alias("_high"),
        *extra_aggs
    )
    global_window = Window.partitionBy()
    scaled = rescale(
        output_col,
        F.min("_low").over(global_window),
        F.max("_high").over(global_window),
    )
    return group_stats.withColumn(output_col, scaled).drop("_low", "_high")
