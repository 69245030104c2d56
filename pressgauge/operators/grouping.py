"""Grouped aggregations that are robust to data skew."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from pressgauge.functions.values import ColumnOrName, as_column

MISSING_VALUE_LABEL = "N/A"


def group_by_period(events: DataFrame, period: str, *keys: str) -> GroupedData:
    """Group by a calendar column and any additional keys, excluding events with a null period."""
    return events.filter(F.isnotnull(period)).groupBy(period, *keys)


def profile_groups(
    df: DataFrame,
    keys: Sequence[str],
    modes: Mapping[str, str],
    means: Mapping[str, ColumnOrName] | None = None,
) -> DataFrame:
    """Compute ``nb_events``, the ``means`` of measures and the ``modes`` of string columns per group.

    Both mappings go from output name to input column. The mode is the most frequent non-null value, the
    smallest on ties, or ``N/A`` if there is none.

    Spark's ``mode`` holds all distinct values of a group in one task. Here rows are first counted per
    (group, column, value), which spreads a skewed group over the cluster, and then only each partition's
    top candidate is shuffled. The measures are aggregated in the same pass, so the input is read once.
    """
    means = means or {}
    measures = [
        as_column(measure).cast("double").alias(name) for name, measure in means.items()
    ]
    string_cols = [F.col(source).alias(name) for name, source in modes.items()]
    unpivoted = df.select(*keys, *measures, *string_cols).unpivot(
        [*keys, *means], list(modes), "_column", "_value"
    )
    value_stats = unpivoted.groupBy(*keys, "_column", "_value").agg(
        F.count("*").alias("_rows"),
        *(F.sum(name).alias(f"_sum_{name}") for name in means),
        *(F.count(name).alias(f"_known_{name}") for name in means),
    )

    def group_total(stat_col: str) -> Column:
        """Sum ``stat_col`` for the first string column only, since unpivoting repeats each row once per column."""
        return F.sum(F.when(F.col("_column") == next(iter(modes)), F.col(stat_col)))

    def group_mode(name: str) -> Column:
        candidate = F.when(
            (F.col("_column") == name) & F.isnotnull("_value"),
            F.struct(-F.col("_rows"), "_value"),
        )
        return F.coalesce(F.min(candidate)["_value"], F.lit(MISSING_VALUE_LABEL))

    return value_stats.groupBy(*keys).agg(
        group_total("_rows").alias("nb_events"),
        *(
            F.try_divide(
                group_total(f"_sum_{name}"), group_total(f"_known_{name}")
            ).alias(name)
            for name in means
        ),
        *(group_mode(name).alias(name) for name in modes),
    )


def densify_matrix(cells: DataFrame, row_key: str, column_key: str) -> DataFrame:
    """Fill in the missing cells of a small aggregated matrix, with ``nb_events`` 0 and other measures null.

    The matrix has the rows and columns that occur in ``cells``. Both keys must have bounded cardinality, such
    as labels or months.
    """
    measures = F.struct(
        *(name for name in cells.columns if name not in (row_key, column_key))
    )
    cells_by_column = (
        cells.withColumn("_all_rows", F.collect_set(row_key).over(Window.partitionBy()))
        .groupBy(column_key, "_all_rows")
        .agg(
            F.map_from_entries(F.collect_list(F.struct(row_key, measures))).alias(
                "_filled"
            )
        )
    )
    grid = cells_by_column.withColumn(row_key, F.explode("_all_rows")).withColumn(
        "_cell", F.try_element_at("_filled", row_key)
    )
    return grid.select(row_key, column_key, "_cell.*").fillna(0, "nb_events")


def pivot_matrix(
    cells: DataFrame,
    row_key: str,
    column_key: str,
    measure: str,
    pivot_values: Sequence[str] | None = None,
) -> DataFrame:
    """Pivot a matrix from long to wide format. Passing ``pivot_values`` avoids an extra pass to find them."""
    return (
        cells.groupBy(row_key)
        .pivot(column_key, pivot_values and list(pivot_values))
        .agg(F.first(measure))
        .orderBy(row_key)
    )
