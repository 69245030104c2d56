"""Pivot the two heatmap matrices into wide tables for tools that expect one column per label."""

from urllib.parse import quote, unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressgauge.operators import actors, overview
from pressgauge.operators.grouping import pivot_matrix
from pressgauge.plans.publishing import publish
from pressgauge.sources.scratch import materialize


def publish_wide_matrices(events: DataFrame, output: str) -> DataFrame:
    """Overwrite ``quad_month`` and ``actor_type_tone`` under ``output``, using events from the event-day view.

    Returns both as read back: one row per ``matrix_name`` and ``row_label``, with ``column_labels`` and ``cells``.
    """
    tables = {
        "quad_month": _pivot_matrix(
            overview.quad_month_matrix(events),
            "quad_class_label",
            "event_month",
            "nb_events",
        ),
        "actor_type_tone": _pivot_matrix(
            actors.actor_type_tone_matrix(events),
            *actors.ACTOR_TYPE_COLUMNS,
            "avg_tone",
        ),
    }
    quad_month, actor_type_tone = (
        _to_array_rows(name, matrix) for name, matrix in publish(tables, output).items()
    )
    return quad_month.union(actor_type_tone)


def make_safe_column_name(position: int, label: str) -> str:
    """Encode a label as a portable column name.

    The position prefix disambiguates labels that are empty or differ only in case.
    """
    return f"c{position}_{quote(label, safe='').replace('.', '%2E')}"


def column_label(name: str) -> str:
    """Decode the original label from a name produced by :func:`make_safe_column_name`."""
    return unquote(name.partition("_")[2])


def _pivot_matrix(
    cells: DataFrame, row_key: str, pivot_column: str, measure: str
) -> DataFrame:
    cells = materialize(cells, "cells")
    labels = sorted(cells.agg(F.collect_set(pivot_column)).first()[0])
    column_names = [
        make_safe_column_name(position, label) for position, label in enumerate(labels)
    ]
    if not labels:
        return cells.select(row_key)
    encoded_cells = cells.withColumn(
        pivot_column,
        F.map_from_arrays(F.lit(labels), F.lit(column_names))[F.col(pivot_column)],
    )
    return pivot_matrix(encoded_cells, row_key, pivot_column, measure, column_names)


def _to_array_rows(matrix_name: str, matrix: DataFrame) -> DataFrame:
    row_key, *column_names = matrix.columns
    return matrix.select(
        F.lit(matrix_name).alias("matrix_name"),
        F.col(row_key).alias("row_label"),
        F.lit(list(map(column_label, column_names)))
        .cast("array<string>")
        .alias("column_labels"),
        F.array(*column_names).cast("array<double>").alias("cells"),
    )
