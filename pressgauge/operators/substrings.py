"""Substring join between a text column and a marker table of any size.

A naive join would compare every marker with every row. Instead, each position in each distinct text is looked up in a
prefix index, which gives the lengths of the markers with that prefix. Substrings of those lengths are then matched
exactly. Both lookups are equi-joins, and thousands of markers sharing a prefix cost no more than a few.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressgauge.functions.names import quoted, unique_column_name
from pressgauge.operators.joins import lookup_join
from pressgauge.sources.scratch import materialize, release

PREFIX_LENGTH = 4


def with_best_marker(
    df: DataFrame, output_col: str, text: Column, markers: DataFrame
) -> DataFrame:
    """Add ``output_col`` with the lowest ``rank`` of any ``marker`` in the text; null for null text or no match."""
    marker_ranks = materialize(
        markers.groupBy("marker").agg(F.min("rank").alias("rank")), "markers"
    )
    prefix_index = marker_ranks.groupBy(
        F.left("marker", F.lit(PREFIX_LENGTH)).alias("head")
    )
    prefix_index = prefix_index.agg(F.collect_set(F.length("marker")).alias("lengths"))
    prefix_lengths = F.lit(
        prefix_index.agg(F.collect_set(F.length("head"))).first()[0]
    ).cast("array<int>")

    texts = materialize(df.select(text.alias("text")).dropna().distinct(), "texts")
    positions = texts.withColumn(
        "start", F.explode(F.sequence(F.lit(1), F.greatest(F.length("text"), F.lit(1))))
    )
    prefixes = positions.withColumn("head_length", F.explode(prefix_lengths))
    prefixes = lookup_join(
        prefixes.withColumn("head", F.substr("text", "start", "head_length")),
        prefix_index,
        ["head"],
    )
    candidates = prefixes.withColumn("length", F.explode("lengths"))
    matches = lookup_join(
        candidates.select("text", F.substr("text", "start", "length").alias("marker")),
        marker_ranks,
        ["marker"],
    )
    best_ranks = materialize(
        matches.filter(F.isnotnull("rank"))
        .groupBy("text")
        .agg(F.min("rank").alias("rank")),
        "matches",
    )
    release(texts)
    release(marker_ranks)

    join_key = unique_column_name(df, "text")
    rank_col = unique_column_name(df, "best")
    joined = lookup_join(
        df.withColumn(join_key, text), best_ranks.toDF(join_key, rank_col), [join_key]
    )
    return (
        joined.select(*map(quoted, df.columns), rank_col)
        .withColumn(output_col, F.col(rank_col))
        .drop(rank_col)
    )
