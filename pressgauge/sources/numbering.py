"""Explicit row numbering for files whose row order matters, since Spark does not preserve it.

A task reads each file block sequentially, so its row counter gives the order within the block. Only one row per block
then needs to be sorted in a single partition.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pressgauge.operators.joins import lookup_join
from pressgauge.sources.files import decoded
from pressgauge.sources.scratch import materialize

FILE = "_file"
BLOCK = "_block"
COUNTER = "_counter"
IN_FILE, IN_ALL = "_in_file", "_in_all"


def with_file_position(df: DataFrame) -> DataFrame:
    """Add each row's source ``FILE``, ``BLOCK`` offset and ``COUNTER`` within the block to a plain file scan."""
    path = decoded(F.col("_metadata.file_path"))
    block_start = F.col("_metadata.file_block_start")
    return df.withColumns(
        {FILE: path, BLOCK: block_start, COUNTER: F.monotonically_increasing_id()}
    )


def renumber_block_rows(df: DataFrame) -> DataFrame:
    """Renumber the rows in each block to close gaps left by filtering."""
    return df.withColumn(
        COUNTER, F.row_number().over(Window.partitionBy(FILE, BLOCK).orderBy(COUNTER))
    )


def in_file_order(df: DataFrame) -> DataFrame:
    """Add 1-based row numbers per file (``IN_FILE``) and across all files ordered by path (``IN_ALL``).

    ``COUNTER`` must have no gaps within a block.
    """
    materialized_df = materialize(df, "rows")
    blocks_df = materialized_df.groupBy(FILE, BLOCK).agg(
        F.count("*").alias("size"), F.max(COUNTER).alias("last")
    )
    windows = {
        IN_FILE: Window.partitionBy(FILE).orderBy(BLOCK),
        IN_ALL: Window.orderBy(FILE, BLOCK),
    }
    offsets = (
        (F.sum("size").over(window) - F.col("last")).alias(name)
        for name, window in windows.items()
    )
    with_offsets_df = lookup_join(
        materialized_df,
        materialize(blocks_df.select(FILE, BLOCK, *offsets), "blocks"),
        [FILE, BLOCK],
    )
    return with_offsets_df.withColumns(
        {name: F.col(COUNTER) + F.col(name) for name in windows}
    ).drop(BLOCK, COUNTER)
