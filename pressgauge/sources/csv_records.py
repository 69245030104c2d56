"""Parallel reader for CSV files of any size whose quoted fields may contain line breaks.

Spark's built-in reader assigns such a file to a single task, since a split may start inside quotes. This module reads
the files as lines and computes whether each line ends inside quotes for both possible starting states (outside and
inside quotes). Each line therefore preserves, toggles or resets the quote state. The state before any line follows
from the last reset and the parity of the toggles since, both of which are running aggregates. Only the lines of
multiline records are then concatenated.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pressgauge.operators.joins import lookup_join
from pressgauge.operators.running import with_preceding_aggregate
from pressgauge.sources import files
from pressgauge.sources.numbering import (
    FILE,
    IN_ALL,
    IN_FILE,
    in_file_order,
    with_file_position,
)
from pressgauge.sources.scratch import materialize, release

# Match complete fields followed by an unclosed one. Only a leading quote opens a field, so 5" disk is unaffected.
UNCLOSED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+'
UNCLOSED_RECORD_PATTERN = (
    rf'\A(?:(?:{UNCLOSED_FIELD_PATTERN}"|(?!"))[^,]*+,)*+{UNCLOSED_FIELD_PATTERN}\z'
)

# A quote left open for this many lines is treated as unmatched. The lines stay separate to avoid one huge record.
MOST_LINES = 100_000


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read each record under ``path`` with its ``text``, ``FILE`` and starting line (``IN_FILE`` and ``IN_ALL``).

    LF and CRLF record terminators may be mixed and are stripped from the text. Line breaks inside quotes are
    preserved, and empty records are dropped.
    """
    text = F.col("text")
    raw_df = with_file_position(
        files.recursive_reader(spark).text(path, lineSep="\n")
    ).withColumnRenamed("value", "text")
    quote_states = {
        "opens": text.rlike(UNCLOSED_RECORD_PATTERN),
        "stays_open": F.concat(F.lit('"'), text).rlike(UNCLOSED_RECORD_PATTERN),
    }
    lines = in_file_order(raw_df.withColumns(quote_states))

    tagged_df = lookup_join(lines, _group_multiline_records(lines), [IN_ALL])
    record_text = F.array_join(
        F.sort_array(F.collect_list(F.struct(IN_ALL, text)))["text"], "\n"
    )
    lineage_cols = (F.min(name).alias(name) for name in (IN_ALL, IN_FILE, FILE))
    multiline_df = (
        tagged_df.filter(F.isnotnull("record"))
        .groupBy("record")
        .agg(*lineage_cols, record_text.alias("text"))
    )
    multiline_df = materialize(multiline_df.drop("record"), "records")
    records_df = (
        tagged_df.filter(F.isnull("record"))
        .select(*multiline_df.columns)
        .union(multiline_df)
    )
    return records_df.filter(~text.isin("", "\r")).withColumn(
        "text", _strip_carriage_return(text)
    )


def _group_multiline_records(lines: DataFrame) -> DataFrame:
    """Map each line of a multiline record, identified by ``IN_ALL``, to a ``record`` ID."""
    line_no = F.col(IN_ALL)
    opens = F.col("opens")
    stays_open = F.col("stays_open")
    is_first_line = F.col(IN_FILE) == 1
    toggle = (opens & ~stays_open).cast("int")
    toggle_counts_df = with_preceding_aggregate(
        lines.select(IN_ALL, IN_FILE, opens, stays_open), IN_ALL, "flips", F.sum, toggle
    )

    # The lowest bit of a reset marker, combined with the parity of all toggles so far, gives the quote state.
    reset_marker = F.when(
        is_first_line | (opens == stays_open),
        2 * line_no + (F.zeroifnull("flips") + toggle + opens.cast("int")) % 2,
    )
    quote_state_df = with_preceding_aggregate(
        toggle_counts_df, IN_ALL, "mark", F.max, reset_marker
    )
    continuation_df = quote_state_df.filter(
        ~is_first_line & ((F.col("mark") + F.col("flips")) % 2 == 1)
    ).select(IN_ALL)
    continuation_df = materialize(continuation_df, "lines")

    ranked_df = with_preceding_aggregate(
        continuation_df, IN_ALL, "rank", F.sum, F.lit(1)
    )
    spans = ranked_df.groupBy((line_no - F.zeroifnull("rank")).alias("record"))
    spans = spans.agg(
        (F.min(line_no) - 1).alias("start"), F.max(line_no).alias("stop")
    ).filter(f"stop - start < {MOST_LINES}")
    record_ids_df = materialize(
        spans.select(F.explode(F.sequence("start", "stop")).alias(IN_ALL), "record"),
        "lines",
    )
    release(continuation_df)
    return record_ids_df


def _strip_carriage_return(text: Column) -> Column:
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)
