"""Detect consecutively repeated word sequences, as found in looping generated text, spam and broken templates.

A *run* is a maximal repetition: a span of words that cannot be extended in either direction with the same minimal
period. All runs, of any period and including nested ones, are found using a dictionary of basic factors. Documents are
processed independently, in a single scan without a shuffle.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressgauge.functions.values import ColumnOrName
from pressgauge.llm.basic_factors import find_maximal_runs
from pressgauge.llm.batches import Words, iter_text_slices
from pressgauge.llm.columns import make_struct, to_utf8_bytes, with_struct_fields

MIN_REPEATS = 4
MIN_LENGTH = 6

# Bytes of text per slice. This limits memory use, as the dictionary needs four bytes per word per level.
DICTIONARY_BYTES = 2**20


def find_periodic_runs(
    docs: DataFrame,
    text: ColumnOrName = "text",
    min_repeats: int = MIN_REPEATS,
    min_length: int = MIN_LENGTH,
) -> DataFrame:
    """Add the ``runs`` of at least ``min_repeats`` periods and ``min_length`` words, and the ``collapsed`` text.

    Words are split on ASCII whitespace and compared exactly. Each run has a zero-based ``start`` word index, a
    ``length`` and a ``period``; runs are sorted by start, then period. The collapsed text drops all words after the
    first period of each run and is joined with single spaces. Null or empty text has no runs and collapses to an empty
    string. Texts are searched in full regardless of length.
    """
    if min_repeats < 3:
        raise ValueError("a run must have at least three repeats")

    @F.arrow_udf(
        "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed binary"
    )
    def find_runs(texts: pa.Array) -> pa.Array:
        chunks = iter_text_slices(texts, DICTIONARY_BYTES)
        return pa.concat_arrays(
            [
                _find_runs_in_slice(texts[chunk], min_repeats, min_length)
                for chunk in chunks
            ]
        )

    return with_struct_fields(docs, find_runs(to_utf8_bytes(text))).withColumn(
        "collapsed", F.col("collapsed").cast("string")
    )


def longest_run(runs: ColumnOrName = "runs") -> Column:
    """Return the run with the most words, or null if none. Break ties by earliest start, then shortest period."""
    keyed = F.transform(
        runs,
        lambda run, index: make_struct(shortness=-run.length, place=index, run=run),
    )
    return F.array_min(keyed).run


def _find_runs_in_slice(
    texts: pa.Array, min_repeats: int, min_length: int
) -> pa.StructArray:
    words = Words.split(texts, lower=False)
    symbols = words.owners.astype(np.int64) * len(words.distinct) + words.ids
    starts, periods, lengths = find_maximal_runs(symbols, min_repeats, min_length).T

    text_starts = np.searchsorted(words.owners, np.arange(len(texts) + 1))
    fields = {
        "start": starts - text_starts[words.owners[starts]],
        "length": lengths,
        "period": periods,
    }
    runs = pa.ListArray.from_arrays(
        np.searchsorted(starts, text_starts), pa.record_batch(fields).to_struct_array()
    )

    start_counts, end_counts = (
        np.bincount(starts + offsets, minlength=len(symbols) + 1)
        for offsets in (periods, lengths)
    )
    keep_idx = np.flatnonzero(np.cumsum(start_counts - end_counts)[:-1] == 0)
    output_words = pa.ListArray.from_arrays(
        np.searchsorted(keep_idx, text_starts), words.distinct.take(words.ids[keep_idx])
    )
    return pa.StructArray.from_arrays(
        [runs, pc.binary_join(output_words, b" ")], ["runs", "collapsed"]
    )
