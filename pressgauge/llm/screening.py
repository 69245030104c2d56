"""Prefilter texts against many shards of a large benchmark in one pass, to find the shards each text may overlap.

Every window of a benchmark item contains one of the item's *anchors*: its non-overlapping n-grams of half the window
size, or its prefix if the item is shorter than a window. A text that contains none of a shard's anchors can therefore
skip that shard's automaton. Anchors are compared by hash, so collisions can only add false positives.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from pressgauge.llm.batches import Words, iter_text_slices
from pressgauge.llm.suffix_automaton import NORMALISATION_TABLE
from pressgauge.sources import files
from pressgauge.sources.scratch import materialize

# An odd multiplier for the polynomial hash of a word n-gram.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

SCREENING_BATCH_BYTES = 2**21


def find_candidate_pairs(
    texts: DataFrame, items: DataFrame, window_size: int
) -> DataFrame:
    """Materialize and return the distinct (``shard``, ``text``) pairs that share an anchor. All texts are binary.

    The anchors of ``items`` are broadcast at 16 bytes per half window, so the size of ``items`` must be bounded.
    """
    max_anchor_size = (window_size + 1) // 2

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"], SCREENING_BATCH_BYTES):
                for (
                    size,
                    hashes,
                    text_indices,
                    positions,
                    word_counts,
                ) in _iter_ngram_hashes(batch["text"][row_slice], max_anchor_size):
                    is_anchor = (np.minimum(word_counts, max_anchor_size) == size) & (
                        positions % size == 0
                    )
                    shards = batch["shard"][row_slice].take(text_indices[is_anchor])
                    yield pa.record_batch(
                        {
                            "size": np.full(len(shards), size),
                            "hash": hashes[is_anchor],
                            "shard": shards,
                        }
                    )

    anchors_pdf = (
        items.mapInArrow(extract_anchors, "size bigint, hash bigint, shard bigint")
        .distinct()
        .toArrow()
        .to_pandas()
    )
    anchors_by_size = {
        size: np.array([group["hash"], group["shard"]])
        for size, group in anchors_pdf.sort_values("hash").groupby("size")
    }
    broadcast_anchors = texts.sparkSession.sparkContext.broadcast(anchors_by_size)

    def screen_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"], SCREENING_BATCH_BYTES):
                text_indices, shards = _match_anchors(
                    batch["text"][row_slice], broadcast_anchors.value
                )
                for shard in np.unique(shards):
                    candidates = batch["text"][row_slice].take(
                        text_indices[shards == shard]
                    )
                    yield pa.record_batch(
                        {"shard": np.full(len(candidates), shard), "text": candidates}
                    )

    pairs = texts.mapInArrow(screen_batches, "shard bigint, text binary").distinct()
    materialized_pairs = materialize(
        files.rebalance_partitions(pairs, "shard"), "suspects"
    )
    broadcast_anchors.destroy()
    return materialized_pairs


def _match_anchors(
    texts: pa.Array, anchors_by_size: dict[int, np.ndarray]
) -> np.ndarray:
    """Return the distinct anchor matches as a two-row array of text indices and shards.

    ``anchors_by_size`` maps each n-gram size to a two-row array of sorted hashes and their shards.
    """
    pairs = [np.empty((2, 0), np.int64)]
    for size, hashes, text_indices, _, _ in _iter_ngram_hashes(
        texts, max(anchors_by_size, default=0)
    ):
        if size in anchors_by_size:
            anchor_hashes, shards = anchors_by_size[size]
            positions = np.searchsorted(anchor_hashes, hashes)
            while len(positions):
                is_match = (positions < len(anchor_hashes)) & (
                    anchor_hashes.take(positions, mode="clip") == hashes
                )
                pairs.append([text_indices[is_match], shards[positions[is_match]]])
                positions = positions[is_match] + 1
                hashes = hashes[is_match]
                text_indices = text_indices[is_match]
    return np.unique(np.hstack(pairs), axis=1)


def _iter_ngram_hashes(texts: pa.Array, max_size: int) -> Iterator[tuple]:
    """Yield each n-gram size with arrays of every n-gram's hash, text index, word position and text's word count."""
    words = Words.split(
        pa.array(
            [text.translate(NORMALISATION_TABLE) for text in texts.to_pylist()],
            pa.binary(),
        ),
        lower=False,
    )
    word_hashes = pd.util.hash_array(
        words.distinct.to_numpy(zero_copy_only=False), categorize=False
    )[words.ids]
    text_offsets = np.searchsorted(words.owners, np.arange(len(texts) + 1))
    positions = np.arange(len(word_hashes)) - text_offsets[words.owners]
    word_counts = np.diff(text_offsets)[words.owners]
    hashes = np.zeros_like(word_hashes)
    for size in range(1, max_size + 1):
        hashes = hashes * HASH_MULTIPLIER + np.roll(word_hashes, 1 - size)
        in_bounds = positions + size <= word_counts
        yield size, hashes.view(np.int64)[in_bounds], words.owners[
            in_bounds
        ], positions[in_bounds], word_counts[in_bounds]
