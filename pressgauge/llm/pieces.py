"""Unigram models over a public subword vocabulary. The pieces are fixed; only their weights are learned."""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import groupby
from operator import itemgetter
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from pressgauge.execution import TaskRowLimits
from pressgauge.llm.batches import SLICE_BYTES, Words, iter_text_slices
from pressgauge.llm.lattice import PieceTrie, iter_lattices
from pressgauge.llm.tokenizer_files import resolve_tokenizer_path, read_ranks

# Rank-only vocabularies use the Zipf-Mandelbrot weights 1 / (rank + RANK_OFFSET).
RANK_OFFSET = 256

# Total pseudocount of the vocabulary prior, which gives every text a nonzero probability.
PRIOR_STRENGTH = 100.0

# Maximum number of counts stored across all models (a 64 MB broadcast). A model that exceeds its share keeps its
# largest counts and falls back to the prior for its rarest pieces.
MAX_COUNT_CELLS = 2**22

WORDS_PER_TASK = TaskRowLimits(fewest=20_000, most=1_000_000)


@dataclass(frozen=True)
class Vocabulary:
    """Distinct ``pieces`` as UTF-8 bytes, including all 256 single bytes, and their ``prior`` probabilities."""

    pieces: tuple[bytes, ...]
    prior: np.ndarray

    @classmethod
    def of(cls, weights: dict[bytes, float]) -> Self:
        """Build a vocabulary from positive weights, adding missing single bytes with the minimum weight."""
        weights = (
            dict.fromkeys((bytes([byte]) for byte in range(256)), min(weights.values()))
            | weights
        )
        prior = np.array(list(weights.values()), dtype=np.float64)
        return cls(tuple(weights), prior / prior.sum())

    @classmethod
    def read(cls, name: str, directory: str | None = None) -> Self:
        """Read a SentencePiece ``.model`` or a ``.tiktoken`` rank file from ``directory`` (default: TOKENIZER_DIR).

        Only the driver reads the file; executors receive the pieces with their tasks.
        """
        path = resolve_tokenizer_path(name, directory)
        return cls.of(
            _read_tiktoken_weights(path)
            if path.suffix == ".tiktoken"
            else _read_sentencepiece_weights(path)
        )


@dataclass(frozen=True)
class PieceCounts:
    """Expected piece counts for ``nb_models`` models, excluding the pseudocounts from the vocabulary ``prior``.

    Storage is sparse: ``cells`` holds the flattened (model, piece) indices and ``amounts`` the nonzero counts.
    """

    nb_models: int
    prior: np.ndarray
    cells: np.ndarray
    amounts: np.ndarray

    def of(self, model: int) -> np.ndarray:
        """Return the dense piece counts for one model, including the prior."""
        offset = model * len(self.prior)
        counts = PRIOR_STRENGTH * self.prior
        model_slice = slice(
            *np.searchsorted(self.cells, [offset, offset + len(self.prior)])
        )
        counts[self.cells[model_slice] - offset] += self.amounts[model_slice]
        return counts


def count_words(texts: DataFrame, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Return the ``count`` per ``model`` and ASCII-lowercased ``word`` from rows of (model, binary text).

    Each task pre-aggregates its texts, so a frequent word is shuffled once per slice, not once per occurrence.
    """

    def count_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_text_slices(batch["text"], slice_bytes):
                words = Words.split(batch["text"][chunk])
                pairs = pa.table(
                    {
                        "model": batch["model"][chunk].take(words.owners),
                        "word": words.ids,
                    }
                )
                counts = pairs.group_by(["model", "word"], use_threads=False).aggregate(
                    [([], "count_all")]
                )
                columns = [
                    counts["model"],
                    words.distinct.take(counts["word"]),
                    counts["count_all"],
                ]
                yield from pa.table(columns, ["model", "word", "count"]).to_batches()

    partial_counts = texts.select("model", "text").mapInArrow(
        count_slices, "model int, word binary, count bigint"
    )
    return partial_counts.groupBy("model", "word").agg(F.sum("count").alias("count"))


def fit_piece_counts(
    words: DataFrame,
    nb_models: int,
    trie: PieceTrie,
    prior: np.ndarray,
    iterations: int,
) -> PieceCounts:
    """Fit each model on its rows of the materialized :func:`count_words` output.

    Runs expectation-maximization (EM) initialized from the vocabulary weights (Kudo, 2018). Each iteration is one pass
    over the distinct words, and only aggregated counts are collected to the driver.
    """
    counts = PieceCounts(nb_models, prior, np.empty(0, np.int64), np.empty(0))
    words = words.repartition(
        WORDS_PER_TASK.partitions(words.sparkSession, words.count()), "word"
    )
    for _ in range(iterations):
        counts = _expected_counts(words.sortWithinPartitions("model"), trie, counts)
    return counts


def log_normalize(counts: np.ndarray) -> np.ndarray:
    """Normalize counts to natural log probabilities."""
    return np.log(counts / counts.sum())


def _expected_counts(
    words: DataFrame, trie: PieceTrie, previous: PieceCounts
) -> PieceCounts:
    broadcast_counts = words.sparkSession.sparkContext.broadcast(previous)
    nb_pieces = len(previous.prior)

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model_batches = (
            (model, batch)
            for batch in batches
            for model in pc.unique(batch["model"]).to_pylist()
        )
        for model, group in groupby(model_batches, itemgetter(0)):
            log_probs = log_normalize(broadcast_counts.value.of(model))
            totals = np.zeros(nb_pieces)
            for batch in (
                batch.filter(pc.equal(batch["model"], model)) for _, batch in group
            ):
                for chunk, lattice in iter_lattices(trie, batch["word"]):
                    counts = batch["count"][chunk].to_numpy()[
                        lattice.word_at[lattice.starts]
                    ]
                    np.add.at(
                        totals,
                        lattice.pieces,
                        counts * lattice.arc_posteriors(log_probs[lattice.pieces]),
                    )
            yield pa.record_batch(
                {
                    "cell": model * nb_pieces + np.flatnonzero(totals),
                    "amount": totals[totals != 0],
                }
            )

    counts_df = (
        words.mapInArrow(run_e_step, "cell bigint, amount double")
        .groupBy("cell")
        .agg(F.sum("amount").alias("amount"))
    )
    if previous.nb_models * nb_pieces > MAX_COUNT_CELLS:
        by_model = Window.partitionBy(F.expr(f"cell div {nb_pieces}"))
        rank = F.row_number().over(by_model.orderBy(F.desc("amount"), "cell"))
        counts_df = counts_df.withColumn("rank", rank).filter(
            F.col("rank") <= MAX_COUNT_CELLS // previous.nb_models
        )
    collected = counts_df.select("cell", "amount").toArrow().sort_by("cell")
    broadcast_counts.destroy()
    return replace(
        previous,
        cells=collected["cell"].to_numpy(),
        amounts=collected["amount"].to_numpy(),
    )


def _read_tiktoken_weights(path: Path) -> dict[bytes, float]:
    return {piece: 1 / (rank + RANK_OFFSET) for piece, rank in read_ranks(path).items()}


def _read_sentencepiece_weights(path: Path) -> dict[bytes, float]:
    """Read piece weights. Unigram model scores are log probabilities; BPE model scores are negated integer ranks."""
    model = SentencePieceProcessor(model_file=str(path))
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    ids = [
        index
        for index in range(model.get_piece_size())
        if not any(check(index) for check in special_checks)
    ]
    scores = np.array([model.get_score(index) for index in ids])
    is_rank_based = np.array_equal(scores, np.rint(scores))
    weights = (
        1 / (np.clip(-scores, 0, len(ids)) + RANK_OFFSET)
        if is_rank_based
        else np.exp(scores)
    )
    return dict(
        zip(
            (model.id_to_piece(index).replace("▁", " ").encode() for index in ids),
            weights.tolist(),
        )
    )
