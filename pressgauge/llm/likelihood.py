"""Document likelihood under a subword unigram model, marginalized over all segmentations.

A text is a sequence of pieces from a public vocabulary followed by an end-of-sequence (EOS) token. Pieces do not cross
word boundaries, so a text's marginal probability is the product of its word marginals, and each distinct word's
lattice is evaluated once per slice of texts. A word-level unigram score is also computed as a baseline for comparison.

The number of distinct words is unbounded, so only the most frequent are sent to every task. Counts for the remaining
words are looked up with a join, which is not skewed because those words are rare.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import log, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pressgauge.functions.names import quoted
from pressgauge.functions.values import ColumnOrName
from pressgauge.llm.batches import Words, iter_text_slices
from pressgauge.llm.columns import make_struct, to_utf8_bytes, with_struct_fields
from pressgauge.llm.lattice import PieceTrie, log_marginals
from pressgauge.llm.pieces import (
    Vocabulary,
    count_words,
    fit_piece_counts,
    log_normalize,
)
from pressgauge.sources.scratch import materialize

SCORING_VOCABULARY = "piece_bpe_32k.model"

# Slot size in the common-word table. Longer words use several slots, so the word limit also bounds the size in bytes.
COMMON_WORD_BYTES = 64

# Count and score texts in small slices to leave worker memory for the common-word table.
TEXT_BYTES = 2**21

# Lattice scores under the fitted piece weights and the original vocabulary weights, respectively.
LATTICE_SCORE_FIELDS = ("score", "vocabulary_score")

PARTIAL_SCORES_SCHEMA = "n_tokens bigint, n_known bigint, gain double, score double, vocabulary_score double, rare_words array<binary>"


@dataclass(frozen=True)
class LikelihoodSettings:
    """Settings for fitting the lattice model and its word-level baseline.

    ``iterations`` is the number of EM iterations on the training texts; 0 leaves the vocabulary weights unchanged.
    The baseline adds ``smoothing`` to every count. Up to ``common_words`` words are sent to every task, which affects
    the query plan but not the result.
    """

    iterations: int = 2
    smoothing: float = 0.1
    common_words: int = 500_000


@dataclass(frozen=True)
class TextScorer:
    """Executor-side scoring state: one piece model per lattice score, and the common words with their counts.

    A token's *gain* is the log10 ratio of its baseline probability to that of an unseen token.
    """

    trie: PieceTrie
    log_probabilities: np.ndarray
    log_ends: np.ndarray
    common: pa.Table
    nb_ends: int
    smoothing: float

    def partial_scores(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's token count, lattice scores, baseline terms for EOS and common words, and rare words."""
        words = Words.split(texts)
        word_stats = self.common.take(pc.index_in(words.distinct, self.common["word"]))
        counts = word_stats["count"].fill_null(0).to_numpy()
        marginals = np.array(
            [
                word_stats[name].fill_null(0.0).to_numpy()
                for name in LATTICE_SCORE_FIELDS
            ]
        )
        rare_mask = counts == 0
        marginals[:, rare_mask] = log_marginals(
            self.trie, words.distinct.filter(rare_mask), self.log_probabilities
        )
        scores = (
            (words.sum_by_text(log_p) + log_eos) / log(10)
            for log_p, log_eos in zip(marginals, self.log_ends)
        )

        is_rare_token = rare_mask[words.ids]
        nb_words = np.bincount(words.owners, minlength=len(texts))
        nb_rare = np.bincount(words.owners[is_rare_token], minlength=len(texts))
        offsets = np.append(0, np.cumsum(nb_rare)).astype(np.int32)
        fields = {
            "n_tokens": nb_words + 1,
            "n_known": nb_words - nb_rare + (self.nb_ends > 0),
            "gain": words.sum_by_text(np.log10(1 + counts / self.smoothing))
            + log10(1 + self.nb_ends / self.smoothing),
            **dict(zip(LATTICE_SCORE_FIELDS, scores)),
            "rare_words": pa.ListArray.from_arrays(
                offsets, words.distinct.take(words.ids[is_rare_token])
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))


@dataclass(frozen=True)
class LatticeModel:
    """A fitted model with materialized ``words`` (word, count). ``nb_tokens`` and ``nb_distinct`` include EOS."""

    scorer: TextScorer
    words: DataFrame
    nb_tokens: int
    nb_distinct: int

    def score(
        self,
        docs: DataFrame,
        keep: Sequence[str] = ("doc_id",),
        text: ColumnOrName = "text",
    ) -> DataFrame:
        """Return the ``keep`` columns and the scores of each row's full text, after ASCII lowercasing.

        ``score`` is the log10 marginal probability; ``vocabulary_score`` is the same under the original vocabulary
        weights, without EOS. ``n_tokens`` counts the words plus EOS, and ``n_known`` the tokens seen in training.
        ``base_score`` is the log10 probability of all tokens under the word-level baseline. Null or empty text is
        scored as EOS only. Rows get a surrogate key, so null and duplicate ids are safe.
        """
        scorer = self.scorer

        @F.arrow_udf(PARTIAL_SCORES_SCHEMA)
        def partial_scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                yield from (
                    scorer.partial_scores(texts[chunk])
                    for chunk in iter_text_slices(texts, TEXT_BYTES)
                )

        df = docs.select(
            F.struct(*map(quoted, keep)).alias("kept"),
            to_utf8_bytes(text).alias("text"),
        )
        df = with_struct_fields(df, partial_scores("text")).drop("text")
        df = materialize(
            df.withColumn("row", F.monotonically_increasing_id()), "scores"
        )

        rare_df = df.select("row", F.explode("rare_words").alias("word")).join(
            self.words, "word"
        )
        gain = F.sum(F.log10(1 + F.col("count") / scorer.smoothing))
        rare_df = rare_df.groupBy("row").agg(
            F.count("*").alias("rare_known"), gain.alias("rare_gain")
        )
        unseen_log_prob = log10(
            scorer.smoothing
            / (self.nb_tokens + scorer.smoothing * (self.nb_distinct + 1))
        )
        columns = {name: F.col("kept")[name] for name in keep} | {
            "n_tokens": F.col("n_tokens"),
            "n_known": F.col("n_known") + F.zeroifnull("rare_known"),
            "base_score": F.col("n_tokens") * unseen_log_prob
            + F.col("gain")
            + F.zeroifnull("rare_gain"),
            **{name: F.col(name) for name in LATTICE_SCORE_FIELDS},
        }
        return (
            df.drop("rare_words")
            .join(rare_df, "row", "left")
            .select(make_struct(**columns).alias("all"))
            .select("all.*")
        )


def fit_lattice_model(
    docs: DataFrame,
    vocabulary: Vocabulary | None = None,
    settings: LikelihoodSettings = LikelihoodSettings(),
) -> LatticeModel:
    """Fit a model on every ``text`` in ``docs``, including duplicates. Empty input keeps the vocabulary weights."""
    vocabulary = vocabulary or Vocabulary.read(SCORING_VOCABULARY)
    trie = PieceTrie(vocabulary.pieces)
    nb_docs = docs.count()
    texts = docs.select(F.lit(0).alias("model"), to_utf8_bytes("text").alias("text"))
    word_counts = materialize(count_words(texts, TEXT_BYTES), "words")
    nb_words, nb_distinct = word_counts.agg(
        F.zeroifnull(F.sum("count")), F.count("*")
    ).first()

    piece_counts = fit_piece_counts(
        word_counts, 1, trie, vocabulary.prior, settings.iterations
    )
    eos_count = 1 + (nb_docs if settings.iterations else 0)
    models = np.array(
        [
            log_normalize(np.append(piece_counts.of(0), eos_count)),
            np.append(np.log(vocabulary.prior), 0.0),
        ]
    )
    log_probs = models[:, :-1]
    eos_log_probs = models[:, -1]

    common_words = _select_common_words(word_counts, settings.common_words)
    for name, marginals in zip(
        LATTICE_SCORE_FIELDS,
        log_marginals(trie, common_words["word"].combine_chunks(), log_probs),
    ):
        common_words = common_words.append_column(name, pa.array(marginals))
    scorer = TextScorer(
        trie, log_probs, eos_log_probs, common_words, nb_docs, settings.smoothing
    )
    return LatticeModel(
        scorer,
        word_counts.select("word", "count"),
        nb_words + nb_docs,
        nb_distinct + (nb_docs > 0),
    )


def _select_common_words(word_counts: DataFrame, limit: int) -> pa.Table:
    """Select at most ``limit`` words, ranked by occurrences per ``COMMON_WORD_BYTES`` slot.

    This includes long words that are frequent enough to be hot join keys, such as a boilerplate address.
    """
    slots = F.ceil(F.length("word") / COMMON_WORD_BYTES)
    scored_words = word_counts.withColumn("worth", F.floor(F.col("count") / slots))
    # N tokens yield at most sqrt(2 N) distinct values, so a single-partition window is safe.
    histogram = scored_words.groupBy("worth").agg(F.sum(slots).alias("room"))
    cumulative = histogram.withColumn(
        "room", F.sum("room").over(Window.orderBy(F.desc("worth")))
    )
    threshold = cumulative.filter(F.col("room") <= limit).agg(F.min("worth")).first()[0]
    return (
        scored_words.filter(F.col("worth") >= F.lit(threshold))
        .select("word", "count")
        .toArrow()
        .combine_chunks()
    )
