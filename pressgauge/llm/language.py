"""Language identification using unigram models marginalised over segmentations.

Each language has its own distribution over a shared public subword vocabulary. A text's likelihood under a language
is summed over all segmentations, so no single tokenisation is imposed on every language. Prediction is one scan with
no shuffle, and each distinct word in a slice of texts is scored on the lattice once.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressgauge.functions.values import ColumnOrName
from pressgauge.llm.batches import Words, iter_text_slices
from pressgauge.llm.columns import text_or_empty, to_utf8_bytes, with_struct_fields
from pressgauge.llm.lattice import PieceTrie, log_marginals
from pressgauge.llm.pieces import (
    PieceCounts,
    Vocabulary,
    count_words,
    fit_piece_counts,
    log_normalize,
)
from pressgauge.operators.joins import lookup_join
from pressgauge.sources.scratch import materialize, release

UNDETERMINED = "und"
MULTILINGUAL_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# Unknown languages are modelled by the vocabulary prior, multiplied by this penalty per piece. That model then
# scores highest only when most of a text is in an unknown language, not just a few names or a quotation.
UNKNOWN_LANGUAGE_PENALTY = 0.1

# Number of languages scored per lattice pass. Bounds task memory regardless of the total number of languages.
LANGUAGE_BATCH_SIZE = 16


@dataclass(frozen=True)
class LanguageSettings:
    """Training settings. Languages with more than ``docs_per_language`` texts are hash-sampled to about that many."""

    docs_per_language: int = 20_000
    iterations: int = 3
    seed: int = 42


@dataclass(frozen=True)
class LanguageModel:
    """Language identifier holding any number of sorted ``languages`` and their ``counts`` of the pieces in ``trie``."""

    languages: tuple[str, ...]
    trie: PieceTrie
    counts: PieceCounts

    def log_probabilities(self) -> Iterator[np.ndarray]:
        """Yield the piece log probabilities for each language, then for the unknown-language model."""
        yield from (
            log_normalize(self.counts.of(index)) for index in range(len(self.languages))
        )
        yield np.log(UNKNOWN_LANGUAGE_PENALTY * self.counts.prior)

    def identify(self, docs: DataFrame, text: ColumnOrName = "text") -> DataFrame:
        """Add a document-level ``lang_pred`` and its ``score``, the posterior under a uniform language prior.

        Text that is null or has no letters gets ``und`` with score 0, as does all text if the model has no languages.
        Text in an unknown language gets the closest known language with a score near 0. Ties are broken by
        language sort order.
        """
        return with_struct_fields(docs, self._prediction(text))

    def keep_identified(
        self, docs: DataFrame, min_score: float = 0.65, text: ColumnOrName = "text"
    ) -> DataFrame:
        """Filter to documents whose language score is at least ``min_score``, which must be greater than 0."""
        return docs.filter(self._prediction(text).score >= min_score)

    def _prediction(self, text: ColumnOrName) -> Column:
        @F.arrow_udf("struct<lang_pred: string, score: double>")
        def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            labels = pa.array([*self.languages, UNDETERMINED])
            for texts in batches:
                for text_slice in iter_text_slices(texts):
                    label_indices, scores = _predict_languages(
                        Words.split(texts[text_slice]), self
                    )
                    yield pa.StructArray.from_arrays(
                        [labels.take(label_indices), scores], ["lang_pred", "score"]
                    )

        return predict(_extract_letters(text))


def fit_language_model(
    labelled: DataFrame,
    vocabulary: Vocabulary | None = None,
    settings: LanguageSettings = LanguageSettings(),
) -> LanguageModel:
    """Fit on rows with a non-null ``lang`` and a letter in ``text``. With no such rows, the model has no languages."""
    vocabulary = vocabulary or Vocabulary.read(MULTILINGUAL_VOCABULARY)
    trie = PieceTrie(vocabulary.pieces)
    examples = labelled.select(F.col("lang").cast("string"), "text").filter(
        F.isnotnull("lang") & has_letter()
    )

    sizes = examples.groupBy("lang").count().toArrow().sort_by("lang")
    lookup = labelled.sparkSession.createDataFrame(
        sizes.append_column("model", [np.arange(len(sizes), dtype="i4")])
    )
    hash_bucket = F.pmod(F.xxhash64(F.lit(settings.seed), "text"), "count")
    sampled = lookup_join(examples, lookup, ["lang"]).filter(
        hash_bucket < settings.docs_per_language
    )
    word_counts = materialize(
        count_words(sampled.select("model", _extract_letters("text").alias("text"))),
        "words",
    )
    piece_counts = fit_piece_counts(
        word_counts, len(sizes), trie, vocabulary.prior, settings.iterations
    )
    release(word_counts)
    return LanguageModel(tuple(sizes["lang"].to_pylist()), trie, piece_counts)


def has_letter(text: ColumnOrName = "text") -> Column:
    """Return whether the text contains a Unicode letter; false for null."""
    return text_or_empty(text).rlike(r"\p{L}")


def _extract_letters(text: ColumnOrName) -> Column:
    """Return lowercased runs of letters and accents as UTF-8 bytes. Digits and symbols carry no language signal."""
    return to_utf8_bytes(
        F.when(
            has_letter(text), F.lower(F.regexp_replace(text, r"[^\p{L}\p{M} ]++", " "))
        )
    )


def _predict_languages(
    words: Words, model: LanguageModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's most likely language index and posterior, or ``len(model.languages)`` and 0 if it has none."""
    num_languages = len(model.languages)
    if not num_languages:
        return np.zeros(words.nb_texts, dtype=np.int64), np.zeros(words.nb_texts)
    language_batches = map(
        np.array, batched(model.log_probabilities(), LANGUAGE_BATCH_SIZE)
    )
    word_log_probs = (
        row
        for batch in language_batches
        for row in log_marginals(model.trie, words.distinct, batch)
    )
    log_likelihoods = np.array(list(map(words.sum_by_text, word_log_probs)))
    odds = np.exp(log_likelihoods - log_likelihoods.max(axis=0))
    posteriors = odds[:-1].max(axis=0) / odds.sum(axis=0)
    has_word = np.bincount(words.owners, minlength=words.nb_texts) > 0
    return np.where(
        has_word, log_likelihoods[:-1].argmax(axis=0), num_languages
    ), np.where(has_word, posteriors, 0.0)
