"""Text quality statistics as native column expressions, and labelled samples of those statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressgauge.functions.values import ColumnOrName
from pressgauge.llm.columns import (
    WORD_PATTERN,
    count_characters,
    bind_once,
    make_struct,
    text_or_empty,
    total,
    with_expensive_column,
    split_words,
)
from pressgauge.operators.joins import lookup_join, estimate_numeric_bytes
from pressgauge.sources.scratch import materialize

REPEAT_WINDOW = 8

# The fields of ``text_statistics``: the reported counts and the features available to models.
COUNT_FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FEATURES = (
    "n_words",
    "mean_word_length",
    "words_per_line",
    "symbols_per_word",
    "stops_per_word",
    "word_variety",
    "repeat_word_share",
    "dup_line_share",
    "punctuation_share",
    "capital_share",
    "digit_share",
)


def text_statistics(text: ColumnOrName) -> Column:
    """Return a struct of counts and ratios over the full text. All fields are zero for a null or empty text.

    The counts are ``n_words``; ``word_chars``, the code points in words; ``n_symbols``, those among ``#*$%&|<>``;
    ``n_dup_lines``, the lines that contain a word and duplicate an earlier line; and ``n_repeat_words``, the words
    covered by 8-grams that occur more than once. The ratios are listed in ``FEATURES``.
    """
    text = text_or_empty(text)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    # Strip whitespace and lowercase ASCII letters so that character classes are counted on a much shorter string.
    stripped = F.regexp_replace(text, r"[a-z\s]++", "")
    return bind_once(
        bind_once(
            make_struct(words=split_words(text), lines=lines, rest=stripped),
            _text_counts,
        ),
        _with_ratios,
    )


def labelled_statistics(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int, seed: int
) -> DataFrame:
    """Return ``doc_id``, ``label`` and the ``FEATURES`` for at most ``max_rows`` documents, sampled by id hash.

    Only labels 0 and 1 are used, and statistics are computed only for sampled texts. Duplicate ids in either table
    are reduced to one row with the lowest label. Labels with no matching document reduce the sample size.
    """
    valid_labels = labels.select(
        "doc_id", F.col(label_col).cast("int").alias("label")
    ).filter(F.col("label").isin(0, 1))
    # Downsample first so that the final top-k does not merge ``max_rows`` candidates from every partition.
    downsample_factor = max(1, valid_labels.count() // (2 * max_rows))
    id_hash = F.xxhash64(F.lit(seed), "doc_id")
    sampled_labels = (
        valid_labels.filter(id_hash % downsample_factor == 0)
        .orderBy(id_hash, "label")
        .limit(max_rows)
    )
    texts = lookup_join(
        docs.select("doc_id", "text"),
        sampled_labels,
        ["doc_id"],
        estimate_numeric_bytes(max_rows, 2),
    )
    with_stats = with_expensive_column(
        texts.filter(F.col("label").isNotNull()), "statistics", text_statistics("text")
    )
    features = (
        F.col("statistics")[name].cast("double").alias(name) for name in FEATURES
    )
    deduplicated = with_stats.groupBy("doc_id").agg(
        F.min(F.struct("label", *features)).alias("row")
    )
    return materialize(deduplicated.select("doc_id", "row.*"), "labelled")


def _text_counts(parts: Column) -> Column:
    words = parts.words
    lines = parts.lines
    stripped = parts.rest
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": count_characters(stripped, "#*$%&|<>"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": F.size(lines),
        "n_distinct_words": F.size(F.array_distinct(words)),
        "n_stops": count_characters(stripped, ".!?"),
        "n_punctuation": count_characters(stripped, r"\p{P}\p{S}"),
        "n_capitals": count_characters(stripped, r"\p{Lu}"),
        "n_digits": count_characters(stripped, "0-9"),
    }
    return make_struct(**{name: count.cast("bigint") for name, count in counts.items()})


def _with_ratios(counts: Column) -> Column:
    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return numerator / F.greatest(denominator, F.lit(1))

    return make_struct(
        **{name: counts[name] for name in COUNT_FIELDS},
        mean_word_length=safe_divide(counts.word_chars, counts.n_words),
        words_per_line=safe_divide(counts.n_words, counts.n_lines),
        symbols_per_word=safe_divide(counts.n_symbols, counts.n_words),
        stops_per_word=safe_divide(counts.n_stops, counts.n_words),
        # Use Herdan's C, because the plain type-token ratio decreases with length even for high-quality text.
        word_variety=safe_divide(
            F.log2(1 + counts.n_distinct_words), F.log2(1 + counts.n_words)
        ),
        repeat_word_share=safe_divide(counts.n_repeat_words, counts.n_words),
        dup_line_share=safe_divide(counts.n_dup_lines, counts.n_lines),
        punctuation_share=safe_divide(counts.n_punctuation, counts.word_chars),
        capital_share=safe_divide(counts.n_capitals, counts.word_chars),
        digit_share=safe_divide(counts.n_digits, counts.word_chars),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate sliding windows.

    Windows are compared as strings, so the count is exact. The strings are built only if two windows share a hash.
    """

    def build_window(start: Column) -> Column:
        return F.concat_ws(
            " ", *(F.get(words, start + offset) for offset in range(REPEAT_WINDOW))
        )

    last_start = F.size(words) - REPEAT_WINDOW
    has_duplicate_hash = F.size(F.array_distinct(_window_hashes(words))) <= last_start
    windows = F.transform(F.sequence(F.lit(0), last_start), build_window)
    return (
        F.when(last_start <= 0, 0)
        .when(
            has_duplicate_hash,
            bind_once(_repeated_window_starts(windows), _count_covered_words),
        )
        .otherwise(0)
    )


def _window_hashes(words: Column, size: int = REPEAT_WINDOW) -> Column:
    """Hash each window of ``size`` words by combining the hashes of its halves. ``size`` must be a power of two."""
    if size == 1:
        return F.transform(words, lambda word: F.crc32(word))
    half = size // 2

    def combine_hashes(hashes: Column) -> Column:
        left_hashes = F.slice(hashes, 1, F.size(hashes) - half)
        right_hashes = F.slice(hashes, half + 1, F.size(hashes))
        return F.zip_with(
            left_hashes,
            right_hashes,
            lambda left, right: F.shiftleft(left, 4 * half).bitwiseXOR(right),
        )

    return bind_once(_window_hashes(words, half), combine_hashes)


def _repeated_window_starts(windows: Column) -> Column:
    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_entry = F.get(sorted_windows, index - 1)
            next_entry = F.get(sorted_windows, index + 1)
            return (entry.window == prev_entry.window) | (
                entry.window == next_entry.window
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate).start)

    indexed_windows = F.transform(
        windows, lambda window, start: make_struct(window=window, start=start)
    )
    return bind_once(F.sort_array(indexed_windows), find_duplicate_starts)


def _count_covered_words(starts: Column) -> Column:
    def count_newly_covered(start: Column, index: Column) -> Column:
        return F.least(F.lit(REPEAT_WINDOW), start - F.get(starts, index - 1))

    return total(F.transform(starts, count_newly_covered))
