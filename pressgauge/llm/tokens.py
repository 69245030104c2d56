"""Byte-level BPE encoding using a global shuffle by word, and decoding using a join with the token table.

Merging bytes is the expensive step, and a corpus has far fewer distinct words than total words. Pre-tokens are
therefore exploded with their positions and shuffled by word. Each distinct word is encoded once, and its token ids are
joined back to the documents and reassembled by position.

Frequent words would be the hot keys of that shuffle and account for nearly all of its rows, so they are instead
indexed, encoded once and broadcast. Each document is represented by its *word indices*: the index of each frequent
word, with a placeholder for each rare word. The choice of frequent words affects only execution, never the token ids.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pressgauge.functions.names import unique_column_name
from pressgauge.functions.values import ColumnOrName
from pressgauge.llm.batches import iter_text_slices
from pressgauge.llm.byte_pairs import BytePairTokenizer, merge_bytes
from pressgauge.llm.columns import bind_once, to_utf8_bytes
from pressgauge.llm.packing import encode_varints, decode_varints
from pressgauge.llm.pre_tokens import PreTokenizer
from pressgauge.operators.joins import fits_broadcast, estimate_numeric_bytes

# Limits on the count and total bytes of broadcast words, and the approximate sample size used to select them.
MAX_FREQUENT_WORDS = 2**18
MAX_FREQUENT_BYTES = 8 * 2**20
SAMPLED_DOCUMENTS = 30_000

# The word index used as a placeholder for rare words.
PLACEHOLDER_ID = 0

# Slice sizes in bytes for processing texts and packed word indices.
TEXT_BYTES = 2**22
WORD_INDEX_BYTES = 2**19

ID_LIST_TYPE = pa.list_(pa.int32())


@dataclass(frozen=True)
class _FrequentWordIndex:
    """Maps the ``frequent`` words to indices starting at ``PLACEHOLDER_ID + 1``."""

    splitter: PreTokenizer
    frequent: pa.Array

    def split(
        self, texts: pa.Array
    ) -> Iterator[tuple[slice, pa.ListArray, np.ndarray]]:
        """Yield each slice of ``texts`` with its words per text and a flat array of their word indices."""
        for chunk in iter_text_slices(texts, TEXT_BYTES):
            words = self.splitter.split(texts[chunk])
            yield chunk, words, pc.index_in(words.values, self.frequent).fill_null(
                -1
            ).to_numpy() + PLACEHOLDER_ID + 1


def encode(
    docs: DataFrame,
    vocabulary: BytePairTokenizer,
    text: ColumnOrName = "text",
    frequent_words: int = MAX_FREQUENT_WORDS,
) -> DataFrame:
    """Add a ``token_ids`` column that encodes the full text, matching tiktoken without special tokens.

    A null or empty text yields no tokens. Texts and words may be any length, and merge ties go to the leftmost pair.
    The join key is ``doc_id``. If any id is null or duplicated, it is a hash of id and text, which shuffles more data.
    """
    row_count, distinct_id_count = docs.agg(
        F.count("*"), F.count_distinct("doc_id")
    ).first()
    content = to_utf8_bytes(text)
    join_key = (
        F.col("doc_id")
        if distinct_id_count == row_count
        else F.concat(F.sha2(content, 256), F.xxhash64("doc_id"))
    )

    sample = docs.select(content.alias("text")).sample(
        min(1.0, SAMPLED_DOCUMENTS / max(row_count, 1)), seed=1
    )
    pre_tokenizer = PreTokenizer(vocabulary.pattern)
    sc = docs.sparkSession.sparkContext
    frequent_table = _frequent_words(
        sample, pre_tokenizer, vocabulary.ranks, frequent_words
    )
    word_index = sc.broadcast(
        _FrequentWordIndex(
            pre_tokenizer, frequent_table["word"].cast(pa.binary()).combine_chunks()
        )
    )
    frequent_ids = sc.broadcast(
        pa.concat_arrays(
            [
                pa.array([[]], ID_LIST_TYPE),
                *frequent_table["ids"].cast(ID_LIST_TYPE).chunks,
            ]
        )
    )

    rare_words = _extract_rare_words(
        docs.select(join_key.alias("key"), content.alias("text")), word_index
    )
    key_col, indices_col, encodings_col = (
        unique_column_name(docs, name) for name in ("key", "outline", "fills")
    )
    rare_encodings = (
        _encode_rare_words(rare_words, vocabulary.ranks)
        .groupBy("key")
        .agg(F.collect_set("fill"))
        .toDF(key_col, encodings_col)
    )
    indexed_docs = docs.withColumns(
        {key_col: join_key, indices_col: _to_word_indices(content, word_index)}
    )
    joined = indexed_docs.join(rare_encodings.hint("merge"), key_col, "left")
    return joined.withColumn(
        "token_ids",
        _assemble_token_ids(F.col(indices_col), F.col(encodings_col), frequent_ids),
    ).drop(key_col, indices_col, encodings_col)


def decode(
    rows: DataFrame, vocabulary: BytePairTokenizer, ids: ColumnOrName = "token_ids"
) -> DataFrame:
    """Decode the ``ids`` array into a binary ``decoded`` column. Cast it to string to get the text.

    A null or empty array yields empty bytes, and an array containing a null or unknown id yields null.

    The token table is joined map-side. Every task receives it sorted by id, so lookups are by array index and the
    arrays need no explode or shuffle.
    """
    lookup_col = unique_column_name(rows, "pieces")
    sorted_tokens = F.sort_array(F.collect_list(F.struct("token_id", "piece")))
    lookup = token_table(rows.sparkSession, vocabulary).agg(
        sorted_tokens["piece"].cast("array<string>")
    )
    pieces = F.transform(
        F.coalesce(ids, F.array()), lambda token_id: F.get(lookup_col, token_id)
    )

    # Spark strings can hold arbitrary bytes, and only strings can be concatenated in linear time. No piece is empty,
    # so array_contains with "" acts as a null check: it returns null if any piece is null, and false otherwise.
    decoded = bind_once(
        pieces,
        lambda arr: F.when(
            ~F.array_contains(arr, ""), F.array_join(arr, "").cast("binary")
        ),
    )
    return (
        rows.withColumn(lookup_col, lookup.scalar())
        .withColumn("decoded", decoded)
        .drop(lookup_col)
    )


def token_table(spark: SparkSession, vocabulary: BytePairTokenizer) -> DataFrame:
    """Return one row per ``token_id`` from 0, with its bytes as ``piece``, or null if the id is unused.

    Raises ``ValueError`` if the table is too large to broadcast.
    """
    pieces = {rank: piece for piece, rank in vocabulary.ranks.items()}
    token_ids = range(max(pieces) + 1)
    if not fits_broadcast(
        estimate_numeric_bytes(len(token_ids), 2) + sum(map(len, pieces.values()))
    ):
        raise ValueError(
            f"a table of {len(token_ids)} tokens is too large to broadcast"
        )
    return spark.createDataFrame(
        pa.table({"token_id": token_ids, "piece": list(map(pieces.get, token_ids))})
    )


def _frequent_words(
    sample: DataFrame, pre_tokenizer: PreTokenizer, ranks: dict[bytes, int], limit: int
) -> pa.Table:
    """Return ``word`` and ``ids`` for the top words found in multiple documents, by descending document frequency."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_text_slices(batch["text"], TEXT_BYTES):
                words = pre_tokenizer.split(batch["text"][chunk])
                occurrences = pa.table(
                    {"word": words.values, "owner": pc.list_parent_indices(words)}
                )
                counts = occurrences.group_by("word", use_threads=False).aggregate(
                    [("owner", "count_distinct")]
                )
                yield from counts.rename_columns(["word", "docs"]).to_batches()

    @F.arrow_udf("array<int>")
    def encode_words_udf(words: pa.Array) -> pa.Array:
        return pa.array(
            [merge_bytes(word, ranks) for word in words.to_pylist()], ID_LIST_TYPE
        )

    counts = (
        sample.mapInArrow(count_doc_frequencies, "word binary, docs bigint")
        .groupBy("word")
        .agg(F.sum("docs").alias("docs"))
    )
    sort_keys = [F.desc("docs"), F.length("word"), "word"]
    top_words = (
        counts.filter((F.col("docs") > 1) & (F.length("word") <= MAX_FREQUENT_BYTES))
        .orderBy(*sort_keys)
        .limit(limit)
    )
    with_cumulative_bytes = top_words.withColumn(
        "bytes_so_far", F.sum(F.length("word")).over(Window.orderBy(*sort_keys))
    )
    within_budget = with_cumulative_bytes.filter(
        F.col("bytes_so_far") <= MAX_FREQUENT_BYTES
    ).repartition("word")
    return (
        within_budget.select(
            "bytes_so_far", "word", encode_words_udf("word").alias("ids")
        )
        .toArrow()
        .sort_by("bytes_so_far")
    )


def _extract_rare_words(texts: DataFrame, word_index: Broadcast) -> DataFrame:
    """Explode (key, text) rows into one (key, position, word) row per occurrence of a rare word."""

    def explode_rare_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, words, word_indices in word_index.value.split(batch["text"]):
                rare_positions = np.flatnonzero(word_indices == PLACEHOLDER_ID).astype(
                    np.int32
                )
                doc_offsets = words.offsets.to_numpy()
                doc_indices = (
                    np.searchsorted(doc_offsets, rare_positions, side="right") - 1
                )
                columns = [
                    batch["key"][chunk].take(doc_indices),
                    rare_positions - doc_offsets[doc_indices],
                    words.values.take(rare_positions),
                ]
                yield pa.record_batch(columns, ["key", "position", "word"])

    return texts.mapInArrow(
        explode_rare_words,
        f"key {dict(texts.dtypes)['key']}, position int, word binary",
    )


def _encode_rare_words(occurrences: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Encode each occurrence into a ``fill`` column: its position followed by its token ids, packed as varints.

    Repartitioning and sorting by word makes all occurrences of a word consecutive within one partition, so only the
    first is encoded and the rest reuse its token ids.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous_word, ids = None, []
        for batch in batches:
            values, lengths = [], []
            for position, word in zip(
                batch["position"].to_numpy().tolist(), batch["word"].to_numpy(False)
            ):
                if word != previous_word:
                    previous_word = word
                    ids = merge_bytes(word, ranks)
                values += (position, *ids)
                lengths.append(1 + len(ids))
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "fill": encode_varints(np.array(values), np.array(lengths)),
                }
            )

    partitioned = occurrences.repartition("word").sortWithinPartitions("word")
    return partitioned.mapInArrow(
        encode_partition, f"key {dict(occurrences.dtypes)['key']}, fill binary"
    )


def _to_word_indices(content: Column, word_index: Broadcast) -> Column:
    @F.arrow_udf("binary")
    def word_indices_udf(texts: pa.Array) -> pa.Array:
        chunks = word_index.value.split(texts)
        return pa.concat_arrays(
            [
                encode_varints(indices, words.value_lengths().to_numpy())
                for _, words, indices in chunks
            ]
        )

    return word_indices_udf(content)


def _assemble_token_ids(
    word_indices: Column, rare_encodings: Column, frequent_ids: Broadcast
) -> Column:
    """Assemble each document's token ids from its word indices and rare-word encodings.

    Rare-word token ids are appended to the frequent-word lookup table and each placeholder is replaced with the index
    of its entry, so a single lookup resolves all words.
    """

    def assemble_slice(
        packed_indices: pa.Array, packed_encodings: pa.Array
    ) -> pa.Array:
        indices = decode_varints(packed_indices)
        encodings = decode_varints(packed_encodings.flatten())
        doc_indices = pc.list_parent_indices(packed_encodings).to_numpy()
        rare_positions = (
            indices.offsets.to_numpy()[doc_indices]
            + pc.list_element(encodings, 0).to_numpy()
        )
        lookup_indices = indices.values.to_numpy().copy()
        lookup_indices[rare_positions] = len(frequent_ids.value) + np.arange(
            len(encodings)
        )
        ids_per_word = pa.concat_arrays(
            [frequent_ids.value, pc.list_slice(encodings, 1)]
        ).take(lookup_indices)
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(indices.offsets), ids_per_word.values
        )

    @F.arrow_udf("array<int>")
    def token_ids_udf(packed_indices: pa.Array, packed_encodings: pa.Array) -> pa.Array:
        chunks = iter_text_slices(packed_indices, WORD_INDEX_BYTES)
        return pa.concat_arrays(
            [
                assemble_slice(packed_indices[chunk], packed_encodings[chunk])
                for chunk in chunks
            ]
        )

    return token_ids_udf(word_indices, rare_encodings)
