"""Test byte-pair encoding against tiktoken and verify lossless encode/decode round trips."""

import random
import sys
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pressgauge.llm import queries, tokens
from pressgauge.llm.byte_pairs import BytePairTokenizer, merge_bytes
from pressgauge.llm.packing import encode_varints, decode_varints
from pressgauge.llm.pre_tokens import SPLIT_PATTERN, PreTokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    create_documents_df,
    generate_text,
    table,
    add_conflicting_columns,
)

# Synthetic fragments that exercise each branch of the split pattern.
FRAGMENTS = [
    "'s",
    "'S",
    "'ll",
    " ",
    "  ",
    "\n",
    "\r\n",
    "\x1c",
    "\x85",
    "\xa0",
    "\u3000",
    "a",
    "é",
    "e\u0301",
]
FRAGMENTS += ["²", "7", "漢", "🙂", "...", "\0", "<|endoftext|>"]


@pytest.fixture(scope="module")
def vocabulary() -> BytePairTokenizer:
    return BytePairTokenizer.read()


def build_tiktoken_encoding(vocabulary: BytePairTokenizer) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


@given(st.lists(st.lists(st.integers(0, 2**31 - 1))))
def test_varints_round_trip_for_full_and_sliced_arrays(id_lists):
    packed = encode_varints(
        np.array(sum(id_lists, []), np.int32),
        np.array(list(map(len, id_lists)), np.int32),
    )
    assert (
        decode_varints(packed).to_pylist() == id_lists
        and decode_varints(packed[1:]).to_pylist() == id_lists[1:]
    )


def test_character_class_split_matches_regex_split():
    rng = random.Random(1)
    fragments = [fragment.encode() for fragment in (*FRAGMENTS, *"'s't'redvml")] + [
        b"\xff",
        b"\xe6\xbc",
    ]
    texts = pa.array(
        [b"".join(rng.choices(fragments, k=rng.randint(0, 9))) for _ in range(50_000)]
    )
    assert PreTokenizer().split(texts) == PreTokenizer(f"(?:{SPLIT_PATTERN})").split(
        texts
    )


@pytest.mark.parametrize("neighbour", "a7.")
def test_pre_token_boundaries_match_tiktoken_for_all_code_points(neighbour):
    # The only merges combine `neighbour` with the next byte, so a merge means both are in the same pre-token.
    token_bytes = [bytes([byte]) for byte in range(256)]
    token_bytes += [neighbour.encode() + token for token in token_bytes]
    reference_encoding = build_tiktoken_encoding(
        BytePairTokenizer({token: rank for rank, token in enumerate(token_bytes)})
    )
    texts = [
        neighbour + chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    ]
    is_single_pre_token = (
        PreTokenizer().split(pa.array(texts, pa.binary())).value_lengths().to_numpy()
        == 1
    )
    assert (
        is_single_pre_token
        != [reference_encoding.encode_ordinary(text)[0] > 255 for text in texts]
    ).sum() == 0


@pytest.mark.parametrize("seed", range(5))
def test_merges_follow_rank_order_with_leftmost_tie_break(seed):
    rng = random.Random(seed)
    token_bytes = [bytes([byte]) for byte in range(256)]
    token_bytes += dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(25)
    )
    random_vocabulary = BytePairTokenizer(
        dict(zip(token_bytes, rng.sample(range(len(token_bytes)), len(token_bytes))))
    )
    reference_encoding = build_tiktoken_encoding(random_vocabulary)
    for _ in range(500):
        word = "".join(rng.choices("ab", k=rng.randint(1, 30)))
        assert merge_bytes(
            word.encode(), random_vocabulary.ranks
        ) == reference_encoding.encode_ordinary(word)


@pytest.mark.parametrize("frequent_words", [0, 20, tokens.MAX_FREQUENT_WORDS])
def test_ids_do_not_depend_on_which_words_are_broadcast(
    spark, many_partitions, vocabulary, frequent_words
):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 30_000, "cc"),
        "漢字" * 20_000,
        " " * 5000,
    ]
    texts += ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 12))) for _ in range(500)]
    encoded_df = tokens.encode(
        create_documents_df(spark, texts), vocabulary, frequent_words=frequent_words
    )
    reference_encoding = build_tiktoken_encoding(vocabulary)
    expected = [
        (reference_encoding.encode_ordinary(text or ""), (text or "").encode())
        for text in texts
    ]
    assert (
        collect_ordered_by_id(
            tokens.decode(encoded_df, vocabulary), "token_ids", "decoded"
        )
        == expected
    )


def test_each_distinct_word_is_encoded_once(
    spark, many_partitions, vocabulary, monkeypatch
):
    call_count = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        tokens,
        "merge_bytes",
        lambda word, ranks: call_count.add(1) or merge_bytes(word, ranks),
    )
    docs = create_documents_df(
        spark, [f" {number % 40} {number % 7} {number}" for number in range(300)]
    ).repartition(6)
    tokens.encode(docs, vocabulary, frequent_words=10).collect()
    assert call_count.value == 300


def test_handles_duplicate_ids_null_ids_and_conflicting_columns(spark, vocabulary):
    rows = [
        (1, "one zebra"),
        (1, "one zebra"),
        (1, "two yaks"),
        (None, "an emu"),
        (None, "an ox"),
        (None, None),
    ]
    docs = add_conflicting_columns(
        table(spark, "doc_id bigint, text string", rows)
    ).withColumn("_key", F.lit(7))
    encoded_df = tokens.encode(
        docs.withColumn("token_ids", F.lit("stale")), vocabulary, frequent_words=1
    )
    decoded_df = tokens.decode(encoded_df, vocabulary)
    assert decoded_df.columns == [*docs.columns, "token_ids", "decoded"]
    actual = [
        (row.doc_id, row.decoded.decode() or None) for row in decoded_df.collect()
    ]
    assert sorted(actual, key=repr) == sorted(rows, key=repr)


def test_invalid_utf8_bytes_round_trip(spark, vocabulary):
    # The input is intentionally invalid UTF-8.
    docs = table(spark, "doc_id bigint, text binary", [(0, b"caf\xe9 \xff\xfe ok")])
    assert (
        tokens.decode(tokens.encode(docs, vocabulary), vocabulary).first().decoded
        == b"caf\xe9 \xff\xfe ok"
    )


def test_decode_handles_null_empty_and_invalid_token_ids(spark, vocabulary):
    id_lists = [None, [], [64, 65], [64, None], [64, 10**6], [-1]]
    decoded_df = tokens.decode(
        table(spark, "token_ids array<int>", [(ids,) for ids in id_lists]), vocabulary
    )
    assert [row.decoded for row in decoded_df.collect()] == [
        b"",
        b"",
        b"ab",
        None,
        None,
        None,
    ]


def test_empty_input_returns_empty_output(spark, vocabulary):
    assert tokens.decode(
        tokens.encode(create_documents_df(spark, []), vocabulary), vocabulary
    ).isEmpty()


def test_rejects_vocabulary_with_missing_byte_tokens():
    with pytest.raises(ValueError, match="every byte"):
        BytePairTokenizer({b"a": 0})


def test_sample_document_tokens_match_tiktoken(spark, data_dir, vocabulary):
    reference_encoding = build_tiktoken_encoding(vocabulary)
    expected = []
    for text in collect_ordered_by_id(
        queries.read_table(spark, data_dir, "documents"), "text"
    ):
        ids = reference_encoding.encode_ordinary(text or "")
        digests = (
            sha256(content.encode()).hexdigest()
            for content in (" ".join(map(str, ids)), text or "")
        )
        expected.append((len(ids), *digests))
    assert (
        collect_ordered_by_id(
            queries.document_tokens(spark, data_dir),
            "n_tokens",
            "ids_sha256",
            "decoded_sha256",
        )
        == expected
    )
