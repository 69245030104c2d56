"""Test rule-based PII detection against reference regexes and model-based detection on held-out text.

All addresses and numbers in this module are synthetic.
"""

import random
import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from pressgauge.llm import pii, queries
from pressgauge.llm.pii_examples import generate_synthetic_examples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_no_python_udf_or_shuffle,
    collect_ordered_by_id,
    create_documents_df,
    table,
    add_conflicting_columns,
)
from tests.llm.pii_sentences import ANNOTATED_SENTENCES


def digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def is_card(value: str) -> bool:
    luhn_sum = sum(
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(reversed(digits(value)))
    )
    return 16 <= len(digits(value)) <= 19 and luhn_sum % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(digits(value)) <= 15,
    ),
}


def brute_force(text: str | None) -> str:
    return ",".join(
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )


@pytest.fixture(scope="module")
def detector(spark) -> pii.PiiDetector:
    return pii.default_detector(spark)


def test_default_detector_is_cached_per_session(spark, detector):
    assert pii.default_detector(spark) is detector


def test_rule_based_spans_match_reference_regexes(spark, detector):
    rng = random.Random(1)
    fragments = [
        "a@b.example",
        "4111 1111-1111 1111",
        "+1 (555) 010-0199",
        "192.0.2.0255",
        "10.0.0.256",
        "_x@y.z",
    ]
    fragments += [*"@.+- \n7é𠮷x", " ", ", "]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(400)
    ] + EDGE_CASE_TEXTS
    detected_df = detector.find(
        add_conflicting_columns(create_documents_df(spark, texts))
    )
    formatted_spans = pii.format_spans(F.filter("spans", lambda span: span.certain))
    assert collect_ordered_by_id(
        detected_df.withColumn("listing", formatted_spans), "listing"
    ) == list(map(brute_force, texts))
    assert_no_python_udf_or_shuffle(detected_df)


def test_redacts_ambiguous_spans_by_format_and_context(spark, detector):
    expected_redactions = {
        "𠮷 Ring (415) 555-0132 today": "𠮷 Ring <PHONE> today",
        "her mobile is 4155550132.": "her mobile is <PHONE>.",
        "rené.78@mail.example.com wrote": "<EMAIL> wrote",
        "ask pat [at] example [dot] org now": "ask <EMAIL> now",
        "seen at 2001:db8::8a2e:370:7334 once": "seen at <IP> once",
        "paid with 3782 822463 10005, thanks": "paid with <CARD>, thanks",
        "4111111111111111 5555555555554444": "<CARD> <CARD>",
        "+1 (826) 555-4081 192.137.223.204": "<PHONE> <IP>",
    }
    non_pii_texts = [
        "your order 4155550132 left",
        "due 2024-03-15 at 10:30:45",
        "it cost 1.250.000 EUR",
        "5 @ 3.50 each",
    ]
    non_pii_texts += [
        "commit 9c8b45435718dcc700c184a7e3",
        "lot 4111111111111112 sold",
        None,
        "",
    ]
    docs = add_conflicting_columns(
        create_documents_df(spark, [*expected_redactions, *non_pii_texts])
    )
    redacted_df = detector.redact(docs)
    assert redacted_df.dtypes == docs.dtypes
    assert collect_ordered_by_id(redacted_df, "text") == [
        *expected_redactions.values(),
        *non_pii_texts,
    ]


def test_high_precision_and_recall_on_held_out_examples(spark, detector):
    examples = generate_synthetic_examples(spark, 1500, seed=7).withColumnRenamed(
        "spans", "truth"
    )
    rows = detector.find(examples).collect()
    recall_hits = [
        tuple(true_span) in [span[:3] for span in row.spans]
        for row in rows
        for true_span in row.truth
    ]
    precision_hits = [
        bool(row.truth) for row in rows for span in row.spans if not span.certain
    ]
    assert (
        sum(recall_hits) / len(recall_hits) >= 0.95
        and sum(precision_hits) / len(precision_hits) >= 0.95
    )


def test_high_precision_and_recall_on_annotated_sentences(spark, detector):
    texts = [re.sub("[«»]", "", sentence) for sentence in ANNOTATED_SENTENCES]
    spans = collect_ordered_by_id(
        detector.find(create_documents_df(spark, texts)), "spans"
    )
    detected = {
        text[span.start : span.end]
        for text, doc_spans in zip(texts, spans)
        for span in doc_spans
        if not span.certain
    }
    expected = {
        value
        for sentence in ANNOTATED_SENTENCES
        for value in re.findall("«(.*?)»", sentence)
    }
    assert len(detected & expected) >= 0.9 * max(len(expected), len(detected)), (
        detected ^ expected
    )


def test_sample_document_report_matches_reference_regexes(spark, data_dir):
    report = queries.personal_data(spark, data_dir)
    texts = collect_ordered_by_id(
        queries.read_table(spark, data_dir, "documents"), "text"
    )
    for expected_spans, (*summary, spans) in zip(
        map(brute_force, texts),
        collect_ordered_by_id(report, *report.columns[1:]),
        strict=True,
    ):
        assert summary == [
            *map(expected_spans.count, REFERENCE_PII_RULES),
            sha256(expected_spans.encode()).hexdigest(),
        ]
        assert set(expected_spans.split(",")) <= {"", *spans.split(",")}


def test_tied_candidates_for_same_span_resolve_to_first_kind(spark):
    permissive_detector = pii.PiiDetector((), {"card": 0.5, "phone": 0.5})
    assert collect_ordered_by_id(
        permissive_detector.redact(create_documents_df(spark, ["12345678901234"])),
        "text",
    ) == ["<CARD>"]


def test_handles_long_tokens_and_many_matches_without_truncation(spark, detector):
    texts = [
        "7" * 100_000,
        "a" * 200_000 + " @",
        "x@y" + ".z" * 50_000,
        "to a@b.example, " * 3000,
    ]
    expected = [*texts[:2], "<EMAIL>", "to <EMAIL>, " * 3000]
    assert (
        collect_ordered_by_id(
            detector.redact(create_documents_df(spark, texts)), "text"
        )
        == expected
    )


def test_calibration_selects_lowest_threshold_meeting_target_precision(spark):
    rows = [("ip", 0.95, 1)] * 8 + [("ip", 0.75, 1), ("ip", 0.75, 0), ("ip", 0.6, 0)]
    rows += [("card", 0.99, 0), ("phone", 0.2, 1)]
    assert pii.calibrate_thresholds(
        table(spark, "kind string, score double, label int", rows), 0.9, 0.5
    ) == {"ip": 0.75}


def test_untrained_detector_redacts_only_rule_based_spans(spark):
    untrained_detector = pii.fit_detector(generate_synthetic_examples(spark, 0))
    docs = create_documents_df(spark, ["a@b.example or (415) 555-0132"] * 2)
    assert (
        collect_ordered_by_id(untrained_detector.redact(docs), "text")
        == ["<EMAIL> or (415) 555-0132"] * 2
    )
