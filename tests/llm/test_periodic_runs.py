"""Test periodic run detection against a brute-force search over all periods."""

import random
from hashlib import sha256
from itertools import product

import numpy as np
import pytest

from pressgauge.llm.basic_factors import find_maximal_runs
from pressgauge.llm.periodic_runs import find_periodic_runs
from pressgauge.llm.reports import build_periodic_run_report
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    create_documents_df,
    table,
    add_conflicting_columns,
    words,
)


def brute_force_periodic_runs(
    sequence: list, min_repeats: int = 4, min_length: int = 6
) -> list[tuple[int, int, int]]:
    """Return (start, period, length) for each maximal run, using its smallest period."""
    symbols = np.unique(np.array(sequence, object), return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(sequence) // min_repeats + 1):
        boundaries = np.flatnonzero(
            np.diff(symbols[period:] == symbols[:-period], prepend=False, append=False)
        )
        for start, stop in boundaries.reshape(-1, 2).tolist():
            if stop + period - start >= max(min_length, min_repeats * period):
                period_by_span.setdefault((start, stop + period - start), period)
    return sorted(
        (start, period, length) for (start, length), period in period_by_span.items()
    )


def expected_report(sequence: list[str]) -> tuple:
    runs = brute_force_periodic_runs(sequence)
    dropped_positions = {
        position
        for start, period, length in runs
        for position in range(start + period, start + length)
    }
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, period, length in runs
    )
    collapsed_text = " ".join(
        word
        for position, word in enumerate(sequence)
        if position not in dropped_positions
    )
    start, period, length = min(runs, key=lambda run: -run[2], default=(None,) * 3)
    digests = (
        sha256(text.encode()).hexdigest() for text in (serialized_runs, collapsed_text)
    )
    return (
        len(runs),
        start,
        length,
        period,
        length and 1000 * length // period,
        *digests,
    )


def generate_nested_repeats(rng: random.Random, depth: int) -> list[str]:
    if not depth:
        return rng.choices(["a", "A", "b"], k=rng.randint(1, 3))
    unit = generate_nested_repeats(rng, depth - 1) + generate_nested_repeats(rng, 0)
    return (
        generate_nested_repeats(rng, 0)
        + unit * rng.randint(1, 5)
        + unit[: rng.randrange(len(unit))]
    )


@pytest.mark.parametrize(("min_repeats", "min_length"), [(3, 1), (4, 6), (5, 8)])
def test_maximal_runs_match_brute_force_on_all_binary_strings(min_repeats, min_length):
    strings = np.array(list(product((0, 1), repeat=13)))
    expected = [
        [13 * index + start, period, length]
        for index, string in enumerate(strings.tolist())
        for start, period, length in brute_force_periodic_runs(
            string, min_repeats, min_length
        )
    ]
    symbols = (strings + 2 * np.arange(len(strings))[:, None]).ravel()
    assert find_maximal_runs(symbols, min_repeats, min_length).tolist() == expected


def test_report_matches_brute_force_on_nested_overlapping_and_edge_case_texts(spark):
    rng = random.Random(1)
    texts = [
        rng.choice([" ", "\n", " \t"]).join(
            generate_nested_repeats(rng, rng.randint(1, 4))
        )
        for _ in range(300)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "x x x",
        "x x x",
        "x x x x x x y y y y y y",
        "a b a b a b a b a",
        "a b a b a b a",
    ]
    report = build_periodic_run_report(create_documents_df(spark, texts).coalesce(2))
    assert collect_ordered_by_id(report, *report.columns[1:]) == [
        expected_report(words(text)) for text in texts
    ]


def test_handles_very_long_texts_and_periods(spark):
    repeated_text = " ".join(map(str, range(30_001)))
    result_df = find_periodic_runs(
        create_documents_df(
            spark, ["ha " * 300_000, f"so {' '.join([repeated_text] * 4)} 0 1 end"]
        )
    )
    assert collect_ordered_by_id(result_df, "runs", "collapsed") == [
        ([(0, 300_000, 1)], "ha"),
        ([(1, 120_006, 30_001)], f"so {repeated_text} end"),
    ]


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark):
    docs = add_conflicting_columns(
        table(spark, "doc_id bigint, text string, runs int", [(None, "no " * 7, 1)] * 2)
    )
    result_df = find_periodic_runs(docs)
    assert result_df.columns == [*docs.columns, "collapsed"]
    assert [(row.runs, row.collapsed) for row in result_df.collect()] == [
        ([(0, 7, 1)], "no")
    ] * 2
    assert build_periodic_run_report(docs.limit(0)).isEmpty()
    with pytest.raises(ValueError, match="three repeats"):
        find_periodic_runs(docs, min_repeats=2)
