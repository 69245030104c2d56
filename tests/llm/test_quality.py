"""Test text statistics against a brute-force reference and both quality models on synthetic and held-out labels."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from pressgauge.llm import queries
from pressgauge.llm.conditions import (
    Condition,
    Rule,
    Split,
    parse_trees,
    iter_tree_rules,
    tree_to_sql,
)
from pressgauge.llm.quality_model import (
    EnsembleSettings,
    RuleEnsemble,
    _fit_lasso,
    fit_rule_ensemble,
)
from pressgauge.llm.quality_rules import (
    SequentialCoveringSettings,
    DecisionList,
    _find_best_splits,
    learn_covering_rules,
    learn_decision_list,
)
from pressgauge.llm.statistics import COUNT_FIELDS, FEATURES, labelled_statistics
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_no_python_udf_or_shuffle,
    collect_ordered_by_id,
    create_documents_df,
    table,
    add_conflicting_columns,
    words,
)

SYMBOL_RATIO_RULE = Rule((Condition("symbols_per_word", True, 0.5),))
UPPERCASE_RATIO_RULE = Rule((Condition("capital_share", True, 0.1),))


def brute_force_counts(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_numbered_words(count: int, prefix: str = "w") -> str:
    return " ".join(f"{prefix}{number}" for number in range(count))


def test_counts_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "b ", "a\n", "b\r\n", "#𠮷\t", "\n \n"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 120))) for _ in range(200)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        make_numbered_words(60_000) + " " + make_numbered_words(9),
    ]
    classified_df = DecisionList(()).judge(create_documents_df(spark, texts))
    assert collect_ordered_by_id(
        classified_df, *(f"statistics.{name}" for name in COUNT_FIELDS)
    ) == list(map(brute_force_counts, texts))


def test_applies_base_thresholds_then_first_matching_rule(spark):
    def make_text_with_repeat(filler_count: int) -> str:
        return f"{make_numbered_words(15)} {make_numbered_words(filler_count, 'x')} {make_numbered_words(15)}"

    cases = {
        None: "n_words < 20",
        make_numbered_words(19, "#"): "n_words < 20",
        make_numbered_words(20): None,
        make_text_with_repeat(70): None,
        make_text_with_repeat(69): "repeat_word_share > 0.3",
        make_numbered_words(20, "#W"): str(SYMBOL_RATIO_RULE),
        make_numbered_words(20, "W"): str(UPPERCASE_RATIO_RULE),
    }
    classified_df = DecisionList((SYMBOL_RATIO_RULE, UPPERCASE_RATIO_RULE)).judge(
        add_conflicting_columns(create_documents_df(spark, cases))
    )
    assert collect_ordered_by_id(classified_df, "rejected_by", "kept") == [
        (reason, reason is None) for reason in cases.values()
    ]
    assert_no_python_udf_or_shuffle(classified_df)


def test_sequential_covering_recovers_true_rules_and_prunes_noise():
    rng = np.random.default_rng(0)
    features = rng.random((6000, len(FEATURES)))
    is_low_quality = (features[:, 3] > 0.8) | (
        (features[:, 1] <= 0.3) & (features[:, 5] <= 0.4)
    )
    rules = learn_covering_rules(
        features,
        is_low_quality ^ (rng.random(6000) < 0.02),
        SequentialCoveringSettings(),
    )
    actual = [
        {
            (FEATURES.index(c.feature), c.above, round(c.threshold, 1))
            for c in rule.conditions
        }
        for rule in rules
    ]
    assert (
        actual[:2] == [{(3, True, 0.8)}, {(1, False, 0.3), (5, False, 0.4)}]
        and len(actual) <= 4
    )


def test_best_splits_maximize_gain_over_all_thresholds():
    rng = np.random.default_rng(1)
    for _ in range(100):
        column, is_low_quality = np.append(rng.integers(0, 9, 40), [0, 9]), np.append(
            rng.random(40) < 0.4, [True, False]
        )

        def compute_foil_gain(covered: np.ndarray) -> float:
            return (
                is_low_quality[covered].sum()
                * np.log2(is_low_quality[covered].mean() / is_low_quality.mean())
                if is_low_quality[covered].any()
                else 0
            )

        for gain, _, condition in _find_best_splits("x", column, is_low_quality):
            best_gain = max(
                compute_foil_gain((column > threshold) == condition.above)
                for threshold in range(9)
            )
            assert (
                gain
                == pytest.approx(best_gain)
                == compute_foil_gain((column > condition.threshold) == condition.above)
            )


def test_extracts_rule_for_every_tree_path():
    tree = Split("x", 5.0, Split("x", 2.0, 0.0, 1.0), Split("y", 1.0, 0.0, 1.0))
    expected = [
        "x <= 5",
        "x <= 2",
        "x <= 5 and x > 2",
        "x > 5",
        "x > 5 and y <= 1",
        "x > 5 and y > 1",
    ]
    assert list(map(str, iter_tree_rules(tree))) == expected


def test_weights_satisfy_lasso_optimality_conditions(spark):
    rng = np.random.default_rng(1)
    settings = EnsembleSettings(penalty=0.02)
    features = rng.random((600, len(FEATURES)))
    rule_matches = features[:, :6] > 0.5
    labels = rng.random(600) < 1 / (
        1 + np.exp(1 - 3 * rule_matches[:, 0] + 2 * rule_matches[:, 1])
    )
    schema = ", ".join(f"{name} double" for name in ("label", *FEATURES))
    rules = [Rule((Condition(name, True, 0.5),)) for name in FEATURES[:6]]
    model = _fit_lasso(
        table(spark, schema, np.column_stack([labels, features]).tolist()).coalesce(1),
        rules,
        settings,
    )

    weights = np.array([model.weights.get(rule, 0.0) for rule in rules])
    gradient = (
        rule_matches.T
        @ (labels - 1 / (1 + np.exp(-model.intercept - rule_matches @ weights)))
        / len(labels)
    )
    assert gradient[:2] == pytest.approx(
        [settings.penalty, -settings.penalty], abs=1e-3
    )
    assert not weights[2:].any() and np.abs(gradient[2:]).max() < settings.penalty


def test_classifies_and_scores_duplicate_rows_and_long_texts_consistently(spark):
    text_with_trailing_symbols = (
        f"{make_numbered_words(30_000)} {make_numbered_words(40_000, '#')}"
    )
    docs = table(
        spark,
        "doc_id bigint, text string",
        [(1, text_with_trailing_symbols)] * 2 + [(2, make_numbered_words(50))] * 2,
    )
    assert collect_ordered_by_id(
        DecisionList((SYMBOL_RATIO_RULE,)).judge(docs), "kept"
    ) == [False, False, True, True]
    assert collect_ordered_by_id(
        RuleEnsemble(0.0, {SYMBOL_RATIO_RULE: -50.0}).score(docs), "score"
    ) == pytest.approx([0, 0, 0.5, 0.5])


def test_decision_list_generalizes_to_held_out_labels(spark, data_dir):
    docs, labels = (
        queries.read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    decision_list = learn_decision_list(docs, labels.where("doc_id % 3 > 0"))
    held_out_df = decision_list.judge(
        docs.join(labels.where("doc_id % 3 = 0"), "doc_id")
    ).where("statistics.n_words >= 20")
    results = held_out_df.select("kept", "quality").toPandas()
    assert (results.kept == results.quality).mean() >= 0.9 > results.quality.mean()


def test_rule_keeps_only_tightest_bounds():
    bounds = [
        Condition("x", above, threshold)
        for above, threshold in [(True, 2.0), (True, 1.0), (False, 7.0), (False, 9.0)]
    ]
    assert str(Rule.of(bounds)) == "x <= 7 and x > 2"


def test_compiled_trees_match_mllib_predictions(spark):
    df = spark.range(0, 300, 1, 2).selectExpr(
        "sin(id) AS x", "cos(3 * id) / 1e9 AS y", "x * y * 1e9 AS label"
    )
    df = df.withColumns(
        {"features": array_to_vector(F.array("x", "y")), "point": F.struct("x", "y")}
    )
    model = RandomForestRegressor(numTrees=2, maxDepth=3, seed=1).fit(df)
    sql_prediction = (
        F.expr(
            " + ".join(
                tree_to_sql(tree, "point") for tree in parse_trees(model, ["x", "y"])
            )
        )
        / 2
    )
    assert (
        model.transform(df)
        .where(F.abs(sql_prediction - F.col("prediction")) > 1e-12)
        .isEmpty()
    )


def test_ensemble_sums_weights_of_matching_rules(spark):
    docs = add_conflicting_columns(
        create_documents_df(spark, [None, "", "fine", "###", "LOUD#"])
    )
    scored_df = RuleEnsemble(
        1.0, {SYMBOL_RATIO_RULE: -3.0, UPPERCASE_RATIO_RULE: -0.5}
    ).score(docs.unionByName(docs.where("doc_id = 4")))
    assert collect_ordered_by_id(scored_df, "score") == pytest.approx(
        1 / (1 + np.exp([-1, -1, -1, 2, 2.5, 2.5]))
    )
    assert_no_python_udf_or_shuffle(scored_df)


def test_labelled_sample_respects_max_rows_and_has_unique_ids(spark):
    docs = create_documents_df(spark, ["some text"] * 100)
    labels = table(spark, "doc_id bigint, quality int", enumerate([0, 1, None, 7] * 25))
    sample = labelled_statistics(
        docs.union(docs), labels, "quality", max_rows=20, seed=1
    ).collect()
    assert len(sample) == len({row.doc_id for row in sample}) == 20
    assert all(row.label == row.doc_id % 4 for row in sample)


@pytest.mark.parametrize(
    "marks, score", [([], 0.5), ([1, 1, None], 0.75), ([0, 1], 0.5)]
)
def test_learns_no_rules_without_informative_features(spark, marks, score):
    docs = create_documents_df(spark, [None] * len(marks))
    labels = table(spark, "doc_id bigint, quality int", enumerate(marks))
    assert learn_decision_list(docs, labels).rules == ()
    assert collect_ordered_by_id(
        fit_rule_ensemble(docs, labels).score(docs), "score"
    ) == pytest.approx([score] * len(marks))


def test_both_models_have_high_per_class_recall_on_sample_labels(spark, data_dir):
    labels = queries.read_table(spark, data_dir, "labels")
    scored_df = queries.quality_scores(spark, data_dir).where("held_out")
    classified_df = queries.quality_verdicts(spark, data_dir).where("n_words >= 20")
    for predictions in (
        scored_df,
        classified_df.withColumn("predicted", F.col("kept").cast("int")),
    ):
        results = predictions.join(labels, "doc_id").toPandas()
        assert (results.predicted == results.quality).groupby(
            results.quality
        ).mean().min() >= 0.9
