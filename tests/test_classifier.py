"""Test the sentiment classifier: holdout performance, evaluation metrics and model persistence."""

import statistics

import pytest
from pyspark.sql import functions as F

from pressgauge.execution import run_concurrently
from pressgauge.ml import evaluation, storage
from pressgauge.ml.classifier import ForestSettings, SentimentClassifier
from pressgauge.ml.features import FEATURES, SENTIMENT_CLASSES
from pressgauge.queries import learning
from tests import samples
from tests.comparing import assert_same_rows, macro_recall, collect_sorted_rows

SMALL_FOREST = ForestSettings(trees=10, max_depth=4)


@pytest.fixture(scope="module")
def holdout(spark, data_dir) -> evaluation.Holdout:
    return evaluation.Holdout.fit(learning.training_set(spark, data_dir))


def create_separable_training_df(spark, num_rows: int = 200):
    """Create a training set whose minority class is separable on three features."""
    minority_overrides = {
        "sentiment": "Négatif",
        "goldsteinscale": -8.0,
        "numarticles": 30,
        "event_category": "Clashes",
    }
    return samples.create_training_df(
        spark, *(minority_overrides if n % 10 == 0 else {} for n in range(num_rows))
    )


def test_holdout_recall_beats_chance_and_reports_are_consistent(holdout):
    predictions_df = holdout.classifier.predict(holdout.rows.where("split = 'test'"))
    outcomes_df = holdout.outcomes()
    report = {
        row.item: row
        for row in evaluation.classification_report(
            outcomes_df, holdout.classifier.classes
        ).collect()
    }
    assert report["macro avg"].recall_score == pytest.approx(
        macro_recall(predictions_df)
    )
    assert report["macro avg"].recall_score >= 0.40
    assert report["weighted avg"].recall_score == pytest.approx(
        report["weighted avg"].accuracy
    )
    for cell in (
        evaluation.confusion_matrix(outcomes_df).where("actual = predicted").collect()
    ):
        assert cell.nb_rows / cell.support == pytest.approx(
            report[cell.actual].recall_score
        )


def test_goldstein_scale_is_among_top_features(holdout):
    ranked = holdout.classifier.feature_importance().orderBy("ranking").collect()
    assert sorted(row.feature for row in ranked) == sorted(FEATURES)
    assert [row.importance for row in ranked] == sorted(
        (row.importance for row in ranked), reverse=True
    )
    assert sum(row.importance for row in ranked) == pytest.approx(1)
    assert "goldsteinscale" in [row.feature for row in ranked if row.is_top3]


def test_vocabulary_is_fitted_on_training_split_only(holdout):
    vocabulary_df = holdout.classifier.vocabulary.table.where(
        "feature = 'actor1name'"
    ).select("value")
    assert collect_sorted_rows(vocabulary_df) == collect_sorted_rows(
        holdout.rows.where("split = 'train'").select("actor1name").distinct()
    )


def test_reloaded_classifier_gives_same_predictions_without_tone_or_label(
    spark, holdout, tmp_path
):
    SentimentClassifier.fit(create_separable_training_df(spark), SMALL_FOREST).save(
        str(tmp_path)
    )
    holdout.classifier.save(str(tmp_path))
    actual_df = SentimentClassifier.load(spark, str(tmp_path)).predict(
        holdout.rows.select("row_id", *FEATURES)
    )
    assert_same_rows(
        actual_df, holdout.classifier.predict(holdout.rows).select(actual_df.columns)
    )


def test_load_fails_after_interrupted_save(spark, holdout, tmp_path):
    def raise_storage_error():
        raise OSError("made-up storage failure")

    storage.save_model(str(tmp_path), holdout.classifier.vocabulary, {"classes": []})
    with pytest.raises(OSError):
        storage.save_model(
            str(tmp_path),
            holdout.classifier.vocabulary,
            {"classes": []},
            raise_storage_error,
        )
    with pytest.raises(FileNotFoundError):
        SentimentClassifier.load(spark, str(tmp_path))


def test_metrics_match_hand_computed_values(spark):
    counts = [("a", "a", 6), ("a", "b", 1), ("a", "c", 1), ("b", "b", 1), ("b", "a", 1)]
    outcomes_df = samples.table(
        spark, "actual string, predicted string, nb_rows bigint", *counts
    )
    expected = {
        "a": (8, 6 / 7, 3 / 4, 0.8),
        "b": (2, 1 / 2, 1 / 2, 0.5),
        "c": (0, 0, 0, 0),
        "unused": (0, 0, 0, 0),
        "macro avg": (10, (6 / 7 + 1 / 2) / 3, 1.25 / 3, 1.3 / 3),
        "weighted avg": (10, (48 / 7 + 1) / 10, 0.7, 0.74),
    }
    report = evaluation.classification_report(
        outcomes_df, ["a", "b", "c", "unused"]
    ).collect()
    assert {row.item: row[1:] for row in report} == {
        item: pytest.approx((*row, 0.7)) for item, row in expected.items()
    }
    matrix_df = evaluation.confusion_matrix(outcomes_df, ["a", "z"])
    assert collect_sorted_rows(matrix_df) == [
        ("a", "a", 6, 8),
        ("a", "z", 0, 8),
        ("z", "a", 0, 0),
        ("z", "z", 0, 0),
    ]


def test_cross_validation_evaluates_each_row_once_without_leakage(spark):
    label_with_singleton = F.when(F.col("row_id") == 1, "lone").otherwise(
        F.col("sentiment")
    )
    training_df = create_separable_training_df(spark, 201).withColumn(
        "sentiment", label_with_singleton
    )
    folds = sorted(evaluation.cross_validation(training_df, SMALL_FOREST).collect())
    accuracies = [fold.accuracy for fold in folds]
    assert [(fold.fold, fold.total_rows, fold.test_rows) for fold in folds] == [
        (fold_id, 201, 41 if fold_id == 1 else 40) for fold_id in range(1, 6)
    ]
    assert accuracies[0] == pytest.approx(40 / 41)
    assert folds[0].cv_mean == pytest.approx(statistics.mean(accuracies))
    assert folds[0].cv_std == pytest.approx(statistics.pstdev(accuracies))


def test_fits_single_row_with_single_class(spark):
    training_df = samples.create_training_df(spark, {})
    assert (
        SentimentClassifier.fit(training_df, SMALL_FOREST)
        .predict(training_df)
        .first()
        .predicted
        == "Neutre"
    )


def test_predicts_a_training_class_for_every_edge_case_row(spark, awkward_dir):
    rows = learning.sentiment_forest(spark, awkward_dir).collect()
    assert sorted((row.row_id,) for row in rows) == collect_sorted_rows(
        learning.training_set(spark, awkward_dir), "row_id"
    )
    assert {row.predicted for row in rows} <= {
        row.sentiment for row in rows if row.split == "train"
    }


def test_reports_keep_their_shape_on_empty_input(spark, empty_dir):
    cells = [
        (actual, predicted, 0, 0)
        for actual in SENTIMENT_CLASSES
        for predicted in SENTIMENT_CLASSES
    ]
    assert collect_sorted_rows(learning.confusion_matrix(spark, empty_dir)) == sorted(
        cells
    )
    assert collect_sorted_rows(
        learning.classification_report(spark, empty_dir), "support"
    ) == [(0,), (0,)]
    assert (
        collect_sorted_rows(learning.feature_importance(spark, empty_dir), "importance")
        == [(0.0,)] * 10
    )
    assert (
        collect_sorted_rows(
            learning.cross_validation(spark, empty_dir), "test_rows", "accuracy"
        )
        == [(0, None)] * 5
    )


def test_reports_match_predictions_on_provided_dataset(spark, data_dir):
    queries = (
        learning.sentiment_forest,
        learning.confusion_matrix,
        learning.classification_report,
    )
    queries += (learning.feature_importance, learning.cross_validation)
    tasks = [lambda query=query: query(spark, data_dir).toPandas() for query in queries]
    predictions, matrix, report, importances, folds = run_concurrently(spark, *tasks)

    holdout_pdf = predictions[predictions.split == "test"]
    for cell in matrix.itertuples():
        assert (
            cell.nb_rows
            == (
                (holdout_pdf.sentiment == cell.actual)
                & (holdout_pdf.predicted == cell.predicted)
            ).sum()
        )
    recalls = (
        (holdout_pdf.sentiment == holdout_pdf.predicted)
        .groupby(holdout_pdf.sentiment)
        .mean()
    )
    assert report.set_index("item").recall_score[
        recalls.index
    ].tolist() == pytest.approx(recalls.tolist())
    assert importances.importance.sum() == pytest.approx(1)
    assert "goldsteinscale" in importances[importances.is_top3].feature.tolist()
    assert folds.test_rows.sum() == len(predictions) and folds.cv_mean[0] >= 0.40
