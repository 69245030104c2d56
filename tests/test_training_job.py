"""End-to-end tests for the training job and for scoring with its saved models."""

import statistics
import threading
import time
from contextlib import contextmanager

import pytest

from pressgauge.execution import cached
from pressgauge.ml import classifier, evaluation, kmeans
from pressgauge.ml.classifier import ForestSettings
from pressgauge.ml.kmeans import KMeansSettings
from pressgauge.plans import training
from pressgauge.queries import learning, learning_sql
from pressgauge.queries.inputs import store_gold
from pressgauge.sources.layers import read_gold
from tests.comparing import assert_same_rows, macro_recall, collect_sorted_rows, run_sql

REQUIRED_COLUMNS = [
    "event_category",
    "department",
    "actor1name",
    "goldsteinscale",
    "numarticles",
    "nummentions",
    "sentiment",
]


def test_training_summary_matches_input_and_output_tables(spark, data_dir, tmp_path):
    summary = learning.run_training(spark, data_dir, str(tmp_path)).first()

    records_pdf = (
        run_sql(learning_sql.TRAINING_RECORDS, data_dir)
        .to_pandas()
        .query("well_formed")
    )
    class_counts = records_pdf.dropna(subset=REQUIRED_COLUMNS).sentiment.value_counts()
    prepared_count = class_counts.sum()
    test_count = sum(round(count / 5) for count in class_counts)
    class_percentages = [
        round(100 * class_counts[label] / prepared_count, 1)
        for label in ("Négatif", "Neutre", "Positif")
    ]
    assert summary[:8] == (
        len(records_pdf),
        prepared_count,
        prepared_count - test_count,
        test_count,
        *class_percentages,
        4,
    )
    assert (
        summary.macro_recall >= 0.40
        and summary.cv_mean >= 0.40
        and 0 < summary.inertia < 10 * prepared_count
    )

    def read_output(name):
        return spark.read.parquet(str(tmp_path / name)).toPandas()

    diagonal = read_output("confusion_matrix").query("actual == predicted")
    assert summary.accuracy == pytest.approx(diagonal.nb_rows.sum() / test_count)
    assert summary.macro_recall == pytest.approx(
        (diagonal.nb_rows / diagonal.support).mean()
    )
    assert summary.cv_std == pytest.approx(
        statistics.pstdev(read_output("cross_validation").accuracy)
    )
    assert summary.inertia == pytest.approx(
        read_output("elbow_curve").query("k == 4").inertia.item()
    )
    assert (
        len(read_output("pca_projection"))
        == read_output("cluster_profiles").nb_events.sum()
        == prepared_count
    )
    assert (
        len(read_output("feature_importance")),
        len(read_output("classification_report")),
    ) == (10, 5)


def test_stored_models_score_every_gold_event(spark, data_dir):
    scored_df = learning.score_with_stored_models(spark, data_dir)
    expected_labels = run_sql(learning_sql.GOLD_TRAINING_SET, data_dir).select(
        ["globaleventid", "sentiment"]
    )
    assert_same_rows(scored_df.select("globaleventid", "sentiment"), expected_labels)
    assert set(collect_sorted_rows(scored_df, "cluster_id")) == {(0,), (1,), (2,), (3,)}
    assert macro_recall(scored_df) >= 0.40


def test_training_supports_gold_input_and_custom_cluster_count(
    spark, awkward_dir, tmp_path
):
    gold_path = store_gold(spark, awkward_dir, str(tmp_path))
    fast_settings = {
        "forest": ForestSettings(trees=3, max_depth=2),
        "kmeans": KMeansSettings(starts=1),
    }
    summary = training.run_training(
        spark,
        gold_path,
        str(tmp_path),
        clusters=9,
        input_format="gold",
        **fast_settings
    ).first()
    scored_df = (
        training.ModelStore(spark, str(tmp_path))
        .score(read_gold(spark, gold_path))
        .dropna()
    )
    assert (
        summary.rows_prepared
        == scored_df.count()
        == read_gold(spark, gold_path).count()
    )
    assert summary.nb_clusters == scored_df.select("cluster_id").distinct().count() == 9


def test_concurrency_limit_applies_to_all_fits_without_changing_results(
    spark, awkward_dir, tmp_path, monkeypatch
):
    cached_dfs, cached_counts = [], []

    @contextmanager
    def spy_cached(df):
        cached_dfs.append(df)
        cached_counts.append(len(cached_dfs))
        with cached(df):
            yield df
        cached_dfs.pop()

    def train(max_concurrent_fits: int | None) -> tuple[tuple, int]:
        cached_counts.clear()
        fast_settings = (
            ForestSettings(trees=3, max_depth=2),
            KMeansSettings(starts=1, max_iterations=2),
            max_concurrent_fits,
        )
        return tuple(
            training.run_training(
                spark, gold_path, str(tmp_path), 2, "gold", *fast_settings
            ).first()
        ), max(cached_counts)

    gold_path = store_gold(spark, awkward_dir, str(tmp_path))
    for module in (classifier, kmeans):
        monkeypatch.setattr(module, "cached", spy_cached)
    (serial_summary, serial_peak), (parallel_summary, parallel_peak) = train(1), train(
        None
    )
    assert (
        serial_summary == pytest.approx(parallel_summary)
        and serial_peak == 1 < parallel_peak
        and len(cached_counts) == 7
    )


def test_fits_run_serially_by_default_when_input_saturates_cluster(spark):
    large_df = spark.range(
        spark.sparkContext.defaultParallelism * classifier.ROWS_PER_TASK.most
    )
    thread_ids = evaluation.run_fits(
        large_df, [lambda: time.sleep(0.1) or threading.get_ident()] * 4
    )
    assert len(set(thread_ids)) == 1


def test_missing_input_fails_before_any_write(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        training.run_training(
            spark, str(tmp_path / "absent.csv"), str(tmp_path / "output")
        )
    assert not any(tmp_path.iterdir())
