"""Scoring with both saved models uses one lookup join per feature and matches scoring with each model separately."""

from pressgauge.ml import features
from pressgauge.ml.classifier import ForestSettings, SentimentClassifier
from pressgauge.ml.clustering import EventClustering
from pressgauge.ml.kmeans import KMeansSettings
from pressgauge.operators import joins
from pressgauge.plans.training import ModelStore
from pressgauge.queries import inputs, learning
from tests.comparing import assert_same_rows


def test_models_with_different_vocabularies_share_lookup_joins(
    spark, data_dir, tmp_path, monkeypatch, capsys
):
    training_df = learning.training_set(spark, data_dir)
    model_store = ModelStore(spark, str(tmp_path))
    classifier = SentimentClassifier.fit(
        training_df.filter("month_num <= 8"), ForestSettings(trees=5, max_depth=6)
    )
    clustering = EventClustering.fit(
        training_df.filter("month_num >= 5"),
        4,
        KMeansSettings(starts=1, max_iterations=2),
    )
    classifier.save(model_store.classifier_path)
    clustering.save(model_store.clustering_path)
    gold_df = inputs.read_clean_events(spark, data_dir, "pilier_label")
    expected_df = classifier.predict(
        clustering.assign(features.gold_training_set(gold_df))
    )

    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    scored_df = model_store.score(gold_df)
    scored_df.explain()
    assert capsys.readouterr().out.count("SortMergeJoin") == len(
        features.CATEGORICAL_FEATURES
    )
    assert_same_rows(scored_df, expected_df.select(scored_df.columns))
