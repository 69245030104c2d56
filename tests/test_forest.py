"""Test the binned forest for large tables: splits against brute force, memory usage, and classifier integration."""

import threading
from contextlib import contextmanager

import numpy as np
import pytest
from pyspark.sql import functions as F

from pressgauge.execution import TaskRowLimits, cached
from pressgauge.ml import classifier, evaluation, forest, trees
from pressgauge.ml.classifier import SentimentClassifier
from pressgauge.ml.forest import BinnedForest, ForestSettings
from pressgauge.operators.joins import measure_table_bytes
from tests import samples
from tests.comparing import assert_same_rows

NB_ROWS = classifier.MAX_ROWS_FOR_MLLIB + 1
SMALL_FOREST = ForestSettings(trees=20, max_depth=4)


@pytest.fixture(scope="module")
def large(spark):
    """Return a training set above the MLlib row limit, with sentiment determined by the Goldstein scale."""
    base_df = spark.range(NB_ROWS).selectExpr(
        "id AS row_id",
        "double(id % 21 - 10) AS goldsteinscale",
        "pmod(hash(id), 500) AS numarticles",
        "CASE WHEN id % 21 < 2 THEN 'Négatif' WHEN id % 21 < 15 THEN 'Neutre' ELSE 'Positif' END AS sentiment",
    )
    defaults = (
        samples.create_training_df(spark, {}).drop(*base_df.columns).first().asDict()
    )
    return base_df.withColumns({name: F.lit(value) for name, value in defaults.items()})


def test_node_weights_and_splits_match_brute_force(monkeypatch):
    monkeypatch.setattr(trees, "BLOCK_ROWS", 128)
    rng = np.random.default_rng(1)
    class_weights = [0.5, 1.0, 3.0]
    multiplier = np.uint32(2654435761)
    bins = rng.integers(trees.MAX_BINS, size=(400, 5), dtype=np.uint8)
    labels = np.where(
        bins[:, 0] < 10, 0, (bins[:, 1] + rng.integers(8, size=400)) // 14
    )
    hashes = rng.integers(2**32, size=400, dtype=np.uint32)
    bootstrap_counts = trees.bootstrap(hashes, multiplier)

    def compute_weights(rows):
        return np.bincount(labels[rows], bootstrap_counts[rows], 3) * class_weights

    def compute_gini(rows):
        return (
            compute_weights(rows).sum()
            - (compute_weights(rows) ** 2).sum() / compute_weights(rows).sum()
        )

    def split_rows(rows, feature, threshold):
        return (
            rows[bins[rows, feature] <= threshold],
            rows[bins[rows, feature] > threshold],
        )

    def compute_gain(rows, feature, threshold):
        children = split_rows(rows, feature, threshold)
        return (
            compute_gini(rows) - sum(map(compute_gini, children))
            if min(bootstrap_counts[child].sum() for child in children) >= 2
            else 0
        )

    tree, node_rows, feature_gains = trees.root(3), [np.arange(400)], np.zeros(5)
    for _ in range(6):
        candidate_features = rng.random((5, tree.nb_open)).argsort(axis=0)[:3]
        first_open_node = len(node_rows) - tree.nb_open
        tree = trees.split_open_nodes(
            tree,
            candidate_features,
            trees.compute_histograms(
                tree, candidate_features, multiplier, bins, labels, hashes
            ),
            class_weights,
            2,
        )
        for node, features in enumerate(candidate_features.T, first_open_node):
            chosen_split = (node_rows[node], tree.feature[node], tree.cut[node])
            best_gain = max(
                compute_gain(node_rows[node], feature, threshold)
                for feature in features
                for threshold in range(trees.MAX_BINS)
            )
            assert compute_gain(*chosen_split) == pytest.approx(
                best_gain
            ) and tree.weights[node] == pytest.approx(compute_weights(node_rows[node]))
            if tree.left[node] != node:
                node_rows += split_rows(*chosen_split)
                feature_gains[tree.feature[node]] += best_gain
    assert 15 < len(node_rows) == len(tree.left) < 127
    assert trees.importances(tree, 5) == pytest.approx(
        feature_gains / feature_gains.sum()
    )


def test_bootstrap_counts_are_poisson_and_uncorrelated():
    hashes = np.random.default_rng(2).integers(2**32, size=100_000, dtype=np.uint32)
    first, second = (
        trees.bootstrap(hashes, np.uint32(multiplier))
        for multiplier in (2654435761, 2246822519)
    )
    assert [first.mean(), first.var(), (first == 0).mean()] == pytest.approx(
        [1, 1, np.exp(-1)], abs=0.02
    )
    assert abs(np.corrcoef(first, second)[0, 1]) < 0.02


def test_bin_edges_handle_low_cardinality_and_skewed_values():
    assert (
        trees.bin_edges(np.array([3.0, 1.0, 1.0, 7.0])) == [2.0, 5.0]
        and trees.bin_edges(np.ones(9)) == []
    )
    assert (
        len(set(trees.bin_edges(np.concatenate([np.zeros(900), np.arange(1000.0)]))))
        == trees.MAX_BINS - 1
    )


def test_forest_is_independent_of_partitioning(spark, monkeypatch):
    training_df = spark.range(3000).selectExpr(
        "id", "id % 97 AS x", "hash(id) AS y", "int(id % 97 + id % 30 > 60) AS label"
    )

    def fit_and_summarize(df):
        model = BinnedForest.fit(
            df, 3000, "id", ["x", "y"], F.col("label"), [1.0, 2.0], ForestSettings(3, 2)
        )
        return model.edges, [
            (tree.cut.tolist(), tree.weights.tolist()) for tree in model.members
        ]

    two_task_summary = fit_and_summarize(training_df)
    monkeypatch.setattr(
        forest, "BINNED_ROWS_PER_TASK", TaskRowLimits(fewest=600, most=600)
    )
    assert fit_and_summarize(training_df.repartition(7)) == two_task_summary


def test_large_table_trains_on_all_rows_with_compact_cache_and_model_round_trips(
    spark, large, monkeypatch, tmp_path
):
    cached_bytes = []

    @contextmanager
    def cache_and_record_size(df):
        with cached(df):
            cached_bytes.append(measure_table_bytes(df))
            yield df

    monkeypatch.setattr(forest, "cached", cache_and_record_size)
    model = SentimentClassifier.fit(large, SMALL_FOREST)
    assert len(cached_bytes) == 1 and cached_bytes[0] < 20 * NB_ROWS
    assert all(
        tree.weights[0] == pytest.approx([NB_ROWS / 3] * 3, rel=0.05)
        for tree in model.forest.members
    )
    assert model.predict(large).filter("predicted = sentiment").count() == NB_ROWS
    importances = model.feature_importance().orderBy("ranking").collect()
    assert importances[0].feature == "goldsteinscale" and sum(
        row.importance for row in importances
    ) == pytest.approx(1)

    model.save(str(tmp_path))
    unseen_df = (
        large.filter("row_id < 500")
        .withColumn("actor1name", F.lit("UNSEEN"))
        .drop("sentiment")
    )
    assert_same_rows(
        SentimentClassifier.load(spark, str(tmp_path)).predict(unseen_df),
        model.predict(unseen_df),
    )


def test_binned_fits_run_concurrently_when_one_mllib_fit_would_saturate_cluster(spark):
    large_df = spark.range(
        spark.sparkContext.defaultParallelism * classifier.ROWS_PER_TASK.most
    )
    fits = [threading.Barrier(7, timeout=60).wait] * 7
    assert sorted(
        evaluation.run_fits(large_df, fits, rows_per_core=forest.CACHED_ROWS_PER_CORE)
    ) == list(range(7))


@pytest.mark.parametrize("depth", [0, 3, trees.BITWISE_LEVELS, 11])
def test_bitwise_traversal_matches_row_by_row_leaves_and_predictions(
    monkeypatch, depth
):
    monkeypatch.setattr(trees, "BLOCK_ROWS", 701)
    rng = np.random.default_rng(3)
    bins = rng.integers(trees.MAX_BINS, size=(2000, 5), dtype=np.uint8)
    labels = rng.integers(3, size=2000)
    hashes = rng.integers(2**32, size=2000, dtype=np.uint32)

    def find_leaf(tree, row):
        node = 0
        while tree.left[node] != node:
            node = tree.left[node] + (row[tree.feature[node]] > tree.cut[node])
        return node

    ensemble, votes = [], 0
    for multiplier in np.array([2654435761, 2246822519, 3266489917], np.uint32):
        tree = trees.root(3)
        for _ in range(depth):
            candidate_features = rng.random((5, tree.nb_open)).argsort(axis=0)[:3]
            histograms = trees.compute_histograms(
                tree,
                candidate_features,
                multiplier,
                bins,
                labels,
                hashes,
                trees.compute_split_masks(bins),
            )
            tree = trees.split_open_nodes(
                tree, candidate_features, histograms, [1.0] * 3, 2
            )
        leaves = [find_leaf(tree, row) for row in bins]
        leaf_weights = np.bincount(leaves, trees.bootstrap(hashes, multiplier))
        assert (
            not depth
            or (leaf_weights[leaves] == tree.weights.sum(axis=1)[leaves]).all()
        )
        ensemble = [*ensemble, tree]
        votes = votes + trees.to_proportions(tree.weights)[leaves]
    assert (trees.predict_classes(ensemble, bins) == votes.argmax(axis=1)).all()
