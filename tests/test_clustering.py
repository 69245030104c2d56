"""Test k-means invariants and check the PCA projection against an exact SVD."""

from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from pressgauge.execution import cached
from pressgauge.ml import centroids, clustering, kmeans
from pressgauge.ml.clustering import EventClustering
from pressgauge.ml.encoding import STANDARDIZED_COLUMNS
from pressgauge.queries import learning, learning_sql
from tests import samples
from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql


def read_standardized_features(input_dir: str) -> np.ndarray:
    table = run_sql(learning_sql.STANDARDIZED_FEATURES, input_dir).sort_by("row_id")
    return np.column_stack([table[name] for name in STANDARDIZED_COLUMNS])


@pytest.fixture(scope="module")
def points(data_dir) -> np.ndarray:
    return read_standardized_features(data_dir)


@pytest.fixture(scope="module")
def large_dir(data_dir) -> str:
    return str(Path(data_dir).with_name("sf0.1"))


def compute_median_inertia(points: np.ndarray, k: int) -> float:
    """Return the median inertia of baseline k-means runs with random initialization."""
    inertias = []
    for seed in range(9):
        centres = np.random.default_rng(seed).choice(points, k, replace=False)
        for _ in range(60):
            distances = (
                (points**2).sum(axis=1)[:, None]
                - 2 * points @ centres.T
                + (centres**2).sum(axis=1)
            )
            assignments = distances.argmin(axis=1)
            new_centres = np.array(
                [
                    points[assignments == cluster].mean(axis=0)
                    for cluster in np.unique(assignments)
                ]
            )
            if np.array_equal(new_centres, centres):
                break
            centres = new_centres
        inertias.append(distances.min(axis=1).sum())
    return np.median(inertias)


def test_clustering_converges_assigns_nearest_centroid_and_meets_baseline(
    spark, data_dir, points, tmp_path
):
    training_df = learning.training_set(spark, data_dir)
    model = EventClustering.fit(training_df)
    assignments = model.assign(training_df).toPandas().sort_values("row_id")
    distances = ((points[:, None] - model.centres) ** 2).sum(axis=2)

    assert list(assignments.cluster_id) == list(distances.argmin(axis=1))
    assert list(assignments.sq_distance) == pytest.approx(distances.min(axis=1))
    for cluster, centre in enumerate(model.centres):
        assert points[assignments.cluster_id == cluster].mean(axis=0) == pytest.approx(
            centre, abs=0.01
        )
    assert model.inertia == pytest.approx(assignments.sq_distance.sum())
    assert model.inertia <= 1.01 * compute_median_inertia(points, 4)

    model.save(str(tmp_path))
    assert_same_rows(
        EventClustering.load(spark, str(tmp_path)).assign(training_df),
        model.assign(training_df),
    )


def test_centroids_match_cluster_means_on_large_dataset(spark, large_dir):
    points = read_standardized_features(large_dir)
    assignments = (
        learning.event_clusters(spark, large_dir).toPandas().sort_values("row_id")
    )
    assert len(assignments) == len(points) > 20_000 and set(assignments.cluster_id) == {
        0,
        1,
        2,
        3,
    }

    means = np.array(
        [points[assignments.cluster_id == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances_to_means = np.linalg.norm(points[:, None] - means, axis=2)
    actual_distances = np.sqrt(assignments.sq_distance.to_numpy())
    assert (
        np.abs(
            distances_to_means[np.arange(len(points)), assignments.cluster_id]
            - actual_distances
        ).max()
        <= 0.01
    )
    assert (actual_distances - distances_to_means.min(axis=1)).max() <= 0.01
    assert assignments.sq_distance.sum() <= 1.01 * compute_median_inertia(points, 4)


def test_elbow_curve_meets_baseline_inertia_for_every_k(spark, large_dir):
    points = read_standardized_features(large_dir)
    curve = collect_sorted_rows(learning.elbow_curve(spark, large_dir))
    assert [(k, num_rows) for k, num_rows, _ in curve] == [
        (k, len(points)) for k in range(2, 9)
    ]
    for k, _, inertia in curve:
        assert 0 < inertia <= 1.01 * compute_median_inertia(points, k)


def test_elbow_range_is_bounded_by_row_count():
    expected = {0: [], 1: [], 2: [2], 3: [2], 5: [2, 3, 4], 100: [2, 3, 4, 5, 6, 7, 8]}
    assert {
        num_rows: list(clustering.elbow_range(num_rows)) for num_rows in expected
    } == expected


def test_pca_projection_matches_svd(spark, data_dir, points):
    projected = (
        learning.pca_projection(spark, data_dir).toPandas().sort_values("row_id")
    )
    _, singular_values, components = np.linalg.svd(points, full_matrices=False)
    for axis in (0, 1):
        actual = projected[f"pc{axis + 1}"].to_numpy()
        expected = points @ components[axis]
        assert actual * np.sign(actual @ expected) == pytest.approx(expected, abs=1e-8)
        assert projected[f"explained_{axis + 1}"].to_numpy() == pytest.approx(
            singular_values[axis] ** 2 / (singular_values**2).sum()
        )


def test_cluster_profiles_match_saved_assignments(spark, awkward_dir, tmp_path):
    profiles = learning.cluster_profiles(spark, awkward_dir, str(tmp_path)).collect()
    assignments_df = spark.read.parquet(str(tmp_path / "event_clusters"))
    rows = (
        learning.training_set(spark, awkward_dir)
        .join(assignments_df, "row_id")
        .toPandas()
    )

    def compute_mode(values):
        return min(Counter(values).items(), key=lambda item: (-item[1], item[0]))[0]

    assert len(profiles) == 4
    for profile in profiles:
        cluster_rows = rows[rows.cluster_id == profile.cluster_id]
        assert profile[1:3] == (len(rows), len(cluster_rows))
        means = cluster_rows[["avgtone", "numarticles", "goldsteinscale"]].mean()
        assert profile[3:6] == pytest.approx(list(means), abs=0.00501)
        assert profile[6:] == (
            compute_mode(cluster_rows.event_category),
            compute_mode(cluster_rows.department),
        )


def test_single_outlier_gets_its_own_cluster(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "MOST_TALLIES_FETCHED", 1)
    df = spark.range(40_000).selectExpr(
        "id", "if(id = 777, 200D, 0D) AS x", "id % 3 - 1 + sin(id) / 100 AS y"
    )
    centres = kmeans.fit_best_solutions(df, 40_000, "id", ["x", "y"], [4])[4].centres
    assert sorted(map(tuple, centres.round())) == [(0, -1), (0, 0), (0, 1), (200, -1)]


def test_empty_clusters_are_reseeded_from_full_dataset(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "_draw_next_centres", lambda *_: np.zeros((1, 1)))
    df = spark.range(100).selectExpr("id", "if(id < 4, id, 0) * 1D AS x")
    solution = kmeans.fit_best_solutions(
        df, 100, "id", ["x"], [4], kmeans.KMeansSettings(starts=1)
    )[4]
    assert sorted(solution.centres.ravel()) == pytest.approx([0, 1, 2, 3], abs=0.01)


def test_infinite_feature_raises_error_with_column_name(spark):
    with pytest.raises(ValueError, match="goldsteinscale"):
        EventClustering.fit(
            samples.create_training_df(spark, {}, {"goldsteinscale": float("inf")})
        )


def test_identical_rows_share_a_cluster_and_have_null_explained_variance(spark):
    df = samples.create_training_df(spark, {}, {}, {})
    projected_df = clustering.pca_projection(EventClustering.fit(df).assign(df))
    assert (
        collect_sorted_rows(projected_df.drop("row_id")) == [(0, 0, None, None, 0)] * 3
    )


def test_empty_input_returns_no_clusters(spark, empty_dir):
    assert learning.event_clusters(spark, empty_dir).isEmpty()
    assert learning.elbow_curve(spark, empty_dir).isEmpty()


@pytest.mark.parametrize("key", ["id", "string(id)"])
def test_kmeans_caches_points_in_blocks_and_counts_every_point(spark, monkeypatch, key):
    cached_row_counts = []
    monkeypatch.setattr(
        kmeans, "cached", lambda df: cached_row_counts.append(df.count()) or cached(df)
    )
    points_df = spark.range(4000).selectExpr(
        f"{key} AS id", "id % 2 * 10D + id div 2 % 2 AS x"
    )
    solution = kmeans.fit_best_solutions(
        points_df, 4000, "id", ["x"], [2], kmeans.KMeansSettings(starts=2)
    )[2]
    assert cached_row_counts == [2]
    assert (sorted(solution.centres.ravel()), solution.inertia) == ([0.5, 10.5], 1000)


def test_equidistant_point_is_assigned_to_first_centroid_only():
    membership_mask = centroids.members(
        np.array([[0.0, 1.0, 2.0]]), np.array([[2.0], [0.0], [0.0]])
    )
    assert membership_mask.tolist() == [
        [False, True, True],
        [True, False, False],
        [False, False, False],
    ]
