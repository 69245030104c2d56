"""Test contour integration against a dense eigensolver, and whitening against a NumPy reference."""

import numpy as np
import pytest

from pressgauge.llm import feast
from pressgauge.llm.reports import build_whitening_report
from pressgauge.llm.whitening import fit_whitening
from tests.llm.corpus import table, add_conflicting_columns

SPECTRA = {
    "flat": np.linspace(1, 1.2, 60),
    "steep": 10.0 ** -np.linspace(0, 9, 40),
    "one giant": np.append(1e7, np.linspace(1, 2, 50)),
    "all tied": np.ones(40),
    "tied and nearly tied": np.repeat([5, 3 + 1e-9, 3, 1], [3, 2, 25, 10]),
    "low rank": np.append([4.0, 2.0, 1.0], np.zeros(45)),
    "one dimension": np.array([7.0]),
}


def make_matrix_with_spectrum(eigenvalues: np.ndarray) -> np.ndarray:
    basis = np.linalg.qr(
        np.random.default_rng(1).standard_normal((len(eigenvalues), len(eigenvalues)))
    ).Q
    return basis * eigenvalues @ basis.T


def create_embeddings_df(spark, vectors: list, element_type: str = "double"):
    return table(
        spark, f"vec_id bigint, embedding array<{element_type}>", enumerate(vectors)
    )


def assert_report_equals_numpy(report, vectors: dict[int, list[int]]) -> None:
    exact_matrix = np.array([vectors[vec_id] for vec_id in sorted(vectors)], object)
    scaled_deviations = len(exact_matrix) * exact_matrix - exact_matrix.sum(axis=0)
    centred = (scaled_deviations / len(exact_matrix)).astype(float)
    eigenvalues, eigenvectors = np.linalg.eigh(centred.T @ centred / len(exact_matrix))
    expected = centred @ eigenvectors[:, :-9:-1] / np.sqrt(eigenvalues[:-9:-1])

    report_pdf = report.toPandas().sort_values(["vec_id", "component"])
    actual = {
        name: report_pdf[name].to_numpy().reshape(len(exact_matrix), 8)
        for name in report_pdf
    }
    assert (
        actual["vec_id"][:, 0].tolist() == sorted(vectors)
        and (actual["component"] == range(1, 9)).all()
    )
    assert (actual["n"] == len(exact_matrix)).all() and (
        actual["deviation"].T == (scaled_deviations**2).sum(axis=1)
    ).all()
    assert actual["whitened"] * np.sign(
        (actual["whitened"] * expected).sum(axis=0)
    ) == pytest.approx(expected, abs=1e-9)
    assert actual["explained"][0] == pytest.approx(
        eigenvalues[:-9:-1] / eigenvalues.sum(), rel=1e-12
    )
    assert (
        report_pdf.identity_error.nunique() == 1
        and report_pdf.identity_error.max() < 1e-12
    )


@pytest.mark.parametrize("wanted", [1, 8, 100])
@pytest.mark.parametrize("spectrum", SPECTRA)
def test_finds_all_leading_eigenpairs(spectrum, wanted):
    matrix = make_matrix_with_spectrum(SPECTRA[spectrum])
    expected = np.sort(SPECTRA[spectrum][SPECTRA[spectrum] > 0])[::-1]
    eigenvalues, eigenvectors = feast.leading_eigenpairs(matrix, wanted)
    assert eigenvalues == pytest.approx(
        expected[:wanted], rel=0, abs=1e-13 * expected[0]
    )
    assert (
        np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max()
        < 1e-13 * expected[0]
    )
    assert eigenvectors.T @ eigenvectors == pytest.approx(
        np.eye(len(eigenvalues)), abs=1e-7
    )


def test_inertia_counts_eigenvalues_with_zero_pivot():
    assert feast.EigenvalueCounter(make_matrix_with_spectrum(np.arange(20.0))).above(
        -1, 0.5, 9.5, 30
    ).tolist() == [20, 19, 10, 0]
    assert feast.EigenvalueCounter(np.array([[2.0, 1, 0], [1, 2, 0], [0, 0, 5]])).above(
        2
    ).tolist() == [2]


def test_raises_when_interval_yields_too_few_eigenvalues(monkeypatch):
    monkeypatch.setattr(feast, "_subspace_size", lambda inertia, low, high: 2)
    with pytest.raises(ArithmeticError, match="of the 60 eigenvalues"):
        feast.leading_eigenpairs(make_matrix_with_spectrum(SPECTRA["flat"]), 8)


def test_report_matches_numpy_with_large_offset_and_many_duplicates(
    spark, many_partitions
):
    rng = np.random.default_rng(1)
    vectors = (
        rng.integers(-50, 50, (200, 12)) @ rng.integers(-3, 4, (12, 12)) + 10**8
    ).tolist()
    vectors += [vectors[0]] * 100
    report = build_whitening_report(
        create_embeddings_df(
            spark, [*vectors, None, [None] * 12], "bigint"
        ).repartition(7)
    )
    assert_report_equals_numpy(report, dict(enumerate(vectors)))


def test_invalid_vectors_are_excluded_from_fit_and_transform_to_null(spark):
    valid_vectors = [[1.0, 0.0], [-1.0, 0.0], [0.0, 3.0], [0.0, -3.0]]
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [None, 1.0],
        [np.nan, 1.0],
        [np.inf, 1.0],
        [1e200, 1.0],
    ]
    df = add_conflicting_columns(
        create_embeddings_df(spark, valid_vectors + invalid_vectors)
    )
    model = fit_whitening(df)
    whitened_df = model.transform(df)
    assert whitened_df.columns == [
        *df.columns,
        "whitened",
    ] and model.explained == pytest.approx([0.9, 0.1])
    actual = [row.whitened for row in whitened_df.collect()]
    assert np.array(actual[:4]) == pytest.approx(
        np.sqrt(2) * np.array([[0, 1], [0, -1], [1, 0], [-1, 0]])
    )
    assert actual[4:] == [None] * len(invalid_vectors)
    assert model.identity_error(
        create_embeddings_df(spark, (2 * np.array(valid_vectors)).tolist())
    ) == pytest.approx(3)


@pytest.mark.parametrize("vectors", [[], [None], [[]], [[1.0, 2.0]], [[0.1, 0.7]] * 3])
def test_zero_variance_yields_no_components(spark, vectors):
    df = create_embeddings_df(spark, vectors)
    model = fit_whitening(df)
    assert [row.whitened for row in model.transform(df).collect()] == [
        vector and [] for vector in vectors
    ]
    assert build_whitening_report(df).isEmpty()


def test_two_points_yield_one_component_and_exact_deviation_beyond_int64(spark):
    report = build_whitening_report(
        create_embeddings_df(spark, [[0, 5, 5], [2**40, 5, 5]], "bigint")
    ).collect()
    assert [(row.component, row.deviation, row.wide_deviation) for row in report] == [
        (1, None, str(2**80))
    ] * 2
    assert [row.whitened for row in report] == pytest.approx([-1, 1])


@pytest.mark.parametrize("reach", [2**20, 2**31, 2**63 - 1])
def test_deviations_are_exact_across_int64_range(spark, reach):
    vectors = [
        *np.random.default_rng(2).integers(-reach, reach, (40, 3)).tolist(),
        [reach, -reach - 1, reach],
    ]
    exact_matrix = np.array(vectors, object)
    expected = ((len(exact_matrix) * exact_matrix - exact_matrix.sum(axis=0)) ** 2).sum(
        axis=1
    )
    report = build_whitening_report(
        create_embeddings_df(
            spark, [*vectors, [1, None, 1], [1, 1], None], "bigint"
        ).repartition(3)
    )
    actual = {
        (row.vec_id, row.deviation, row.wide_deviation) for row in report.collect()
    }
    assert actual == {
        (vec_id, deviation if deviation < 2**63 else None, str(deviation))
        for vec_id, deviation in enumerate(expected)
    }


def test_report_computes_and_whitens_each_vector_once(spark):
    df = spark.range(3).selectExpr("id AS vec_id", "array(id, id * id) AS embedding")
    report = build_whitening_report(
        df.selectExpr("vec_id", "transform(embedding, entry -> entry + 1) AS embedding")
    )
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert (plan.count("ArrowEvalPython"), plan.count("transform(")) == (1, 1)
