"""PCA whitening of embeddings: centre them, rotate them onto their principal axes and scale each axis to unit variance.

Whitening stops a few directions from dominating distances (Su, Cao, Liu and Ou, 2021). The covariance is aggregated on
the executors, so the amount of data collected depends only on the dimension. The driver then computes its eigenvectors
by contour integration.

Vectors are validated inside Arrow batches. Spark would push a filter below the expression that computes them, which
would then be evaluated several times per pass.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressgauge.functions.values import ColumnOrName, as_column
from pressgauge.llm.feast import leading_eigenpairs

# Larger values are treated as infinite, because summing their squares could overflow a double.
MAX_ABS_VALUE = 1e140

MATRIX_ROW_SCHEMA = "row bigint, amounts array<double>"
ENTRY_STATS_SCHEMA = (
    "length bigint, entry bigint, total double, lowest double, highest double"
)


@dataclass(frozen=True)
class Whitening:
    """A model fitted on ``nb_rows`` vectors: their ``mean``, principal ``axes`` (columns) and descending ``variances``."""

    nb_rows: int
    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each axis."""
        return self.variances / self.total_variance

    @property
    def projection(self) -> np.ndarray:
        """The matrix that whitens a centred vector."""
        return self.axes / np.sqrt(self.variances)

    def transform(
        self, df: DataFrame, vector_col: ColumnOrName = "embedding"
    ) -> DataFrame:
        """Add ``whitened``, with one entry per axis, or null if the vector is invalid or has the wrong length."""
        mean, projection = self.mean, self.projection

        @F.arrow_udf("array<double>")
        def whiten(vectors: pa.Array) -> pa.Array:
            indices, matrix = filter_valid_vectors(vectors, len(mean))
            return scatter_values(
                _to_list_array((matrix - mean) @ projection), indices, len(vectors)
            )

        return df.withColumn("whitened", whiten(_as_double_array(vector_col)))

    def identity_error(
        self, df: DataFrame, vector_col: ColumnOrName = "embedding"
    ) -> float:
        """Return the maximum absolute difference between the whitened covariance and the identity matrix.

        On the training data this validates the fit; on new data it measures embedding drift.
        """
        _, covariance = _mean_and_covariance(
            _select_vectors(df, vector_col), self.mean, self.projection
        )
        return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0.0))


def fit_whitening(
    df: DataFrame, vector_col: ColumnOrName = "embedding", components: int | None = None
) -> Whitening:
    """Fit the top ``components`` axes (all by default) from the population covariance of the valid vectors.

    A vector is skipped if it is null, has a null or non-finite entry, or does not have the most common length (ties go
    to the longer). Rows are not deduplicated. Zero-variance directions cannot be scaled and are dropped, so fitting on
    zero or one row gives a model with no axes. Axes with equal variance are an arbitrary orthonormal basis of their
    eigenspace.
    """
    vectors = _select_vectors(df, vector_col)
    nb_rows, centre = _modal_length_mean(vectors)
    residual_mean, covariance = _mean_and_covariance(vectors, centre)
    variances, axes = leading_eigenpairs(
        covariance, len(centre) if components is None else components
    )
    return Whitening(
        nb_rows, centre + residual_mean, axes, variances, float(np.trace(covariance))
    )


def filter_valid_vectors(
    vectors: pa.Array, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of vectors with ``length`` finite entries, and those vectors as a matrix of the same dtype."""
    indices = np.flatnonzero(
        pc.list_value_length(vectors).fill_null(-1).to_numpy() == length
    )
    entries = (
        vectors if len(indices) == len(vectors) else vectors.take(indices)
    ).flatten()
    shape = (len(indices), length)
    matrix = entries.fill_null(0).to_numpy().reshape(shape)
    not_null_mask = entries.is_valid().to_numpy(zero_copy_only=False).reshape(shape)
    valid_mask = (not_null_mask & (np.abs(matrix) < MAX_ABS_VALUE)).all(axis=1)
    return indices[valid_mask], matrix[valid_mask]


def scatter_values(values: pa.Array, indices: np.ndarray, size: int) -> pa.Array:
    """Return an array of length ``size`` with ``values`` at ``indices`` and nulls elsewhere."""
    source_indices = np.full(size, -1)
    source_indices[indices] = np.arange(len(indices))
    return values.take(pa.array(source_indices, mask=source_indices < 0))


def _modal_length_mean(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """Return the count and mean of valid vectors of the most common length. The count is summed as an extra entry."""

    def summarise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length in (
                pc.list_value_length(batch["vector"]).drop_null().unique().to_pylist()
            ):
                indices, matrix = filter_valid_vectors(batch["vector"], length)
                if len(indices):
                    keys = {
                        "length": np.full(length + 1, length),
                        "entry": np.arange(length + 1),
                    }
                    stats = {
                        "total": matrix.sum(axis=0),
                        "lowest": matrix.min(axis=0),
                        "highest": matrix.max(axis=0),
                    }
                    yield pa.record_batch(
                        keys
                        | {
                            name: np.append(values, len(indices))
                            for name, values in stats.items()
                        }
                    )

    grouped = vectors.mapInArrow(summarise_batches, ENTRY_STATS_SCHEMA).groupBy(
        "length", "entry"
    )
    entry_stats = F.struct(
        "entry", F.sum("total").alias("total"), F.min("lowest"), F.max("highest")
    ).alias("merged")
    stats_by_length = (
        grouped.agg(entry_stats)
        .groupBy("length")
        .agg(F.sort_array(F.collect_list("merged")).alias("entries"))
    )
    modal_row = stats_by_length.orderBy(
        F.desc(F.element_at("entries.total", -1)), F.desc("length")
    ).first()
    if modal_row is None:
        return 0, np.zeros(0)
    _, totals, min_values, max_values = np.array(modal_row.entries).T
    # Clip the mean so that rounding error cannot give a constant dimension spurious variance.
    return int(totals[-1]), np.clip(totals / totals[-1], min_values, max_values)[:-1]


def _mean_and_covariance(
    vectors: DataFrame, centre: np.ndarray, projection: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and covariance of the valid vectors after subtracting ``centre`` and applying any ``projection``.

    ``centre`` should be close to the mean to avoid catastrophic cancellation. A constant 1 is appended to each vector so
    that the Gram matrix also holds the sums and the count. Per-partition matrices are shuffled by row index and summed.
    """
    size = (len(centre) if projection is None else projection.shape[1]) + 1

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((size, size))
        for batch in batches:
            centred = filter_valid_vectors(batch["vector"], len(centre))[1] - centre
            augmented = np.column_stack(
                [
                    centred if projection is None else centred @ projection,
                    np.ones(len(centred)),
                ]
            )
            gram += augmented.T @ augmented
        yield pa.record_batch({"row": np.arange(size), "amounts": _to_list_array(gram)})

    def sum_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(float)
        for batch in batches:
            for row_index, values in zip(
                batch["row"].to_pylist(), _to_matrix(batch["amounts"], size)
            ):
                totals[row_index] += values
        if totals:
            yield pa.record_batch(
                {
                    "row": list(totals),
                    "amounts": _to_list_array(np.array(list(totals.values()))),
                }
            )

    gram_rows = (
        vectors.mapInArrow(compute_partial_gram, MATRIX_ROW_SCHEMA)
        .repartition("row")
        .mapInArrow(sum_rows, MATRIX_ROW_SCHEMA)
        .toArrow()
    )
    gram = np.zeros((size, size))
    gram[gram_rows["row"].to_numpy()] = _to_matrix(
        gram_rows["amounts"].combine_chunks(), size
    )
    gram /= max(gram[-1, -1], 1)
    residual_mean = gram[-1, :-1]
    return residual_mean, (gram + gram.T)[:-1, :-1] / 2 - np.outer(
        residual_mean, residual_mean
    )


def _as_double_array(vector_col: ColumnOrName) -> Column:
    return as_column(vector_col).cast("array<double>")


def _select_vectors(df: DataFrame, vector_col: ColumnOrName) -> DataFrame:
    return df.select(_as_double_array(vector_col).alias("vector"))


def _to_matrix(list_array: pa.Array, width: int) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), width)


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
