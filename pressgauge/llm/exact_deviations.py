"""Exact deviations of integer vectors from their mean, used as control totals that are free of rounding error."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressgauge.llm.whitening import scatter_values, filter_valid_vectors

HALF_BITS = 32
MAX_INT64 = 2**63 - 1


def exact_vector_sum(df: DataFrame, vector: Column, dim: int) -> list[int]:
    """Sum valid vectors of length ``dim`` element-wise. High and low bits are summed separately to avoid overflow."""

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, matrix = filter_valid_vectors(batch["vector"], dim)
            high = matrix >> HALF_BITS
            low = matrix & (2**HALF_BITS - 1)
            yield pa.record_batch(
                {
                    "entry": np.arange(dim),
                    "high": high.sum(axis=0),
                    "low": low.sum(axis=0),
                }
            )

    vectors = df.select(vector.cast("array<bigint>").alias("vector"))
    partial_sums = vectors.mapInArrow(
        sum_batches, "entry bigint, high bigint, low bigint"
    ).groupBy("entry")
    totals = partial_sums.agg(
        *(F.sum(F.col(half).cast("decimal(38,0)")) for half in ("high", "low"))
    ).collect()
    return [(int(high) << HALF_BITS) + int(low) for _, high, low in sorted(totals)]


def squared_deviation(vector: Column, totals: list[int], num_rows: int) -> Column:
    """Return the squared norm of (n x - S) as a decimal string, for n rows with ``totals`` S; null for invalid vectors.

    With S = n q + r and y = x - q, this equals n**2 (y . y) - 2 n (y . r) + r . r. For vectors near the mean, both dot
    products fit in 64 bits, so arbitrary-precision arithmetic is needed once per vector rather than once per element.
    """
    centre = np.array([total // max(num_rows, 1) for total in totals], np.int64)
    remainders = [total % max(num_rows, 1) for total in totals]
    constant = sum(remainder**2 for remainder in remainders)

    @F.arrow_udf("string")
    def compute_deviations(vectors: pa.Array) -> pa.Array:
        valid_indices, matrix = filter_valid_vectors(vectors, len(centre))
        if not len(valid_indices):
            return pa.nulls(len(vectors), pa.string())
        extremes = np.array([matrix.min(axis=0), matrix.max(axis=0)]).astype(object)
        max_delta = np.abs(extremes - centre.astype(object)).max(initial=0)
        dtype = (
            np.int64
            if len(centre) * max_delta * max(max_delta, num_rows) <= MAX_INT64
            else object
        )
        deltas = matrix.astype(dtype) - centre.astype(dtype)
        sq_norms = (deltas * deltas).sum(axis=1).tolist()
        dots = (deltas @ np.array(remainders, dtype)).tolist()
        results = [
            str(num_rows * (num_rows * sq_norm - 2 * dot) + constant)
            for sq_norm, dot in zip(sq_norms, dots)
        ]
        return scatter_values(
            pa.array(results, pa.string()), valid_indices, len(vectors)
        )

    return compute_deviations(vector.cast("array<bigint>"))
