"""Compute the leading eigenpairs of a covariance matrix using FEAST contour integration (Polizzi, 2009).

The integral of the resolvent around an interval projects onto the eigenvectors whose eigenvalues lie inside it.
Quadrature reduces this to a few linear solves with complex shifts, and Rayleigh-Ritz extracts the eigenpairs from the
projected subspace. Inertia counts give each interval's number of eigenvalues up front; iteration stops only once all are found.
"""

from collections.abc import Iterator

import numpy as np

# Trapezoid rule nodes on the upper half of the unit circle; the lower half follows by conjugate symmetry.
QUADRATURE_NODES = np.exp(1j * np.pi * (np.arange(8) + 0.5) / 8)

# The subspace covers all eigenvalues within this many radii. Each iteration damps the rest by at least 30,000x.
INTERVAL_MARGIN_FACTOR = 2.0
SUBSPACE_SIZE = 16
MAX_ITERATIONS = 20

# Relative to the trace: smaller eigenvalues are rounding noise, and eigenvalues in narrower intervals count as equal.
NOISE_TOLERANCE = 1e-12
MIN_INTERVAL_WIDTH = 1e-10

EPSILON = np.finfo(np.float64).eps


class EigenvalueCounter:
    """Counts eigenvalues without computing them, from the signs of a factorisation's pivots (Sylvester's law of inertia).

    Householder reflections first make the matrix tridiagonal, so that each count is stable and takes linear time.
    """

    def __init__(self, matrix: np.ndarray):
        submatrix = matrix
        self._diagonal = []
        self._couplings = [0.0]
        while len(submatrix):
            self._diagonal.append(submatrix[0, 0])
            reflector = submatrix[1:, 0].copy()
            submatrix = submatrix[1:, 1:]
            self._couplings.append(reflector @ reflector)
            if self._couplings[-1] > EPSILON**4:
                reflector[0] += np.copysign(np.linalg.norm(reflector), reflector[0])
                reflector /= np.linalg.norm(reflector)
                product = submatrix @ reflector
                update = np.outer(
                    reflector, 2 * (product - (reflector @ product) * reflector)
                )
                submatrix = submatrix - update - update.T

    def above(self, *shifts: float) -> np.ndarray:
        """Count the eigenvalues greater than each shift."""
        shift_array = np.array(shifts)
        pivots = np.ones(len(shifts))
        counts = np.zeros(len(shifts), int)
        for entry, coupling in zip(self._diagonal, self._couplings):
            pivots = entry - shift_array - coupling / pivots
            pivots[np.abs(pivots) < EPSILON**4] = -(EPSILON**4)
            counts += pivots > 0
        return counts

    def between(self, low: float, high: float) -> int:
        """Count the eigenvalues in ``(low, high]``."""
        return int(np.subtract(*self.above(low, high)))

    def clear_point(self, low: float, high: float) -> float:
        """Return the midpoint of an eigenvalue-free subinterval. One always exists by the pigeonhole principle."""
        edges = np.linspace(low, high, self.between(low, high) + 2)
        empty_bin = np.argmax(np.diff(self.above(*edges)))
        return (edges[empty_bin] + edges[empty_bin + 1]) / 2


def leading_eigenpairs(covariance: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``k`` eigenvalues above the noise tolerance, largest first, and their unit eigenvectors as columns.

    Repeated eigenvalues get an arbitrary orthonormal eigenbasis. Each vector's largest-magnitude entry is positive.
    """
    trace = np.trace(covariance)
    if trace <= 0 or k < 1:
        return np.empty(0), np.empty((len(covariance), 0))
    matrix = covariance / trace
    inertia = EigenvalueCounter(matrix)
    eigenpairs = [
        _solve_interval(matrix, inertia, low, high)
        for low, high in _iter_search_intervals(inertia, k)
    ]
    values, vectors = (np.hstack(parts)[..., :k] for parts in zip(*eigenpairs))
    return values * trace, vectors * np.sign(
        vectors[np.abs(vectors).argmax(axis=0), np.arange(len(values))]
    )


def _iter_search_intervals(
    inertia: EigenvalueCounter, k: int
) -> Iterator[tuple[float, float]]:
    """Yield intervals covering the top ``k`` eigenvalues in descending order, each narrow enough for a small subspace."""
    pending = [(inertia.clear_point(NOISE_TOLERANCE, 2 * NOISE_TOLERANCE), 1.01)]
    while pending:
        low, high = pending.pop()
        if inertia.above(high)[0] < k and inertia.between(low, high):
            if (
                _subspace_size(inertia, low, high) <= max(SUBSPACE_SIZE, k // 2)
                or high - low < MIN_INTERVAL_WIDTH
            ):
                yield low, high
            else:
                split_point = inertia.clear_point(
                    (3 * low + high) / 4, (low + 3 * high) / 4
                )
                pending += [(low, split_point), (split_point, high)]


def _subspace_size(inertia: EigenvalueCounter, low: float, high: float) -> int:
    centre = (low + high) / 2
    radius = (high - low) / 2
    return inertia.between(
        centre - INTERVAL_MARGIN_FACTOR * radius,
        centre + INTERVAL_MARGIN_FACTOR * radius,
    )


def _solve_interval(
    matrix: np.ndarray, inertia: EigenvalueCounter, low: float, high: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return all eigenpairs in an interval, largest first. One extra iteration after convergence refines them."""
    centre = (low + high) / 2
    offsets = (high - low) / 2 * QUADRATURE_NODES
    identity = np.eye(len(matrix))
    expected = inertia.between(low, high)
    tolerance = 32 * EPSILON * np.sqrt(len(matrix)) * np.linalg.norm(matrix)
    vectors = np.random.default_rng(0).standard_normal(
        (len(matrix), _subspace_size(inertia, low, high))
    )
    converged = False
    for _ in range(MAX_ITERATIONS):
        solves = (
            offset * np.linalg.solve((centre + offset) * identity - matrix, vectors)
            for offset in offsets
        )
        basis = np.linalg.qr(sum(solves).real / len(QUADRATURE_NODES)).Q
        values, rotation = np.linalg.eigh(basis.T @ matrix @ basis)
        vectors = basis @ rotation
        residuals = np.linalg.norm(matrix @ vectors - vectors * values, axis=0)
        valid_indices = np.flatnonzero(
            (values > low) & (values <= high) & (residuals <= tolerance)
        )[::-1]
        if converged and len(valid_indices) == expected:
            return values[valid_indices], vectors[:, valid_indices]
        converged = len(valid_indices) == expected
    raise ArithmeticError(
        f"found {len(valid_indices)} of the {expected} eigenvalues that an interval holds"
    )
