"""Compute the leading eigenpairs of a covariance matrix by contour integration (FEAST; Polizzi, 2009).

Integrating the resolvent around a circle in the complex plane gives the spectral projector for the
eigenvalues inside it. A quadrature approximation of that integral filters a small block of vectors, and
Rayleigh-Ritz extracts the eigenpairs from the resulting subspace. Sylvester's law of inertia gives the
eigenvalue count of any interval, which is used to place the contours and verify that no eigenpair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

MACHINE_EPSILON = np.finfo(float).eps

# Eigenvalues below this fraction of the trace are numerically zero.
ZERO_TOLERANCE = 1e-12

# Split an interval until it has at most this many eigenvalues, or its width relative to its upper bound
# is below the minimum.
EIGENPAIRS_PER_INTERVAL = 8
MIN_INTERVAL_WIDTH = 1e-3

# Quadrature nodes on the upper semicircle. Each iteration attenuates components beyond
# SEARCH_RADIUS_FACTOR radii by a factor of 17,000.
QUADRATURE_NODES = 12
SEARCH_RADIUS_FACTOR = 1.5
MAX_ITERATIONS = 20


@dataclass(frozen=True)
class Inertia:
    """Tridiagonal form of a symmetric matrix, for cheap and stable eigenvalue counts from pivot signs at any shift."""

    diagonal: np.ndarray
    beside: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> Inertia:
        """Tridiagonalize the matrix with Householder reflections, which preserve its eigenvalues."""
        reduced = matrix.copy()
        off_diagonal = np.zeros(len(matrix))
        for row in range(1, len(matrix)):
            reflector = reduced[row:, row - 1].copy()
            submatrix = reduced[row:, row:]
            off_diagonal[row] = np.linalg.norm(reflector)
            if off_diagonal[row] > 0:
                reflector[0] += np.copysign(off_diagonal[row], reflector[0])
                reflector /= np.linalg.norm(reflector)
                product = submatrix @ reflector
                update = np.outer(
                    reflector, 2 * (product - (reflector @ product) * reflector)
                )
                submatrix -= update + update.T
        return cls(reduced.diagonal().copy(), off_diagonal)

    def above(self, *shifts: float) -> np.ndarray:
        """Count the eigenvalues above each shift, which equals the number of positive pivots in the shifted matrix."""
        shift_array = np.array(shifts)
        pivots = np.ones(len(shifts))
        counts = np.zeros(len(shifts), int)
        for diag, off_diag in zip(self.diagonal, self.beside):
            pivots = diag - shift_array - off_diag**2 / pivots
            pivots[np.abs(pivots) < MACHINE_EPSILON**4] = -(MACHINE_EPSILON**4)
            counts += pivots > 0
        return counts

    def clear_point(self, low: float, high: float) -> float:
        """Return a point near the middle of the range and far from every eigenvalue, as interval endpoints must be."""
        bin_edges = np.linspace(low, high, 2 * np.subtract(*self.above(low, high)) + 2)
        gap_midpoints = (bin_edges[:-1] + bin_edges[1:])[
            np.diff(self.above(*bin_edges)) == 0
        ] / 2
        return gap_midpoints[np.argmin(np.abs(gap_midpoints - (low + high) / 2))]


def leading_eigenpairs(covariance: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``k`` largest eigenvalues in descending order, and their unit eigenvectors as columns.

    Fewer are returned if the rest are numerically zero. Repeated eigenvalues get an arbitrary orthonormal basis
    of their eigenspace, and each vector's largest-magnitude entry is positive. Raises ``ArithmeticError`` if
    any eigenpair in an interval fails to converge.
    """
    trace = np.trace(covariance)
    n_dims = len(covariance)
    if not np.isfinite(covariance).all():
        raise OverflowError("The covariance is too large for double precision")
    if trace <= 0 or k < 1:
        return np.zeros(0), np.zeros((n_dims, 0))
    matrix = covariance / trace
    inertia = Inertia.of(matrix)
    intervals = _split_spectrum(
        inertia, inertia.clear_point(ZERO_TOLERANCE, 2 * ZERO_TOLERANCE), 2.0, k
    )
    eigenvalues, eigenvectors = map(
        np.hstack,
        zip(*(_solve_interval(matrix, inertia, *bounds) for bounds in intervals)),
    )
    signs = np.sign(
        eigenvectors[np.abs(eigenvectors).argmax(axis=0), np.arange(len(eigenvalues))]
    )
    return eigenvalues[:k] * trace, (eigenvectors * signs)[:, :k]


def _split_spectrum(
    inertia: Inertia, low: float, high: float, k: int
) -> Iterator[tuple[float, float]]:
    """Yield subintervals, in descending order, that cover all of the top ``k`` eigenvalues within the range."""
    n_above_low, n_above_high = inertia.above(low, high)
    if n_above_low == n_above_high or n_above_high >= k:
        return
    if high <= 2 * low and (
        n_above_low - n_above_high <= EIGENPAIRS_PER_INTERVAL
        or high - low < MIN_INTERVAL_WIDTH * high
    ):
        yield low, high
        return
    split_point = inertia.clear_point(*np.geomspace(low, high, 4)[1:3])
    yield from _split_spectrum(inertia, split_point, high, k)
    yield from _split_spectrum(inertia, low, split_point, k)


def _solve_interval(
    matrix: np.ndarray, inertia: Inertia, low: float, high: float
) -> tuple[np.ndarray, np.ndarray]:
    """Run FEAST iterations until the number of converged eigenpairs matches the interval's inertia count.

    Residuals are a weak test for eigenvectors of small eigenvalues, so the counts must match in two
    consecutive iterations.
    """
    centre = (low + high) / 2
    radius = (high - low) / 2
    identity = np.eye(len(matrix))
    n_expected = np.subtract(*inertia.above(low, high))
    n_vectors = np.subtract(
        *inertia.above(
            centre - SEARCH_RADIUS_FACTOR * radius,
            centre + SEARCH_RADIUS_FACTOR * radius,
        )
    )
    node_offsets = radius * np.exp(
        1j * np.pi * (np.arange(QUADRATURE_NODES) + 0.5) / QUADRATURE_NODES
    )
    tolerance = 16 * MACHINE_EPSILON * np.sqrt(len(matrix)) * np.linalg.norm(matrix)

    vectors, prev_n_converged = (
        np.random.default_rng(0).standard_normal((len(matrix), n_vectors)),
        0,
    )
    for _ in range(MAX_ITERATIONS):
        # The lower semicircle contributes the complex conjugate, so only the real part is needed.
        filtered = sum(
            (
                offset * np.linalg.solve((centre + offset) * identity - matrix, vectors)
            ).real
            for offset in node_offsets
        )
        basis = np.linalg.qr(filtered / QUADRATURE_NODES).Q
        ritz_values, rotation = np.linalg.eigh(basis.T @ matrix @ basis)
        vectors = basis @ rotation
        residuals = np.linalg.norm(matrix @ vectors - vectors * ritz_values, axis=0)
        converged = np.flatnonzero(
            (low < ritz_values) & (ritz_values < high) & (residuals <= tolerance)
        )[::-1]
        if len(converged) == prev_n_converged == n_expected:
            return ritz_values[converged], vectors[:, converged]
        prev_n_converged = len(converged)
    raise ArithmeticError(
        f"Only {len(converged)} of the {n_expected} eigenpairs in an interval converged"
    )
