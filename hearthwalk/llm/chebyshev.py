"""Compute the top eigenpairs with Chebyshev-filtered subspace iteration (Zhou et al., 2006).

The matrix is symmetric positive semidefinite and is accessed only through products with a block of
vectors. Each product requires a pass over the data, so the goal is to minimize their number. A
Chebyshev polynomial is bounded by 1 on the unwanted part of the spectrum and grows faster outside
it than any other such polynomial of the same degree.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

TOLERANCE = 1e-13
# Extra block columns, which widen the gap between the requested and the damped eigenvalues.
GUARD_COLUMNS = 20

# Early iterations have a poor estimate of the spectral cutoff, so they use low-degree filters.
_MAX_DEGREES = (3, 6, 12, 16, 16, 16, 16, 16)
# Amplifying one direction by more than this would lose the others to rounding error.
_MAX_GAIN = 1e12
# The last filter targets a residual this many times below the tolerance to avoid a near miss.
_OVERSHOOT = 4

MatrixMultiply = Callable[[np.ndarray], np.ndarray]


class Eigenpairs(NamedTuple):
    """Descending ``values``, unit column ``vectors``, and their ``images`` under the matrix."""

    values: np.ndarray
    vectors: np.ndarray
    images: np.ndarray

    @property
    def residuals(self) -> np.ndarray:
        """Residual norm of each pair, which bounds its distance to a true eigenvalue."""
        return np.linalg.norm(self.images - self.vectors * self.values, axis=0)


def compute_top_eigenpairs(
    multiply: MatrixMultiply,
    size: int,
    k: int,
    tolerance: float = TOLERANCE,
    seed: int = 0,
) -> Eigenpairs:
    """Return the top ``k`` eigenpairs, with residuals within ``tolerance`` times the largest value.

    A polynomial cannot separate equal eigenvalues, so convergence may stall if the block ends
    inside a cluster. The block width is doubled after several iterations without convergence. An
    unconverged result is never returned.

    The lower bound of the spectrum is estimated from the first block to avoid an extra pass. If the
    estimate is too high, the filter amplifies the eigenvalues below it. That iteration is then used
    only to lower the bound, and is retried.
    """
    rng = np.random.default_rng(seed)
    block = rng.normal(size=(size, min(k + GUARD_COLUMNS, size)))
    lower_bound = np.inf
    while True:
        pairs = _rayleigh_ritz(multiply, block)
        lower_bound = min(lower_bound, _estimate_min_eigenvalue(pairs))
        for max_degree in _MAX_DEGREES:
            residuals = pairs.residuals[:k]
            threshold = tolerance * pairs.values[0]
            if (residuals <= threshold).all():
                return Eigenpairs(*(field[..., :k] for field in pairs))
            block = _apply_chebyshev_filter(
                multiply, pairs, lower_bound, residuals / threshold, max_degree
            )
            new_pairs = _rayleigh_ritz(multiply, block)
            if max(new_pairs.values[-1], 0) < lower_bound:
                lower_bound = _estimate_min_eigenvalue(new_pairs)
            else:
                pairs = new_pairs
        width = block.shape[1]
        if width == size:
            raise ArithmeticError(
                f"rounding errors keep the residuals above {tolerance}"
            )
        block = np.hstack(
            [pairs.vectors, rng.normal(size=(size, min(width, size - width)))]
        )


def _rayleigh_ritz(multiply: MatrixMultiply, block: np.ndarray) -> Eigenpairs:
    """Orthonormalize ``block`` with QR and return the Ritz pairs of its span."""
    basis = np.linalg.qr(block).Q
    images = multiply(basis)
    projected = basis.T @ images
    values, rotation = np.linalg.eigh((projected + projected.T) / 2)
    return Eigenpairs(
        values[::-1], basis @ rotation[:, ::-1], images @ rotation[:, ::-1]
    )


def _estimate_min_eigenvalue(pairs: Eigenpairs) -> float:
    """Estimate the smallest eigenvalue as the minimum of value minus residual, clamped at 0."""
    return max((pairs.values - pairs.residuals).min(), 0)


def _apply_chebyshev_filter(
    multiply: MatrixMultiply,
    pairs: Eigenpairs,
    lower_bound: float,
    residual_ratios: np.ndarray,
    max_degree: int,
) -> np.ndarray:
    """Filter the block to damp the spectrum between ``lower_bound`` and its smallest Ritz value.

    ``residual_ratios`` holds the factor by which each requested residual must still shrink, and
    the degree is no higher than that requires. Leading converged vectors are locked and projected
    out.
    """
    n_locked = (residual_ratios <= 1).argmin()
    cutoff = pairs.values[-1]
    lower_bound = lower_bound if lower_bound < cutoff else 0
    center = (cutoff + lower_bound) / 2
    radius = max((cutoff - lower_bound) / 2, np.spacing(pairs.values[0]))
    scaled_values = (pairs.values[n_locked : len(residual_ratios)] - center) / radius
    growth_rates = np.arccosh(np.maximum(scaled_values, np.nextafter(1, 2)))
    required_degree = np.ceil(
        np.log(_OVERSHOOT * np.maximum(residual_ratios[n_locked:], 1)) / growth_rates
    ).max()
    degree = int(
        np.clip(
            min(required_degree, np.log(_MAX_GAIN) / growth_rates[0]), 1, max_degree
        )
    )
    locked = pairs.vectors[:, :n_locked]
    previous = pairs.vectors[:, n_locked:]

    def shift_and_deflate(vectors: np.ndarray, images: np.ndarray) -> np.ndarray:
        shifted = (images - center * vectors) / radius
        return shifted - locked @ (locked.T @ shifted)

    current = shift_and_deflate(previous, pairs.images[:, n_locked:])
    for _ in range(degree - 1):
        previous, current = (
            current,
            2 * shift_and_deflate(current, multiply(current)) - previous,
        )
    return np.hstack([locked, current])
