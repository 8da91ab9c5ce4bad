"""Symmetric eigendecomposition by QDWH spectral divide and conquer (Nakatsukasa and Higham 2013).

The polar factor of ``A - shift * I`` has the eigenvectors of A, with eigenvalue 1 above the shift and -1 below it.
Averaging it with the identity therefore gives a projector onto an invariant subspace, which splits A into two smaller
matrices.
"""

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np

from pixelfold.defaults import SEED

EPSILON = float(np.finfo(float).eps)

# Tolerance, relative to the norm of the full matrix, within which entries are treated as zero.
NOISE = 16 * EPSILON

# Number of random fallback shifts. A shift fails only if it hits an eigenvalue, so a retry is rarely needed.
SHIFTS = 32


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """Compute the orthogonal polar factor of a symmetric matrix by QR-based dynamically weighted Halley iteration.

    ``sigma_min`` is a lower bound on the singular values. The weights raise it from machine epsilon to 1 in six
    iterations.
    """
    size = len(matrix)
    factor = matrix / np.linalg.norm(matrix)
    sigma_min = EPSILON
    while 1 - sigma_min > NOISE:
        gamma = math.cbrt(4 * (1 - sigma_min**2) / sigma_min**4)
        root = math.sqrt(1 + gamma)
        a = root + math.sqrt(2 - gamma + 2 * (2 - sigma_min**2) / (sigma_min**2 * root))
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q_upper, q_lower = np.split(
            np.linalg.qr(np.vstack([math.sqrt(c) * factor, np.eye(size)])).Q, 2
        )
        factor = b / c * factor + (a - b / c) / math.sqrt(c) * (q_upper @ q_lower.T)
        factor = (factor + factor.T) / 2
        sigma_min *= (a + b * sigma_min**2) / (1 + c * sigma_min**2)
    return factor


def _split_invariant_subspaces(
    centred: np.ndarray, tolerance: float
) -> list[np.ndarray]:
    """Return orthonormal bases for two invariant subspaces of a zero-trace matrix, larger eigenvalues first."""
    size = len(centred)
    rng = np.random.default_rng(SEED)
    # The median tends to split evenly. Any shift within norm / size of zero has eigenvalues on both sides.
    for shift in (
        np.median(centred.diagonal()),
        *rng.uniform(-1, 1, SHIFTS) * np.linalg.norm(centred) / size,
    ):
        projector = (polar_factor(centred - shift * np.eye(size)) + np.eye(size)) / 2
        if 0 < (rank := round(projector.trace())) < size:
            sketch = np.linalg.qr(projector @ rng.normal(size=(size, rank))).Q
            upper_basis, lower_basis = bases = np.split(
                np.linalg.qr(projector @ sketch, "complete").Q, [rank], axis=1
            )
            if np.linalg.norm(lower_basis.T @ centred @ upper_basis) <= tolerance:
                return bases
    raise ArithmeticError("no shift splits the matrix")


def _eigenvectors(
    block: np.ndarray, basis: np.ndarray, tolerance: float
) -> Iterator[np.ndarray]:
    centred = (block + block.T) / 2 - block.diagonal().mean() * np.eye(len(block))
    if np.linalg.norm(centred) <= tolerance:
        yield from basis.T
        return
    for subspace in _split_invariant_subspaces(centred, tolerance):
        yield from _eigenvectors(
            subspace.T @ centred @ subspace, basis @ subspace, tolerance
        )


def leading_eigenpairs(
    matrix: np.ndarray, count: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``count`` largest eigenvalues (default: all), descending, and their unit eigenvectors as columns.

    Subspaces containing none of the requested eigenvalues are not split. Repeated eigenvalues get an arbitrary
    orthonormal basis of their eigenspace. Each vector's sign is chosen so that its largest-magnitude entry is positive.
    """
    if not np.isfinite(matrix).all():
        raise ValueError("the matrix must be finite")
    if not matrix.size or count == 0:
        return np.empty(0), np.empty((len(matrix), 0))
    scaled = matrix / (abs(matrix).max() or 1)
    leading_vectors = islice(
        _eigenvectors(scaled, np.eye(len(matrix)), NOISE * np.linalg.norm(scaled)),
        count,
    )
    vectors = np.column_stack(
        [vector * np.sign(vector[abs(vector).argmax()]) for vector in leading_vectors]
    )
    values = (vectors * (matrix @ vectors)).sum(axis=0)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]
