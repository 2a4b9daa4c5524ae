"""Leading eigenvectors of a symmetric matrix by contour integration (FEAST).

The wanted eigenvalues are enclosed by a circle in the complex plane.  A
quadrature over it of the solutions of ``(z I - V) Y = Q`` filters a few
vectors ``Q`` down to the span of the enclosed eigenvectors; a
Rayleigh-Ritz step in that span gives the eigenpairs themselves, and both
are repeated until the pairs are exact.  How many eigenvalues lie above a
bound is known beforehand from the matrix's inertia, so that a pair that the
filter missed is noticed.
"""

from __future__ import annotations

import numpy as np

#: Points of the quadrature over the upper half of the circle.
POINTS = 12


def positive_eigenvalues(a: np.ndarray) -> int:
    """How many eigenvalues of a symmetric matrix are positive, by Sylvester's law of inertia.

    Symmetric elimination with single or double pivots (Bunch and Parlett)
    leaves blocks whose signs are those of the eigenvalues.
    """
    a, positive = np.array(a, float), 0
    while len(a):
        diagonal, off = np.abs(np.diag(a)), np.abs(np.triu(a, 1))
        if max(diagonal.max(), off.max()) == 0:
            break
        if diagonal.max() >= 0.6404 * off.max():
            block = [int(diagonal.argmax())]
        else:
            block = [int(i) for i in np.unravel_index(off.argmax(), off.shape)]
        rest = np.setdiff1d(np.arange(len(a)), block)
        pivot, side = a[np.ix_(block, block)], a[np.ix_(rest, block)]
        # A double pivot's determinant is negative: it has one eigenvalue of each sign.
        positive += 1 if len(block) == 2 else int(pivot[0, 0] > 0)
        a = a[np.ix_(rest, rest)] - side @ np.linalg.solve(pivot, side.T)
        a = (a + a.T) / 2
    return positive


def eigenpairs_within(v: np.ndarray, low: float, high: float, expected: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues between ``low`` and ``high``, rising, and their unit eigenvectors as columns; fails unless ``expected`` are found."""
    d, scale = len(v), np.abs(v).sum(1).max()
    centre, radius = (low + high) / 2, (high - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    angles = np.pi / 2 * (1 - nodes)
    turns = np.exp(1j * angles)
    width = min(d, expected + expected // 2 + 2)
    values, vectors = np.empty(0), np.empty((d, 0))
    while True:
        span = np.random.default_rng(seed).standard_normal((d, width))
        for _ in range(60):
            filtered = np.zeros_like(span)
            for turn, weight in zip(turns, weights):
                solved = np.linalg.solve((centre + radius * turn) * np.eye(d) - v, span.astype(complex))
                filtered += weight / 2 * (radius * turn * solved).real
            basis = np.linalg.qr(filtered)[0]
            ritz, turned = np.linalg.eigh(basis.T @ v @ basis)
            span = basis @ turned
            inside = (ritz > low) & (ritz < high)
            values, vectors = ritz[inside], span[:, inside]
            wrong = np.linalg.norm(v @ vectors - vectors * values, axis=0).max(initial=0)
            if len(values) == expected and wrong <= 1e-14 * d * scale:
                return values, vectors
        if width == d:
            raise ArithmeticError(f"found {len(values)} of {expected} eigenvalues between {low} and {high}")
        width = min(d, 2 * width)


def leading_eigenpairs(v: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest positive eigenvalues, falling, and their unit eigenvectors as columns.

    Fewer come back where fewer are positive beyond rounding errors.
    """
    d, most = len(v), float(np.abs(v).sum(1).max(initial=0))
    if most == 0:
        return np.empty(0), np.empty((d, 0))

    def above(bound: float) -> int:
        return positive_eigenvalues(v - bound * np.eye(d))

    high = most * 1.01
    low = most * d * 1e-15
    if above(low) > k:  # halve the bounds to one between the wanted eigenvalues and the next
        top = high
        while top - low > 1e-12 * most:
            middle = (low + top) / 2
            count = above(middle)
            if count < k:
                top = middle
            else:
                low = middle
                if count == k:
                    break
    expected = above(low)
    if not expected:
        return np.empty(0), np.empty((d, 0))
    values, vectors = eigenpairs_within(v, low, high, expected)
    order = np.argsort(-values, kind="stable")[:k]
    return values[order], vectors[:, order]
