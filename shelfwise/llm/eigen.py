"""Leading eigenvectors of a symmetric matrix, for the few that whitening needs.

Reflections bring the matrix to three diagonals, where the number of eigenvalues below any
value can be counted in one sweep. Bisection on that count finds just the wanted eigenvalues,
inverse iteration their vectors. Eigenvalues close to each other give vectors that are hardly
told apart, so within such a cluster each vector is kept orthogonal to those before it.
"""

from __future__ import annotations

import math

import numpy as np

EPSILON = float(np.finfo(float).eps)
#: Eigenvalues nearer than this share of the matrix's norm form a cluster.
CLUSTER = 1e-3


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of ``q.T @ matrix @ q``, and the orthogonal ``q``, by
    Householder reflections."""
    a, n = np.array(matrix, float), len(matrix)
    q = np.eye(n)
    for k in range(n - 2):
        v = a[k + 1:, k].copy()
        norm = np.linalg.norm(v)
        if norm == 0:
            continue
        v[0] += math.copysign(norm, v[0])
        v /= np.linalg.norm(v)
        a[k + 1:, :] -= 2 * np.outer(v, v @ a[k + 1:, :])
        a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ v, v)
        q[:, k + 1:] -= 2 * np.outer(q[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), q


def count_below(diagonal: np.ndarray, beside: np.ndarray, x: float) -> int:
    """How many eigenvalues of a tridiagonal matrix are smaller than ``x``: the negative
    terms of its Sturm sequence."""
    smallest = EPSILON * (np.abs(beside).max(initial=0.0) + abs(x)) + np.finfo(float).tiny
    count, term = 0, 1.0
    for d, b in zip(diagonal.tolist(), [0.0, *beside.tolist()]):
        term = d - x - b * b / term
        if abs(term) < smallest:
            term = -smallest
        count += term < 0
    return count


def largest_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, k: int) -> list[float]:
    """The ``k`` largest eigenvalues of a tridiagonal matrix, falling, by bisection."""
    n = len(diagonal)
    around = np.append(np.abs(beside), 0) + np.append(0, np.abs(beside))
    bottom, top = float((diagonal - around).min()), float((diagonal + around).max())
    found = []
    for i in range(k):
        low, high = bottom, top
        while high - low > 2 * EPSILON * max(abs(low), abs(high)):
            middle = (low + high) / 2
            if middle in (low, high):
                break
            low, high = (middle, high) if count_below(diagonal, beside, middle) < n - i else (low, middle)
        found.append((low + high) / 2)
        top = high + EPSILON * abs(high)
    return found


def _solve(diagonal: np.ndarray, beside: np.ndarray, x: float, right: np.ndarray) -> np.ndarray:
    """Solve ``(T - x) y = right`` for a tridiagonal T, exchanging rows for the larger pivot."""
    n, tiny = len(diagonal), EPSILON * (np.abs(diagonal).max() + np.abs(beside).max(initial=0.0)) + np.finfo(float).tiny
    d, up, y = (diagonal - x).tolist(), [*beside.tolist(), 0.0], right.tolist()
    down, further = beside.tolist(), [0.0] * n
    for i in range(n - 1):
        below = (down[i], d[i + 1], up[i + 1])
        if abs(d[i]) < abs(below[0]):
            own = (d[i], up[i], further[i])
            d[i], up[i], further[i] = below
            below = own
            y[i], y[i + 1] = y[i + 1], y[i]
        factor = below[0] / (d[i] or tiny)
        d[i + 1], up[i + 1] = below[1] - factor * up[i], below[2] - factor * further[i]
        y[i + 1] -= factor * y[i]
    for i in range(n - 1, -1, -1):
        rest = y[i] - (up[i] * y[i + 1] if i + 1 < n else 0) - (further[i] * y[i + 2] if i + 2 < n else 0)
        y[i] = rest / (d[i] if abs(d[i]) > tiny else tiny)
    return np.array(y)


def leading_eigenvectors(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a symmetric matrix, falling, and their unit vectors
    as rows; fewer if the matrix is smaller."""
    k, scale = min(k, len(matrix)), float(np.abs(matrix).max(initial=0.0))
    if not k or not scale:
        return np.zeros(k), np.eye(len(matrix))[:k]
    diagonal, beside, q = tridiagonal(matrix / scale)
    values = largest_eigenvalues(diagonal, beside, k)
    near = CLUSTER * max(map(abs, values))
    draw, vectors = np.random.default_rng(1), []
    for i, value in enumerate(values):
        y = draw.normal(size=len(matrix))
        cluster = [v for v, other in zip(vectors, values) if abs(other - value) <= near]
        for _ in range(4):
            y = _solve(diagonal, beside, value, y / np.linalg.norm(y))
            for _ in range(2):  # once more removes what rounding leaves
                for v in cluster:
                    y -= (v @ y) * v
        vectors.append(y / np.linalg.norm(y))
    return np.array(values) * scale, np.array(vectors) @ q.T
