"""Singular values and right singular vectors of a small square matrix, each to high relative accuracy.

Householder reflections make the matrix upper bidiagonal. The differential
quotient-difference algorithm with shifts (dqds) finds the squared singular
values from products and sums of positive numbers, without cancellation. A
twisted factorisation of the shifted matrix then gives the vector of each.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
TINY = np.finfo(float).tiny
# Values closer than this, relative to the larger, get vectors that are made orthogonal to each other.
NEAR = 1e-6


def bidiagonalize(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and upper diagonal of B, and the orthogonal P, with matrix = Q B P'."""
    work, n = matrix.astype(float), len(matrix)
    right = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray:
        """The unit vector v for which x - 2 v v'x has only its first entry left."""
        v = x.copy()
        v[0] += np.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(v)
        return v / size if size else v

    for k in range(n):
        v = reflector(work[k:, k])
        work[k:, k:] -= 2 * np.outer(v, v @ work[k:, k:])
        if k < n - 2:
            v = reflector(work[k, k + 1:])
            work[k:, k + 1:] -= 2 * np.outer(work[k:, k + 1:] @ v, v)
            right[:, k + 1:] -= 2 * np.outer(right[:, k + 1:] @ v, v)
    return np.diag(work).copy(), np.diag(work, 1).copy(), right


def _step(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray, float]:
    """One dqds transformation, and its smallest pivot: below 0, the shift was larger than the smallest value."""
    new_q, new_e, d = np.empty_like(q), np.empty_like(e), q[0] - shift
    least = d
    for i in range(len(e)):
        new_q[i] = d + e[i]
        ratio = q[i + 1] / new_q[i] if new_q[i] else 0.0
        new_e[i] = e[i] * ratio
        d = d * ratio - shift
        least = min(least, d)
        if least < 0:
            return q, e, least
    new_q[-1] = d
    return new_q, new_e, least


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squares of the singular values of an upper bidiagonal matrix, the largest first."""
    found, todo = [], [(diagonal**2, upper**2, 0.0)]
    while todo:
        q, e, moved = todo.pop()
        small = np.flatnonzero(e <= EPS**2 * (moved + np.minimum(q[:-1], q[1:])) + TINY)
        if len(small):  # two matrices that no longer touch
            at = int(small[-1]) + 1
            todo += [(q[:at], e[:at - 1], moved), (q[at:], e[at:], moved)]
        elif len(q) == 1:
            found.append(moved + q[0])
        else:
            # The last two rows tell a value near the smallest; what is above it is tried smaller.
            a, b, c = q[-2] + e[-1], q[-1], np.sqrt(q[-1] * e[-1])
            shift = max(0.0, (a + b) / 2 - np.hypot((a - b) / 2, c)) * (1 - 4 * EPS)
            new_q, new_e, least = _step(q, e, shift)
            while least < 0:
                shift = shift / 2 if shift > EPS * (moved + q.min()) else 0.0
                new_q, new_e, least = _step(q, e, shift)
            todo.append((new_q, new_e, moved + shift))
    return np.sort(found)[::-1]


def _factors(d: np.ndarray, low: np.ndarray, value: float) -> tuple[np.ndarray, ...]:
    """L D L' - value factored from the top (multipliers, pivots) and from the bottom (multipliers), and the twist's pivots."""
    n, least = len(d), EPS * value  # stands for a pivot that is 0
    down, pivots, up, s, p = np.empty(n - 1), np.empty(n), np.empty(n - 1), np.empty(n), np.empty(n)
    s[0] = -value
    for i in range(n - 1):
        pivots[i] = (s[i] + d[i]) or least
        down[i] = d[i] * low[i] / pivots[i]
        s[i + 1] = down[i] * low[i] * s[i] - value
    pivots[-1] = (s[-1] + d[-1]) or least
    p[-1] = d[-1] - value
    for i in range(n - 2, -1, -1):
        pivot = (d[i] * low[i] ** 2 + p[i + 1]) or least
        up[i] = low[i] * d[i] / pivot
        p[i] = p[i + 1] * d[i] / pivot - value
    return down, pivots, up, s + p + value


def singular_vectors(diagonal: np.ndarray, upper: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit right singular vectors of an upper bidiagonal matrix for some of its squared singular values, falling, as columns."""
    n, random = len(diagonal), np.random.default_rng(0)
    scale = max(np.abs(diagonal).max(), np.abs(upper).max(initial=0.0))
    diagonal = np.where(np.abs(diagonal) < EPS * scale, EPS * scale, diagonal)
    d, low = diagonal**2, upper / diagonal[:-1]
    found = np.zeros((n, len(values)))
    for k, value in enumerate(values):
        down, pivots, up, twists = _factors(d, low, value)
        at = int(np.abs(twists).argmin())
        z = np.zeros(n)
        z[at] = 1
        for i in range(at - 1, -1, -1):
            z[i] = -down[i] * z[i + 1]
        for i in range(at, n - 1):
            z[i + 1] = -up[i] * z[i]
        z /= np.linalg.norm(z)
        near = found[:, :k][:, values[:k] - value <= NEAR * values[:k]]
        z -= near @ (near.T @ z)
        if np.linalg.norm(z) < 0.5:  # equal values: the factorisation finds one vector for all of them
            z = random.standard_normal(n)
            for _ in range(4):
                z -= near @ (near.T @ z)
                for i in range(n - 1):
                    z[i + 1] -= down[i] * z[i]
                z /= pivots
                for i in range(n - 2, -1, -1):
                    z[i] -= down[i] * z[i + 1]
                z /= np.linalg.norm(z)
            z -= near @ (near.T @ z)
        z -= near @ (near.T @ z)
        found[:, k] = z / np.linalg.norm(z)
    return found


def principal_axes(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, float]:
    """The largest squared singular values (those above rounding), their right singular vectors as columns, and the sum of all."""
    diagonal, upper, right = bidiagonalize(matrix)
    values = squared_singular_values(diagonal, upper)
    kept = values[:most][values[:most] > (len(values) * EPS) ** 2 * values[0]]
    return kept, right @ singular_vectors(diagonal, upper, kept) if len(kept) else np.zeros((len(matrix), 0)), values.sum()
