"""Singular values and right singular vectors of a small matrix, by way of its bidiagonal form."""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps
#: Stands for a vanishing pivot, in matrices whose largest value is 1.
_TINY = 1e-30


def _reflector(x: np.ndarray) -> np.ndarray:
    """Unit vector v for which x - 2 v (v·x) has zeros after its first entry."""
    v = x.copy()
    v[0] += np.copysign(np.linalg.norm(x), x[0])
    length = np.linalg.norm(v)
    return v / length if length else v


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, superdiagonal and right reflectors of a square matrix, by Householder's method."""
    a, right = matrix.astype(float).copy(), []
    for k in range(len(a)):
        v = _reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k < len(a) - 2:
            w = _reflector(a[k, k + 1 :])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ w, w)
            right.append(w)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _shifted(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One differential quotient-difference step; none if the shift is above the smallest value."""
    d, new_q, new_e = q[0] - shift, [], []
    for k in range(len(e)):
        if d < 0:
            return None
        new_q.append(max(d + e[k], _TINY**2))
        ratio = q[k + 1] / new_q[k]
        new_e.append(e[k] * ratio)
        d = d * ratio - shift
    return (new_q + [d], new_e) if d >= 0 else None


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of a bidiagonal matrix's singular values, falling, by the dqds algorithm."""
    scale = max(np.abs(diagonal).max(initial=0), np.abs(above).max(initial=0))
    if not scale:
        return np.zeros(len(diagonal))
    blocks = [(list(np.maximum((diagonal / scale) ** 2, _TINY**2)), list((above / scale) ** 2), 0.0)]
    found = []
    while blocks:
        q, e, moved = blocks.pop()
        while len(q) > 1:
            small = next((k for k in range(len(e) - 1, -1, -1) if e[k] <= _EPS**2 * (moved + min(q[k], q[k + 1]))), None)
            if small is not None:
                blocks.append((q[: small + 1], e[:small], moved))
                q, e = q[small + 1 :], e[small + 1 :]
                continue
            if 1.5 * q[0] < q[-1]:
                q, e = q[::-1], e[::-1]
            # The lesser value of the last two rows, less what ties them to the others, is mostly just below the smallest one.
            half, last = (q[-2] + e[-1] + q[-1]) / 2, q[-2] * q[-1]
            least = last / (half + max(half * half - last, 0) ** 0.5)
            tie = e[-2] if len(e) > 1 else 0.0
            for shift in (least * (1 - 4 * _EPS) - (tie * least) ** 0.5, least / 4, least / 64, 0.0):
                step = _shifted(q, e, shift) if shift >= 0 else None
                if step:
                    break
            (q, e), moved = step, moved + shift
        found.append(moved + q[0])
    return np.sort(found)[::-1] * scale**2


def _twisted_solver(diagonal: np.ndarray, above: np.ndarray, value: float):
    """Solves (BᵀB - value) z = b by elimination from both ends that meets where the pivot is smallest."""
    size, whole = len(diagonal), lambda pivot: pivot if abs(pivot) > _TINY else _TINY
    # B = diag(a) Lᵀ, so BᵀB = L diag(d) Lᵀ.
    a = np.where(np.abs(diagonal) > _EPS, diagonal, _EPS)
    d, low = a**2, above / a[:-1]
    s, p = np.empty(size), np.empty(size)
    down, up = np.empty(size), np.empty(size)
    l_down, l_up = np.empty(max(size - 1, 0)), np.empty(max(size - 1, 0))
    s[0], p[-1] = -value, d[-1] - value
    for k in range(size - 1):
        down[k] = whole(s[k] + d[k])
        l_down[k] = d[k] * low[k] / down[k]
        s[k + 1] = l_down[k] * low[k] * s[k] - value
    for k in range(size - 2, -1, -1):
        up[k + 1] = whole(d[k] * low[k] ** 2 + p[k + 1])
        l_up[k] = low[k] * d[k] / up[k + 1]
        p[k] = p[k + 1] * d[k] / up[k + 1] - value
    meeting = s + p + value
    r = int(np.argmin(np.abs(meeting)))
    pivot = whole(meeting[r])

    def solve(b: np.ndarray | None) -> np.ndarray:
        """Solution for b, up to its length; by default for the unit vector of the smallest pivot."""
        z = np.zeros(size) if b is None else b / np.abs(b).max()
        if b is None:
            z[r] = pivot
        for k in range(r):
            z[k + 1] -= l_down[k] * z[k]
        for k in range(size - 2, r - 1, -1):
            z[k] -= l_up[k] * z[k + 1]
        z[r] /= pivot
        for k in range(r - 1, -1, -1):
            z[k] = z[k] / down[k] - l_down[k] * z[k + 1]
        for k in range(r, size - 1):
            z[k + 1] = z[k + 1] / up[k + 1] - l_up[k] * z[k]
        return z / np.linalg.norm(z)

    return solve


def right_singular_vectors(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """All squared singular values of a square matrix, falling, and the right vectors of the first `count` (as columns).

    Vectors of equal or close values are kept at right angles to each other while the twisted factorisation refines them.
    """
    diagonal, above, reflectors = bidiagonalise(matrix)
    values = squared_singular_values(diagonal, above)
    scale = values[0] ** 0.5 or 1.0
    found, random = np.zeros((len(matrix), 0)), np.random.default_rng(0)

    def across(z: np.ndarray) -> np.ndarray:
        for _ in range(2):
            z = z - found @ (found.T @ z)
        return z

    for value in values[: min(count, len(values))]:
        solve = _twisted_solver(diagonal / scale, above / scale, value / scale**2)
        z = across(solve(None))
        if np.linalg.norm(z) < 0.1:
            z = across(random.standard_normal(len(matrix)))
        for _ in range(3):
            z = across(solve(z))
            z /= np.linalg.norm(z)
        found = np.column_stack([found, z])
    for k in range(len(reflectors) - 1, -1, -1):
        w = reflectors[k]
        found[k + 1 :] -= 2 * np.outer(w, w @ found[k + 1 :])
    return values, found
