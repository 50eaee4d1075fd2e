"""Singular values and right singular vectors of a small matrix, by qd transforms."""

from __future__ import annotations

import math

import numpy as np

EPS = np.finfo(float).eps


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Reduce a square matrix to upper bidiagonal form by Householder reflections.

    Returns the diagonal, the entries above it, and the reflections from the right, in order;
    reflection ``v`` acts on the last ``len(v)`` coordinates.
    """
    a = np.array(matrix, dtype=float)
    n = len(a)
    right = []

    def reflection(x: np.ndarray) -> np.ndarray:
        v = x.copy()
        v[0] += math.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(v)
        return v / size if size else v

    for k in range(n - 1):
        v = reflection(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        v = reflection(a[k, k + 1 :])
        a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
        right.append(v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _sweep(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float, float] | None:
    """One differential qd transform with shift; None if the shift is above the smallest value.

    Also gives the smallest intermediate value and the sum of their reciprocals. Without a
    shift, the reciprocal of that sum bounds the smallest squared singular value from below.
    """
    d = q[0] - shift
    new_q, new_e, smallest, reciprocals = [], [], d, 0.0
    for k, above in enumerate(e):
        if d < 0:
            return None
        reciprocals += 1 / d if d else math.inf
        total = d + above
        new_q.append(total)
        if total:
            ratio = q[k + 1] / total
            new_e.append(above * ratio)
            d = d * ratio - shift
        else:  # the matrix falls apart here
            new_e.append(0.0)
            d = q[k + 1] - shift
        smallest = min(smallest, d)
    if d < 0:
        return None
    reciprocals += 1 / d if d else math.inf
    return [*new_q, d], new_e, smallest, reciprocals


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """All squared singular values of an upper bidiagonal matrix, largest first.

    Differential qd sweeps with shifts that stay below the smallest value, so no digits
    cancel and small values are as accurate as large ones. Values leave at the lower end,
    smallest first; the shifts so far are added back.
    """
    scale = max(np.abs(diagonal).max(initial=0.0), np.abs(above).max(initial=0.0))
    if not scale:
        return np.zeros(len(diagonal))
    q, e = ((diagonal / scale) ** 2).tolist(), ((above / scale) ** 2).tolist()
    found, shifted = [], 0.0
    while q:
        while e and e[-1] > EPS * EPS * (q[-1] + shifted) and e[-1] > EPS**4:
            q, e, _, reciprocals = _sweep(q, e, 0.0)
            shift = (1 - 4 * EPS * len(q)) / reciprocals
            moved = _sweep(q, e, shift) if shift > EPS * shifted else None
            if moved:
                q, e = moved[:2]
                shifted += shift
        found.append(q.pop() + shifted)
        e = e[:-1]
    return np.sort(found)[::-1] * scale * scale


def _twisted(diagonal: np.ndarray, above: np.ndarray, value: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Factors of ``B'B - value`` from the top and from the bottom, and where they meet best.

    Returns the multipliers downwards and upwards, and the twist elements: the smaller one is
    in size, the closer the vector that starts there is to an eigenvector.
    """
    tiny = EPS * EPS * max(value, np.square(diagonal).max())
    d = np.where(diagonal == 0, math.sqrt(tiny), diagonal)
    apart = above * above <= tiny  # the matrix falls apart there
    n = len(d)
    down, up = np.zeros(max(n - 1, 0)), np.zeros(max(n - 1, 0))
    s, p = np.empty(n), np.empty(n)
    s[0] = -value
    for i in range(n - 1):
        if apart[i]:
            s[i + 1] = -value
            continue
        pivot = s[i] + d[i] ** 2 or tiny
        down[i] = d[i] * above[i] / pivot
        s[i + 1] = down[i] * (above[i] / d[i]) * s[i] - value
    p[-1] = d[-1] ** 2 - value
    for i in range(n - 2, -1, -1):
        if apart[i]:
            p[i] = d[i] ** 2 - value
            continue
        pivot = above[i] ** 2 + p[i + 1] or tiny
        up[i] = d[i] * above[i] / pivot
        p[i] = p[i + 1] * d[i] ** 2 / pivot - value
    return down, up, s + p + value


def _vector(down: np.ndarray, up: np.ndarray, twist: int) -> np.ndarray:
    z = np.zeros(len(down) + 1)
    z[twist] = 1.0
    for i in range(twist - 1, -1, -1):
        z[i] = -down[i] * z[i + 1]
    for i in range(twist, len(down)):
        z[i + 1] = -up[i] * z[i]
    return z / np.linalg.norm(z)


def right_singular_vectors(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """All squared singular values, and the right singular vectors of the ``count`` largest.

    Vectors come from twisted factorisations of the bidiagonal form. Where values lie so
    close together that their vectors aren't told apart, further twists give further
    directions of the same space, made orthogonal to those before. Vectors are columns.
    """
    diagonal, above, reflections = bidiagonal(matrix)
    values = squared_singular_values(diagonal, above)
    vectors = np.eye(len(values), min(count, len(values)))
    if not values[0]:
        return values, vectors
    for k in range(vectors.shape[1]):
        down, up, twists = _twisted(diagonal, above, values[k])
        near = [j for j in range(k) if values[j] - values[k] <= 1e-6 * values[0]]
        best = 0.0
        for twist in np.argsort(np.abs(twists), kind="stable").tolist():
            z = _vector(down, up, twist)
            for _ in range(2):
                z = z - vectors[:, near] @ (vectors[:, near].T @ z)
            if np.linalg.norm(z) > best:
                best = np.linalg.norm(z)
                vectors[:, k] = z / best
            if best > 0.5:
                break
    for number in range(len(reflections) - 1, -1, -1):
        v = reflections[number]
        vectors[-len(v) :] -= 2 * np.outer(v, v @ vectors[-len(v) :])
    return values, vectors
