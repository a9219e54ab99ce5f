"""Leading singular vectors of a small matrix by Householder steps, dqds and twisted factorisations."""

from __future__ import annotations

import numpy as np

#: Squared relative size below which an off-diagonal entry is zero.
NEGLIGIBLE = 1e-32


def _reflector(x: np.ndarray) -> np.ndarray:
    """The unit vector ``v`` for which ``x - 2 v (v.x)`` has only a first entry."""
    v = x.copy()
    v[0] += np.copysign(np.linalg.norm(x), x[0])
    length = np.linalg.norm(v)
    return v / length if length else v


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and upper diagonal of ``U' matrix V``, and the orthogonal ``V``."""
    work, right = matrix.astype(np.float64), np.eye(matrix.shape[1])
    for i in range(len(work)):
        v = _reflector(work[i:, i])
        work[i:, i:] -= 2 * np.outer(v, v @ work[i:, i:])
        if i + 2 < len(work):
            v = _reflector(work[i, i + 1:])
            work[i:, i + 1:] -= 2 * np.outer(work[i:, i + 1:] @ v, v)
            right[:, i + 1:] -= 2 * np.outer(right[:, i + 1:] @ v, v)
    return np.diag(work).copy(), np.diag(work, 1).copy(), right


def _step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float] | None:
    """One quotient-difference step, with the sum of 1/d; None if the shift was too large."""
    d, total, new_q, new_e = q[0] - shift, 0.0, [], []
    for i, x in enumerate(e):
        if not d > 0:
            return None
        total += 1 / d
        new_q.append(d + x)
        ratio = q[i + 1] / new_q[-1]
        new_e.append(x * ratio)
        d = d * ratio - shift
    if not d > 0:
        return None
    return [*new_q, d], new_e, total + 1 / d


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squares of a bidiagonal matrix's singular values, greatest first, each to high relative accuracy.

    The shift never passes the smallest square left, as the sum of 1/d after a
    step without shift is that of all inverse squares.  The matrix is split
    where an off-diagonal entry vanishes.
    """
    squares = diagonal.astype(np.float64) ** 2
    floor = max(float(squares.max(initial=0)), float((upper ** 2).max(initial=0)))
    if not floor:
        return np.zeros(len(diagonal))
    parts = [(np.maximum(squares, floor * 1e-60).tolist(), (upper ** 2).tolist(), 0.0)]
    found = []
    while parts:
        q, e, shift = parts.pop()
        cut = next((i for i, x in enumerate(e) if x <= NEGLIGIBLE * (shift + min(q[i], q[i + 1]))), None)
        if cut is not None:
            parts += [(q[:cut + 1], e[:cut], shift), (q[cut + 1:], e[cut + 1:], shift)]
        elif not e:
            found.append(shift + q[0])
        else:
            q, e, total = _step(q, e, 0.0)
            step = (1 - 1e-10) / total
            moved = _step(q, e, step) if step > 1e-17 * shift else None
            parts.append((*moved[:2], shift + step) if moved else (q, e, shift))
    return np.sort(np.array(found))[::-1]


def _twisted(diagonal: np.ndarray, off: np.ndarray, value: float) -> np.ndarray:
    """Eigenvector of a symmetric tridiagonal matrix, from factorisations that meet where it is greatest."""
    size, tiny = len(diagonal), np.finfo(float).eps ** 2 * (np.abs(diagonal).max() + 1e-300)
    down, up = diagonal - value, diagonal - value
    for i in range(1, size):
        down[i - 1] = down[i - 1] or tiny
        down[i] -= off[i - 1] ** 2 / down[i - 1]
    for i in range(size - 2, -1, -1):
        up[i + 1] = up[i + 1] or tiny
        up[i] -= off[i] ** 2 / up[i + 1]
    twist = int(np.argmin(np.abs(down + up - (diagonal - value))))
    z = np.zeros(size)
    z[twist] = 1
    for i in range(twist - 1, -1, -1):
        z[i] = -off[i] * z[i + 1] / down[i]
    for i in range(twist + 1, size):
        z[i] = -off[i - 1] * z[i - 1] / up[i]
    return z / np.linalg.norm(z)


def right_singular_vectors(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` greatest squared singular values of a square matrix, and their right vectors as columns.

    Values that are zero but for rounding are left out.  Each vector's largest
    entry is positive.
    """
    diagonal, upper, right = bidiagonal(matrix)
    values = squared_singular_values(diagonal, upper)
    values = values[:count][values[:count] > values[:1].sum() * len(matrix) * np.finfo(float).eps]
    main = diagonal ** 2 + np.concatenate([[0], upper ** 2])
    off = diagonal[:-1] * upper
    full = np.diag(main) + np.diag(off, 1) + np.diag(off, -1)
    found = np.zeros((len(matrix), 0))
    random = np.random.default_rng(3)
    for value in values:
        z = _twisted(main, off, value)
        # Values that are almost equal can give almost the same vector twice.
        for _ in range(4):
            if found.size and np.abs(found.T @ z).max() > 1e-14:
                rest = z - found @ (found.T @ z)
                if np.linalg.norm(rest) < 0.1:
                    rest = random.normal(size=len(z))
                    rest -= found @ (found.T @ rest)
                    rest = np.linalg.solve(full - value * (1 + 1e-14) * np.eye(len(z)), rest)
                    rest -= found @ (found.T @ rest)
                z = rest / np.linalg.norm(rest)
        found = np.hstack([found, z[:, None]])
    vectors = right @ found
    signs = np.sign(vectors[np.abs(vectors).argmax(0), np.arange(len(values))]) if len(values) else 1
    return values, vectors * signs
