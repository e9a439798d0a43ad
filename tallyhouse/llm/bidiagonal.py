"""Singular values and right singular vectors of a square matrix, by way of its bidiagonal form.

The quotient-difference steps used here keep small singular values as
accurate as large ones, which an eigenvalue solver on the matrix of
products would not.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps
_TINY = np.finfo(float).tiny
#: Squared singular values closer than this, relative to the larger, have their vectors found together.
_CLOSE = 1e-8


def bidiagonalised(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(diagonal, above, right)``: the upper bidiagonal form of ``matrix`` and its right-hand rotations.

    ``matrix @ right`` equals an orthogonal matrix times the bidiagonal one.
    """
    a, size = matrix.astype(float), len(matrix)
    right = np.eye(size)
    for k in range(size):
        mirror = _mirror(a[k:, k])
        a[k:, k:] -= np.outer(mirror, mirror @ a[k:, k:])
        if k + 2 < size:
            mirror = _mirror(a[k, k + 1 :])
            a[k:, k + 1 :] -= np.outer(a[k:, k + 1 :] @ mirror, mirror)
            right[:, k + 1 :] -= np.outer(right[:, k + 1 :] @ mirror, mirror)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _mirror(column: np.ndarray) -> np.ndarray:
    """``v`` such that ``I - v v'`` turns ``column`` onto its first axis (zeros if there is nothing to turn)."""
    scale = np.abs(column).max()
    if scale == 0 or not column[1:].any():
        return np.zeros_like(column)
    v = column / scale
    v[0] += np.copysign(np.linalg.norm(v), v[0])
    return v * (np.sqrt(2) / np.linalg.norm(v))


def _shifted_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], int]:
    """One differential qd transform of ``(q, e)`` with a shift, and where it turned negative (-1: nowhere)."""
    new_q, new_e, d = [], [], q[0] - shift
    for k in range(len(e)):
        if d < 0:
            return new_q, [d], k
        total = d + e[k]
        ratio = q[k + 1] / total if total > 0 else 1.0
        new_q.append(total)
        new_e.append(e[k] * ratio)
        d = d * ratio - shift
    new_q.append(d)
    return new_q, new_e if d >= 0 else [d], -1 if d >= 0 else len(e)


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of the singular values of a bidiagonal matrix, largest first, by shifted qd steps (dqds).

    Shifts stay below the smallest value; a step that shows one was too
    large is undone and tried with a smaller one.
    """
    scale = max(np.abs(diagonal).max(initial=0), np.abs(above).max(initial=0))
    if scale == 0:
        return np.zeros(len(diagonal))
    q, e = ((diagonal / scale) ** 2).tolist(), ((above / scale) ** 2).tolist()
    found, taken = [], 0.0
    while q:
        if len(q) == 1 or e[-1] <= _EPS**2 * (taken + q[-1]) or e[-1] < _TINY:
            found.append(taken + q.pop())
            e = e[: len(q) - 1] if q else []
            continue
        # The smaller eigenvalue of the last two rows is close to the smallest of all.
        half = (q[-2] + e[-1] + q[-1]) / 2
        product = q[-2] * q[-1]
        shift = product / (half + max(half * half - product, 0.0) ** 0.5)
        shift = 0.0 if shift < _EPS * taken else shift
        for _ in range(4):
            new_q, new_e, negative = _shifted_step(q, e, shift)
            if negative < 0:
                break
            # A failure in the last place tells how far the shift was too large.
            late = shift + new_e[0] if negative == len(q) - 1 else 0.0
            shift = late * (1 - 4 * _EPS) if late > 0 else shift / 4
        else:
            shift = 0.0
            new_q, new_e, _ = _shifted_step(q, e, shift)
        q, e, taken = new_q, new_e, taken + shift
    return np.sort(np.array(found))[::-1] * scale**2


def _twisted_vector(diagonal: np.ndarray, above: np.ndarray, value: float) -> np.ndarray:
    """The unit eigenvector of B'B for an eigenvalue, from factorisations that meet where they agree best."""
    size, safe = len(diagonal), lambda x: x if abs(x) > _TINY else _TINY
    squares = np.maximum(diagonal**2, _TINY)
    low = above * diagonal[:-1] / squares[:-1]
    down, up = np.zeros(size), np.zeros(size)
    from_top, from_end = np.empty(size), np.empty(size)
    s = -value
    for k in range(size - 1):
        from_top[k] = s
        pivot = safe(s + squares[k])
        down[k] = squares[k] * low[k] / pivot
        s = down[k] * low[k] * s - value
    from_top[-1] = s
    p = squares[-1] - value
    for k in reversed(range(size - 1)):
        from_end[k + 1] = p
        ratio = squares[k] / safe(squares[k] * low[k] ** 2 + p)
        up[k] = low[k] * ratio
        p = p * ratio - value
    from_end[0] = p
    twist = int(np.abs(from_top + from_end + value).argmin())
    vector = np.zeros(size)
    vector[twist] = 1
    for k in reversed(range(twist)):
        vector[k] = -down[k] * vector[k + 1]
    for k in range(twist, size - 1):
        vector[k + 1] = -up[k] * vector[k]
    return vector / np.linalg.norm(vector)


def _close_vectors(form: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Orthonormal vectors for ``values`` that nearly coincide: inverse iteration on all of them at once."""
    at = values.mean() * (1 + 8 * _EPS) + _TINY
    block = np.random.default_rng(0).standard_normal((len(form), len(values)))
    for _ in range(4):
        block = np.linalg.qr(np.linalg.solve(form.T @ form - at * np.eye(len(form)), block))[0]
    return block @ np.linalg.svd(form @ block)[2].T


def right_singular(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """All squared singular values of a square ``matrix``, largest first, and the first ``count`` right vectors.

    Vectors are columns.  Values of zero (below rounding) get no vector.
    """
    diagonal, above, right = bidiagonalised(matrix)
    values = squared_singular_values(diagonal, above)
    full = int((values > (len(values) * _EPS) ** 2 * values.max(initial=0)).sum())
    form, vectors, at = np.diag(diagonal) + np.diag(above, 1), [], 0
    while at < min(count, full):
        end = at + 1
        while end < full and values[end - 1] - values[end] <= _CLOSE * values[end - 1]:
            end += 1
        if end == at + 1:
            vectors.append(_twisted_vector(diagonal, above, values[at])[:, None])
        else:
            vectors.append(_close_vectors(form, values[at:end]))
        at = end
    found = np.concatenate(vectors, axis=1) if vectors else np.zeros((len(matrix), 0))
    return values, right @ found[:, :count]
