"""Sums of RBF kernel terms that skip what is too small to change them."""

from __future__ import annotations

import numpy as np

#: ``exp(-x)`` is below 2e-28 from here on, so that even millions of such terms are lost in rounding.
VANISHES = 64.0
_TILE = 256
#: Rows and vectors are split into distant parts if more than so many pairs for each would be compared otherwise.
_PAIRS = 10


def distant_parts(x: np.ndarray, reach: float) -> np.ndarray:
    """A part number per row, so that rows of different parts differ by more than ``reach`` in some feature."""
    part, parts, settled = np.zeros(len(x), dtype=np.int64), 1, 0
    while settled < x.shape[1]:
        for v in x.T:
            order = np.lexsort((v, part))
            cut = (np.diff(part[order]) > 0) | (np.diff(v[order]) > reach)
            part[order] = np.concatenate(([0], np.cumsum(cut)))
            found = int(cut.sum()) + 1
            settled, parts = (settled + 1 if found == parts else 0), found
            if settled == x.shape[1]:
                break
    return part


def _has_near(a: np.ndarray, b: np.ndarray, reach: float) -> np.ndarray:
    """Which values of ``a`` have one of ``b`` within ``reach``."""
    b = np.sort(b)
    return np.searchsorted(b, a + reach, side="right") > np.searchsorted(b, a - reach)


def _shared_parts(x: np.ndarray, vectors: np.ndarray, reach: float) -> list[tuple[np.ndarray, np.ndarray]]:
    """Places of rows and of vectors that may lie within ``reach`` of each other, by part."""
    rows, own = np.arange(len(x)), np.arange(len(vectors))
    for k in range(x.shape[1]):
        own = own[_has_near(vectors[own, k], x[rows, k], reach)]
        rows = rows[_has_near(x[rows, k], vectors[own, k], reach)]
    part = distant_parts(np.concatenate((x[rows], vectors[own])), reach)
    of_row, of_vector = part[: len(rows)], part[len(rows) :]
    by_row, by_vector = np.argsort(of_row, kind="stable"), np.argsort(of_vector, kind="stable")
    both = np.intersect1d(of_row, of_vector)
    cuts = [np.searchsorted(v[by], both, side=side) for v, by in ((of_row, by_row), (of_vector, by_vector)) for side in ("left", "right")]
    return [(rows[by_row[a:b]], own[by_vector[c:d]]) for a, b, c, d in zip(*cuts)]


def kernel_sums(x: np.ndarray, vectors: np.ndarray, coef: np.ndarray, gamma: float) -> np.ndarray:
    """``sum(coef * exp(-gamma * ||row - vector||^2))`` for every row of ``x``.

    A vector that lies too far away in one feature alone adds nothing, so
    rows and vectors are sorted by the feature that tells most pairs apart, and
    only vectors within reach are compared. On unscaled readings that leaves few of them.
    """
    out = np.zeros(len(x))
    if not len(x) or not len(vectors):
        return out
    reach = np.sqrt(VANISHES / gamma) if gamma > 0 else np.inf
    columns = [np.sort(v) for v in vectors.T]
    near = [(np.searchsorted(v, c + reach, side="right") - np.searchsorted(v, c - reach)).sum() for v, c in zip(columns, x.T)]
    k = int(np.argmin(near))
    if near[k] > _PAIRS * (len(x) + len(vectors)):
        parts = _shared_parts(x, vectors, reach)
        if sum(len(rows) * len(own) for rows, own in parts) < near[k] / 2:
            for rows, own in parts:
                out[rows] = kernel_sums(x[rows], vectors[own], coef[own], gamma)
            return out
    by_row, by_vector = np.argsort(x[:, k], kind="stable"), np.argsort(vectors[:, k], kind="stable")
    vectors, coef = np.ascontiguousarray(vectors[by_vector].T), coef[by_vector]
    for i in range(0, len(x), _TILE):
        rows = by_row[i : i + _TILE]
        a = np.searchsorted(vectors[k], x[rows[0], k] - reach)
        b = np.searchsorted(vectors[k], x[rows[-1], k] + reach, side="right")
        for s in range(a, b, 4096):
            e = min(b, s + 4096)
            distance = np.zeros((len(rows), e - s))
            for feature, v in zip(x[rows].T, vectors[:, s:e]):
                distance += (feature[:, None] - v) ** 2
            out[rows] += np.exp(-gamma * distance) @ coef[s:e]
    return out
