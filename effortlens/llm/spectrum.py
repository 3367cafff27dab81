"""Eigenvalues and eigenvectors of a scatter matrix, kept up row by row.

The scatter of rows about their mean grows by a multiple of one outer product with each row. The
new eigenvalues are the roots of a secular equation between the old ones, and the new
eigenvectors follow from them, so no matrix is decomposed anew. Two spectra are joined in the same
way, one eigenvector after the other.
"""

from __future__ import annotations

import numpy as np

_EPSILON = np.finfo(float).eps
_MOST_STEPS = 80


def _roots(poles: np.ndarray, weights: np.ndarray, factor: float) -> tuple[np.ndarray, np.ndarray]:
    """Roots of 1 / factor + sum(weights / (poles - x)), one above each pole; and all poles less each root.

    Each root is found as a distance from its nearer pole, so close ones keep their digits.
    """
    n = len(poles)
    index = np.arange(n)
    gap = np.append(np.diff(poles), factor * weights.sum())
    apart = poles[None, :] - poles[:, None]
    half = 1 / factor + (weights / (apart - gap[:, None] / 2)).sum(axis=1)
    above = (half < 0) & (index < n - 1)
    origin = index + above
    apart = apart[origin]
    low, high = np.where(above, -gap / 2, 0), np.where(above, 0, np.where(half < 0, gap, gap / 2))
    x = (low + high) / 2
    below = index[None, :] <= index[:, None]
    following = np.minimum(index + 1, n - 1)
    for _ in range(_MOST_STEPS):
        distance = apart - x[:, None]
        terms = weights / distance
        value = 1 / factor + terms.sum(axis=1)
        slopes = terms / distance
        slope, slope_below = slopes.sum(axis=1), (slopes * below).sum(axis=1)
        low, high = np.where(value < 0, x, low), np.where(value < 0, high, x)
        # The next guess is the root of a function with the two poles around it and the same slopes.
        first, second = distance[index, index], distance[index, following]
        c = value - first * slope_below - second * (slope - slope_below)
        a = (first + second) * value - first * second * slope
        b = first * second * value
        square = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
        with np.errstate(divide="ignore", invalid="ignore"):
            step = np.where(a <= 0, (a - square) / (2 * c), 2 * b / (a + square))
        # Above the last pole there is but one.
        step[-1] = first[-1] + first[-1] ** 2 * slope[-1] / (value[-1] - first[-1] * slope[-1])
        new = x + step
        new = np.where((new > low) & (new < high), new, (low + high) / 2)
        moved = np.abs(new - x) > 16 * _EPSILON * np.abs(new)
        # A value that is all rounding error can't be bettered.
        moved &= np.abs(value) > 8 * _EPSILON * (1 / factor + np.abs(terms).sum(axis=1))
        x = np.where(moved, new, x)
        if not moved.any():
            break
    return poles[origin] + x, apart - x[:, None]


def add_outer_product(values: np.ndarray, vectors: np.ndarray, factor: float, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ascending eigenvalues, and eigenvectors in columns, after adding ``factor`` times row x row."""
    part = vectors.T @ row
    length = float(np.sqrt(part @ part))
    if factor * length <= 0:
        return values, vectors
    tolerance = 8 * _EPSILON * max(float(values[-1]), factor * length * length)
    # Deflation: of equal eigenvalues only one direction changes, and none that the row hardly meets.
    edges = np.flatnonzero(np.diff(values) > tolerance) + 1
    if len(edges) < len(values) - 1:
        vectors = vectors.copy()
        for first, stop in zip(np.append(0, edges), np.append(edges, len(values))):
            if stop - first > 1:
                turned = part[first:stop].copy()
                size = np.copysign(np.sqrt(turned @ turned), turned[-1])
                turned[-1] += size
                if size:
                    group = vectors[:, first:stop]
                    group -= np.outer(group @ turned, turned * (2 / (turned @ turned)))
                part[first:stop] = 0
                part[stop - 1] = -size
    active = np.flatnonzero(np.abs(part) * factor * length > tolerance)
    poles, part = values[active], part[active]
    found, distance = _roots(poles, part * part, factor)
    # The row for which these roots are exact gives eigenvectors at right angles.
    between = poles[:, None] - poles[None, :]
    np.fill_diagonal(between, 1)
    exact = np.copysign(np.sqrt(np.abs(np.prod(distance / between, axis=0))), part)
    turn = exact / distance
    turn /= np.sqrt((turn * turn).sum(axis=1))[:, None]
    values, changed = values.copy(), vectors.copy()
    values[active], changed[:, active] = found, vectors[:, active] @ turn.T
    order = np.argsort(values, kind="stable")
    return values[order], changed[:, order]


class Spectrum:
    """Number and mean of the rows seen, and the eigenvalues and eigenvectors of their scatter."""

    def __init__(self, count: int, mean: np.ndarray, values: np.ndarray, vectors: np.ndarray):
        self.count, self.mean, self.values, self.vectors = count, mean, values, vectors

    @classmethod
    def empty(cls, width: int) -> Spectrum:
        return cls(0, np.zeros(width), np.zeros(width), np.eye(width))

    def add(self, row: np.ndarray) -> None:
        off = row - self.mean
        self.values, self.vectors = add_outer_product(self.values, self.vectors, self.count / (self.count + 1), off)
        self.count += 1
        self.mean = self.mean + off / self.count

    def join(self, other: Spectrum) -> None:
        """Take in all rows that ``other`` has seen."""
        if not other.count:
            return
        total, off = self.count + other.count, other.mean - self.mean
        for value, vector in zip(other.values, other.vectors.T):
            self.values, self.vectors = add_outer_product(self.values, self.vectors, float(value), vector)
        self.values, self.vectors = add_outer_product(self.values, self.vectors, self.count * other.count / total, off)
        self.mean = self.mean + off * (other.count / total)
        self.count = total
