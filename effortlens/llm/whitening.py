"""Embedding whitening: directions of greatest variance, each scaled to variance 1.

Components become whole numbers, floor(scale * x) + shift, so that sums and deviations are exact.

1. Each task keeps the eigenvalues and eigenvectors of its rows' scatter, updated with every row.
2. These spectra are joined in groups, one eigenvector after the other, until one is left.
3. Refinement: all rows are projected on its eigenvectors, and the small covariance matrix of the
   projections is decomposed. That removes what rounding the updates have gathered.
4. The covariance of the whitened rows is summed up as well, to report how far it is from the identity.

A task holds one block of rows and one matrix, whatever the number of rows; matrices are added in
groups too, so neither a task nor Spark's driver ever holds more than ``FAN`` of them.

Defined cases: vectors that are null, empty, or hold null or non-finite components are dropped, and
so are those whose length isn't the most common one (of equally common lengths, the greatest).
Whole numbers are held within 2**52 either way. Repeated rows and ids count as often as they
occur. Directions without variance give no rows, so an empty table and equal vectors give none.
A deviation beyond 64 bits is the largest that fits. Other columns are never read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from effortlens.llm.spectrum import Spectrum
from effortlens.llm.staging import staged

COMPONENTS = 8
SCALE, SHIFT = 1024, 100_000
#: Matrices that one task adds up or joins.
FAN = 16

_MOST = 2**52
_LARGEST_LONG = 2**63 - 1
_STATE = "task long, n long, sums array<decimal(38,0)>, mean array<double>, matrix array<double>, spread array<double>"


def _state(task: int, n: int, sums: list[int], mean: np.ndarray, matrix: np.ndarray, spread: np.ndarray) -> pa.RecordBatch:
    doubles = lambda values: pa.array([np.asarray(values, float).ravel()], pa.list_(pa.float64()))
    columns = [pa.array([task], pa.int64()), pa.array([n], pa.int64()), pa.array([[Decimal(x) for x in sums]], pa.list_(pa.decimal128(38, 0)))]
    return pa.RecordBatch.from_arrays([*columns, doubles(mean), doubles(matrix), doubles(spread)], names=[c.split()[0] for c in _STATE.split(", ")])


def _together(states: DataFrame, join: Callable[[list[dict]], pa.RecordBatch]) -> dict | None:
    """The states of all tasks joined in groups of ``FAN``, level by level, into one."""
    one = lambda table: pa.Table.from_batches([join(table.sort_by("task").to_pylist())])
    states = staged(states, "task-matrices")
    while states.count() > 1:
        groups = states.groupBy(F.floor(F.col("task") / FAN))
        states = staged(groups.applyInArrow(one, _STATE), "joined-matrices")
    return next((row.asDict() for row in states.collect()), None)


class _Whitener:
    """Projects blocks of whole-numbered rows on the components."""

    def __init__(self, n: int, sums: list[int], axes: np.ndarray, variances: np.ndarray):
        self.n, self.sums, self.axes, self.variances = n, sums, axes, variances
        self.mean = np.array([s / n for s in sums])

    def project(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.mean) @ self.axes / np.sqrt(self.variances)

    def deviations(self, rows: np.ndarray) -> list[int]:
        """For each row, the sum of (n * x - sum)**2 over its dimensions."""
        far = self.n * float(np.abs(rows - self.mean).max(initial=0)) + 1
        if max(self.n * float(np.abs(rows).max(initial=0)), *map(abs, self.sums), far * far * rows.shape[1]) < _LARGEST_LONG / 2:
            off = self.n * rows.astype(np.int64) - np.array(self.sums, np.int64)
            return (off * off).sum(axis=1).tolist()
        return [min(sum((self.n * int(x) - s) ** 2 for x, s in zip(row, self.sums)), _LARGEST_LONG) for row in rows.tolist()]


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        yield batch.column("vec_id"), batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def whitened_vectors(vectors: DataFrame, components: int = COMPONENTS, scale: int = SCALE, shift: int = SHIFT) -> DataFrame:
    """One row per usable vector and component: vec_id, component (from 1, by falling variance), n (usable
    vectors), deviation (sum of (n * x - sum of x)**2), whitened (the vector's place on the component,
    in standard deviations), explained (the component's share of all variance) and identity_error (the
    largest entry of the whitened covariance less the identity)."""
    usable = "size(embedding) > 0 and forall(embedding, x -> x is not null and abs(x) < double('Infinity') and not isnan(x))"
    whole = lambda x: F.greatest(F.least(F.floor(x.cast("double") * scale).cast("double") + shift, F.lit(float(_MOST))), F.lit(-float(_MOST)))
    kept = vectors.filter(usable).select(F.col("vec_id").cast("long").alias("vec_id"), F.transform("embedding", whole).alias("x"))
    lengths = kept.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], schema)
    width = lengths["width"]
    rows = kept.filter(F.size("x") == width)

    def gathered(task_state: Callable[[Iterator[np.ndarray]], tuple]) -> DataFrame:
        """One state per task with rows; ``task`` numbers the tasks."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            from pyspark import TaskContext

            state = task_state(block for _, block in _blocks(batches, width))
            if state[0]:
                yield _state(TaskContext.get().partitionId(), *state)

        return rows.mapInArrow(run, _STATE)

    def spectrum(blocks: Iterator[np.ndarray]) -> tuple:
        seen, sums = Spectrum.empty(width), [0] * width
        for block in blocks:
            for first in range(0, len(block), 1024):
                part = block[first : first + 1024].astype(np.int64)
                sums = [a + b for a, b in zip(sums, part.sum(axis=0).tolist())]
            for row in block:
                seen.add(row)
        return seen.count, sums, seen.mean, seen.vectors, seen.values

    def join_spectra(states: list[dict]) -> pa.RecordBatch:
        spectra = [Spectrum(s["n"], np.array(s["mean"]), np.array(s["spread"]), np.array(s["matrix"]).reshape(width, width)) for s in states]
        for other in spectra[1:]:
            spectra[0].join(other)
        seen, sums = spectra[0], [sum(map(int, s)) for s in zip(*(s["sums"] for s in states))]
        return _state(states[0]["task"] // FAN, seen.count, sums, seen.mean, seen.vectors, seen.values)

    def add(states: list[dict]) -> pa.RecordBatch:
        matrix, mean = (sum(np.array(s[c]) for s in states) for c in ("matrix", "mean"))
        return _state(states[0]["task"] // FAN, sum(s["n"] for s in states), [], mean, matrix, np.zeros(0))

    def covariance(whitener: _Whitener) -> np.ndarray:
        """The covariance of all rows as the whitener projects them."""

        def products(blocks: Iterator[np.ndarray]) -> tuple:
            n, size = 0, whitener.axes.shape[1]
            total, matrix = np.zeros(size), np.zeros((size, size))
            for block in blocks:
                projected = whitener.project(block)
                n, total, matrix = n + len(block), total + projected.sum(axis=0), matrix + projected.T @ projected
            return n, [], total, matrix, np.zeros(0)

        state = _together(gathered(products), add)
        mean = np.array(state["mean"]) / state["n"]
        return np.array(state["matrix"]).reshape(len(mean), -1) / state["n"] - np.outer(mean, mean)

    found = _together(gathered(spectrum), join_spectra)
    sums, basis = [int(s) for s in found["sums"]], np.array(found["matrix"]).reshape(width, width)
    variances, turn = np.linalg.eigh(covariance(_Whitener(found["n"], sums, basis, np.ones(width))))
    variances, axes = variances[::-1], (basis @ turn)[:, ::-1]
    # Rounding leaves a little variance in directions that have none.
    number = min(components, int((variances > 1e-12 * max(variances[0], 0)).sum()))
    if not number:
        return vectors.sparkSession.createDataFrame([], schema)
    explained = variances[:number] / variances.sum()
    whitener = _Whitener(found["n"], sums, axes[:, :number], variances[:number])
    error = float(np.abs(covariance(whitener) - np.eye(number)).max())

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, block in _blocks(batches, width):
            size = len(block) * number
            columns = [
                ids.take(pa.array(np.repeat(np.arange(len(block)), number))),
                pa.array(np.tile(np.arange(1, number + 1, dtype=np.int32), len(block))),
                pa.array(np.full(size, whitener.n)),
                pa.array(np.repeat(np.array(whitener.deviations(block), np.int64), number)),
                pa.array(whitener.project(block).ravel()),
                pa.array(np.tile(explained, len(block))),
                pa.array(np.full(size, error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in schema.split(", ")])

    return rows.mapInArrow(whiten, schema)
