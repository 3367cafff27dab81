"""Periodic runs: stretches of a text that repeat the same few words again and again.

A run is a stretch of words that equal the words ``q`` places before them, ``q`` being its smallest
period, that is at least ``max(MIN_LENGTH, 4 * q)`` words long and can't be extended either way.

Periods below ``FIRST_SCALE`` are found by comparing each word with the one ``q`` places on. All
others are found at scales 4, 8, 16...: at scale ``s`` a hash of each stretch of ``s`` words selects
positions, so that a position depends only on the ``2 * s`` words from it, and every stretch of
``s`` positions has a selected one unless the text repeats with a period of at most ``s / 4`` there.
In a run of period ``s`` to ``2 * s - 1``, a selected position and the next one with the same words
after it are one period apart. Such pairs propose the period, and comparing words settles it. The
highly periodic regions left out are runs that smaller scales have found.

So the work grows with the length of the text, not with its square. Texts are handled in blocks, a very
long one as a block of its own.

Defined cases: a null text has no words. Repeated rows are texts of their own, each with a row. An
empty table gives no rows. Other columns are never read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from effortlens.llm.byte_text import byte_hashes, mixed, text_blocks

MIN_LENGTH, MIN_REPEATS = 6, 4
FIRST_SCALE = 4

_NEVER = np.uint64(2**64 - 1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _stretches(same: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of all stretches of at least ``least`` true values."""
    edges = np.flatnonzero(np.diff(same.view(np.int8), prepend=0, append=0))
    starts, ends = edges[::2], edges[1::2]
    long = ends - starts >= least
    return starts[long], ends[long]


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values, from the least of blocks' heads and tails."""
    n = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, _NEVER)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    heads = np.minimum.accumulate(blocks, axis=1).ravel()
    tails = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(tails[:n], heads[width - 1 : width - 1 + n])


def _extended(words: np.ndarray, start: int, end: int, period: int) -> tuple[int, int]:
    """The longest stretch around [start, end) in which words ``period`` apart are the same."""
    step = 64
    while end < len(words):
        part = words[end : end + step]
        differ = np.flatnonzero(part != words[end - period : end - period + len(part)])
        if len(differ):
            end += int(differ[0])
            break
        end, step = end + len(part), 2 * step
    step = 64
    while start > 0:
        first = max(0, start - step)
        differ = np.flatnonzero(words[first:start] != words[first + period : start + period])
        if len(differ):
            start = first + int(differ[-1]) + 1
            break
        start, step = first, 2 * step
    return start, end


def _is_smallest(words: np.ndarray, start: int, period: int) -> bool:
    """Whether no shorter piece makes up the ``period`` words from ``start``, which come twice or more."""
    root = words[start : start + 2 * period]
    shorter = (d for d in range(1, period // 2 + 1) if period % d == 0)
    return not any((root[:period] == root[d : d + period]).all() for d in shorter)


def periodic_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """All runs of a sequence of word hashes, as rows (start, length, period) by start, then period.

    ``longest`` bounds the length of a run: that of the longest text in the sequence.
    """
    runs: list[tuple[int, int, int]] = []
    for period in range(1, min(FIRST_SCALE, longest // MIN_REPEATS + 1)):
        starts, ends = _stretches(words[:-period] == words[period:], max(MIN_LENGTH, MIN_REPEATS * period) - period)
        runs += [(a, b + period - a, period) for a, b in zip(starts.tolist(), ends.tolist()) if _is_smallest(words, a, period)]
    # Hashes of all stretches of 1, 2, 4... words.
    stretches, scale = words, 1
    while MIN_REPEATS * scale <= longest:
        if scale >= FIRST_SCALE:
            runs += _runs_at(words, stretches, scale, runs)
        stretches = mixed(stretches[:-scale] * _STEP ^ mixed(stretches[scale:] + _STEP))
        scale *= 2
    return np.array(sorted(runs, key=lambda run: (run[0], run[2])), np.int64).reshape(-1, 3)


def _runs_at(words: np.ndarray, stretches: np.ndarray, scale: int, known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Runs whose period is at least ``scale`` and less than twice that."""
    ranks = mixed(stretches)
    for start, length, period in known:
        if MIN_REPEATS * period <= scale <= length:
            ranks[start : start + length - scale + 1] = _NEVER
    lowest = _lowest(ranks, scale + 1)
    chosen = np.flatnonzero((lowest != _NEVER) & ((lowest == ranks[: len(lowest)]) | (lowest == ranks[scale:])))
    # Both halves of the words after a position are known by their hash.
    after = mixed(stretches[chosen] * _STEP ^ mixed(stretches[chosen + scale] + _STEP))
    order = np.argsort(after, kind="stable")
    gaps = np.diff(chosen[order])
    pairs = np.flatnonzero((np.diff(after[order].view(np.int64)) == 0) & (gaps >= scale) & (gaps < 2 * scale))
    found, reached = [], {}
    for start, period in sorted(zip(chosen[order][pairs].tolist(), gaps[pairs].tolist())):
        if start < reached.get(period, 0):
            continue
        first, end = _extended(words, start, start + period, period)
        reached[period] = end - period
        if end - first >= MIN_REPEATS * period and _is_smallest(words, first, period):
            found.append((first, end - first, period))
    return found


_RESULT = (
    "doc_id long, n_words long, n_runs long, start long, length long, period long, exponent_milli long, "
    "runs array<struct<start:long,length:long,period:long>>, collapsed string"
)


def _block_runs(hashes: np.ndarray, first_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of all texts of a block, with places in the block's words, and the text of each run."""
    counts = np.diff(first_word)
    # A mark of its own between two texts keeps runs inside them.
    at = first_word[:-1] + np.arange(len(counts))
    words = np.empty(len(hashes) + len(counts), np.uint64)
    marks = np.zeros(len(words), bool)
    marks[at] = True
    words[marks], words[~marks] = mixed(np.arange(len(counts), dtype=np.uint64)), hashes
    runs = periodic_runs(words, int(counts.max(initial=0)))
    text = np.searchsorted(at, runs[:, 0], "right") - 1
    runs[:, 0] -= text + 1
    return runs, text


def find_runs(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, n_runs, the longest run (start, length, period and its length
    in thousandths of the period; of equally long ones the first, then the shorter period), all ``runs``
    by start and period, and ``collapsed``, the text's words less those that runs repeat."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_blocks(batch.column("text")):
                starts, ends, first_word = texts.words()
                runs, text = _block_runs(byte_hashes(texts.data, starts, ends), first_word)
                cover = np.zeros(len(starts) + 1, np.int64)
                np.add.at(cover, runs[:, 0] + runs[:, 2], 1)
                np.subtract.at(cover, runs[:, 0] + runs[:, 1], 1)
                kept = np.cumsum(cover[:-1]) == 0
                bounds = np.searchsorted(text, np.arange(len(texts) + 1))
                rows = []
                for i in range(len(texts)):
                    a, b = int(first_word[i]), int(first_word[i + 1])
                    own = [(s - a, n, q) for s, n, q in runs[bounds[i] : bounds[i + 1]].tolist()]
                    words = texts.bytes_of(i).split()
                    best = min(own, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
                    milli = 1000 * best[1] // best[2] if own else None
                    collapsed = b" ".join(compress(words, kept[a:b]) if own else words).decode("utf-8", "replace")
                    rows.append((b - a, len(own), *best, milli, [dict(zip(("start", "length", "period"), r)) for r in own], collapsed))
                long, runs_type = pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), [long] * 6 + [runs_type, pa.string()])]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, len(texts)), *columns], names=["doc_id", "n_words", "n_runs", "start", "length", "period", "exponent_milli", "runs", "collapsed"])

    columns = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return columns.mapInArrow(run, _RESULT)


def run_digests(documents: DataFrame) -> DataFrame:
    """As ``find_runs``, with SHA-256 digests in place of all runs (a line start,length,period for each) and
    of the collapsed text."""
    lines = "concat_ws('', transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')))"
    return find_runs(documents).select(
        "doc_id", "n_runs", "start", "length", "period", "exponent_milli", F.sha2(F.expr(lines), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")
    )
