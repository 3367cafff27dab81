"""Repeated passages: remove words that repeat a passage from earlier in the corpus.

A window is ``window`` consecutive words of one document. Every word covered by a window whose
words also start earlier (in a smaller doc_id, or earlier in the same document) is removed.

1. Documents are dealt into chunks of about ``CHUNK_BYTES``. Each chunk adds its distinct
   windows to count-min sketches, one for each slice of the hash range, and sends them as the
   Golomb-coded cells that it touched.
2. The owner of a slice merges the sketches of all chunks. Counts can only be too high. It
   answers each chunk with one bit per cell: was it touched more than once?
3. The chunk sends the windows whose cells all were. The slice's owner groups them exactly by a
   96-bit hash and tells each chunk which of them start earlier elsewhere.
4. The chunk removes the words. Repeats inside a chunk are found there.

Sketches have a fixed size for a fixed share of the windows, so their error does not depend on
the size of the corpus, and no task holds more than a chunk or a slice. A passage that a third
of the documents share counts once per chunk.

Defined cases: a null text has no words. Documents of fewer than ``window`` words lose nothing.
Rows that repeat a doc_id are ordered by text; of equal rows all but one lose their windows. A
null doc_id comes after all others.
"""

from __future__ import annotations

import hashlib
import math
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from effortlens.llm import gap_coding
from effortlens.llm.byte_text import byte_hashes, mixed, span_hashes, text_blocks

WINDOW = 20
CHUNK_BYTES = 1 << 23
#: Bytes of text per slice of the hash range, and the cells in each of a sketch's two rows.
SLICE_BYTES, CELL_BITS = 1 << 24, 23

_LAST = np.int64(2**63 - 1)
_SECOND = np.uint64(0xD6E8FEB86659FD93)


class _Chunk:
    """The words and windows of one chunk's documents, in doc_id order."""

    def __init__(self, table: pa.Table, window: int):
        self.table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        words, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for _, texts in text_blocks(self.table.column("text")):
            starts, ends, first_word = texts.words()
            words.append(byte_hashes(texts.data, starts, ends))
            counts.append(np.diff(first_word))
        self.words, self.counts = np.concatenate(words), np.concatenate(counts)
        document = np.repeat(np.arange(len(self.counts)), np.maximum(self.counts - window + 1, 0))
        first_word = np.cumsum(self.counts) - self.counts
        windows = np.maximum(self.counts - window + 1, 0)
        self.starts = np.arange(len(document)) + (first_word - (np.cumsum(windows) - windows))[document]
        self.document, self.window = document, window
        self.hashes = span_hashes(self.words, self.starts, self.starts + window)

    def distinct(self) -> np.ndarray:
        return np.unique(self.hashes)

    def second_hashes(self, at: np.ndarray) -> np.ndarray:
        """32 more bits for the windows at ``at``, independent of the first 64."""
        return (span_hashes(mixed(self.words ^ _SECOND), self.starts[at], self.starts[at] + self.window) >> np.uint64(32)).astype(np.uint32)


def _slice_bounds(hashes: np.ndarray, slices: int) -> np.ndarray:
    """Where each slice of the hash range begins among ascending ``hashes``."""
    edges = [min(-(-(i << 64) // slices), 2**64 - 1) for i in range(slices)]
    return np.append(np.searchsorted(hashes, np.array(edges, np.uint64)), len(hashes))


def _cells(hashes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For both rows of a slice's sketch: the hashes' cells, ascending, and the order that sorts them."""
    rows = []
    for salt in (np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)):
        cells = mixed(hashes ^ salt) >> np.uint64(64 - CELL_BITS)
        order = np.argsort(cells, kind="stable")
        rows.append((cells[order], order))
    return rows


def _groups(values: np.ndarray) -> list[int]:
    return np.flatnonzero(np.diff(values)).tolist()


def without_repeated_passages(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, and ``kept``, the other words joined by a blank."""
    return _removal(documents, window, "kept string", lambda words: words.decode("utf-8", "replace"))


def passage_digests(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """As ``without_repeated_passages``, with the SHA-256 of the kept words in place of the words."""
    return _removal(documents, window, "kept_sha256 string", lambda words: hashlib.sha256(words).hexdigest())


def _removal(documents: DataFrame, window: int, column: str, make) -> DataFrame:
    size = documents.agg(F.coalesce(F.sum(F.octet_length(F.col("text").cast("string"))), F.lit(0))).first()[0]
    least = documents.sparkSession.sparkContext.defaultParallelism
    chunks, slices = max(least, math.ceil(size / CHUNK_BYTES)), max(1, math.ceil(size / SLICE_BYTES))
    doc_id, text = F.col("doc_id").cast("long"), F.col("text").cast("string")
    dealt = documents.select(doc_id.alias("doc_id"), text.alias("text"), F.pmod(F.xxhash64(F.coalesce(doc_id, F.xxhash64(text))), F.lit(chunks)).alias("chunk"))

    def number(table: pa.Table) -> int:
        return table.column("chunk")[0].as_py()

    def sketch(table: pa.Table) -> pa.Table:
        hashes = _Chunk(table, window).distinct()
        bounds = _slice_bounds(hashes, slices)
        used = _groups(bounds)
        cells = [[gap_coding.encode(row) for row, _ in _cells(hashes[bounds[s] : bounds[s + 1]])] for s in used]
        return pa.table({"slice": pa.array(used, pa.int64()), "chunk": pa.array([number(table)] * len(used), pa.int64()), "cells": pa.array(cells, pa.list_(pa.binary()))})

    def merge(table: pa.Table) -> pa.Table:
        bits = []
        for row in range(2):
            lists = [gap_coding.decode(cells[row]).astype(np.int64) for cells in table.column("cells").to_pylist()]
            counts = np.zeros(1 << CELL_BITS, np.uint8)
            for cells in lists:
                once, often = np.unique(cells, return_counts=True)
                counts[once] = np.minimum(counts[once] + np.minimum(often, 2), 2)
            bits.append([np.packbits(counts[cells] > 1).tobytes() for cells in lists])
        return pa.table({"chunk": table.column("chunk"), "slice": table.column("slice"), "bits": pa.array(list(zip(*bits)), pa.list_(pa.binary()))})

    def suspects(table: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = _Chunk(table, window)
        hashes = chunk.distinct()
        bounds = _slice_bounds(hashes, slices)
        often = np.zeros(len(hashes), bool)
        for s, bits in zip(answers.column("slice").to_pylist(), answers.column("bits").to_pylist()):
            part = slice(bounds[s], bounds[s + 1])
            seen = np.ones(bounds[s + 1] - bounds[s], bool)
            for (_, order), row in zip(_cells(hashes[part]), bits):
                seen[order] &= np.unpackbits(np.frombuffer(row, np.uint8), count=len(order)).astype(bool)
            often[part] = seen
        at = np.flatnonzero(_among(chunk.hashes, hashes[often]))
        found, where = np.unique(chunk.hashes[at], return_index=True)
        at = at[where]
        second, doc_ids = chunk.second_hashes(at), chunk.table.column("doc_id").fill_null(_LAST).to_numpy()[chunk.document[at]]
        bounds = _slice_bounds(found, slices)
        used = _groups(bounds)
        parts = [slice(bounds[s], bounds[s + 1]) for s in used]
        return pa.table(
            {
                "slice": pa.array(used, pa.int64()),
                "chunk": pa.array([number(table)] * len(used), pa.int64()),
                "hashes": pa.array([found[p].tobytes() for p in parts], pa.binary()),
                "second": pa.array([second[p].tobytes() for p in parts], pa.binary()),
                "doc_ids": pa.array([doc_ids[p].tobytes() for p in parts], pa.binary()),
            }
        )

    def first_places(table: pa.Table) -> pa.Table:
        table = table.sort_by("chunk")
        lists = {c: [np.frombuffer(x, t) for x in table.column(c).to_pylist()] for c, t in (("hashes", np.uint64), ("second", np.uint32), ("doc_ids", np.int64))}
        sender = np.repeat(np.arange(len(table)), [len(x) for x in lists["hashes"]])
        hashes, second, doc_ids = (np.concatenate(lists[c]) for c in ("hashes", "second", "doc_ids"))
        order = np.lexsort((sender, doc_ids, second, hashes))
        later = np.zeros(len(order), bool)
        later[1:] = (hashes[order][1:] == hashes[order][:-1]) & (second[order][1:] == second[order][:-1])
        order = np.sort(order[later])
        repeats = np.split(hashes[order], np.searchsorted(sender[order], np.arange(1, len(table))))
        return pa.table({"chunk": table.column("chunk"), "repeats": pa.array([x.tobytes() for x in repeats], pa.binary())})

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = _Chunk(table, window)
        elsewhere = np.frombuffer(b"".join(answers.column("repeats").to_pylist()), np.uint64)
        ordered = np.sort(chunk.hashes)
        here = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        removed = _among(chunk.hashes, np.unique(elsewhere))
        twice = np.flatnonzero(_among(chunk.hashes, here))
        _, first = np.unique(chunk.hashes[twice], return_index=True)
        removed[np.delete(twice, first)] = True
        covers = np.zeros(len(chunk.words) + 1, np.int64)
        np.add.at(covers, chunk.starts[removed], 1)
        np.subtract.at(covers, chunk.starts[removed] + window, 1)
        kept = np.cumsum(covers[:-1]) == 0
        ends = np.cumsum(chunk.counts)
        lost = chunk.counts - np.diff(np.append(0, np.cumsum(kept))[np.append(0, ends)])
        values = []
        for i, text in enumerate(chunk.table.column("text").cast(pa.large_binary())):
            words = (text.as_py() or b"").split()
            values.append(make(b" ".join(compress(words, kept[ends[i] - chunk.counts[i] : ends[i]]) if lost[i] else words)))
        return pa.table({"doc_id": chunk.table.column("doc_id"), "n_words": chunk.counts, "n_removed": lost, column.split()[0]: pa.array(values, pa.string())})

    by_chunk = dealt.groupBy("chunk")
    cells = by_chunk.applyInArrow(sketch, "slice long, chunk long, cells array<binary>")
    answers = cells.groupBy("slice").applyInArrow(merge, "chunk long, slice long, bits array<binary>")
    exact = by_chunk.cogroup(answers.groupBy("chunk")).applyInArrow(suspects, "slice long, chunk long, hashes binary, second binary, doc_ids binary")
    repeats = exact.groupBy("slice").applyInArrow(first_places, "chunk long, repeats binary")
    return by_chunk.cogroup(repeats.groupBy("chunk")).applyInArrow(remove, f"doc_id long, n_words long, n_removed long, {column}")


def _among(hashes: np.ndarray, some: np.ndarray) -> np.ndarray:
    """Whether each hash is one of ``some``, which ascend. A bit map over 24 bits settles most."""
    near = np.zeros(1 << 24, bool)
    near[(some >> np.uint64(40)).astype(np.int64)] = True
    found = near[(hashes >> np.uint64(40)).astype(np.int64)]
    at = np.flatnonzero(found)
    if len(at):
        place = np.minimum(np.searchsorted(some, hashes[at]), len(some) - 1)
        found[at] = some[place] == hashes[at]
    return found
