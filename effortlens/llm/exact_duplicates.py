"""Exact duplicates: texts that are equal once white space is deleted.

1. Each document gets the SHA-256 of its normalised text, written once as a small table.
2. A sender (a share of the documents) sends every owner (a range of fingerprints) its sorted
   fingerprints, Golomb-coded. The owner answers with one bit each: seen more than once?
3. Only documents with such a fingerprint are suspects. Their texts are shuffled and compared
   byte for byte, with partial aggregation first, so a text that a third of the rows share
   leaves each task as one row.

Defined cases: a null text counts as empty; all empty texts are equal. Of equal texts the one
with the most code points in the original stays, then the smallest doc_id (a null doc_id comes
last). Rows that repeat a doc_id and its text are duplicates of each other. Other columns are
kept as they are, whatever their names.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from effortlens.llm import gap_coding
from effortlens.llm.byte_text import WHITE_SPACE
from effortlens.llm.staging import staged

#: Documents whose fingerprints one owner or sender handles at a time.
SHARE_ROWS = 1_000_000
#: Fingerprint values per document: one document in about so many is a suspect by chance.
ROOM = 1 << 16

_FINGERPRINTS = "doc_id long, text_sha256 string, n_points long, fingerprint long"


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text = pc.fill_null(batch.column("text"), "")
        digests = [
            hashlib.sha256(value.as_buffer().to_pybytes().translate(None, WHITE_SPACE)).digest()
            for value in text.cast(pa.large_binary())
        ]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array([d.hex() for d in digests], pa.string()),
                pc.utf8_length(text).cast(pa.int64()),
                pa.array([int.from_bytes(d[:7], "big") for d in digests], pa.int64()),
            ],
            names=["doc_id", "text_sha256", "n_points", "fingerprint"],
        )


def fingerprints(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, text_sha256 and n_points of its text, and a 56-bit fingerprint."""
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_fingerprints, _FINGERPRINTS)


def repeated_fingerprints(prints: DataFrame) -> DataFrame:
    """The rows of ``prints`` whose fingerprint, cut to a width that suits the count, may occur twice."""
    count = prints.count()
    shares = max(prints.sparkSession.sparkContext.defaultParallelism, math.ceil(count / SHARE_ROWS))
    width = max(1, min(56, math.ceil(math.log2(max(count, 2) * ROOM))))
    # Owners hold equal ranges of fingerprints, senders an even share of the documents.
    cut = F.shiftright("fingerprint", 56 - width).alias("cut")
    sent = prints.select("doc_id", "text_sha256", cut, F.pmod(F.xxhash64("doc_id", "text_sha256"), F.lit(shares)).alias("sender"))
    per_owner = -(-(1 << width) // shares)

    def cuts(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct values, their counts, and where each owner's begin."""
        values, counts = np.unique(table.column("cut").to_numpy().astype(np.uint64), return_counts=True)
        return values, counts, np.searchsorted(values, np.arange(shares + 1, dtype=np.uint64) * np.uint64(per_owner))

    def send(table: pa.Table) -> pa.Table:
        values, _, bounds = cuts(table)
        owners = np.flatnonzero(np.diff(bounds))
        messages = [gap_coding.encode(values[bounds[o] : bounds[o + 1]] - np.uint64(o * per_owner)) for o in owners]
        sender = np.full(len(owners), table.column("sender")[0].as_py())
        return pa.table({"owner": owners, "sender": sender, "message": pa.array(messages, pa.binary())})

    def answer(table: pa.Table) -> pa.Table:
        lists = [gap_coding.decode(m) for m in table.column("message").to_pylist()]
        values, counts = np.unique(np.concatenate(lists), return_counts=True)
        repeated = values[counts > 1]
        bits = [np.packbits(np.isin(x, repeated, assume_unique=True)).tobytes() for x in lists]
        return pa.table({"sender": table.column("sender"), "owner": table.column("owner"), "bits": pa.array(bits, pa.binary())})

    def suspects(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(table):
            return table.select(["doc_id", "text_sha256"])
        values, counts, bounds = cuts(table)
        repeated = counts > 1
        for owner, bits in zip(answers.column("owner").to_pylist(), answers.column("bits").to_pylist()):
            part = slice(bounds[owner], bounds[owner + 1])
            repeated[part] |= np.unpackbits(np.frombuffer(bits, np.uint8), count=bounds[owner + 1] - bounds[owner]).astype(bool)
        mine = np.isin(table.column("cut").to_numpy().astype(np.uint64), values[repeated])
        return table.select(["doc_id", "text_sha256"]).filter(pa.array(mine))

    messages = sent.groupBy("sender").applyInArrow(send, "owner long, sender long, message binary")
    answers = messages.groupBy("owner").applyInArrow(answer, "sender long, owner long, bits binary")
    return sent.groupBy("sender").cogroup(answers.groupBy("sender")).applyInArrow(suspects, "doc_id long, text_sha256 string")


def _normalised(text) -> F.Column:
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE.decode(), "")


def _suspect_rows(documents: DataFrame, suspects: DataFrame, how: str) -> DataFrame:
    ids = suspects.select(F.col("doc_id").alias("suspect_id")).distinct().hint("merge")
    return documents.join(ids, documents["doc_id"].eqNullSafe(ids["suspect_id"]), how)


def duplicate_groups(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256."""
    prints = staged(fingerprints(documents), "fingerprints")
    columns = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    verified = (
        _suspect_rows(columns, repeated_fingerprints(prints), "left_semi")
        .select(_normalised(F.col("text")).alias("bytes"), F.length(F.coalesce("text", F.lit(""))).alias("n"), F.col("doc_id"))
        .groupBy("bytes")
        .agg(F.count("*").alias("group_size"), F.min(F.struct(-F.col("n"), F.col("doc_id").isNull(), F.col("doc_id"))).alias("best"))
        .filter("group_size > 1")
        .select(F.sha2("bytes", 256).alias("group_sha256"), "group_size", F.col("best.doc_id").alias("best_id"))
    )
    alone = F.col("group_sha256").isNull()
    keep_id = F.when(alone, F.col("doc_id")).otherwise(F.col("best_id"))
    return prints.join(verified, prints["text_sha256"] == verified["group_sha256"], "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        "text_sha256",
    )


def without_exact_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of each group of equal texts, all columns unchanged."""
    prints = staged(fingerprints(documents), "fingerprints")
    suspects = staged(repeated_fingerprints(prints), "suspects")
    row = F.struct(*[documents[f"`{c}`"] for c in documents.columns])
    text, doc_id = F.col("row.text").cast("string"), F.col("row.doc_id").cast("long")
    best = (
        _suspect_rows(documents, suspects, "left_semi")
        .select(row.alias("row"))
        .groupBy(_normalised(text).alias("bytes"))
        .agg(F.min_by("row", F.struct(-F.length(F.coalesce(text, F.lit(""))), doc_id.isNull(), doc_id)).alias("row"))
        .select("row.*")
    )
    return _suspect_rows(documents, suspects, "left_anti").unionByName(best)
