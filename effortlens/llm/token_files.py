"""Token files: whole documents as token ids in a compact binary form, in doc_id order.

Ids are replaced by their frequency rank within a block of documents and written with as many
whole bytes as the rank needs. The lengths stand apart in control bytes, two bits for each id,
so a reader finds all ids of a block through a table of 256 rows and a running sum.

A block is one row of the written table and can be read alone:

======== =====================================================================
shard    number of the writing task; shards, then blocks, ascend with doc_id
block    number of the block in its shard
doc_ids  the block's documents (null stays null, after all others)
n_tokens number of ids of each document, its end id included
ranked   the block's distinct ids, most frequent first
control  two bits for each id: bytes of its rank, less one
ranks    the ranks' bytes, little-endian
======== =====================================================================

Defined cases: null and empty texts have the end id alone. Rows that repeat a doc_id are
written one after the other. An empty table gives an empty table of blocks. A document is never
split, so memory follows the longest document.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from effortlens.llm.byte_text import text_blocks
from effortlens.llm.piece_encoder import PieceEncoder
from effortlens.llm.staging import shard_starts
from effortlens.storage import run_dir

BLOCK_TOKENS = 1 << 20
#: Documents in one task of the ordered write.
SHARD_ROWS = 20_000

_BLOCK = "shard int, block int, doc_ids array<long>, n_tokens array<long>, ranked binary, control binary, ranks binary"
_LENGTHS = np.array([[(c >> 2 * i & 3) + 1 for i in range(4)] for c in range(256)], np.uint8)


def pack_ids(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """The ranked ids, control bytes and rank bytes of a run of token ids."""
    distinct, which, counts = np.unique(ids, return_inverse=True, return_counts=True)
    order = np.argsort(-counts, kind="stable")
    rank = np.empty(len(order), np.uint32)
    rank[order] = np.arange(len(order), dtype=np.uint32)
    ranks = rank[which].astype("<u4")
    length = 1 + (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    kept = np.arange(4, dtype=np.uint8) < length[:, None]
    codes = np.zeros(-(-len(ids) // 4) * 4, np.uint8)
    codes[: len(ids)] = length - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    return distinct[order].astype("<u4").tobytes(), control.tobytes(), ranks.view(np.uint8).reshape(-1, 4)[kept].tobytes()


def unpack_ids(ranked: bytes, control: bytes, ranks: bytes, count: int) -> np.ndarray:
    """The ``count`` token ids that ``pack_ids`` was given."""
    length = _LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:count]
    ends = np.cumsum(length, dtype=np.int64)
    data = np.frombuffer(ranks + b"\0\0\0", np.uint8)
    starts = ends - length
    value = data[starts].astype(np.uint32)
    for i in range(1, int(length.max(initial=1))):
        value |= np.where(length > i, data[starts + i], 0).astype(np.uint32) << np.uint32(8 * i)
    return np.frombuffer(ranked, "<u4")[value]


def _writer(tokenizer_json: str, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder.shared(tokenizer_json)
        doc_ids: list[int | None] = []
        ids: list[np.ndarray] = []
        counts: list[np.ndarray] = []
        shard, block, held = 0, 0, 0

        def closed() -> pa.RecordBatch:
            packed = pack_ids(np.concatenate(ids))
            row = [[shard], [block], [doc_ids], [np.concatenate(counts).tolist()], *([x] for x in packed)]
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(row, types)], names=names)

        types = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.binary()]
        names = [x.split()[0] for x in _BLOCK.split(", ")]
        for batch in batches:
            if batch.num_rows:
                shard = batch.column("shard")[0].as_py()
            for first, texts in text_blocks(batch.column("text")):
                found, count = encoder.encode(texts)
                ids.append(np.insert(found, np.cumsum(count), end_id))
                counts.append(count + 1)
                doc_ids += batch.column("doc_id").slice(first, len(texts)).to_pylist()
                held += len(ids[-1])
                if held >= BLOCK_TOKENS:
                    yield closed()
                    doc_ids, ids, counts, held, block = [], [], [], 0, block + 1
        if doc_ids:
            yield closed()

    return write


def write_token_files(documents: DataFrame, tokenizer_file: str, end_id: int, path: str) -> None:
    """Write the ids of every whole text, each followed by ``end_id``, to a new folder ``path``."""
    columns = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    shards = max(documents.sparkSession.sparkContext.defaultParallelism, math.ceil(documents.count() / SHARD_ROWS))
    order = F.col("doc_id").asc_nulls_last()
    ordered = columns.repartitionByRange(shards, order).sortWithinPartitions(order, "text")
    write = _writer(Path(tokenizer_file).read_text(encoding="utf-8"), end_id)
    ordered.withColumn("shard", F.spark_partition_id()).mapInArrow(write, _BLOCK).write.parquet(path)


def read_token_files(blocks: DataFrame, summarise: Callable[[np.ndarray], int], name: str) -> DataFrame:
    """Decode all blocks: one row per document with its place in the corpus and a summary of its ids.

    Returns doc_id, start (ids of all documents before it), n_tokens and ``name``, what
    ``summarise`` makes of the document's ids.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                get = lambda column: batch.column(column)[row]
                counts = get("n_tokens").values.to_numpy()
                ends = np.cumsum(counts)
                ids = unpack_ids(get("ranked").as_py(), get("control").as_py(), get("ranks").as_py(), int(ends[-1]))
                yield pa.RecordBatch.from_arrays(
                    [
                        get("doc_ids").values,
                        pa.array(ends - counts + get("block_start").as_py()),
                        pa.array(counts),
                        pa.array([summarise(part) for part in np.split(ids, ends[:-1])], pa.int64()),
                    ],
                    names=["doc_id", "start", "n_tokens", name],
                )

    size = F.aggregate("n_tokens", F.lit(0).cast("long"), lambda total, n: total + n)
    sizes = blocks.select("shard", "block", size.alias("size"))
    shards = shard_starts(sizes, "shard", "size").withColumnRenamed("shard", "in_shard")
    within = sizes.select(F.col("shard").alias("in_shard"), F.col("block").alias("earlier"), F.col("size").alias("earlier_size"))
    starts = (
        sizes.join(within, (F.col("shard") == F.col("in_shard")) & (F.col("earlier") < F.col("block")), "left")
        .groupBy("shard", "block")
        .agg(F.coalesce(F.sum("earlier_size"), F.lit(0)).alias("before"))
        .join(shards, F.col("shard") == F.col("in_shard"))
        .select("shard", "block", (F.col("before") + F.col("shard_start")).alias("block_start"))
    )
    return blocks.join(starts, ["shard", "block"]).mapInArrow(decode, f"doc_id long, start long, n_tokens long, {name} long")


def ids_crc32(ids: np.ndarray) -> int:
    """The unsigned CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())


def token_file_digests(documents: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Write token files to the shared folder, read them back, and return a checksum per document."""
    path = run_dir(documents.sparkSession, "token-files")
    write_token_files(documents, tokenizer_file, end_id, path)
    return read_token_files(documents.sparkSession.read.schema(_BLOCK).parquet(path), ids_crc32, "ids_crc32")
