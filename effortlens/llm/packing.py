"""Packing: whole documents, in order, cut into token sequences of bounded length.

The ids of all documents form one stream. A dynamic program chooses where sequences end: at a
document's end for nothing, at a sentence's end for a small penalty, elsewhere for a larger one,
so that padding plus penalties are least. A sequence is padded to the full length unless its
length is a power of two. The cheapest start within reach of each end is the front of a monotone
queue, so the work grows with the number of possible ends.

Documents are split by order into shards, each packed by one task; sequences are numbered
through all shards. A shard is packed in runs of about ``RUN_TOKENS`` ids: the last sequence of
a run is opened again with the next one, so memory does not grow with the shard.

Defined cases: null and empty texts have the end id alone. Repeated rows are packed once for
each row. An empty table has no sequences. Documents without an order value come last.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

from effortlens.llm.byte_text import text_blocks
from effortlens.llm.piece_encoder import PieceEncoder
from effortlens.llm.staging import shard_starts, staged

#: Penalties, in tokens of padding, for ending a sequence inside a document.
SENTENCE_PENALTY, WORD_PENALTY = 4, 24
#: What every sequence costs, so that short ones are made only where they save padding.
SEQUENCE_COST = 16
#: Where no sentence ends, a sequence may end after so many ids.
CUT_EVERY = 64
RUN_TOKENS = 1 << 20
SHARD_ROWS = 20_000

_PIECE = "doc_id long, start long, length long, {value}, doc_tokens long, shard int, local_sequence long, offset long"


def sentence_end_ids(tokenizer: Tokenizer) -> np.ndarray:
    """The ids that consist of the signs . ! ? only, with or without a mark for the word's end."""
    texts = {i: t.removesuffix("</w>") for t, i in tokenizer.get_vocab().items()}
    return np.array(sorted(i for i, t in texts.items() if t and not t.strip(".!?")), np.uint32)


def best_ends(ends: np.ndarray, penalties: np.ndarray, length: int) -> list[int]:
    """The cheapest choice of sequence ends, from 0 to ``ends[-1]``, as indices of ``ends``.

    ``ends`` holds ascending positions, no two further apart than ``length`` and the first
    within ``length`` of 0. A sequence costs its padding, the penalty of its end and ``SEQUENCE_COST``.
    """
    positions = np.append(0, ends)
    # Starts that make a sequence's length a power of two, and so need no padding.
    late, early = [], []
    for power in range(length.bit_length()):
        at = np.searchsorted(positions, positions - (1 << power))
        whole = positions[at] == positions - (1 << power)
        late.append(np.flatnonzero(whole))
        early.append(at[whole])
    order = np.argsort(np.concatenate(late), kind="stable")
    late, early = np.concatenate(late)[order].tolist() + [-1], np.concatenate(early)[order].tolist()
    position, penalty = positions.tolist(), [0, *penalties.tolist()]
    cost, previous = [0] * len(position), [0] * len(position)
    queue: deque[tuple[int, int]] = deque([(0, 0)])  # (cost + position, index), both ascending
    exact = 0
    for j in range(1, len(position)):
        here = position[j]
        while position[queue[0][1]] < here - length:
            queue.popleft()
        best, start = queue[0]
        best += length - here
        while late[exact] == j:
            if cost[early[exact]] < best:
                best, start = cost[early[exact]], early[exact]
            exact += 1
        cost[j], previous[j] = best + penalty[j] + SEQUENCE_COST, start
        value = cost[j] + here
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, j))
    chosen, j = [], len(position) - 1
    while j:
        chosen.append(j - 1)
        j = previous[j]
    return chosen[::-1]


def _possible_ends(ids: np.ndarray, doc_ends: np.ndarray, sentence_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ascending positions after which a sequence may end, and their penalties."""
    sentences = np.flatnonzero(sentence_ends[ids]) + 1
    known = np.union1d(doc_ends, sentences)
    gaps = np.diff(known, prepend=0)
    more = (gaps - 1) // CUT_EVERY
    fill = np.repeat(known - gaps, more) + CUT_EVERY * (1 + np.arange(more.sum()) - np.repeat(np.cumsum(more) - more, more))
    ends = np.union1d(known, fill)
    penalties = np.full(len(ends), WORD_PENALTY)
    penalties[np.searchsorted(ends, sentences)] = SENTENCE_PENALTY
    penalties[np.searchsorted(ends, doc_ends)] = 0
    return ends, penalties


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    length: int = 2048,
    order: Sequence[str] = ("doc_id",),
    value: tuple[str, Callable[[np.ndarray], object], pa.DataType] | None = None,
) -> DataFrame:
    """Pack all documents in the order of the columns ``order`` into sequences of ``length`` ids.

    One row per piece of a document: doc_id, start (ids of the document before the piece),
    length, the piece's ids, doc_tokens, sequence_id, offset (ids before the piece in its
    sequence). ``value`` (SQL column, function of the ids, Arrow type) replaces the ids.
    """
    column, make, kind = value or ("ids array<int>", lambda ids: ids.astype(np.int32), pa.list_(pa.int32()))
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    schema = _PIECE.format(value=column)
    names = [c.split()[0] for c in schema.split(", ")]
    types = [pa.int64(), pa.int64(), pa.int64(), kind, pa.int64(), pa.int32(), pa.int64(), pa.int64()]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder.shared(tokenizer_json)
        sentence_ends = np.zeros(max(encoder.tokenizer.get_vocab_size(), end_id + 1), bool)
        sentence_ends[sentence_end_ids(encoder.tokenizer)] = True
        shard = sequence = held = 0
        # Documents not packed yet: (doc_id, all ids, ids that are already in a sequence).
        docs: list[tuple[int | None, np.ndarray, int]] = []

        def packed(last: bool) -> pa.RecordBatch:
            nonlocal docs, sequence, held
            sizes = np.array([len(ids) - done for _, ids, done in docs])
            doc_ends = np.cumsum(sizes)
            stream = np.concatenate([ids[done:] for _, ids, done in docs])
            ends, penalties = _possible_ends(stream, doc_ends, sentence_ends)
            cuts = ends[best_ends(ends, penalties, length)]
            cuts = cuts if last else cuts[:-1]
            stop = int(cuts[-1]) if len(cuts) else 0
            bounds = np.union1d(np.append(0, cuts), doc_ends[doc_ends < stop])
            rows = []
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                d = int(np.searchsorted(doc_ends, a, "right"))
                doc_id, ids, done = docs[d]
                start = done + a - int(doc_ends[d] - sizes[d])
                s = int(np.searchsorted(cuts, a, "right"))
                offset = a - (int(cuts[s - 1]) if s else 0)
                rows.append((doc_id, start, b - a, make(ids[start : start + b - a]), len(ids), shard, sequence + s, offset))
            sequence += len(cuts)
            d = int(np.searchsorted(doc_ends, stop, "right"))
            if d < len(docs):
                doc_id, ids, done = docs[d]
                docs[d] = doc_id, ids, done + stop - int(doc_ends[d] - sizes[d])
            docs = docs[d:]
            held = sum(len(ids) - done for _, ids, done in docs)
            columns = list(zip(*rows)) or [()] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

        for batch in batches:
            if batch.num_rows:
                shard = batch.column("shard")[0].as_py()
            for first, texts in text_blocks(batch.column("text")):
                ids, counts = encoder.encode(texts)
                doc_ids = batch.column("doc_id").slice(first, len(texts)).to_pylist()
                docs += [(i, np.append(part, np.uint32(end_id)), 0) for i, part in zip(doc_ids, np.split(ids, np.cumsum(counts)[:-1]))]
                held += len(ids) + len(texts)
                if held >= RUN_TOKENS:
                    yield packed(last=False)
        if docs:
            yield packed(last=True)

    columns = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
        *[F.col(c).alias(f"order_{i}") for i, c in enumerate(order)],
    )
    shards = max(documents.sparkSession.sparkContext.defaultParallelism, math.ceil(documents.count() / SHARD_ROWS))
    by = [F.col(f"order_{i}").asc_nulls_last() for i in range(len(order))]
    ordered = columns.repartitionByRange(shards, *by).sortWithinPartitions(*by, "text")
    pieces = staged(ordered.select("doc_id", "text", F.spark_partition_id().alias("shard")).mapInArrow(pack, schema), "pieces")
    # The first piece of each sequence stands for it.
    firsts = pieces.select("shard", (F.col("offset") == 0).cast("long").alias("sequences"))
    starts = staged(shard_starts(firsts, "shard", "sequences"), "shard-starts")
    return pieces.join(starts, "shard").select(
        *names[:5], (F.col("shard_start") + F.col("local_sequence")).alias("sequence_id"), "offset"
    )
