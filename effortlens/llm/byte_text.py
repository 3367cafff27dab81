"""Vectorised views of whole texts as bytes: word bounds and hashes of byte or word spans.

Words are runs of bytes other than blank, tab, line feed, vertical tab, form feed and
carriage return. No multi-byte UTF-8 character holds such a byte, so bytes are enough.
Hashes are 64 bits wide: sums of random values per byte, weighted by powers of an odd number. Long
spans can be made up so that such sums agree, so these are hashed by BLAKE2 instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\v\f\r"
BLOCK_BYTES = 1 << 20
#: Bytes from which a span is hashed by BLAKE2.
LONG_SPAN = 256

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(WHITE_SPACE)] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20210705)).integers(0, 2**64, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64, at least ``n`` of them."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        table = _powers[base] = np.multiply.accumulate(steps)
    return table


def mixed(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values, so that any of their bits can be used."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span [start, end) of a sequence of 64-bit values."""
    n = len(values)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values * _power_table(_BASE, n + 1)[:n], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _power_table(_BASE_INVERSE, n + 1)[starts])


def byte_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span."""
    hashes = span_hashes(_BYTE_VALUES[data], starts, ends)
    for i in np.flatnonzero(ends - starts >= LONG_SPAN):
        digest = hashlib.blake2b(data[starts[i] : ends[i]].tobytes(), digest_size=8).digest()
        hashes[i] = int.from_bytes(digest, "little")
    return hashes


class Texts:
    """A run of whole texts of one Arrow column: their bytes, and where each text begins."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def bytes_of(self, i: int) -> bytes:
        return self.data[self.offsets[i] : self.offsets[i + 1]].tobytes()

    def lowered(self) -> Texts:
        """A-Z in lower case, all else as it is."""
        return Texts(_LOWER[self.data], self.offsets)

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of all words, and the number of words before each text and at the end."""
        inside = ~_IS_SPACE[self.data]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        edges = self.offsets[:-1][np.diff(self.offsets) > 0]
        begins[edges] = inside[edges]
        ends[edges[1:] - 1] = inside[edges[1:] - 1]
        starts = np.flatnonzero(begins)
        return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, self.offsets)


def text_blocks(column: pa.Array | pa.ChunkedArray, most: int = BLOCK_BYTES) -> Iterator[tuple[int, Texts]]:
    """The column's texts in runs of about ``most`` bytes, each with its first row; null is empty.

    A longer text is a run of its own, so memory follows the longest text, not the column.
    """
    first = 0
    for part in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        part = pc.fill_null(part.cast(pa.large_binary()), b"")
        if not len(part):
            continue
        _, offsets, data = part.buffers()
        offsets = np.frombuffer(offsets, np.int64)[part.offset : part.offset + len(part) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        row = 0
        while row < len(part):
            stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
            stop = min(stop, len(part))
            yield first + row, Texts(data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row])
            row = stop
        first += len(part)
