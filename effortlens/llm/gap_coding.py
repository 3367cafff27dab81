"""Golomb coding of sorted whole numbers: gaps as a unary quotient and a whole-byte remainder.

The divisor is the power of 256 that makes the message smallest. Stop bits of the quotients
and the remainders are kept apart, so both sides work on whole arrays.
"""

from __future__ import annotations

import numpy as np


def encode(values: np.ndarray) -> bytes:
    """The message for non-decreasing unsigned 64-bit ``values``; repeats are kept."""
    values = np.asarray(values, np.uint64)
    if not len(values):
        return b""
    gaps = np.diff(values, prepend=np.uint64(0))

    def size(n: int) -> int:
        return 8 * n * len(gaps) + int((gaps >> np.uint64(8 * n)).astype(np.float64).sum())

    n = min(range(8), key=size)
    stops = np.cumsum((gaps >> np.uint64(8 * n)).astype(np.int64) + 1) - 1
    unary = np.zeros(int(stops[-1]) + 1, np.uint8)
    unary[stops] = 1
    rest = gaps.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :n]
    return bytes([n]) + len(gaps).to_bytes(8, "little") + rest.tobytes() + np.packbits(unary).tobytes()


def decode(message: bytes) -> np.ndarray:
    """The values that ``encode`` was given."""
    if not message:
        return np.zeros(0, np.uint64)
    n, count = message[0], int.from_bytes(message[1:9], "little")
    rest = np.zeros((count, 8), np.uint8)
    rest[:, :n] = np.frombuffer(message, np.uint8, count * n, 9).reshape(count, n)
    stops = np.flatnonzero(np.unpackbits(np.frombuffer(message, np.uint8, offset=9 + count * n)))[:count]
    quotients = np.diff(stops, prepend=-1) - 1
    gaps = rest.view("<u8").ravel() + (quotients.astype(np.uint64) << np.uint64(8 * n))
    return np.cumsum(gaps, dtype=np.uint64)
