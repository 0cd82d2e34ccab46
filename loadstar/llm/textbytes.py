"""Vectorised hashing of words and byte spans, a block of texts at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BLOCK_BYTES = 1 << 18
BLANKS = (0x20, *range(0x09, 0x0E))

_TABLE = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[list(BLANKS)] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _grow(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, at least ``n`` of each."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, _INVERSE)):
            step = np.full(max(n, BLOCK_BYTES + 2), base, np.uint64)
            step[0] = 1
            _powers[i] = np.multiply.accumulate(step)
    return _powers[0], _powers[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_blocks(texts: list, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first, last, bytes, offsets) for runs of texts of about ``block_bytes``.

    Texts are bytes or null (read as empty). ``offsets`` holds each text's
    start, and each text is followed by one blank, so no word crosses two
    texts. A text longer than a block makes a block of its own.
    """
    first, size = 0, 0
    for i, t in enumerate(texts):
        n = len(t) if t is not None else 0
        if size and size + n > block_bytes:
            yield _block(texts, first, i)
            first, size = i, 0
        size += n + 1
    if first < len(texts):
        yield _block(texts, first, len(texts))


def _block(texts: list, first: int, last: int):
    part = [bytes(t) if t is not None else b"" for t in texts[first:last]]
    offsets = np.concatenate([[0], np.cumsum([len(t) + 1 for t in part])]).astype(np.int64)
    return first, last, np.frombuffer(b" ".join(part) + b" ", np.uint8), offsets


class SpanHash:
    """Hashes of any byte spans of one buffer, each in constant time."""

    def __init__(self, data: np.ndarray):
        power, self._inverse = _grow(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_TABLE[data] * power[:len(data)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        h = (self._sums[ends] - self._sums[starts]) * self._inverse[starts]
        return mix(h + (ends - starts).astype(np.uint64))


def spans(kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of equal non-zero values."""
    edge = np.flatnonzero(np.diff(kind, prepend=0, append=0))
    starts, ends = edge[:-1], edge[1:]
    real = kind[starts] != 0
    return starts[real], ends[real]


def words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words: runs without blanks or control spaces."""
    return spans((~_SPACE[data]).astype(np.int8))


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return _LOWER[data]


def windows(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` consecutive hashes."""
    count = max(len(hashes) - n + 1, 0)
    out = np.zeros(count, np.uint64)
    for k in range(n):
        out = mix(out * np.uint64(31) + hashes[k:k + count])
    return out
