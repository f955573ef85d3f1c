"""Whole batches of texts as arrays of bytes, words and shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes that are hashed at a time; bounds the memory of a batch of long texts.
SPAN = 1 << 20
_BYTES = np.random.Generator(np.random.PCG64(2024)).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)
_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
#: Turns A-Z into a-z and leaves every other byte, so UTF-8 stays whole.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
_powers = {_STEP: np.ones(1, np.uint64), _BACK: np.ones(1, np.uint64)}


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column, and where each text starts (with the end); null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes evenly over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, SPAN + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


class Words:
    """The white-space separated words of a batch of texts.

    ``start`` and ``end`` are byte positions, ``hash`` depends on a word's bytes
    alone, and the words of text ``i`` are ``first[i]`` to ``first[i + 1]``.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        solid = ~_BLANK[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        opens, closes = solid.copy(), solid.copy()
        opens[1:] &= ~solid[:-1] | edge[1:-1]
        closes[:-1] &= ~solid[1:] | edge[1:-1]
        self.start, self.end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.start, offsets)
        self.hash = self._hashes(data)

    def _hashes(self, data: np.ndarray) -> np.ndarray:
        out, at = np.empty(len(self.start), np.uint64), 0
        while at < len(self.start):
            low = self.start[at]
            to = max(at + 1, int(np.searchsorted(self.end, low + SPAN, "right")))
            high = self.end[to - 1]
            sums = np.zeros(high - low + 1, np.uint64)
            np.cumsum(_BYTES[data[low:high]] * _power(_STEP, high - low), out=sums[1:])
            start = self.start[at:to] - low
            out[at:to] = (sums[self.end[at:to] - low] - sums[start]) * _power(_BACK, high - low)[start]
            at = to
        return mixed(out)


def run_hashes(words: np.ndarray, length: int, base: int = 0xC2B2AE3D27D4EB4F) -> np.ndarray:
    """Hash of each run of ``length`` consecutive values; as many as there are whole runs."""
    if len(words) < length:
        return np.empty(0, np.uint64)
    total, done, part, size = None, 0, words, 1
    while True:  # joins runs of 1, 2, 4, ... values by the binary digits of the length
        if length & size:
            if total is None:
                total = part
            else:
                n = len(words) - done - size + 1
                total = total[:n] * np.uint64(pow(base, size, 1 << 64)) + part[done : done + n]
            done += size
        if done == length:
            return mixed(total)
        n = len(words) - 2 * size + 1
        part = part[:n] * np.uint64(pow(base, size, 1 << 64)) + part[size : size + n]
        size *= 2


def slices(offsets: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold at most ``most`` bytes together, or one longer text."""
    at = 0
    while at < len(offsets) - 1:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
        yield at, to
        at = to
