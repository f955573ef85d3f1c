"""Minimal perfect hashing of integer keys, with fingerprints instead of stored keys."""

from __future__ import annotations

import numpy as np

from chronofeat.llm.textbytes import mixed

_SPREAD = 2  # places for each key on a level


def _place(keys: np.ndarray, level: int, places: int) -> np.ndarray:
    seeded = mixed(keys.astype(np.int64).view(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
    return (seeded % np.uint64(places)).astype(np.int64)


def fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mixed(~keys.astype(np.int64).view(np.uint64)) >> np.uint64(32)).astype("<u4")


class PerfectHash:
    """Maps n distinct keys to 0 .. n - 1, one to one.

    Each level is a row of bits. A key that has a place to itself sets that bit;
    keys that collide go on to the next level. A key's number is the count of
    bits before its own. About 3 bits a key are kept, and a lookup reads a few
    of them whatever the number of keys.
    """

    def __init__(self, bits: np.ndarray, sizes: np.ndarray) -> None:
        self.bits, self.sizes = bits, sizes
        self.starts = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        self.before = np.concatenate([[0], np.cumsum(bits, dtype=np.int64)])

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels, left = [], keys
        while len(left):
            places = _SPREAD * len(left) | 1
            at = _place(left, len(levels), places)
            alone = np.bincount(at, minlength=places) == 1
            levels.append(alone)
            left = left[~alone[at]]
        bits = np.concatenate(levels) if levels else np.zeros(0, bool)
        return cls(bits, np.array([len(level) for level in levels], np.int64))

    def number(self, keys: np.ndarray) -> np.ndarray:
        """Number of each key; -1 or any number for keys that are not in the set."""
        out, open_ = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, places in enumerate(self.sizes.tolist()):
            at = self.starts[level] + _place(keys[open_], level, places)
            hit = self.bits[at]
            out[open_[hit]] = self.before[at[hit]]
            open_ = open_[~hit]
        return out

    def packed(self) -> bytes:
        return np.packbits(self.bits).tobytes()

    @classmethod
    def unpacked(cls, data: bytes, sizes: np.ndarray) -> PerfectHash:
        bits = np.unpackbits(np.frombuffer(data, np.uint8), count=int(sizes.sum())).astype(bool)
        return cls(bits, sizes)
