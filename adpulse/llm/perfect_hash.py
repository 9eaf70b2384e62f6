"""A minimal perfect hash over 128-bit digests, built and probed with numpy.

Keys are tried level by level. On each level a key hashes to one bit; bits
hit by a single key are set, the other keys go on to the next level. The
number of set bits before a key's bit is its index, so n keys get the
indexes 0..n-1 and the hash itself takes about three bits a key.
"""

from __future__ import annotations

import numpy as np

_MIX = np.uint64(0x9E3779B97F4A7C15)
BITS_PER_KEY = 2


def digests(packed: list[bytes]) -> np.ndarray:
    """16-byte digests as an (n, 2) array of unsigned longs."""
    return np.frombuffer(b"".join(packed), dtype="<u8").reshape(-1, 2)


def _bit(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    x = (keys[:, 0] + np.uint64(level)) * _MIX ^ keys[:, 1]
    x = (x ^ (x >> np.uint64(29))) * _MIX
    return ((x >> np.uint64(32)) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """``levels`` holds one bit array for each level."""

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.before = [np.concatenate([[0], np.cumsum(x)]) for x in levels]
        self.start = np.concatenate([[0], np.cumsum([x.sum() for x in levels])]).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """``keys`` must be distinct."""
        levels: list[np.ndarray] = []
        while len(keys):
            size = max(64, BITS_PER_KEY * len(keys))
            bit = _bit(keys, len(levels), size)
            hits = np.bincount(bit, minlength=size)
            levels.append(hits == 1)
            keys = keys[hits[bit] > 1]
        return cls(levels)

    def index(self, keys: np.ndarray) -> np.ndarray:
        """Index of each key. A key that was not built in gets -1 or the index
        of another key; stored fingerprints tell these apart."""
        out = np.full(len(keys), -1, dtype=np.int64)
        left = np.arange(len(keys))
        for level, bits in enumerate(self.levels):
            bit = _bit(keys[left], level, len(bits))
            found = bits[bit]
            out[left[found]] = self.start[level] + self.before[level][bit[found]]
            left = left[~found]
        return out

    def to_bytes(self) -> list[bytes]:
        return [np.packbits(x).tobytes() + len(x).to_bytes(8, "little") for x in self.levels]

    @classmethod
    def from_bytes(cls, levels: list[bytes]) -> PerfectHash:
        return cls([np.unpackbits(np.frombuffer(x[:-8], np.uint8), count=int.from_bytes(x[-8:], "little")).astype(bool)
                    for x in levels])
