"""An FM-index over the words of one shard of documents, with numpy.

The Burrows-Wheeler transform of the shard's word codes lies in a wavelet
matrix. ``search`` counts phrases backwards by ranks, ``locate`` walks back
to the nearest sampled suffix position. Each document ends with a separator of
its own, so no phrase crosses documents and equal documents sort quickly.
"""

from __future__ import annotations

import io

import numpy as np

#: Every so many words, a suffix position is kept.
SAMPLE = 16


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order. ``text`` ends in a code that
    occurs once. Positions are sorted by 1, 2, 4... words; those already alone
    in their place are left out."""
    n = len(text)
    bits = np.uint64(n.bit_length())
    start = np.concatenate([[0], np.cumsum(np.bincount(text))])
    rank = np.append(start[text], 0).astype(np.uint64)
    left, depth = np.arange(n), 1
    while len(left):
        keys = rank[left] << bits | rank[np.minimum(left + depth, n)]
        if 3 * int(bits) <= 64:
            packed = np.sort(keys << bits | left.astype(np.uint64))
            keys, left = packed >> bits, (packed & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
        else:
            order = np.argsort(keys)
            keys, left = keys[order], left[order]
        place = np.arange(len(left))
        new = np.append(True, keys[1:] != keys[:-1])
        old = keys >> bits
        group = np.append(True, old[1:] != old[:-1])
        first = np.maximum.accumulate(np.where(new, place, 0))
        rank[left] = old + (first - np.maximum.accumulate(np.where(group, place, 0))).astype(np.uint64)
        left, depth = left[~(new & np.append(new[1:], True))], 2 * depth
    order = np.empty(n, np.int64)
    order[rank[:n].astype(np.int64)] = np.arange(n)
    return order


class Bits:
    """A bit array with the number of set bits before any place."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])

    @classmethod
    def of(cls, bits: np.ndarray) -> Bits:
        packed = np.packbits(bits, bitorder="little")
        return cls(np.append(packed, np.zeros(8 + -len(packed) % 8, np.uint8)).view(np.uint64))

    def rank(self, place: np.ndarray) -> np.ndarray:
        word = place >> 6
        low = (np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & low)

    def __getitem__(self, place: np.ndarray) -> np.ndarray:
        return (self.words[place >> 6] >> (place & 63).astype(np.uint64) & np.uint64(1)).astype(np.int64)


class FmIndex:
    """``first``: for each code, the row of its first suffix. Code 0 stands for
    all separators and cannot be searched."""

    def __init__(self, levels: list[Bits], zeros: np.ndarray, first: np.ndarray, marks: Bits, samples: np.ndarray):
        self.levels, self.zeros, self.first, self.marks, self.samples = levels, zeros, first, marks, samples

    @classmethod
    def build(cls, documents: list[np.ndarray]) -> FmIndex:
        """``documents`` hold codes from 1."""
        count = len(documents)
        text = np.concatenate([part for k, d in enumerate(documents) for part in (d + (count - 1), [k])]).astype(np.int64)
        order = suffix_order(text)
        codes = np.maximum(text - (count - 1), 0)
        first = np.concatenate([[0], np.cumsum(np.bincount(codes))])
        column = codes[order - 1].astype(np.int32)
        marked = (order % SAMPLE == 0) | (column == 0)
        levels, zeros = [], []
        for shift in reversed(range(int(codes.max()).bit_length())):
            bit = (column >> shift & 1).astype(bool)
            levels.append(Bits.of(bit))
            column = np.concatenate([column[~bit], column[bit]])
            zeros.append(len(bit) - np.count_nonzero(bit))
        return cls(levels, np.array(zeros, np.int64), first, Bits.of(marked), order[marked].astype(np.int32 if len(text) < 2 ** 31 else np.int64))

    def _rows_before(self, code: np.ndarray, row: np.ndarray) -> np.ndarray:
        """The row of the first suffix that starts with ``code`` and goes on
        like the suffix of ``row`` or a later one."""
        start = np.zeros_like(row)
        for level, (bits, zeros) in enumerate(zip(self.levels, self.zeros)):
            up = (code >> (len(self.levels) - 1 - level) & 1).astype(bool)
            ones, ones_start = bits.rank(row), bits.rank(start)
            row, start = np.where(up, zeros + ones, row - ones), np.where(up, zeros + ones_start, start - ones_start)
        return self.first[code] + row - start

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows [low, high) of the suffixes that start with each phrase.
        Phrases are rows of codes, filled up with 0 at the right."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.first[-1])
        for codes in phrases.T[::-1]:
            on = np.flatnonzero((codes > 0) & (low < high))
            low[on], high[on] = self._rows_before(codes[on], low[on]), self._rows_before(codes[on], high[on])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Word positions of the suffixes in ``rows``."""
        place, steps = np.zeros_like(rows), np.zeros_like(rows)
        left = np.arange(len(rows))
        while len(left):
            done = self.marks[rows[left]] == 1
            at = left[done]
            place[at] = self.samples[self.marks.rank(rows[at])] + steps[at]
            left = left[~done]
            row, code = rows[left], np.zeros(len(left), np.int64)
            for bits, zeros in zip(self.levels, self.zeros):
                bit, ones = bits[row], bits.rank(row)
                row, code = np.where(bit == 1, zeros + ones, row - ones), code << 1 | bit
            rows = rows.copy()
            rows[left] = self._rows_before(code, rows[left])
            steps[left] += 1
        return place

    def to_bytes(self) -> list[bytes]:
        return [pack(x) for x in (self.zeros, self.first, self.marks.words, self.samples, *[b.words for b in self.levels])]

    @classmethod
    def from_bytes(cls, parts: list[bytes]) -> FmIndex:
        zeros, first, marks, samples, *levels = map(unpack, parts)
        return cls([Bits(x) for x in levels], zeros, first, Bits(marks), samples)


def pack(array: np.ndarray) -> bytes:
    out = io.BytesIO()
    np.save(out, array, allow_pickle=False)
    return out.getvalue()


def unpack(data: bytes) -> np.ndarray:
    return np.load(io.BytesIO(data), allow_pickle=False)
