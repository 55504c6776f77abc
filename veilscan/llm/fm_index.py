"""A compressed full-text index over sequences of word codes, searched backwards for many patterns at once."""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """A sequence of codes below ``2**levels``, one packed bit vector a level, with counts for rank."""

    def __init__(self, codes: np.ndarray, levels: int):
        self.levels, self.length = levels, len(codes)
        self.words, self.ones, self.zeros = [], [], []
        for level in reversed(range(levels)):
            bits = (codes >> level) & 1 == 1
            padded = np.zeros((len(codes) // 64 + 1) * 64, dtype=bool)
            padded[: len(codes)] = bits
            words = np.packbits(padded, bitorder="little").view(np.uint64)
            counts = np.bitwise_count(words).astype(np.int32)
            self.words.append(words)
            self.ones.append(np.cumsum(counts, dtype=np.int32) - counts)
            self.zeros.append(len(codes) - int(counts.sum()))
            codes = np.concatenate([codes[~bits], codes[bits]])

    def locate(self, codes: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where the first occurrence of each code at or after its position stands once all levels have sorted the codes."""
        for i, level in enumerate(reversed(range(self.levels))):
            word = at >> 6
            below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
            ones = self.ones[i][word] + np.bitwise_count(self.words[i][word] & below)
            at = np.where((codes >> level) & 1 == 1, self.zeros[i] + ones, at - ones)
        return at


class FmIndex:
    """Finds all places of any run of up to ``depth`` codes in ``text``.

    ``text`` holds codes from 1 and a 0 between passages; no run that holds a 0 is searched for.
    Suffixes are sorted by their first ``depth`` codes or more, which is all that such runs need.
    """

    def __init__(self, text: np.ndarray, depth: int):
        order, span = text.astype(np.int64), 1
        while span < depth:
            after = np.zeros_like(order)
            after[:-span] = order[span:]
            order = np.unique(order * (int(order.max(initial=0)) + 1) + after, return_inverse=True)[1]
            span *= 2
        self.places = np.argsort(order, kind="stable")
        before = text[self.places - 1]
        largest = int(text.max(initial=0))
        self.matrix = WaveletMatrix(before, max(1, largest.bit_length()))
        codes = np.arange(largest + 1)
        smaller = np.cumsum(np.bincount(text, minlength=largest + 1)) - np.bincount(text, minlength=largest + 1)
        self._shift = smaller - self.matrix.locate(codes, np.zeros(len(codes), np.int64))

    def matches(self, text: np.ndarray, ends: np.ndarray, limit: int, least: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The longest run of ``text`` before each end that occurs ``least`` times, up to ``limit`` codes.

        Returns its length and its interval of sorted suffixes. All ends are extended backwards
        together, one code a step; those that no longer occur often enough drop out.
        """
        length = np.zeros(len(ends), np.int64)
        low, high = np.zeros(len(ends), np.int64), np.full(len(ends), len(self.places))
        alive = np.arange(len(ends))
        for step in range(1, limit + 1):
            alive = alive[ends[alive] >= step]
            codes = text[ends[alive] - step]
            known = codes > 0
            alive, codes = alive[known], codes[known]
            both = self.matrix.locate(np.concatenate([codes, codes]), np.concatenate([low[alive], high[alive]]))
            from_, to = both[: len(codes)] + self._shift[codes], both[len(codes) :] + self._shift[codes]
            found = to - from_ >= least
            alive = alive[found]
            low[alive], high[alive], length[alive] = from_[found], to[found], step
        return length, low, high
