"""Word and shingle hashes of whole texts, computed on Arrow buffers with numpy.

A word is a run of bytes other than space and the five ASCII controls tab to
carriage return; A to Z count as lower case. Words get 64-bit hashes, so one
pass over a batch replaces millions of small Python strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19
_WHITE = np.zeros(256, dtype=bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_powers = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the usual slice length."""
    kept = _powers.get(base)
    if kept is None or len(kept) < n:
        factors = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        factors[0] = 1
        kept = np.cumprod(factors)
        if len(kept) <= 4 * SLICE_BYTES:
            _powers[base] = kept
    return kept


def gather(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of each run, run after run."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(counts.sum())


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a column of texts into runs of rows holding about ``size`` bytes each.

    Yields (first row, row after the last, bytes, offsets of the rows in them).
    A null text is empty; a text is never cut.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    lo = 0
    while lo < len(texts):
        hi = int(np.searchsorted(bounds, bounds[lo] + size, side="right")) - 1
        hi = min(max(hi, lo + 1), len(texts))
        yield lo, hi, raw[bounds[lo] : bounds[hi]], bounds[lo : hi + 1] - bounds[lo]
        lo = hi


def word_spans(
    raw: np.ndarray, offsets: np.ndarray, white_space: np.ndarray = _WHITE
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of words before each row (and in all).

    ``white_space`` says for each byte value whether it separates words.
    """
    n = len(raw)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    white = white_space[raw]
    edge = np.empty(n + 1, dtype=bool)
    edge[0] = edge[n] = True
    edge[1:n] = white[:-1]
    edge[offsets] = True
    starts = np.flatnonzero(edge[:n] & ~white)
    edge[1:n] = white[1:]
    edge[offsets] = True
    ends = np.flatnonzero(edge[1:] & ~white) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def running_hash(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums and factors from which ``finished_hash`` makes the hash of any span in constant time."""
    total = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_BYTE[raw] * _power_table(_BASE, len(raw))[: len(raw)], out=total[1:])
    return total, _power_table(_INVERSE, len(raw) + 1)


def finished_hash(running: tuple[np.ndarray, np.ndarray], starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    total, factors = running
    return mix((total[ends] - total[starts]) * factors[starts] + (ends - starts).astype(np.uint64))


def span_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each span; equal bytes have equal hashes wherever they stand."""
    return finished_hash(running_hash(raw), starts, ends)


def word_hashes(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word in order, and the number of words before each row (and in all)."""
    starts, ends, firsts = word_spans(raw, offsets)
    return span_hashes(_LOWER[raw], starts, ends), firsts


def shingle_sets(
    raw: np.ndarray, offsets: np.ndarray, size: int
) -> Iterator[np.ndarray]:
    """For each row, the sorted distinct hashes of its runs of ``size`` words.

    A row with fewer words has its whole sequence as one shingle; without words, none.
    """
    words, firsts = word_hashes(raw, offsets)
    factors = _power_table(_BASE, size)[:size]
    runs = np.zeros(max(0, len(words) - size + 1), dtype=np.uint64)
    for k in range(size):
        runs += words[k : k + len(runs)] * factors[k]
    runs = mix(runs)
    for lo, hi in zip(firsts[:-1], firsts[1:], strict=True):
        if hi - lo >= size:
            own = np.sort(runs[lo : hi - size + 1])
            keep = np.empty(len(own), dtype=bool)
            keep[0] = True
            np.not_equal(own[1:], own[:-1], out=keep[1:])
            yield own[keep]
        elif hi > lo:
            short = (words[lo:hi] * factors[: hi - lo]).sum(dtype=np.uint64)
            yield mix(np.array([short + np.uint64(hi - lo)], dtype=np.uint64))
        else:
            yield np.zeros(0, dtype=np.uint64)
