"""Hashes of all words of a batch of texts at once.

A word is a run of other than ASCII white space, with A-Z in lower case.
Its hash is a polynomial in the bytes' random values, read off a running
sum over the whole batch, so no word is ever a Python object.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BATCH_BYTES = 1 << 22
_STEP = np.uint64(0x9E3779B97F4A7C15)
_ROOT = 0xD1342543DE82EF95  # odd, so its powers have inverses modulo 2**64


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over the whole word; distinct values stay distinct."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def mix_pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One hash for ordered pairs of hashes."""
    return mix(a * np.uint64(0xFF51AFD7ED558CCD) + (b ^ (b >> np.uint64(32))) * np.uint64(0xC4CEB9FE1A85EC53))


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_EXACT = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _STEP)
_FOLDED = _EXACT[_LOWER]
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """The first ``n`` powers of the root and of its inverse."""
    if len(_powers[0]) < n:
        n = max(n, BATCH_BYTES + 1)
        for k, root in enumerate((_ROOT, pow(_ROOT, -1, 1 << 64))):
            factors = np.full(n, root, np.uint64)
            factors[0] = 1
            _powers[k] = np.cumprod(factors)
    return _powers


def running_hash(data: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """Sums from which the hash of any span of ``data`` can be read."""
    up, _ = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED if fold_case else _EXACT)[data] * up[:len(data)], out=total[1:])
    return total


def spans_of(total: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte spans [start, end) under a running hash."""
    _, down = _power_tables(len(total))
    return mix((total[ends] - total[starts]) * down[starts])


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte spans [start, end) of ``data``, with A-Z in lower case."""
    return spans_of(running_hash(data, fold_case=True), starts, ends)


def text_batches(texts: pa.Array, limit: int = BATCH_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of runs of texts of about ``limit`` bytes; null is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield at, data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at]
        at = to


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, counts) of the words of the texts between ``offsets``; counts are per text."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_SPACE[data]
    begins = inside[1:] & ~inside[:-1]
    finishes = inside[:-1] & ~inside[1:]
    cuts = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]  # a word ends where its text does
    begins[cuts] = finishes[cuts] = True
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes)
    return starts, ends, np.diff(np.searchsorted(starts, offsets))
