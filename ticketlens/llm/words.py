"""Vectorised word hashing over Arrow string batches.

Words are maximal runs of bytes other than space and 0x09-0x0D; A-Z count as a-z.
All functions work on the raw UTF-8 buffer of a batch, so cost is a few numpy passes
per byte and memory follows the size of the slice, not the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2_000_000

_U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Finalise 64-bit values so that every input bit affects every output bit."""
    x = x.astype(_U64, copy=True)
    x ^= x >> _U64(30)
    x *= _U64(0xBF58476D1CE4E5B9)
    x ^= x >> _U64(27)
    x *= _U64(0x94D049BB133111EB)
    x ^= x >> _U64(31)
    return x


_BYTE_CODE = mix(np.arange(1, 257, dtype=_U64) * _U64(_BASE))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=_U64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class Words(NamedTuple):
    """Words of a run of texts: ``first[i]:first[i + 1]`` are the words of text i."""

    first: np.ndarray
    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray  # lower-cased bytes that start and end refer to


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of non-empty byte ranges: a polynomial in the codes of their bytes, mixed."""
    if not len(start):
        return np.zeros(0, _U64)
    length = end - start
    before = np.cumsum(length) - length
    offset = np.arange(int(length.sum())) - np.repeat(before, length)
    codes = _BYTE_CODE[data[np.repeat(start, length) + offset]]
    codes *= _powers(_BASE, int(length.max()) + 1)[offset]
    return mix(np.add.reduceat(codes, before) + length.astype(_U64))


def hash_words(data: np.ndarray, bounds: np.ndarray) -> Words:
    """Words of texts stored back to back in ``data``; text i is ``bounds[i]:bounds[i + 1]``."""
    n_texts = len(bounds) - 1
    low = _LOWER[data]
    inside = ~_SPACE[low]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cut = bounds[:-1][(bounds[:-1] < len(data)) & (bounds[:-1] < bounds[1:])]
    begins[cut] |= inside[cut]
    start = np.flatnonzero(begins)
    stop = ~inside
    stop[cut] = True
    breaks = np.append(np.flatnonzero(stop | begins), len(data))
    end = breaks[np.searchsorted(breaks, start, side="right")]
    hashes = hash_spans(low, start, end)
    first = np.searchsorted(start, bounds)
    first[n_texts] = len(start)
    return Words(first, hashes, start, end, low)


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string array into runs of about ``size`` bytes; nulls count as empty.

    Yields (first row, row after the last, bytes, bounds). A longer text is a run of its own.
    """
    texts = texts.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    raw = np.frombuffer(body, dtype=np.uint8) if body is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1)
        to = min(to, len(texts))
        yield at, to, raw[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        at = to


def ngram_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``size``-word shingles of each text, as (text index, hash), sorted by both.

    A text with fewer words gives its whole word sequence as one shingle; one without words, none.
    """
    n = np.diff(words.first)
    count = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    text = np.repeat(np.arange(len(n)), count)
    at = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count) + words.first[:-1][text]
    length = np.minimum(n, size)[text]
    value = np.zeros(len(text), dtype=_U64)
    for k in range(size):
        inside = length > k
        value[inside] = mix(value[inside] * _U64(_BASE) + words.hashes[at[inside] + k])
    value = mix(value + length.astype(_U64))
    order = np.lexsort((value, text))
    text, value = text[order], value[order]
    keep = np.ones(len(text), dtype=bool)
    keep[1:] = (text[1:] != text[:-1]) | (value[1:] != value[:-1])
    return text[keep], value[keep]


def as_long(values: np.ndarray) -> np.ndarray:
    """Reinterpret unsigned hashes as Spark's signed BIGINT."""
    return np.ascontiguousarray(values, dtype=_U64).view(np.int64)
