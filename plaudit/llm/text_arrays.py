"""Words and word hashes of many texts at once, on numpy arrays.

An Arrow batch of texts is handled as one run of UTF-8 bytes with the offsets
of its texts, in slices of about 256 KB, so that memory stays bounded and
no Python string is made for a word.  Words are runs of bytes other than the
six ASCII white space characters (space, tab, line feed, vertical tab, form
feed, carriage return).  Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Odd, so that it has an inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_WINDOW_FACTORS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F,
                   0xE7037ED1A0B428DB)


@dataclass
class TextSlice:
    """Texts ``first`` to ``last`` (exclusive) of a batch: bytes and offsets from 0."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


def slices(column: pa.Array | pa.ChunkedArray, size: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a text column into slices of about ``size`` bytes, whole texts only."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = pc.fill_null(column, b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        yield TextSlice(first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def portions(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that what is made from them stays small."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def word_bounds(texts: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and per text the number of its first word.

    The third array has one more entry than there are texts.
    """
    filled = ~SPACE[texts.data]
    begins, ends = filled.copy(), filled.copy()
    begins[1:] &= ~filled[:-1]
    ends[:-1] &= ~filled[1:]
    edges = texts.offsets[:-1][texts.offsets[:-1] < len(filled)]
    begins[edges] = filled[edges]
    edges = edges[edges > 0] - 1
    ends[edges] = filled[edges]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return starts, stops, np.searchsorted(starts, texts.offsets)


@cache
def _byte_codes() -> np.ndarray:
    return np.random.default_rng(20250101).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


@cache
def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def _powers_to(base: int, count: int) -> np.ndarray:
    return _powers(base, 1 << max(19, int(count).bit_length()))[:count]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, equal for equal bytes wherever they stand."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_byte_codes()[data] * _powers_to(_BASE, len(data)), dtype=np.uint64, out=sums[1:])
    inverse = _powers_to(pow(_BASE, -1, 1 << 64), len(data) + 1)
    return mixed((sums[stops] - sums[starts]) * inverse[starts])


def window_hashes(words: np.ndarray, first_word: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``width`` words within a text (at most five).

    Returns the hashes and, per text, the number of its first window.  A text
    with fewer words, but at least one, gives one window of all its words.
    """
    counts = np.diff(first_word)
    windows = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    first_window = np.concatenate([[0], np.cumsum(windows)])
    starts = (np.repeat(first_word[:-1] - first_window[:-1], windows) + np.arange(first_window[-1]))
    padded = np.concatenate([words, np.zeros(width, dtype=np.uint64)])
    total = np.zeros(len(starts), dtype=np.uint64)
    left = np.repeat(np.minimum(counts, width), windows)
    for i in range(width):
        part = padded[starts + i] * np.uint64(_WINDOW_FACTORS[i])
        total += part if counts.min(initial=width) >= width else np.where(left > i, part, np.uint64(0))
    return mixed(total + left.astype(np.uint64)), first_window
