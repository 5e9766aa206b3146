"""Words and lines of texts, as Spark expressions and as NumPy arrays over Arrow batches.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  The Spark and NumPy forms agree on every text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = " \t\n\x0b\f\r"

#: Bytes of text hashed at once; each byte takes about 30 bytes of working memory.
SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[list(WHITESPACE.encode())] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256).astype(np.uint64)
_BYTE_CODES[_SPACE] = 0
_BASE = np.uint64(0x9E3779B97F4A7C15)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, also inside nested lambdas."""
    return F.transform(F.array(value), body)[0]


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case; every other character as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text: Column) -> Column:
    """The words of a text in order; NULL gives an empty array."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[{WHITESPACE}]+"), "")


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all bits (one-to-one)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _BASE, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the lower-cased words of all texts, and the word count of each text.

    Works on the texts' UTF-8 bytes at once: each word's hash is a polynomial in
    its byte codes, summed between word starts.  NULL texts have no words.  Long texts are hashed in
    pieces of about ``SLICE_BYTES`` that end at white space.
    """
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    counts = np.zeros(len(texts), np.int64)
    if len(texts) == 0 or offsets[-1] == offsets[0]:
        return np.empty(0, np.uint64), counts
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    bounds = offsets - offsets[0]
    found, start = [], 0
    while start < len(data):
        end = _piece_end(data, bounds, start + SLICE_BYTES)
        hashes, more = _piece_hashes(data[start:end], np.clip(bounds, start, end) - start)
        found.append(hashes)
        counts += more
        start = end
    return np.concatenate(found), counts


def _piece_end(data: np.ndarray, bounds: np.ndarray, at: int) -> int:
    """The first white space or end of a text from ``at`` on."""
    if at >= len(data):
        return len(data)
    last = int(bounds[np.searchsorted(bounds, at)])
    for a in range(at, last, 4096):
        spaces = np.flatnonzero(_SPACE[data[a:min(a + 4096, last)]])
        if len(spaces):
            return a + int(spaces[0])
    return last


def _piece_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of consecutive texts in ``data``, and their number in each text."""
    inside = ~_SPACE[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    first = bounds[:-1][bounds[:-1] < bounds[1:]]
    starts[first] = inside[first]
    at = np.flatnonzero(starts)
    counts = np.diff(np.searchsorted(at, bounds))
    if not len(at):
        return np.empty(0, np.uint64), counts
    place = np.zeros(len(data), dtype=np.int64)
    place[at[0]:] = np.arange(at[0], len(data)) - np.repeat(at, np.diff(np.append(at, len(data))))
    codes = _BYTE_CODES[_LOWER[data]] * _powers(int(place.max()) + 1)[place]
    return mix(np.add.reduceat(codes, at)), counts


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Batches cut so that each holds about ``size`` bytes of text (one long text may exceed it)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.nan_to_num(np.asarray(
            pc.binary_length(batch.column(column)).to_numpy(zero_copy_only=False), dtype=float))
        part = (np.cumsum(sizes) // size).astype(np.int64)
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts[:-1], cuts[1:]):
            yield batch.slice(a, b - a)
