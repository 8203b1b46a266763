"""Words and word n-grams of whole Arrow text columns, as NumPy arrays.

A word is a run of characters other than space and U+0009 to U+000D.  Texts
are handled in blocks of about a megabyte, so memory does not depend on how
many rows Spark hands over at once, and a longer text is one block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

# An odd multiplier and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _byte_values(lower: bool) -> np.ndarray:
    values = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if lower:
        values[65:91] = values[97:123]
    return values


_powers: dict[str, np.ndarray] = {}


def _power_table(size: int) -> tuple[np.ndarray, np.ndarray]:
    if "up" not in _powers or len(_powers["up"]) < size:
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            steps = np.full(max(size, BLOCK_BYTES + 1), base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def released(results: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pass ``results`` on, then return Arrow's unused memory.

    Python workers live on after a task, beside Spark's own memory.
    """
    yield from results
    pa.default_memory_pool().release_unused()


def text_blocks(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, UTF-8 bytes, row bounds in them); null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + BLOCK_BYTES, side="right")) - 1)
        yield row, end, data[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row]
        row = end


def find_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every word; no word runs over the end of its row."""
    inside = ~SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[bounds] = True
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1] | edge[1:-1]
    last[:-1] &= ~inside[1:] | edge[1:-1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(bounds, starts, side="right") - 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; spans are in order and do not overlap.

    ``lower`` hashes A-Z as a-z.
    """
    out = np.empty(len(starts), dtype=np.uint64)
    values, a = _byte_values(lower), 0
    while a < len(starts):
        b = max(a + 1, int(np.searchsorted(ends, starts[a] + BLOCK_BYTES, side="right")))
        piece = data[starts[a] : ends[b - 1]]
        up, down = _power_table(len(piece) + 1)
        sums = np.zeros(len(piece) + 1, dtype=np.uint64)
        np.cumsum(values[piece] * up[: len(piece)], out=sums[1:])
        s, e = starts[a:b] - starts[a], ends[a:b] - starts[a]
        out[a:b] = (sums[e] - sums[s]) * down[s] + (e - s).astype(np.uint64)
        a = b
    return mixed(out)


def ngrams(words: np.ndarray, rows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every ``width``-gram of word hashes, in row order.

    A row with fewer words gives its whole sequence as one n-gram; a row
    without words gives none.
    """
    multiplier = np.uint64(_INVERSE)
    full = max(0, len(words) - width + 1)
    sums = np.zeros(full, dtype=np.uint64)
    for k in range(width):
        sums = sums * multiplier + words[k : k + full]
    whole = rows[:full] == rows[width - 1 : width - 1 + full]
    sums, at = sums[whole], rows[:full][whole]
    first = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]]) if len(rows) else np.zeros(0, np.int64)
    counts = np.diff(np.r_[first, len(rows)])
    short = []
    for n in range(1, width):
        s = first[counts == n]
        total = np.full(len(s), n, dtype=np.uint64)
        for k in range(n):
            total = total * multiplier + words[s + k]
        short.append((total, rows[s]))
    if any(len(s) for _, s in short):
        sums = np.concatenate([sums, *(x for x, _ in short)])
        at = np.concatenate([at, *(x for _, x in short)])
        order = np.argsort(at, kind="stable")
        sums, at = sums[order], at[order]
    return mixed(sums), at
