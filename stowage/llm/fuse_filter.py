"""A static 3-wise binary fuse filter over 64-bit keys, built with NumPy.

The filter takes about nine bits a key, never misses a key that it was built
from, and accepts about one in 256 others.
"""

from __future__ import annotations

import math
import struct

import numpy as np

from stowage.llm.words import mixed

_HEADER = struct.Struct("<QIII")


def _places(keys: np.ndarray, seed: int, segment: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """The three slots of each key, in neighbouring segments, and its fingerprint."""
    h = mixed(keys ^ np.uint64(seed))
    first = ((h >> np.uint64(32)) * np.uint64(segments * segment)) >> np.uint64(32)
    mask = np.uint64(segment - 1)
    second = (first + np.uint64(segment)) ^ ((h >> np.uint64(18)) & mask)
    third = (first + np.uint64(2 * segment)) ^ (h & mask)
    return np.stack([first, second, third]).astype(np.int64), (mixed(h) & np.uint64(255)).astype(np.uint8)


def _peel(slots: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Rounds of (keys, the slot each has alone), or None if some keys stay stuck."""
    n = slots.shape[1]
    degree = np.bincount(slots.ravel(), minlength=size)
    owners = np.bincount(slots.ravel(), weights=np.tile(np.arange(n, dtype=float), 3), minlength=size).astype(np.int64)
    alone, rounds, done = np.flatnonzero(degree == 1), [], 0
    while len(alone):
        keys, at = np.unique(owners[alone], return_index=True)
        rounds.append((keys, alone[at]))
        done += len(keys)
        freed = slots[:, keys]
        np.subtract.at(degree, freed.ravel(), 1)
        np.subtract.at(owners, freed.ravel(), np.tile(keys, 3))
        freed = np.unique(freed)
        alone = freed[degree[freed] == 1]
    return rounds if done == n else None


def build_filter(keys: np.ndarray) -> bytes:
    """Serialise a filter of distinct uint64 ``keys``; no keys give a filter that accepts nothing."""
    n = len(keys)
    if not n:
        return b""
    segment = 1 << max(2, int(math.log(max(n, 2)) / math.log(3.33) + 2.25))
    room = n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(max(n, 3)))
    segments = max(1, math.ceil(room / segment) - 2)
    seed = 1
    while True:
        slots, prints = _places(keys, seed, segment, segments)
        size = (segments + 2) * segment
        if (rounds := _peel(slots, size)) is not None:
            break
        seed += 1
        segments += seed % 4 == 0  # tiny sets may need more room
    cells = np.zeros(size, dtype=np.uint8)
    for own, alone in reversed(rounds):
        a, b, c = slots[:, own]
        cells[alone] = prints[own] ^ cells[a] ^ cells[b] ^ cells[c]
    return _HEADER.pack(seed, segment, segments, n) + cells.tobytes()


def may_contain(filter_bytes: bytes, keys: np.ndarray) -> np.ndarray:
    """Whether each uint64 key may be among those the filter was built from."""
    if not filter_bytes:
        return np.zeros(len(keys), dtype=bool)
    seed, segment, segments, _ = _HEADER.unpack_from(filter_bytes)
    cells = np.frombuffer(filter_bytes, np.uint8, offset=_HEADER.size)
    (a, b, c), prints = _places(keys, seed, segment, segments)
    return cells[a] ^ cells[b] ^ cells[c] == prints
