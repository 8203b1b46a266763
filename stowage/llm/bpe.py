"""Byte-level BPE encoding and decoding of whole text columns.

Pieces of a text (the matches of the split pattern) are encoded many at a
time.  Pieces of similar length form a padded matrix of token ids; in every
round each row merges its leftmost pair of lowest rank, and the matrix is
compacted.  Pairs are looked up in a hash table of all pairs that make a
token.  Each worker remembers the pieces it has met, up to a fixed number.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stowage.llm.words import text_blocks

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Pieces a worker remembers; cells of one matrix; longest piece that goes in a matrix.
REMEMBERED = 400_000
MATRIX_CELLS = 1 << 18
MATRIX_BYTES = 256

_NONE = np.int32(2**31 - 1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def flat_parts(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The parts ``values[start : start + length]`` one after another."""
    ends = np.cumsum(lengths)
    if not len(ends):
        return values[:0]
    return values[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1])]


class BytePairEncoder:
    """Encodes pieces by the ranks of byte strings; a token's id is its rank."""

    def __init__(self, tokens: list[bytes | None]):
        self.token_ids = {t: i for i, t in enumerate(tokens) if t is not None}
        ranks = self.token_ids
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        pairs = {
            (ranks[t[:k]] << 32 | ranks[t[k:]]): i for t, i in ranks.items() for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks
        }
        self._fill(np.fromiter(pairs, np.int64, len(pairs)), np.fromiter(pairs.values(), np.int32, len(pairs)))
        both = np.arange(1 << 16)
        self.of_two_bytes = self._ranks(self.of_byte[both >> 8], self.of_byte[both & 255])
        self.forget()

    def forget(self) -> None:
        """Start without any known piece."""
        self.known: dict[str, int] = {}
        self.ids, self.starts, self.lengths = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _fill(self, keys: np.ndarray, values: np.ndarray) -> None:
        """An open hash table: a pair lies at its home slot or soon after it."""
        bits = max(4, int(len(keys) * 4).bit_length())
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys, self.values = np.full(1 << bits, -1, dtype=np.int64), np.full(1 << bits, _NONE)
        slot, todo, self.reach = self._home(keys), np.arange(len(keys)), 0
        while len(todo):
            free = todo[self.keys[slot[todo]] < 0]
            _, one = np.unique(slot[free], return_index=True)
            won = free[one]
            self.keys[slot[won]], self.values[slot[won]] = keys[won], values[won]
            todo = todo[self.keys[slot[todo]] != keys[todo]]
            slot[todo] = (slot[todo] + 1) & self.mask
            self.reach += 1

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * _MIX) >> self.shift).astype(np.int64)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each merged pair, or ``_NONE`` where there is none."""
        keys = (left.astype(np.int64) << 32) | right
        slot = self._home(keys)
        out = np.full(len(keys), _NONE)
        todo = np.arange(len(keys))
        for _ in range(self.reach):
            at = slot[todo]
            found = self.keys[at]
            hit = found == keys[todo]
            out[todo[hit]] = self.values[at[hit]]
            todo = todo[~hit & (found >= 0)]
            if not len(todo):
                break
            slot[todo] = (slot[todo] + 1) & self.mask
        return out

    def _merge_matrix(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces one after another, and how many each has."""
        lengths = np.array([len(p) for p in pieces])
        width = int(lengths.max())
        raw = np.zeros((len(pieces), width), dtype=np.int64)
        raw[np.arange(width) < lengths[:, None]] = np.frombuffer(b"".join(pieces), np.uint8)
        ids = self.of_byte[raw]
        ranks = np.full((len(pieces), width), _NONE)
        ranks[:, :-1] = self.of_two_bytes[raw[:, :-1] << 8 | raw[:, 1:]]
        ranks[np.arange(width) >= lengths[:, None] - 1] = _NONE
        out, sizes, rows = np.empty_like(ids), lengths.copy(), np.arange(len(pieces))
        while len(rows):
            at = ranks.argmin(axis=1)  # the leftmost of the lowest
            best = ranks[np.arange(len(rows)), at]
            done = best == _NONE
            if done.any():
                out[rows[done], : ids.shape[1]], sizes[rows[done]] = ids[done], lengths[done]
                go = ~done
                rows, ids, ranks, lengths, at, best = rows[go], ids[go], ranks[go], lengths[go], at[go], best[go]
                if not len(rows):
                    break
            # Put the merged token in place and close the gap behind it.
            each, lengths = np.arange(len(rows)), lengths - 1
            ids[each, at] = best
            keep = np.arange(ids.shape[1]) != (at + 1)[:, None]
            ids = ids[keep].reshape(len(rows), -1)
            ranks = ranks[keep].reshape(len(rows), -1)
            ranks[each, at] = _NONE
            for left in (at - 1, at):
                ok = np.flatnonzero((left >= 0) & (left + 1 < lengths))
                k = left[ok]
                ranks[ok, k] = self._ranks(ids[ok, k], ids[ok, k + 1])
        return out[np.arange(out.shape[1]) < sizes[:, None]], sizes

    def _merge_long(self, piece: bytes) -> list[int]:
        """The same merges for one long piece, with a heap of its pairs."""
        ids: list[int] = self.of_byte[np.frombuffer(piece, np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        first = self._ranks(np.array(ids[:-1]), np.array(ids[1:])).tolist()
        heap = [(r, i, ids[i], ids[i + 1]) for i, r in enumerate(first) if r != _NONE]
        heapq.heapify(heap)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if ids[i] != left or j >= len(ids) or ids[j] != right:
                continue
            ids[i], ids[j], after[i] = rank, -1, after[j]
            if after[j] < len(ids):
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(ids) and (r := int(self._ranks(np.array([ids[a]]), np.array([ids[b]]))[0])) != _NONE:
                    heapq.heappush(heap, (r, a, ids[a], ids[b]))
        return [x for x in ids if x >= 0]

    def learn(self, pieces: Iterable[str]) -> None:
        """Encode the pieces that are not known yet."""
        new = [p for p in pieces if p not in self.known]
        raw = [p.encode() for p in new]
        order = np.argsort([len(b) for b in raw], kind="stable").tolist()
        found, sizes, a = [], [], 0
        merged = [i for i in order if raw[i] not in self.token_ids]
        whole = [i for i in order if raw[i] in self.token_ids]
        found.append(np.array([self.token_ids[raw[i]] for i in whole], dtype=np.int32))
        sizes.append(np.ones(len(whole), dtype=np.int64))
        while a < len(merged):
            width, b = len(raw[merged[a]]), a + 1
            if width > MATRIX_BYTES:
                found.append(np.array(self._merge_long(raw[merged[a]]), dtype=np.int32))
                sizes.append(np.array([len(found[-1])]))
            else:
                # Rows up to a quarter longer than the shortest share its matrix.
                most = min(MATRIX_BYTES, width * 5 // 4)
                while b < len(merged) and len(raw[merged[b]]) <= most and (b - a) * width < MATRIX_CELLS:
                    b += 1
                ids, counts = self._merge_matrix([raw[i] for i in merged[a:b]])
                found.append(ids)
                sizes.append(counts)
            a = b
        lengths = np.concatenate(sizes)
        self.known.update(zip([new[i] for i in whole + merged], range(len(self.known), len(self.known) + len(new)), strict=True))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, *found])

    def encode(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, given as pieces, and the bounds of each text in them."""
        if len(self.known) > REMEMBERED:
            self.forget()
        self.learn(set().union(*texts))
        count = sum(map(len, texts))
        numbers = np.fromiter(map(self.known.__getitem__, chain.from_iterable(texts)), np.int64, count)
        lengths = self.lengths[numbers]
        ends = np.r_[0, np.cumsum(lengths)]
        return flat_parts(self.ids, self.starts[numbers], lengths), ends[np.r_[0, np.cumsum([len(t) for t in texts], dtype=np.int64)]]


def read_ranks(spark: SparkSession, path: str) -> list[bytes | None]:
    """Read a rank file with a base64 token and its rank on each line."""
    ranks = {}
    for row in spark.read.text(path).where("value <> ''").collect():
        token, rank = row["value"].split()
        ranks[int(rank)] = base64.b64decode(token)
    return [ranks.get(i) for i in range(max(ranks) + 1)]


# One encoder per worker and vocabulary, kept between tasks.
_encoders: dict[int, BytePairEncoder] = {}


def _encoder(key: int, tokens: list[bytes | None]) -> BytePairEncoder:
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = BytePairEncoder(tokens)
    return _encoders[key]


def encode(docs: DataFrame, tokens: list[bytes | None], pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add ``ids array<int>``, the token ids of the whole ``text``.

    Each match of ``pattern`` is encoded by itself and no special tokens are
    recognised.  A null or empty text has no ids.  Other columns stay; an
    ``ids`` column in the input is replaced.
    """
    docs = docs.drop("ids")
    schema = T.StructType([*docs.schema.fields, T.StructField("ids", T.ArrayType(T.IntegerType()))])
    shared = docs.sparkSession.sparkContext.broadcast(tokens)
    key, place = hash((tuple(tokens), pattern)), docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, split = _encoder(key, shared.value), regex.compile(pattern).findall
        for batch in batches:
            texts = pc.fill_null(batch.column(place), "")
            for start, end, _, _ in text_blocks(texts):
                flat, cuts = encoder.encode([split(t) for t in texts.slice(start, end - start).to_pylist()])
                ids = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(flat))
                yield pa.RecordBatch.from_arrays([*batch.slice(start, end - start).columns, ids], names=schema.names)

    return docs.mapInArrow(run, schema)


def decode(docs: DataFrame, tokens: list[bytes | None]) -> DataFrame:
    """Add ``decoded binary``, the bytes of the tokens in ``ids``; null ids give no bytes."""
    docs = docs.drop("decoded")
    schema = T.StructType([*docs.schema.fields, T.StructField("decoded", T.BinaryType())])
    shared, place = docs.sparkSession.sparkContext.broadcast(tokens), docs.columns.index("ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = np.array([len(t or b"") for t in shared.value])
        starts, raw = np.cumsum(lengths) - lengths, np.frombuffer(b"".join(t or b"" for t in shared.value), np.uint8)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                own = batch.slice(start, 256)
                ids = own.column(place)
                flat = ids.flatten().to_numpy()
                bounds = np.r_[0, np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(), dtype=np.int64)]
                ends = np.r_[0, np.cumsum(lengths[flat])]
                data = flat_parts(raw, starts[flat], lengths[flat])
                texts = pa.Array.from_buffers(
                    pa.large_binary(), len(ids), [None, pa.py_buffer(ends[bounds].astype(np.int64)), pa.py_buffer(data)]
                )
                yield pa.RecordBatch.from_arrays([*own.columns, texts.cast(pa.binary())], names=schema.names)

    return docs.mapInArrow(run, schema)


def ids_digest(ids: str = "ids") -> Column:
    """SHA-256 of the decimal ids joined by commas, in lower-case hex."""
    return F.sha2(F.array_join(F.col(ids).cast("array<string>"), ",").cast("binary"), 256)
