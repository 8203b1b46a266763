"""Token counts at every prefix of a text, for byte-level BPE tokenizers.

The last token of an encoded prefix decides the rest: it is the one token
that ends there and may follow the last token of the prefix before it.  One
pass over a piece of text therefore gives the exact count of all its prefixes.
Counts are kept as steps from one character to the next, so those of a text
are its pieces' steps one after another, and pieces met before cost a lookup.

With the counts stored, "how many tokens are the first n characters?" and
"how many characters fit a budget?" need no encoding.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain
from operator import sub

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stowage.llm.bpe import SPLIT_PATTERN

COUNTS_TYPE = T.StructType([T.StructField("n_tokens", T.LongType()), T.StructField("steps", T.BinaryType())])
# Units of text, pieces and neighbouring tokens that a worker remembers, and the longest unit in characters.
REMEMBERED = 400_000
REMEMBERED_CHARACTERS = 64

_STEP = np.dtype("<i2")
_NEVER = float("inf")


def _byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    moved = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(moved)}


class PrefixCounter:
    """Counts the tokens of all prefixes by a tokenizer's JSON description."""

    def __init__(self, description: str):
        told = json.loads(description)
        split, model = told["pre_tokenizer"] or {}, told["model"]
        special = told["added_tokens"]
        if (
            (model["type"], split.get("type"), split.get("use_regex"), split.get("add_prefix_space")) != ("BPE", "ByteLevel", True, False)
            or told["normalizer"]
            or any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
            or any(t[k] for t in special for k in ("single_word", "lstrip", "rstrip", "normalized"))
        ):
            raise ValueError("only plain byte-level BPE tokenizers are supported")
        of = _byte_characters()
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        # A token made by a merge is numbered by the merge's rank, after the 256 bytes.
        names = [bytes([b]) for b in range(256)] + [bytes(of[c] for c in a + b) for a, b in merges]
        if len(set(names)) < len(names):
            raise ValueError("two merges make the same token")
        ids = {name: i for i, name in enumerate(names)}
        self.halves = [None] * 256 + [(ids[bytes(of[c] for c in a)], ids[bytes(of[c] for c in b)]) for a, b in merges]
        self.merged = {pair: 256 + i for i, pair in enumerate(self.halves[256:])}
        self.lefts: dict[int, list] = {}
        self.rights: dict[int, list] = {}
        self.allowed: dict[int, bool] = {}
        # All ends of tokens; those that are no token themselves map to -1.
        self.ends = {name[k:]: -1 for name in names for k in range(1, len(name))} | ids
        self.ends = {e: i if i < 256 or self._whole(i) else -1 for e, i in self.ends.items()}
        self.special = [t["content"] for t in special]
        self.find_special = regex.compile("|".join(regex.escape(t) for t in sorted(self.special, key=len, reverse=True)) or r"(?!)")
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.units = regex.compile(r"\s*\S+|\s+").findall
        self.spaces = regex.compile(r"\s*").match
        self.known: dict[str, bytes] = {}
        self.pieces: dict[str, list[int]] = {}
        self.apart: dict[int, bool] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens that lie at one edge while ``token`` forms, and what ends each."""
        known = self.rights if side else self.lefts
        if token not in known:
            parts, until = [], _NEVER
            at = token
            while True:
                parts.append((at, until))
                if at < 256:
                    break
                until, at = at, self.halves[at][side]
            known[token] = parts[::-1]
        return known[token]

    def _crossing(self, a: int, b: int) -> tuple[int, int] | None:
        """The first pair that merges across the border of ``a`` and ``b``, if any.

        Merges run in order of rank, the leftmost first, and each side changes
        at its edge when the token there is merged away from the border.
        """
        left, right = self._edge(a, 1), self._edge(b, 0)
        i = j = 0
        while True:
            (x, x_until), (y, y_until) = left[i], right[j]
            rank = self.merged.get((x, y), _NEVER)
            if rank < x_until and rank <= y_until and rank != _NEVER:
                return x, y
            if x_until == y_until == _NEVER:
                return None
            if x_until <= y_until:
                i += 1
            else:
                j += 1

    def _whole(self, token: int) -> bool:
        """Whether the token's own text is encoded as this one token."""
        if token < 256:
            return True
        if token not in self.allowed:
            a, b = self.halves[token]
            self.allowed[token] = self._whole(a) and self._whole(b) and self._crossing(a, b) == (a, b)
        return self.allowed[token]

    def _piece(self, piece: str) -> list[int]:
        """Tokens of the first 1, 2, ... characters of a piece that is encoded on its own."""
        if piece in self.pieces:
            return self.pieces[piece]
        data, ends, apart = piece.encode(), self.ends, self.apart
        last, counts = [0] * (len(data) + 1), [0] * (len(data) + 1)
        for end in range(1, len(data) + 1):
            start = end - 1
            while True:
                token = ends[data[start:end]]
                if token >= 0:
                    if start == 0:
                        break
                    pair = last[start] << 32 | token
                    if pair not in apart:
                        if len(apart) >= REMEMBERED:
                            apart.clear()
                        apart[pair] = self._crossing(last[start], token) is None
                    if apart[pair]:
                        break
                start -= 1
            last[end], counts[end] = token, counts[start] + 1
        out = counts[1:]
        if len(data) > len(piece):
            out = [counts[at] for at in accumulate(len(c.encode()) for c in piece)]
        if len(piece) <= REMEMBERED_CHARACTERS:
            if len(self.pieces) >= REMEMBERED:
                self.pieces.clear()
            self.pieces[piece] = out
        return out

    def _unit(self, unit: str) -> list[int]:
        """The same for white space and the other characters up to the next white space.

        A text cut in the middle may split otherwise than the whole text does:
        white space before the cut is one piece, and a cut contraction two.
        """
        out: list[int] = []
        for piece in self.split(unit):
            base = out[-1] if out else 0
            out += [base + n for n in self._piece(piece)]
            if len(piece) == 3 and piece in ("'re", "'ve", "'ll"):
                out[-2] = base + 2
        spaces = self.spaces(unit).end()
        if 1 < spaces < len(unit):
            out[spaces - 1] = self._piece(unit[:spaces])[-1]
        return out

    def _steps(self, text: str) -> bytes:
        """Steps of a text without special tokens."""
        known, out = self.known, []
        for unit in self.units(text):
            steps = known.get(unit)
            if steps is None:
                counts = self._unit(unit)
                steps = struct.pack(f"<{len(counts)}h", *map(sub, counts, chain((0,), counts)))
                if len(unit) <= REMEMBERED_CHARACTERS:
                    if len(known) >= REMEMBERED:
                        known.clear()
                    known[unit] = steps
            out.append(steps)
        return b"".join(out)

    def steps(self, text: str) -> bytes:
        """Changes of the token count with each character, as signed 16-bit numbers."""
        if not any(s in text for s in self.special):
            return self._steps(text)
        out, at = [], 0
        for found in self.find_special.finditer(text):
            before, name = text[at : found.start()], found[0]
            steps = self._steps(before)
            # Until it is complete, a special token's text is like any other.
            open_unit = (self.units(before) or [""])[-1]
            counts = self._unit(open_unit + name)[len(open_unit) :]
            known = int(np.frombuffer(self._steps(open_unit), _STEP).sum())
            counts[-1] = known + 1
            out += [steps, np.diff(counts, prepend=known).astype(_STEP).tobytes()]
            at = found.end()
        return b"".join([*out, self._steps(text[at:])])


@lru_cache(maxsize=2)
def _counter(description: str) -> PrefixCounter:
    """One counter a worker, so that what it remembers serves all its tasks."""
    return PrefixCounter(description)


def read_description(spark: SparkSession, path: str) -> str:
    """A tokenizer's JSON file as text."""
    return spark.read.text(path, wholetext=True).first()[0]


def prefix_counts(text: Column, description: str) -> Column:
    """``n_tokens`` of the whole text, and ``steps`` for the questions below.

    ``description`` is the tokenizer's JSON.  No begin or end token is added,
    and special tokens written in a text count as one.  A null text counts as
    empty and has no tokens.
    """

    @F.arrow_udf(COUNTS_TYPE)
    def count(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _counter(description)
        for column in columns:
            parts = [counter.steps(t.as_py() or "") for t in column]
            totals = [int(np.frombuffer(p, _STEP).sum(dtype=np.int64)) for p in parts]
            yield pa.StructArray.from_arrays([pa.array(totals, pa.int64()), pa.array(parts, pa.binary())], names=["n_tokens", "steps"])

    return count(text)


def _counts(steps: bytes | None) -> np.ndarray:
    return np.cumsum(np.frombuffer(steps or b"", _STEP), dtype=np.int64)


@F.pandas_udf(T.LongType())
def tokens_of_first(steps: pd.Series, characters: pd.Series) -> pd.Series:
    """Tokens of a text's first characters; all of them when it is shorter."""
    return pd.Series([int(_counts(s[: 2 * max(0, int(n))])[-1:].sum()) for s, n in zip(steps, characters, strict=True)], dtype="int64")


@F.pandas_udf(T.LongType())
def characters_within(steps: pd.Series, budget: pd.Series) -> pd.Series:
    """The most characters from the start of a text that encode to at most ``budget`` tokens."""

    def most(s: bytes, n: int) -> int:
        fits = np.flatnonzero(_counts(s) <= n)
        return int(fits[-1]) + 1 if len(fits) and n >= 0 else 0

    return pd.Series([most(s, int(n)) for s, n in zip(steps, budget, strict=True)], dtype="int64")


def with_token_counts(docs: DataFrame, description: str) -> DataFrame:
    """Add ``n_tokens`` and ``token_steps`` to ``docs``, replacing columns of these names."""
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("n_tokens", "token_steps")]
    both = docs.select(*kept, prefix_counts(F.col("text"), description).alias("token_steps"))
    return both.select(*kept, F.col("token_steps.n_tokens").alias("n_tokens"), F.col("token_steps.steps").alias("token_steps"))
