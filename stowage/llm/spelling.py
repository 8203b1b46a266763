"""Spelling variants: words one letter apart from a much more common word.

Two words are near when one inserted, deleted or replaced character turns one
into the other.  The place of that edit lies in some window of the shorter
word, and all characters around the window are shared.  Words therefore meet
by what surrounds the window: first by either half, and where too many words
share a half, by windows cut in two again and again.

Within a task, many such groups form one block.  For every position and
letter, the block has a bit set of the words with that letter there.  All
words of a block are then matched with all others at once, 64 to a machine
word: one pass over the positions keeps, for each word, the set of those equal
so far and the sets of those with one edit so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowage.llm.storage import saved
from stowage.operators.joins import join_small

LETTER_RUN = "[A-Za-zÀ-ÿ]+"
# A window that more words share is cut in two.
CROWDED = 1024
# Words and characters of one block, at most, unless a single group has more.
BLOCK_WORDS = 512
BLOCK_CHARACTERS = 1 << 20


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only."""
    plain = F.octet_length(text) == F.char_length(text)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, upper, upper.lower()))


def letter_runs(docs: DataFrame, *kept: str) -> DataFrame:
    """One row per run of Latin letters in ``text``, as ``word`` with A-Z in lower case, and the ``kept`` columns."""
    runs = F.explode(F.regexp_extract_all("text", F.lit(f"({LETTER_RUN})")))
    return docs.select(*kept, runs.alias("word")).withColumn("word", ascii_lower(F.col("word")))


def common_words(runs: DataFrame, letters: int = 6, times: int = 5) -> DataFrame:
    """``word`` and its count ``n`` for words with so many letters that occur so many times."""
    found = runs.where(F.char_length("word") >= letters).groupBy("word").agg(F.count("*").alias("n"))
    return found.where(F.col("n") >= times)


def _surroundings(entries: DataFrame) -> DataFrame:
    """Add ``around``, what words with an edit in ``[low, high)`` share outside of it.

    ``size`` is the length of the shorter word; its end counts as a place too.
    """
    tail = F.greatest(F.col("size") - F.col("high"), F.lit(0))
    head = F.substring("word", F.lit(1), F.col("low"))
    end = F.substring("word", F.char_length("word") - tail + 1, tail)
    return entries.withColumn("around", F.concat_ws(" ", "size", "low", "high", head, end))


def _windows(words: DataFrame) -> DataFrame:
    """Each word with the windows in which it meets near words, none of them crowded."""
    length = F.char_length("word")
    sizes = F.when(length > 1, F.array(length, length - 1)).otherwise(F.array(length))
    entries = words.select("word", "n", F.explode(sizes).alias("size")).withColumns({"low": F.lit(0), "high": F.col("size") + 1})
    ready = None
    while True:
        middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
        halves = F.array(F.struct(F.col("low").alias("low"), middle.alias("high")), F.struct(middle.alias("low"), F.col("high").alias("high")))
        entries = saved(_surroundings(entries.withColumn("half", F.explode(halves)).select("word", "n", "size", "half.*")), "spelling-windows")
        crowded = entries.where("high - low > 1").groupBy("around").agg(F.count("*").alias("rows")).where(F.col("rows") > CROWDED)
        crowded = saved(crowded.select("around"), "spelling-crowded")
        settled = join_small(entries, crowded, "around", "left_anti")
        ready = settled if ready is None else ready.unionByName(settled)
        if crowded.isEmpty():
            return ready
        entries = join_small(entries, crowded, "around", "left_semi")


def _bit_rows(letters: np.ndarray, kinds: int, width: int) -> np.ndarray:
    """For each letter, the set of words that have it, as ``width`` 64-bit numbers."""
    found = np.zeros((kinds, width * 64), dtype=bool)
    found[letters, np.arange(len(letters))] = True
    return np.packbits(found, axis=1, bitorder="little").view(np.uint64)


def near_in_block(parts: list[str], groups: np.ndarray, longer: np.ndarray, to_end: np.ndarray) -> np.ndarray:
    """Which words of a block are one edit apart, as a symmetric boolean matrix.

    ``parts`` are the words' characters in the window.  Only words of the same
    group are compared, and not two ``longer`` ones.  An insertion behind the
    last character counts where the window reaches ``to_end``.
    """
    count, longest = len(parts), max(map(len, parts))
    width = -(-count // 64)
    codes = np.array(parts, dtype=f"U{longest + 2}").view(np.uint32).reshape(count, longest + 2)
    letters, codes = np.unique(codes, return_inverse=True)
    codes = codes.reshape(count, -1)  # 0 stands for "past the end"
    _, group = np.unique(groups, return_inverse=True)
    equal = _bit_rows(group, int(group.max()) + 1, width)[group]
    replaced, inserted = np.zeros_like(equal), np.zeros_like(equal)
    here = _bit_rows(codes[:, 0], len(letters), width)
    for at in range(longest + 1):
        following = _bit_rows(codes[:, at + 1], len(letters), width)
        own = codes[:, at]
        same = here[own]
        edited = equal & ~same  # the first difference is at this position
        edited[(own == 0) & ~to_end] = 0
        equal &= same
        replaced = (replaced & same) | edited
        inserted = (inserted | edited) & following[own]
        here = following
    long_words = np.packbits(np.r_[longer, np.zeros(width * 64 - count, bool)], bitorder="little").view(np.uint64)
    found = (replaced & ~long_words) | (inserted & long_words)
    found[longer] = 0
    near = np.unpackbits(found.view(np.uint8), axis=1, bitorder="little")[:, :count].astype(bool)
    return near | near.T


def _blocks(starts: np.ndarray, lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Row numbers of each block: whole groups of two or more rows."""
    block, words, longest = [], 0, 0
    for a, b in zip(starts[:-1], starts[1:], strict=True):
        if b - a < 2:
            continue
        own = int(lengths[a:b].max())
        if block and (words + b - a > BLOCK_WORDS or (words + b - a) * max(longest, own) > BLOCK_CHARACTERS):
            yield np.concatenate(block)
            block, words, longest = [], 0, 0
        block.append(np.arange(a, b))
        words, longest = words + b - a, max(longest, own)
    if block:
        yield np.concatenate(block)


def _nearest(table: pa.Table) -> Iterator[pa.RecordBatch]:
    """For each row of whole groups: how many rows are near it, and the most common of them."""
    around = table["around"].combine_chunks()
    _, group = np.unique(around.dictionary_encode().indices.to_numpy(), return_inverse=True)
    starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1], True])
    words = table["word"].to_pylist()
    n, size, low, high = (table[c].to_numpy().astype(np.int64) for c in ("n", "size", "low", "high"))
    lengths = np.array([len(w) for w in words])
    ends = lengths - np.maximum(size - high, 0)
    for rows in _blocks(starts, ends - low):
        own = [words[i] for i in rows]
        parts = [w[a:b] for w, a, b in zip(own, low[rows], ends[rows], strict=True)]
        near = near_in_block(parts, group[rows], lengths[rows] > size[rows], high[rows] > size[rows])
        order = sorted(range(len(rows)), key=lambda i: (-n[rows[i]], own[i]))
        ranked = near[:, order]
        found = np.flatnonzero(ranked.any(axis=1))
        best = [order[i] for i in ranked[found].argmax(axis=1)]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([own[i] for i in found], pa.string()),
                pa.array(near[found].sum(axis=1), pa.int64()),
                pa.array(n[rows[best]] if best else [], pa.int64()),
                pa.array([own[i] for i in best], pa.string()),
            ],
            names=["word", "n_near", "best_n", "best"],
        )


def _match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Matches rows that come sorted by ``around``; a group may span batches."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        if held is not None:
            table = pa.concat_tables([held, table])
        around = table["around"].combine_chunks()
        last = around[-1].as_py()
        changes = np.flatnonzero(np.asarray(pc.not_equal(around, last)))
        cut = int(changes[-1]) + 1 if len(changes) else 0
        if cut:
            yield from _nearest(table.slice(0, cut))
        held = table.slice(cut)
    if held is not None:
        yield from _nearest(held)


def near_words(words: DataFrame) -> DataFrame:
    """For each of ``words (word, n)`` with near words: their number, and the most common one.

    Returns ``word``, ``n_near``, ``best`` and its count ``best_n``; of equally
    common ones ``best`` is the first in code-point order.
    """
    met = _windows(words).repartition("around").sortWithinPartitions("around")
    found = met.mapInArrow(_match, "word string, n_near long, best_n long, best string")
    first = F.min(F.struct((-F.col("best_n")).alias("less"), "best"))
    found = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), first.alias("first"))
    return found.select("word", "n_near", F.col("first.best").alias("best"), (-F.col("first.less")).alias("best_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``forms (word, form)`` to the last word, twice as far in every pass."""
    reached = saved(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = saved(join_small(reached, further, "root", "left"), "spelling-roots")
        reached = step.select("word", F.coalesce("next", "root").alias("root"))
        if step.where("next IS NOT NULL").isEmpty():
            return reached


def spelling_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """Group ``words (word, n)`` under the more common words they are variants of.

    A word's ``form`` is its most common near word if that is at least
    ``ratio`` times as common, else null.  ``root`` is where the forms end, the
    word itself if it has none.  Also returns ``n``, ``n_near`` (near words)
    and ``form_n`` (the form's count).  Null and empty words are left out, and
    the counts of a repeated word are added up.
    """
    words = saved(words.where("word <> ''").groupBy("word").agg(F.sum("n").alias("n")), "spelling-words")
    found = saved(words.join(near_words(words), "word", "left"), "spelling-near")
    enough = F.col("best_n") >= ratio * F.col("n")
    found = found.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(enough, F.col("best")).alias("form"), F.when(enough, F.col("best_n")).alias("form_n")
    )
    roots = _roots(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
