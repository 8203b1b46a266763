"""A class-based bigram language model over whole corpora.

Exchange clustering puts every word into a class.  The probability of a word
is that of its class after the class of the word before, times its share in
its class.

The most frequent words are clustered first, one exchange at a time.  Rounds
over the corpus follow: each sums, for every word, the classes of its
neighbours, and moves the word to the class that makes these likeliest.  Words
of all frequencies take part.  Their counts and classes stay in a table: only
the most frequent words are broadcast, and the others are looked up by a join.

Texts are split into words once.  All passes read stored blocks of numbered
words: a block looks each of its distinct words up once, and hands over one row
for each of them, however many neighbours it has.

As neighbours, words that occur once and words that are not broadcast share
one class of their own, which is also that of unseen words.

Words are lower-cased (A-Z); every text ends with one end token.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stowage.llm.storage import saved
from stowage.llm.words import find_words, released, span_hashes, text_blocks

CLASSES = 60
# Words that the first clustering exchanges one by one, and its sweeps.
SEED_WORDS = 512
SWEEPS = 6
# Rounds in which every word may change its class.
ROUNDS = 3
# Words whose counts and classes are broadcast, at most: 24 bytes each.
HEAD_WORDS = 500_000
# Tokens in a stored block, at least, unless the task's texts end before.
BLOCK_TOKENS = 1_000_000
# Rows of words whose neighbours a task sums at once.
ROWS_AT_ONCE = 2_000
# Weight of a class's overall share in each transition.
TRANSITION_PRIOR = 5.0

# The last bits of a token's number are free for a class beside the word: one
# of CLASSES + 1 before it, or one of as many after it.
_PLACE_BITS = 7
_CLASS_BITS = 127
_AFTER = CLASSES + 1
_WORD = np.uint64(~_CLASS_BITS & (2**64 - 1))
_END = np.uint64(0x5EED5EED5EED5E00)


def _tokens(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, tokens, row bounds in them) by blocks of rows."""
    for start, end, data, bounds in text_blocks(column):
        starts, ends, rows = find_words(data, bounds)
        words = span_hashes(data, starts, ends, lower=True) & _WORD
        cuts = np.r_[0, np.cumsum(np.bincount(rows, minlength=end - start) + 1)]
        tokens = np.full(cuts[-1], _END)
        tokens[np.arange(len(words)) + rows] = words
        yield start, end, tokens, cuts


def _blocks(docs: DataFrame) -> DataFrame:
    """All texts as stored blocks: ``words``, distinct, and ``at``, the place in them of every token."""

    def block(held: list[np.ndarray]) -> pa.RecordBatch:
        found = pa.array(np.concatenate(held)).dictionary_encode()
        columns = [found.dictionary.to_numpy().tobytes(), found.indices.to_numpy().astype(np.int32).tobytes()]
        return pa.RecordBatch.from_arrays([pa.array([c], pa.binary()) for c in columns], names=["words", "at"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for _, _, tokens, _ in _tokens(batch.column(0)):
                held.append(tokens)
                size += len(tokens)
                if size >= BLOCK_TOKENS:
                    yield block(held)
                    held, size = [], 0
        if held:
            yield block(held)

    return saved(docs.select("text").mapInArrow(lambda b: released(run(b)), "words binary, at binary"), "word-blocks")


def _each_block(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The distinct words of every block, and the place in them of every token."""
    for batch in batches:
        for words, at in zip(*batch.columns, strict=True):
            yield np.frombuffer(words.as_buffer(), np.uint64), np.frombuffer(at.as_buffer(), np.int32)


def _counts(key: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(n.astype(np.int64))], names=["key", "n"])


def _sums(rows: DataFrame, count) -> DataFrame:
    """The sums of ``n`` by ``key`` over all batches that ``count`` makes of the rows."""
    return rows.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class Numbered:
    """A number for each of some words (sorted), and one for all others."""

    words: np.ndarray
    numbers: np.ndarray
    other: int

    def of(self, tokens: np.ndarray) -> np.ndarray:
        if not len(self.words):
            return np.full(len(tokens), self.other)
        at = np.minimum(np.searchsorted(self.words, tokens), len(self.words) - 1)
        return np.where(self.words[at] == tokens, self.numbers[at], self.other)


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1e-300))


def exchange_classes(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """Assign units to classes by exchange, given the counts of adjoining units.

    Units start in turn by frequency; each then moves to the class that most
    raises the likelihood of the class bigrams, until a sweep moves none.
    """
    size = len(pairs)
    classes = min(classes, size)
    order = np.argsort(-pairs.sum(axis=0), kind="stable")
    own = np.empty(size, dtype=np.int64)
    own[order] = np.arange(size) % classes
    member = np.eye(classes)[own]
    counts = member.T @ pairs @ member
    for _ in range(sweeps):
        moved = 0
        for w in order:
            if not pairs[w].any() and not pairs[:, w].any():
                continue
            member[w] = 0
            after, before, itself = pairs[w] @ member, pairs[:, w] @ member, pairs[w, w]
            old = own[w]
            counts[old] -= after
            counts[:, old] -= before
            counts[old, old] -= itself
            now = _xlogx(counts)
            rows = _xlogx(counts + after) - now
            columns = _xlogx(counts + before[:, None]) - now
            both = np.diag(counts)
            gain = rows.sum(axis=1) - np.diag(rows) + columns.sum(axis=0) - np.diag(columns)
            gain += _xlogx(both + after + before + itself) - _xlogx(both)
            total, r, c = counts, after.sum() + itself, before.sum() + itself
            left, right = total.sum(axis=1), total.sum(axis=0)
            # Other classes' margins change alike wherever the unit goes.
            gain -= _xlogx(left + before + r) - _xlogx(left + before) + _xlogx(right + after + c) - _xlogx(right + after)
            new = int(np.argmax(gain))
            own[w], member[w, new] = new, 1
            counts[new] += after
            counts[:, new] += before
            counts[new, new] += itself
            moved += new != old
        if not moved:
            break
    return own


def _seed_classes(blocks: DataFrame, words: np.ndarray) -> tuple[Numbered, np.ndarray]:
    """Classes of ``words`` (sorted) by exchange, and how often class follows class."""
    size = len(words) + 1
    units = Numbered(words, np.arange(len(words)), len(words))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = units.of(np.array([_END])).astype(np.int32)
        n = np.zeros(size * size, dtype=np.int64)
        for known, at in _each_block(batches):
            own = units.of(known).astype(np.int32)[at]
            n += np.bincount(np.r_[end, own[:-1]] * np.int32(size) + own, minlength=len(n))
        used = np.flatnonzero(n)
        yield _counts(used, n[used])

    pairs = np.zeros(size * size)
    found = _sums(blocks, count).toArrow()
    pairs[found["key"].to_numpy()] = found["n"].to_numpy()
    pairs = pairs.reshape(size, size)[:-1, :-1]
    classes = exchange_classes(pairs)
    member = np.eye(CLASSES)[classes]
    return Numbered(words, classes, CLASSES), member.T @ pairs @ member


def _evidence(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """What one neighbour of each kind says for each class of a word, as log likelihood.

    ``before`` counts the neighbours' classes before each class, ``after``
    those after it; both have a column for each class of a word.
    """
    sides = []
    for counts in (before, after):
        share = (counts.sum(axis=0) + 1) / (counts.sum() + CLASSES)
        near = counts.sum(axis=1, keepdims=True)
        sides.append(np.log((counts + TRANSITION_PRIOR * share) / (near + TRANSITION_PRIOR)) - np.log(share))
    return np.concatenate(sides)


def _packed(row: np.ndarray, place: np.ndarray, n: np.ndarray, rows: int) -> pa.Array:
    """For each of ``rows`` its places and their counts, as bytes; ``row`` ascends."""
    entries = (n.astype(np.int64) << _PLACE_BITS) | place
    cuts = 8 * np.searchsorted(row, np.arange(rows + 1))
    return pa.Array.from_buffers(pa.large_binary(), rows, [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(entries)]).cast(pa.binary())


def _unpacked(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, place and count of all that ``_packed`` put into the column."""
    column = column.cast(pa.large_binary())
    cuts = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    entries = np.frombuffer(column.buffers()[2] or b"", np.uint8)[cuts[0] : cuts[-1]].view(np.int64)
    return np.repeat(np.arange(len(column)), np.diff(cuts) // 8), entries & _CLASS_BITS, entries >> _PLACE_BITS


def _neighbours(blocks: DataFrame, near: Numbered) -> DataFrame:
    """For each distinct word of a block, how often each class is before and after it: ``key, beside``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = near.of(np.array([_END])).astype(np.uint8)
        for words, at in _each_block(batches):
            classes = near.of(words).astype(np.uint8)[at]
            before = np.r_[end, classes[:-1]]
            # The first word of a text follows an end token; let it be its own text's.
            after = np.r_[classes[1:], classes[:1]]
            ends = np.flatnonzero(at == np.flatnonzero(words == _END)[0])
            after[ends] = classes[np.r_[0, ends[:-1] + 1]]
            own = at.astype(np.int64) << _PLACE_BITS
            found, n = np.unique(np.r_[own | before, own | (after + np.uint8(_AFTER))], return_counts=True)
            beside = _packed(found >> _PLACE_BITS, found & _CLASS_BITS, n, len(words))
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), beside], names=["key", "beside"])

    return blocks.mapInArrow(lambda b: released(run(b)), "key long, beside binary")


def _whole_words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words and the sums of what is beside them, from rows in which a word's parts adjoin."""
    last, rest = np.zeros(0, dtype=np.int64), np.zeros((0, 2 * _AFTER))
    for batch in batches:
        for start in range(0, len(batch), ROWS_AT_ONCE):
            part = batch.slice(start, ROWS_AT_ONCE)
            keys = np.r_[last, part.column(0).to_numpy()]
            new = np.r_[True, keys[1:] != keys[:-1]]
            word = np.cumsum(new) - 1
            row, place, n = _unpacked(part.column(1))
            size = word[-1] + 1
            counts = np.bincount(word[len(last) :][row] * 2 * _AFTER + place, weights=n, minlength=size * 2 * _AFTER)
            counts = counts.reshape(size, 2 * _AFTER)
            counts[: len(last)] += rest
            # The last word may go on in the next rows.
            keys = keys[new]
            yield keys[:-1], counts[:-1]
            last, rest = keys[-1:], counts[-1:].copy()
    yield last, rest


def _classified(blocks: DataFrame, near: Numbered, evidence: np.ndarray) -> DataFrame:
    """Every word with the class that its neighbours' classes speak for.

    Returns ``key, n, class`` and ``beside``, the packed counts of the
    neighbours' classes (at most two for each class), as a stored table.
    """

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, counts in _whole_words(batches):
            row, place = np.nonzero(counts)
            columns = [
                pa.array(keys),
                pa.array(counts[:, :_AFTER].sum(axis=1).astype(np.int64)),
                pa.array(np.argmax(counts @ evidence, axis=1).astype(np.int32)),
                _packed(row, place, counts[row, place], len(keys)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["key", "n", "class", "beside"])

    parts = _neighbours(blocks, near).repartition("key").sortWithinPartitions("key")
    return saved(parts.mapInArrow(lambda b: released(classify(b)), "key long, n long, class int, beside binary"), "word-classes")


def _beside_classes(words: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """How often each class is before, and after, the words of each class."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(2 * _AFTER * CLASSES)
        for batch in batches:
            row, place, n = _unpacked(batch.column(1))
            sums += np.bincount(place * CLASSES + batch.column(0).to_numpy()[row], weights=n, minlength=len(sums))
        used = np.flatnonzero(sums)
        yield _counts(used, sums[used])

    found = _sums(words.select("class", "beside"), count).toArrow()
    counts = np.zeros(2 * _AFTER * CLASSES)
    counts[found["key"].to_numpy()] = found["n"].to_numpy()
    counts = counts.reshape(2 * _AFTER, CLASSES)
    return counts[:_AFTER], counts[_AFTER:]


@dataclass(frozen=True)
class ClassModel:
    """Words with counts and classes as a table, and the bounded rest of the model."""

    words: DataFrame  # key, n, class
    n_tokens: int
    n_words: int
    least_head: int  # words at least this frequent are in ``head``
    head: np.ndarray
    head_counts: np.ndarray
    head_classes: np.ndarray
    near: Numbered  # a word's class as a neighbour
    moves: np.ndarray  # log10 of a class after a neighbour's, less that of the class's size
    unseen: np.ndarray  # log10 of an unseen word after a neighbour's class


def _head(words: DataFrame, least: int) -> list[np.ndarray]:
    table = words.where(F.col("n") >= least).toArrow()
    columns = [table[c].to_numpy() for c in table.column_names]
    order = np.argsort(columns[0].view(np.uint64))
    return [columns[0].view(np.uint64)[order], *(c[order] for c in columns[1:])]


def fit_class_model(docs: DataFrame, rounds: int = ROUNDS) -> ClassModel:
    """Learn from all of ``docs (text)``; a null text is empty.

    Every count covers the whole input, and every word gets a class by its
    neighbours.  The driver gets at most ``HEAD_WORDS`` words and one count
    for each pair of classes or of ``SEED_WORDS``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, at in _each_block(batches):
            yield _counts(words, np.bincount(at, minlength=len(words)))

    blocks = _blocks(docs)
    counts = saved(_sums(blocks, count), "word-counts")
    by_count = counts.groupBy("n").agg(F.count("*").alias("words")).toPandas().sort_values("n", ascending=False)
    n_tokens, n_words = int((by_count["n"] * by_count["words"]).sum()), int(by_count["words"].sum())
    inside = by_count["n"][by_count["words"].cumsum() <= HEAD_WORDS]
    least = int(inside.min()) if len(inside) else 2**62
    head, n = _head(counts, least)
    near, moves = _seed_classes(blocks, np.unique(np.r_[head[np.lexsort((head, -n))[:SEED_WORDS]], _END]))
    before, after = np.zeros((2, _AFTER, CLASSES))
    before[:-1], after[:-1] = moves, moves.T
    for turn in range(rounds):
        words = _classified(blocks, near, _evidence(before, after))
        before, after = _beside_classes(words)
        head, n, classes = _head(words.select("key", "n", "class"), least)
        if turn < rounds - 1:
            near = Numbered(head[n > 1], classes[n > 1], CLASSES)

    sizes = np.zeros(CLASSES)
    for r in words.groupBy("class").agg((F.sum("n") + F.count("*")).alias("size")).collect():
        sizes[r["class"]] = r["size"]
    total = before.sum()
    share = before.sum(axis=0) / total if total else np.full(CLASSES, 1 / CLASSES)
    follows = (before + TRANSITION_PRIOR * share) / (before.sum(axis=1, keepdims=True) + TRANSITION_PRIOR)
    given = follows / (sizes + 1)
    # No word has a class without a share.
    moves = np.log10(np.where(share > 0, given, 1.0))
    return ClassModel(words.select("key", "n", "class"), n_tokens, n_words, least, head, n, classes, near, moves, np.log10(given.sum(axis=1)))


def score_texts(model: ClassModel, docs: DataFrame) -> DataFrame:
    """Score every text of ``docs``; its other columns, of which it needs one, stay.

    Adds ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (add-one word frequencies) and ``score`` (this model), both
    log10 probabilities of the whole text; columns of these names are
    replaced.  A null or empty text is one end token.  All words that training
    did not see count as one word.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast({k: v for k, v in vars(model).items() if k != "words"})
    kept = [c for c in docs.columns if c not in ("text", "n_tokens", "n_known", "train_tokens", "base_score", "score")]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), "text")
    added = {"tokens": T.LongType(), "known": T.LongType(), "base": T.DoubleType(), "score": T.DoubleType(), "rare": T.ArrayType(T.LongType())}
    schema = T.StructType([rows.schema["row"], *[T.StructField(name, kind) for name, kind in added.items()]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        all_log = np.log10(m["n_tokens"] + m["n_words"] + 1)
        places = Numbered(m["head"], np.arange(len(m["head"])), len(m["head"]))
        logs = np.r_[np.log10(m["head_counts"] + 1.0), 0.0]
        classes = np.r_[m["head_classes"], 0]
        first = m["near"].of(np.array([_END]))
        for batch in batches:
            for start, end, tokens, cuts in _tokens(batch.column(1)):
                word, back = np.unique(tokens, return_inverse=True)
                at = places.of(word)[back]
                rare = at == places.other
                before = np.r_[first, m["near"].of(word)[back][:-1]]
                score = np.where(rare, m["unseen"][before], m["moves"][before, classes[at]] + logs[at])
                sums = [np.add.reduceat(x, cuts[:-1]) for x in ((~rare).astype(np.int64), logs[at] - all_log, score)]
                rare_cuts = np.r_[0, np.cumsum(rare)][cuts].astype(np.int32)
                rest = (tokens | before.astype(np.uint64))[rare].view(np.int64)
                columns = [batch.column(0).slice(start, end - start), pa.array(np.diff(cuts)), *map(pa.array, sums)]
                columns.append(pa.ListArray.from_arrays(pa.array(rare_cuts), pa.array(rest)))
                yield pa.RecordBatch.from_arrays(columns, names=["row", "tokens", "known", "base", "score", "rare"])

    scored = saved(rows.mapInArrow(run, schema).withColumn("id", F.monotonically_increasing_id()), "text-scores")
    # What a rare word's class changes against an unseen word: a row for each pair of classes.
    gains = [(b, c, float(model.moves[b, c] - model.unseen[b])) for b in range(_AFTER) for c in range(CLASSES)]
    gains = F.broadcast(spark.createDataFrame(gains, "before int, class int, gain double"))
    token, found = F.col("token"), F.log10(F.col("n") + 1)
    rest = (
        scored.select("id", F.explode("rare").alias("token"))
        .select("id", token.bitwiseAND(F.lit(~_CLASS_BITS)).alias("key"), token.bitwiseAND(F.lit(_CLASS_BITS)).cast("int").alias("before"))
        .join(model.words.where(F.col("n") < model.least_head), "key")
        .join(gains, ["before", "class"])
        .groupBy("id")
        .agg(F.sum(found).alias("more_base"), F.sum(found + F.col("gain")).alias("more_score"), F.count("*").alias("more_known"))
    )

    def with_more(column: str) -> Column:
        return F.col(column) + F.coalesce(f"more_{column}", F.lit(0))

    return scored.drop("rare").join(rest, "id", "left").select(
        *[F.col("row").getField(c).alias(c) for c in kept],
        F.col("tokens").alias("n_tokens"),
        with_more("known").alias("n_known"),
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        with_more("base").alias("base_score"),
        with_more("score").alias("score"),
    )
