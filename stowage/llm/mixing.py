"""Mixing of sources to target weights, in fixed-length blocks of words.

The words of each source are packed into blocks of ``block_words``.  The mix
is a run of shards with equally many slots.  How many slots of a shard each
source fills is drawn at random, given the source's total; a source's slots
are then mapped to its blocks by a pseudorandom permutation per pass over the
source, and the blocks are joined by their number.  Every step is seeded, so
reruns agree, and no step orders or numbers the slots of the whole mix.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stowage.llm.columns import set_aside
from stowage.llm.storage import saved
from stowage.llm.words import find_words, mixed, text_blocks

WORDS = r"[^\x20\x09-\x0D]+"
# Words that one task lays out in a row; a source of any size spans many such runs.
RUN_WORDS = 4_000_000
SHARD_SLOTS = 2048
# NumPy draws exactly from fewer items than this; of more, a close approximation is drawn.
MOST_SAMPLED = 1_000_000_000


def source_targets(
    sizes: dict[str | None, int], weights: Sequence[float] = (5, 2, 1), total_share: float = 1.5, most_repeats: float = 2.0
) -> dict[str | None, float]:
    """Words to take from each source.

    Sources in order of their names (null last) weigh ``weights``, repeating,
    and share ``total_share`` of all words.  No source gives more than
    ``most_repeats`` times its size; what it cannot give is shared by weight
    among the others.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left = total_share * sum(sizes.values())
    targets, open_names = {}, [s for s in names if sizes[s]]
    while open_names:
        per_weight = left / sum(weight[s] for s in open_names)
        full = [s for s in open_names if weight[s] * per_weight > most_repeats * sizes[s]]
        if not full:
            targets |= {s: weight[s] * per_weight for s in open_names}
            break
        for s in full:
            targets[s] = most_repeats * sizes[s]
            left -= targets[s]
        open_names = [s for s in open_names if s not in targets]
    return {s: float(targets.get(s, 0.0)) for s in names}


def _draw_of_many(rng: np.random.Generator, own: np.ndarray, sample: int) -> np.ndarray:
    """How many of each kind are among ``sample`` items drawn from ``own``, for large totals.

    Kinds are drawn from the rarest on, each given those before.  A rare kind
    is binomial, as taking its items hardly changes the rest; others are normal.
    """
    drawn, total = np.zeros_like(own), int(own.sum())
    for i in np.argsort(own, kind="stable"):
        n = int(own[i])
        rest, share = total - n, sample / max(total, 1)
        spread = n * share * (1 - share) * rest / max(total - 1, 1)
        found = rng.normal(n * share, spread**0.5) if spread > 1000 else rng.binomial(n, share)
        drawn[i] = min(max(round(found), sample - rest, 0), n, sample)
        total, sample = rest, sample - int(drawn[i])
    return drawn


def _draw(slots: tuple[int, ...], part: int, parts: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Slots that each source has before shard ``part`` of ``parts``, and in it.

    These are multinomial draws per shard, given every source's total: the
    totals are halved at random again and again down to the shard, so any task
    finds any shard's counts by itself.
    """
    low, high = 0, parts
    own = np.array(slots, dtype=np.int64)
    before = np.zeros_like(own)
    while high - low > 1:
        middle, total = (low + high) // 2, int(own.sum())
        rng, sample = np.random.default_rng([seed, low, high]), total * (middle - low) // (high - low)
        if total < MOST_SAMPLED:
            left = rng.multivariate_hypergeometric(own, sample, method="marginals")
        else:
            left = _draw_of_many(rng, own, sample)
        if part < middle:
            high, own = middle, left
        else:
            low, before, own = middle, before + left, own - left
    return before, own


def permuted(at: np.ndarray, size: int, seed: int) -> np.ndarray:
    """Map places below ``size`` one to one to places below ``size``.

    A four-round Feistel network over the next even power of two; places that
    leave the range are mapped again until they fall inside.
    """
    bits = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    half, mask = np.uint64(bits), np.uint64((1 << bits) - 1)
    out = at.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for turn in range(4):
            key = np.uint64((seed * 4 + turn + 1) & (2**63 - 1))
            left, right = right, left ^ (mixed(mixed(right + np.uint64(1)) ^ key) & mask)
        out[todo] = (left << half) | right
        todo = todo[out[todo] >= size]
    return out.astype(np.int64)


@dataclass(frozen=True)
class Mix:
    """``documents``: one row each with its source's figures.  ``pieces``: one
    row per slot and document part: ``shard, slot, pass, doc_id, text_key,
    copy, start, length`` (words of the document, from ``start``)."""

    documents: DataFrame
    pieces: DataFrame


def mix_sources(docs: DataFrame, block_words: int = 128, seed: int = 17, **targets) -> Mix:
    """Draw a mix of all ``docs (doc_id, text, source)``.

    ``targets`` go to :func:`source_targets`.  A null text is empty, and a null
    source is a source of its own.  Documents without words are in no block.
    Rows that repeat a ``doc_id`` and text are separate documents.  One row per
    source is gathered on the driver.
    """
    spark = docs.sparkSession
    same = Window.partitionBy("doc_id", "text_key").orderBy("source")
    sized = saved(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.xxhash64("text").alias("text_key"),
            F.col("source").cast("string").alias("source"),
            F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long").alias("size"),
        ).withColumn("copy", F.row_number().over(same)),
        "mix-sizes",
    )
    sizes = {r["source"]: r["size"] for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    wanted = source_targets(sizes, **targets)
    names = list(wanted)
    sources = spark.createDataFrame(
        [(i, s, sizes[s], wanted[s], sizes[s] // RUN_WORDS + 1) for i, s in enumerate(names)],
        "source_no int, source string, source_size long, target double, runs long",
    )
    named = sized.withColumnRenamed("source", "_source")
    documents = named.join(sources, F.col("_source").eqNullSafe(F.col("source"))).drop("_source")

    # Lay each run's documents in a row, then number its blocks after those of earlier runs.
    run = Window.partitionBy("source_no", "run").orderBy("doc_id", "text_key", "copy").rowsBetween(Window.unboundedPreceding, -1)
    laid = saved(
        documents.where("size > 0")
        .withColumn("run", F.pmod(F.xxhash64("doc_id", "text_key", "copy"), F.col("runs")))
        .withColumn("offset", F.coalesce(F.sum("size").over(run), F.lit(0)))
        .select("source_no", "run", "doc_id", "text_key", "copy", "size", "offset"),
        "mix-layout",
    )
    earlier = Window.partitionBy("source_no").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = (
        laid.groupBy("source_no", "run")
        .agg(F.ceil(F.sum("size") / block_words).alias("blocks"))
        .withColumn("first_block", F.coalesce(F.sum("blocks").over(earlier), F.lit(0)))
    )
    blocks = {r["source_no"]: r["blocks"] for r in runs.groupBy("source_no").agg(F.sum("blocks").alias("blocks")).collect()}
    parts = (
        laid.join(runs.select("source_no", "run", "first_block"), ["source_no", "run"])
        .withColumn("b", F.explode(F.expr(f"sequence(offset div {block_words}, (offset + size - 1) div {block_words})")))
        .withColumn("from", F.greatest(F.col("b") * block_words, F.col("offset")))
        .withColumn("to", F.least((F.col("b") + 1) * block_words, F.col("offset") + F.col("size")))
        .select(
            "source_no",
            (F.col("first_block") + F.col("b")).alias("block"),
            "doc_id",
            "text_key",
            "copy",
            (F.col("from") - F.col("offset")).alias("start"),
            (F.col("from") - F.col("b") * block_words).alias("at"),
            (F.col("to") - F.col("from")).alias("length"),
        )
    )
    drawn = _slots(docs, names, sizes, wanted, blocks, seed)
    # Spark takes the slots for as few as the shards they come from, and would broadcast them.
    pieces = (
        drawn.hint("merge")
        .join(parts, ["source_no", "block"])
        .withColumn("length", F.least("length", F.col("words") - F.col("at")))
        .where("length > 0")
        .select("shard", "slot", "pass", "doc_id", "text_key", "copy", "start", "length")
    )
    return Mix(documents, pieces)


def _slots(docs: DataFrame, names: list, sizes: dict, wanted: dict, blocks: dict[int, int], seed: int) -> DataFrame:
    """Every slot of the mix: ``shard, slot, pass, source_no, block, words`` (its first ``words`` are taken)."""
    count = [blocks.get(i, 0) for i in range(len(names))]
    mean = [sizes[s] / count[i] if count[i] else 1.0 for i, s in enumerate(names)]
    slots = tuple(int(np.ceil(wanted[s] / mean[i] - 1e-9)) for i, s in enumerate(names))
    last = [int(np.ceil(wanted[s] - mean[i] * (slots[i] - 1))) for i, s in enumerate(names)]
    shards = -(-sum(slots) // SHARD_SLOTS)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.column(0).to_pylist():
                before, own = _draw(slots, shard, shards, seed)
                rows = []
                for i in np.flatnonzero(own):
                    place = np.arange(before[i], before[i] + own[i])
                    turn = place // count[i]
                    block = np.empty(len(place), dtype=np.int64)
                    for p in np.unique(turn):
                        block[turn == p] = permuted(place[turn == p] % count[i], count[i], seed + 1000 * int(i) + int(p))
                    words = np.where(place == slots[i] - 1, last[i], 2**31 - 1)
                    rows.append(pd.DataFrame({"pass": turn, "source_no": int(i), "block": block, "words": words}))
                filled = pd.concat(rows, ignore_index=True)
                order = np.random.default_rng([seed, shard, 1]).permutation(len(filled))
                filled.insert(0, "shard", shard)
                filled.insert(1, "slot", order)
                yield pa.RecordBatch.from_pandas(filled, schema=schema, preserve_index=False)

    schema = pa.schema([(n, pa.int64()) for n in ("shard", "slot", "pass", "source_no", "block", "words")])
    numbers = docs.sparkSession.range(shards)
    return numbers.mapInArrow(fill, ", ".join(f"`{n}` long" for n in schema.names))


def words_taken(mix: Mix) -> DataFrame:
    """Per document: ``doc_id, size, source_size, target`` and the words ``taken``, repeats counted."""
    key = ["doc_id", "text_key", "copy"]
    taken = mix.pieces.groupBy(*key).agg(F.sum("length").alias("taken"))
    taken = taken.select(*[F.col(c).alias(f"_{c}") for c in key], "taken")
    docs = mix.documents
    same = docs["doc_id"].eqNullSafe(taken["_doc_id"]) & (docs["text_key"] == taken["_text_key"]) & (docs["copy"] == taken["_copy"])
    return docs.join(taken, same, "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "source"
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix as documents with the columns of ``docs``.

    Each pass over a source gives a document at most once, with the words that
    the pass takes of it in their order; a document taken whole keeps its text
    as it is, and otherwise the words between two gaps keep the white space
    between them.  ``n_chars``, where present, is the new text's length.  Rows that
    repeat a ``doc_id`` and text take their other columns from one of them.
    """
    mix = mix_sources(docs, **options)
    key = ["doc_id", "text_key"]
    takes = (
        mix.pieces.groupBy(*key, "copy", "pass")
        .agg(F.sort_array(F.collect_list(F.struct("start", "length"))).alias("parts"))
        .groupBy(*key)
        .agg(F.collect_list("parts").alias("takes"))
        .select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "takes")
    )
    held, restored = set_aside(docs, "doc_id", "text")
    keyed = held.withColumn("_text_key", F.xxhash64("text")).dropDuplicates(["doc_id", "_text_key"])
    found = keyed.join(takes, keyed["doc_id"].eqNullSafe(takes["_id"]) & (keyed["_text_key"] == takes["_key"]))
    found = found.select(*held.columns, "takes")
    names, place = held.columns, held.columns.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, bounds in text_blocks(batch.column(place)):
                starts, ends, rows = find_words(data, bounds)
                first = np.searchsorted(rows, np.arange(end - start + 1))
                raw, source_rows, texts = data.tobytes(), [], []
                for i, takes in enumerate(batch.column(len(names)).slice(start, end - start).to_pylist()):
                    s, e = starts[first[i] : first[i + 1]], ends[first[i] : first[i + 1]]
                    for parts in takes:
                        texts.append(_joined(raw, bounds[i], bounds[i + 1], s, e, parts))
                        source_rows.append(start + i)
                out = batch.select(names).take(pa.array(source_rows, pa.int64()))
                yield out.set_column(place, "text", pa.array(texts, pa.string()))

    out = found.mapInArrow(cut, held.schema).select(*restored)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out


def _joined(raw: bytes, low: int, high: int, starts: np.ndarray, ends: np.ndarray, parts: list[dict]) -> str:
    """The text of the word ranges ``parts``, adjoining ranges merged."""
    spans: list[list[int]] = []
    for part in parts:
        a, b = part["start"], part["start"] + part["length"]
        if spans and spans[-1][1] == a:
            spans[-1][1] = b
        else:
            spans.append([a, b])
    if spans == [[0, len(starts)]]:
        return raw[low:high].decode()
    return "\n".join(raw[starts[a] : ends[b - 1]].decode() for a, b in spans)
