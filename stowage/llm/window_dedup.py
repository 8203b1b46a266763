"""Removal of passages that earlier documents already have.

Texts are read in parts: lines, with long lines split into sentences.  Every
three consecutive parts form a window; so do a long part by itself and a text
of fewer parts as a whole.  A window that occurs more than once in the corpus
stays at its first place (smallest ``doc_id``, then part); at all later places
its parts are covered, and covered parts are removed.  Overlapping windows
merge, so a long repeated passage goes as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowage.llm.columns import set_aside
from stowage.llm.storage import saved

WINDOW = 3
# Characters from which a line is split, and from which a part is a window by itself.
LONG = 200
SENTENCE_ENDS = (". ", "! ", "? ", "。", "！", "？")


def _parts() -> Column:
    """The parts of ``text`` in order, blank ones too: ``line`` (its number) and ``part``.

    A long line of one or two sentences stays one part, so it is a window.
    """

    def of_line(line: Column, i: Column) -> Column:
        marked = line
        for end in SENTENCE_ENDS:
            # A line holds no line end of its own, so one can mark the places to split at.
            marked = F.replace(marked, F.lit(end), F.lit(end + "\n"))
        sentences = F.split(marked, "\n", -1)
        split = F.when((F.length(line) >= LONG) & (F.size(sentences) >= WINDOW), sentences).otherwise(F.array(line))
        return F.transform(split, lambda part: F.struct(i.alias("line"), part.alias("part")))

    return F.flatten(F.transform(F.split("text", "\n", -1), of_line))


def _repeats(docs: DataFrame) -> DataFrame:
    """All windows that have an earlier copy: ``doc_id, text_key``, and ``at`` and ``until``, their first and last part."""

    def hashed(x: Column, i: Column) -> Column:
        part = F.trim(x["part"])
        return F.struct(i.alias("at"), F.length(part).alias("length"), F.xxhash64(part).alias("a"), F.hash(part).alias("b"))

    def window(*parts: Column) -> Column:
        a, b = F.xxhash64(*[p["a"] for p in parts]), F.hash(*[p["b"] for p in parts])
        return F.struct(parts[0]["at"].alias("at"), parts[-1]["at"].alias("until"), a.alias("a"), b.alias("b"))

    def run(size: int) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size("parts") - size), lambda i: window(*[F.get("parts", i + k) for k in range(size)]))

    filled = docs.select("doc_id", "text_key", F.filter(F.transform(_parts(), hashed), lambda x: x["length"] > 0).alias("parts"))
    runs = F.when(F.size("parts") >= WINDOW, run(WINDOW))
    for size in range(1, WINDOW):
        runs = runs.when(F.size("parts") == size, run(size))
    alone = F.transform(F.filter("parts", lambda x: x["length"] >= LONG), lambda x: window(x))
    windows = filled.select("doc_id", "text_key", F.explode(F.concat(runs, alone)).alias("w")).select("doc_id", "text_key", "w.*")
    windows = saved(windows, "text-windows")
    here = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key", "at")
    repeated = windows.groupBy("a", "b").agg(F.min(here).alias("first"), F.count("*").alias("n")).where("n > 1").select("a", "b", "first")
    # Read back from files, so that the join can split a window that very many texts have.
    repeated = saved(repeated, "repeated-windows")
    return windows.join(repeated, ["a", "b"]).where(~here.eqNullSafe(F.col("first"))).drop("a", "b", "first")


def _flags(places: Column) -> Column:
    """An array that is true at each of the ascending ``places`` and false before and between them."""
    before = F.concat(F.array(F.lit(-1)), places)
    return F.flatten(
        F.filter(
            F.zip_with(places, before, lambda x, last: F.concat(F.array_repeat(F.lit(False), x - last - 1), F.array(x.isNotNull()))),
            lambda x: x.isNotNull(),
        )
    )


def remove_repeated_windows(docs: DataFrame) -> DataFrame:
    """Remove later copies of windows from every text.

    Lines end at ``\\n``; parts are compared without surrounding spaces, and
    blank lines neither count for a window nor go.  Returns ``docs`` with the
    remaining text in ``text``, and ``n_lines`` and ``n_removed`` (lines of
    which nothing is left).  Where ``docs`` has a column of either name, that one
    stays instead.  A null text stays null, with no lines.  Rows that repeat both
    ``doc_id`` and text count as one document, so they all keep the same parts.
    """
    held, restored = set_aside(docs, "doc_id", "text")
    keyed = held.withColumn("text_key", F.xxhash64("text"))
    places = F.flatten(F.transform(F.collect_set(F.struct("at", "until")), lambda x: F.sequence(x["at"], x["until"])))
    covered = (
        _repeats(keyed)
        .groupBy("doc_id", "text_key")
        .agg(F.array_sort(F.array_distinct(places)).alias("places"))
        .select(F.col("doc_id").alias("gone_id"), F.col("text_key").alias("gone_key"), _flags(F.col("places")).alias("gone"))
    )
    joined = keyed.join(covered, keyed["doc_id"].eqNullSafe(covered["gone_id"]) & (keyed["text_key"] == covered["gone_key"]), "left")
    left = F.filter(_parts(), lambda x, i: (F.trim(x["part"]) == "") | ~F.coalesce(F.get("gone", i), F.lit(False)))
    cut = F.col("gone").isNotNull()
    joined = joined.withColumn("left_parts", F.when(cut, left))
    left, lines = F.col("left_parts"), F.transform("left_parts", lambda x: x["line"])
    # Parts of one line join as they were; a part of another line begins a new one.
    joints = F.zip_with(left, F.concat(F.slice(lines, 1, 1), lines), lambda x, last: F.concat(F.when(x["line"] == last, "").otherwise("\n"), x["part"]))
    n_lines = F.size(F.split("text", "\n", -1))
    return (
        joined.withColumn("n_lines", F.coalesce(n_lines, F.lit(0)).cast("long"))
        .withColumn("n_removed", F.when(cut, n_lines - F.size(F.array_distinct(lines))).otherwise(0).cast("long"))
        .withColumn("text", F.when(cut, F.array_join(joints, "")).otherwise(F.col("text")))
        .select(*restored, *[c for c in ("n_lines", "n_removed") if c not in docs.columns])
    )
