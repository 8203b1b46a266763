"""Secret scanning with a random forest that removes false positives.

Patterns find candidate strings: long ones of key characters, and all values
assigned to a secret's name.  The forest judges each by its length, its
changes between kinds of characters, how much of it dictionary words cover,
whether it looks like part of a path, and the words around it.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowage.llm.storage import saved

CANDIDATE = re.compile(r"[A-Za-z0-9+/_=.~-]{12,}")
# Characters of context on each side of a candidate.
CONTEXT = 40
DICTIONARY_WORDS = 5_000
# Findings that the forest learns from, at most.
MOST_FINDINGS = 20_000

_NAMES = r"(?i)(?:pass(?:word|wd)?|pwd|secret|token|api[_-]?key|credential|bearer|auth)"
SECRET_WORDS = re.compile(_NAMES + r"\W{0,6}$")
# A value in quotes ends with them, another one at a space, a separator or the next field of a URL.
ASSIGNED = re.compile(
    _NAMES + r"""["'`\]]{0,2}[ \t]*(?::=|=>|[:=])[ \t]*(?:(["'`])(?P<quoted>[^\n]+?)\1|["'`]?(?P<bare>(?:(?!&\w+=)[^\s"'`,;<>])+))"""
)
HARMLESS_WORDS = re.compile(r"(?i)(?:sha\d*|md5|commit|checksum|digest|uuid|guid|isbn|iban|card|phone|order|invoice|version|example)\W{0,6}$")
# Published formats of access keys, by how they begin.
KEY_FORMATS = re.compile(r"(?:AKIA|ASIA)[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[baprs]-[A-Za-z0-9-]{10,}|sk_live_[A-Za-z0-9]{16,}|AIza[\w-]{35}")
NUMBER = re.compile(r"[\d.+/_=~-]+")

FEATURES = (
    "length", "digits", "capitals", "changes", "entropy", "dictionary", "path", "key_format", "secret_word", "harmless_word", "quoted"
)


def _kind(c: str) -> int:
    return 0 if c.isdigit() else 1 if c.islower() else 2 if c.isupper() else 3


def dictionary_share(candidate: str, dictionary: frozenset[str]) -> float:
    """The share of the characters that words of the dictionary cover, longest first."""
    low, at, covered = candidate.lower(), 0, 0
    while at < len(low):
        n = next((n for n in range(min(12, len(low) - at), 3, -1) if low[at : at + n] in dictionary), 0)
        covered += n
        at += n or 1
    return covered / max(1, len(low))


def finding_features(before: str, candidate: str, after: str, dictionary: frozenset[str]) -> list[float]:
    """The values of :data:`FEATURES` for one finding."""
    n = len(candidate)
    kinds = [_kind(c) for c in candidate]
    counts = Counter(candidate)
    return [
        float(n),
        kinds.count(0) / n,
        kinds.count(2) / n,
        sum(a != b for a, b in zip(kinds, kinds[1:], strict=False)) / n,
        -sum(c / n * math.log2(c / n) for c in counts.values()),
        dictionary_share(candidate, dictionary),
        float(candidate.count("/") > 1 or bool(re.search(r"\.[a-z]{2,4}$", candidate))),
        float(bool(KEY_FORMATS.fullmatch(candidate))),
        float(bool(SECRET_WORDS.search(before))),
        float(bool(HARMLESS_WORDS.search(before))),
        float(before[-1:] in "\"'`" and before != "" and after[:1] == before[-1:]),
    ]


def corpus_dictionary(docs: DataFrame) -> frozenset[str]:
    """The most frequent words of 4 to 12 letters in all texts."""
    words = docs.select(F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")).where(F.length("word").between(4, 12))
    top = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(DICTIONARY_WORDS)
    return frozenset(r["word"] for r in top.collect())


def _like_a_key(value: str) -> bool:
    return bool(CANDIDATE.fullmatch(value)) and any(c.isdigit() for c in value)


def _candidates(text: str) -> Iterator[tuple[int, str]]:
    """Start and string of every candidate; what lies in an assigned value is no other candidate."""
    assigned = []
    for m in ASSIGNED.finditer(text):
        kind = "quoted" if m["quoted"] else "bare"
        if value := m[kind] if m["quoted"] else m[kind].rstrip("."):
            assigned.append((m.start(kind), value))
    yield from assigned
    at = 0
    for m in CANDIDATE.finditer(text):
        start = m.start() + m[0].rstrip("=").rfind("=") + 1
        value = text[start : m.end()].rstrip(".")
        while at < len(assigned) and assigned[at][0] + len(assigned[at][1]) <= start:
            at += 1
        if _like_a_key(value) and (at == len(assigned) or assigned[at][0] >= start + len(value)):
            yield start, value


def find_candidates(docs: DataFrame, dictionary: frozenset[str]) -> DataFrame:
    """All candidates in ``docs (doc_id, text)``.

    These are strings of 12 or more key characters with a digit, and values of
    any length and characters that are assigned to a secret's name.

    Returns ``doc_id``, ``start`` and ``length`` in characters, ``features``,
    and ``label``: 1 for published key formats and strings of the first kind after
    a secret's name, 0 for plain numbers and values named as harmless, else null.
    An assignment such as ``password=value`` is reduced to its value.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                for start, value in _candidates(text or ""):
                    before, after = text[max(0, start - CONTEXT) : start], text[start + len(value) :][:1]
                    features = finding_features(before, value, after, dictionary)
                    named = dict(zip(FEATURES, features, strict=True))
                    label = None
                    if NUMBER.fullmatch(value) or named["harmless_word"]:
                        label = 0
                    elif named["key_format"] or (named["secret_word"] and _like_a_key(value)):
                        label = 1
                    out.append((doc_id, start, len(value), features, label))
            types = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.float64()), pa.int32()]
            columns = zip(*out, strict=True) if out else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    names = ["doc_id", "start", "length", "features", "label"]
    schema = "doc_id long, start long, length long, features array<double>, label int"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def judge_findings(candidates: DataFrame, findings: DataFrame) -> DataFrame:
    """Score ``candidates`` with a forest trained on labelled ``findings``.

    ``findings`` needs ``features`` and ``label``; up to ``MOST_FINDINGS`` are
    used, picked by a hash.  Adds ``score`` and ``is_secret`` (from 0.5 on).
    Where all findings have one label, or there are none, that label (or 0)
    is the score of every candidate.
    """
    findings = findings.where("label IS NOT NULL")
    n = {r["label"]: r["count"] for r in findings.groupBy("label").count().collect()}
    if len(n) < 2:
        scored = candidates.withColumn("score", F.lit(float(next(iter(n), 0))))
    else:
        share = int(min(1.0, 0.95 * MOST_FINDINGS / sum(n.values())) * 1_000_000)
        chosen = findings.where(F.pmod(F.xxhash64(*findings.columns), F.lit(1_000_000)) < share)
        forest = RandomForestClassifier(numTrees=20, maxDepth=6, seed=11, featuresCol="x", labelCol="label", probabilityCol="p")
        model = forest.fit(chosen.select(array_to_vector("features").alias("x"), "label"))
        scored = model.transform(candidates.withColumn("x", array_to_vector("features")))
        scored = scored.withColumn("score", F.get(vector_to_array("p"), F.lit(1))).drop("x", "p", "rawPrediction", "prediction")
    return scored.withColumn("is_secret", F.col("score") >= 0.5)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Find and judge all candidates of ``docs``, learning from those whose context labels them.

    Returns ``doc_id``, ``start``, ``length``, ``score`` and ``is_secret``; the
    strings themselves stay out of the result.  Null and empty texts have no
    candidates, and repeated rows repeat theirs.
    """
    candidates = saved(find_candidates(docs, corpus_dictionary(docs)), "secret-candidates")
    return judge_findings(candidates, candidates).select("doc_id", "start", "length", "score", "is_secret")
