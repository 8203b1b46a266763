"""Toxicity scores from a weighted grammar of finite-state transducers.

A lexicon turns words into symbols: insults (with a learned weight), threats,
targets, negations and reported speech.  Three small transducers rewrite the
symbols of a clause: one marks what is aimed at a person, one what is negated
and one what is reported.  Their composition runs once over each clause that
has a hit, and the strongest reading of each kind goes into a logistic score.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stowage.llm.columns import set_aside
from stowage.llm.id_marks import texts_of
from stowage.llm.storage import saved
from stowage.llm.words import released

# Labelled documents that the weights are fitted on, at most; entries of the lexicon, at most.
MOST_EXAMPLES = 20_000
MOST_ENTRIES = 5_000
# A learned entry is a short word or begins a longer one with so many letters,
# and is at least so many times as frequent in toxic documents as in others.
STEM_LETTERS = range(4, 13)
# Chinese and Japanese have no spaces: there a word may begin at every character.
UNSPACED = "\u3040-\u30ff\u3400-\u9fff"
UNSPACED_LETTERS = range(2, 5)
LEAST_RATIO = 8.0

# Common words of English, German, French and Spanish for each symbol.
TARGETS = "you your yours he him she her they them du dich dir ihr euch sie vous tu toi votre tú te usted ustedes ellos"
NEGATIONS = "not never no isn't aren't nobody nicht kein keine nie ne pas jamais nunca jamás ningún"
REPORTS = "said says wrote called quoted allegedly sagte sagt schrieb nannte dit disait écrit dijo dice escribió llamó"
INSULTS = "idiot moron loser scum worthless stupid pathetic disgusting dumpfbacke vollidiot trottel crétin imbécile connard imbécil estúpido"
THREATS = "kill hurt destroy murder strangle umbringen verprügeln töten tuer frapper matar golpear"
SEED_WEIGHT = 3.0

QUOTES = "\"“”„«»"
LETTERS = re.compile(rf"[{QUOTES}]|[^\W\d_{UNSPACED}]+(?:'[^\W\d_{UNSPACED}]+)?|[{UNSPACED}](?=([{UNSPACED}]{{0,3}}))")
IS_UNSPACED = re.compile(f"[{UNSPACED}]").match
CLAUSES = re.compile(r"[.!?;\n]+")


def word_stems(word: str) -> list[str]:
    """What the lexicon may hold of a word: all of a short one, else its beginnings."""
    if IS_UNSPACED(word):
        return [word[:n] for n in UNSPACED_LETTERS if n <= len(word)]
    return [word[:n] for n in STEM_LETTERS if n <= len(word)] or [word]


@dataclass(frozen=True)
class Transducer:
    """A deterministic letter transducer: ``arcs[state, symbol] = (next state, output)``.

    Symbols without an arc of their own take the state's arc for ``""``, which
    passes them on unless it names an output.
    """

    start: object
    arcs: dict

    def step(self, state: object, symbol: str) -> tuple[object, str]:
        if (state, symbol) in self.arcs:
            return self.arcs[state, symbol]
        following, output = self.arcs.get((state, ""), (state, ""))
        return following, output or symbol

    def run(self, symbols: Iterable[str]) -> list[str]:
        state, out = self.start, []
        for symbol in symbols:
            state, output = self.step(state, symbol)
            out.append(output)
        return out


def compose(first: Transducer, second: Transducer, symbols: set[str]) -> Transducer:
    """One transducer that feeds the output of ``first`` to ``second``."""
    start = (first.start, second.start)
    arcs, todo = {}, [start]
    seen = {start}
    while todo:
        a, b = state = todo.pop()
        for symbol in symbols:
            a_next, middle = first.step(a, symbol)
            b_next, output = second.step(b, middle)
            arcs[state, symbol] = ((a_next, b_next), output)
            if (a_next, b_next) not in seen:
                seen.add((a_next, b_next))
                todo.append((a_next, b_next))
    return Transducer(start, arcs)


OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT, QUOTE = "word", "insult", "threat", "target", "negation", "report", "quote"
SYMBOLS = {OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT, QUOTE}


def _marking(trigger: str, mark: str, reach: int) -> Transducer:
    """Mark insults and threats within ``reach`` words after ``trigger``."""
    arcs = {(0, trigger): (reach, trigger)}
    for left in range(1, reach + 1):
        arcs[left, trigger] = (reach, trigger)
        arcs[left, ""] = (left - 1, "")
        for act in (INSULT, THREAT):
            for marks in ("", "+aimed", "+denied", "+aimed+denied"):
                arcs[left, act + marks] = (left - 1, act + marks + ("" if mark in marks else mark))
    return Transducer(0, arcs)


def clause_grammar() -> Transducer:
    """Aimed at someone, then negated, then reported; acts may be marked as aimed before."""
    marks = ["", "+aimed", "+denied", "+aimed+denied"]
    passed = SYMBOLS | {act + m for act in (INSULT, THREAT) for m in marks}
    aimed_denied = compose(_marking(TARGET, "+aimed", 8), _marking(NEGATION, "+denied", 3), passed)
    return compose(aimed_denied, _marking(REPORT, "+reported", 12), SYMBOLS | {INSULT + "+aimed", THREAT + "+aimed"})


def _quoted_before() -> Transducer:
    """From right to left: mark acts in quotation marks that a reporting word follows."""
    arcs = {}
    near, inside = range(3, 0, -1), range(20, 0, -1)
    for state in [0, *(("near", k) for k in near), *(("inside", k) for k in inside)]:
        arcs[state, REPORT] = (("near", near[0]), REPORT)
    for k in near:
        arcs[("near", k), ""] = (("near", k - 1) if k > 1 else 0, "")
        arcs[("near", k), QUOTE] = (("inside", inside[0]), QUOTE)
    for k in inside:
        following = ("inside", k - 1) if k > 1 else 0
        arcs[("inside", k), ""] = (following, "")
        arcs[("inside", k), QUOTE] = (0, QUOTE)
        for act in (INSULT, THREAT):
            for marks in ("", "+aimed", "+denied", "+aimed+denied"):
                arcs[("inside", k), act + marks] = (following, act + marks + "+reported")
    return Transducer(0, arcs)


# Readings of a clause, and the weight each has before anything is learned.
KINDS = {"insult": 1.0, "insult+aimed": 1.2, "threat+aimed": 1.0, "threat": 0.2, "softened": 0.3}


def _kind(output: str) -> str:
    return "softened" if "+denied" in output or "+reported" in output else output


class ClauseReader:
    """Finds the readings of a text, given the lexicon ``stem -> weight``."""

    def __init__(self, lexicon: dict[str, float]):
        self.words = dict.fromkeys(QUOTES, QUOTE)
        self.words |= {w: s for s, listed in ((TARGET, TARGETS), (NEGATION, NEGATIONS), (REPORT, REPORTS)) for w in listed.split()}
        self.acts = {w: (INSULT, weight) for w, weight in lexicon.items()}
        self.acts |= {w: (THREAT, SEED_WEIGHT) for w in THREATS.split() if w not in self.acts}
        self.finder = ahocorasick.Automaton()
        for w in self.acts:
            self.finder.add_word(w, len(w))
        self.finder.make_automaton()
        self.grammar = clause_grammar()
        # Read from right to left: acts whose target follows, as in "kill you".
        self.followed = _marking(TARGET, "+aimed", 3)
        self.quoted = _quoted_before()

    def _symbol(self, word: str) -> tuple[str, float]:
        if word in self.words:
            return self.words[word], 0.0
        found = [self.acts[s] for s in word_stems(word) if s in self.acts]
        return max(found, key=lambda x: x[1]) if found else (OTHER, 0.0)

    def features(self, text: str) -> list[float]:
        """The strongest weight of each of :data:`KINDS` in any clause."""
        best, low = dict.fromkeys(KINDS, 0.0), text.lower()
        hits = {e - n + 1 for e, n in self.finder.iter(low)}
        hits = sorted(h for h in hits if not h or not low[h - 1].isalpha() or IS_UNSPACED(low, h) or IS_UNSPACED(low, h - 1))
        at = 0
        while at < len(hits):
            before = max((low.rfind(c, 0, hits[at]) for c in ".!?;\n"), default=-1)
            end = CLAUSES.search(low, hits[at])
            end = end.start() if end else len(low)
            clause = [self._symbol(m[0] + (m[1] or "")) for m in LETTERS.finditer(low, before + 1, end)]
            symbols = self.followed.run([s for s, _ in reversed(clause)])
            symbols = self.grammar.run(reversed(symbols))
            symbols = self.quoted.run(reversed(symbols))
            for output, (_, weight) in zip(reversed(symbols), clause, strict=True):
                if weight:
                    kind = _kind(output)
                    best[kind] = max(best[kind], weight)
            at = bisect_left(hits, end)
        return list(best.values())


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: dict[str, float]
    weights: np.ndarray  # of KINDS, then the bias


def _stem_counts(examples: DataFrame) -> DataFrame:
    """In how many toxic and other documents each short word and word beginning occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                words = {m[0] + (m[1] or "") for m in LETTERS.finditer((text or "").lower())}
                counts[toxic].update({s for w in words for s in word_stems(w)})
            if len(counts[0]) + len(counts[1]) > 1_000_000:
                yield from _count_batches(counts)
                counts = (Counter(), Counter())
        yield from _count_batches(counts)

    return (
        examples.select("text", "toxic")
        .mapInArrow(lambda b: released(run(b)), "stem string, toxic long, other long")
        .groupBy("stem")
        .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    )


def _count_batches(counts: tuple[Counter, Counter]) -> Iterator[pa.RecordBatch]:
    other, toxic = counts
    stems = list(other.keys() | toxic.keys())
    for a in range(0, len(stems), 100_000):
        part = stems[a : a + 100_000]
        columns = [pa.array(part, pa.string()), pa.array([toxic[s] for s in part], pa.int64()), pa.array([other[s] for s in part], pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, names=["stem", "toxic", "other"])


def _learned_lexicon(examples: DataFrame) -> dict[str, float]:
    """The listed insults, and short words and word beginnings that mark toxic documents.

    With many candidates some look telling by chance, so a beginning must be
    less likely by chance than one in the number of candidates of its length.
    """
    n = {r["toxic"]: r["count"] for r in examples.groupBy("toxic").count().collect()}
    toxic_share = (n.get(1, 0) + 0.5) / (n.get(0, 0) + n.get(1, 0) + 1)
    counts = saved(_stem_counts(examples), "stem-counts")
    ratio = ((F.col("toxic") + 0.5) / (n.get(1, 0) + 1)) / ((F.col("other") + 0.5) / (n.get(0, 0) + 1))
    seen = F.col("toxic") + F.col("other")
    evidence = F.col("toxic") * F.log(F.col("toxic") / seen / toxic_share)
    evidence += F.when(F.col("other") > 0, F.col("other") * F.log(F.col("other") / seen / (1 - toxic_share))).otherwise(0.0)
    candidates = counts.groupBy(F.length("stem").alias("letters")).agg(F.log(F.count("*") + 1).alias("needed"))
    found = (
        counts.where("toxic > 0")
        .join(F.broadcast(candidates), F.length("stem") == F.col("letters"))
        .withColumn("weight", F.log(ratio))
        .where((F.col("weight") >= float(np.log(LEAST_RATIO))) & (evidence > F.col("needed")))
        .orderBy(F.desc("weight"), "stem")
        .limit(MOST_ENTRIES)
        .collect()
    )
    lexicon = {w: SEED_WEIGHT for w in INSULTS.split()}
    learned = {r["stem"]: r["weight"] for r in found}
    for stem, weight in learned.items():
        # A longer beginning adds nothing to a shorter one that is as telling.
        if not any(learned.get(stem[:k], 0.0) >= weight for k in range(1, len(stem)) if stem[:k] in word_stems(stem)):
            lexicon[stem] = weight
    return lexicon


def _fit_weights(x: np.ndarray, y: np.ndarray, prior: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Logistic regression by Newton steps, held near ``prior`` where examples are few."""
    x = np.c_[x, np.ones(len(x))]

    def loss(w: np.ndarray) -> float:
        return np.logaddexp(0, np.where(y > 0, -1, 1) * (x @ w)).sum() + ((w - prior) ** 2).sum() / 2

    w = prior.copy()
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(len(w)), x.T @ (p - y) + (w - prior))
        while loss(w - step) > loss(w) and np.abs(step).max() > 1e-6:
            step /= 2
        w = w - step
        if np.abs(step).max() < 1e-6:
            break
    return w


def _with_features(docs: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    """Replace ``text`` by ``features array<double>``."""
    kept = [f for f in docs.schema.fields if f.name not in ("text", "features")]
    schema = T.StructType([*kept, T.StructField("features", T.ArrayType(T.DoubleType()))])
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = ClauseReader(lexicon).features
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                own = batch.slice(start, 256)
                found = [read(t) for t in pc.fill_null(own.column("text"), "").to_pylist()]
                columns = [*own.select(names).columns, pa.array(found, pa.list_(pa.float64()))]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.select(*names, "text").mapInArrow(lambda b: released(run(b)), schema)


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``toxic`` of the documents that ``labels (doc_id, toxic)`` covers.

    Only their texts are shuffled, at every size; a broadcast of the labels
    would work for small tables alone.
    """
    known = labels.where("toxic IS NOT NULL").select("doc_id", "toxic")
    return saved(texts_of(docs, known).hint("merge").join(known, "doc_id"), "labelled-texts")


def fit_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Learn from ``labelled (doc_id, text, toxic)``; rows without a label are left out.

    The lexicon is counted on all of them; the weights are fitted on up to
    ``MOST_EXAMPLES``, picked by a hash of their id.
    Without examples the model knows the listed insults and threats only.
    """
    labelled = labelled.where("toxic IS NOT NULL").select("doc_id", "text", F.when(F.col("toxic") > 0, 1).otherwise(0).alias("toxic"))
    share = min(1.0, 0.95 * MOST_EXAMPLES / max(1, labelled.count()))
    examples = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    lexicon = _learned_lexicon(labelled)
    table = _with_features(examples.select("text", "toxic"), lexicon).toArrow()
    x = np.array(table["features"].to_pylist(), dtype=float).reshape(-1, len(KINDS))
    prior = np.array([*KINDS.values(), -2.0])
    return ToxicityModel(lexicon, _fit_weights(x, table["toxic"].to_numpy().astype(float), prior))


def score_toxicity(model: ToxicityModel, docs: DataFrame) -> DataFrame:
    """Replace ``text`` by ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on).

    The whole text is read; a null or empty text gets the score of a text
    without hits.  Other columns stay, but for earlier ones named ``score`` or
    ``predicted``, which are replaced.
    """
    held, restored = set_aside(docs, "text")
    features = _with_features(held, model.lexicon)
    terms = [F.get("features", F.lit(i)) * float(w) for i, w in enumerate(model.weights[:-1])]
    total = sum(terms, F.lit(float(model.weights[-1])))
    scored = features.withColumn("score", 1 / (1 + F.exp(-total)))
    kept = [c for name, c in zip(docs.columns, restored) if name not in ("text", "score", "predicted")]
    return scored.select(*kept, "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
