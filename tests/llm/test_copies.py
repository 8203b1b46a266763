"""Near copies, exact copies and repeated passages against brute force."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from stowage.llm import ngram_join
from stowage.llm.components import connected_components
from stowage.llm.exact_dedup import drop_copies, exact_copies
from stowage.llm.fuse_filter import build_filter, may_contain
from stowage.llm.mixing import mixed_documents
from stowage.llm.ngram_join import ngram_components
from stowage.llm.toxicity import KINDS, ToxicityModel, score_toxicity
from stowage.llm.window_dedup import remove_repeated_windows
from tests.llm.builders import ODD, WORD, docs, prose


def _edited(text, edits, seed):
    words, rng = text.split(), random.Random(seed)
    for k in rng.sample(range(len(words)), edits):
        words[k] = f"edit{seed}n{k}"
    return " ".join(words)


def _groups(texts, width, percent):
    sets = {}
    for i, t in texts.items():
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k : k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(sets[i]), find(i)) for i in sets}


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_near_copies_match_brute_force(spark, width, percent):
    base = [prose(s, n) for s, n in enumerate((12, 40, 90, 200))]
    texts = [*ODD, *base, *base[:2]]
    texts += [_edited(b, e, 100 * s + e) for s, b in enumerate(base) for e in (1, 1, 2, 3, 5, 8) for _ in range(2)]
    texts = dict(enumerate(random.Random(5).sample(texts, len(texts))))
    found = ngram_components(docs(spark, texts), width, percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == _groups(texts, width, percent)


def test_near_copies_of_odd_rows(spark):
    same = prose(1, 30)
    rows = ngram_components(docs(spark, [(7, same), (None, same), (7, same), (None, "alone")])).collect()
    assert Counter((r["doc_id"], r["component_id"]) for r in rows) == {(7, 7): 2, (None, 7): 1, (None, None): 1}
    assert ngram_components(docs(spark, [])).count() == 0


def test_rows_grow_with_the_group(spark, monkeypatch):
    """A group of close copies is linked through its centre, without pairs inside it."""
    joined = []
    linked = ngram_join._linked

    def counted(docs, pairs, width, percent):
        joined.append(pairs.count())
        return linked(docs, pairs, width, percent)

    monkeypatch.setattr(ngram_join, "_linked", counted)
    for n in (100, 500):
        words = prose(1, 200).split()
        texts = [" ".join([*words[:k], f"new{k}", *words[k + 1 :]]) for k in range(n % 199 + 1)] + [" ".join([*words, f"end{k}"]) for k in range(n)]
        joined.clear()
        rows = ngram_components(docs(spark, texts)).collect()
        assert {r["component_id"] for r in rows} == {0}
        assert sum(joined) <= 2 * len(texts)


def test_copies_that_differ_too_much_hardly_meet(spark, monkeypatch):
    """In a large corpus a bucket's count says little about one n-gram; pairs still grow with the group."""
    counts = np.random.default_rng(1).poisson(1000, 1 << ngram_join.BUCKET_BITS)
    monkeypatch.setattr(ngram_join, "_bucket_counts", lambda docs, width: counts)
    met = []
    plausible = ngram_join._plausible

    def counted(pairs, profiles, percent):
        met.append(pairs.count())
        return plausible(pairs, profiles, percent)

    monkeypatch.setattr(ngram_join, "_plausible", counted)
    base = prose(1, 200)
    texts = dict(enumerate([_edited(base, 9, k) for k in range(150)] + [_edited(base, 1 + k % 5, 1000 + k) for k in range(50)]))
    rows = ngram_components(docs(spark, texts)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == _groups(texts, 5, 80)
    assert sum(met) <= 4 * len(texts)


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(5, 5)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert found == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 130)}


@pytest.mark.parametrize("n", [0, 1, 2, 3, 10, 1000, 50_000])
def test_filter_never_misses_a_key(n):
    keys = np.random.default_rng(n).integers(0, 2**63, n, dtype=np.uint64)
    other = np.random.default_rng(n + 1).integers(0, 2**63, 20_000, dtype=np.uint64)
    made = build_filter(np.unique(keys))
    assert may_contain(made, keys).all()
    assert may_contain(made, other).mean() < 0.01


def test_exact_copies_match_brute_force(spark):
    texts = dict(enumerate([*ODD, "a b", "a  b", " a b", "c\n\nd", "c d", *["hot text"] * 40, "one", None]))
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[re.sub(r"[ \t\n\x0b\x0c\r]+", " ", t or "")].append(i)
    expected = {
        (i, min(ids), len(ids), i == min(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids
    }
    assert {tuple(r) for r in exact_copies(docs(spark, texts)).collect()} == expected


def test_dropping_copies_keeps_one_row_and_all_columns(spark):
    table = docs(spark, [(3, "a b"), (1, "a  b"), (1, "a  b"), (None, "a b"), (None, "x"), (9, None)]).selectExpr("*", "1 AS digest")
    kept = drop_copies(table)
    assert kept.columns == table.columns
    assert {(r["doc_id"], r["text"]) for r in kept.collect()} == {(1, "a  b"), (None, "x"), (9, None)}
    assert kept.count() == 3
    assert drop_copies(docs(spark, [])).count() == 0


def test_repeated_passages_leave_their_first_place_only(spark):
    passage = "first line\nsecond line\nthird line\nfourth line"
    table = docs(spark, {2: f"own\n{passage}\nend", 1: passage, 3: "first line\nsecond line", 4: None, 5: f"{passage}\n\n{passage}"})
    rows = {r["doc_id"]: (r["text"], r["n_removed"]) for r in remove_repeated_windows(table).collect()}
    assert rows == {1: (passage, 0), 2: ("own\nend", 4), 3: ("first line\nsecond line", 0), 4: (None, 0), 5: ("", 8)}
    assert remove_repeated_windows(docs(spark, [])).count() == 0


def _without_repeats(texts):
    """Plain Python over texts of short lines, in order of their ids."""
    seen, left = set(), {}
    for i in sorted(texts):
        lines = texts[i].split("\n")
        filled = [k for k, x in enumerate(lines) if x.strip()]
        gone = set()
        for run in [filled[k : k + 3] for k in range(max(1, len(filled) - 2))]:
            window = tuple(lines[k].strip() for k in run)
            if window and window in seen:
                gone.update(run)
            seen.add(window)
        left[i] = "\n".join(x for k, x in enumerate(lines) if k not in gone)
    return left


def test_repeated_windows_match_brute_force(spark):
    rng = random.Random(11)
    texts = {i: "\n".join(rng.choice(["", "  ", "a", " a", "b", "c", "d e", "f"]) for _ in range(rng.randrange(12))) for i in range(150)}
    rows = remove_repeated_windows(docs(spark, texts)).collect()
    assert {r["doc_id"]: r["text"] for r in rows} == _without_repeats(texts)


def test_columns_of_any_name_stay(spark):
    names = ["gone", "gone_id", "text_key", "left_parts", "n_lines", "takes", "_id", "_key", "_text_key", "_sha", "_kept_id", "features", "held_0", "a.b"]
    table = docs(spark, [prose(1, 30), prose(2, 30)]).select("*", *[F.lit(k).alias(n) for k, n in enumerate(names)])
    model = ToxicityModel({}, np.zeros(len(KINDS) + 1))
    for found in (remove_repeated_windows(table), drop_copies(table), mixed_documents(table), score_toxicity(model, table)):
        assert all(found.columns.count(c) == 1 for c in names)
        rows = found.collect()
        assert rows and all(r[n] == k for r in rows for k, n in enumerate(names))


def test_repeated_paragraphs_and_short_texts_go(spark):
    paragraph = " ".join(f"Sentence {k} of the paragraph has a few more words." for k in range(6))
    single = "one long sentence " * 20 + "ends."
    texts = {1: f"a\n{paragraph}\n{single}\nb", 2: f"c\nOwn start. {paragraph} Own end.{' More.' * 3}\nd", 3: f"e\n{single}\nf", 4: "short\ntext", 5: "short\n\ntext"}
    rows = {r["doc_id"]: (r["text"], r["n_lines"], r["n_removed"]) for r in remove_repeated_windows(docs(spark, texts)).collect()}
    assert rows[1] == (texts[1], 4, 0) and rows[4] == (texts[4], 2, 0)
    assert rows[2] == ("c\nOwn start. Own end. More. More. More.\nd", 3, 0)
    assert rows[3] == ("e\nf", 3, 1) and rows[5] == ("", 3, 2)
