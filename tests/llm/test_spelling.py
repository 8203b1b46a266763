"""Spelling variants against a brute-force comparison of all words."""

import random

import pytest

from stowage.llm import spelling
from stowage.llm.spelling import common_words, letter_runs, spelling_variants
from tests.llm.builders import docs


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    k = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[k + (len(a) == len(b)) :] == b[k + 1 :]


def expected(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v)) for w in counts if near[w]}
    form = {w: b for w, b in best.items() if counts[b] >= 5 * counts[w]}
    out = {}
    for w in counts:
        root = w
        while root in form:
            root = form[root]
        out[w] = (form.get(w), root, counts[w], len(near[w]), counts[form[w]] if w in form else None)
    return out


def check(spark, counts):
    df = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = {r["word"]: tuple(r)[1:] for r in spelling_variants(df).collect()}
    assert got == expected(counts)


@pytest.mark.parametrize("crowded", [1024, 12])
def test_variants_equal_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(spelling, "CROWDED", crowded)
    monkeypatch.setattr(spelling, "BLOCK_WORDS", 100)
    draw = random.Random(3)
    words = ["".join(draw.choice("abé") for _ in range(draw.randint(1, 8))) for _ in range(700)]
    words += ["x" * 3000, "x" * 3001, "x" * 2999 + "y", "\U0001f600a", "\U0001f600"]
    check(spark, {w: draw.choice([1, 2, 5, 10, 30, 700]) for w in words})


def test_forms_lead_to_the_last_word(spark):
    check(spark, {"abcdefgh": 5**5, "abcdefg": 5**4, "abcdef": 5**3, "abcdeg": 5**2, "abceg": 5, "abcg": 1})


def test_words_of_documents(spark):
    texts = [None, "", "Straße STRASSE straße", "ÉCOLE École a1b2", "word " * 4 + "Word"]
    runs = letter_runs(docs(spark, texts), "doc_id")
    assert sorted(r["word"] for r in runs.where("doc_id < 4").collect()) == sorted(["straße", "strasse", "straße", "École", "École", "a", "b"])
    assert [tuple(r) for r in common_words(runs, letters=4).collect()] == [("word", 5)]


def test_nulls_repeats_and_empty_tables(spark):
    schema = "word string, n long"
    rows = [(None, 3), ("", 3), ("colour", 4), ("colour", 6), ("color", 1)]
    got = {tuple(r) for r in spelling_variants(spark.createDataFrame(rows, schema)).collect()}
    assert got == {("colour", None, "colour", 10, 1, None), ("color", "colour", "colour", 1, 1, 10)}
    assert spelling_variants(spark.createDataFrame([], schema)).count() == 0
