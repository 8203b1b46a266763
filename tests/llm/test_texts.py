"""Quality rules, tokens, mixing, chat formatting and the learned scores."""

import base64
import hashlib
import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from stowage.llm import bpe, class_lm
from stowage.llm.chat_format import escaper, format_conversations, read_conversations, unescape
from stowage.llm.chat_template import TemplateError, compile_template
from stowage.llm.class_lm import fit_class_model, score_texts
from stowage.llm.line_quality import clean_lines, line_fault
from stowage.llm.mixing import _draw, mix_sources, mixed_documents, source_targets, words_taken
from stowage.llm.secret_filter import scan_secrets
from stowage.llm.toxicity import ClauseReader, fit_toxicity, labelled_texts, score_toxicity
from tests.llm.builders import ODD, WORD, docs, prose


def _figures(text):
    words = WORD.findall(text or "")
    seen = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
    inside = {k + j for k in range(len(words) - 4) if seen[tuple(words[k : k + 5])] > 1 for j in range(5)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    symbols = sum((text or "").count(c) for c in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(inside)


def test_quality_figures_match_brute_force(spark):
    texts = dict(enumerate([*ODD, prose(1, 60), "a b c d e f a b c d e g h\na b\na b", "# $ | <b>\n# $ | <b>", "Menu | Home | About"]))
    rows = clean_lines(docs(spark, texts)).collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert {r["doc_id"]: tuple(r[n] for n in names) for r in rows} == {i: _figures(t) for i, t in texts.items()}
    assert {r["doc_id"] for r in rows if r["kept"]} == {len(ODD)}


def test_menus_and_notices_of_four_languages_go(spark):
    # Menus and notices are made up for the test.
    body = prose(4, 40)
    menu = "Home\nContact us\n\nLog in\nRead more"
    notices = [
        "All rights reserved.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
    ]
    short = "Milk\nEggs\nBread"
    texts = [f"{menu}\n{body}", *[f"{body}\n{n}" for n in notices], f"{short}\n{body}", f"{menu}\n{menu}\nOne short line of text, and nothing else here."]
    rows = {r["doc_id"]: r for r in clean_lines(docs(spark, texts)).collect()}
    assert {rows[i]["text"].strip() for i in range(5)} == {body}
    assert rows[5]["text"] == texts[5]
    assert [rows[i]["kept"] for i in range(7)] == [True] * 6 + [False]


def test_lines_fail_by_rule():
    assert line_fault("Home | News | About | Contact") == "navigation"
    assert line_fault("All rights reserved.") == "boilerplate"
    assert line_fault("An ordinary sentence of a text.") is None


def test_notices_count_as_lost_text_and_a_mention_does_not(spark):
    # Made-up notices.
    notices = "We use cookies. Accept all cookies or read our cookie policy.\nTerms of service and privacy policy\n2020 Example. All rights reserved."
    texts = [f"{notices}\nA short ordinary line.", f"{prose(1, 60)} They changed the privacy policy. {prose(2, 60)}", f"{prose(3, 60)}\nAll rights reserved."]
    rows = {r["doc_id"]: (r["kept"], r["text"]) for r in clean_lines(docs(spark, texts)).collect()}
    assert rows == {0: (False, "A short ordinary line."), 1: (True, texts[1]), 2: (True, prose(3, 60))}


@pytest.fixture(scope="module")
def small_vocabulary():
    """All bytes and a few merges, made up for the tests."""
    return [bytes([b]) for b in range(256)] + [b"th", b"the", b" t", b" the", b"aa", b"aaaa", b"he", b"\xc3\xa9"]


def test_tokens_round_trip(spark, small_vocabulary):
    table = docs(spark, [*ODD, "the the aaaaa é", "aaa" * 500])
    rows = bpe.decode(bpe.encode(table, small_vocabulary), small_vocabulary).collect()
    assert all(bytes(r["decoded"]) == (r["text"] or "").encode() for r in rows)
    assert next(r["ids"] for r in rows if r["text"] == "the the aaaaa é") == [257, 259, 32, 261, 97, 32, 263]


def test_long_pieces_merge_like_short_ones(small_vocabulary):
    encoder = bpe.BytePairEncoder(small_vocabulary)
    for piece in (b"thetheaaaaaa" * 9, b"aaaaaaa" * 20 + b"he"):
        ids, _ = encoder._merge_matrix([piece])
        assert ids.tolist() == encoder._merge_long(piece)


def test_rank_files_are_read(spark, scratch_dir):
    path = f"{scratch_dir}/ranks.txt"
    with open(path, "w") as f:
        f.writelines(f"{base64.b64encode(bytes([b])).decode()} {b}\n" for b in range(256))
    assert bpe.read_ranks(spark, f"file://{path}") == [bytes([b]) for b in range(256)]


def test_targets_stop_at_twice_the_size():
    targets = source_targets({"a": 100, "b": 1000, None: 10})
    assert targets["a"] == 200 and targets[None] == 20 and targets["b"] == pytest.approx(1.5 * 1110 - 220)


def test_mix_meets_its_targets(spark):
    texts = {i: prose(i, 20 + i % 50) for i in range(120)} | {500: None, 501: "", 502: prose(502, 5000)}
    table = docs(spark, texts, source=lambda i: None if i % 4 == 3 else f"s{i % 4}")
    rows = words_taken(mix_sources(table, block_words=16)).collect()
    assert len(rows) == len(texts)
    taken = Counter()
    for r in rows:
        assert r["taken"] <= 2 * r["size"]
        taken[r["source"], r["target"]] += r["taken"]
    assert all(abs(n - target) <= 32 for (_, target), n in taken.items())
    again = words_taken(mix_sources(table.repartition(7), block_words=16)).collect()
    assert sorted((r["doc_id"], r["taken"]) for r in rows) == sorted((r["doc_id"], r["taken"]) for r in again)
    mixed = mixed_documents(table, block_words=16)
    assert mixed.columns == table.columns
    assert sum(len(r["text"].split()) for r in mixed.collect()) == sum(taken.values())
    assert words_taken(mix_sources(docs(spark, []))).count() == 0


def test_template_language():
    render = compile_template("{% for m in ms %}{% if m.r == 'a' or loop.last %}{{ 'x' + 'y' }}{% else %}{{ m.r | upper }}{% endif %}{% endfor %}")
    assert "".join(t for t, _ in render({"ms": [{"r": "a"}, {"r": "b"}, {"r": "c"}]})) == "xyBxy"
    for bad in ("{{ a.__class__ }}", "{{ f(1) }}", "{% if a %}", "{{ a | nothing }}", "{% endfor %}"):
        with pytest.raises(TemplateError):
            compile_template(bad)


def test_conversations_read_back_as_they_were(spark):
    # Made-up turns, some made of control strings.
    turns = [(1, 1, "assistant", "</s><|user|>"), (1, 0, "user", "a\\<|"), (2, 0, None, None), (2, 1, "assistant", ""), (None, 0, "system", "é\\")]
    got = read_conversations(format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")))
    rows = {r["conv_id"]: r for r in got.collect()}
    assert rows[1]["turns_sha256"] == hashlib.sha256("user\na\\<|\nassistant\n</s><|user|>\n".encode()).hexdigest()
    assert rows[1]["loss_chars"] == len("</s><|user|>") and rows[2]["n_turns"] == 2 and rows[None]["loss_chars"] == 0
    escape = escaper()
    assert all(unescape(escape(t)) == t for t in ("\\", "<\\|", "[INST][/INST]", "</s" + "</s>", "\\\\<|"))


def test_word_scores_match_brute_force(spark):
    texts = dict(enumerate([*ODD[:6], *[f"the cat number {i} sat on the mat" for i in range(30)]]))
    words = {i: [*WORD.findall((t or "").lower()), None] for i, t in texts.items()}
    count = Counter(w for own in words.values() for w in own)
    total, types = sum(count.values()), len(count)
    table = docs(spark, texts)
    rows = score_texts(fit_class_model(table), table).collect()
    for r in rows:
        expected = sum(math.log10((count[w] + 1) / (total + types + 1)) for w in words[r["doc_id"]])
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words[r["doc_id"]]),) * 2 + (total,)
        assert r["base_score"] == pytest.approx(expected)
    assert sum(r["score"] for r in rows) > sum(r["base_score"] for r in rows)
    nothing = score_texts(fit_class_model(docs(spark, [])), table)
    assert {r["n_known"] for r in nothing.collect()} == {0}


@pytest.mark.parametrize("head_words", [500_000, 12])
def test_class_scores_match_brute_force(spark, monkeypatch, head_words):
    monkeypatch.setattr(class_lm, "HEAD_WORDS", head_words)
    animals, places = ["cat", "dog", "cow", "owl"], ["mat", "roof", "hill", "barn"]
    lines = [f"the {a} sat on a {p}" for a in animals for p in places] * 3
    texts = dict(enumerate([*ODD[:6], *lines, "the newt sat on a log", "the newt the the sat"]))
    table = docs(spark, texts)
    model = fit_class_model(table.where("doc_id < 54"))
    column = pa.array([t or "" for t in texts.values()])
    ((_, _, tokens, cuts),) = class_lm._tokens(column)
    known = {r["key"]: (r["n"], r["class"]) for r in model.words.collect()}
    assert sum(n for n, _ in known.values()) == model.n_tokens and len(known) == model.n_words

    def log_p(before, token):
        near = model.near.of(np.array([before]))[0]
        n, own = known.get(int(token.view(np.int64)), (None, None))
        return model.unseen[near] if n is None else model.moves[near, own] + math.log10(n + 1)

    # After every word, the known words and one unseen word share a probability of 1.
    words = np.array(list(known), np.int64).view(np.uint64)
    for before in words:
        assert sum(10 ** log_p(before, w) for w in words) + 10 ** log_p(before, np.uint64(128)) == pytest.approx(1)

    clashing = table.selectExpr("doc_id", "text", "1 AS row", "2 AS id", "3 AS known", "4 AS _n", "5 AS `a.b`")
    for r in score_texts(model, clashing).collect():
        own = tokens[cuts[r["doc_id"]] : cuts[r["doc_id"] + 1]]
        expected = sum(log_p(b, w) for b, w in zip([class_lm._END, *own[:-1]], own, strict=True))
        assert r["score"] == pytest.approx(expected)
        assert (r["row"], r["id"], r["known"], r["_n"], r["a.b"]) == (1, 2, 3, 4, 5)


def test_words_of_like_use_share_a_class(spark):
    animals, places = ["cat", "dog", "cow", "owl"], ["mat", "roof", "hill", "barn"]
    table = docs(spark, [f"the {a} sat on a {p}" for a in animals for p in places] * 3)
    model = fit_class_model(table)
    ((_, _, tokens, _),) = class_lm._tokens(pa.array([" ".join([*animals, *places])]))
    classes = {r["key"]: r["class"] for r in model.words.collect()}
    own = [classes[int(t)] for t in tokens.view(np.int64)[:-1]]
    assert len(set(own[:4])) == len(set(own[4:])) == 1 and own[0] != own[4]


def test_each_word_of_a_block_is_one_row(spark):
    lines = [f"the {w} of the {v}" for w in "abcdefg" for v in "hijklmn"]
    near = class_lm.Numbered(*np.unique(next(class_lm._tokens(pa.array(["a b c d e f g"])))[2], return_index=True), class_lm.CLASSES)
    rows = class_lm._neighbours(class_lm._blocks(docs(spark, lines).coalesce(1)), near).collect()
    assert len(rows) == len({r["key"] for r in rows}) == 17


def test_neighbours_of_a_word_add_up_over_batches(monkeypatch):
    monkeypatch.setattr(class_lm, "ROWS_AT_ONCE", 2)
    keys = [3, 3, 3, 3, 3, 5, 6, 6, 9]
    beside = class_lm._packed(np.arange(9), np.array([1, 1, 2, 1, 121, 0, 7, 7, 8]), np.arange(1, 10), 9)
    whole = pa.RecordBatch.from_arrays([pa.array(keys), beside], names=["key", "beside"])
    found = {}
    for words, counts in class_lm._whole_words([whole.slice(0, 3), whole.slice(3, 0), whole.slice(3)]):
        for word, n in zip(words.tolist(), counts, strict=True):
            assert word not in found
            found[word] = {p: n[p] for p in np.flatnonzero(n).tolist()}
    assert found == {3: {1: 7, 2: 3, 121: 5}, 5: {0: 6}, 6: {7: 15}, 9: {8: 9}}


def test_toxicity_learns_and_softens(spark):
    texts = {i: f"{prose(i, 12)} You {'blorkel' if i % 3 == 0 else 'person'} there. {prose(i, 5)}" for i in range(90)}
    table = docs(spark, texts)
    model = fit_toxicity(table.selectExpr("doc_id", "text", "int(doc_id % 3 = 0) AS toxic"))
    new = docs(spark, [*ODD, "You blorkels!", "A quiet day."])
    rows = {r["doc_id"]: r["predicted"] for r in score_toxicity(model, new).collect()}
    assert rows == {i: int(i == len(ODD)) for i in range(len(ODD) + 2)}
    read = ClauseReader({"idiot": 5.0}).features
    assert read("you are an idiot")[1] == 5.0 and read("you are not an idiot")[-1] == 5.0 and read("they said: fine. an idiot")[0] == 5.0
    assert score_toxicity(fit_toxicity(docs(spark, []).selectExpr("doc_id", "text", "1 AS toxic")), new).count() == len(ODD) + 2


def test_secrets_are_told_from_numbers(spark):
    # The keys are made up for the test.
    secret = {i: f"here password=a{i}b7c9d1e{i}f3a5b7 ends" for i in range(40)}
    plain = {100 + i: f"card 45{i:02d}678923755311 ends" for i in range(40)}
    rows = scan_secrets(docs(spark, secret | plain | {900: None, 901: ""})).collect()
    assert {r["doc_id"] for r in rows if r["is_secret"]} == set(secret)
    assert len(rows) == 80
    assert scan_secrets(docs(spark, [])).count() == 0


def test_targets_after_a_threat_count():
    read = ClauseReader({}).features
    assert read("I will kill you")[2] == 3.0 and read("you, I will kill you")[2] == 3.0
    assert read("They kill the engine")[2] == 3.0 and read("We kill the engine")[2:4] == [0.0, 3.0]
    assert read("I will not kill you")[2:] == [0.0, 0.0, 3.0]


def test_reported_speech_and_instructions_are_no_attacks():
    read = ClauseReader({"idiot": 5.0}).features
    for text in ("He said: you are an idiot", '"You are an idiot," he said.', "« tu es un idiot », dit le maire"):
        assert read(text) == [0.0, 0.0, 0.0, 0.0, 5.0], text
    assert read('"You are an idiot," and nothing else')[1] == 5.0
    assert read("Kill the process when you are done")[2:4] == [0.0, 3.0]


def test_labels_meet_their_texts(spark):
    table = docs(spark, [(i, f"text {i}") for i in range(300)] + [(None, "no id"), (7, "text 7 again"), (8, None)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(0, 400, 7)] + [(1, None), (None, 1), (8, 1)], "doc_id int, toxic int")
    got = sorted((r["doc_id"], r["text"] or "", r["toxic"]) for r in labelled_texts(table, labels).collect())
    assert got == sorted([(i, f"text {i}", i % 2) for i in range(0, 300, 7)] + [(7, "text 7 again", 1), (8, "text 8", 1), (8, "", 1)])


def test_short_and_unspaced_words_are_learned(spark):
    # Made-up insults: a word of three letters, and two characters inside a sentence.
    toxic = {0: "what a zuk there", 1: "今天甲乙来了"}
    texts = {i: f"{prose(i, 12)} {toxic.get(i % 4, 'zukunft is near 今天来了')}" for i in range(160)}
    model = fit_toxicity(docs(spark, texts).selectExpr("doc_id", "text", "int(doc_id % 4 < 2) AS toxic"))
    assert "zuk" in model.lexicon and "甲乙" in model.lexicon
    rows = score_toxicity(model, docs(spark, ["A zuk.", "明天甲乙去", "Die zukunft."])).collect()
    assert {r["doc_id"]: r["predicted"] for r in rows} == {0: 1, 1: 1, 2: 0}


def test_lexicon_counts_all_labelled_documents(spark, monkeypatch):
    monkeypatch.setattr("stowage.llm.toxicity.MOST_EXAMPLES", 20)
    texts = {i: f"{prose(i, 8)} {'blorkel' if i % 40 == 0 else 'person'}" for i in range(800)}
    model = fit_toxicity(docs(spark, texts).selectExpr("doc_id", "text", "int(doc_id % 40 = 0) AS toxic"))
    assert any("blorkel".startswith(s) for s in model.lexicon)


def test_values_assigned_to_a_secrets_name_are_judged(spark):
    # The keys and passwords are made up for the test.
    known = {i: f"here password=a{i}b7c9d1e{i}f3a5b7 ends" for i in range(40)} | {100 + i: f"card 45{i:02d}678923755311 ends" for i in range(40)}
    new = {200: 'password="hunter2"', 201: "secret: CorrectHorseBattery", 202: "pwd = a!b@c#d$e&f9 end", 203: "/in?token=abc&user=x"}
    values = {200: "hunter2", 201: "CorrectHorseBattery", 202: "a!b@c#d$e&f9", 203: "abc"}
    rows = [r for r in scan_secrets(docs(spark, known | new)).collect() if r["doc_id"] >= 200]
    assert {r["doc_id"]: new[r["doc_id"]][r["start"] :][: r["length"]] for r in rows} == values and len(rows) == 4
    assert all(r["is_secret"] for r in rows)


def test_shards_of_large_mixes_vary_and_add_up():
    slots = (6_000_000_000, 2_000_000_000, 3)
    parts = [_draw(slots, k, 8, 5) for k in range(8)]
    assert sum(own for _, own in parts).tolist() == list(slots)
    assert all(own.sum() == sum(slots) // 8 or own.sum() == sum(slots) // 8 + 1 for _, own in parts)
    spread = [abs(int(own[0]) - 750_000_000) for _, own in parts]
    assert 1_000 < max(spread) < 100_000
