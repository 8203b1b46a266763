"""Token counts of every prefix, against the tokenizer library."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stowage.llm.prefix_tokens import PrefixCounter, characters_within, read_description, tokens_of_first, with_token_counts
from tests.llm.builders import ODD, docs

tokenizers = pytest.importorskip("tokenizers")
END = "<|endoftext|>"


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(path):
    return tokenizers.Tokenizer.from_file(path)


def length(library, text):
    return len(library.encode(text, add_special_tokens=False).ids)


def test_every_prefix_equals_the_library(path, library):
    draw = random.Random(5)
    parts = ["'re", "'ll", "'s", "  ", " ", "\n", "\t", "the", "éa", "中文", "\U0001f600", ".", "12", "zz", "\x85", END]
    texts = ["".join(draw.choice(parts) for _ in range(12)) for _ in range(150)]
    texts += [f"a.{END}{END}  {END[:-1]}", "x" * 200, "don't  \n\n we'll 'r", "=" * 130 + " " * 90 + "!"]
    with open(path, encoding="utf-8") as f:
        counter = PrefixCounter(f.read())
    for text in texts:
        counts = np.cumsum(np.frombuffer(counter.steps(text), "<i2")).tolist()
        assert counts == [length(library, text[:k]) for k in range(1, len(text) + 1)], text


def test_counts_and_questions_over_a_table(spark, path, library):
    texts = [t and t[:70_000] for t in ODD] + ["The cat sat on the mat.", f"end{END}end"]
    df = docs(spark, texts).withColumn("token_steps", F.lit("replaced")).withColumn("c", F.lit("kept"))
    counted = with_token_counts(df, read_description(spark, f"file://{path}"))
    steps = F.col("token_steps")
    rows = counted.select(
        "doc_id", "text", "n_tokens", "c", tokens_of_first(steps, F.lit(5)).alias("five"), characters_within(steps, F.lit(4)).alias("fit")
    ).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = r["text"] or ""
        assert (r["n_tokens"], r["five"], r["c"]) == (length(library, text), length(library, text[:5]), "kept")
        near = [k for k in range(min(len(text), 80) + 1) if length(library, text[:k]) <= 4]
        assert r["fit"] == near[-1] or len(text) > 80
    assert with_token_counts(df.limit(0), read_description(spark, f"file://{path}")).count() == 0


def test_other_tokenizers_are_refused():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f, pytest.raises(ValueError):
        PrefixCounter(f.read())
