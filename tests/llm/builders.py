"""Small document tables, made up for the tests."""

import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile(r"[^ \t\n\x0b\x0c\r]+")


def docs(spark, texts, first=0, **columns):
    """A table with one row per text; ``texts`` may be a dict by doc_id or a list of pairs."""
    if isinstance(texts, dict):
        texts = list(texts.items())
    elif not texts or not isinstance(texts[0], tuple):
        texts = list(enumerate(texts, first))
    source = columns.get("source", lambda i: f"s{(i or 0) % 3}")
    return spark.createDataFrame([(i, t, "en", source(i), len(t or "")) for i, t in texts], SCHEMA)


def prose(seed, n):
    """``n`` different words in sentences."""
    words = [f"w{seed}x{k}" for k in range(n)]
    return " ".join(w + "." if k % 9 == 8 else w for k, w in enumerate(words)) + "."


# Nothing, spaces only, control characters, several scripts, a long word and a long text.
ODD = [None, "", " \t\n ", "one", "One  two", "a\x1cb é ß 中文 \U0001f600", "x" * 70_000, "Wörter " * 30_000]
