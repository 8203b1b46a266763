"""Document cleaning that judges lines first.

Each line is tested for punctuation, navigation, symbols, capitals,
repetition and boilerplate; failing lines are removed, and a document that
loses too much of its text is rejected.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stowage.llm.words import find_words, ngrams, span_hashes, text_blocks

SPACES = " \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
# Shares are of a line's words, except NOTICE_SHARE, which is of its characters, and
# LOST_SHARE, which is of the document's characters.
LEAST_WORDS = 10
LINK_SHARE = 0.3
NOTICE_SHARE = 0.15
SYMBOL_SHARE = 0.3
CAPITAL_SHARE = 0.7
REPEAT_SHARE = 0.5
LOST_SHARE = 0.5

# A menu is at least MENU_LINES short lines in a row that end no sentence.
MENU_LINES = 4
MENU_WORDS = 3

# Phrases of notices, menus and consent banners in English, German, French and Spanish.
BOILERPLATE = re.compile(
    r"all rights reserved|licensed under|terms (?:of|and) (?:use|service|conditions)|privacy policy|cookie policy"
    r"|accept (?:all )?cookies|enable javascript|sign up for|subscribe to our|click here|skip to (?:main )?content"
    r"|alle rechte vorbehalten|lizenziert unter|nutzungsbedingungen|datenschutzerklärung|cookies akzeptieren"
    r"|newsletter abonnieren|hier klicken|zum inhalt springen"
    r"|tous droits réservés|sous licence|conditions d['’]utilisation|politique de confidentialité|accepter (?:tous )?les cookies"
    r"|abonnez-vous à|cliquez ici|aller au contenu"
    r"|todos los derechos reservados|bajo (?:la )?licencia|(?:términos|condiciones) de uso|política de privacidad"
    r"|aceptar (?:todas )?(?:las )?cookies|suscríbete a|haz clic aquí|saltar al contenido",
    re.IGNORECASE,
)
SENTENCE_END = tuple(".!?…。！？\"'”’)»:;")


def line_fault(line: str) -> str | None:
    """The first rule that a line fails, or None; blank lines fail none."""
    words = line.split()
    n = len(words)
    if not n:
        return None
    if sum(len(m[0]) for m in BOILERPLATE.finditer(line)) > NOTICE_SHARE * len(line.strip()):
        return "boilerplate"
    separators = sum(w in ("|", "•", "»", "›", "/", "-", ">") for w in words)
    if separators > LINK_SHARE * n:
        return "navigation"
    if sum(line.count(c) for c in "#*$%&<>|") > SYMBOL_SHARE * n:
        return "symbols"
    if n >= LEAST_WORDS:
        if sum(w.isupper() for w in words) > CAPITAL_SHARE * n:
            return "capitals"
        if sum(a == b for a, b in zip(words, words[1:], strict=False)) > REPEAT_SHARE * n:
            return "repetition"
    elif n > 2 and line.count("!") >= n:
        return "capitals"
    if n >= 3 * LEAST_WORDS and not line.rstrip().endswith(SENTENCE_END) and not any(w.endswith((".", "!", "?")) for w in words):
        return "punctuation"
    return None


def menu_lines(lines: list[str]) -> set[int]:
    """Places of the lines that form a menu with one entry a line; blank lines do not end one."""
    found, run = set(), []
    for i, line in enumerate([*lines, "."]):
        words = line.split(maxsplit=MENU_WORDS)
        if not words:
            continue
        if len(words) <= MENU_WORDS and not line.rstrip().endswith(SENTENCE_END):
            run.append(i)
            continue
        if len(run) >= MENU_LINES:
            found.update(run)
        run = []
    return found


def _clean(text: str) -> tuple[str, int, int, int]:
    """Remaining text, duplicate lines, characters in filled lines, and how many of them go."""
    lines = text.split("\n")
    filled = [x for x in lines if x.strip(SPACES)]
    failed = {x for x in set(filled) if line_fault(x)}
    menu = menu_lines(lines)
    total = sum(map(len, filled))
    if not failed and not menu:
        return text, len(filled) - len(set(filled)), total, 0
    kept = [x for i, x in enumerate(lines) if x not in failed and i not in menu]
    lost = total - sum(len(x) for x in kept if x.strip(SPACES))
    return "\n".join(kept), len(filled) - len(set(filled)), total, lost


def _repeat_words(hashes: np.ndarray, rows: np.ndarray, n_rows: int, width: int = 5) -> np.ndarray:
    """Words per row inside ``width``-word windows that the row has twice or more."""
    grams, at = ngrams(hashes, rows, width)
    words = np.bincount(rows, minlength=n_rows)
    long_row = words >= width
    grams, at = grams[long_row[at]], at[long_row[at]]
    # The windows of a row are in order, so a window's words follow from its place.
    first_word = np.r_[0, np.cumsum(words)[:-1]]
    first_gram = np.r_[0, np.cumsum(np.where(long_row, words - width + 1, 0))[:-1]]
    place = np.arange(len(grams)) - first_gram[at] + first_word[at]
    order = np.lexsort((grams, at))
    g, r = grams[order], at[order]
    same = (g[1:] == g[:-1]) & (r[1:] == r[:-1])
    again = np.r_[same, False] | np.r_[False, same] if len(g) else np.zeros(0, bool)
    change = np.zeros(len(hashes) + 1, dtype=np.int64)
    starts = place[order[again]]
    np.add.at(change, starts, 1)
    np.add.at(change, starts + width, -1)
    covered = np.cumsum(change[:-1]) > 0
    return np.bincount(rows[covered], minlength=n_rows)


def _per_row(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.r_[0, np.cumsum(flags)]
    return sums[bounds[1:]] - sums[bounds[:-1]]


def clean_lines(docs: DataFrame) -> DataFrame:
    """Remove failing lines from ``text`` and judge every document.

    Returns ``docs`` with the cleaned text in ``text`` and the figures of the
    whole text before cleaning: ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (filled lines equal to an earlier one), ``n_repeat_words``
    (words inside five-word windows found twice or more), ``base_failed``
    (under ten words, or over a fifth of the words repeated) and ``kept``.  A
    document is kept unless it fails those or loses over half of its text.  A null or empty text has no words and is rejected.
    """
    added = [T.StructField(n, T.LongType()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    added += [T.StructField(n, T.BooleanType()) for n in ("base_failed", "kept")]
    new = {f.name for f in added}
    docs = docs.select(*[c for c in docs.columns if c not in new])
    schema = T.StructType([*docs.schema.fields, *added])
    place = docs.columns.index("text")
    symbol = np.isin(np.arange(256), list(SYMBOLS))
    begins = (np.arange(256) & 0xC0) != 0x80

    def judge(batches):
        for batch in batches:
            texts = batch.column(place)
            for start, end, data, bounds in text_blocks(texts):
                n_rows = end - start
                starts, ends, rows = find_words(data, bounds)
                points = np.r_[0, np.cumsum(begins[data])]
                n_words = np.bincount(rows, minlength=n_rows)
                word_chars = np.bincount(rows, weights=points[ends] - points[starts], minlength=n_rows).astype(np.int64)
                repeated = _repeat_words(span_hashes(data, starts, ends), rows, n_rows)
                own = [_clean(t) for t in pc.fill_null(texts.slice(start, n_rows), "").to_pylist()]
                lost = np.array([not x[2] or x[3] > LOST_SHARE * x[2] for x in own], dtype=bool)
                failed = (n_words < LEAST_WORDS) | (100 * repeated > 20 * n_words)
                columns = batch.slice(start, n_rows).columns
                columns[place] = pa.array([x[0] for x in own], pa.string())
                figures = [n_words, word_chars, _per_row(symbol[data], bounds), np.array([x[1] for x in own], np.int64), repeated]
                columns += [pa.array(np.asarray(x, np.int64)) for x in figures]
                columns += [pa.array(failed), pa.array(~failed & ~lost)]
                yield pa.RecordBatch.from_arrays(columns, names=[f.name for f in schema.fields])

    return docs.mapInArrow(judge, schema)


def kept_documents(docs: DataFrame) -> DataFrame:
    """The cleaned texts of the documents that :func:`clean_lines` keeps."""
    return clean_lines(docs).where(F.col("kept")).select(*docs.columns)
