"""Conversations as training text, with the model's own turns marked.

Rows are sorted by conversation and turn and rendered as a stream, so a
conversation of any length needs no more memory than its longest turn.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowage.llm.chat_template import compile_template

TURN_START, ROLE_END, TURN_END = "<|", "|>", "</s>"
# Strings that mean something to a chat model; none may appear inside a text.
CONTROL_STRINGS = (TURN_START, ROLE_END, TURN_END, "[INST]", "[/INST]")
TEMPLATE = (
    "{% for message in messages %}<|{{ message.role | escape }}|>"
    "{% if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}"
    "{% else %}{{ message.text | escape }}{% endif %}</s>{% endfor %}"
)
# Rows handed back to Spark at once.
BATCH_ROWS = 512


def escaper(controls: tuple[str, ...] = CONTROL_STRINGS) -> Callable[[str], str]:
    """Double backslashes, and put one behind the first character of every control string."""
    for c in controls:
        if len(c) < 2 or "\\" in c or any(c.endswith(c[:k]) for k in range(1, len(c))):
            raise ValueError(f"{c!r} has one character, a backslash or an end like its start")
    starts = re.compile("(?=" + "|".join(map(re.escape, controls)) + ")(.)", re.DOTALL)
    return lambda text: starts.sub(r"\1\\", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    """Undo :func:`escaper` for any control strings."""
    return re.sub(r"\\(\\?)", r"\1", text)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, BATCH_ROWS):
            yield from zip(*(c.to_pylist() for c in batch.slice(start, BATCH_ROWS).columns), strict=True)


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in chain(rows, [None]):
        if held and (row is None or len(held) == BATCH_ROWS):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)
            held = []
        held.append(row)


def format_conversations(conversations: DataFrame, template: str = TEMPLATE, controls: tuple[str, ...] = CONTROL_STRINGS) -> DataFrame:
    """Render ``conversations (conv_id, turn, role, text)`` with a chat template.

    Returns the formatted text in pieces, in order within a partition:
    ``conv_id``, ``part`` (from 0), ``text`` and ``trained`` (the loss covers
    the piece).  Turns go by ``turn``, ties by role and text; a null role or
    text is empty, and rows with a null ``conv_id`` form one conversation.
    Repeated rows are repeated turns.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("text", pa.string()), ("trained", pa.bool_())])
    compile_template(template, {"escape": escaper(controls)})  # fails here rather than in a task

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template, {"escape": escaper(controls)})

        def pieces() -> Iterator[tuple]:
            for conv_id, turns in groupby(_rows(batches), key=lambda row: row[0]):
                messages = ({"role": role or "", "text": text or ""} for _, role, text in turns)
                filled = (p for p in render({"messages": messages}) if p[0])
                for part, (text, trained) in enumerate(filled):
                    yield conv_id, part, text, trained

        return _batches(pieces(), schema)

    ordered = (
        conversations.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .select("conv_id", "role", "text")
    )
    return ordered.mapInArrow(run, "conv_id long, part long, text string, trained boolean")


def read_conversations(pieces: DataFrame) -> DataFrame:
    """Read formatted pieces back and digest what they say, one row per conversation.

    Expects turns as :data:`TEMPLATE` marks them and pieces in the order of
    :func:`format_conversations`.  Returns ``conv_id``, ``n_turns``,
    ``turns_sha256`` (role, newline, text, newline of every turn),
    ``loss_chars`` and ``loss_sha256`` of the text under the loss, and
    ``formatted_chars``.
    """
    schema = pa.schema(
        [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string())]
        + [("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]
    )

    def read(conv_id: int | None, own: Iterator[tuple]) -> tuple:
        turns, loss = hashlib.sha256(), hashlib.sha256()
        n_turns = loss_chars = formatted = 0
        held: list[str] = []
        for _, text, trained in own:
            formatted += len(text)
            if trained:
                learnt = unescape(text)
                loss_chars += len(learnt)
                loss.update(learnt.encode())
            held.append(text)
            if TURN_END not in text:
                continue
            *whole, rest = "".join(held).split(TURN_END)
            held = [rest]
            for turn in whole:
                role, said = turn.removeprefix(TURN_START).split(ROLE_END, 1)
                turns.update(f"{unescape(role)}\n{unescape(said)}\n".encode())
                n_turns += 1
        return conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), formatted

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(_rows(batches), key=lambda row: row[0])
        return _batches((read(conv_id, own) for conv_id, own in groups), schema)

    digests = ", ".join(f"{f.name} {'string' if f.type == pa.string() else 'long'}" for f in schema)
    return pieces.select("conv_id", "text", "trained").mapInArrow(run, digests)
