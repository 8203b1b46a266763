"""A small sandboxed template language for chat transcripts.

A template mixes text with ``{{ expression }}`` and the tags ``for``, ``if`` /
``elif`` / ``else`` and ``generation`` (text that the model should learn to
write).  Expressions know names with fields (``message.role``), strings,
``==``, ``!=``, ``+``, ``not``, ``and``, ``or``, brackets and the filters of
:data:`FILTERS`; nothing else of Python is reachable.  A template is parsed
into a tree, constant parts are folded, and the rest becomes Python closures
that yield the output piece by piece, so a conversation never has to be held
as a whole.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

Context = dict[str, object]
Piece = tuple[str, bool]  # text, and whether it is generated

FILTERS: dict[str, Callable[[str], str]] = {"trim": str.strip, "upper": str.upper, "lower": str.lower}


class TemplateError(ValueError):
    """The template cannot be parsed or uses something it may not."""


@dataclass(frozen=True)
class Constant:
    value: object


@dataclass(frozen=True)
class Name:
    path: tuple[str, ...]


@dataclass(frozen=True)
class Call:
    """An operator or filter applied to arguments."""

    name: str
    args: tuple


@dataclass(frozen=True)
class Output:
    value: object


@dataclass(frozen=True)
class For:
    variable: str
    over: object
    body: tuple


@dataclass(frozen=True)
class If:
    test: object
    then: tuple
    otherwise: tuple


@dataclass(frozen=True)
class Generation:
    body: tuple


_TAGS = re.compile(r"\{%-?\s*(.*?)\s*-?%\}|\{\{\s*(.*?)\s*\}\}", re.DOTALL)
_TOKENS = re.compile(r"\s*(?:('(?:[^'\\]|\\.)*'|\"(?:[^\"\\]|\\.)*\")|([A-Za-z][A-Za-z0-9_]*(?:\.[A-Za-z][A-Za-z0-9_]*)*)|(==|!=|[+|()]))")
_ESCAPES = {"n": "\n", "t": "\t"}


def _text(x: object) -> str:
    return "" if x is None else str(x)


_OPERATORS: dict[str, Callable] = {
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "+": lambda a, b: _text(a) + _text(b),
    "not": lambda a: not a,
    "and": lambda a, b: a and b,
    "or": lambda a, b: a or b,
}


class _Expression:
    """Parses one expression, loosest operator first."""

    def __init__(self, source: str):
        self.source, self.tokens, at = source, [], 0
        while at < len(source):
            m = _TOKENS.match(source, at)
            if not m:
                raise TemplateError(f"unexpected {source[at:]!r} in {source!r}")
            self.tokens.append(m)
            at = m.end()

    def _take(self, *wanted: str) -> str | None:
        if self.tokens and (found := self.tokens[0][2] or self.tokens[0][3]) in wanted:
            self.tokens.pop(0)
            return found
        return None

    def parse(self) -> object:
        value = self._chain(0)
        if self.tokens:
            raise TemplateError(f"unexpected {self.tokens[0][0]!r} in {self.source!r}")
        return value

    def _chain(self, level: int) -> object:
        levels = (("or",), ("and",), ("==", "!="), ("+",))
        if level == len(levels):
            return self._filtered()
        if level == 2 and self._take("not"):
            return Call("not", (self._chain(level),))
        value = self._chain(level + 1)
        while op := self._take(*levels[level]):
            if level == 1 and self._take("not"):
                value = Call(op, (value, Call("not", (self._chain(2),))))
            else:
                value = Call(op, (value, self._chain(level + 1)))
        return value

    def _filtered(self) -> object:
        value = self._atom()
        while self._take("|"):
            if not self.tokens or not self.tokens[0][2]:
                raise TemplateError(f"a filter is missing in {self.source!r}")
            value = Call("|" + self.tokens.pop(0)[2], (value,))
        return value

    def _atom(self) -> object:
        if self._take("("):
            value = self._chain(0)
            if not self._take(")"):
                raise TemplateError(f"a bracket is open in {self.source!r}")
            return value
        if not self.tokens or self.tokens[0][3]:
            raise TemplateError(f"a value is missing in {self.source!r}")
        quoted, name = self.tokens[0][1], self.tokens.pop(0)[2]
        if quoted:
            return Constant(re.sub(r"\\(.)", lambda m: _ESCAPES.get(m[1], m[1]), quoted[1:-1], flags=re.DOTALL))
        return Name(tuple(name.split(".")))


def parse(source: str) -> tuple:
    """The syntax tree of a template."""
    parts, at = [], 0
    for m in _TAGS.finditer(source):
        parts += [("text", source[at : m.start()]), ("tag", m[1]) if m[1] is not None else ("value", m[2])]
        at = m.end()
    parts.append(("text", source[at:]))
    parts.reverse()
    tree, end = _body(parts)
    if end:
        raise TemplateError(f"unexpected {end!r}")
    return tree


def _body(parts: list) -> tuple[tuple, str | None]:
    """Nodes up to the tag that ends or continues the block, and that tag."""
    nodes = []
    while parts:
        kind, content = parts.pop()
        if kind == "text":
            nodes += [Output(Constant(content))] if content else []
        elif kind == "value":
            nodes.append(Output(_Expression(content).parse()))
        elif m := re.fullmatch(r"for\s+([A-Za-z]\w*)\s+in\s+(.+)", content):
            nodes.append(For(m[1], _Expression(m[2]).parse(), _closed(parts, "endfor")))
        elif content.startswith("if "):
            nodes.append(_branch(parts, content[3:]))
        elif content == "generation":
            nodes.append(Generation(_closed(parts, "endgeneration")))
        else:
            return tuple(nodes), content
    return tuple(nodes), None


def _closed(parts: list, wanted: str) -> tuple:
    body, end = _body(parts)
    if end != wanted:
        raise TemplateError(f"{wanted} is missing")
    return body


def _branch(parts: list, test: str) -> If:
    then, end = _body(parts)
    if end and end.startswith("elif "):
        return If(_Expression(test).parse(), then, (_branch(parts, end[5:]),))
    otherwise = _closed(parts, "endif") if end == "else" else ()
    if end not in ("else", "endif"):
        raise TemplateError("endif is missing")
    return If(_Expression(test).parse(), then, otherwise)


def _fold_value(value: object, filters: dict) -> object:
    if not isinstance(value, Call):
        return value
    args = tuple(_fold_value(a, filters) for a in value.args)
    if value.name[0] == "|" and value.name[1:] not in filters:
        raise TemplateError(f"there is no filter {value.name[1:]!r}")
    if all(isinstance(a, Constant) for a in args):
        call = filters[value.name[1:]] if value.name[0] == "|" else _OPERATORS[value.name]
        return Constant(call(*(a.value for a in args)))
    return Call(value.name, args)


def fold(nodes: tuple, filters: dict = FILTERS) -> tuple:
    """Compute constant expressions, drop dead branches and join adjoining text."""
    out: list = []
    for node in nodes:
        if isinstance(node, If):
            test = _fold_value(node.test, filters)
            then, otherwise = fold(node.then, filters), fold(node.otherwise, filters)
            new = (then if test.value else otherwise) if isinstance(test, Constant) else (If(test, then, otherwise),)
        elif isinstance(node, Output):
            new = (Output(_fold_value(node.value, filters)),)
        else:
            new = (replace(node, body=fold(node.body, filters)),)
        for n in new:
            constant = isinstance(n, Output) and isinstance(n.value, Constant)
            if constant and out and isinstance(out[-1], Output) and isinstance(out[-1].value, Constant):
                out[-1] = Output(Constant(_text(out[-1].value.value) + _text(n.value.value)))
            else:
                out.append(n)
    return tuple(out)


def _value(node: object, filters: dict) -> Callable[[Context], object]:
    if isinstance(node, Constant):
        return lambda context: node.value
    if isinstance(node, Name):
        first, rest = node.path[0], node.path[1:]

        def look_up(context: Context) -> object:
            value = context.get(first)
            for field in rest:
                value = value.get(field) if isinstance(value, dict) else None
            return value

        return look_up
    args = [_value(a, filters) for a in node.args]
    if node.name[0] == "|":
        call = filters[node.name[1:]]
        return lambda context: call(_text(args[0](context)))
    call = _OPERATORS[node.name]
    return lambda context: call(*(a(context) for a in args))


def _writer(nodes: tuple, filters: dict, generated: bool) -> Callable[[Context], Iterator[Piece]]:
    steps = [_step(n, filters, generated) for n in nodes]

    def write(context: Context) -> Iterator[Piece]:
        for step in steps:
            yield from step(context)

    return write


def _step(node: object, filters: dict, generated: bool) -> Callable[[Context], Iterator[Piece]]:
    if isinstance(node, Output):
        value = _value(node.value, filters)
        return lambda context: iter([(_text(value(context)), generated)])
    if isinstance(node, Generation):
        return _writer(node.body, filters, True)
    if isinstance(node, If):
        test = _value(node.test, filters)
        then, otherwise = _writer(node.then, filters, generated), _writer(node.otherwise, filters, generated)
        return lambda context: then(context) if test(context) else otherwise(context)
    over, body = _value(node.over, filters), _writer(node.body, filters, generated)

    def loop(context: Context) -> Iterator[Piece]:
        # One item is read ahead, to know which is the last.
        items, nothing = iter(over(context) or ()), object()
        item, first = next(items, nothing), True
        while item is not nothing:
            after = next(items, nothing)
            yield from body({**context, node.variable: item, "loop": {"first": first, "last": after is nothing}})
            item, first = after, False

    return loop


def compile_template(source: str, filters: dict[str, Callable[[str], str]] | None = None) -> Callable[[Context], Iterator[Piece]]:
    """Turn a template into a function of its names that yields the output's pieces."""
    filters = {**FILTERS, **(filters or {})}
    return _writer(fold(parse(source), filters), filters, False)
