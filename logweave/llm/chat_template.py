"""Compiler for chat templates: text with ``{{ expressions }}`` and ``{% statements %}``.

A template is parsed into a syntax tree, constant parts are folded, and the tree becomes
nested Python closures. Statements: ``for x in list``, ``if``/``elif``/``else`` and
``generation``, which marks what a model should learn to write. Expressions: text and number
literals, names, ``a.b`` and ``a['b']`` (keys of dictionaries only), ``+``, ``==``, ``!=``,
``in``, ``not``, ``and``, ``or`` and ``| filter``.

Templates are sandboxed: they reach only the values they are given, call only the filters
named when compiling, and loop only over given lists, so each one ends.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any

MARK = re.compile(r"(\{\{.*?\}\}|\{%.*?%\}|\{#.*?#\})", re.S)
TOKEN = re.compile(r"""\s*(?:("(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*')|(\d+)|([A-Za-z_]\w*)|(==|!=|[-+|.()\[\]]))""")
ESCAPES = {"n": "\n", "t": "\t", "r": "\r"}


class TemplateError(ValueError):
    """The template is malformed or uses something it may not."""


@dataclass(frozen=True)
class Const:
    value: Any


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Apply:
    """An operation on evaluated parts."""
    function: Callable
    parts: tuple


@dataclass(frozen=True)
class Choice:
    """``and`` and ``or``: the second part is evaluated only if needed."""
    stop_at: bool
    left: Any
    right: Any


@dataclass(frozen=True)
class Output:
    value: Any


@dataclass(frozen=True)
class Loop:
    name: str
    items: Any
    body: tuple


@dataclass(frozen=True)
class If:
    test: Any
    then: tuple
    other: tuple


@dataclass(frozen=True)
class Generation:
    body: tuple


def _item(value, key):
    if isinstance(value, Mapping):
        return value.get(key)
    if isinstance(value, (list, tuple)) and isinstance(key, int):
        return value[key] if -len(value) <= key < len(value) else None
    raise TemplateError(f"no item {key!r} in a {type(value).__name__}")


def _joined(left, right):
    return _text(left) + _text(right) if isinstance(left, str) or isinstance(right, str) else left + right


def _text(value) -> str:
    return "" if value is None else str(value)


def fold(node):
    """``node`` with its constant parts evaluated."""
    if isinstance(node, Apply):
        parts = tuple(map(fold, node.parts))
        if all(isinstance(p, Const) for p in parts):
            return Const(node.function(*(p.value for p in parts)))
        return Apply(node.function, parts)
    if isinstance(node, Choice):
        left, right = fold(node.left), fold(node.right)
        if isinstance(left, Const):
            return left if bool(left.value) == node.stop_at else right
        return Choice(node.stop_at, left, right)
    return node


def fold_body(body) -> tuple:
    """Statements with constant tests decided and neighbouring constant texts joined."""
    out: list = []
    for node in body:
        if isinstance(node, Output):
            nodes = (Output(fold(node.value)),)
        elif isinstance(node, If):
            test, then, other = fold(node.test), fold_body(node.then), fold_body(node.other)
            nodes = (then if test.value else other) if isinstance(test, Const) else (If(test, then, other),)
        elif isinstance(node, Loop):
            nodes = (Loop(node.name, fold(node.items), fold_body(node.body)),)
        else:
            nodes = (Generation(fold_body(node.body)),)
        for new in nodes:
            if isinstance(new, Output) and isinstance(new.value, Const):
                new = Output(Const(_text(new.value.value)))
                if not new.value.value:
                    continue
                if out and isinstance(out[-1], Output) and isinstance(out[-1].value, Const):
                    new = Output(Const(out.pop().value.value + new.value.value))
            out.append(new)
    return tuple(out)


class _Expression:
    """Recursive descent over the tokens of one expression."""

    def __init__(self, source: str, filters: Mapping[str, Callable]):
        self.filters, self.tokens, at = filters, [], 0
        source = source.strip()
        while at < len(source):
            found = TOKEN.match(source, at)
            if not found:
                raise TemplateError(f"can't read {source[at:]!r}")
            self.tokens.append((found.lastindex, found[found.lastindex]))
            at = found.end()
        self.tokens.append((0, ""))

    def take(self, *words: str) -> str:
        kind, word = self.tokens[0]
        if kind in (3, 4) and word in words:
            self.tokens.pop(0)
            return word
        return ""

    def need(self, word: str) -> None:
        if not self.take(word):
            raise TemplateError(f"{word!r} expected before {self.tokens[0][1]!r}")

    def name(self) -> str:
        kind, word = self.tokens.pop(0)
        if kind != 3:
            raise TemplateError(f"a name expected, not {word!r}")
        return word

    def whole(self):
        node = self.either()
        if self.tokens[0][0]:
            raise TemplateError(f"unexpected {self.tokens[0][1]!r}")
        return node

    def either(self):
        node = self.both()
        while self.take("or"):
            node = Choice(True, node, self.both())
        return node

    def both(self):
        node = self.negated()
        while self.take("and"):
            node = Choice(False, node, self.negated())
        return node

    def negated(self):
        return Apply(lambda a: not a, (self.negated(),)) if self.take("not") else self.compared()

    def compared(self):
        node = self.added()
        if word := self.take("==", "!=", "in"):
            compare = {"==": lambda a, b: a == b, "!=": lambda a, b: a != b, "in": lambda a, b: a in (b or ())}[word]
            node = Apply(compare, (node, self.added()))
        return node

    def added(self):
        node = self.filtered()
        while self.take("+"):
            node = Apply(_joined, (node, self.filtered()))
        return node

    def filtered(self):
        node = self.reached()
        while self.take("|"):
            name = self.name()
            if name not in self.filters:
                raise TemplateError(f"unknown filter {name!r}")
            node = Apply(self.filters[name], (node,))
        return node

    def reached(self):
        node = self.single()
        while word := self.take(".", "["):
            if word == ".":
                node = Apply(_item, (node, Const(self.name())))
            else:
                node = Apply(_item, (node, self.either()))
                self.need("]")
        return node

    def single(self):
        kind, word = self.tokens.pop(0)
        if kind == 1:
            return Const(re.sub(r"\\(.)", lambda m: ESCAPES.get(m[1], m[1]), word[1:-1], flags=re.S))
        if kind == 2:
            return Const(int(word))
        if kind == 3:
            return Const({"true": True, "false": False, "none": None}[word.lower()]) \
                if word.lower() in ("true", "false", "none") else Name(word)
        if word == "(":
            node = self.either()
            self.need(")")
            return node
        raise TemplateError(f"a value expected, not {word or 'the end'!r}")


def parse(source: str, filters: Mapping[str, Callable]) -> tuple:
    """Syntax tree of a template."""
    parts = MARK.split(source)
    for i in range(1, len(parts), 2):  # {%- and -%} cut blanks beside them
        if parts[i][2:3] == "-":
            parts[i], parts[i - 1] = parts[i][:2] + parts[i][3:], parts[i - 1].rstrip()
        if parts[i][-3:-2] == "-":
            parts[i], parts[i + 1] = parts[i][:-3] + parts[i][-2:], parts[i + 1].lstrip()
    at = 0

    def body(*ends: str) -> tuple[tuple, str]:
        nonlocal at
        nodes: list = []
        while at < len(parts):
            part, marked = parts[at], at % 2
            at += 1
            inner = part[2:-2].strip()
            if not marked:
                nodes.append(Output(Const(part)))
            elif part.startswith("{{"):
                nodes.append(Output(_Expression(inner, filters).whole()))
            elif part.startswith("{%"):
                word = inner.split(None, 1)[0] if inner else ""
                if word in ends:
                    return tuple(nodes), inner
                nodes.append(statement(word, inner[len(word):]))
        if ends:
            raise TemplateError(f"{ends[-1]} is missing")
        return tuple(nodes), ""

    def branch(test: str) -> If:
        then, end = body("elif", "else", "endif")
        other: tuple = ()
        if end.startswith("elif"):
            other = (branch(end[4:]),)
        elif end == "else":
            other, _ = body("endif")
        return If(_Expression(test, filters).whole(), then, other)

    def statement(word: str, rest: str):
        if word == "if":
            return branch(rest)
        if word == "generation":
            return Generation(body("endgeneration")[0])
        if word == "for" and (found := re.fullmatch(r"\s*([A-Za-z_]\w*)\s+in\s+(.+)", rest, re.S)):
            return Loop(found[1], _Expression(found[2], filters).whole(), body("endfor")[0])
        raise TemplateError(f"unknown statement {word + rest!r}")

    return body()[0]


def _value(node) -> Callable[[dict], Any]:
    """Closure that evaluates an expression in a scope."""
    if isinstance(node, Const):
        return lambda scope, value=node.value: value
    if isinstance(node, Name):
        return lambda scope, name=node.name: scope.get(name)
    if isinstance(node, Choice):
        left, right, stop = _value(node.left), _value(node.right), node.stop_at
        return lambda scope: found if bool(found := left(scope)) == stop else right(scope)
    parts, function = [_value(p) for p in node.parts], node.function
    if len(parts) == 1:
        return lambda scope, part=parts[0]: function(part(scope))
    return lambda scope, a=parts[0], b=parts[1]: function(a(scope), b(scope))


class _Page:
    """Text rendered so far and the spans that are marked as generated."""

    def __init__(self):
        self.pieces, self.size, self.spans = [], 0, []

    def add(self, text: str) -> None:
        self.pieces.append(text)
        self.size += len(text)


def _writer(body: tuple) -> Callable[[dict, _Page], None]:
    """Closure that renders statements."""
    steps = [_step(node) for node in body]

    def write(scope, page):
        for step in steps:
            step(scope, page)

    return write


def _step(node) -> Callable[[dict, _Page], None]:
    if isinstance(node, Output):
        value = _value(node.value)
        return lambda scope, page: page.add(_text(value(scope)))
    if isinstance(node, If):
        test, then, other = _value(node.test), _writer(node.then), _writer(node.other)
        return lambda scope, page: (then if test(scope) else other)(scope, page)
    if isinstance(node, Generation):
        inner = _writer(node.body)

        def generate(scope, page):
            start = page.size
            inner(scope, page)
            page.spans.append((start, page.size))

        return generate
    items, inner, name = _value(node.items), _writer(node.body), node.name

    def repeat(scope, page):
        given = items(scope) or []
        if not isinstance(given, (list, tuple)):
            raise TemplateError("a loop needs a list")
        for i, item in enumerate(given):
            loop = {"index0": i, "index": i + 1, "first": i == 0, "last": i == len(given) - 1}
            inner({**scope, name: item, "loop": loop}, page)

    return repeat


def compile_template(source: str, filters: Mapping[str, Callable] | None = None) -> Callable[..., tuple[str, list]]:
    """Function of the template's values that gives its text and the generated ``(start, end)`` spans."""
    known = {"trim": lambda v: _text(v).strip(), "upper": lambda v: _text(v).upper(),
             "lower": lambda v: _text(v).lower(), **(filters or {})}
    write = _writer(fold_body(parse(source, known)))

    def render(**values) -> tuple[str, list[tuple[int, int]]]:
        page = _Page()
        write(values, page)
        return "".join(page.pieces), page.spans

    return render
