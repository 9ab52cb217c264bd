"""A small template language for conversations, compiled to Python closures.

    {{ value }}                                  a value's text
    {% for m in messages %} ... {% endfor %}     also sets loop.index, loop.first and loop.last
    {% if a %} ... {% elif b %} ... {% else %} ... {% endif %}
    {% generation %} ... {% endgeneration %}     marks what a model is to generate

Values are names, their fields (m.role), strings, whole numbers, true and false,
joined by +, ==, !=, not, and, or, with brackets and filters (value | escape).
A template can reach nothing else: there are no calls, no other fields and no
imports.  Whatever depends on no name is worked out when the template is compiled.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

#: What a template writes: text, and whether it stands in a generation block.
Chunk = tuple[str, bool]
Filters = dict[str, Callable[[str], str]]

_PARTS = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
_TOKENS = re.compile(r"""\s*(?:(\d+)|'([^']*)'|"([^"]*)"|([A-Za-z_]\w*)|(==|!=|[+.|()]))""")
_WORDS = {"true": True, "false": False}


class TemplateError(ValueError):
    """A template that doesn't follow the language, or asks for a field that isn't there."""


@dataclass(frozen=True)
class Constant:
    value: object


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Operation:
    """``kind`` is an operator, "field" or "filter"; ``detail`` the field's or filter's name."""

    kind: str
    inputs: tuple
    detail: str = ""


@dataclass(frozen=True)
class Output:
    value: object


@dataclass(frozen=True)
class Loop:
    name: str
    over: object
    body: tuple


@dataclass(frozen=True)
class Choice:
    """The first body whose condition holds."""

    cases: tuple


@dataclass(frozen=True)
class Generation:
    body: tuple


@dataclass
class _Reader:
    """Reads one expression, weakest operators first."""

    tokens: list[tuple[str, object]]
    at: int = field(default=0)

    @classmethod
    def of(cls, source: str) -> _Reader:
        tokens, place, source = [], 0, source.strip()
        while place < len(source):
            match = _TOKENS.match(source, place)
            if not match:
                raise TemplateError(f"can't read {source[place:]!r}")
            number, single, double, name, sign = match.groups()
            if number:
                tokens.append(("constant", int(number)))
            elif name or sign:
                tokens.append(("name" if name else "sign", name or sign))
            else:
                tokens.append(("constant", single if single is not None else double))
            place = match.end()
        return cls(tokens)

    def take(self, *texts: str) -> str | None:
        if self.at < len(self.tokens) and self.tokens[self.at][0] != "constant" and self.tokens[self.at][1] in texts:
            self.at += 1
            return self.tokens[self.at - 1][1]
        return None

    def name(self) -> str:
        if self.at < len(self.tokens) and self.tokens[self.at][0] == "name":
            self.at += 1
            return self.tokens[self.at - 1][1]
        raise TemplateError("a name is missing")

    def expression(self, level: int = 0) -> object:
        levels = (("or",), ("and",), ("==", "!="), ("+",))
        if level == len(levels):
            return self.single()
        if level == 2 and self.take("not"):
            return Operation("not", (self.expression(2),))
        value = self.expression(level + 1)
        while sign := self.take(*levels[level]):
            value = Operation(sign, (value, self.expression(level + 1)))
        return value

    def single(self) -> object:
        if self.take("("):
            value = self.expression()
            if not self.take(")"):
                raise TemplateError("a bracket isn't closed")
        elif self.at < len(self.tokens) and self.tokens[self.at][0] == "constant":
            value = Constant(self.tokens[self.at][1])
            self.at += 1
        else:
            name = self.name()
            value = Constant(_WORDS[name]) if name in _WORDS else Name(name)
        while sign := self.take(".", "|"):
            value = Operation("field" if sign == "." else "filter", (value,), self.name())
        return value

    def whole(self) -> object:
        value = self.expression()
        if self.at != len(self.tokens):
            raise TemplateError(f"unexpected {self.tokens[self.at][1]!r}")
        return value


def parse(source: str) -> tuple:
    """The template's syntax tree."""
    parts, place = [], 0
    for match in _PARTS.finditer(source):
        parts += [("text", source[place : match.start()]), ("value", match[1]) if match[1] is not None else ("tag", match[2].strip())]
        place = match.end()
    parts.append(("text", source[place:]))
    body, rest, end = _body(parts, ())
    if rest or end:
        raise TemplateError(f"unexpected {end!r}")
    return body


def _body(parts: list, ends: tuple[str, ...]) -> tuple[tuple, list, str]:
    """Nodes up to a tag that starts with one of ``ends``, what follows, and that tag."""
    nodes = []
    while parts:
        (kind, source), *parts = parts
        word, _, detail = source.partition(" ") if kind == "tag" else ("", "", "")
        if kind == "text":
            nodes.append(Output(Constant(source)))
        elif kind == "value":
            nodes.append(Output(_Reader.of(source).whole()))
        elif word in ends:
            return tuple(nodes), parts, source
        elif word == "generation":
            body, parts, _ = _body(parts, ("endgeneration",))
            nodes.append(Generation(body))
        elif word == "for":
            reader = _Reader.of(detail)
            name = reader.name()
            if not reader.take("in"):
                raise TemplateError(f"'in' is missing in {source!r}")
            over = reader.whole()
            body, parts, _ = _body(parts, ("endfor",))
            nodes.append(Loop(name, over, body))
        elif word == "if":
            cases, end = [], source
            while end != "endif":
                test = Constant(True) if end == "else" else _Reader.of(end.partition(" ")[2]).whole()
                body, parts, end = _body(parts, ("elif", "else", "endif"))
                cases.append((test, body))
            nodes.append(Choice(tuple(cases)))
        else:
            raise TemplateError(f"unknown tag {source!r}")
    if ends:
        raise TemplateError(f"{ends[-1]!r} is missing")
    return tuple(nodes), [], ""


def fold(node: object, filters: Filters) -> object:
    """The tree with constant values worked out, neighbouring texts joined and dead branches gone."""
    if isinstance(node, Operation):
        inputs = tuple(fold(x, filters) for x in node.inputs)
        folded = Operation(node.kind, inputs, node.detail)
        return Constant(_value(folded, filters)({})) if all(isinstance(x, Constant) for x in inputs) else folded
    if isinstance(node, Output):
        return Output(fold(node.value, filters))
    if isinstance(node, Generation):
        return Generation(fold(node.body, filters))
    if isinstance(node, Loop):
        return Loop(node.name, fold(node.over, filters), fold(node.body, filters))
    if isinstance(node, Choice):
        cases = []
        for test, body in node.cases:
            test = fold(test, filters)
            if not isinstance(test, Constant) or test.value:
                cases.append((test, fold(body, filters)))
            if isinstance(test, Constant) and test.value:
                break
        return Choice(tuple(cases))
    if isinstance(node, tuple):
        inner: list = []
        for x in (fold(x, filters) for x in node):
            decided = isinstance(x, Choice) and (not x.cases or isinstance(x.cases[0][0], Constant))
            inner += (x.cases[0][1] if x.cases else ()) if decided else (x,)
        nodes: list = []
        for x in inner:
            constant = isinstance(x, Output) and isinstance(x.value, Constant)
            if constant and nodes and isinstance(nodes[-1], Output) and isinstance(nodes[-1].value, Constant):
                nodes[-1] = Output(Constant(_text(nodes[-1].value.value) + _text(x.value.value)))
            elif not constant or _text(x.value.value):
                nodes.append(x)
        return tuple(nodes)
    return node


def _text(value: object) -> str:
    return "" if value is None else str(value)


def _value(node: object, filters: Filters) -> Callable[[dict], object]:
    """A closure that works out a value from the names in scope."""
    if isinstance(node, Constant):
        return lambda scope, value=node.value: value
    if isinstance(node, Name):
        def named(scope: dict, name: str = node.name) -> object:
            if name not in scope:
                raise TemplateError(f"unknown name {name!r}")
            return scope[name]
        return named
    values = [_value(x, filters) for x in node.inputs]
    first, last, detail = values[0], values[-1], node.detail
    if node.kind == "field":
        def taken(scope: dict) -> object:
            owner = first(scope)
            if not isinstance(owner, dict) or detail not in owner:
                raise TemplateError(f"no field {detail!r}")
            return owner[detail]
        return taken
    if node.kind == "filter":
        if detail not in filters:
            raise TemplateError(f"unknown filter {detail!r}")
        return lambda scope, change=filters[detail]: change(_text(first(scope)))
    return {
        "+": lambda scope: _text(first(scope)) + _text(last(scope)),
        "==": lambda scope: first(scope) == last(scope),
        "!=": lambda scope: first(scope) != last(scope),
        "and": lambda scope: first(scope) and last(scope),
        "or": lambda scope: first(scope) or last(scope),
        "not": lambda scope: not first(scope),
    }[node.kind]


def _with_last(items: Iterable) -> Iterator[tuple[object, bool]]:
    """Each item and whether it is the last, reading one ahead."""
    items = iter(items)
    for item in items:
        for following in items:
            yield item, False
            item = following
        yield item, True


def _writer(node: object, filters: Filters) -> Callable[[dict, bool], Iterator[Chunk]]:
    """A closure that writes a node's chunks."""
    if isinstance(node, tuple):
        writers = [_writer(x, filters) for x in node]

        def all_of(scope: dict, generated: bool) -> Iterator[Chunk]:
            for write in writers:
                yield from write(scope, generated)
        return all_of
    if isinstance(node, Generation):
        inner = _writer(node.body, filters)
        return lambda scope, generated: inner(scope, True)
    if isinstance(node, Output):
        value = _value(node.value, filters)

        def output(scope: dict, generated: bool) -> Iterator[Chunk]:
            yield _text(value(scope)), generated
        return output
    if isinstance(node, Choice):
        cases = [(_value(test, filters), _writer(body, filters)) for test, body in node.cases]

        def choice(scope: dict, generated: bool) -> Iterator[Chunk]:
            for test, write in cases:
                if test(scope):
                    yield from write(scope, generated)
                    return
        return choice
    over, body = _value(node.over, filters), _writer(node.body, filters)

    def loop(scope: dict, generated: bool) -> Iterator[Chunk]:
        for index, (item, last) in enumerate(_with_last(over(scope))):
            state = {"index": index, "first": index == 0, "last": last}
            yield from body(scope | {node.name: item, "loop": state}, generated)
    return loop


def compile_template(source: str, filters: Filters) -> Callable[[Iterable[dict]], Iterator[Chunk]]:
    """A function from the messages of a conversation, read one by one, to the chunks of its text."""
    write = _writer(fold(parse(source), filters), filters)
    return lambda messages: write({"messages": messages}, False)
