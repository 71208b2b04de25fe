"""A small template language for chat formats, compiled to Python closures.

A template is text with ``{{ expression }}`` and the blocks ``for x in xs``,
``if`` / ``else`` and ``generation``, each between ``{%`` and ``%}``. An
expression is a name, a field (``turn.text``), a quoted string, joined by
``+``, compared by ``==`` or ``!=`` and piped through a filter
(``turn.text|escape``). Nothing else can be reached: no calls, no attributes
of Python objects, no imports.

Parsing gives a tree; parts that don't depend on the input are worked out and
joined once; the rest becomes one closure per node. Rendering returns the text
and the spans written inside ``generation`` blocks, in code points.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import Any

_TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
_TOKEN = re.compile(r"""\s*(?:(==|!=|[+|.])|('[^']*'|"[^"]*")|([A-Za-z_]\w*))""")


def escape(text: str) -> str:
    """Text without ``<``, so that it can't hold a control string; ``unescape`` reverses it."""
    return text.replace("\\", "\\\\").replace("<", "\\l")


def one_line(text: str) -> str:
    """An escaped text with its line ends escaped as well."""
    return text.replace("\n", "\\n")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: {"l": "<", "n": "\n"}.get(m[1], m[1]), text)


FILTERS: dict[str, Callable[[str], str]] = {"escape": escape, "line": one_line, "upper": str.upper, "trim": str.strip}


def _expression(source: str) -> tuple:
    tokens, at = [], 0
    while source[at:].strip():
        found = _TOKEN.match(source, at)
        if not found:
            raise ValueError(f"bad expression: {source.strip()!r}")
        tokens.append(found)
        at = found.end()
    tokens.reverse()

    def symbol(*wanted: str) -> str | None:
        return tokens.pop()[1] if tokens and tokens[-1][1] in wanted else None

    def name() -> str:
        if not tokens or not tokens[-1][3]:
            raise ValueError(f"a name is missing in {source.strip()!r}")
        return tokens.pop()[3]

    def value() -> tuple:
        node = ("const", tokens.pop()[2][1:-1]) if tokens and tokens[-1][2] else ("name", name())
        while sign := symbol(".", "|"):
            node = ("field" if sign == "." else "filter", node, name())
            if node[0] == "filter" and node[2] not in FILTERS:
                raise ValueError(f"unknown filter {node[2]!r}")
        return node

    def total() -> tuple:
        node = value()
        while symbol("+"):
            node = ("add", node, value())
        return node

    node = total()
    if sign := symbol("==", "!="):
        node = ("same" if sign == "==" else "differ", node, total())
    if tokens:
        raise ValueError(f"bad expression: {source.strip()!r}")
    return _folded(node)


_WORKED_OUT: dict[str, Callable[..., Any]] = {
    "field": lambda a, name: a.get(name),
    "filter": lambda a, name: FILTERS[name]("" if a is None else str(a)),
    "add": lambda a, b: ("" if a is None else str(a)) + ("" if b is None else str(b)),
    "same": lambda a, b: a == b,
    "differ": lambda a, b: a != b,
}


def _folded(node: tuple) -> tuple:
    """The expression with every constant part replaced by its value."""
    if node[0] in ("const", "name"):
        return node
    parts = [_folded(x) if isinstance(x, tuple) else x for x in node[1:]]
    if node[0] != "field" and all(not isinstance(x, tuple) or x[0] == "const" for x in parts):
        return ("const", _WORKED_OUT[node[0]](*(x[1] if isinstance(x, tuple) else x for x in parts)))
    return (node[0], *parts)


def parse(template: str) -> list[tuple]:
    """The template's syntax tree, with constant parts folded."""
    stack: list[tuple[str, tuple, list, list]] = [("", (), [], [])]
    at = 0
    for tag in _TAG.finditer(template):
        stack[-1][2].append(("write", ("const", template[at : tag.start()])))
        at = tag.end()
        if tag[1] is not None:
            stack[-1][2].append(("write", _expression(tag[1])))
            continue
        word, _, rest = tag[2].strip().partition(" ")
        if word == "for" and (loop := re.fullmatch(r"\s*([A-Za-z_]\w*)\s+in\s+(.+)", rest, re.S)):
            stack.append(("for", (loop[1], _expression(loop[2])), [], []))
        elif word == "if":
            stack.append(("if", (_expression(rest),), [], []))
        elif word == "generation":
            stack.append(("generation", (), [], []))
        elif word == "else" and stack[-1][0] == "if":
            kind, head, body, _ = stack.pop()
            stack.append(("else", head, [], body))
        elif word == f"end{stack[-1][0]}" or (word, stack[-1][0]) == ("endif", "else"):
            kind, head, body, before = stack.pop()
            node = ("if", *head, _joined(before), _joined(body)) if kind == "else" else (kind, *head, _joined(body), [])
            if node[0] == "if" and node[1][0] == "const":
                stack[-1][2].extend(node[2] if node[1][1] else node[3])
            else:
                stack[-1][2].append(node)
        else:
            raise ValueError(f"unexpected tag {tag[0]!r}")
    if len(stack) > 1:
        raise ValueError(f"{stack[-1][0]} has no end")
    stack[0][2].append(("write", ("const", template[at:])))
    return _joined(stack[0][2])


def _joined(nodes: list[tuple]) -> list[tuple]:
    """Neighbouring constant texts as one."""
    out: list[tuple] = []
    for node in nodes:
        if node[0] == "write" and node[1][0] == "const" and out and out[-1][0] == "write" and out[-1][1][0] == "const":
            node = ("write", _folded(("add", out.pop()[1], node[1])))
        out.append(node)
    return [n for n in out if n[:2] != ("write", ("const", ""))]


def _value(node: tuple) -> Callable[[dict], Any]:
    if node[0] == "const":
        return lambda names, v=node[1]: v
    if node[0] == "name":
        return lambda names, key=node[1]: names[key]
    work, parts = _WORKED_OUT[node[0]], [_value(x) if isinstance(x, tuple) else (lambda names, v=x: v) for x in node[1:]]
    return lambda names: work(*(p(names) for p in parts))


class _Output:
    def __init__(self) -> None:
        self.parts: list[str] = []
        self.length = 0
        self.spans: list[tuple[int, int]] = []


def _writer(nodes: list[tuple]) -> Callable[[dict, _Output], None]:
    steps = [_step(n) for n in nodes]

    def write(names: dict, out: _Output) -> None:
        for step in steps:
            step(names, out)

    return write


def _step(node: tuple) -> Callable[[dict, _Output], None]:
    if node[0] == "write":
        value = _value(node[1])

        def step(names: dict, out: _Output) -> None:
            text = value(names)
            text = "" if text is None else str(text)
            out.parts.append(text)
            out.length += len(text)

    elif node[0] == "for":
        items, body = _value(node[2]), _writer(node[3])

        def step(names: dict, out: _Output) -> None:
            for item in items(names):
                body({**names, node[1]: item}, out)

    elif node[0] == "if":
        test, yes, no = _value(node[1]), _writer(node[2]), _writer(node[3])

        def step(names: dict, out: _Output) -> None:
            (yes if test(names) else no)(names, out)

    else:
        body = _writer(node[1])

        def step(names: dict, out: _Output) -> None:
            start = out.length
            body(names, out)
            out.spans.append((start, out.length))

    return step


def compile_template(template: str) -> Callable[[dict], tuple[str, list[tuple[int, int]]]]:
    """A function from the input's names to the text and its generated spans."""
    write = _writer(parse(template))

    def render(names: dict) -> tuple[str, list[tuple[int, int]]]:
        out = _Output()
        write(names, out)
        return "".join(out.parts), out.spans

    return render
