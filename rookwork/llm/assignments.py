"""A lexer for assignments in source code and configuration files, with constant propagation."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

_NAME = r"[A-Za-z_][\w.-]*+"
_TYPES = "str|string|bytes|text|final|any"
# Fields that hold the name of a config entry whose value follows in a separate `value` field.
_NAME_FIELDS = ("name", "key")
_ASSIGNMENT_TARGET = re.compile(
    rf"""
      \( \s*+ ["'] (?P<argument>{_NAME}) ["'] \s*+ , \s*+               # define("NAME", value)
    | < (?P<element>{_NAME}) > [ \t]*+                                  # <name>value
    | (?: \#define | ^ENV ) [ \t]++ (?P<macro>{_NAME}) [ \t]++ (?!=)    # a macro, or a container's variable
    | (?<![\w.-]) [.-]*+ (?P<name>{_NAME}) ["']? \]?                    # name, --name, "name" or ["name"]
      (?: \[ \d*+ \] )? [ \t]*+                                         # the size of a character array
      (?: (?: : [ \t]*+ &?(?i:{_TYPES}) | string ) [ \t]*+ (?==) )?     # a type after the name
      (?: := | => | =(?!=) | :(?![:/]) ) [ \t]*+
    """,
    re.VERBOSE | re.ASCII | re.MULTILINE,
)
# Every assignment target contains one of these markers, so texts without any can be skipped.
_ASSIGNMENT_MARKERS = ("=", ":", "(", "<", "#define", "ENV")
_OPERAND = re.compile(
    r"""
      [bfru]{0,2} (?P<fence>"{3}|'{3}) (?P<block>(?s:.*?)) (?P=fence)
    | [bfru]{0,2} (?P<quote>["'`]) (?P<quoted>(?:\\.|(?!(?P=quote))[^\\\n])*+) (?P=quote)
    | (?P<bare>(?:\$\{\w++\}|[^\s"'`,;&(){}\[\]<>])++)
    """,
    re.VERBOSE,
)
# Suffixes that mark an unquoted operand as a function call, a subscript, or the target of another assignment.
_NON_VALUE_SUFFIX = re.compile(r"[(\[]|[ \t]++=")
_CONCATENATION = re.compile(
    r"""[ \t]*+(?:\+|\|\|)\s*+|[ \t]++\.\.?[ \t]++|(?<=["'])[ \t]++(?=["'])"""
)
_REFERENCE = re.compile(r"\$?\{(\w+)\}|\$(\w+)", re.ASCII)
# Placeholders for secrets, and flag values such as true, false and null.
_PLACEHOLDER = re.compile(
    r"none|null|nil|true|false|todo|example|redacted|change_?me|your[\w-]*|x+|\*+|<.*>|%\w|\$?\{.*\}|(?-i:\$[A-Z_]+)|",
    re.IGNORECASE,
)


@dataclass(frozen=True, eq=False)
class Constant:
    """A statically known value: either a literal at `span` or the concatenation of `parts`.

    Stores `length` and a character bitmask (`alphabet`) instead of the string, so repeated concatenation cannot
    exhaust memory.
    """

    length: int
    alphabet: int
    quoted: bool
    span: tuple[int, int] | None = None
    parts: tuple[Constant, ...] = ()


def alphabet_bitmask(characters: str) -> int:
    """Return a bitmask with one bit per distinct ASCII character. Non-ASCII characters share another 128 bits."""
    return sum(
        {
            1 << (code if code < 128 else 128 + code % 128)
            for code in map(ord, set(characters))
        }
    )


def find_assignments(text: str) -> Iterator[tuple[str, Constant]]:
    """Yield a (name, constant) pair for each constant assignment in the text, in source order.

    A value is a concatenation of literals and previously assigned names, which may also be interpolated as `$name`,
    `${name}` or `{name}`. Assigning anything else, such as a call result, removes the name from the symbol table.
    For a config entry such as `name="user" value="ann"`, the value is also assigned to the entry's name.
    """
    symbols: dict[str, Constant] = {}
    entry_name = None
    pos = 0 if any(marker in text for marker in _ASSIGNMENT_MARKERS) else len(text)
    while target := _ASSIGNMENT_TARGET.search(text, pos):
        name = target[target.lastgroup]
        pos = target.end()
        parts = []
        while operand := _OPERAND.match(text, pos):
            if operand["bare"] and _NON_VALUE_SUFFIX.match(text, operand.end()):
                pos += max(map(operand["bare"].rfind, "=:")) + 1
                break
            parts.extend(_resolve_operand(operand, symbols))
            concat_op = _CONCATENATION.match(text, operand.end())
            pos = (concat_op or operand).end()
            if not concat_op:
                break
        symbols.pop(name, None)
        if parts:
            symbols[name] = _concat_constants(parts)
            yield name, symbols[name]
            if entry_name and name.lower() == "value":
                symbols[entry_name] = symbols[name]
                yield entry_name, symbols[entry_name]
        span = symbols[name].span if parts and name.lower() in _NAME_FIELDS else None
        entry_name = text[slice(*span)] if span and span[0] >= target.end() else None


def _resolve_operand(
    operand: re.Match, symbols: dict[str, Constant]
) -> Iterator[Constant]:
    """Yield the literals and previously assigned constants that make up an operand."""
    text, is_quoted, (start, end) = (
        operand.string,
        operand.lastgroup != "bare",
        operand.span(operand.lastgroup),
    )

    def emit_literal(lo: int, hi: int) -> Iterator[Constant]:
        if not _PLACEHOLDER.fullmatch(text, lo, hi):
            yield Constant(hi - lo, alphabet_bitmask(text[lo:hi]), is_quoted, (lo, hi))

    if not is_quoted and all(name in symbols for name in operand["bare"].split("+")):
        yield from map(symbols.get, operand["bare"].split("+"))
        return
    for reference in _REFERENCE.finditer(text, start, end):
        if constant := symbols.get(reference[reference.lastindex]):
            yield from emit_literal(start, reference.start())
            yield constant
            start = reference.end()
    yield from emit_literal(start, end)


def _concat_constants(parts: list[Constant]) -> Constant:
    if len(parts) == 1:
        return parts[0]
    alphabet = 0
    for part in parts:
        alphabet |= part.alphabet
    length = min(sum(part.length for part in parts), 2**31)
    return Constant(
        length, alphabet, any(part.quoted for part in parts), parts=tuple(parts)
    )
