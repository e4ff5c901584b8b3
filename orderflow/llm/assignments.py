"""Parse name-value pairs from source code and configuration that may be embedded in prose.

Prose can contain unbalanced quotes, so a text cannot be lexed from the beginning. Instead, lexing restarts at each
assignment operator: backwards for the target, forwards for the value.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

_OPERATOR = re.compile(r"[=:>](?:(?<=:)=|(?<==)>|(?<![=!<>]=)(?![=:])(?<!::))")
_MAX_TARGET_LOOKBEHIND = 160
# These match the reversed text before the operator: a name with an optional type, an XML element, a URL username.
_TARGET = re.compile(r"""\+?[ \t]*\]?["']?(?P<name>[\w.-]+)""")
_TYPED_TARGET = re.compile(r"[ \t]+[\w\[\]<>&?]+[ \t]*:(?P<name>[\w.]+)")
_ELEMENT = re.compile(r"(?P<name>[\w.-]+)<")
_URL_USER = re.compile(r"[\w.%-]*//:")
_URL_PASSWORD = re.compile(r"[^\s/@:]+(?=@)")
_TERM = re.compile(
    r"""
    [ \t]*(?:
        [bfruBFRU]{0,2}(?P<quote>"{3}|'{3}|["'`])(?P<quoted>(?:\\.|(?!(?P=quote))[^\\\n])*+)(?P=quote)
      | \$\{?(?P<variable>[\w.]+)\}?
      | (?P<bare>[^\s"'`,;&=:(){}\[\]<>]++(?:=+(?![^\s"',;]))?)(?![(\[=])
    )""",
    re.VERBOSE,
)
_CONCATENATION = re.compile(
    r"""[ \t]*(?:\+|\|\||\.\.?(?=[ \t$"']))|[ \t]*(?=["'])|(?=\$)"""
)
_INTERPOLATION = re.compile(r"\$?\{([\w.]+)\}|\$(\w+)")


class Binding(NamedTuple):
    """An assignment, with the spans of the ``literals`` in its value and the indices of earlier bindings it ``uses``."""

    name: str
    literals: list[tuple[int, int]]
    uses: list[int]
    is_quoted: bool


def parse_bindings(text: str) -> list[Binding]:
    """Parse the assignments in a text, in order. A name in a value resolves to its latest binding.

    Supports ``=``, ``:``, ``:=``, ``=>`` and ``+=`` after plain, dotted, quoted, subscripted and typed names, as well as
    XML elements and passwords in URLs. A value is a single-line string, a bare word, a variable, or several of these
    joined by concatenation or interpolation. Calls and subscripts are not evaluated.
    """
    bindings: list[Binding] = []
    symbol_table: dict[str, int] = {}
    for operator in _OPERATOR.finditer(text):
        reversed_prefix = text[
            max(operator.start() - _MAX_TARGET_LOOKBEHIND, 0) : operator.start()
        ][::-1]
        if operator[0] == ":" and _URL_USER.match(reversed_prefix):
            if password := _URL_PASSWORD.match(text, operator.end()):
                bindings.append(Binding("url.password", [password.span()], [], True))
        elif target := _match_target(operator[0], reversed_prefix):
            name = target["name"][::-1]
            binding = _parse_value(text, operator.end(), name, symbol_table)
            if reversed_prefix.startswith("+") and name in symbol_table:
                binding.uses.append(symbol_table[name])
            symbol_table[name] = len(bindings)
            bindings.append(binding)
    return bindings


def _match_target(operator: str, reversed_prefix: str) -> re.Match | None:
    if operator == ">":
        return _ELEMENT.match(reversed_prefix)
    return (
        operator == "="
        and _TYPED_TARGET.match(reversed_prefix)
        or _TARGET.match(reversed_prefix)
    )


def _iter_terms(text: str, pos: int) -> Iterator[re.Match]:
    while term := _TERM.match(text, pos):
        yield term
        if not (concat_match := _CONCATENATION.match(text, term.end())) or (
            term["bare"] and not concat_match[0].strip()
        ):
            return
        pos = concat_match.end()


def _parse_value(
    text: str, pos: int, name: str, symbol_table: dict[str, int]
) -> Binding:
    literals, uses, is_quoted = [], [], False
    for term in _iter_terms(text, pos):
        referenced_name = term["variable"] or term["bare"]
        if referenced_name in symbol_table:
            uses.append(symbol_table[referenced_name])
        elif term["bare"]:
            literals.append(term.span("bare"))
        elif term["quote"]:
            start, end = term.span("quoted")
            for placeholder in _INTERPOLATION.finditer(text, start, end):
                if (
                    referenced_name := placeholder[1] or placeholder[2]
                ) in symbol_table or placeholder[1]:
                    uses += (
                        [symbol_table[referenced_name]]
                        if referenced_name in symbol_table
                        else []
                    )
                    literals.append((start, placeholder.start()))
                    start = placeholder.end()
            literals.append((start, end))
            is_quoted = True
    return Binding(
        name, [(start, end) for start, end in literals if start < end], uses, is_quoted
    )
