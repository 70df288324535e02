"""Parse assignments from source code and configuration files, and resolve references between them."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

_NAME_PATTERN = r"[\w.-]+"
_TYPE_ANNOTATION_PATTERN = r"(?:(?::[ \t]*(?:&?str|[Ss]tring|bytes|Final(?:\[\w+\])?)|string|\[\d*\])[ \t]*(?==))?"

# Matches the assignment target that precedes a value.
_TARGET_PATTERN = re.compile(
    # A bare, quoted or subscripted name with its operator and an optional YAML anchor.
    rf"""(?<![\w.-])(?P<name>{_NAME_PATTERN})(?![\w.-])(?:["']\]?)?[ \t]*{_TYPE_ANNOTATION_PATTERN}"""
    r"(?P<operator>:=|=>|\+=|=(?!=)|:(?![:/]))(?:[ \t]+&(?P<anchor>[\w-]+)[ \t])?[ \t]*"
    # A directive, a call that takes a name and its value or default, or a setter.
    r"|(?<!\w)(?:(?:#define|ENV|setenv)[ \t]+(?P<defined>\w+)[ \t]+(?![ \t=])"
    rf"""|(?:[gGsS]et|put|define|fetch)\w*\(["'](?P<argument>{_NAME_PATTERN})["'][ \t]*,[ \t]*"""
    r"|(?P<setter>[sS]et[A-Z_]\w*)\((?![\w.-]+[ \t]*[,=]))"
    # The opening tag of a text-only XML element, or the username in a URL that includes a password.
    rf"|<(?P<element>{_NAME_PATTERN})>(?=(?P<content>[^<]+)</)"
    r"""|://[^\s:/@]*:(?=(?P<password>[^\s/@"']+)@)"""
)
# A YAML block scalar whose lines look like an encoded key.
_BLOCK_SCALAR_PATTERN = re.compile(
    r"[|>][+-]?\r?\n(?P<indent> +)(?! )(?P<value>[\w+/= -]+(?:\r?\n(?P=indent)[\w+/= -]+)*)(?![^\r\n])"
)
_TRIPLE_QUOTED_PATTERN = re.compile(
    r"""[rbfu]{0,2}(?P<quote>"{3}|'{3})(?P<value>.*?)(?P=quote)""", re.DOTALL
)
_SINGLE_LINE_STRING_PATTERN = re.compile(
    r"""[rbfu]{0,2}(?P<quote>["'`])(?P<value>(?:(?!(?P=quote))[^\\\n]|\\.)*)(?P=quote)"""
)
_UNQUOTED_PATTERN = re.compile(
    rf"""(?:\$\{{{_NAME_PATTERN}\}}|%\({_NAME_PATTERN}\)s|[^\s"'`,;(){{}}\[\]<>])+"""
)
# Inside a URL or connection string, a value ends at the delimiter before the next key.
_NESTED_UNQUOTED_PATTERN = re.compile(r"""[^\s"'`,;&=:\\]+""")
_JOIN_OPERATOR_PATTERN = re.compile(
    r"""[ \t]*(?:\+|\.|\|\||\?\?|or\b)\s*|(?<=["'])[ \t]*\\\r?\n[ \t]*(?=["'])"""
)
# Inside parentheses, adjacent string literals are implicitly concatenated, even across lines.
_OPEN_PAREN_PATTERN = re.compile(r"""\(\s*(?=[rbfu]{0,2}["'])""")
_ADJACENT_STRING_PATTERN = re.compile(r"""\s*(?:\+\s*)?(?=[rbfu]{0,2}["'])""")
_INTERPOLATION_PATTERN = re.compile(
    rf"\$?\{{({_NAME_PATTERN})\}}|\$(\w+)|%\(({_NAME_PATTERN})\)s"
)


@dataclass
class Assignment:
    """An assigned name, with the spans of its literals and the indices of the earlier assignments it references."""

    name: str
    quoted: bool = False
    literals: list[tuple[int, int]] = field(default_factory=list)
    references: list[int] = field(default_factory=list)


def parse_assignments(text: str) -> list[Assignment]:
    """Return the assignments in ``text`` in order. A name in a value resolves to its most recent prior assignment."""
    assignments: list[Assignment] = []
    index_by_name: dict[str, int] = {}
    value_end = 0
    for target in _TARGET_PATTERN.finditer(text):
        assignment = Assignment(
            _resolve_target_name(target, assignments[-1] if assignments else None)
        )
        if target["element"]:
            operands = [(*target.span("content"), True)]
        elif target["password"]:
            operands = [(*target.span("password"), False)]
        elif target.start() < value_end:
            nested_value = _NESTED_UNQUOTED_PATTERN.match(text, target.end(), value_end)
            operands = [(*nested_value.span(), False)] if nested_value else []
        else:
            operands = list(_iter_operands(text, target.end()))
        if target["operator"] == "+=" and assignment.name in index_by_name:
            assignment.references.append(index_by_name[assignment.name])
        for start, stop, quoted in operands:
            _add_operand(assignment, text, start, stop, quoted, index_by_name)
            value_end = max(value_end, stop)
        index_by_name[assignment.name] = len(assignments)
        if target["anchor"]:
            index_by_name[f"*{target['anchor']}"] = len(assignments)
        assignments.append(assignment)
    return assignments


def _resolve_target_name(target: re.Match, previous: Assignment | None) -> str:
    """Return the name being assigned. For ``name: X`` followed by ``value: Y``, this is X."""
    name = next(
        filter(None, target.group("name", "defined", "argument", "setter", "element")),
        "password",
    )
    if (
        name.lower() == "value"
        and previous
        and previous.name.lower() in ("name", "key")
        and len(previous.literals) == 1
    ):
        return target.string[slice(*previous.literals[0])]
    return name


def _iter_operands(text: str, position: int) -> Iterator[tuple[int, int, bool]]:
    """Yield ``(start, stop, quoted)`` for each operand of the expression at ``position``, stopping at a call."""
    if block := _BLOCK_SCALAR_PATTERN.match(text, position):
        yield *block.span("value"), True
        return
    if open_paren := _OPEN_PAREN_PATTERN.match(text, position):
        position = open_paren.end()
    while True:
        if operand := _TRIPLE_QUOTED_PATTERN.match(
            text, position
        ) or _SINGLE_LINE_STRING_PATTERN.match(text, position):
            yield *operand.span("value"), True
        elif (
            operand := _UNQUOTED_PATTERN.match(text, position)
        ) and not text.startswith(("(", "["), operand.end()):
            yield *operand.span(), False
        else:
            return
        if not (
            separator := _JOIN_OPERATOR_PATTERN.match(text, operand.end())
            or (open_paren and _ADJACENT_STRING_PATTERN.match(text, operand.end()))
        ):
            return
        position = separator.end()


def _add_operand(
    assignment: Assignment,
    text: str,
    start: int,
    stop: int,
    quoted: bool,
    index_by_name: dict[str, int],
) -> None:
    if not quoted and text[start:stop] in index_by_name:
        assignment.references.append(index_by_name[text[start:stop]])
        return
    boundaries = [start]
    for placeholder in _INTERPOLATION_PATTERN.finditer(text, start, stop):
        if placeholder[placeholder.lastindex] in index_by_name:
            assignment.references.append(
                index_by_name[placeholder[placeholder.lastindex]]
            )
            boundaries += placeholder.span()
    assignment.quoted |= quoted
    assignment.literals += [
        span
        for span in zip(boundaries[::2], [*boundaries[1::2], stop])
        if span[0] < span[1]
    ]
