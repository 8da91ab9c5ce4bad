"""Classify licences and evaluate SPDX expressions such as ``MIT OR (GPL-2.0+ WITH Classpath-exception-2.0)``."""

import re
from collections.abc import Iterable, Iterator, Mapping
from enum import IntEnum


class RestrictionLevel(IntEnum):
    """How strongly a text's licences restrict reuse, from no licence stated to all rights reserved."""

    UNSTATED = 0
    PUBLIC_DOMAIN = 1
    PERMISSIVE = 2
    WEAK_COPYLEFT = 3
    COPYLEFT = 4
    RESTRICTED = 5
    UNKNOWN = 6
    RESERVED = 7


ALL_RIGHTS_RESERVED = "all-rights-reserved"

# Common licences by restriction level, as SPDX identifiers normalised by ``label_of``.
LABELS_BY_LEVEL = {
    RestrictionLevel.PUBLIC_DOMAIN: "0bsd cc0 mit-0 public-domain unlicense wtfpl",
    RestrictionLevel.PERMISSIVE: "apache-1.1 apache-2 artistic-2 bsd bsd-2-clause bsd-3-clause bsl-1 cc-by isc mit python-2 zlib",
    RestrictionLevel.WEAK_COPYLEFT: "cddl-1 epl epl-1 epl-2 lgpl lgpl-2 lgpl-2.1 lgpl-3 mpl mpl-1.1 mpl-2",
    RestrictionLevel.COPYLEFT: "agpl agpl-3 cc-by-sa eupl-1.2 gfdl gfdl-1.2 gfdl-1.3 gpl gpl-2 gpl-3 odbl-1",
    RestrictionLevel.RESTRICTED: "busl-1.1 cc-by-nc cc-by-nc-nd cc-by-nc-sa cc-by-nd sspl-1",
    RestrictionLevel.RESERVED: ALL_RIGHTS_RESERVED,
}
DEFAULT_LICENSE_LEVELS = {
    label: level
    for level, labels in LABELS_BY_LEVEL.items()
    for label in labels.split()
}

# SPDX exceptions that allow linking to a copyleft work without inheriting its licence.
LINKING_EXCEPTIONS = {
    "classpath-exception-2",
    "gcc-exception-2",
    "gcc-exception-3.1",
    "linux-syscall-note",
}

# Operator precedence; higher values bind more tightly.
PRECEDENCE = {"OR": 1, "AND": 2, "WITH": 3}
SYMBOLS = {*PRECEDENCE, "(", ")"}

TOKEN_PATTERN = re.compile(rb"[ \t]*+([()]|[A-Za-z0-9]++(?:[-.:][A-Za-z0-9]++)*+\+?)")
VERSION_SUFFIX_PATTERN = re.compile(r"(\+|-only|-or-later)$")


def label_of(identifier: str) -> str:
    """Lowercase an SPDX identifier and strip any only/or-later suffix, trailing ".0" or Creative Commons version."""
    label = VERSION_SUFFIX_PATTERN.sub("", identifier.lower())
    return (
        re.sub(r"-\d\.\d.*", "", label)
        if label.startswith(("cc-", "cc0"))
        else label.removesuffix(".0")
    )


def read_tokens(text: bytes | memoryview, start: int = 0) -> Iterator[str]:
    """Yield operators, parentheses and labels from ``start`` until a line end, an unsupported character or prose.

    An unmatched closing parenthesis is treated as part of the surrounding prose.
    """
    expects_operator, depth = False, 0
    while match := TOKEN_PATTERN.match(text, start):
        token = match[1].decode().upper()
        start = match.end()
        depth += (token == "(") - (token == ")")
        if depth < 0 or (expects_operator and token not in PRECEDENCE and token != ")"):
            return
        yield token if token in SYMBOLS else label_of(token)
        expects_operator = token == ")" or token not in SYMBOLS


def to_postfix(tokens: Iterable[str]) -> list[str]:
    """Convert to postfix with the shunting-yard algorithm. Raises ValueError unless given one complete expression."""
    output, operator_stack, previous = [], [], "("
    for token in tokens:
        if (previous == "(" or previous in PRECEDENCE) == (
            token == ")" or token in PRECEDENCE
        ):
            raise ValueError(f"{token} cannot follow {previous}")
        if (previous, token) in (("WITH", "("), (")", "WITH")) or operator_stack[
            -1:
        ] == [token] == ["WITH"]:
            raise ValueError("WITH joins one licence and one exception")
        if token == "(":
            operator_stack.append(token)
        elif token in SYMBOLS:
            while operator_stack and PRECEDENCE.get(
                operator_stack[-1], -1
            ) >= PRECEDENCE.get(token, 0):
                output.append(operator_stack.pop())
            if token != ")":
                operator_stack.append(token)
            elif not operator_stack:
                raise ValueError("a bracket is closed that was not opened")
            else:
                operator_stack.pop()
        else:
            output.append(token)
        previous = token
    if previous == "(" or previous in PRECEDENCE or "(" in operator_stack:
        raise ValueError("the expression breaks off")
    return output + operator_stack[::-1]


def evaluate(
    postfix: Iterable[str], license_levels: Mapping[str, int] = DEFAULT_LICENSE_LEVELS
) -> RestrictionLevel:
    """Return the lowest level that satisfies an expression: OR takes the min, AND the max, WITH may weaken copyleft."""
    stack = []
    for token in postfix:
        if token not in PRECEDENCE:
            stack.append((token, license_levels.get(token, RestrictionLevel.UNKNOWN)))
            continue
        (right_label, right), (_, left) = stack.pop(), stack.pop()
        if token == "WITH":
            level = (
                RestrictionLevel.WEAK_COPYLEFT
                if left == RestrictionLevel.COPYLEFT
                and right_label in LINKING_EXCEPTIONS
                else left
            )
        else:
            level = min(left, right) if token == "OR" else max(left, right)
        stack.append((token, level))
    return RestrictionLevel(stack.pop()[1])
