"""Parse and evaluate SPDX licence expressions, such as ``MIT OR (GPL-2.0 WITH X AND Zlib)``."""

import re
from enum import IntEnum
from typing import NamedTuple


class Terms(IntEnum):
    """Licence categories, ordered from least to most restrictive."""

    PUBLIC_DOMAIN = 0
    PERMISSIVE = 1
    WEAK_COPYLEFT = 2
    COPYLEFT = 3
    RESTRICTED = 4
    UNKNOWN = 5
    RESERVED = 6


# Licence families by category. A family name is a prefix of its members' lower-cased identifiers.
_FAMILIES_BY_TERMS = {
    Terms.PUBLIC_DOMAIN: ("0bsd", "cc0", "public-domain", "unlicense"),
    Terms.PERMISSIVE: ("apache", "bsd", "bsl", "cc-by", "isc", "mit", "python", "zlib"),
    Terms.WEAK_COPYLEFT: ("cddl", "epl", "lgpl", "mpl"),
    Terms.COPYLEFT: ("agpl", "cc-by-sa", "eupl", "gfdl", "gpl"),
    Terms.RESTRICTED: ("busl", "cc-by-nc", "cc-by-nd", "sspl"),
    Terms.RESERVED: ("reserved",),
}
_TERMS_BY_FAMILY = {
    family: terms
    for terms, families in _FAMILIES_BY_TERMS.items()
    for family in families
}

# Exceptions that allow linking to a copyleft work without inheriting its licence.
_LINKING_EXCEPTIONS = ("autoconf", "bison", "classpath", "font", "gcc", "linux-syscall")

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(r"[()]|[^\s()]+")


class Grant(NamedTuple):
    """The licence families a user must comply with, and the most restrictive of their terms."""

    terms: Terms
    families: tuple[str, ...]

    @classmethod
    def of(cls, identifier: str) -> "Grant":
        family = get_license_family(identifier)
        return cls(_TERMS_BY_FAMILY.get(family, Terms.UNKNOWN), (family,))

    def __and__(self, other: "Grant") -> "Grant":
        return Grant(
            max(self.terms, other.terms),
            tuple(sorted({*self.families, *other.families})),
        )

    def __or__(self, other: "Grant") -> "Grant":
        return min(self, other)


def get_license_family(identifier: str) -> str:
    """Return the identifier's licence family by longest prefix match, or ``other`` if unknown."""
    normalized = identifier.lower().rstrip("+") + "-"
    return max(
        (f for f in _TERMS_BY_FAMILY if normalized.startswith(f + "-")),
        key=len,
        default="other",
    )


def extract_leading_expression(line: str) -> str:
    """Return the expression at the start of a line, stripping any trailing prose or code.

    If the trailing text names a licence, the whole line is returned and will parse as malformed,
    because dropping that licence could understate the terms.
    """
    after_operand = False
    for token in _TOKEN.finditer(line):
        is_operand = token[0].lower() not in (*_PRECEDENCE, "(", ")")
        if is_operand and after_operand:
            trailing_tokens = _TOKEN.findall(line, token.start())
            mentions_license = any(
                get_license_family(word.strip(".:")) != "other"
                for word in trailing_tokens
            )
            return line if mentions_license else line[: token.start()].rstrip(".: \t")
        after_operand = is_operand or token[0] == ")"
    return line


def to_postfix(expression: str) -> list[str]:
    """Convert an expression to postfix (shunting-yard). Raise ``ValueError`` if it is malformed."""
    output, operators, expects_operand = [], [], True
    for token in ["(", *_TOKEN.findall(expression.lower()), ")"]:
        follows_operand = token == ")" or token in _PRECEDENCE
        if follows_operand == expects_operand or (output and not operators):
            raise ValueError(f"unexpected {token!r} in {expression!r}")
        if token == "(":
            operators.append(token)
        elif follows_operand:
            while operators[-1] != "(" and _PRECEDENCE[
                operators[-1]
            ] >= _PRECEDENCE.get(token, 0):
                output.append(operators.pop())
            if token == ")":
                operators.pop()
            else:
                operators.append(token)
        else:
            output.append(token)
        expects_operand = token == "(" or token in _PRECEDENCE
    if operators:
        raise ValueError(f"unclosed parenthesis in {expression!r}")
    return output


def evaluate(expression: str) -> tuple[Grant, set[str]]:
    """Return the least restrictive grant that satisfies an expression, and all families it names.

    ``AND`` requires both operands, ``OR`` allows either, and ``WITH`` a linking exception relaxes
    copyleft to weak copyleft. A malformed expression raises ``ValueError``.
    """
    stack: list[Grant | str] = []
    seen_families: set[str] = set()

    def resolve_operand(operand: Grant | str) -> Grant:
        grant = Grant.of(operand) if isinstance(operand, str) else operand
        seen_families.update(grant.families)
        return grant

    for token in to_postfix(expression):
        if token not in _PRECEDENCE:
            stack.append(token)
            continue
        right, left = stack.pop(), stack.pop()
        if token == "and":
            stack.append(resolve_operand(left) & resolve_operand(right))
        elif token == "or":
            stack.append(resolve_operand(left) | resolve_operand(right))
        elif isinstance(left, str) and isinstance(right, str):
            stack.append(_apply_license_exception(resolve_operand(left), right))
        else:
            raise ValueError(
                f"WITH takes one licence and one exception in {expression!r}"
            )
    return resolve_operand(stack.pop()), seen_families


def _apply_license_exception(grant: Grant, exception: str) -> Grant:
    relaxes_copyleft = grant.terms == Terms.COPYLEFT and exception.startswith(
        _LINKING_EXCEPTIONS
    )
    return grant._replace(terms=Terms.WEAK_COPYLEFT) if relaxes_copyleft else grant
