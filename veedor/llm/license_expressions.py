"""Licence expressions such as ``(MIT OR GPL-2.0 WITH Classpath-exception-2.0) AND CC-BY-4.0``."""

import re
from collections.abc import Iterable
from enum import IntEnum
from typing import NamedTuple


class LicenseTerms(IntEnum):
    """Licence categories, ordered from least to most restrictive."""

    PUBLIC_DOMAIN = 0
    PERMISSIVE = 1
    WEAK_COPYLEFT = 2
    COPYLEFT = 3
    UNKNOWN = 4
    RESTRICTED = 5
    RESERVED = 6


# Maps each licence family, named by its SPDX identifier prefix, to its terms.
FAMILIES = {
    family: terms
    for terms, families in {
        LicenseTerms.PUBLIC_DOMAIN: "0bsd cc0 pddl public-domain unlicense wtfpl",
        LicenseTerms.PERMISSIVE: "afl apache artistic bsd bsl cc-by isc mit ncsa odc-by psf python zlib",
        LicenseTerms.WEAK_COPYLEFT: "cddl epl lgpl mpl ofl",
        LicenseTerms.COPYLEFT: "agpl cc-by-sa eupl gfdl gpl odbl osl",
        LicenseTerms.RESTRICTED: "busl cc-by-nc cc-by-nd elastic polyform sspl",
        LicenseTerms.RESERVED: "reserved",
    }.items()
    for family in families.split()
}

# Identifier prefixes of the exceptions that allow linking against a copyleft work.
LINKING_EXCEPTIONS = (
    "autoconf-",
    "bison-",
    "classpath-",
    "font-",
    "gcc-",
    "linux-syscall-",
)

PRECEDENCE = {"or": 1, "and": 2, "with": 3}

_TOKEN = re.compile(r"[ \t]*([()]|[a-z0-9]+(?:[.:-][a-z0-9]+)*\+?)")


class Expression(NamedTuple):
    """A parsed expression: its tokens in postfix order and its end offset in the source text."""

    postfix: list[str]
    end: int


def get_license_family(identifier: str) -> str:
    """Return the longest known family that is a prefix of ``identifier``, or ``unknown``."""
    parts = identifier.removesuffix("+").split("-", 3)
    prefixes = ("-".join(parts[:size]) for size in range(len(parts), 0, -1))
    return next((family for family in prefixes if family in FAMILIES), "unknown")


def parse(text: str, start: int = 0) -> Expression:
    """Parse the expression at ``start`` of a lower-case text with the shunting-yard algorithm.

    Parsing stops at the end of the line, or at the first token that cannot continue the expression,
    such as a comment terminator. Raises ``ValueError`` if an operand or a closing parenthesis is
    missing.
    """
    postfix: list[str] = []
    operator_stack: list[str] = []
    expects_operand, depth = True, 0
    while token_match := _TOKEN.match(text, start):
        token = token_match[1]
        if expects_operand and token == "(":
            operator_stack.append(token)
            depth += 1
        elif expects_operand and token != ")" and token not in PRECEDENCE:
            postfix.append(token)
            expects_operand = False
        elif not expects_operand and token in PRECEDENCE:
            while (
                operator_stack
                and PRECEDENCE.get(operator_stack[-1], 0) >= PRECEDENCE[token]
            ):
                postfix.append(operator_stack.pop())
            operator_stack.append(token)
            expects_operand = True
        elif not expects_operand and token == ")" and depth:
            while (operator := operator_stack.pop()) != "(":
                postfix.append(operator)
            depth -= 1
        else:
            break
        start = token_match.end()
    if expects_operand or depth:
        raise ValueError("the licence expression is incomplete")
    return Expression(postfix + operator_stack[::-1], start)


def evaluate(postfix: Iterable[str]) -> tuple[LicenseTerms, set[str]]:
    """Return the effective terms of an expression and the licence families it references.

    ``or`` takes the less restrictive terms, ``and`` the more restrictive, and ``with`` a linking
    exception downgrades copyleft to weak copyleft. Raises ``ValueError`` unless both operands of
    ``with`` are identifiers.
    """
    stack: list[str | LicenseTerms] = []
    families: set[str] = set()

    def resolve_terms(operand: str | LicenseTerms) -> LicenseTerms:
        if isinstance(operand, LicenseTerms):
            return operand
        families.add(family := get_license_family(operand))
        return FAMILIES.get(family, LicenseTerms.UNKNOWN)

    for token in postfix:
        if token not in PRECEDENCE:
            stack.append(token)
            continue
        right, left = stack.pop(), stack.pop()
        if token != "with":
            stack.append(
                (min if token == "or" else max)(
                    resolve_terms(left), resolve_terms(right)
                )
            )
        elif isinstance(left, LicenseTerms) or isinstance(right, LicenseTerms):
            raise ValueError("'with' takes one licence and one exception")
        elif resolve_terms(left) == LicenseTerms.COPYLEFT and right.startswith(
            LINKING_EXCEPTIONS
        ):
            stack.append(LicenseTerms.WEAK_COPYLEFT)
        else:
            stack.append(resolve_terms(left))
    return resolve_terms(stack.pop()), families
