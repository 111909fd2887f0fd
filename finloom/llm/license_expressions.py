"""Licence expressions in SPDX syntax, such as ``(MIT OR GPL-2.0+ WITH Classpath-exception-2.0) AND BSD-3-Clause``."""

import re
from collections.abc import Sequence

UNKNOWN = "unknown"
# Restriction score per license family, from 0 (unrestricted) to 1 (reuse not permitted).
RESTRICTION_SCORES = {
    "public-domain": 0.0,
    "mit": 0.1,
    "isc": 0.1,
    "zlib": 0.1,
    "bsd": 0.1,
    "apache": 0.2,
    "cc-by": 0.2,
    "mpl": 0.4,
    "epl": 0.4,
    "lgpl": 0.5,
    "cc-by-sa": 0.6,
    "gfdl": 0.6,
    "gpl": 0.7,
    "agpl": 0.8,
    "cc-by-nd": 0.9,
    "cc-by-nc": 0.9,
    UNKNOWN: 0.9,
    "proprietary": 1.0,
}
# Identifiers that do not start with the name of their family.
FAMILY_ALIASES = {
    "0bsd": "bsd",
    "cc0": "public-domain",
    "unlicense": "public-domain",
    "cc-pddc": "public-domain",
}
# A WITH exception waives some obligations, so the license's restriction score is scaled by this factor.
EXCEPTION_FACTOR = 0.75
PRECEDENCE = {"or": 1, "and": 2, "with": 3}
TOKEN = re.compile(r"[()]|[^\s()]+")


class ExpressionError(ValueError):
    """Raised when a license expression is malformed."""


def license_family(identifier: str) -> str:
    """Return the family of an identifier, e.g. ``gpl`` for ``gpl-2.0+`` or ``cc-by-nc`` for ``cc-by-nc-sa-4.0``."""
    parts = identifier.rstrip("+.").split("-", 3)
    prefixes = ("-".join(parts[:count]) for count in (3, 2, 1))
    return next(
        (
            FAMILY_ALIASES.get(prefix, prefix)
            for prefix in prefixes
            if prefix in RESTRICTION_SCORES or prefix in FAMILY_ALIASES
        ),
        UNKNOWN,
    )


def to_postfix(expression: str) -> list[str]:
    """Convert an expression to lowercase tokens in postfix order using the shunting-yard algorithm."""
    output: list[str] = []
    operator_stack: list[str] = []
    expects_operand = True
    for token in ["(", *TOKEN.findall(expression.lower()), ")"]:
        if expects_operand == (token in PRECEDENCE or token == ")") or (
            output and not operator_stack
        ):
            raise ExpressionError(f"Unexpected {token!r}")
        if token == "(":
            operator_stack.append(token)
        elif token == ")":
            while (operator := operator_stack.pop()) != "(":
                output.append(operator)
        elif token in PRECEDENCE:
            while PRECEDENCE.get(operator_stack[-1], 0) >= PRECEDENCE[token]:
                output.append(operator_stack.pop())
            operator_stack.append(token)
        else:
            output.append(token)
        expects_operand = token == "(" or token in PRECEDENCE
    if operator_stack:
        raise ExpressionError("A bracket is not closed")
    return output


def evaluate(postfix: Sequence[str]) -> tuple[float, set[str]]:
    """Return the restriction score and license families of a postfix expression.

    OR takes the lower score because the user can choose, AND takes the higher score because both licenses
    apply, and WITH discounts the score of a single license.
    """
    # Each operand is (restriction score, families, whether it is a bare identifier).
    operands: list[tuple[float, set[str], bool]] = []
    for token in postfix:
        if token not in PRECEDENCE:
            operands.append(
                (
                    RESTRICTION_SCORES[license_family(token)],
                    {license_family(token)},
                    True,
                )
            )
            continue
        (right_score, right_families, right_is_identifier), (
            left_score,
            left_families,
            left_is_identifier,
        ) = (operands.pop(), operands.pop())
        if token != "with":
            operands.append(
                (
                    (min if token == "or" else max)(left_score, right_score),
                    left_families | right_families,
                    False,
                )
            )
        elif left_is_identifier and right_is_identifier:
            operands.append((left_score * EXCEPTION_FACTOR, left_families, False))
        else:
            raise ExpressionError("WITH joins one licence and one exception")
    return operands[0][:2]
