"""How much a licence, or an expression such as `MIT OR (GPL-2.0 WITH Classpath-exception-2.0)`, restricts reuse."""

import re
from typing import NamedTuple

UNKNOWN = "unknown"

# Restriction score per licence family, from 0 (unrestricted) to 1 (no reuse).
RESTRICTION_SCORES = {
    "public-domain": 0.05,
    "cc0": 0.05,
    "unlicense": 0.05,
    "mit": 0.2,
    "isc": 0.2,
    "bsd": 0.2,
    "zlib": 0.2,
    "apache": 0.25,
    "cc-by": 0.3,
    "mpl": 0.45,
    "epl": 0.45,
    "lgpl": 0.5,
    "cc-by-sa": 0.6,
    "gfdl": 0.6,
    "gpl": 0.7,
    "agpl": 0.8,
    UNKNOWN: 0.85,
    "cc-by-nd": 0.9,
    "cc-by-nc": 0.9,
    "reserved": 1.0,
}

# A WITH exception grants extra permissions, so it lowers the base licence's score.
_EXCEPTION_FACTOR = 0.75
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN_RE = re.compile(r"[()]|[^\s()]+")
_FAMILY_RE = re.compile(
    f"(?:{'|'.join(sorted(RESTRICTION_SCORES, key=len, reverse=True))})(?![a-z])"
)


class MalformedExpression(ValueError):
    """Raised when the input is not a valid licence expression."""


class LicenseTerms(NamedTuple):
    """The licence families in an expression and the lowest restriction score that satisfies it."""

    labels: frozenset[str]
    restriction: float


def to_postfix(expression: str) -> list[str]:
    """Return lower-cased tokens in postfix order using the shunting-yard algorithm. Precedence is WITH > AND > OR."""
    output: list[str] = []
    operators: list[str] = []
    expects_operand = True
    for token in _TOKEN_RE.findall(expression.lower()):
        if expects_operand == (token in _PRECEDENCE or token == ")"):
            raise MalformedExpression(f"unexpected {token!r}")
        if token == "(":
            operators.append(token)
        elif token == ")":
            while operators and operators[-1] != "(":
                output.append(operators.pop())
            if not operators:
                raise MalformedExpression("a bracket was never opened")
            operators.pop()
        elif token in _PRECEDENCE:
            while operators and _PRECEDENCE.get(operators[-1], 0) >= _PRECEDENCE[token]:
                output.append(operators.pop())
            operators.append(token)
        else:
            output.append(token)
        expects_operand = token in _PRECEDENCE or token == "("
    if expects_operand or "(" in operators:
        raise MalformedExpression("the expression breaks off")
    return output + operators[::-1]


def _resolve_terms(operand: str | LicenseTerms) -> LicenseTerms:
    if isinstance(operand, LicenseTerms):
        return operand
    family = match[0] if (match := _FAMILY_RE.match(operand)) else UNKNOWN
    return LicenseTerms(frozenset([family]), RESTRICTION_SCORES[family])


def evaluate(expression: str) -> LicenseTerms:
    """Evaluate an expression: AND takes the higher restriction score, OR takes the lower, and WITH reduces it."""
    operands: list[str | LicenseTerms] = []
    for token in to_postfix(expression):
        if token not in _PRECEDENCE:
            operands.append(token)
            continue
        right, left = operands.pop(), operands.pop()
        if token == "with":
            if not (isinstance(left, str) and isinstance(right, str)):
                raise MalformedExpression("WITH joins one licence and one exception")
            base = _resolve_terms(left)
            operands.append(
                LicenseTerms(base.labels, base.restriction * _EXCEPTION_FACTOR)
            )
        else:
            left = _resolve_terms(left)
            right = _resolve_terms(right)
            combine = max if token == "and" else min
            operands.append(
                LicenseTerms(
                    left.labels | right.labels,
                    combine(left.restriction, right.restriction),
                )
            )
    return _resolve_terms(operands.pop())
