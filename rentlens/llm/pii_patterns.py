"""Detect PII in standard formats using regular expressions and validators."""

import re
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "secret")
PATTERN_KINDS = KINDS[:4]
# The digit sum of twice each digit, for the Luhn check.
LUHN_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


class Span(NamedTuple):
    """A labelled text span [`start`, `end`), in code point offsets."""

    kind: str
    start: int
    end: int


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 if the final check digit is valid."""
    plain, doubled = digits[::-2], digits[-2::-2]
    return (
        sum(map(int, plain)) + sum(LUHN_DOUBLED[int(digit)] for digit in doubled)
    ) % 10


def _extract_digits(match: str) -> str:
    return re.sub("[^0-9]", "", match)


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


def _is_card(match: str) -> bool:
    return 14 <= len(digits := _extract_digits(match)) <= 19 and not luhn_remainder(
        digits
    )


# Maps each kind to (required character, pattern, validator). The first two patterns also consume
# incomplete matches, which the validator rejects. Otherwise the regex engine would retry from each
# character of the failed match, which takes quadratic time and finds no additional matches.
_RULES = {
    "email": (
        "@",
        re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+)?"),
        lambda match: "@" in match,
    ),
    "ip": (".", re.compile(r"[0-9][0-9]*+(?:(?:\.[0-9]++){3})?"), _is_ip),
    "card": ("", re.compile(r"[0-9](?:[ -]?[0-9])+"), _is_card),
    "phone": (
        "+",
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda match: 10 <= len(_extract_digits(match)) <= 15,
    ),
}


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind, dropping any that fail validation."""
    return [
        Span(kind, *match.span())
        for kind, (required_char, pattern, is_valid) in _RULES.items()
        if required_char in text
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
