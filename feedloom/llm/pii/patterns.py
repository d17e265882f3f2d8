"""Patterns for PII in standard formats, which is always redacted. Every search runs in linear time."""

from collections.abc import Iterator
from typing import NamedTuple

import regex

# Also the sort order for spans with the same start offset.
PII_KINDS = ("email", "ip", "card", "phone", "iban", "ssn")


class Span(NamedTuple):
    """A PII span. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def extract_digits(value: str) -> str:
    return "".join(filter("0123456789".__contains__, value))


def passes_luhn(digits: str) -> bool:
    doubled = digits[-2::-2].translate(str.maketrans("0123456789", "0246813579"))
    return sum(map(int, digits[::-2] + doubled)) % 10 == 0


def iban_remainder(value: str) -> int:
    """Return the mod-97 checksum, which is 1 for a valid IBAN."""
    characters = value.replace(" ", "")
    return (
        int(
            "".join(
                str(int(character, 36)) for character in characters[4:] + characters[:4]
            )
        )
        % 97
    )


def _is_ipv4_address(value: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in value.split(".")
    )


def _is_card(value: str) -> bool:
    return 14 <= len(digits := extract_digits(value)) <= 19 and passes_luhn(digits)


def _is_phone(value: str) -> bool:
    return 10 <= len(extract_digits(value)) <= 15


# The lookbehinds skip start positions that must fail because the previous one did. They do not affect the matches.
_EMAIL = regex.compile(
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
)
_NUMERIC_PATTERNS = (
    ("ip", regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_ipv4_address),
    ("card", regex.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card),
    ("phone", regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
)


def find_standard_spans(text: str, start: int, end: int) -> Iterator[Span]:
    """Yield each kind's leftmost non-overlapping matches in ``text[start:end]``, skipping those that fail validation."""
    for match in _EMAIL.finditer(text, start, end):
        yield Span("email", *match.span())
    for kind, pattern, is_valid in _NUMERIC_PATTERNS:
        yield from (
            Span(kind, *match.span())
            for match in pattern.finditer(text, start, end)
            if is_valid(match[0])
        )
