"""High-recall generation of candidate PII spans, and feature extraction for classifying them."""

import ipaddress
import re
from collections.abc import Iterator

from feedloom.llm.pii.patterns import (
    PII_KINDS,
    Span,
    extract_digits,
    iban_remainder,
    passes_luhn,
)

# Prefilter: every span contains a match of this pattern, and no span crosses a line. Valid in both RE2 and Python.
TRIGGER = "|".join(
    (
        r"[0-9@]",
        r"[(\[{<](?:at|AT|dot|DOT|\.)[)\]}>]| (?:dot|DOT) ",
        # A spelled-out at sign before a plain domain. Uses a negated class because RE2 word characters are ASCII-only.
        r" (?:at|AT) [^ \n.]+\.[^ \n.]",
        # An IPv6 address may contain only letters.
        r":[A-Fa-f]{0,4}:",
    )
)

# Context keywords that indicate each kind of value, in English, German, French and Spanish.
CONTEXT_KEYWORDS = {
    "email": "email e-mail mail mailto write contact kontakt courriel correo",
    "ip": "ip ipv4 ipv6 host server client login gateway address adresse dirección",
    "card": "card visa mastercard amex credit debit payment karte kreditkarte carte tarjeta",
    "phone": "phone telephone tel call mobile cell fax whatsapp telefon handy téléphone portable teléfono móvil",
    "iban": "iban account bank transfer konto compte cuenta",
    "ssn": "ssn social security taxpayer",
    "harmless": "order invoice isbn issn doi version release build serial tracking ticket sku item part product model "
    "section chapter page figure patent total sum price amount population timestamp date coordinates oid "
    "bestellung rechnung kapitel preis commande facture prix pedido factura precio versión",
}

_KEYWORD_CLASS = {
    word: class_idx
    for class_idx, words in enumerate(CONTEXT_KEYWORDS.values())
    for word in words.split()
}
_CONTEXT_CHARS = 48
_KEYWORD_WINDOW = 4
_MAX_GROUPS = 6

_AT = r"(?: ?@ ?| ?[(\[{<](?:at|AT)[)\]}>] ?| (?:at|AT) )"
_DOT = r"(?:\.| ?[(\[{<](?:dot|DOT|\.)[)\]}>] ?| (?:dot|DOT) )"
# Each pattern is wrapped in a lookahead so that its matches can overlap.
_CANDIDATE_PATTERNS = [
    (kind, re.compile(f"{boundary}(?=({body}))"))
    for kind, boundary, body in (
        (
            "email",
            r"(?<![\w.%+-])",
            rf"[\w.%+-]{{1,64}}+{_AT}[\w-]{{1,63}}+(?:{_DOT}[\w-]{{1,63}}+){{1,8}}",
        ),
        (
            "ip",
            r"(?<![0-9])",
            r"[0-9]{1,3}(?:(?:\.|\[\.\]|\(\.\))[0-9]{1,3}){3}(?![0-9])",
        ),
        ("ip", r"(?<![\w:])", r"(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?!\w)"),
        ("iban", r"\b", r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b"),
    )
]
_DIGIT_GROUP = re.compile(
    r"(?:\(\+?[0-9]++\)|\+?[0-9]++)(?:[./-]?(?:\([0-9]++\)|[0-9]++))*+"
)
_DIGIT_COUNTS = {"phone": range(7, 16), "card": range(13, 20), "ssn": range(9, 10)}
_DATE = re.compile(
    r"(?<![0-9])(?:(?:19|20)\d\d([./-])[01]\d\1[0-3]\d|[0-3]?\d([./-])[0-3]?\d\2(?:19|20)\d\d)(?![0-9])"
)
_WORD = re.compile(r"[^\W\d_][\w-]*")
_NUMBER = re.compile(r"[0-9]+")


def generate_candidates(text: str, start: int, end: int) -> Iterator[Span]:
    """Yield overlapping candidate spans in ``text[start:end]``. Any short run of digit groups may form one number."""
    for kind, pattern in _CANDIDATE_PATTERNS:
        yield from (
            Span(kind, *match.span(1)) for match in pattern.finditer(text, start, end)
        )
    runs, previous_end = [], start
    for group in _DIGIT_GROUP.finditer(text, start, end):
        is_adjacent = group.start() == previous_end + 1 and text[previous_end] == " "
        num_digits = len(extract_digits(group[0]))
        runs = [
            (run_start, count + num_digits)
            for run_start, count in runs[1 - _MAX_GROUPS :]
            if is_adjacent
        ]
        runs.append((group.start(), num_digits))
        previous_end = group.end()
        for run_start, count in runs:
            yield from (
                Span(kind, run_start, group.end())
                for kind, counts in _DIGIT_COUNTS.items()
                if count in counts
            )


def extract_features(text: str, span: Span) -> list[float]:
    """Return a candidate's feature vector: its one-hot encoded kind, format features and context features."""
    value = text[span.start : span.end]
    before = text[max(span.start - _CONTEXT_CHARS, 0) : span.start]
    after = text[span.end : span.end + _CONTEXT_CHARS]
    return [
        *(span.kind == kind for kind in PII_KINDS),
        *_format_features(span.kind, value),
        *_context_features(span.kind, before, after),
    ]


def _format_features(kind: str, value: str) -> list[float]:
    digit_groups = _NUMBER.findall(value) or [""]
    digits = "".join(digit_groups)
    group_lengths = list(map(len, digit_groups))
    return [
        _is_well_formed(kind, value, digits),
        _DATE.search(value) is not None,
        "+" in value[:2],
        "(" in value or "[" in value,
        *map(value.count, " .-:@"),
        len(digits),
        int(digits[:1] or -1),
        len(group_lengths),
        group_lengths[0],
        group_lengths[-1],
        min(group_lengths),
        max(group_lengths),
    ]


def _is_well_formed(kind: str, value: str, digits: str) -> bool:
    match kind:
        case "email":
            return re.search(r"\W[A-Za-z]{2,6}$", value) is not None
        case "card":
            return passes_luhn(digits)
        case "iban":
            return iban_remainder(value) == 1
        case "ssn":
            return (
                re.fullmatch(r"(?!000|666|9)\d{3}([ -])(?!00)\d\d\1\d{4}", value)
                is not None
            )
        case "phone":
            return (
                re.fullmatch(
                    r"(\+?1[ .-])?(\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}", value
                )
                is not None
            )
    try:
        return not ipaddress.ip_address(re.sub(r"[()\[\]]", "", value)).is_loopback
    except ValueError:
        return False


def _context_features(kind: str, before: str, after: str) -> list[float]:
    classes_by_distance = [
        _KEYWORD_CLASS.get(word)
        for word in _WORD.findall(before.lower())[: -_KEYWORD_WINDOW - 1 : -1]
    ]
    kind_distance, non_pii_distance = (
        (
            classes_by_distance.index(idx)
            if idx in classes_by_distance
            else _KEYWORD_WINDOW
        )
        for idx in (PII_KINDS.index(kind), len(PII_KINDS))
    )
    return [
        kind_distance,
        non_pii_distance,
        *_adjacency_features(before[:-3:-1]),
        *_adjacency_features(after[:2]),
    ]


def _adjacency_features(adjacent_chars: str) -> tuple[bool, bool]:
    """Check one side's characters, nearest first, for whether the span is part of a longer token or next to a number."""
    first, second = adjacent_chars.ljust(2, "\n")
    return (
        first.isalnum() or first in "./:,_-" and second.isdigit(),
        first == " " and second in "0123456789)",
    )
