"""Brute-force Python reference implementations of the exact (non-approximate) corpus operators."""

import hashlib
import re
from collections import Counter
from itertools import combinations

import xxhash

from tests.models import connected_components


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def lowercase_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def contamination(
    text: str | None, items: list[tuple], window_words: int = 10
) -> tuple[int, list[int], list]:
    """Return the word count, the positions of contaminated words and the ids of the matching benchmark items."""

    def tokenize(value: str | None) -> tuple[str, ...]:
        return tuple(
            re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(value))
        )

    words = tokenize(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item in items:
        item = tokenize(item)
        length = min(window_words, len(item))
        ngrams = {
            item[start : start + length] for start in range(len(item) - length + 1)
        }
        for start in range(len(words) - length + 1 if item else 0):
            if words[start : start + length] in ngrams:
                hit_positions.update(range(start, start + length))
                item_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(item_ids - {None})


def compute_base_metrics(text: str | None) -> tuple[int, int, int, int, int, bool]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    counts = Counter(trigrams := list(zip(words, words[1:], words[2:])))
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def simhash(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercase_ascii(text))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, 1) if words else 0)
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def cluster_fingerprints(
    fingerprints: set[int], max_distance: int = 4
) -> list[set[int]]:
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= max_distance
    ]
    return connected_components(list(fingerprints), edges)


def simhash_groups(rows: list[tuple]) -> list[tuple]:
    """Return each row's id, its unsigned fingerprint and the minimum id in its near-duplicate cluster."""
    doc_fingerprints = [(doc_id, simhash(text)) for doc_id, text in rows]
    min_ids = {}
    for cluster in cluster_fingerprints(
        {fingerprint for _, fingerprint in doc_fingerprints}
    ):
        ids = [
            doc_id
            for doc_id, fingerprint in doc_fingerprints
            if fingerprint in cluster and doc_id is not None
        ]
        min_ids |= dict.fromkeys(cluster, min(ids, default=None))
    return [
        (doc_id, fingerprint, min_ids[fingerprint])
        for doc_id, fingerprint in doc_fingerprints
    ]


def find_standard_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(character) for character in value if character.isdigit()]

    def passes_luhn(value: str) -> bool:
        weighted = (
            digit * (1 + index % 2)
            for index, digit in enumerate(reversed(extract_digits(value)))
        )
        return sum(sum(divmod(product, 10)) for product in weighted) % 10 == 0

    detectors = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 14 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])
