"""Wrapper induction: infer union-free regular expressions over web page tokens by sequence alignment.

Each page starts as an expression that matches only itself. Two expressions are merged by aligning them token by token
and resolving each mismatch: differing text becomes a variable slot, a token missing from one side becomes optional,
and one that is then adjacent to an equal token, or keeps recurring, becomes a repeated group. The result matches
everything either input matched, so independently learned wrappers can be merged in the same way.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from difflib import SequenceMatcher
from itertools import groupby

TEXT = "#text"

# Body text elements, whose count naturally varies from page to page.
FLOW_TAGS = frozenset(
    f"{TEXT} p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre figure figcaption table caption thead tbody tfoot tr "
    "th address details summary".split()
)

# Text counts as part of the template once it appears unchanged in this many distinct articles.
TEMPLATE_WITNESSES = 3

# Up to this many containers with the same token are distinguished by position, unless a mismatch shows they repeat.
_MAX_POSITIONS = 4


@dataclass(slots=True, eq=False)
class Term:
    """An expression tree node: either text, or an element whose children are in ``body``.

    Adjacent ``grouped`` terms repeat together, as in ``(h2? p?)+``. For constant text, ``digest`` is its hash and
    ``witnesses`` holds fingerprints of the articles containing it; ``digest`` is None for a variable slot. The counts
    are totals over everything the term has matched. ``blocks`` holds a single page's matches as (position, text) pairs.
    """

    token: str
    tag: str
    body: list["Term"] = field(default_factory=list)
    optional: bool = False
    repeated: bool = False
    grouped: bool = False
    digest: int | None = None
    witnesses: tuple[int, ...] = ()
    matches: float = 1
    chars: float = 0
    link_chars: float = 0
    blocks: list[tuple[int, str]] = field(default_factory=list)
    _index: tuple[dict[str, list[int]], int] | None = field(
        default=None, init=False, repr=False
    )

    @property
    def is_template_text(self) -> bool:
        return self.digest is not None and len(self.witnesses) >= TEMPLATE_WITNESSES

    def absorb(self, other: "Term") -> None:
        """Generalize this term in place to also match ``other``, which must have the same token and is consumed."""
        self.optional |= other.optional
        self.repeated |= other.repeated
        self.grouped |= other.grouped
        self.matches += other.matches
        if self.tag == TEXT:
            if self.digest is None or self.digest != other.digest:
                self.digest, self.witnesses = None, ()
            else:
                self.witnesses = tuple(
                    sorted({*self.witnesses, *other.witnesses})[:TEMPLATE_WITNESSES]
                )
            self.chars += other.chars
            self.link_chars += other.link_chars
            self.blocks += other.blocks
            return
        merged, has_mismatch = [], False
        for child, other_child in align(self.body, other.body):
            if child and other_child:
                child.absorb(other_child)
            else:
                (child or other_child).optional = has_mismatch = True
            merged.append(child or other_child)
        self.body, self._index = fold(merged) if has_mismatch else merged, None

    def adopt(self, wrapper: "Term", scale: float = 1) -> None:
        """Align this page's expression with its host's wrapper and copy the wrapper's statistics onto each term.

        All counts are rescaled to the host level. A term missing from the wrapper keeps the weight it has on this page
        relative to its parent. A term from a rare layout is also credited with the matches of siblings this page lacks.
        """
        page_matches = self.matches
        self.repeated |= wrapper.repeated or wrapper.grouped
        self._take_counts(wrapper, scale)
        if wrapper.digest in (None, self.digest):
            self.digest, self.witnesses = wrapper.digest, wrapper.witnesses
        if not self.body:
            return
        candidates, total_matches = wrapper._members_like(self.body)
        repeated_by_token = {
            term.token: term for term in candidates if term.repeated or term.grouped
        }
        for term in self.body:
            term.repeated |= term.token in repeated_by_token
        self.body = _collapse_runs(self.body) if repeated_by_token else self.body
        pairs = {
            child: host_term or repeated_by_token.get(child.token)
            for child, host_term in align(self.body, candidates)
            if child
        }
        missing_matches = total_matches - sum(
            host_term.matches for host_term in set(pairs.values()) if host_term
        )
        for child, host_term in pairs.items():
            if host_term:
                child.adopt(
                    host_term,
                    scale
                    * max(
                        min(host_term.matches + missing_matches, wrapper.matches)
                        / host_term.matches,
                        1,
                    ),
                )
            else:
                for term in child.walk():
                    term._take_counts(term, self.matches / page_matches)

    def _take_counts(self, other: "Term", scale: float) -> None:
        self.matches, self.chars, self.link_chars = (
            scale * other.matches,
            scale * other.chars,
            scale * other.link_chars,
        )

    def _members_like(self, terms: list["Term"]) -> tuple[list["Term"], int]:
        """Return the children that ``terms`` can align with, and the total match count of all children.

        Each candidate's next sibling is included so that distant children do not become adjacent. This gives the same
        alignment as the full body, in time independent of the host's other layouts.
        """
        if self._index is None:
            self._index = _index_token_positions(self.body), sum(
                term.matches for term in self.body
            )
        token_positions, total_matches = self._index
        if len(self.body) <= 2 * len(terms):
            return self.body, total_matches
        matching = {
            pos
            for token in {term.token for term in terms}
            for pos in token_positions.get(token, ())
        }
        successors = {pos + 1 for pos in matching} - {len(self.body)}
        return [self.body[pos] for pos in sorted(matching | successors)], total_matches

    def walk(self) -> Iterator["Term"]:
        stack = [self]
        while stack:
            yield (term := stack.pop())
            stack += reversed(term.body)

    def to_list(self) -> list:
        flags = [int(self.optional), int(self.repeated), int(self.grouped)]
        stats = [self.digest, self.witnesses, self.matches, self.chars, self.link_chars]
        return [
            self.token,
            self.tag,
            [term.to_list() for term in self.body],
            *flags,
            *stats,
        ]

    @classmethod
    def from_list(cls, values: list) -> "Term":
        return cls(
            values[0],
            values[1],
            [cls.from_list(child) for child in values[2]],
            *values[3:],
        )

    def __str__(self) -> str:
        """Format the expression in regex notation, with ``#text`` for a slot and ``#fixed`` for constant text."""
        runs = [
            (grouped, "".join(map(str, run)))
            for grouped, run in groupby(self.body, lambda term: term.grouped)
        ]
        content = "".join(f"({run})+" if grouped else run for grouped, run in runs)
        text = TEXT if self.digest is None else "#fixed"
        pattern = text if self.tag == TEXT else f"<{self.tag}>{content}</{self.tag}>"
        quantifier = ("", "?", "+", "*")[self.optional + 2 * self.repeated]
        return f"({pattern}){quantifier}" if quantifier else pattern


def align(left: list[Term], right: list[Term]) -> list[tuple[Term | None, Term | None]]:
    """Align two sequences by token, preserving order. Unmatched terms are paired with None."""
    left_tokens = [term.token for term in left]
    right_tokens = [term.token for term in right]
    if left_tokens == right_tokens:
        return list(zip(left, right))
    pairs = []
    for opcode, i1, i2, j1, j2 in SequenceMatcher(
        None, left_tokens, right_tokens, autojunk=False
    ).get_opcodes():
        if opcode == "equal":
            pairs += zip(left[i1:i2], right[j1:j2])
        else:
            pairs += [(term, None) for term in left[i1:i2]] + [
                (None, term) for term in right[j1:j2]
            ]
    return pairs


def fold(terms: list[Term]) -> list[Term]:
    """Collapse repetitions into repeated terms and groups, leaving few terms per token regardless of input length."""
    return _collapse_groups(_collapse_runs(terms)) if len(terms) > 1 else terms


def _index_token_positions(terms: list[Term]) -> dict[str, list[int]]:
    token_positions = defaultdict(list)
    for pos, term in enumerate(terms):
        token_positions[term.token].append(pos)
    return token_positions


def _max_positions_for(term: Term) -> int:
    return 1 if term.tag in FLOW_TAGS else _MAX_POSITIONS


def _collapse_runs(terms: list[Term]) -> list[Term]:
    """Collapse consecutive terms with the same token: ``a a a?`` becomes ``a+``."""
    collapsed = []
    for _, (first, *rest) in groupby(terms, lambda term: term.token):
        if rest and (
            len(rest) >= _max_positions_for(first)
            or any(term.optional or term.repeated for term in (first, *rest))
        ):
            all_optional = all(term.optional for term in (first, *rest))
            _merge_into_first([first, *rest])
            first.optional, first.repeated, rest = all_optional, True, []
        collapsed += [first, *rest]
    return collapsed


def _collapse_groups(terms: list[Term]) -> list[Term]:
    """Collapse interleaved repetitions into a repeated group: ``a b a c a`` becomes ``(a? b? c?)+``."""
    token_positions = _index_token_positions(terms)
    group_end = -1
    for pos, term in enumerate(terms):
        positions = token_positions[term.token]
        if pos == positions[0] and (
            len(positions) > _max_positions_for(term)
            or any(terms[i].grouped for i in positions)
        ):
            group_end = max(group_end, positions[-1])
        term.grouped = pos <= group_end
    collapsed = []
    for grouped, run in groupby(terms, lambda term: term.grouped):
        collapsed += _group_members(run) if grouped else run
    return collapsed


def _group_members(terms: Iterator[Term]) -> Iterator[Term]:
    """Yield one merged, optional term per distinct token in a repeated group."""
    terms_by_token = defaultdict(list)
    for term in terms:
        terms_by_token[term.token].append(term)
    for token_terms in terms_by_token.values():
        _merge_into_first(token_terms)
        token_terms[0].optional = True
        yield token_terms[0]


def _merge_into_first(terms: list[Term]) -> None:
    """Merge by pairwise tree reduction. A sequential merge would be quadratic for many records with differing bodies."""
    while len(terms) > 1:
        for first, second in zip(terms[::2], terms[1::2]):
            first.absorb(second)
        terms = terms[::2]
