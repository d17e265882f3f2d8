"""Select the wrapper slots that contain a page's article.

Selection uses statistics from all pages of the host, so a short article is found in the same slots as longer ones.
"""

import re
from itertools import pairwise, zip_longest

from feedloom.llm.html.pages import ARTICLE, FURNITURE, HEADINGS, MAIN
from feedloom.llm.html.wrappers import FLOW_TAGS, TEXT, Term

# Score multiplier for a container that contains or directly follows the headline.
_HEADLINE_BONUS = 4
# Matches the tokens of containers in which a header belongs to the article rather than the site.
_ARTICLE_TOKEN = re.compile(f"^{MAIN}|article|content|entry|post|story")


def main_text(page: Term) -> str:
    """Return the article's text blocks in document order, one per line. Mutates ``page``, so it cannot be reused."""
    _prune_boilerplate(page, _page_prose_length(page), in_article=False)
    article_terms = [term for term in page.walk() if term.token.startswith(ARTICLE)]
    main_terms = [term for term in page.walk() if term.token.startswith(MAIN)]
    article = max(
        article_terms,
        key=lambda term: (
            bool(_find_headlines(term)),
            _host_prose_length(term) / term.matches,
        ),
        default=None,
    )
    if article and (
        _find_headlines(article)
        or _HEADLINE_BONUS * _host_prose_length(article) >= _host_prose_length(page)
    ):
        selected_terms = [article]
    else:
        selected_terms = _find_densest_terms(
            max(main_terms, key=_host_prose_length, default=page)
        )
    blocks = _collect_blocks(selected_terms)
    if blocks and not any(map(_find_headlines, selected_terms)):
        blocks[:0] = [
            block
            for block in _collect_blocks(_find_headlines(page))
            if block < blocks[0]
        ][-1:]
    return "\n".join(text for _, text in blocks)


def _prune_boilerplate(
    parent: Term, page_prose_length: int, in_article: bool, after_prose: bool = False
) -> None:
    """Remove boilerplate elements (except the article's headings), static template text and link lists, in place.

    A nested article that follows the enclosing article's paragraphs is treated as a user comment and removed.
    """
    retained = []
    for term in parent.body:
        if term.tag == TEXT:
            is_link_list = 2 * term.link_chars > term.chars and parent.tag not in (
                "p",
                "td",
                *HEADINGS,
            )
            is_label = (
                in_article
                if parent.tag == "h1"
                else parent.tag in ("th", "dt", *HEADINGS)
            )
            retained += (
                [term]
                if not is_link_list and (is_label or not term.is_template_text)
                else []
            )
        elif term.token.startswith(FURNITURE) and not _is_article_container(
            term, page_prose_length
        ):
            retained += _find_article_headings(
                term, in_article or _ARTICLE_TOKEN.search(term.token) is not None
            )
        elif not (after_prose and term.token.startswith(ARTICLE)):
            has_article_token = (
                _ARTICLE_TOKEN.search(term.token.partition(">")[0]) is not None
            )
            _prune_boilerplate(
                term, page_prose_length, in_article or has_article_token, after_prose
            )
            retained += [term] if term.body else []
            after_prose |= parent.token.startswith(ARTICLE) and any(
                node.tag == "p" for node in term.walk()
            )
    parent.body = [
        term
        for term, next_term in zip_longest(retained, retained[1:])
        if not _is_boilerplate_heading(term, next_term)
    ]


def _is_boilerplate_heading(term: Term, next_term: Term | None) -> bool:
    """Check for a subheading shared by all pages, such as "Ingredients", that is not followed by body text."""
    if (
        term.tag not in HEADINGS
        or term.tag == "h1"
        or not term.body[0].is_template_text
    ):
        return False
    if next_term is None or _find_headlines(next_term):
        return not term.repeated
    return not (
        term.repeated
        or _is_flow_content(next_term)
        or not next_term.repeated
        and all(map(_is_flow_content, next_term.body))
    )


def _is_article_container(term: Term, page_prose_length: int) -> bool:
    """Check whether apparent boilerplate, like ``<div class="sidebar-left">`` or a page-wide form, wraps the article."""
    if term.tag in ("header", "nav", "footer", "aside"):
        return False
    return (
        any(node.tag in ("h1", "main") for node in term.walk())
        and 2 * _page_prose_length(term) > page_prose_length
    )


def _find_article_headings(boilerplate: Term, in_article: bool) -> list[Term]:
    """Return the headings to keep from boilerplate: page-specific headlines and those in the article's own header."""
    headings = []
    for term in boilerplate.walk():
        if term.tag in HEADINGS and not term.body[0].is_template_text:
            is_headline = term.tag == "h1" and (
                in_article or term.body[0].digest is None
            )
            headings += (
                [term]
                if is_headline or in_article and "header" in boilerplate.token
                else []
            )
    return headings


def _find_densest_terms(container: Term) -> list[Term]:
    """Recurse while a nested container scores higher than its parent's body text, and return the remaining terms."""
    children = container.body
    headline_idx = next(
        (i for i, term in enumerate(children) if _find_headlines(term)), len(children)
    )
    # Adjacent siblings with the same token after a headline form one text, even if no other page shows them repeating.
    for first, second in pairwise(children[headline_idx + 1 :]):
        if first.token == second.token and _is_flow_content(children[headline_idx]):
            first.repeated = second.repeated = True
    flow_indices = [i for i, term in enumerate(children) if _is_flow_content(term)]
    contributions = _prose_contributions(container)

    def score_child(i: int) -> float:
        follows_headline = (
            i == headline_idx + 1
            and _HEADLINE_BONUS * contributions[headline_idx] < contributions[i]
        )
        return contributions[i] * (
            _HEADLINE_BONUS if i == headline_idx or follows_headline else 1
        )

    flow_score = sum(contributions[i] for i in flow_indices)
    best_idx = max(
        sorted(set(range(len(children))) - set(flow_indices)),
        key=score_child,
        default=None,
    )
    if best_idx is not None and flow_score < score_child(best_idx):
        return [
            *children[headline_idx:best_idx],
            *_find_densest_terms(children[best_idx]),
        ]
    if not flow_indices:
        return []
    # In the article's own container, anything before the body text is its title or lead paragraph.
    start = (
        0
        if headline_idx == len(children) and container.tag != "body"
        else min(headline_idx, flow_indices[0])
    )
    return children[start : flow_indices[-1] + 1]


def _prose_contributions(container: Term) -> list[float]:
    """Return each child's average prose length per match of ``container``. A list of records counts as one record."""
    lengths_per_match = (
        (
            _host_prose_length(term) / term.matches
            if term.tag == TEXT
            else sum(_prose_contributions(term))
        )
        for term in container.body
    )
    match_counts = (
        term.matches if _is_flow_content(term) else min(term.matches, container.matches)
        for term in container.body
    )
    return [
        length * count / container.matches
        for length, count in zip(lengths_per_match, match_counts)
    ]


def _is_flow_content(term: Term) -> bool:
    """Check whether a term is body text. A container qualifies if it is a section or acts as a paragraph or data cell."""
    if term.tag == "tr":
        return all(
            node.tag == TEXT and not node.repeated
            for cell in term.body
            for node in cell.body
        )
    if term.tag in FLOW_TAGS or term.token.startswith("section.>"):
        return all(map(_is_flow_content, term.body))
    return (
        term.repeated
        and (len(term.body) == 1 or term.body[0].tag in ("h2", "h3"))
        and all(map(_is_flow_content, term.body))
    )


def _collect_blocks(terms: list[Term]) -> list[tuple[int, str]]:
    return sorted(
        block for term in terms for node in term.walk() for block in node.blocks
    )


def _find_headlines(term: Term) -> list[Term]:
    return [node for node in term.walk() if node.tag == "h1"]


def _host_prose_length(term: Term) -> int:
    """Count the non-link characters that a term matched across all pages of the host."""
    return sum(node.chars - node.link_chars for node in term.walk())


def _page_prose_length(term: Term) -> int:
    return sum(len(text) for node in term.walk() for _, text in node.blocks)
