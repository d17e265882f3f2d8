"""Parse malformed HTML into a well-nested tree of block elements and text nodes."""

import html
import re
import zlib
from collections import Counter

from feedloom.llm.html.wrappers import FLOW_TAGS, TEXT, Term, fold

# Token prefixes for elements that the markup itself identifies as boilerplate, an article or the main content.
FURNITURE, ARTICLE, MAIN = "-", "+", "="

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

_BOILERPLATE_TAGS = frozenset("nav header footer aside form menu dialog".split())
_BLOCK_TAGS = (
    FLOW_TAGS
    | _BOILERPLATE_TAGS
    | set("article main section div td center fieldset hgroup".split())
)
_NON_TEXT_TAGS = frozenset(
    "svg template select button label object canvas audio video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Open elements that each start tag implicitly closes. Every block tag also closes an open paragraph or heading.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(("dt", "dd"), {"dt", "dd"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(("tbody", "tfoot"), {"td", "th", "tr", "thead", "tbody"}),
}

# Words in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disclaimer disqus foot footer gdpr header login "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended related "
    "replies reply respond search share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar "
    "widget".split()
)

# Captions that identify an ad or a comment section, in English, German, French and Spanish.
_ADVERT_CAPTION = re.compile(
    r"(?i)\W*(?:advertisement|sponsored|anzeige|werbung|publicité|publicidad)\W*"
)
_COMMENTS_CAPTION = re.compile(
    r"(?i)[\W\d]*(?:(?:reader )?comments?|kommentare?|commentaires?|comentarios?)[\W\d]*"
)

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*+>?
    | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
# Truncate to eight digits: that already exceeds the Unicode range, and int() raises on thousands of digits.
_DECIMAL_ESCAPE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# Classes such as "has-comments", "page-with-sidebar" or "tag-social" do not describe the element's own role.
_IGNORED_CLASS_PATTERN = re.compile(
    r"(?:(?<![^\s_-])(?:has|with|no)|(?<!\S)(?:tag|category))[-_]\S*|content-sidebar-wrap"
)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def parse_page(markup: str, max_depth: int = 100) -> Term:
    """Parse a page into a term tree with its text. Elements deeper than ``max_depth`` only act as text separators."""
    builder, offset = _PageBuilder(max_depth), 0
    for match in _MARKUP.finditer(markup):
        if match.start() > offset:
            builder.text(markup[offset : match.start()])
        offset = match.end()
        _, is_end_tag, tag, attributes = match.groups()
        if tag and is_end_tag:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
    builder.text(markup[offset:])
    return builder.finish()


class _PageBuilder:
    def __init__(self, max_depth: int):
        self._max_depth = max_depth
        self._open = [Term("body", "body")]
        self._open_tags = Counter()
        self._texts = []
        self._parts = []
        self._link_chars = 0
        # The article fingerprint excludes links and boilerplate, so duplicates are not mistaken for template text.
        self._witness, self._open_furniture = 0, 0
        # Block stack depth at the start of the current link.
        self._link_depth = 0
        # The tag hiding the current content, its nesting count, and the block stack depth at which it was opened.
        self._hider = None
        self._hider_count = 0
        self._hider_depth = 0

    def text(self, raw_text: str) -> None:
        if not self._hider:
            self._parts.append(
                html.unescape(
                    _DECIMAL_ESCAPE.sub(r"&#\1", raw_text)
                    if "&#" in raw_text
                    else raw_text
                )
            )
            self._link_chars += len(self._parts[-1].strip()) if self._link_depth else 0

    def start(self, tag: str, attributes: str) -> None:
        if (
            tag in _VOID_TAGS
            or tag in ("html", "head", "body")
            or attributes.endswith("/")
            and tag in _NON_TEXT_TAGS
        ):
            if tag in ("br", "hr"):
                self._end_text()
            return
        name, prefix, is_hidden = _parse_attributes(tag, attributes)
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self._end_text()
            while (
                (open_tag := self._open[-1].tag) == "p"
                or open_tag in HEADINGS
                or open_tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._close()
            self._open.append(Term(f"{prefix}{tag}.{name}", tag))
            self._open_tags[tag] += 1
            self._open_furniture += prefix == FURNITURE
        elif tag == "a":
            self._link_depth = len(self._open) * ("href" in attributes.lower())
        elif tag == self._hider:
            self._hider_count += 1
        has_no_term = not is_block or len(self._open) > self._max_depth
        if not self._hider and (
            is_hidden
            or prefix == FURNITURE
            and has_no_term
            and not self._open_tags["pre"]
        ):
            self._hider, self._hider_count, self._hider_depth = tag, 1, len(self._open)

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_text()
            while self._open_tags[tag] and self._close() != tag:
                pass
            return
        if tag == "a":
            self._link_depth = 0
        if tag == self._hider:
            self._hider_count -= 1
            self._hider = tag if self._hider_count else None

    def finish(self) -> Term:
        self._end_text()
        while len(self._open) > 1:
            self._close()
        for term in self._texts:
            term.witnesses = () if term.digest is None else (self._witness,)
        self._open[0].body = fold(self._open[0].body)
        return self._open[0]

    def _end_text(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            term = Term(
                TEXT,
                TEXT,
                digest=zlib.crc32(text.encode()),
                chars=len(text),
                link_chars=self._link_chars,
            )
            term.blocks.append((len(self._texts), text))
            self._texts.append(term)
            if self._open[-1].tag == "h1" or not (
                self._link_chars or self._open_furniture
            ):
                self._witness = zlib.crc32(term.digest.to_bytes(4), self._witness)
            self._open[min(len(self._open), self._max_depth) - 1].body.append(term)
        self._parts, self._link_chars = [], 0

    def _close(self) -> str:
        """Close the innermost block and its unclosed inline elements, and return its tag. Empty blocks are dropped."""
        term = self._open.pop()
        self._open_tags[term.tag] -= 1
        self._open_furniture -= term.token.startswith(FURNITURE)
        if len(self._open) < self._link_depth:
            self._link_depth = 0
        if len(self._open) < self._hider_depth:
            self._hider = None
        if term.body:
            if term.tag not in FLOW_TAGS or term.tag in ("table", "tr"):
                # Use the first child to distinguish containers that have no descriptive name.
                first_child = term.body[0]
                if term.token.startswith(term.tag) and _has_boilerplate_caption(term):
                    term.token = FURNITURE + term.token
                term.token += (
                    ">a"
                    if 2 * first_child.link_chars > first_child.chars
                    else f">{first_child.tag}"
                )
            term.body = fold(term.body)
            self._open[-1].body.append(term)
        return term.tag


def _has_boilerplate_caption(container: Term) -> bool:
    """Check for a comments heading, or an ad label followed by at most one block (more could be article content)."""
    first_child = container.body[0]
    caption = first_child if first_child.tag == TEXT else first_child.body[0]
    if len(first_child.body) > 1 or len(caption.blocks) != 1:
        return False
    [(_, text)] = caption.blocks
    if first_child.tag in HEADINGS and _COMMENTS_CAPTION.fullmatch(text):
        return first_child.tag != "h1"
    return _ADVERT_CAPTION.fullmatch(text) is not None and _block_count(container) <= 2


def _block_count(term: Term) -> int:
    return sum(len(node.blocks) for node in term.walk())


def _parse_attributes(tag: str, attributes: str) -> tuple[str, str, bool]:
    """Return the element's name within its template, its token prefix, and whether its content is hidden or non-text."""
    prefix = (
        FURNITURE
        if tag in _BOILERPLATE_TAGS
        else {"article": ARTICLE, "main": MAIN}.get(tag, "")
    )
    if not attributes:
        return "", prefix, tag in _NON_TEXT_TAGS
    attrs = {
        name.lower(): "".join(value_groups)
        for name, *value_groups in _ATTRIBUTE.findall(attributes)
    }
    # Ignore heading ids, which are anchors generated from the heading text.
    names = f"{attrs.get('class', '')} {'' if tag in HEADINGS else attrs.get('id', '')} {attrs.get('role', '')}"
    if not _BOILERPLATE_WORDS.isdisjoint(
        map(str.lower, _NAME_PART.findall(_IGNORED_CLASS_PATTERN.sub("", names)))
    ):
        prefix = FURNITURE
    elif attrs.get("role") == "main":
        prefix = MAIN
    style = attrs.get("style", "").replace(" ", "").lower()
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or "display:none" in style
    )
    name = next((name for name in names.split() if not any(map(str.isdigit, name))), "")
    return name[:40], prefix, is_hidden or tag in _NON_TEXT_TAGS
