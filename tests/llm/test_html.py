"""Tests for HTML main text extraction. All pages are synthetic."""

from unittest import mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedloom.llm.html import extraction, wrappers
from feedloom.llm.html.extraction import extract_main_text, infer_wrappers, load_wrapper
from feedloom.llm.html.main_text import main_text
from feedloom.llm.html.pages import parse_page
from tests.comparing import assert_same_rows
from tests.frames import create_df, rows
from tests.llm.corpus import generate_text, with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"
HTML_FRAGMENTS = "<p> </p> <div> </div> <li> <td> <h2> </h2> <br> <ul> {}<br>".split()
LAYOUTS = {
    "semantic": """<!DOCTYPE html><html><head><title>{title}</title><script>a = "</p><p>x";</script></head><body>
        <header><h1>The Site</h1></header><nav>{links}</nav><div class="cookie-notice">{notice}</div><main><article>
        <header><h1>{title}</h1><p>{other}</p></header>{paragraphs}<div class="ad">{other}</div>
        <footer>{other}</footer></article><section id="comments">{comments}</section></main>
        <aside><p>{other}</p></aside><form><label>Mail</label><button>Go</button></form><footer>{notice}</footer>""",
    "named": """<div class="page sidebar-left"><div id="topMenu">{links}</div><div class="post"><h1>{title}</h1>
        <div class="entry">{paragraphs}<div class="share">{notice}</div></div></div><div class="sidebar">{other}</div>
        <div class="comment-list">{comments}</div></div>""",
    "nameless": """<div>{links}</div><div>{notice}</div><div><div><h1>{title}</h1><div>{paragraphs}</div>
        <div><h3>Replies</h3>{comments}</div></div><div><p>{other}</p></div></div><div>{notice} {other}</div>""",
    "scrambled": """<div class="x1"><ul>{links}</ul></div><div class="qa">{other}</div><div class="zz"><h1>{title}</h1>
        {paragraphs}<div class="kk">{notice}</div></div><div class="yy">{comments}</div>""",
    "flat": """<div>{links}</div><h1>{title}</h1>{paragraphs}<div>{comments}</div><div>{notice}</div>""",
    "table": """<table><tr><td>{links}<td><h1>{title}</h1>{paragraphs}<td>{other}<tr><td>{notice}</table>""",
    "breaks": """<div class="top">{links}</div><div class="body"><h2>{title}</h2>{lines}</div><div>{notice}</div>""",
    "divs": """<div id=a>{links}</div><div id=b><div class="t">{title}</div>{divs}</div><div id=c>{notice}</div>""",
    "banner": """<header><h1>{title}</h1>{links}</header><div>{paragraphs}</div><footer>{other}</footer>""",
    "blog": """<div id="main"><header><h1>The Site</h1></header><div class="post tag-social"><div class="post-header">
        <h2>{title}</h2><p>{other}</p></div>{paragraphs}</div><ol class="comments">{comments}</ol></div>""",
}


def page(layout: str, seed: int) -> tuple[str, str]:
    """Generate a page in the given layout and return its HTML and expected main text."""
    title, other, *lines = (
        " ".join(generate_text(100 * seed + n, 25 if n else 6).split())
        for n in range(3 + seed % 6)
    )
    replies = (generate_text(-seed * 9 - n, 30) for n in range(seed % 8))
    markup = LAYOUTS[layout].format(
        title=title,
        other=other,
        paragraphs="".join(f"<p>{line}" for line in lines),
        lines="<br>".join(lines),
        divs="".join(f"<div>{line}</div>" for line in lines),
        links="".join(
            f'<li><a href="/{n}">{generate_text(seed + n, 2)}</a></li>'
            for n in range(3 + seed % 3)
        ),
        comments="".join(
            f"<div><div>reader {len(reply)}</div><p>{reply}</p></div>"
            for reply in replies
        ),
        notice="This site keeps notes on your visit and asks you to agree to that before you read on. "
        * 4,
    )
    return markup, "\n".join([title, *lines])


def unique_name(number: int) -> str:
    return "".join(chr(ord("a") + int(digit)) for digit in str(number))


def build_wrapper(*markups: str):
    wrapper, *other_pages = map(parse_page, markups)
    for other_page in other_pages:
        wrapper.absorb(other_page)
    return wrapper


@pytest.mark.parametrize(
    ("markups", "expression"),
    [
        (["<h1>Books</h1><p>a", "<h1>Books</h1><p>b"], "<h1>#fixed</h1><p>#text</p>"),
        (
            ["<h1>a</h1><p>b", "<h1>c</h1><h2>new</h2><p>d"],
            "<h1>#text</h1>(<h2>#fixed</h2>)?<p>#text</p>",
        ),
        (
            ["<div>a</div><div>b</div>", "<div>a</div><div>c</div>"],
            "<div>#fixed</div><div>#text</div>",
        ),
        (["<div>a</div>", "<div>b</div><div>c</div>"], "(<div>#text</div>)+"),
        (
            ["<dt>a<dd>b", "<dt>c<dd>d<dt>e<dd>f"],
            "((<dt>#text</dt>)?(<dd>#text</dd>)?)+",
        ),
    ],
)
def test_mismatches_generalize_to_fields_optionals_and_iterators(markups, expression):
    assert str(build_wrapper(*markups)) == f"<body>{expression}</body>"


@pytest.mark.parametrize("layout", LAYOUTS)
def test_wrapper_extracts_article_from_each_layout(layout):
    markups, expected = zip(*(page(layout, seed) for seed in range(24)))
    wrapper = build_wrapper(*markups)
    pages = list(map(parse_page, markups))
    for parsed in pages:
        parsed.adopt(wrapper)
    assert tuple(map(main_text, pages)) == expected


@pytest.mark.parametrize("tag", ["article", "div"])
def test_keeps_shared_subheadings_followed_by_body_text(tag):
    layout = "<h2>The Site</h2><{0}><h1>{1}</h1><h2>Ingredients</h2><ul><li>{2}</ul><h3>Method</h3><p>{3}<h4>More</h4>"
    texts = [[generate_text(10 * seed + n, 5) for n in range(3)] for seed in range(6)]
    markups = [layout.format(tag, *page_texts) for page_texts in texts]
    parsed = parse_page(markups[0])
    parsed.adopt(build_wrapper(*markups))
    assert main_text(parsed) == "{}\nIngredients\n{}\nMethod\n{}".format(*texts[0])


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("plain  text, a < b", "plain text, a < b"),
        (
            "<ARTICLE><P>a&amp;b&nbsp;&#x1F4F0;\n <b>bo</b>ld &lt;p&gt;",
            "a&b 📰 bold <p>",
        ),
        (f"<p>&#{'0' * 5000}65;&#{'9' * 5000};", "A\ufffd"),
        ("<p>a<br>b<p title='>'>c<!-- <p>x -->", "a\nb\nc"),
        (
            "<article><h1>T</h1><p>a<ul><li>b<li>c</ul><p><a href=x>d</a><h2>e</h2>",
            "T\na\nb\nc\nd\ne",
        ),
        (
            "<div><p>a</p><table><tr><th>b<tr><td>a long cell<td>c</table></div>",
            "a\nb\na long cell\nc",
        ),
        (
            "<article><h1>T</h1><p>a</p><div><article><p>first!</article></div></article>",
            "T\na",
        ),
        (
            "<p>a<span hidden>x<span>y</span>z</span>b<svg><text>x</text></svg><p style='display: none'>x<p>c",
            "ab\nc",
        ),
        (
            "<div><h1>T</h1><p>a lead</p><div class=x><p>then<p>the body</div></div>",
            "T\na lead\nthen\nthe body",
        ),
        (
            "<div><h1>T</h1><div>the longest</div><div>last</div></div><div>other</div>",
            "T\nthe longest\nlast",
        ),
        (
            "<h1>T</h1><p>a lead<div><h2>A</h2><p>b</div><div><h2>C</h2><p>d</div>",
            "T\na lead\nA\nb\nC\nd",
        ),
        (
            "<form><h1>T</h1><p>the whole page is one form</p></form>",
            "T\nthe whole page is one form",
        ),
        (
            "<article><p>a<div><span>Anzeige</span><p>buy</div><p>b<div><h3>2 Comments</h3><p>first!<p>no",
            "a\nb",
        ),
        ("<div><h1>Comments</h1><p>on a new law</div>", "Comments\non a new law"),
        (
            "<div class=page-with-sidebar><div><h2>T</h2><p>a</div><div class=sidebar>other</div></div>",
            "T\na",
        ),
        ("<nav>menu</nav><footer>end</footer><script>cut off", ""),
        ("<div>" * 5000 + "deep<p>er", "deep\ner"),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_main_text_without_wrapper(markup, text):
    assert main_text(parse_page(markup)) == text


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.lists(st.lists(st.sampled_from(HTML_FRAGMENTS)).map("".join), max_size=4))
def test_preserves_article_text_and_order_for_any_structure(structures):
    texts = [
        [f"{page_index}.{n}" for n in range(structure.count("{}"))]
        for page_index, structure in enumerate(structures)
    ]
    markups = [
        f"<article>{structure.format(*page_texts)}"
        for structure, page_texts in zip(structures, texts)
    ]
    for markup, page_texts in zip(markups, texts):
        parsed = parse_page(markup)
        parsed.adopt(build_wrapper(*markups))
        assert main_text(parsed) == "\n".join(page_texts)


def test_merging_many_dissimilar_records_is_not_quadratic():
    items = "".join(
        f'<li><div class="{unique_name(n)}x">item {n}</div>' for n in range(2000)
    )
    with mock.patch.object(wrappers, "align", wraps=wrappers.align) as align_spy:
        parsed = parse_page(f"<article><ul>{items}")
    assert (
        sum(len(left) + len(right) for (left, right), _ in align_spy.call_args_list)
        < 2000 * 20
    )
    assert main_text(parsed) == "\n".join(f"item {n}" for n in range(2000))


def test_extraction_uses_per_host_wrappers_and_handles_edge_cases(any_spark):
    cases = [
        (n, f"https://{layout}.example/{n}", *page(layout, n))
        for layout in LAYOUTS
        for n in range(24)
    ]
    long_lines = [f"line {n}" for n in range(20_000)]
    cases += [
        *[cases[0]] * 30,
        (None, None, None, ""),
        (1, "not a url", "", ""),
        (
            2,
            "//long.example",
            "<p>".join(["<article>", *long_lines]),
            "\n".join(long_lines),
        ),
    ]
    pages_df = with_conflicting_columns(
        create_df(any_spark, PAGES_SCHEMA, [row[:3] for row in cases])
    )
    extracted_df = extract_main_text(pages_df)
    assert extracted_df.columns == [*pages_df.columns, "text"]
    assert_same_rows(
        extracted_df.select("page_id", "url", "html", "text").collect(), cases
    )


def test_wrappers_are_complete_and_independent_of_partitioning_and_duplicates(spark):
    markups = [
        "".join(
            f'<div class="{unique_name(n * 40 + m)}x">text</div>' for m in range(40)
        )
        for n in range(40)
    ]
    pages_df = create_df(
        spark,
        PAGES_SCHEMA,
        [(n, "HTTP://Host.example:80/", markup) for n, markup in enumerate(markups)],
    )
    [(host, wrapper)] = rows(infer_wrappers(pages_df))
    assert (
        host,
        load_wrapper(wrapper).matches,
        len(list(load_wrapper(wrapper).walk())),
    ) == ("host.example", 40, 3201)
    assert rows(infer_wrappers(pages_df.union(pages_df).repartition(7))) == [
        (host, wrapper)
    ]
    assert extract_main_text(pages_df.limit(0)).collect() == []


def make_page_with_teaser(seed: int, layout: int, prefix: str = "") -> tuple[str, str]:
    """Return the HTML and main text of a page with a layout-specific article container and a teaser common to all layouts."""
    teaser, title, *lines = (
        " ".join(generate_text(10 * seed + n, 30 if n > 1 else 8).split())
        for n in range(5)
    )
    article = f'<div class="{unique_name(layout)}x"><h1>{title}</h1><p>{"<p>".join(lines)}</div>'
    return f'{prefix}<div class="teaser"><p>{teaser}</div>{article}', "\n".join(
        [title, *lines]
    )


def test_extracts_articles_from_hosts_with_many_layouts_or_long_menus(any_spark):
    menu = "<nav>{}</nav>".format(
        "".join(f'<div class="{unique_name(n)}y">item</div>' for n in range(600))
    )
    cases = [
        (n, "//layouts.example", *make_page_with_teaser(n, n % 1000))
        for n in range(3000)
    ]
    cases += [
        (n, "//menus.example", *make_page_with_teaser(n, 0, menu if n else ""))
        for n in range(40)
    ]
    extracted_df = extract_main_text(
        create_df(any_spark, PAGES_SCHEMA, [row[:3] for row in cases])
    )
    assert_same_rows(extracted_df.collect(), cases)


def test_text_is_unchanged_when_large_wrapper_is_replicated_across_page_buckets(
    any_spark, monkeypatch
):
    monkeypatch.setattr(extraction, "_INLINE_BYTES", 500)
    monkeypatch.setattr(extraction, "_SHARE_BYTES", 1000)
    cases = [
        (n, f"//{n % 2}.example", *make_page_with_teaser(n, n)) for n in range(200)
    ]
    cases += [
        *[cases[0]] * 5,
        (None, "//0.example", None, ""),
        (1, None, "<p>alone", "alone"),
    ]
    pages_df = with_conflicting_columns(
        create_df(any_spark, PAGES_SCHEMA, [row[:3] for row in cases])
    )
    extracted_df = extract_main_text(pages_df)
    assert extracted_df.columns == [*pages_df.columns, "text"]
    assert_same_rows(
        extracted_df.select("page_id", "url", "html", "text").collect(), cases
    )


def test_container_missing_from_wrapper_falls_back_to_page_level_weight():
    markup, text = make_page_with_teaser(500, layout=1)
    parsed = parse_page(markup)
    parsed.adopt(
        build_wrapper(*(make_page_with_teaser(n, layout=0)[0] for n in range(500)))
    )
    assert main_text(parsed) == text
