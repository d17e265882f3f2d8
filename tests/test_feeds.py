"""Tests for feed parsing and malformed feed recovery. All bodies, including the corrupted ones, are synthetic."""

from feedloom.operators import feeds
from feedloom.operators.recovery import recover_malformed_feeds
from feedloom.queries import snapshots
from feedloom.schemas import FEED_SNAPSHOTS
from tests import models
from tests.comparing import sample_folder
from tests.frames import rows, create_snapshots_df

ITEM_FIELDS = ("pos", "raw_category", "title", "link", "description", "pub_date")
SAMPLE_FEED = """<?xml version="1.0" encoding="windows-1251"?>
<rss version="2.0"><channel><title>not an item</title>
<item><media:title>other</media:title><title><![CDATA[A &amp; <Link>]]></title><title>second</title>
  <link>l3</link><guid>g3</guid><category domain="d">Спорт</category><category>Second</category><description/>
  <pubDate>Mon, 02 Jan 2023 01:30:00 +0300</pubDate></item>
<item><source><title>nested</title></source><title>\n\t \xa0t2 &amp; x </title><link>l2</link></item>
<item><Title>other case</Title><pubdate/></item>
<item><title>t1</title><category>Мир</category><description>a <b>x</b> c</description></item>
</channel><channel><item><title>second channel</title></item></channel></rss>"""


def test_parses_rss_items_as_published(spark):
    assert rows(
        feeds.parse_feed_items(create_snapshots_df(spark, SAMPLE_FEED)), *ITEM_FIELDS
    ) == [
        (0, "Спорт", "A &amp; <Link>", "l3", "", "Mon, 02 Jan 2023 01:30:00 +0300"),
        (1, None, "\xa0t2 & x", "l2", None, None),
        (2, None, None, None, None, None),
        (3, "Мир", "t1", None, "a <b>x</b> c", None),
    ]


def test_every_body_gets_a_status_and_only_valid_feeds_yield_items(spark):
    feed = "<rss><channel><item><title>t</title></item></channel></rss>"
    expected = {
        "": "empty",
        " \r\n\t": "blank",
        "\ufeff\n": "blank",
        "\xa0": "malformed",
        "plain text": "malformed",
        feed[:-1]: "malformed",
        feed + "junk": "malformed",
        feed + feed: "malformed",
        feed + "<p/>": "malformed",
        feed.replace(">t<", ">&nbsp;<"): "malformed",
        feed.replace("<item>", "<item><guid>\x01</guid>"): "malformed",
        f' <?xml version="1.0"?>{feed}': "malformed",
        "<html><hr></html>": "malformed",
        "<!DOCTYPE html><html/>": "not_rss",
        "<rss/>": "not_rss",
        feed.replace("rss", "RSS"): "not_rss",
        f"<wrapper>{feed}</wrapper>": "not_rss",
        "\ufeff" + feed: "ok",
        f'<?xml version="1.0"?><!-- <x> --><?style a?>\n{feed}\n<!-- cached -->': "ok",
        f'<!DOCTYPE rss PUBLIC "-//x" "http://dtd.example/rss.dtd">{feed}': "ok",
    }
    snapshots_df = create_snapshots_df(spark, *expected)
    statuses = rows(feeds.validate_snapshots(snapshots_df), "file_name", "status")
    assert dict(zip(expected, (status for _, status in statuses))) == expected
    assert rows(feeds.parse_feed_items(snapshots_df), "file_name") == [
        (name,) for name, status in statuses if status == "ok"
    ]


def test_declared_entities_are_resolved_outside_cdata(spark):
    doctype = """<!DOCTYPE rss [<!ENTITY nbsp "&#160;"> <!ENTITY co 'A &amp; "B"'> <!ENTITY co "second">]>"""
    body = f"{doctype}<rss><channel><item><title>&co;&nbsp;<![CDATA[&co;]]></title></item></channel></rss>"
    undeclared_entity_body = body.replace("&nbsp;", "&copy;")
    assert rows(
        feeds.parse_feed_items(
            create_snapshots_df(spark, body, undeclared_entity_body)
        ),
        "title",
    ) == [('A & "B"\xa0&co;',)]


def item(content: str, prolog: str = "") -> str:
    return f"{prolog}<rss><channel><item>{content}</item></channel></rss>"


def test_parses_well_formed_feeds_with_complex_entities_and_deep_nesting(spark):
    expected_titles = {
        item(
            "<title>&a;</title>", f'<!DOCTYPE rss [<!ENTITY a "{"x" * 100_000}">]>'
        ): "x"
        * 100_000,
        item(
            "<title>&b;</title>", '<!DOCTYPE rss [<!ENTITY a "x"><!ENTITY b "&a;y">]>'
        ): "xy",
        item('<title n="&q;">&q;</title>', """<!DOCTYPE rss [<!ENTITY q '"'>]>"""): '"',
        item(
            "<title>&m;</title>", '<!DOCTYPE rss [<!ENTITY m "<b>x</b>">]>'
        ): "<b>x</b>",
        item(f"{'<a>' * 5000}{'</a>' * 5000}<title>deep</title>"): "deep",
        item(f'<guid a="{"x" * 600_000}"/><title>wide</title>'): "wide",
        item(
            "<title>мир</title>",
            '\ufeff<?xml version="1.0" encoding="koi8-r"?><!DOCTYPE rss>',
        ): "мир",
    }
    parsed = rows(
        feeds.parse_feed_items(create_snapshots_df(spark, *expected_titles)),
        "file_name",
        "title",
    )
    assert [title for _, title in parsed] == list(expected_titles.values())


def test_markup_inside_fields_is_preserved(spark):
    texts = [
        "a <Link>x</Link>",
        "<TITLE>t</TITLE>",
        "a<br/>b <br /><i></i>",
        "<a  b='>' >x</a >",
        "<title>t</title>",
    ]
    bodies = [
        item(f"<description>{text}</description>")
        for text in (*texts, "a <!-- b --> &lt;<![CDATA[&lt;]]>")
    ]
    parsed = rows(
        feeds.parse_feed_items(create_snapshots_df(spark, *bodies)),
        "file_name",
        "title",
        "description",
    )
    assert [row[1:] for row in parsed] == [
        (None, text) for text in (*texts, "a  <&lt;")
    ]


def test_undeclared_entities_and_invalid_characters_are_malformed(spark):
    prologs = (
        '<!-- <!ENTITY a "x"> -->',
        '<!DOCTYPE rss [<!-- <!ENTITY a "x"> -->]>',
        '<!DOCTYPE rss SYSTEM "a.dtd">',
    )
    snapshots_df = create_snapshots_df(
        spark,
        *(item("<title>&a;</title>", prolog) for prolog in prologs),
        item("\ufffe"),
    )
    assert (
        rows(feeds.validate_snapshots(snapshots_df), "status") == [("malformed",)] * 4
    )


def test_rejects_exponential_entity_expansion(spark):
    nested_entities = "".join(
        f'<!ENTITY e{n} "{f"&e{n + 1};" * 10}">' for n in range(12)
    )
    body = f'<!DOCTYPE rss [{nested_entities}<!ENTITY e12 "x">]><rss><channel><item><title>&e0;</title></item></channel></rss>'
    assert rows(
        feeds.validate_snapshots(create_snapshots_df(spark, body)), "status"
    ) == [("malformed",)]


def test_external_entities_are_never_read(spark, tmp_path):
    (tmp_path / "private").write_text("private")
    doctype = f'<!DOCTYPE rss [<!ENTITY x SYSTEM "{(tmp_path / "private").as_uri()}">]>'
    body = f"{doctype}<rss><channel><item><title>&x;</title></item></channel></rss>"
    assert rows(feeds.parse_feed_items(create_snapshots_df(spark, body))) == []


def test_long_text_is_not_truncated(spark):
    text = "слово <b> " * 50_000 + "end"
    body = f"<rss><channel><item><title>t</title><description><![CDATA[{text}]]></description></item></channel></rss>"
    assert rows(
        feeds.parse_feed_items(create_snapshots_df(spark, body)), "description"
    ) == [(text,)]
    assert rows(
        recover_malformed_feeds(create_snapshots_df(spark, body[:-3])), "description"
    ) == [(text.replace("<b> ", ""),)]


def test_parses_atom_entries(spark):
    atom = """<feed xmlns="http://www.w3.org/2005/Atom">
    <entry><title type="text"> a &amp; b </title><link rel="self" href="s"/><link href=" h "/><link href="i"/>
      <category term=""/><category term="second"/><summary/><published>then</published></entry>
    <entry><link rel="replies" href="r"/></entry>
    <entry><link rel="alternate" href="alt"/><category term=" Мир "/></entry></feed>"""
    assert rows(
        feeds.parse_atom_entries(
            create_snapshots_df(spark, atom, atom[:-1], SAMPLE_FEED, f"<x>{atom}</x>")
        ),
        *ITEM_FIELDS,
    ) == [
        (0, "", "a & b", "h", "", "then"),
        (1, None, None, None, None, None),
        (2, "Мир", None, "alt", None, None),
    ]


def test_recovery_cleans_extracted_fields(spark):
    malformed_body = """<rss><channel><!-- <item><title>commented out</title></item> -->
    <item><description><![CDATA[<p>See</p><title>x</title></item>&nbsp;it]]></description><category/>
      <title>Q&A&nbsp;time</title><link>/a?b=1&amp;c=2&copy=3</link><pubDate>1970-01-01T00:01:00Z</pubDate></item>
    <item><guid>nothing to keep</guid></item>
    <item><title>no end tag</title>
    <item><title>cut</title><description><![CDATA[in the mid"""
    recovered_df = recover_malformed_feeds(
        create_snapshots_df(spark, malformed_body, SAMPLE_FEED, "<html><hr></html>")
    )
    assert rows(recovered_df, *ITEM_FIELDS[:-1], "pub_ts", "is_complete") == [
        (0, "", "Q&A time", "/a?b=1&c=2&copy=3", "See x it", 60, True),
        (2, None, "no end tag", None, None, None, False),
        (3, None, "cut", None, None, None, False),
    ]


def test_recovers_complete_items_after_truncation_at_any_byte(spark):
    items = [
        f"<item><title><![CDATA[Заголовок {n}]]></title><link>l{n}</link></item>"
        for n in range(3)
    ]
    body = f"<rss><channel>{''.join(items)}</channel></rss>".encode()
    truncated_bodies = [body[:length] for length in range(len(body))]
    recovered_df = recover_malformed_feeds(
        create_snapshots_df(spark, *truncated_bodies)
    ).filter("is_complete")
    assert rows(recovered_df, "file_name", "title", "link") == sorted(
        (f"{index:02}", f"Заголовок {n}", f"l{n}")
        for index, truncated_body in enumerate(truncated_bodies)
        for n in range(truncated_body.count(b"</item>"))
    )


def test_recovers_complete_items_from_sample_feeds(spark):
    folder = sample_folder("sf0.01")
    malformed = [
        s
        for s in models.read_table_rows(folder, FEED_SNAPSHOTS)
        if models.parse_feed(s.content)[0] == "malformed"
    ]
    expected = sorted(
        (s.file_name, pos)
        for s in malformed
        for pos in range(s.content.count(b"</item>"))
    )
    assert expected
    assert (
        rows(
            snapshots.recover_malformed_feeds(spark, folder).filter("is_complete"),
            "file_name",
            "pos",
        )
        == expected
    )
