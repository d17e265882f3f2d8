from datetime import date

import numpy as np
from pyspark.sql import functions as F

from feedloom.functions import names, time
from feedloom.functions.dates import parse_pub_date
from feedloom.functions.markup import element_text, html_to_text
from feedloom.functions.numbers import ratio_half_up, round_half_even
from feedloom.functions.text import decode_utf8, first_category, normalize_text
from tests.frames import evaluate_expression

NEW_YEAR_TS = 1_672_531_200


def assert_expression_results(spark, expression, ddl, expected: dict):
    assert (
        dict(zip(expected, evaluate_expression(spark, expression, ddl, expected)))
        == expected
    )


def test_parse_pub_date_accepts_supported_formats(spark):
    expected = {
        "Sun, 01 Jan 2023 03:00:00 +0300": NEW_YEAR_TS,
        "Fri, 1 Jan 2023 00:00 GMT": NEW_YEAR_TS,
        "31 Dec 2022 23:30:07 -0030": NEW_YEAR_TS + 7,
        "01 Jan 2023 00:00:00 UT": NEW_YEAR_TS,
        "01 Jan 2023 00:00:00 Z": NEW_YEAR_TS,
        "01 Jan 2023 00:00:00 PDT": NEW_YEAR_TS + 7 * 3600,
        "01 Jul 2023 00:00:00 EST": NEW_YEAR_TS + 181 * 86400 + 5 * 3600,
        "2023-01-01T05:45:00+05:45": NEW_YEAR_TS,
        "2022-12-31T20:30:00.999-03:30": NEW_YEAR_TS,
        "2023-01-01T00:00:00.5Z": NEW_YEAR_TS,
        "2023-03-12T02:30:00": 1_678_588_200,
        "1969-12-31T23:59:59.9Z": -1,
        "29 Feb 2024 00:00:00 UTC": 1_709_164_800,
    }
    assert_expression_results(spark, parse_pub_date("text"), "text string", expected)


def test_parse_pub_date_returns_null_for_invalid_input(spark):
    invalid_dates = [
        None,
        "",
        "n/a",
        "29 Feb 2023 00:00:00 GMT",
        "01 Jan 23 00:00:00 GMT",
        "01 JAN 2023 00:00:00 GMT",
        "01 Jan 2023 24:00:00 GMT",
        "01 Jan 2023 00:00:60 GMT",
        "01 Jan 2023 00:00:00",
        "01 Jan 2023 00:00:00 MSK",
        "00 Jan 2023 00:00:00 GMT",
        "2023-01-01 00:00:00",
        "2023-13-01T00:00:00Z",
        "0000-01-01T00:00:00Z",
        "2023-01-01T00:00:00+0300",
        "2023-01-01T00:00:00Z\n",
    ]
    assert_expression_results(
        spark, parse_pub_date("text"), "text string", dict.fromkeys(invalid_dates)
    )


def test_date_parts_use_utc_before_and_after_epoch(spark):
    day = time.utc_day("ts")
    parts = F.struct(
        day,
        time.iso_weekday(day),
        time.utc_hour("ts"),
        time.utc_week("ts"),
        time.utc_month("ts"),
    )
    expected = {
        NEW_YEAR_TS
        + 86399: (date(2023, 1, 1), 7, 23, date(2022, 12, 26), date(2023, 1, 1)),
        NEW_YEAR_TS
        + 86400: (date(2023, 1, 2), 1, 0, date(2023, 1, 2), date(2023, 1, 1)),
        -1: (date(1969, 12, 31), 3, 23, date(1969, 12, 29), date(1969, 12, 1)),
    }
    assert_expression_results(spark, parts, "ts bigint", expected)


def test_snapshot_names_round_trip(spark):
    names_by_fetch = {
        (1_678_588_200, "a-b.xml"): "2023-03-12T02:30:00-a-b.xml.xml",
        (2**32, ""): "2106-02-07T06:28:16-.xml",
    }
    assert_expression_results(
        spark,
        names.format_snapshot_name("ts", "source"),
        "ts bigint, source string",
        names_by_fetch,
    )
    parts = F.struct(
        names.parse_snapshot_request_ts("name"), names.parse_snapshot_source("name")
    )
    assert_expression_results(
        spark,
        parts,
        "name string",
        {name: fetch for fetch, name in names_by_fetch.items()} | {"notes": (None, "")},
    )


def test_ratio_rounds_half_up_without_double_rounding(spark):
    expected = {
        (202, 201): 1.0,
        (201, 200): 1.01,
        (9, 8): 1.13,
        (10**15, 3): 333333333333333.33,
    }
    assert_expression_results(
        spark, ratio_half_up("total", "count"), "total bigint, count bigint", expected
    )


def test_half_even_rounding_matches_numpy(spark):
    values = [hundredths / 100 / 2 for hundredths in range(1000)]
    assert (
        evaluate_expression(spark, round_half_even("x"), "x double", values)
        == np.round(values, 2).tolist()
    )


def test_invalid_utf8_is_replaced(spark):
    # Synthetic test data with deliberately invalid byte sequences.
    bodies = [
        b"",
        "\ufeffмир".encode(),
        b"a\xffb",
        b"\xf0\x9f\x98",
        b"\xed\xa0\x80",
        b"\xc0\xaf",
    ]
    assert_expression_results(
        spark,
        decode_utf8("body"),
        "body binary",
        {body: body.decode(errors="replace") for body in bodies},
    )


def test_first_category_returns_first_tag(spark):
    tag_lists = [["a", "b"], [None, "b"], [""], [], None]
    assert evaluate_expression(
        spark, first_category("tags"), "tags array<string>", tag_lists
    ) == ["a", None, "", None, None]


def test_normalize_text_keeps_only_letters_and_decimal_digits(spark):
    expected = {
        " «Дождь»,\xa0в 5:30! ": "дождь в 5 30",
        "x²_y": "x y",
        "📰": "",
        "Cafe\u0301 café": "cafe café",
    }
    assert_expression_results(spark, normalize_text("text"), "text string", expected)


def test_element_text_resolves_entities_outside_cdata(spark):
    expected = {
        " a&amp;b&nbsp;&#1071; ": "a&b\xa0Я",
        "<![CDATA[&amp;]]>": "&amp;",
        "?a&copy=2": "?a&copy=2",
    }
    assert_expression_results(
        spark, element_text("markup"), "markup string", expected | {None: None}
    )


def test_html_to_text_extracts_visible_text(spark):
    expected = {
        "<p>One <b>t</b>wo</p><p>3 < 4 &gt; 2</p>": "One two 3 < 4 > 2",
        "a<script>b</script><!--c-->": "a",
    }
    assert_expression_results(spark, html_to_text("markup"), "markup string", expected)
