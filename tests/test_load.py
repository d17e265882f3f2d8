import random

from hypothesis import given
from hypothesis import strategies as st

from feedloom.operators import entries, gate, load
from feedloom.schemas import FEED_ENTRIES
from tests.frames import create_df, rows

FILES_SCHEMA = "source string, file_id bigint, request_ts bigint, watermark bigint"


def entry(file_id, pos, link, pub_ts, label=None, title=None):
    return "alpha", file_id, pos, label and [label], title, link, None, pub_ts


def test_incremental_load_selects_entries_by_timestamp_only(any_spark):
    staged = [
        entry(1, 4, "equals the watermark", 100, "Econ"),
        entry(1, 3, "inherits from a dropped entry", 130),
        entry(1, 2, "same second", 130, "World"),
        entry(1, 1, "late", 120, "Sport"),
        entry(1, 0, "overlaps", 150, "Tech"),
        entry(2, 3, "overlaps", 150, "Tech"),
        entry(2, 2, "inherits a time", None, "World"),
        entry(2, 1, "l" * 301, 900),
        entry(2, 0, "dated in the future", 450),
        entry(3, 0, "in a file fetched before that date", 500, "Tech"),
        entry(4, 1, "has no time to inherit", None),
        entry(4, 0, "inherits nothing from other files", 470),
    ]
    file_rows = [
        ("alpha", file_id, request_ts, 100, 40)
        for file_id, request_ts in enumerate((200, 300, 400, 600), 1)
    ]
    items = load.staged_entries_to_items(create_df(any_spark, FEED_ENTRIES, staged * 2))
    loaded = load.incremental_load(
        items, create_df(any_spark, f"{FILES_SCHEMA}, last_news_id bigint", file_rows)
    )
    assert rows(loaded, "news_id", "link", "raw_category", "pub_ts", "reasons") == [
        (None, "has no time to inherit", "", None, ["no_date"]),
        (None, "l" * 301, "World", 900, ["long_link"]),
        (41, "inherits from a dropped entry", "Econ", 130, None),
        (42, "overlaps", "Tech", 150, None),
        (43, "dated in the future", "World", 450, None),
        (44, "inherits nothing from other files", "", 470, None),
    ]


def test_length_limits_count_code_points_and_apply_to_forward_filled_values(spark):
    staged = [
        entry(1, 2, "я" * 300, 1, "📰" * 50, "я" * 500),
        entry(1, 1, "я" * 301, 2, "📰" * 51, "я" * 501),
        entry(1, 0, "short", 3, "short"),
    ]
    reasons = entries.explode_quarantine_reasons(
        entries.find_invalid_entries(create_df(spark, FEED_ENTRIES, staged))
    )
    assert rows(reasons, "pos", "reason", "value_length") == [
        (0, "long_title", 501),
        (1, "long_label", 51),
        (1, "long_link", 301),
        (1, "long_title", 501),
    ]


@given(
    st.lists(st.tuples(st.integers(-5, 25), st.integers(-5, 25))), st.integers(-6, 26)
)
def test_reduced_steps_match_sequential_watermark_updates(files, initial_watermark):
    watermark = initial_watermark
    for request_ts, max_pub_ts in files:
        if request_ts > watermark:
            watermark = max(watermark, max_pub_ts)
    assert (
        gate.apply_reduced_steps(
            initial_watermark,
            *gate.reduce_steps((min(file), file[1]) for file in files),
        )
        == watermark
    )


def test_files_without_future_dates_reduce_to_one_step():
    assert gate.reduce_steps((ts, ts) for ts in range(1000)) == ([999], [999])


def test_file_watermarks_handle_long_chains_of_future_dates(any_spark):
    rng = random.Random(0)
    offset_fns = {
        "steady": lambda: 35,
        "erratic": lambda: rng.choice([-20, 0, 0, 15, 300]),
        "blocked": lambda: 10**12,
    }
    files, expected = [], []
    for source, offset_fn in offset_fns.items():
        watermark = -50
        for i in range(150):
            file_id = 2**60 + len(files)
            request_ts = 10 * i - 100
            max_pub_ts = None if i % 40 == 7 else request_ts + offset_fn()
            files.append((source, file_id, request_ts, -50, max_pub_ts))
            watermark_before = watermark
            is_kept = request_ts > watermark
            watermark = (
                max(watermark, max_pub_ts)
                if is_kept and max_pub_ts is not None
                else watermark
            )
            expected.append((file_id, watermark_before, is_kept, watermark))
    watermarks = gate.compute_file_watermarks(
        create_df(
            any_spark,
            f"{FILES_SCHEMA}, max_pub_ts bigint",
            rng.sample(files, len(files)),
        )
    )
    assert (
        rows(watermarks, "file_id", "watermark_before", "kept", "watermark_after")
        == expected
    )
