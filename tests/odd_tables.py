"""Generate small, schema-valid input tables that exercise edge cases.

All data is synthetic, including the deliberately corrupted feed bodies. Values are drawn from
small pools, so ties, boundary values, duplicates and dangling foreign keys are common.
"""

import random
from datetime import UTC, datetime, timedelta, timezone
from email.utils import format_datetime
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

from feedloom.queries.inputs import AS_OF
from feedloom.schemas import INPUT_TABLES, Table

HOUR, DAY = 3_600, 86_400
CONFIGURED_SOURCES = [
    "alpha",
    "beta",
    "gamma",
    "delta",
    "Alpha",
    "a.b `c`/d",
    "007",
    "",
    "idle",
]
ACTIVE_SOURCES = ["alpha"] * 5 + [
    "beta",
    "beta",
    "gamma",
    "delta",
    "Alpha",
    "a.b `c`/d",
    "007",
    "",
    "retired",
]
LABELS = [
    "Sport",
    "sport",
    " Sport!",
    "Мир",
    "МИР",
    "café",
    "cafe\u0301",
    "",
    "?",
    "📰" * 50,
    "x" * 51,
    "Tech",
]
TITLES = [
    "Big win",
    "big  WIN!",
    "Win big",
    "Дождь 24",
    "дождь, 24",
    "",
    "…",
    "a² b",
    "я" * 500,
    "я" * 501,
]
CATEGORIES = [
    (1, "Sport"),
    (2, "Culture"),
    (5, "Editor's pick"),
    (7, "Culture"),
    (-3, "Мир"),
    (2**40, "Unused"),
]
_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "array<string>": pa.list_(pa.string()),
}


def write(output_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write every input table to ``output_dir``; tables missing from ``rows_by_table`` are written empty."""
    for table in INPUT_TABLES:
        write_table(
            output_dir / f"{table.name}.parquet",
            table,
            rows_by_table.get(table.name, []),
        )
    return str(output_dir)


def write_table(path: Path, table: Table, rows: list[tuple]) -> str:
    schema = pa.schema(
        [
            (name, _ARROW_TYPES[data_type])
            for name, data_type in map(str.split, table.ddl.split(","))
        ]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(table.columns, row, strict=True)) for row in rows], schema
        ),
        path,
    )
    return str(path)


def generate_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    tables = {
        "feed_sources": [
            (source, index // 2, "https://feeds.example/")
            for index, source in enumerate(CONFIGURED_SOURCES)
        ],
        "categories": list(CATEGORIES),
        **_generate_label_tables(rng),
        **_generate_fetch_tables(rng),
    }
    file_ids = [row[0] for row in tables["feed_files"]] + [-99]
    tables["news"] = _news(rng, file_ids[::-2])
    tables["file_deletions"] = [
        (rng.choice(file_ids), rng.choice([None, AS_OF])) for _ in range(25)
    ] + [(-99, 0)] * 2
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _random_ts_near(
    rng: random.Random, ts: int, seconds_before: int, seconds_after: int
) -> int:
    """Return a timestamp offset from ``ts`` by a random multiple of three hours, with up to one second of jitter."""
    return (
        ts
        + rng.randint(-seconds_before // (3 * HOUR), seconds_after // (3 * HOUR))
        * 3
        * HOUR
        + rng.choice([0, 0, 0, 1, -1])
    )


def _random_link(rng: random.Random) -> str:
    typical_link = f"https://n.example/{rng.randrange(25)}?a=1&b"
    return rng.choice([typical_link] * 12 + ["", "hot", "hot", "l" * 300, "l" * 301])


def _random_title(rng: random.Random) -> str:
    return (
        rng.choice(TITLES)
        if rng.random() < 0.5
        else f"Story {rng.randrange(40)} & <more>"
    )


def _randomly_null(rng: random.Random, value):
    return None if rng.random() < 0.2 else value


def _generate_label_tables(rng: random.Random) -> dict[str, list[tuple]]:
    category_ids = [1, 1, 2, 5, 7, -3, 99, None]
    labels = [
        (source, label)
        for source in sorted(set(ACTIVE_SOURCES) - {"007"})
        for label in LABELS
        if rng.random() < 0.7
    ]
    edits = [
        (
            edit_id,
            _randomly_null(rng, rng.choice(ACTIVE_SOURCES)),
            _randomly_null(rng, rng.choice(LABELS + ["Sport"] * 8)),
            rng.choice(category_ids),
            _random_ts_near(rng, AS_OF, 3 * DAY, 0),
        )
        for edit_id in range(150)
    ]
    return {
        "category_map": [
            (source, 3 * n - 20, label, rng.choice(category_ids))
            for n, (source, label) in enumerate(labels)
        ],
        "label_edits": edits + edits[::5],
    }


def _news(rng: random.Random, file_ids: list[int]) -> list[tuple]:
    def random_pub_ts(source: str) -> int:
        if source == "retired":
            return _random_ts_near(rng, 0, DAY, DAY)
        return _random_ts_near(
            rng,
            AS_OF,
            rng.choice([2, 20]) * DAY,
            40 * DAY if source == "delta" else DAY // 2,
        )

    sources = [rng.choice(ACTIVE_SOURCES) for _ in range(400)]
    return [
        (
            source,
            2 * index,
            rng.choice(file_ids),
            rng.choice(LABELS + ["Sport"] * 4),
            _random_title(rng),
            _random_link(rng),
            _randomly_null(rng, "About 📰"),
            random_pub_ts(source),
        )
        for index, source in enumerate(sources)
        if source != "gamma"
    ]


def _generate_fetch_tables(rng: random.Random) -> dict[str, list[tuple]]:
    files = []
    checks = [(-7, True, False, True)]
    entries = []
    snapshots = {}
    for index in range(160):
        file_id = 3 * index - 5 + (2**33 if index > 100 else 0)
        source, request_ts = rng.choice(ACTIVE_SOURCES), _random_ts_near(
            rng, AS_OF + index * 3 * HOUR, DAY, 0
        )
        file_name = (
            f"{datetime.fromtimestamp(request_ts, UTC):%Y-%m-%dT%H:%M:%S}-{source}.xml"
        )
        items = [
            _random_item(rng, request_ts) for _ in range(rng.choice([0, 1, 4, 4, 11]))
        ]
        if rng.random() < 0.85:
            files.append((file_id, file_name, source, request_ts))
        if rng.random() < 0.9:
            checks.append(
                (file_id, *[rng.choice([True] * 14 + [False, None]) for _ in range(3)])
            )
        if index % 2:
            snapshots[file_name] = (
                file_name,
                source,
                request_ts + (index % 9 == 0),
                _random_feed_body(rng, items),
            )
        else:
            positions = sorted(rng.sample(range(-2, 25), len(items)))
            entry_source = source if rng.random() < 0.9 else "beta"
            entries += [
                (entry_source, file_id, pos, *item)
                for pos, item in zip(positions, items)
            ]
    return {
        "feed_files": files,
        "file_checks": checks,
        "feed_entries": entries + entries[::7] + entries[:1] * 30,
        "feed_snapshots": list(snapshots.values()),
    }


def _random_item(rng: random.Random, request_ts: int) -> tuple:
    tag_pool = LABELS + [f"tag {index}" for index in range(30)]
    tags = [
        _randomly_null(rng, rng.choice(tag_pool))
        for _ in range(rng.choice([0, 1, 1, 2, 3]))
    ]
    pub_ts = _random_ts_near(rng, request_ts, DAY, 3 * DAY if rng.random() < 0.1 else 0)
    return tuple(
        _randomly_null(rng, value)
        for value in (
            tags,
            _random_title(rng),
            _random_link(rng),
            rng.choice(["", "d"]),
            pub_ts,
        )
    )


def _random_feed_body(rng: random.Random, items: list[tuple]) -> bytes:
    def render_element(name: str, text: str | None) -> str:
        if text is None:
            return ""
        return f"<{name}>{rng.choice([escape(text), f' <![CDATA[{text}]]> '])}</{name}>"

    def format_pub_date(pub_ts: int | None) -> str | None:
        if pub_ts is None:
            return None
        local_dt = datetime.fromtimestamp(
            pub_ts, timezone(timedelta(minutes=rng.choice([0, 180, -210])))
        )
        return rng.choice(
            [format_datetime(local_dt)] * 4 + [local_dt.isoformat()] * 4 + ["soon", ""]
        )

    items_xml = "".join(
        "<item>"
        + "".join(render_element("category", tag) for tag in tags or [])
        + "".join(
            map(
                render_element,
                ("title", "link", "description", "pubDate"),
                (*text_fields, format_pub_date(pub_ts)),
            )
        )
        + "</item>"
        for tags, *text_fields, pub_ts in items
    )
    feed = f'<?xml version="1.0" encoding="koi8-r"?><rss><channel>{items_xml}</channel></rss>'.encode()
    non_rss_bodies = [
        b"",
        b"",
        b"",
        b" \n",
        b"<html/>",
        b"<feed><entry><title>Atom</title></entry></feed>",
    ]
    corrupted_bodies = [
        feed[:-20],
        b"\xef\xbb\xbf" + feed,
        feed.replace(b"Story", b"St\xffry"),
    ]
    return rng.choice(non_rss_bodies + corrupted_bodies) if rng.random() < 0.4 else feed
