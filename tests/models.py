"""Brute-force, row-by-row reference implementations for results that cannot be expressed in SQL."""

import re
from collections import Counter, defaultdict, namedtuple
from collections.abc import Mapping
from datetime import UTC, datetime
from email.utils import parsedate_to_datetime
from itertools import combinations, groupby, permutations
from xml.etree import ElementTree

import numpy as np
import pyarrow.parquet as pq

from feedloom.schemas import CATEGORIES, CATEGORY_MAP, FEED_FILES, NEWS, Table

News = namedtuple("News", NEWS.columns)
File = namedtuple("File", FEED_FILES.columns)
_XML_WHITESPACE = " \t\r\n"


def read_table_rows(data_dir: str, table: Table) -> list:
    row_type = namedtuple("Row", table.columns)
    return [
        row_type(**values)
        for values in pq.read_table(f"{data_dir}/{table.name}.parquet").to_pylist()
    ]


def read_label_map(data_dir: str) -> dict[tuple[str, str], int]:
    valid_ids = {row.category_id for row in read_table_rows(data_dir, CATEGORIES)}
    return {
        (r.source, r.raw_category): r.category_id
        for r in read_table_rows(data_dir, CATEGORY_MAP)
        if r.category_id in valid_ids
    }


def terms(text: str) -> list[str]:
    runs = groupby(text.lower(), lambda char: char.isalpha() or char.isdecimal())
    return ["".join(run) for is_term, run in runs if is_term]


def parse_xml_root(content: bytes) -> ElementTree.Element | None:
    try:
        return ElementTree.fromstring(content.decode("utf-8-sig", "replace"))
    except ElementTree.ParseError:
        return None


def get_child_text(parent: ElementTree.Element, tag: str) -> str | None:
    text = parent.findtext(tag)
    return text if text is None else text.strip(_XML_WHITESPACE)


def parse_feed(content: bytes) -> tuple[str, list[tuple]]:
    """Return the parse status and each item's category, title, link, description and raw date string."""
    root = parse_xml_root(content)
    if root is None:
        is_blank = not content.decode("utf-8-sig", "replace").strip(_XML_WHITESPACE)
        return "empty" if not content else "blank" if is_blank else "malformed", []
    if root.tag != "rss" or root.find("channel") is None:
        return "not_rss", []
    field_names = ("category", "title", "link", "description", "pubDate")
    return "ok", [
        tuple(get_child_text(item, name) for name in field_names)
        for item in root.find("channel").findall("item")
    ]


def parse_date(text: str | None) -> int | None:
    try:
        parsed = (
            datetime.fromisoformat(text)
            if re.match(r"\d{4}-..-..T", text or "")
            else parsedate_to_datetime(text)
        )
    except ValueError:
        return None
    return int(parsed.replace(tzinfo=parsed.tzinfo or UTC, microsecond=0).timestamp())


def register(files: list, snapshots: list) -> list[File]:
    registered_names = {file.file_name for file in files}
    max_id = max((file.file_id for file in files), default=0)
    new_files = sorted(
        (s.request_ts, s.file_name, s.source)
        for s in snapshots
        if s.source and s.file_name not in registered_names
    )
    return [
        File(max_id + n, name, source, request_ts)
        for n, (request_ts, name, source) in enumerate(new_files, start=1)
    ]


def check(files: list, checks: list, snapshots: list) -> list[tuple]:
    """Upsert check results for new and pending files and return all rows, each with the action taken."""
    content_by_name = {snapshot.file_name: snapshot.content for snapshot in snapshots}
    checks_by_id = {row[0]: (*row, "kept") for row in checks}
    for file in files:
        if file.file_id not in checks_by_id or checks_by_id[file.file_id][2] is False:
            content = content_by_name.get(file.file_name)
            action = "rechecked" if file.file_id in checks_by_id else "inserted"
            is_feed = parse_feed(content or b"")[0] == "ok"
            checks_by_id[file.file_id] = (
                file.file_id,
                content is not None,
                bool(content),
                is_feed,
                action,
            )
    return list(checks_by_id.values())


def load(
    sources: list[str],
    news: list,
    files: list,
    checks: list,
    snapshots: list,
    item_overrides: Mapping[int, Mapping[int, tuple]] | None = None,
    refuse_future: bool = False,
) -> tuple[list[News], list[tuple]]:
    """Return the news rows an incremental load appends and the (file id, position) of each quarantined item.

    ``item_overrides`` replaces the RSS items of selected files, keyed by file id and then by position.
    Dates in these items may be integer timestamps.
    """
    content_by_name = {snapshot.file_name: snapshot.content for snapshot in snapshots}
    valid_file_ids = {row[0] for row in checks if all(row[1:4])}
    appended, quarantined = [], []
    for source in sources:
        watermark = max(
            (
                row.pub_ts
                for row in news
                if row.source == source and row.pub_ts is not None
            ),
            default=0,
        )
        news_id = max((row.news_id for row in news if row.source == source), default=0)
        for file in sorted(files):
            if (
                file.source != source
                or file.file_id not in valid_file_ids
                or file.request_ts <= watermark
            ):
                continue
            items = dict(
                enumerate(parse_feed(content_by_name.get(file.file_name, b""))[1])
            )
            fields = [""] * 5
            for pos, item in sorted(
                (item_overrides or {}).get(file.file_id, items).items(), reverse=True
            ):
                fields = [old if new is None else new for old, new in zip(fields, item)]
                pub_ts = (
                    fields[4] if isinstance(fields[4], int) else parse_date(fields[4])
                )
                is_too_long = any(
                    len(text) > limit for text, limit in zip(fields, (50, 500, 300))
                )
                if (
                    pub_ts is None
                    or is_too_long
                    or refuse_future
                    and pub_ts > file.request_ts
                ):
                    quarantined.append((file.file_id, pos))
                elif pub_ts > watermark:
                    watermark, news_id = pub_ts, news_id + 1
                    appended.append(
                        News(source, news_id, file.file_id, *fields[:4], pub_ts)
                    )
    return appended, quarantined


def connected_components(nodes: list, edges: list[tuple]) -> list[set]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return list(
        {id(component): component for component in components.values()}.values()
    )


def story_clusters(news: list) -> list[tuple]:
    by_link = defaultdict(list)
    by_headline = defaultdict(list)
    for row in news:
        by_link[row.source, row.link].append(row)
        by_headline[tuple(terms(row.title))].append(row)
    edges = [
        pair
        for (_, link), rows in by_link.items()
        if link
        for pair in combinations(rows, 2)
    ]
    for headline, rows in by_headline.items():
        edges += [
            (a, b)
            for a, b in combinations(rows, 2)
            if headline and abs(a.pub_ts - b.pub_ts) <= 86_400
        ]
    clustered = []
    for story in connected_components(news, edges):
        _, *earliest_key = min((row.pub_ts, row.source, row.news_id) for row in story)
        sources = {row.source for row in story}
        clustered += [
            (row.source, row.news_id, *earliest_key, len(story), len(sources))
            for row in story
        ]
    return clustered


def page_rank(nodes: list, edges: list[tuple], damping: float = 0.85) -> dict:
    """Compute PageRank by solving the fixed-point equations directly as a linear system."""
    weights = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        weights[nodes.index(dst), nodes.index(src)] = weight
    weights[:, weights.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - damping * weights / weights.sum(axis=0)
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                coefficients, np.full(len(nodes), (1 - damping) / len(nodes))
            ).tolist(),
        )
    )


def propagate_labels(
    entries: list, seed_labels: dict[tuple[str, str], int]
) -> list[tuple]:
    tags_by_entry = {
        (e.file_id, e.pos): {(e.source, tag) for tag in e.tags or [] if tag is not None}
        for e in entries
    }
    weights = Counter(
        pair for tags in tags_by_entry.values() for pair in permutations(tags, 2)
    )
    assigned = {tag: (category_id, 0) for tag, category_id in seed_labels.items()}
    for hops in range(1, len(weights) + 1):
        votes = defaultdict(Counter)
        for (tag, neighbour), weight in weights.items():
            if tag not in assigned and neighbour in assigned:
                votes[tag][assigned[neighbour][0]] += weight
        if not votes:
            break
        assigned |= {
            tag: (min(counts, key=lambda c: (-counts[c], c)), hops)
            for tag, counts in votes.items()
        }
    return [
        (*tag, *assigned.get(tag, (None, None)))
        for tag in set().union(*tags_by_entry.values())
    ]
