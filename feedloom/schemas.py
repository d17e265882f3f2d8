"""Table definitions. Every ``*_ts`` column holds integer UTC epoch seconds."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column

from feedloom.functions.time import utc_month

# Maximum lengths, in Unicode code points, accepted by the news table and the category map.
MAX_LABEL_LENGTH = 50
MAX_TITLE_LENGTH = 500
MAX_LINK_LENGTH = 300


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, schema and physical layout.

    ``ddl`` is None for a table with a dynamic schema, which is inferred from its files on read.
    ``derived`` maps each derived partition column to a function that computes it from the other columns.
    """

    name: str
    ddl: str | None
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    derived: Mapping[str, Callable[[], Column]] = field(default_factory=dict)
    write_options: Mapping[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return (
            [column.split()[0] for column in self.ddl.split(",")] if self.ddl else ["*"]
        )

    def laid_out_by(self, partition_by: tuple[str, ...]) -> "Table":
        """Return this table's alternate layout with the given partition columns, or ``self`` if there is none."""
        return next(
            (
                t
                for t in ALTERNATE_LAYOUTS
                if (t.name, t.partition_by) == (self.name, partition_by)
            ),
            self,
        )


FEED_SOURCES = Table("feed_sources", "source string, list_pos int, url string")
CATEGORIES = Table("categories", "category_id bigint, category_name string")
CATEGORY_MAP = Table(
    "category_map",
    "source string, map_id bigint, raw_category string, category_id bigint",
)
LABEL_EDITS = Table(
    "label_edits",
    "edit_id bigint, source string, raw_category string, category_id bigint, edit_ts bigint",
)
FEED_SNAPSHOTS = Table(
    "feed_snapshots",
    "file_name string, source string, request_ts bigint, content binary",
)
FEED_FILES = Table(
    "feed_files", "file_id bigint, file_name string, source string, request_ts bigint"
)
FILE_CHECKS = Table(
    "file_checks",
    "file_id bigint, file_exists boolean, not_empty boolean, format_ok boolean",
)
FILE_DELETIONS = Table("file_deletions", "file_id bigint, asked_ts bigint")
FEED_ENTRIES = Table(
    "feed_entries",
    "source string, file_id bigint, pos int, tags array<string>, title string, link string, description string, "
    "pub_ts bigint",
)
NEWS = Table(
    "news",
    "source string, news_id bigint, file_id bigint, raw_category string, title string, link string, "
    "description string, pub_ts bigint",
    partition_by=("source",),
    sort_by=("pub_ts",),
)
NEWS_KEY = ["source", "news_id"]

INPUT_TABLES = (
    FEED_SOURCES,
    CATEGORIES,
    CATEGORY_MAP,
    LABEL_EDITS,
    FEED_SNAPSHOTS,
    FEED_FILES,
    FILE_CHECKS,
    FILE_DELETIONS,
    FEED_ENTRIES,
    NEWS,
)

# The news table in its compacted layout.
NEWS_BY_MONTH = Table(
    NEWS.name,
    f"{NEWS.ddl}, pub_month date",
    partition_by=("source", "pub_month"),
    sort_by=("pub_ts",),
    derived={"pub_month": lambda: utc_month("pub_ts")},
)
ALTERNATE_LAYOUTS = (NEWS_BY_MONTH,)

# Everything the daily job needs from the stored news. Grouped by raw label, so it stays valid after a remapping.
NEWS_SUMMARY = Table(
    "news_summary",
    "source string, raw_category string, pub_day date, news_count bigint, watermark bigint, last_news_id bigint",
)

# Disable dictionary encoding: bodies rarely repeat, so Parquet would hash them only to fall back to plain encoding.
BODY_PARQUET_OPTIONS = {"parquet.enable.dictionary#content": "false"}

# Each row group is parsed by one task, so small row groups increase parallelism for high-volume sources.
ARCHIVE = Table(
    "snapshot_archive",
    f"{FEED_SNAPSHOTS.ddl}, byte_count bigint",
    partition_by=("source",),
    sort_by=("file_name",),
    write_options={"parquet.block.size": str(8 * 1024 * 1024), **BODY_PARQUET_OPTIONS},
)
SKIPPED_SNAPSHOTS = Table("skipped_snapshots", ARCHIVE.ddl)
EMPTY_FILES = Table("empty_files", "file_id bigint, file_name string")
ACCEPTED_ENTRIES = Table(
    "accepted_entries",
    "source string, file_id bigint, pos int, raw_category string, title string, link string, description string, "
    "pub_ts bigint",
)
QUARANTINED_ENTRIES = Table(
    "quarantined_entries",
    f"{ACCEPTED_ENTRIES.ddl}, pub_date string, reasons array<string>",
)
QUARANTINED_NEWS = Table("quarantined_news", f"{NEWS.ddl}, reason string")
QUARANTINED_EDITS = Table("quarantined_edits", f"{LABEL_EDITS.ddl}, reason string")
LABEL_DECISIONS = Table("label_decisions", LABEL_EDITS.ddl)
CURRENT_STORIES = Table(
    "current_stories",
    "source string, link string, file_id bigint, raw_category string, title string, description string, "
    "pub_ts bigint, inserted_in bigint, updated_in bigint",
)
DAILY_COUNTS = Table(
    "daily_counts", "category_id bigint, source string, pub_day date, news_count bigint"
)
MART = Table("category_mart", None)
STORY_SKETCHES = Table(
    "story_sketches",
    "category_id bigint, pub_day date, news_count bigint, sketch binary",
)
LINK_FILTER = Table("link_filter", "word bigint, bits bigint, word_count bigint")
