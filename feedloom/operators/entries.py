"""Forward filling and validation of a file's entries in load order.

Feeds list their newest item first, so a file is loaded from its last position to its first. A long file is split
into segments of consecutive positions, so that no task needs more than one of its segments.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from feedloom.functions.columns import true_condition_names
from feedloom.functions.numbers import zero_if_missing
from feedloom.functions.text import first_category
from feedloom.schemas import MAX_LABEL_LENGTH, MAX_LINK_LENGTH, MAX_TITLE_LENGTH
from feedloom.settings import ENTRIES_PER_SEGMENT

TEXT_FIELDS = ("raw_category", "title", "link", "description")
ENTRY_FIELDS = (*TEXT_FIELDS, "pub_ts")
SEGMENT_KEY = ["file_id", "segment"]

# Maps each quarantine reason to a text column and its maximum length in the news table.
LENGTH_RULES = {
    "long_label": ("raw_category", MAX_LABEL_LENGTH),
    "long_title": ("title", MAX_TITLE_LENGTH),
    "long_link": ("link", MAX_LINK_LENGTH),
}


def with_label(entries: DataFrame) -> DataFrame:
    """Replace the ``tags`` of staged entries with their label, ``raw_category``."""
    return entries.withColumn("raw_category", first_category("tags")).drop("tags")


def load_order_window() -> WindowSpec:
    return Window.partitionBy(*SEGMENT_KEY).orderBy(F.desc("pos"))


def preceding_rows_window() -> WindowSpec:
    return load_order_window().rowsBetween(Window.unboundedPreceding, -1)


def pack_segments(
    entries: DataFrame, fields: Sequence[str], last_pos: int | None = None
) -> DataFrame:
    """Return one row per file segment, with its deduplicated ``entries`` and the carryover from earlier segments.

    Duplicates are removed before the shuffle. The carryover, ``handover``, holds the last non-null value of each of
    ``fields`` in load order. Only positions beyond the first segment contribute to it, so Parquet statistics prune
    that scan for files of typical length, and a known ``last_pos`` within the first segment eliminates the scan.
    """
    entry = F.struct(*[column for column in entries.columns if column != "file_id"])
    packed = entries.groupBy("file_id", _segment_index(entries)).agg(
        F.collect_set(entry).alias("entries")
    )
    return packed.join(
        _compute_segment_carryover(entries, fields, last_pos), SEGMENT_KEY, "left"
    )


def assign_segments(
    entries: DataFrame, fields: Sequence[str], last_pos: int | None = None
) -> DataFrame:
    """Add ``segment`` and ``handover`` to already deduplicated entries, without the cost of packing them."""
    return entries.select("*", _segment_index(entries)).join(
        _compute_segment_carryover(entries, fields, last_pos), SEGMENT_KEY, "left"
    )


def unpack_segments(segments: DataFrame) -> DataFrame:
    """Explode segments to one row per entry. Applying ``load_order_window`` to the result needs no extra shuffle."""
    return segments.select("*", F.inline("entries")).drop("entries")


def previous_non_null(name: str) -> Column:
    """Return a field's last non-null value among the file's previously loaded entries. Requires unpacked segments."""
    return F.coalesce(
        F.last(name, ignorenulls=True).over(preceding_rows_window()),
        F.col("handover")[name],
    )


def forward_fill_fields(entries: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Forward fill null ``fields`` within each file. Requires unpacked segments; '' counts as a value."""
    return entries.withColumns(
        {name: F.coalesce(name, previous_non_null(name)) for name in fields}
    )


def build_quarantine_conditions(
    pub_ts: Column, length_of: Callable[[str], Column] = F.char_length
) -> dict[str, Column]:
    """Map each quarantine reason to the condition that triggers it for a forward-filled entry."""
    length_conditions = {
        reason: zero_if_missing(length_of(name)) > limit
        for reason, (name, limit) in LENGTH_RULES.items()
    }
    return {"no_date": pub_ts.isNull(), **length_conditions}


def carry_forward_fields(entries: DataFrame) -> DataFrame:
    """Deduplicate and forward fill staged entries as the load does, adding ``load_rank`` and ``inherited_count``.

    With no earlier value to fill from, a text field becomes '' and a timestamp stays null.
    """
    unpacked = unpack_segments(pack_segments(with_label(entries), ENTRY_FIELDS))
    inherited_flags = [
        (F.col(name).isNull() & previous_non_null(name).isNotNull()).cast("int")
        for name in ENTRY_FIELDS
    ]
    filled_columns = {
        name: F.coalesce(name, previous_non_null(name)) for name in ENTRY_FIELDS
    }
    return unpacked.select(
        "source",
        "file_id",
        "pos",
        _load_rank().alias("load_rank"),
        *[value.alias(name) for name, value in filled_columns.items()],
        sum(inherited_flags).alias("inherited_count"),
    ).fillna("", TEXT_FIELDS)


def rank_entries_in_load_order(entries: DataFrame) -> DataFrame:
    """Deduplicate entries and add their ``load_rank`` per file: reverse document order, regardless of timestamps."""
    return unpack_segments(pack_segments(entries, [])).select(
        *entries.columns, _load_rank().alias("load_rank")
    )


def find_invalid_entries(entries: DataFrame) -> DataFrame:
    """Return the forward-filled entries that the news table would reject, untruncated and with all their ``reasons``."""
    reasons = true_condition_names(build_quarantine_conditions(F.col("pub_ts")))
    validated = carry_forward_fields(entries).withColumns(
        {"pub_date": F.lit(None).cast("string"), "reasons": reasons}
    )
    return validated.filter(F.size("reasons") > 0).drop("load_rank", "inherited_count")


def find_files_with_invalid_entries(entries: DataFrame) -> DataFrame:
    """Return the ids of the files for which ``find_invalid_entries`` returns rows, without shuffling any text.

    No forward fill is needed: an over-long value can only be filled from another entry that has it, and a timestamp
    can only stay null if the first entry in load order has none.
    """
    conditions = build_quarantine_conditions(F.col("pub_ts"))
    is_undated = conditions.pop("no_date")
    has_invalid = F.max_by(is_undated, "pos") | F.bool_or(
        F.greatest(*conditions.values())
    )
    return (
        with_label(entries)
        .groupBy("file_id")
        .agg(has_invalid.alias("invalid"))
        .filter("invalid")
        .select("file_id")
    )


def explode_quarantine_reasons(quarantined: DataFrame) -> DataFrame:
    """Return one row per quarantined entry and ``reason``, with the length of the offending text."""
    lengths = [
        F.when(F.col("reason") == reason, F.char_length(name))
        for reason, (name, _) in LENGTH_RULES.items()
    ]
    exploded = quarantined.withColumn("reason", F.explode("reasons"))
    return exploded.select(
        "source", "file_id", "pos", "reason", F.coalesce(*lengths).alias("value_length")
    )


def _segment_index(entries: DataFrame) -> Column:
    return F.floor(
        F.greatest("pos", F.lit(0)) / ENTRIES_PER_SEGMENT.of(entries.sparkSession)
    ).alias("segment")


def _compute_segment_carryover(
    entries: DataFrame, fields: Sequence[str], last_pos: int | None
) -> DataFrame:
    segment_size = ENTRIES_PER_SEGMENT.of(entries.sparkSession)
    last_values = [
        F.min_by(name, F.when(F.col(name).isNotNull(), F.col("pos"))).alias(name)
        for name in fields
    ]
    segment_summaries = (
        entries.filter(
            (F.col("pos") >= segment_size)
            & F.lit(last_pos is None or last_pos >= segment_size)
        )
        .groupBy("file_id", _segment_index(entries))
        .agg(F.size(F.collect_set("pos")).alias("entry_count"), *last_values)
    )
    running_window = Window.partitionBy("file_id").orderBy(F.desc("segment"))
    carryover = F.struct(
        F.sum("entry_count").over(running_window).alias("entry_count"),
        *[
            F.last(name, ignorenulls=True).over(running_window).alias(name)
            for name in fields
        ],
    )
    next_segment = F.lead("segment", 1, 0).over(running_window).alias("segment")
    return segment_summaries.select(
        "file_id", next_segment, carryover.alias("handover")
    )


def _load_rank() -> Column:
    return (
        zero_if_missing("handover.entry_count")
        + F.row_number().over(load_order_window())
    ).cast("int")
