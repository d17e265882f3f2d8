"""Incremental load: identify the new entries in overlapping fetches and assign their ids.

Per source, files are processed in id order and entries from last to first. A valid entry is accepted if it is
strictly newer than everything previously accepted for its source. Only the timestamp is compared, so an entry that
arrives late or in the same second as another is dropped, and a re-dated one is loaded again.

The rule is sequential, but it is evaluated in parallel. A first pass over timestamps and text lengths plans the
load: the positions that each file segment contributes and their id offset. A second pass, the only one that
shuffles the text columns, then forward fills each segment and assigns its ids independently.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.functions.columns import true_condition_names
from feedloom.functions.dates import parse_pub_date
from feedloom.operators.checks import get_passed_file_ids
from feedloom.operators.distribution import join_materialized_lookup, prefilter_by_ids
from feedloom.operators.entries import (
    LENGTH_RULES,
    SEGMENT_KEY,
    TEXT_FIELDS,
    build_quarantine_conditions,
    forward_fill_fields,
    preceding_rows_window,
    pack_segments,
    assign_segments,
    unpack_segments,
    with_label,
)
from feedloom.operators.gate import compute_file_watermarks
from feedloom.operators.ordered import OrderedRows
from feedloom.operators.watermarks import filter_eligible_files, passed_files
from feedloom.schemas import NEWS, QUARANTINED_ENTRIES
from feedloom.scratch import materialize

FUTURE_DATE_REASON = "future_date"

_LENGTH_LIMITED_FIELDS = [name for name, _ in LENGTH_RULES.values()]


def staged_entries_to_items(entries: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert staged entries to the item schema: ``file_id``, ``pos``, the four text fields and ``published``.

    ``published`` holds ``pub_ts`` and, where parsing failed, the raw ``pub_date``. It is null only when the date
    is absent, so that an unparseable date is not forward filled with a valid one.
    """
    published = _published_struct(
        F.col("pub_ts").isNotNull(), F.lit(None).cast("string")
    )
    return with_label(entries).select(
        "file_id", "pos", *TEXT_FIELDS, published, *extra_columns
    )


def parsed_feeds_to_items(parsed: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert parsed feeds to the item schema (see ``staged_entries_to_items``)."""
    published = _published_struct(
        F.col("pub_date").isNotNull(),
        F.when(F.col("pub_ts").isNull(), F.col("pub_date")),
    )
    with_pub_ts = parsed.withColumn("pub_ts", parse_pub_date("pub_date"))
    return with_pub_ts.select("file_id", "pos", *TEXT_FIELDS, published, *extra_columns)


def flag_future_dates(items: DataFrame, files: DataFrame) -> DataFrame:
    """Flag for quarantine the items whose own or forward-filled date is later than their file's fetch time."""
    with_request_ts = join_materialized_lookup(
        items, files.select("file_id", "request_ts"), ["file_id"]
    )
    flagged_published = F.col("published").withField(
        "is_future", F.col("published.pub_ts") > F.col("request_ts")
    )
    return with_request_ts.withColumn("published", flagged_published).drop("request_ts")


def incremental_load(
    items: DataFrame,
    files: DataFrame,
    last_pos: int | None = None,
    are_distinct: bool = False,
) -> DataFrame:
    """Return the items that the load accepts or quarantines, forward filled and with their ``outcome``.

    ``files`` holds the eligible ledger rows with their source's ``watermark`` and ``last_news_id``. Accepted
    items have a ``news_id`` and quarantined ones have ``reasons``. ``last_pos`` (the items' maximum position) and
    ``are_distinct`` (the items are already deduplicated) are optional hints that avoid unnecessary work.
    """
    fields = [*TEXT_FIELDS, "published"]
    items = items.select("file_id", "pos", *fields).dropna(subset="pos")
    planned_segments = _plan_load(items, files, last_pos, are_distinct)
    candidate_items = prefilter_by_ids(
        items, planned_segments.rows.select("file_id"), planned_segments.row_count
    )
    plan = _with_news_id_offsets(planned_segments)
    if are_distinct:
        segmented = assign_segments(candidate_items, fields, last_pos).join(
            plan.hint("shuffle_hash"), SEGMENT_KEY
        )
    else:
        segmented = unpack_segments(
            pack_segments(candidate_items, fields, last_pos).join(plan, SEGMENT_KEY)
        )
    accepted_rank = F.nullif(F.array_position("accepted", F.col("pos")), F.lit(0))
    with_ids = segmented.withColumn("news_id", F.col("last_news_id") + accepted_rank)
    filled = forward_fill_fields(with_ids, fields).fillna("", TEXT_FIELDS)
    conditions = _item_quarantine_conditions()
    is_accepted = F.col("news_id").isNotNull()
    return filled.filter(is_accepted | F.greatest(*conditions.values())).select(
        "source",
        "news_id",
        "file_id",
        "pos",
        *TEXT_FIELDS,
        "published.pub_ts",
        "published.pub_date",
        F.when(is_accepted, "accepted").otherwise("quarantined").alias("outcome"),
        F.when(~is_accepted, true_condition_names(conditions)).alias("reasons"),
    )


def apply_running_watermark(item_timestamps: DataFrame) -> DataFrame:
    """Add each item's ``outcome``, given its segment's starting ``watermark``."""
    watermark = F.greatest("watermark", "newest_before")
    outcome = (
        F.when(F.col("valid_ts").isNull(), "quarantined")
        .when(F.col("valid_ts") == watermark, "same_second")
        .when(F.col("valid_ts") < watermark, "older")
        .otherwise("accepted")
    )
    return item_timestamps.withColumn("outcome", outcome)


def filter_accepted_items(loaded: DataFrame) -> DataFrame:
    return loaded.filter(F.col("outcome") == "accepted")


def project_news(loaded: DataFrame) -> DataFrame:
    """Project the accepted items of a load onto the news schema."""
    return filter_accepted_items(loaded).select(NEWS.columns)


def filter_quarantined_items(loaded: DataFrame) -> DataFrame:
    return loaded.filter(F.col("outcome") == "quarantined").select(
        QUARANTINED_ENTRIES.columns
    )


def trace_watermarks(
    items: DataFrame, files: DataFrame, checks: DataFrame, watermarks: DataFrame
) -> DataFrame:
    """Return the watermark before and after each file that passed its checks, and whether the file is kept.

    Only the sources in ``watermarks`` are included.
    """
    max_timestamps = (
        _compute_item_timestamps(items)
        .groupBy("file_id")
        .agg(F.max("valid_ts").alias("max_pub_ts"))
    )
    candidates = (
        passed_files(files, checks)
        .join(watermarks, "source")
        .join(max_timestamps, "file_id", "left")
    )
    return compute_file_watermarks(
        candidates.select("source", "file_id", "request_ts", "watermark", "max_pub_ts")
    ).drop("watermark")


def classify_entry_outcomes(
    entries: DataFrame, files: DataFrame, checks: DataFrame, watermarks: DataFrame
) -> DataFrame:
    """Return the load ``outcome`` of each distinct staged entry: 'accepted' or the first rejection reason that applies."""
    item_timestamps = materialize(
        _compute_item_timestamps(staged_entries_to_items(entries, "source"), "source")
    )
    start_watermarks = _select_segments_to_load(
        item_timestamps, filter_eligible_files(files, checks, watermarks)
    ).select(*SEGMENT_KEY, "watermark")
    file_flags = (
        files.join(
            watermarks.select("source", F.lit(True).alias("configured")),
            "source",
            "left",
        )
        .join(
            get_passed_file_ids(checks).withColumn("passed", F.lit(True)),
            "file_id",
            "left",
        )
        .select("file_id", F.lit(True).alias("registered"), "configured", "passed")
    )
    outcome = (
        F.when(F.col("registered").isNull(), "no_file")
        .when(F.col("configured").isNull(), "not_configured")
        .when(F.col("passed").isNull(), "failed_checks")
        .when(F.col("watermark").isNull(), "file_skipped")
        .otherwise(F.col("outcome"))
    )
    segments = (
        item_timestamps.select(*SEGMENT_KEY)
        .distinct()
        .join(file_flags, "file_id", "left")
        .join(start_watermarks, SEGMENT_KEY, "left")
    )
    return apply_running_watermark(item_timestamps.join(segments, SEGMENT_KEY)).select(
        "source", "file_id", "pos", outcome.alias("outcome")
    )


def get_accepted_links(items: DataFrame, files: DataFrame) -> DataFrame:
    """Return ``source`` and ``link`` for the items that ``incremental_load`` would accept, skipping other text fields."""
    item_timestamps = materialize(
        _compute_item_timestamps(
            items.withColumn("link_text", F.col("link")), "link_text"
        )
    )
    start_watermarks = _select_segments_to_load(item_timestamps, files).select(
        "source", *SEGMENT_KEY, "watermark"
    )
    accepted = filter_accepted_items(
        apply_running_watermark(item_timestamps.join(start_watermarks, SEGMENT_KEY))
    )
    return accepted.select("source", F.coalesce("link_text", F.lit("")).alias("link"))


def _published_struct(has_date: Column, unparsed_date: Column) -> Column:
    is_future = F.lit(False).alias("is_future")
    return F.when(
        has_date, F.struct("pub_ts", unparsed_date.alias("pub_date"), is_future)
    ).alias("published")


def _item_quarantine_conditions(
    length_of: Callable[[str], Column] = F.char_length,
) -> dict[str, Column]:
    is_future = F.coalesce("published.is_future", F.lit(False))
    return build_quarantine_conditions(F.col("published.pub_ts"), length_of) | {
        FUTURE_DATE_REASON: is_future
    }


def _compute_item_timestamps(
    items: DataFrame,
    *extra_fields: str,
    last_pos: int | None = None,
    are_distinct: bool = False
) -> DataFrame:
    """Return each distinct item's ``valid_ts`` (null if the item is invalid) and ``newest_before``.

    ``newest_before`` is the maximum ``valid_ts`` among the preceding items in the segment. Text fields are replaced
    with their lengths to avoid shuffling them.
    """
    lengths = [F.char_length(name).alias(name) for name in _LENGTH_LIMITED_FIELDS]
    fields = [*_LENGTH_LIMITED_FIELDS, "published", *extra_fields]
    projected = items.select("file_id", "pos", *lengths, "published", *extra_fields)
    is_invalid = F.greatest(*_item_quarantine_conditions(length_of=F.col).values())
    if are_distinct:
        segmented = assign_segments(projected, fields, last_pos)
    else:
        segmented = unpack_segments(pack_segments(projected, fields, last_pos))
    return (
        forward_fill_fields(segmented, fields)
        .select(
            *SEGMENT_KEY,
            "pos",
            F.when(~is_invalid, F.col("published.pub_ts")).alias("valid_ts"),
            *extra_fields,
        )
        .withColumn("newest_before", F.max("valid_ts").over(preceding_rows_window()))
    )


def _select_segments_to_load(item_timestamps: DataFrame, files: DataFrame) -> DataFrame:
    """Return the segments of the files kept by ``compute_file_watermarks``, each with its starting ``watermark``.

    ``risers`` holds the items that set a new running maximum timestamp in their segment. Only these can be accepted.
    """
    is_new_max = F.coalesce(
        F.col("valid_ts") > F.col("newest_before"), F.col("valid_ts").isNotNull()
    )
    segments = item_timestamps.groupBy(*SEGMENT_KEY).agg(
        F.collect_list(F.when(is_new_max, F.struct("valid_ts", "pos"))).alias("risers"),
        F.max("valid_ts").alias("newest"),
        F.bool_or(F.col("valid_ts").isNull()).alias("has_invalid"),
    )
    file_window = Window.partitionBy("file_id")
    preceding_segments_window = file_window.orderBy(F.desc("segment")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    segment_stats = segments.withColumns(
        {
            "newest_before": F.max("newest").over(preceding_segments_window),
            "max_pub_ts": F.max("newest").over(file_window),
        }
    )
    ledger = files.select(
        "file_id", "source", "request_ts", "watermark", "last_news_id"
    )
    segments_to_load = compute_file_watermarks(
        segment_stats.join(ledger, "file_id")
    ).filter("kept")
    return segments_to_load.withColumn(
        "watermark", F.greatest("watermark_before", "newest_before")
    )


def _plan_load(
    items: DataFrame, files: DataFrame, last_pos: int | None, are_distinct: bool
) -> OrderedRows:
    """Return the segments with items to accept or quarantine, in load order and with their ``accepted`` positions."""
    above_watermark = F.filter(
        "risers", lambda item: item["valid_ts"] > F.col("watermark")
    )
    segments = (
        _select_segments_to_load(
            _compute_item_timestamps(
                items, last_pos=last_pos, are_distinct=are_distinct
            ),
            files,
        )
        .withColumn("accepted", F.sort_array(above_watermark["pos"], asc=False))
        .filter((F.size("accepted") > 0) | F.col("has_invalid"))
        .select("source", *SEGMENT_KEY, "accepted", "last_news_id")
    )
    return OrderedRows.of(segments, ["source"], ["file_id", F.desc("segment")])


def _with_news_id_offsets(planned_segments: OrderedRows) -> DataFrame:
    """Set each planned segment's ``last_news_id`` to the last id assigned before that segment."""
    accepted_count = F.size("accepted")
    with_running_count = planned_segments.running_sum(
        "accepted_so_far", accepted_count
    ).rows
    last_news_id = F.col("last_news_id") + F.col("accepted_so_far") - accepted_count
    return with_running_count.withColumn("last_news_id", last_news_id).drop(
        "accepted_so_far"
    )
