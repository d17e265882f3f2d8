"""The daily job that ingests fetched snapshots and publishes the mart."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.numbers import zero_if_missing
from feedloom.operators.checks import (
    CHECK_FLAGS,
    all_checks_pass,
    check_files,
    flags_changed,
    with_check_state,
)
from feedloom.operators.distribution import WorkList, join_lookup, estimate_task_count
from feedloom.operators.feeds import DIAGNOSIS_COLUMNS
from feedloom.operators.load import incremental_load
from feedloom.operators.registry import create_source_table
from feedloom.operators.watermarks import compute_watermarks_from_summary
from feedloom.plans import checks, load
from feedloom.plans.acquire import acquire_snapshots
from feedloom.plans.labels import register_labels
from feedloom.plans.mart import refresh_mart
from feedloom.plans.summary import refresh_summary
from feedloom.schemas import FEED_FILES, FILE_CHECKS
from feedloom.scratch import materialize, materialize_with_metrics, temporary_staging
from feedloom.sources.catalog import read_stored_bodies
from feedloom.sources.warehouse import Warehouse


def daily_run(
    store: Warehouse, snapshots: DataFrame, sources: Sequence[str], as_of: int
) -> None:
    """Archive, register and check the snapshots, load their new items, register labels and republish the mart.

    Each step derives its pending work from the stored tables and commits independently, so the job is idempotent
    and an interrupted run can be resumed by rerunning it. Watermarks, labels and the mart are computed from the
    news summary, so only newly loaded news and the last 24 hours are read.
    """
    ingest_snapshots(store, snapshots, create_source_table(store.spark, sources))
    summary = refresh_summary(store)
    # New labels have no category yet, so the mart refresh does not depend on their registration.
    store.together(
        lambda: register_labels(store, summary),
        lambda: refresh_mart(store, sources, as_of),
    )


def ingest_snapshots(
    store: Warehouse, snapshots: DataFrame, feed_sources: DataFrame
) -> None:
    """Archive, register, check and load snapshots from any number of sources.

    Each archived body is parsed once, and the result is shared by the checks and the load.
    """
    _, summary = store.together(
        lambda: acquire_snapshots(store, snapshots), lambda: refresh_summary(store)
    )
    files_to_process = _get_files_to_process(
        store, compute_watermarks_from_summary(summary, feed_sources)
    )
    with temporary_staging():
        # Repartition first: the selected bodies are skewed across splits, and parsing costs far more than a shuffle.
        items = load.parse_files(
            files_to_process,
            read_stored_bodies(store),
            estimate_task_count(files_to_process.rows),
        )
        parsed_files = (
            items.filter(zero_if_missing("pos") == 0)
            .select("file_id", *DIAGNOSIS_COLUMNS)
            .join(files_to_process.for_join, "file_id")
        )
        unparsed_files = files_to_process.rows.filter("file_name IS NULL").withColumn(
            "status", F.when(F.col("byte_count") == 0, "empty")
        )
        diagnosed_files = parsed_files.unionByName(
            unparsed_files, allowMissingColumns=True
        ).withColumn("file_name", F.col("ledger_name"))
        metrics = F.count_if(flags_changed()), F.max("item_count") - 1
        checked_files, (changed_count, max_pos) = materialize_with_metrics(
            check_files(diagnosed_files), *metrics
        )

        needs_check = F.col("action").isNotNull()
        eligible_files = checked_files.filter(
            (~needs_check | all_checks_pass())
            & (F.col("request_ts") > F.col("watermark"))
        )
        _, load_result = store.together(
            lambda: checks.save_check_results(
                store, checked_files.filter(needs_check), changed_count
            ),
            lambda: materialize(
                incremental_load(
                    items, eligible_files, max_pos, load.has_one_body_per_file(items)
                )
            ),
        )
        load.append_news(store, load_result)


def _get_files_to_process(store: Warehouse, watermarks: DataFrame) -> WorkList:
    """Return the ledger rows that need a check or are eligible to load, with watermarks and archived ``byte_count``."""
    ledger = join_lookup(
        with_check_state(store.read(FEED_FILES), store.read(FILE_CHECKS)),
        watermarks,
        ["source"],
        "left",
    )
    is_eligible = all_checks_pass() & (F.col("request_ts") > F.col("watermark"))
    candidates = (
        ledger.select("*", "stored.*")
        .filter(F.col("action").isNotNull() | is_eligible)
        .drop(*CHECK_FLAGS)
    )
    candidates_with_size = candidates.join(
        read_stored_bodies(store).select("file_name", "byte_count"), "file_name", "left"
    )
    # Empty and missing files stay pending indefinitely. Null out their names to avoid scanning old archive parts.
    name_columns = {
        "ledger_name": F.col("file_name"),
        "file_name": F.when(F.col("byte_count") > 0, F.col("file_name")),
    }
    return WorkList.compute(candidates_with_size.withColumns(name_columns), "file_name")
