"""Jobs that update the file checks table. Each job also records the empty files it finds in ``EMPTY_FILES``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.operators import checks
from feedloom.operators.distribution import WorkList, join_ids
from feedloom.operators.feeds import diagnose_bodies
from feedloom.operators.ledger import get_file_bodies
from feedloom.schemas import EMPTY_FILES, FEED_FILES, FILE_CHECKS
from feedloom.scratch import materialize, materialize_with_metrics
from feedloom.sources.warehouse import Warehouse


def recheck_empty_files(store: Warehouse, file_sizes: DataFrame) -> DataFrame:
    """Update ``not_empty`` for pending files from the ``byte_count`` per ``file_name``, and return their results."""
    pending_files = checks.get_pending_files(
        store.read(FEED_FILES), store.read(FILE_CHECKS)
    )
    results = materialize(checks.check_not_empty(pending_files, file_sizes))
    store.together(
        lambda: store.replace(
            FILE_CHECKS, checks.update_file_checks(store.read(FILE_CHECKS), results)
        ),
        lambda: store.replace(EMPTY_FILES, checks.empty_files(results)),
    )
    return results


def check_new_files(store: Warehouse, snapshots: DataFrame) -> DataFrame:
    """Run all three checks on unchecked and pending files, and return their results."""
    files_to_check = WorkList.compute(
        checks.get_files_to_check(store.read(FEED_FILES), store.read(FILE_CHECKS)),
        "file_name",
    )
    results = checks.check_files(
        files_to_check.rows.join(
            diagnose_bodies(get_file_bodies(files_to_check, snapshots)),
            "file_id",
            "left",
        )
    )
    results, (changed_count,) = materialize_with_metrics(
        results, F.count_if(checks.flags_changed())
    )
    save_check_results(store, results, changed_count)
    return results


def save_check_results(
    store: Warehouse, results: DataFrame, changed_count: int
) -> None:
    """Upsert the check results, rewriting only the parts that contain rows whose flags changed."""
    changed_ids = results.filter(checks.flags_changed()).select("file_id")

    def upsert_file_checks() -> None:
        if changed_count:
            store.rewrite(
                FILE_CHECKS,
                lambda df: join_ids(
                    df.filter(~F.col("not_empty")),
                    changed_ids,
                    changed_count,
                    "left_semi",
                ),
                lambda df: join_ids(df, changed_ids, changed_count, "left_anti"),
            )
        store.append(
            FILE_CHECKS,
            results.filter((F.col("action") == "inserted") | checks.flags_changed()),
        )

    store.together(
        upsert_file_checks,
        lambda: store.replace(EMPTY_FILES, checks.empty_files(results)),
    )
