"""Validation checks for fetched files. To be loaded, a file must exist, be non-empty and have a valid feed format."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHECK_FLAGS = ("file_exists", "not_empty", "format_ok")


def all_checks_pass() -> Column:
    """Return a condition that is true when all three check flags are true. A null flag counts as a failure."""
    return F.coalesce(
        F.col("file_exists") & F.col("not_empty") & F.col("format_ok"), F.lit(False)
    )


def get_passed_file_ids(checks: DataFrame) -> DataFrame:
    """Return the ids of the files that passed every check."""
    return checks.filter(
        F.col("file_exists") & F.col("not_empty") & F.col("format_ok")
    ).select("file_id")


def get_pending_files(files: DataFrame, checks: DataFrame) -> DataFrame:
    """Return the ledger rows flagged as empty, which are rechecked on every run. Rows with a null flag are excluded."""
    return files.join(checks.filter(~F.col("not_empty")), "file_id", "left_semi")


def with_check_state(files: DataFrame, checks: DataFrame) -> DataFrame:
    """Add the ``stored`` flags and an ``action`` to ledger rows: 'inserted', 'rechecked' or null if no check is due."""
    action = F.when(F.col("stored").isNull(), "inserted").when(
        ~F.col("stored.not_empty"), "rechecked"
    )
    stored_flags = checks.select("file_id", F.struct(*CHECK_FLAGS).alias("stored"))
    return files.join(stored_flags, "file_id", "left").withColumn("action", action)


def get_files_to_check(files: DataFrame, checks: DataFrame) -> DataFrame:
    """Return the ledger rows that are pending or have no check row, with the columns added by ``with_check_state``."""
    return with_check_state(files, checks).dropna(subset="action")


def flags_changed() -> Column:
    """Return a condition that is true for a rechecked file whose new flags differ from its ``stored`` flags."""
    return (F.col("action") == "rechecked") & (
        F.col("stored") != F.struct(*CHECK_FLAGS)
    )


def check_not_empty(pending_files: DataFrame, file_sizes: DataFrame) -> DataFrame:
    """Add ``not_empty`` to ledger rows, based on the ``byte_count`` per ``file_name``. A missing body counts as empty."""
    joined = pending_files.join(
        file_sizes.select("file_name", "byte_count"), "file_name", "left"
    )
    return joined.select(
        *pending_files.columns,
        F.coalesce(F.col("byte_count") > 0, F.lit(False)).alias("not_empty"),
    )


def check_files(files_with_status: DataFrame) -> DataFrame:
    """Replace each ledger row's ``status`` with the three check flags. A null status (missing body) fails all three."""
    status = F.coalesce("status", F.lit("missing"))
    flags = (status != "missing", ~status.isin("missing", "empty"), status == "ok")
    return files_with_status.withColumns(dict(zip(CHECK_FLAGS, flags))).drop("status")


def empty_files(results: DataFrame) -> DataFrame:
    """Return the id and name of each file that failed the ``not_empty`` check."""
    return results.filter(~F.col("not_empty")).select("file_id", "file_name")


def update_file_checks(checks: DataFrame, results: DataFrame) -> DataFrame:
    """Upsert ``results`` into the check table. Flags with no column in ``results`` keep their existing values."""
    aliases = {flag: f"fresh_{flag}" for flag in CHECK_FLAGS if flag in results.columns}
    merged = checks.join(
        results.select("file_id", *aliases).withColumnsRenamed(aliases),
        "file_id",
        "full",
    )
    return merged.withColumns(
        {flag: F.coalesce(alias, flag) for flag, alias in aliases.items()}
    ).select("file_id", *CHECK_FLAGS)
