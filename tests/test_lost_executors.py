"""Tests that results are unchanged when shuffle output is lost mid-job, as happens on executor failure."""

import threading
from contextlib import contextmanager

import pytest

from feedloom.queries import load, load_sql, stories, stories_sql
from tests.comparing import assert_same_rows, run_duckdb_query


@contextmanager
def losing_shuffle_output(spark):
    """Repeatedly unregister all shuffle output, backing off exponentially so that every job eventually finishes."""
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = threading.Event()

    def remove_shuffle_output():
        delay = 0.05
        while not stop_event.wait(delay := delay * 1.1):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    fault_injector = threading.Thread(target=remove_shuffle_output)
    fault_injector.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_injector.join()


def has_recomputed_stages(spark, job_group: str) -> bool:
    """Return whether any job in the group recomputed a stage.

    Adaptive query execution runs one stage per job, so a job that ran more must have recomputed lost input.
    """
    tracker = spark.sparkContext.statusTracker()
    jobs = filter(None, map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group)))
    stages_by_job = [
        filter(None, map(tracker.getStageInfo, job.stageIds)) for job in jobs
    ]
    return any(
        sum(stage.numCompletedTasks > 0 for stage in stages) > 1
        for stages in stages_by_job
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (load.load_staged_entries, load_sql.LOAD_STAGED_ENTRIES),
        (stories.story_revisions, stories_sql.STORY_REVISIONS),
    ],
    ids=["load", "revisions"],
)
def test_results_are_unchanged_after_stage_recomputation(
    cramped_spark, odd_folder, query, sql
):
    cramped_spark.sparkContext.setJobGroup(query.__name__, "with lost shuffle output")
    with losing_shuffle_output(cramped_spark):
        actual = query(cramped_spark, odd_folder).collect()
    assert_same_rows(actual, run_duckdb_query(odd_folder, sql))
    assert has_recomputed_stages(cramped_spark, query.__name__)
