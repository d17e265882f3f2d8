"""Run streaming queries that write to a warehouse with exactly-once semantics per micro-batch."""

from collections.abc import Callable
from contextlib import nullcontext

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from feedloom.sources.filesystem import Folder
from feedloom.sources.warehouse import Warehouse


def start_job(
    store: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], None],
    interval: str | None = None,
    output_mode: str = "append",
    is_repeatable: bool = False,
) -> StreamingQuery:
    """Start or resume the streaming job ``name``, storing its checkpoint under the warehouse root.

    Writes made by ``process_batch`` are committed atomically with the batch id, so a batch that Spark replays after
    a failure is skipped if already committed. Set ``is_repeatable`` if ``process_batch`` is idempotent; its steps then
    commit individually. Without a trigger ``interval`` such as '5 minutes', the job processes all available data
    and stops.
    """
    checkpoint_path = f"{store.root}/_streams/{name}"
    if (
        store.progress(name) is not None
        and not Folder(store.spark, checkpoint_path).exists()
    ):
        raise RuntimeError(
            f"{name} has written tables but lost its checkpoint; it would count their rows again"
        )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_committed_id = store.progress(name)
        if last_committed_id is not None and batch_id <= last_committed_id:
            # Stateful operators save their state only if the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with nullcontext() if is_repeatable else store.transaction():
            process_batch(batch_df)
            store.record_progress(name, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(commit_batch)
        .trigger(**trigger)
        .start()
    )
