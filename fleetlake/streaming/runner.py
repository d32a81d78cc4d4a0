"""Shared ``foreachBatch`` runner for writing streams to tables.

Every streaming job takes the same three options:

``state_dir``        directory for the job's tables and checkpoint. Reuse it to resume a stopped job.
``files_per_batch``  maximum number of raw files per micro-batch; all available files if unset.
``interval``         processing-time trigger interval, such as ``"1 minute"``. If unset,
                     the job processes the available files and exits.

Rows can arrive weeks late and must not be dropped, so no job uses ``withWatermark``. Spark replays
the last batch after a failure, so each job's writes are idempotent.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame


def run_stream(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> None:
    """Run the stream until it terminates, passing each micro-batch and its ID to ``batch_handler``."""
    # Adaptive query execution is disabled in a stateful stream's session. Unioning each batch onto an empty
    # DataFrame from the caller's session restores skew handling for downstream joins.
    empty_df = stream.sparkSession.range(0).select()

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch_handler(empty_df.unionByName(batch, allowMissingColumns=True), batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint_dir)
    )
    query = writer.trigger(**trigger).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
