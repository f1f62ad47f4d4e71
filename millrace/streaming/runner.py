"""Run a stream as a series of idempotent micro-batch writes."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame

from millrace.sources import paths
from millrace.sources.workspace import scratch_scope


def run_batches(
    stream_df: DataFrame,
    checkpoint_dir: str,
    write_batch: Callable[[DataFrame, str], object],
    trigger_interval: str | None = None,
    reused: bool = False,
) -> None:
    """Call ``write_batch(batch_df, load_id)`` per micro-batch, checkpointing to ``checkpoint_dir``.

    A batch replayed after a restart keeps its ``load_id``, so tables can detect duplicate loads.
    The ID includes the streaming query ID, so several streams can write to one table sequentially.

    Return once the available input is processed, or keep polling if ``trigger_interval`` is set
    (e.g. "1 minute"). Set ``reused`` to cache each batch if ``write_batch`` reads it repeatedly.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads(paths.read_text(spark, f"{checkpoint_dir}/metadata"))[
            "id"
        ]
        try:
            with scratch_scope():
                write_batch(
                    batch_df.persist() if reused else batch_df, f"{query_id}-{batch_id}"
                )
        finally:
            batch_df.unpersist()

    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_dir
    )
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    query = writer.trigger(**trigger).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
