"""Incrementally update the event store from a file stream."""

from pyspark.sql import SparkSession

from millrace.jobs.events import EventStore
from millrace.plans.rollup import EVENT_SCHEMA
from millrace.sources.files import BATCH_BYTES
from millrace.sources.topics import read_folder_stream
from millrace.streaming.runner import run_batches


def ingest_event_stream(
    spark: SparkSession,
    store: EventStore,
    source: str,
    progress: str,
    every: str | None = None,
    batch_bytes: int | None = BATCH_BYTES,
) -> None:
    """Load each micro-batch of events into the raw and summary tables, which remain readable.

    State is stored in the tables rather than in the stream, so there is no watermark. Events are
    counted under their event date no matter how late they arrive.
    """
    events = read_folder_stream(spark, source, EVENT_SCHEMA, batch_bytes)
    run_batches(events, progress, store.load, every)
