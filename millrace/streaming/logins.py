"""Publish logins from the outbox to a topic and ingest them into the analytics table."""

from pyspark.sql import SparkSession

from millrace.jobs.logins import LoginStore, Outbox
from millrace.plans.logins import decode_messages
from millrace.sources.files import BATCH_BYTES
from millrace.sources.topics import open_topic
from millrace.streaming.runner import run_batches


def ingest_login_stream(
    spark: SparkSession,
    store: LoginStore,
    topic: str,
    progress: str,
    every: str | None = None,
    batch_bytes: int | None = BATCH_BYTES,
) -> None:
    """Consume a topic into the store, starting from the checkpoint or the earliest message."""
    store.logins.create()
    decoded_df = decode_messages(open_topic(topic).subscribe(spark, batch_bytes))
    run_batches(decoded_df, progress, store.ingest, every, reused=True)


def transfer_logins(
    spark: SparkSession, outbox: Outbox, store: LoginStore, topic: str, progress: str
) -> int:
    """Publish the unsent rows and consume the topic. Return the number of rows published."""
    published_count = outbox.publish(open_topic(topic))
    ingest_login_stream(spark, store, topic, progress)
    return published_count
