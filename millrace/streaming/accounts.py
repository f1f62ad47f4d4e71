"""Incrementally update the audit log from a change stream."""

from pyspark.sql import SparkSession

from millrace.jobs.accounts import AccountStore
from millrace.plans.accounts import VERSION_SCHEMA
from millrace.sources.files import BATCH_BYTES
from millrace.sources.topics import read_folder_stream
from millrace.streaming.runner import run_batches


def ingest_change_stream(
    spark: SparkSession,
    store: AccountStore,
    source: str,
    progress: str,
    every: str | None = None,
    batch_bytes: int | None = BATCH_BYTES,
) -> None:
    """Write each micro-batch of account versions to the audit log.

    A late-arriving version also corrects the next version's entry. The stored audit trail is read
    only for accounts with a late version. Replays are idempotent because every version in a
    replayed batch is already logged.
    """
    versions = read_folder_stream(spark, source, VERSION_SCHEMA, batch_bytes)
    run_batches(
        versions, progress, lambda batch_df, _: store.log_changes(batch_df), every
    )
