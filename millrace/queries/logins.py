"""Queries over the login outbox and its topic."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from millrace.jobs.logins import LoginStore, Outbox
from millrace.plans import logins
from millrace.queries.inputs import read_json_feed, table
from millrace.sources.topics import FolderTopic
from millrace.sources.workspace import create_scratch_folder
from millrace.streaming.logins import ingest_login_stream, transfer_logins
from millrace.streaming.replay import get_batch_count, assign_batch_by_range, replay


def _create_outbox(spark: SparkSession, data_dir: str) -> Outbox:
    outbox = Outbox(spark, create_scratch_folder(spark, "outbox"))
    outbox.add(table(spark, data_dir, "login_outbox"))
    return outbox


def _consume_topic(
    spark: SparkSession, data_dir: str, keep_daily_counts: bool
) -> LoginStore:
    store = LoginStore(spark, create_scratch_folder(spark, "logins"), keep_daily_counts)
    messages = read_json_feed(spark, data_dir, "login_topic")
    batch_expr = assign_batch_by_range(messages, "doc_id", get_batch_count(messages))
    replay(
        messages,
        batch_expr,
        partial(ingest_login_stream, spark, store, batch_bytes=None),
    )
    return store


def outbox_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the outbox twice and return the topic's messages.

    Publishing is idempotent, so each unsent row appears once.
    Use the ``publish-outbox`` command to run this on your own data.
    """
    outbox = _create_outbox(spark, data_dir)
    topic = FolderTopic(create_scratch_folder(spark, "topic"))
    outbox.publish(topic)
    outbox.publish(topic)
    return logins.extract_payloads(topic.read(spark))


def outbox_to_login_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish unsent outbox rows, consume them from the topic and return the analytics table.

    Use the ``transfer-logins`` command to run this on your own data.
    """
    scratch_dir = create_scratch_folder(spark, "transfer")
    store = LoginStore(spark, scratch_dir)
    outbox = _create_outbox(spark, data_dir)
    transfer_logins(
        spark, outbox, store, f"{scratch_dir}/topic", f"{scratch_dir}/progress"
    )
    return store.logins.read()


def stream_login_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic and return the analytics table, keeping the first valid message per id.

    Use the ``follow-logins`` command to run this on your own data.
    """
    return _consume_topic(spark, data_dir, keep_daily_counts=False).logins.read()


def stream_login_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count daily users and actions from the deduplicated topic messages.

    Use the ``follow-logins`` command to run this on your own data.
    """
    return _consume_topic(spark, data_dir, keep_daily_counts=True).daily_counts()


def outbox_delivery_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the outbox with the topic to find lost, duplicate, unmarked and unknown messages.

    Use the ``check-deliveries`` command to run this on your own data.
    """
    outbox = table(spark, data_dir, "login_outbox")
    return logins.reconcile_deliveries(
        outbox, read_json_feed(spark, data_dir, "login_topic")
    )


def login_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid topic messages that the consumer quarantines."""
    decoded = logins.decode_messages(read_json_feed(spark, data_dir, "login_topic"))
    return logins.invalid_messages(decoded)


def login_history_restored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's logins, backfilling sent but undelivered ones from the outbox."""
    outbox = table(spark, data_dir, "login_outbox")
    return logins.restore_lost_logins(
        outbox, read_json_feed(spark, data_dir, "login_topic")
    )
