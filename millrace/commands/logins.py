"""Commands for the login outbox and its topic (a directory or ``kafka://host:port/name``)."""

from pyspark.sql import SparkSession

from millrace.jobs import Outcome
from millrace.jobs.logins import LoginStore, Outbox
from millrace.plans.logins import reconcile_deliveries
from millrace.sources.files import BATCH_BYTES
from millrace.sources.topics import open_topic
from millrace.streaming import logins as streams


def add_to_outbox(spark: SparkSession, source: str, outbox: str) -> Outcome:
    """Load new Parquet files from --source into the outbox, once per file."""
    outbox_store = Outbox(spark, outbox)
    added_count = outbox_store.ledger.load_new_files(source, None, outbox_store.add)
    return Outcome(outbox_store.table.read(), {"rows_added": added_count})


def publish_outbox(spark: SparkSession, outbox: str, topic: str) -> Outcome:
    """Publish unsent outbox rows to the topic and mark them as sent."""
    outbox_store = Outbox(spark, outbox)
    published_count = outbox_store.publish(open_topic(topic))
    return Outcome(outbox_store.table.read(), {"published": published_count})


def follow_logins(
    spark: SparkSession,
    topic: str,
    store: str,
    progress: str,
    daily_counts: bool = False,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> Outcome:
    """Stream the topic into the login table. With --daily-counts, also update the daily counts."""
    login_store = LoginStore(spark, store, daily_counts)
    streams.ingest_login_stream(spark, login_store, topic, progress, every, batch_bytes)
    reports = {"quarantine": login_store.quarantine.read()}
    if daily_counts:
        reports["daily_counts"] = login_store.daily_counts()
    return Outcome(login_store.logins.read(), reports=reports)


def transfer_logins(
    spark: SparkSession, outbox: str, topic: str, store: str, progress: str
) -> Outcome:
    """Publish unsent outbox rows to the topic and consume them into the login table."""
    login_store = LoginStore(spark, store)
    published_count = streams.transfer_logins(
        spark, Outbox(spark, outbox), login_store, topic, progress
    )
    reports = {"quarantine": login_store.quarantine.read()}
    return Outcome(login_store.logins.read(), {"published": published_count}, reports)


def check_deliveries(spark: SparkSession, outbox: str, topic: str) -> Outcome:
    """Reconcile the outbox with the topic."""
    outbox_df = Outbox(spark, outbox).table.read()
    return Outcome(reconcile_deliveries(outbox_df, open_topic(topic).read(spark)))
