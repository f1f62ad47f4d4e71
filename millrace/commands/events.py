"""Commands for the event store and the archive."""

from datetime import date, datetime
from typing import Literal

from pyspark.sql import SparkSession

from millrace.jobs import Outcome
from millrace.jobs.archive import EventArchive
from millrace.jobs.events import EventStore
from millrace.plans.archive import PROFILED_EVENT_SCHEMA
from millrace.plans.retention import cohort_retention
from millrace.plans.rollup import EVENT_SCHEMA
from millrace.sources import paths
from millrace.sources.files import BATCH_BYTES, read_parquet
from millrace.streaming import events as streams


def load_events(
    spark: SparkSession,
    source: str,
    store: str,
    recreate: bool = False,
    sketches: bool = False,
    cohorts: bool = False,
) -> Outcome:
    """Load new Parquet files from --source into the raw table and the rollup, once per file.

    --sketches enables approximate daily summaries from this load onward, and --cohorts does the
    same for the user sets used for retention. Enable them on the first load.
    """
    event_store = EventStore(spark, store)
    paths.require_exists(spark, source)
    event_store.create(recreate, sketches, cohorts)
    stored_count = event_store.ledger.load_new_files(
        source, EVENT_SCHEMA, event_store.load
    )
    return Outcome(event_store.daily_metrics(), {"events_stored": stored_count})


def follow_events(
    spark: SparkSession,
    source: str,
    store: str,
    progress: str,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    sketches: bool = False,
    cohorts: bool = False,
) -> Outcome:
    """Stream events from a directory of Parquet files into the raw and summary tables."""
    event_store = EventStore(spark, store)
    event_store.create(sketches=sketches, cohorts=cohorts)
    streams.ingest_event_stream(
        spark, event_store, source, progress, every, batch_bytes
    )
    return Outcome(event_store.daily_metrics())


def maintain_events(
    spark: SparkSession,
    source: str,
    store: str,
    progress: str,
    as_of: datetime,
    raw_days: int = 30,
    rollup_days: int = 180,
) -> Outcome:
    """Process the event stream backlog, expire old data, and report daily metrics and retention."""
    follow_events(spark, source, store, progress)
    event_store = EventStore(spark, store)
    event_store.expire(as_of, raw_days, rollup_days)
    return Outcome(event_store.daily_overview())


def event_metrics(
    spark: SparkSession, store: str, period: Literal["day", "week", "month"] = "day"
) -> Outcome:
    """Count users and actions by period and event type. Weekly estimates require sketches."""
    event_store = EventStore(spark, store)
    metrics_df = {
        "day": event_store.daily_metrics,
        "week": event_store.weekly_estimates,
        "month": event_store.monthly_metrics,
    }[period]()
    return Outcome(metrics_df.orderBy(*metrics_df.columns[:2]))


def retention(
    spark: SparkSession,
    source: str,
    first_day: int = 1,
    last_day: int = 7,
    from_sets: bool = False,
) -> Outcome:
    """Compute cohort retention from an event store or plain Parquet event files.

    --from-sets uses the store's user sets, which remain available after the raw events expire.
    """
    event_store = EventStore(spark, source)
    if from_sets:
        return Outcome(
            event_store.retention(first_day, last_day).orderBy("cohort_date")
        )
    is_store = event_store.raw.version() > 0
    events_df = (
        event_store.raw.read()
        if is_store
        else read_parquet(spark, source, EVENT_SCHEMA)
    )
    return Outcome(
        cohort_retention(events_df, first_day, last_day).orderBy("cohort_date")
    )


def expire_events(
    spark: SparkSession,
    store: str,
    as_of: datetime,
    raw_days: int = 30,
    rollup_days: int = 180,
) -> Outcome:
    """Expire old raw events and daily aggregate states, then compact the rollup."""
    event_store = EventStore(spark, store)
    event_store.expire(as_of, raw_days, rollup_days)
    event_store.rollup.compact()
    return Outcome(event_store.holdings())


def archive_users(
    spark: SparkSession,
    store: str,
    as_of: date,
    registered_days: int = 30,
    idle_days: int = 14,
    source: str | None = None,
) -> Outcome:
    """Move inactive users' events to the archive, after loading any new files from --source."""
    archive = EventArchive(spark, store)
    if source:
        archive.ledger.load_new_files(
            source, PROFILED_EVENT_SCHEMA, archive.live.append
        )
    return archive.archive_inactive(as_of, registered_days, idle_days)
