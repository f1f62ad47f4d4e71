"""Queries over loyalty events: rollups, retention, expiry and archival."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from millrace.jobs.archive import EventArchive, write_archive_report
from millrace.jobs.events import EventStore
from millrace.operators.rows import filter_by_values
from millrace.plans import archive, retention, return_model
from millrace.queries.inputs import RUN_TIME, TODAY, table
from millrace.sources.workspace import materialize, create_scratch_folder
from millrace.streaming.events import ingest_event_stream
from millrace.streaming.replay import write_batches, replay, assign_batch_by_hash


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "user_events").drop("user_info")


def _create_store(spark: SparkSession) -> EventStore:
    store = EventStore(spark, create_scratch_folder(spark, "events"))
    store.create()
    return store


def _build_store_from_stream(spark: SparkSession, data_dir: str) -> EventStore:
    store = _create_store(spark)
    ingest_stream = partial(ingest_event_stream, spark, store)
    replay(
        _read_events(spark, data_dir),
        assign_batch_by_hash("user_id", "event_time"),
        ingest_stream,
    )
    return store


def daily_event_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the events and return the rollup of users, points and actions per day and event type.

    The command ``load-events`` does this for your own files and locations.
    """
    store = _create_store(spark)
    store.load(_read_events(spark, data_dir), "history")
    return store.daily_metrics()


def stream_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily rollup from a stream that receives out-of-order events and is restarted.

    The command ``follow-events`` does this for your own files and locations.
    """
    return _build_store_from_stream(spark, data_dir).daily_metrics()


def stream_event_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream events into a store, expire old data, and return daily metrics and user retention.

    The command ``maintain-events`` does this for your own files and locations.
    """
    store = _build_store_from_stream(spark, data_dir)
    store.expire(RUN_TIME)
    return store.daily_overview()


def rollup_merge_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact monthly metrics from the compacted daily aggregates of overlapping batches.

    The command ``event-metrics`` does this for your own files and locations.
    """
    store = _create_store(spark)
    events = _read_events(spark, data_dir)
    for batch_index, batch_dir in enumerate(
        write_batches(events, assign_batch_by_hash("user_id", "event_time"))
    ):
        store.add_to_rollup(
            spark.read.schema(events.schema).parquet(batch_dir), f"part-{batch_index}"
        )
    store.rollup.compact()
    return store.monthly_metrics()


def approx_weekly_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly distinct users per event type from stored daily sketches.

    The command ``event-metrics`` does this for your own files and locations.
    """
    store = _create_store(spark)
    store.add_to_sketches(_read_events(spark, data_dir), "history")
    return store.weekly_estimates()


def event_store_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the data left after TTLs of 30 days for raw events and 180 for daily aggregates.

    The command ``expire-events`` does this for your own files and locations.
    """
    store = _create_store(spark)
    store.load(_read_events(spark, data_dir), "history")
    store.expire(RUN_TIME)
    return store.holdings()


def cohort_retention_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of users who return within seven days, by first-activity date.

    The command ``retention`` does this for your own files and locations.
    """
    return retention.cohort_retention(_read_events(spark, data_dir))


def purchase_retention_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of buyers who buy again within seven days, by first-purchase date."""
    purchases = filter_by_values(
        _read_events(spark, data_dir), "event_type", ["purchase"]
    )
    return retention.cohort_retention(purchases)


def retention_from_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seven-day retention from stored user sets, which are kept after raw events expire.

    The command ``retention`` does this for your own files and locations.
    """
    store = _create_store(spark)
    store.add_to_cohorts(_read_events(spark, data_dir), "history")
    return store.retention()


def event_cohort_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with its user's first-activity date and the day offset from that date."""
    return retention.attach_cohort(_read_events(spark, data_dir))


def cohort_retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active users per cohort and day offset."""
    return retention.retention_matrix(_read_events(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact daily, rolling 7-day and rolling 30-day active user counts for each day."""
    return retention.rolling_active_users(_read_events(spark, data_dir))


def inactive_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users due for archival, with their registration date and last activity time."""
    return archive.inactive_users(table(spark, data_dir, "user_events"), TODAY)


def archive_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dated JSON report of the users due for archival, and return it.

    The command ``archive-users`` does this for your own files and locations.
    """
    users = materialize(inactive_users(spark, data_dir).select("user_id"), "inactive")
    write_archive_report(users, TODAY, create_scratch_folder(spark, "reports"))
    return archive.archive_report(users, TODAY)


def archive_inactive_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move inactive users' events to the archive, and return both live and archived events.

    The command ``archive-users`` does this for your own files and locations.
    """
    event_archive = EventArchive(spark, create_scratch_folder(spark, "archive"))
    event_archive.live.append(table(spark, data_dir, "user_events"))
    return (
        event_archive.archive_inactive(TODAY)
        .rows.select("*", "user_info.*")
        .drop("user_info")
    )


def user_return_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict returning users from events up to two weeks ago, alongside the actual outcomes."""
    return return_model.predict_returns(
        _read_events(spark, data_dir), TODAY - timedelta(days=14)
    )
