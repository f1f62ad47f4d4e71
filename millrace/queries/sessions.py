"""Queries over the website session log and daily user activity records."""

from pyspark.sql import DataFrame, SparkSession

from millrace.plans import activity, sessions
from millrace.queries.inputs import table
from millrace.sources.files import read_avro, write_avro
from millrace.sources.workspace import create_scratch_folder


def session_daily_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per day after round-tripping the log through Avro, the site's export format.

    Use the ``study-sessions`` command to run this on your own data.
    """
    session_log = table(spark, data_dir, "session_log")
    avro_path = write_avro(
        session_log, f"{create_scratch_folder(spark, 'sessions')}/log"
    )
    return sessions.events_per_day(read_avro(spark, avro_path))


def session_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event count, start time, end time and duration of each session."""
    return sessions.session_durations(table(spark, data_dir, "session_log"))


def session_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per session, with the shortest sessions first."""
    return sessions.events_per_session(table(spark, data_dir, "session_log"))


def sessions_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct sessions per user."""
    return sessions.sessions_per_user(table(spark, data_dir, "session_log"))


def session_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the session count, mean duration, and the count, sum and mean of purchases."""
    return sessions.session_overview(table(spark, data_dir, "session_log"))


def activity_device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total and mobile session counts for each activity record."""
    return activity.device_sessions(table(spark, data_dir, "user_activity"))


def activity_user_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's session count across all devices and distinct page count."""
    return activity.user_totals(table(spark, data_dir, "user_activity"))


def activity_high_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records with a usability rating above 3.5, ordered by rating descending.

    Use the ``study-activity`` command to run this on your own data.
    """
    return activity.high_ratings(table(spark, data_dir, "user_activity"))
