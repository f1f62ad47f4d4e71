"""Session-level site activity. Sessions are defined by their ids, with no inactivity timeout."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    to_date,
    try_divide,
    when,
)

from millrace.functions.arithmetic import rounded_mean
from millrace.functions.parsing import parse_time
from millrace.functions.predicates import is_finite
from millrace.operators.profiling import value_counts

TIME_PATTERN = "dd-MMM-yyyy HH:mm"


def _with_event_time(events: DataFrame) -> DataFrame:
    return events.withColumn("event_time", parse_time("time_text", TIME_PATTERN))


def _aggregate_sessions(events: DataFrame, *agg_exprs: Column) -> DataFrame:
    start = F.min("event_time")
    end = F.max("event_time")
    return (
        _with_event_time(events)
        .groupBy("user_id", "session_id")
        .agg(
            *agg_exprs,
            start.alias("min_time"),
            end.alias("max_time"),
            (end - start).cast("bigint").alias("session_duration_seconds"),
        )
    )


def events_per_day(events: DataFrame) -> DataFrame:
    """Count non-null event ids per date, sorted by date. Unparseable timestamps get a null date."""
    by_date = _with_event_time(events).groupBy(
        to_date("event_time").alias("event_date")
    )
    return by_date.agg(count("event_id").alias("total_events")).orderBy("event_date")


def events_per_session(events: DataFrame) -> DataFrame:
    """Count rows per user and session, sorted by ascending count."""
    counts = value_counts(events, ["user_id", "session_id"], "event_count")
    return counts.orderBy("event_count", "user_id", "session_id")


def session_durations(events: DataFrame) -> DataFrame:
    """Return the event count, start, end and duration in seconds per user and session."""
    return _aggregate_sessions(events, count("*").alias("event_count"))


def sessions_per_user(events: DataFrame) -> DataFrame:
    """Count distinct sessions per user."""
    return events.groupBy("user_id").agg(
        count_distinct("session_id").alias("unique_sessions_count")
    )


def session_overview(events: DataFrame) -> DataFrame:
    """Summarize session count, mean duration and purchases in one row, using a single scan."""
    purchase_amount = when(
        (col("event_type") == "purchase") & is_finite("amount"), col("amount")
    )
    sessions = _aggregate_sessions(
        events,
        count(purchase_amount).alias("purchases"),
        F.sum(purchase_amount).alias("paid"),
    )
    return sessions.agg(
        count_distinct("session_id").alias("unique_sessions"),
        rounded_mean("session_duration_seconds", 2)
        .cast("double")
        .alias("mean_duration_seconds"),
        coalesce(F.sum("purchases"), lit(0)).alias("purchase_count"),
        F.sum("paid").alias("purchase_sum"),
        try_divide(F.sum("paid"), F.sum("purchases")).alias("purchase_mean"),
    )
