"""Identify users due for archival and build the report for an archival run."""

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    lit,
    min_by,
    sort_array,
)

from millrace.functions.times import epoch_micros, start_of_day, time_literal
from millrace.plans.rollup import EVENT_SCHEMA

PROFILED_EVENT_SCHEMA = (
    f"{EVENT_SCHEMA}, user_info struct<email: string, registration_date: timestamp_ntz>"
)


def inactive_users(
    events: DataFrame, as_of: date, registered_days: int = 30, idle_days: int = 14
) -> DataFrame:
    """Return users registered over ``registered_days`` ago and inactive for over ``idle_days``.

    If registration dates conflict, the earliest event's date is used, with ties broken by the
    earliest non-null date. Users with an unknown registration date are never considered inactive.
    """
    registrations = events.groupBy("user_id", "user_info.registration_date").agg(
        F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen")
    )
    # Pack both timestamps into one decimal, since ordering by a struct would require a sort. The
    # arithmetic is slow, so it runs once per user and registration date rather than per event.
    tie_break = coalesce(epoch_micros("registration_date"), lit(2**63 - 1))
    sort_key = (
        epoch_micros("first_seen").cast("decimal(19,0)") * lit(Decimal(2**64))
        + tie_break
    )
    users = registrations.groupBy("user_id").agg(
        min_by("registration_date", sort_key).alias("registration_date"),
        F.max("last_seen").alias("last_activity"),
    )
    day_start = start_of_day(as_of)
    return users.filter(
        (
            col("registration_date")
            < time_literal(day_start - timedelta(days=registered_days))
        )
        & (col("last_activity") < time_literal(day_start - timedelta(days=idle_days)))
    )


def archive_report(users: DataFrame, as_of: date) -> DataFrame:
    """Return one row with the date, archived user count and sorted ids, even for empty input.

    All ids must fit in one row. ``write_archive_report`` writes the same report without that limit.
    """
    return users.agg(
        lit(as_of.isoformat()).alias("date"),
        count("*").alias("archived_users_count"),
        sort_array(collect_list("user_id")).alias("archived_user_ids"),
    )
