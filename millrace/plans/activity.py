"""Daily activity records, with a map of sessions per device and a list of visited pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, posexplode_outer, when

from millrace.functions.collections import map_get, map_sum
from millrace.operators.rows import above_threshold

# Device types included in session totals.
DEVICES = ("mobile", "desktop", "tablet")


def device_sessions(activity: DataFrame) -> DataFrame:
    """Return total and mobile session counts for each record. Missing values count as 0."""
    return activity.select(
        "user_id",
        "activity_date",
        map_sum("sessions_by_device", DEVICES).alias("total_sessions_count"),
        map_get("sessions_by_device", "mobile").alias("mobile_sessions"),
    )


def user_totals(activity: DataFrame) -> DataFrame:
    """Count sessions and distinct pages per user in a single scan.

    Records are exploded to one row per page, so sessions are counted only on the first row of each.
    """
    visits = activity.select(
        "user_id",
        "visited_pages",
        map_sum("sessions_by_device", DEVICES).alias("sessions"),
    ).select(
        "user_id",
        "sessions",
        posexplode_outer("visited_pages").alias("position", "page"),
    )
    sessions = when(col("position") > 0, 0).otherwise(col("sessions"))
    return visits.groupBy("user_id").agg(
        F.sum(sessions).alias("total_sessions_all"),
        count_distinct("page").alias("unique_pages_count"),
    )


def high_ratings(activity: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Return records rated above ``threshold``, sorted by rating descending, then user and date."""
    ratings = activity.select(
        "user_id", "activity_date", "usability_rating", "visited_pages"
    )
    return above_threshold(
        ratings, "usability_rating", threshold, ["user_id", "activity_date"]
    )
