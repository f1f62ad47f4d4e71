"""Cohorts and retention. A user's cohort is the date of their earliest event."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    datediff,
    exists,
    explode,
    expr,
    get,
    inline,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    to_date,
    transform,
    when,
)

from millrace.functions.arithmetic import percent
from millrace.functions.id_sets import collect_bits, id_block, bitmap_to_ids, set_size
from millrace.operators.skew import lookup_join
from millrace.sources.workspace import materialize

COHORT_KEY = ("is_day_0", "cohort_date", "event_date", "event_type", "user_block")
COHORT_STATE_SCHEMA = (
    "is_day_0 boolean, cohort_date date, event_date date, event_type string, user_block bigint, "
    "user_bits bigint, left_bits bigint"
)


def active_dates(events: DataFrame) -> DataFrame:
    """Return one row per user with their distinct active ``dates`` in ascending order.

    The array size is bounded by the date range regardless of event count, and map-side aggregation
    deduplicates dates before the shuffle.
    """
    dates = sort_array(collect_set(to_date("event_time")))
    return events.groupBy("user_id").agg(dates.alias("dates"))


def attach_cohort(events: DataFrame) -> DataFrame:
    """Add the user's ``cohort_date`` and the ``day_offset`` from that date to each event."""
    cohorts = events.groupBy("user_id").agg(
        to_date(F.min("event_time")).alias("cohort_date")
    )
    offset = datediff(to_date("event_time"), "cohort_date")
    return lookup_join(events, cohorts, ["user_id"]).withColumn("day_offset", offset)


def _retention_report(
    cohorts: DataFrame, users: Column, returned: Column, days: int
) -> DataFrame:
    return cohorts.groupBy("cohort_date").agg(
        users.alias("total_users_day_0"),
        returned.alias(f"returned_in_{days}_days"),
        percent(returned, users).alias(f"retention_{days}d_percent"),
    )


def cohort_retention(
    events: DataFrame, first_day: int = 1, last_day: int = 7
) -> DataFrame:
    """Compute retention per cohort over day offsets ``first_day`` to ``last_day``, inclusive."""
    cohort = col("dates")[0]
    returned = exists(
        "dates", lambda day: datediff(day, cohort).between(first_day, last_day)
    )
    users = active_dates(events).select(
        cohort.alias("cohort_date"), returned.alias("returned")
    )
    return _retention_report(users, count("*"), count_if("returned"), last_day)


def retention_matrix(events: DataFrame) -> DataFrame:
    """Return active user counts and percentages for each cohort and day offset with activity."""
    user_days = active_dates(events).select(
        col("dates")[0].alias("cohort_date"), explode("dates").alias("event_date")
    )
    offset = datediff("event_date", "cohort_date").alias("day_offset")
    active_counts = user_days.groupBy("cohort_date", offset).agg(
        count("*").alias("active_users")
    )
    # Every user is active on day 0, so the maximum active count equals the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_date"))
    return active_counts.withColumn("cohort_users", cohort_size).withColumn(
        "active_percent", percent("active_users", "cohort_users")
    )


def rolling_active_users(
    events: DataFrame, windows: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Count exact distinct users over trailing ``windows`` (in days) for each date with activity.

    On each date, only a user's latest visit is counted. Each visit therefore covers the interval
    until the next, so visits can be pre-aggregated by date and gap before exploding into days.
    """
    max_window = lit(max(windows))
    visits = transform(
        "dates",
        lambda day, index: struct(
            day.alias("visit_date"),
            least(datediff(get("dates", index + 1), day), max_window).alias("gap"),
        ),
    )
    counts = (
        active_dates(events).select(inline(visits)).groupBy("visit_date", "gap").count()
    )
    exploded = counts.withColumn("age", explode(sequence(lit(0), col("gap") - 1)))
    aggs = [
        F.sum(when(col("age") < n, col("count"))).alias(f"users_{n}d") for n in windows
    ]
    by_date = exploded.groupBy(date_add("visit_date", "age").alias("event_date"))
    return (
        by_date.agg(*aggs, F.min("age").alias("age"))
        .filter(col("age") == 0)
        .drop("age")
    )


def merge_cohort_states(states: DataFrame) -> DataFrame:
    """Merge user bitmaps by cohort, date, event type and user block.

    ``left_bits`` holds permanent tombstones for users reassigned to an earlier cohort.
    """
    tombstones = bit_or("left_bits")
    members = bit_or("user_bits").bitwiseAND(bitwise_not(tombstones))
    return states.groupBy(*COHORT_KEY).agg(
        members.alias("user_bits"), tombstones.alias("left_bits")
    )


def cohort_changes(state: DataFrame, events: DataFrame) -> DataFrame:
    """Return the cohort state rows to append for ``events``, which may arrive out of order.

    Existing users' cohorts come from the day-0 bitmaps. Other bitmaps are read only when a late
    event moves a user to an earlier cohort, and only that user's activity is reassigned.
    """
    batch_users = events.groupBy("user_id").agg(
        to_date(F.min("event_time")).alias("first_date")
    )
    blocks = events.select(id_block("user_id").alias("user_block")).distinct()
    day_0_state = merge_cohort_states(
        state.filter("is_day_0").join(blocks, "user_block", "semi")
    )
    existing_users = day_0_state.select(
        explode(bitmap_to_ids("user_block", "user_bits")).alias("user_id"),
        "cohort_date",
    ).distinct()
    user_cohorts = batch_users.join(existing_users, "user_id", "left").select(
        "user_id",
        "cohort_date",
        least("first_date", "cohort_date").alias("true_cohort"),
    )
    user_cohorts = materialize(user_cohorts, "cohorts")
    user_bitmap = collect_bits("user_id")
    changes = (
        lookup_join(events, user_cohorts.drop("cohort_date"), ["user_id"], "inner")
        .groupBy(
            col("true_cohort").alias("cohort_date"),
            to_date("event_time").alias("event_date"),
            "event_type",
            id_block("user_id").alias("user_block"),
        )
        .agg(user_bitmap.alias("user_bits"), lit(0).cast("bigint").alias("left_bits"))
        .withColumn("is_day_0", col("event_date") == col("cohort_date"))
    )
    reassigned = user_cohorts.filter("true_cohort < cohort_date")
    if reassigned.isEmpty():
        return changes
    grouped = reassigned.groupBy(
        "cohort_date", id_block("user_id").alias("user_block"), "true_cohort"
    )
    corrections = (
        state.join(
            grouped.agg(user_bitmap.alias("moving")), ["cohort_date", "user_block"]
        )
        .withColumn("moving", col("moving").bitwiseAND(col("user_bits")))
        .filter("moving != 0")
        .select(
            "event_date",
            "event_type",
            "user_block",
            expr("stack(2, true_cohort, moving, 0L, cohort_date, 0L, moving)").alias(
                "cohort_date", "user_bits", "left_bits"
            ),
        )
        .withColumn("is_day_0", col("event_date") == col("cohort_date"))
    )
    return merge_cohort_states(changes.unionByName(corrections))


def retention_from_state(
    state: DataFrame, first_day: int = 1, last_day: int = 7
) -> DataFrame:
    """Compute ``cohort_retention`` from a merged state by intersecting day-0 and later bitmaps."""
    offset = datediff("event_date", "cohort_date")
    is_day_0 = offset == 0
    in_range = offset.between(first_day, last_day)

    def bitmap_union_if(condition: Column) -> Column:
        return bit_or(when(condition, col("user_bits")).otherwise(0))

    bitmaps = (
        state.filter((is_day_0 | in_range) & (col("user_bits") != 0))
        .groupBy("cohort_date", "user_block")
        .agg(
            bitmap_union_if(is_day_0).alias("joined"),
            bitmap_union_if(in_range).alias("later"),
        )
    )
    returned_count = set_size(col("joined").bitwiseAND(col("later")))
    return _retention_report(bitmaps, set_size("joined"), returned_count, last_day)
