"""Daily aggregates of loyalty events that can be merged without rescanning the raw events."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    to_date,
    trunc,
)

from millrace.functions.id_sets import collect_bits, id_block, set_size
from millrace.functions.times import time_literal, week_start

EVENT_SCHEMA = (
    "user_id bigint, event_type string, points_spent bigint, event_time timestamp_ntz"
)
STATE_SCHEMA = (
    "month_start date, event_date date, event_type string, user_block bigint, "
    "user_bits bigint, total_spent bigint, total_actions bigint"
)
SKETCH_SCHEMA = "event_date date, event_type string, total_actions bigint, users binary"

# 2^14 registers: a sketch takes at most 16 KiB and has a standard error of 0.8%.
SKETCH_BITS = 14


def _sum_exprs() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("total_spent", "total_actions")]


def _merge_exprs() -> list[Column]:
    return [bit_or("user_bits").alias("user_bits"), *_sum_exprs()]


def _aggregate_metrics(state: DataFrame, period_column: str) -> DataFrame:
    unique_users = set_size("user_bits").alias("unique_users")
    return state.groupBy(period_column, "event_type").agg(unique_users, *_sum_exprs())


def rollup_state(events: DataFrame) -> DataFrame:
    """Aggregate an exact user bitmap, points and actions per date, event type and user block."""
    state = events.groupBy(
        to_date("event_time").alias("event_date"),
        "event_type",
        id_block("user_id").alias("user_block"),
    ).agg(
        collect_bits("user_id").alias("user_bits"),
        F.sum("points_spent").alias("total_spent"),
        count("*").alias("total_actions"),
    )
    return state.select(trunc("event_date", "month").alias("month_start"), "*")


def merge_rollup(states: DataFrame) -> DataFrame:
    """Merge rollup states by key without double-counting users."""
    return states.groupBy("month_start", "event_date", "event_type", "user_block").agg(
        *_merge_exprs()
    )


def daily_metrics(state: DataFrame) -> DataFrame:
    """Return unique users, points and actions per date and event type from a merged state."""
    return _aggregate_metrics(state, "event_date")


def daily_totals(states: DataFrame) -> DataFrame:
    """Return unique users, points and actions per date across all event types."""
    merged = states.groupBy("event_date", "user_block").agg(*_merge_exprs())
    return merged.groupBy("event_date").agg(
        set_size("user_bits").alias("unique_users"), *_sum_exprs()
    )


def monthly_metrics(states: DataFrame) -> DataFrame:
    """Return metrics per month and event type, plus a monthly subtotal with a null event type."""
    per_type = states.groupBy("month_start", "event_type", "user_block").agg(
        *_merge_exprs()
    )
    with_total = per_type.withColumn(
        "event_type", explode(array("event_type", lit(None)))
    )
    merged = with_total.groupBy("month_start", "event_type", "user_block").agg(
        *_merge_exprs()
    )
    return _aggregate_metrics(merged, "month_start")


def drop_expired_rows(
    df: DataFrame, time_column: str, ttl_days: int, as_of: datetime
) -> DataFrame:
    """Keep rows less than ``ttl_days`` old at ``as_of``, including future-dated rows."""
    return df.filter(col(time_column) > time_literal(as_of - timedelta(days=ttl_days)))


def daily_sketches(events: DataFrame) -> DataFrame:
    """Build a bounded-size HyperLogLog user sketch and exact action count per date and type."""
    return events.groupBy(to_date("event_time").alias("event_date"), "event_type").agg(
        count("*").alias("total_actions"),
        hll_sketch_agg("user_id", SKETCH_BITS).alias("users"),
    )


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches and action counts by date and event type."""
    return sketches.groupBy("event_date", "event_type").agg(
        F.sum("total_actions").alias("total_actions"),
        hll_union_agg("users").alias("users"),
    )


def weekly_estimates(sketches: DataFrame) -> DataFrame:
    """Return actions and estimated unique users per week (starting Monday) and event type."""
    return sketches.groupBy(
        week_start("event_date").alias("week_start"), "event_type"
    ).agg(
        F.sum("total_actions").alias("total_actions"),
        hll_sketch_estimate(hll_union_agg("users")).alias("approx_users"),
    )
