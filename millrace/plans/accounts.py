"""Audit trail, snapshots and linked accounts built from the users table's CDC feed.

A version holds the full row after a change. ``version_id`` gives the commit order, and rows with
the same ``version_id`` are duplicates.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    inline,
    lit,
    struct,
    translate,
    trim,
    when,
)

from millrace.functions.times import start_of_day, time_literal
from millrace.operators.audit import CHANGES_TYPE, audit_changes, field_changes
from millrace.operators.changes import append_rows
from millrace.operators.cleaning import dedup_by_key
from millrace.operators.components import connected_components
from millrace.operators.sequences import with_lag
from millrace.operators.skew import find_hot_keys, lookup_join, materialize_if_large
from millrace.sources.workspace import materialize

AUDITED_FIELDS = ("name", "email", "role")
VERSION_COLUMNS = (
    "version_id",
    "user_id",
    "op",
    *AUDITED_FIELDS,
    "changed_by",
    "changed_at",
)
VERSION_SCHEMA = (
    "version_id bigint, user_id bigint, op string, name string, email string, role string, "
    "changed_by string, changed_at timestamp_ntz"
)
AUDIT_TRAIL_SCHEMA = f"{VERSION_SCHEMA}, previous_id bigint, changes {CHANGES_TYPE}"
PERIOD_SCHEMA = (
    "version_id bigint, user_id bigint, name string, email string, role string, "
    "changed_by string, valid_from timestamp_ntz, valid_to timestamp_ntz"
)
EXPORT_COLUMNS = (
    "user_id",
    "field_changed",
    "old_value",
    "new_value",
    "changed_by",
    "changed_at",
)

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _affected_history(trail: DataFrame, versions: DataFrame) -> DataFrame:
    """Return logged versions from each account's lowest incoming id on, plus the preceding one.

    All earlier versions share one deduplication key and are reduced to the latest before the
    shuffle, so a long history only costs a scan.
    """
    min_versions = versions.groupBy("user_id").agg(F.min("version_id").alias("start"))
    history = lookup_join(trail.drop("changes"), min_versions, ["user_id"], "inner")
    dedup_key = when(col("version_id") >= col("start"), col("version_id"))
    order_cols = ["version_id", "previous_id"]
    deduped = dedup_by_key(
        history.withColumn("slot", dedup_key), ["user_id", "slot"], order_cols, "last"
    )
    return materialize_if_large(deduped.drop("start", "slot"), "history")


def build_audit_trail_updates(trail: DataFrame, versions: DataFrame) -> DataFrame:
    """Build the rows to append to the audit trail for ``versions``, which may be out of order.

    The trail stores each version with its predecessor's id and the fields that changed between
    them. Each new version adds a row. An existing version gets a correction row when a
    late-arriving version becomes its predecessor. Replayed versions add nothing.
    """
    versions = versions.select(*VERSION_COLUMNS)
    if find_hot_keys(versions, ["version_id"]):
        versions = materialize(versions.distinct(), "versions")
    existing = _affected_history(trail, versions).withColumn("is_new", lit(False))
    combined = (
        append_rows(existing, versions, defaults={"is_new": lit(True)})
        .withColumn("state", struct("version_id", "op", *AUDITED_FIELDS))
        .drop("op", *AUDITED_FIELDS)
    )
    # Duplicates of a version sort next to each other, with any already logged row first. The
    # window that finds a version's predecessor therefore also identifies duplicates.
    lagged = with_lag(
        combined, ["user_id"], ["version_id", "is_new"], {"before": "state"}
    )
    state, before = col("state"), col("before")
    is_duplicate = before["version_id"].eqNullSafe(col("version_id"))
    predecessor_changed = before.isNotNull() & ~before["version_id"].eqNullSafe(
        col("previous_id")
    )
    is_update = (state["op"] == "UPDATE") & (before["op"] != "DELETE")
    return lagged.filter(~is_duplicate & (col("is_new") | predecessor_changed)).select(
        "state.*",
        "user_id",
        "changed_by",
        "changed_at",
        before["version_id"].alias("previous_id"),
        when(is_update, field_changes(before, state, AUDITED_FIELDS)).alias("changes"),
    )


def merge_audit_trail(trail: DataFrame) -> DataFrame:
    """Apply corrections by keeping the row with the highest ``previous_id`` for each version."""
    # changed_at is constant per version. Including it in the key lets date filters be pushed down.
    return dedup_by_key(
        trail, ["version_id", "changed_at"], ["previous_id"], keep="last"
    )


def latest_audit_trail_rows(trail: DataFrame) -> DataFrame:
    """Return the audit trail row for each account's latest version."""
    return dedup_by_key(trail, ["user_id"], ["version_id", "previous_id"], keep="last")


def accounts_with_late_versions(
    latest_logged: DataFrame, versions: DataFrame
) -> DataFrame:
    """Return the accounts with an incoming version at or below their latest logged version."""
    min_versions = versions.groupBy("user_id").agg(F.min("version_id").alias("lowest"))
    joined = latest_logged.select("user_id", "version_id").join(min_versions, "user_id")
    return joined.filter("lowest <= version_id").select("user_id").distinct()


def validity_periods(versions: DataFrame) -> DataFrame:
    """Build SCD Type 2 validity periods for each account from deduplicated versions.

    A period starts with a version that differs from its predecessor or follows a deletion. It ends
    at the next such version or deletion, in version order regardless of timestamps.
    """
    is_deletion = col("op") == "DELETE"
    states = versions.withColumn("state", when(~is_deletion, struct(*AUDITED_FIELDS)))
    lagged = with_lag(states, ["user_id"], ["version_id"], {"before": "state"})
    boundaries = lagged.filter(
        is_deletion | ~col("state").eqNullSafe(col("before"))
    ).select(*VERSION_COLUMNS, bitwise_not("version_id").alias("backwards"))
    boundaries = materialize_if_large(boundaries, "borders")
    periods = with_lag(
        boundaries, ["user_id"], ["backwards"], {"valid_to": "changed_at"}
    )
    return periods.filter(~is_deletion).select(
        *("version_id", "user_id", *AUDITED_FIELDS, "changed_by"),
        *(col("changed_at").alias("valid_from"), "valid_to"),
    )


def audit_entries(trail: DataFrame) -> DataFrame:
    """Explode a merged audit trail into one row per update and changed field."""
    changes = trail.select(
        "version_id", "user_id", "changed_by", "changed_at", inline("changes")
    )
    return changes.select("version_id", "field_changed", "user_id", *EXPORT_COLUMNS[2:])


def audit_entries_for_day(entries: DataFrame, day: date) -> DataFrame:
    """Return the audit entries for one calendar day, with the export columns."""
    start, end = (time_literal(start_of_day(day) + timedelta(days=n)) for n in (0, 1))
    on_day = (col("changed_at") >= start) & (col("changed_at") < end)
    return entries.filter(on_day).select(*EXPORT_COLUMNS)


def latest_versions(versions: DataFrame) -> DataFrame:
    """Return each user's latest version, keeping tombstones so late updates can't undo a delete."""
    return dedup_by_key(
        versions.select(*VERSION_COLUMNS), ["user_id"], ["version_id"], keep="last"
    )


def current_users(latest: DataFrame) -> DataFrame:
    """Build the users table. ``updated_at`` comes from the latest version, even a no-op update."""
    not_deleted = latest.filter(col("op") != "DELETE")
    return not_deleted.select(
        "user_id", *AUDITED_FIELDS, col("changed_at").alias("updated_at")
    )


def snapshot_at(versions: DataFrame, as_of: datetime) -> DataFrame:
    """Return a snapshot of the users table just before ``as_of``."""
    prior_versions = versions.filter(col("changed_at") < time_literal(as_of))
    return current_users(latest_versions(prior_versions))


def snapshot_changes(
    versions: DataFrame, old_time: datetime, new_time: datetime
) -> DataFrame:
    """Return the field-level differences between two snapshots of the users table."""
    snapshots = snapshot_at(versions, old_time), snapshot_at(versions, new_time)
    return audit_changes(*snapshots, "user_id", AUDITED_FIELDS)


def linked_accounts(versions: DataFrame) -> DataFrame:
    """Group accounts that ever shared an email address, directly or transitively.

    Each account is linked only to the lowest user id with the same address, so the number of edges
    per address is linear in its accounts rather than quadratic.
    """
    address = translate(
        trim("email"), _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()
    ).alias("address")
    user_emails = versions.select("user_id", address).filter(col("address") != "")
    shared_emails = (
        user_emails.groupBy("address")
        .agg(
            F.min("user_id").alias("first_holder"),
            F.max("user_id").alias("last_holder"),
        )
        .filter(col("first_holder") < col("last_holder"))
    )
    edges = lookup_join(
        user_emails,
        materialize_if_large(shared_emails, "shared-addresses"),
        ["address"],
        "inner",
    )
    non_root_nodes = connected_components(edges, "user_id", "first_holder")
    group_sizes = non_root_nodes.groupBy("root").agg(
        (count("*") + 1).alias("group_size")
    )
    linked = lookup_join(non_root_nodes, group_sizes, ["root"], "inner").unionByName(
        group_sizes.withColumn("node", col("root"))
    )
    users = versions.select("user_id").distinct()
    return users.join(
        linked.withColumnRenamed("node", "user_id"), "user_id", "left"
    ).select(
        "user_id",
        coalesce("root", "user_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )
