"""Test incremental loads, idempotency and failure recovery for the event store and archive."""

import json
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from millrace.jobs import IncompleteSummary
from millrace.jobs.archive import EventArchive, write_archive_report
from millrace.jobs.events import EventStore
from millrace.plans.archive import PROFILED_EVENT_SCHEMA
from millrace.plans.retention import cohort_retention
from millrace.plans.rollup import EVENT_SCHEMA
from millrace.queries import events_sql
from millrace.queries.events import cohort_retention_7d, inactive_users
from millrace.queries.inputs import RUN_TIME, TODAY, table
from tests.compare import (
    assert_matches_sql,
    assert_rows,
    get_explain_output,
    collect_rows,
)


@pytest.fixture
def events(spark, awkward_dir):
    return table(spark, awkward_dir, "user_events")


def flatten_user_info(df):
    return df.select("*", "user_info.*").drop("user_info")


def read_json_report(path):
    return json.loads(
        "".join(part.read_text() for part in sorted(Path(path).glob("part-*")))
    )


def test_retention_window_bounds_are_inclusive(frame):
    visits = [
        (user_id, "view", 0, datetime(2024, 1, 1, 23)) for user_id in (0, 1, 7, 8)
    ]
    visits += [
        (user_id, "view", 0, datetime(2024, 1, 1 + user_id, 23, 30))
        for user_id in (0, 1, 7, 8)
    ]
    events_df = frame(EVENT_SCHEMA, *visits)
    assert collect_rows(cohort_retention(events_df)) == [(date(2024, 1, 1), 4, 2, 50.0)]
    assert collect_rows(cohort_retention(events_df, 8, 30)) == [
        (date(2024, 1, 1), 4, 1, 25.0)
    ]


def test_scans_prune_unused_columns(spark, small_dir):
    retention_plan = get_explain_output(cohort_retention_7d(spark, small_dir))
    assert (
        "ReadSchema: struct<user_id:bigint,event_time:timestamp_ntz>" in retention_plan
    )
    assert "Join" not in retention_plan
    inactive_plan = get_explain_output(inactive_users(spark, small_dir))
    assert "email" not in inactive_plan and "Sort" not in inactive_plan


def test_loads_are_order_independent_and_idempotent(spark, events, awkward_dir, folder):
    store = EventStore(spark, folder)
    late_filter = "event_time >= '2024-01-02'"
    early_filter = "event_time < '2024-01-02'"
    for condition in (late_filter, early_filter, late_filter):
        store.load(events.filter(condition), condition)
        store.add_to_cohorts(events.filter(condition), condition)
    store.raw.create(recreate=True)
    assert_matches_sql(
        store.daily_metrics(), events_sql.DAILY_EVENT_ROLLUP, awkward_dir
    )
    assert_matches_sql(
        store.monthly_metrics(), events_sql.ROLLUP_MERGE_MONTHLY, awkward_dir
    )
    assert_matches_sql(store.retention(), events_sql.COHORT_RETENTION_7D, awkward_dir)


def test_retry_completes_partially_committed_load(
    spark, events, awkward_dir, folder, stop_before_commit
):
    store = EventStore(spark, folder)
    with stop_before_commit(store.rollup):
        store.load(events, "history")
    store.load(events, "history")
    assert store.raw.read().count() == events.count()
    assert_matches_sql(
        store.daily_metrics(), events_sql.DAILY_EVENT_ROLLUP, awkward_dir
    )


def test_raw_files_are_ordered_by_time_then_user(spark, events, folder):
    EventStore(spark, folder).load(events, "history")
    for file in Path(folder, "raw").rglob("*.parquet"):
        keys = [
            (row["event_time"], row["user_id"])
            for row in pq.read_table(file).to_pylist()
        ]
        assert keys == sorted(keys)


def test_repeated_expiry_is_noop(spark, events, folder):
    store = EventStore(spark, folder)
    store.load(events, "history")
    retained_partition = store.raw.partitions()["2024-07-31"]
    store.expire(RUN_TIME)
    versions = store.raw.version(), store.rollup.version()
    store.expire(RUN_TIME)
    assert (store.raw.version(), store.rollup.version()) == versions
    assert store.raw.partitions()["2024-07-31"] == retained_partition


@pytest.mark.parametrize("stopped_at", ["chosen", "archive", "live"])
def test_interrupted_archival_recovers_without_data_loss_or_duplicates(
    spark, events, awkward_dir, folder, stop_before_commit, stopped_at
):
    event_archive = EventArchive(spark, folder)
    event_archive.live.append(events)
    with stop_before_commit(getattr(event_archive, stopped_at)):
        event_archive.archive_inactive(TODAY)
    assert event_archive.live.read().count() == events.count()
    for _ in range(2):
        result = event_archive.archive_inactive(TODAY)
        assert_matches_sql(
            flatten_user_info(result.rows),
            events_sql.ARCHIVE_INACTIVE_USERS,
            awkward_dir,
        )
    assert read_json_report(result.facts["report"]) == {
        "date": "2024-08-01",
        "archived_users_count": 5,
        "archived_user_ids": [-65, -1, 1, 3, 2**63 - 1],
    }


def test_resumed_archival_preserves_newly_arrived_events(
    spark, frame, events, folder, stop_before_commit
):
    event_archive = EventArchive(spark, folder)
    event_archive.live.append(events)
    with stop_before_commit(event_archive.live):
        event_archive.archive_inactive(TODAY)
    new_event_df = frame(
        PROFILED_EVENT_SCHEMA, (1, "comeback", 0, datetime(2024, 7, 31), None)
    )
    event_archive.live.append(new_event_df)
    all_events_df = event_archive.archive_inactive(TODAY).rows
    assert_rows(all_events_df.drop("store"), events.union(new_event_df))
    assert collect_rows(
        all_events_df.filter("event_type = 'comeback'").select("store")
    ) == [("live",)]


@pytest.mark.parametrize("users", [0, 5_000])
def test_archive_report_part_files_form_single_json_document(
    spark, folder, setting, users
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    metadata = write_archive_report(spark.range(users).toDF("user_id"), TODAY, folder)
    assert len(list(Path(metadata["report"]).glob("part-*"))) > 1
    assert read_json_report(metadata["report"]) == {
        "date": "2024-08-01",
        "archived_users_count": users,
        "archived_user_ids": list(range(users)),
    }


def test_cohort_load_reassigns_only_users_whose_cohort_changed(spark, frame, folder):
    def load_visits(*visits):
        event_rows = [
            (user_id, "view", 0, datetime(2024, 1, day)) for user_id, day in visits
        ]
        store.add_to_cohorts(frame(EVENT_SCHEMA, *event_rows), str(visits))
        added_df = store.cohorts.read(store.cohorts.folders_added(str(visits)))
        return added_df.select(
            F.day("cohort_date"), F.day("event_date"), "user_bits", "left_bits"
        )

    store = EventStore(spark, folder)
    load_visits((0, 5), (1, 5), (640, 5))
    initial_folders = set(store.cohorts.folders())
    assert_rows(load_visits((1, 12)), [(5, 12, 2, 0)])
    reassignment_rows = [
        (3, 3, 2, 0),
        (3, 5, 2, 0),
        (3, 12, 2, 0),
        (5, 5, 0, 2),
        (5, 12, 0, 2),
    ]
    assert_rows(load_visits((1, 3)), reassignment_rows)
    load_visits((1, 1))
    assert initial_folders < set(store.cohorts.folders())
    assert_rows(
        store.retention(),
        [(date(2024, 1, 1), 1, 1, 100.0), (date(2024, 1, 5), 2, 0, 0.0)],
    )


def test_reports_raise_when_summary_is_missing_a_load(spark, events, folder):
    store = EventStore(spark, folder)
    store.load(events.limit(1), "before")
    store.create(sketches=True, cohorts=True)
    store.load(events.limit(1), "after")
    assert store.sketches.has_load("after") and store.cohorts.has_load("after")
    for report in (store.weekly_estimates, store.retention):
        with pytest.raises(IncompleteSummary, match="lacks 1 of the loads"):
            report()
