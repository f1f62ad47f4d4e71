"""Test exactly-once file ingestion with late arrivals, backlogs and interrupted jobs."""

import os
import time
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from millrace.commands import events, feeds, logins, studies
from millrace.jobs import IncompleteSummary
from millrace.jobs.archive import EventArchive
from millrace.jobs.events import EventStore
from millrace.jobs.logins import LoginStore, Outbox
from millrace.queries.inputs import TODAY

SECONDS_PER_LEAP_YEAR = 366 * 86_400


def write_event_file(path: Path, number: int) -> None:
    row = {
        "id": number,
        "user_id": number,
        "username": "u",
        "event_type": f"kind {number}",
    }
    row |= {"points_spent": 10, "event_time": datetime(2024, 7, 30)}
    pq.write_table(pa.Table.from_pylist([row]), path)


def write_product_file(path: Path, number: int) -> None:
    path.write_text(f'id,name,price,category\n{number},"two\nlines",1,c\n')


def write_sensor_reading_file(path: Path, number: int) -> None:
    path.write_text(f"2024-07-0{number} 00:00:00|s|1|1|OK|NULL\n")


@pytest.fixture
def inbox(folder):
    Path(folder, "inbox").mkdir()
    return Path(folder, "inbox")


@pytest.mark.parametrize(
    ("follow", "land", "once"),
    [
        (events.follow_events, write_event_file, "total_actions = 1"),
        (feeds.follow_products, write_product_file, "name = 'two\nlines'"),
        (studies.follow_sensors, write_sensor_reading_file, "readings = 1"),
    ],
    ids=["parquet", "csv", "text"],
)
def test_ingests_backlog_of_old_files_in_multiple_batches(
    spark, folder, inbox, follow, land, once
):
    paths = (str(inbox), f"{folder}/store", f"{folder}/progress")
    land(inbox / "new", 1)
    follow(spark, *paths)
    for number in (2, 3):
        land(inbox / f"old{number}", number)
        os.utime(
            inbox / f"old{number}", (time.time() - SECONDS_PER_LEAP_YEAR * number,) * 2
        )
    assert follow(spark, *paths, batch_bytes=1).rows.filter(once).count() == 3
    assert len(list(Path(folder, "progress", "commits").glob("[0-9]*"))) == 3


@pytest.mark.parametrize(
    ("load", "last_table", "once"),
    [
        (
            events.load_events,
            lambda *args: EventStore(*args).rollup,
            "total_actions = 1",
        ),
        (logins.add_to_outbox, lambda *args: Outbox(*args).table, "true"),
        (
            lambda spark, source, store: events.archive_users(
                spark, store, TODAY, source=source
            ),
            lambda *args: EventArchive(*args).live,
            "true",
        ),
    ],
    ids=["events", "outbox", "archive"],
)
def test_incremental_load_ingests_each_file_once_after_interruption(
    spark, folder, inbox, stop_before_commit, load, last_table, once
):
    store = f"{folder}/store"
    write_event_file(inbox / "first [1].parquet", 1)
    load(spark, str(inbox), store)
    write_event_file(inbox / "second.parquet", 2)
    with stop_before_commit(last_table(spark, store)):
        load(spark, str(inbox), store)
    write_event_file(inbox / "during the stop.parquet", 3)
    rows = load(spark, str(inbox), store).rows.filter(once).collect()
    assert sorted(row.event_type for row in rows) == ["kind 1", "kind 2", "kind 3"]


def test_daily_counts_raises_when_enabled_after_initial_load(spark, frame, folder):
    LoginStore(spark, folder).logins.add(
        LoginStore(spark, folder).logins.read(), "earlier"
    )
    with pytest.raises(IncompleteSummary):
        LoginStore(spark, folder, keep_daily_counts=True).daily_counts()
