"""Streaming results match batch results even when each micro-batch fails once and is replayed."""

import json
from functools import partial

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when

from millrace.jobs.accounts import AccountStore
from millrace.jobs.events import EventStore
from millrace.jobs.logins import LoginStore, Outbox
from millrace.jobs.products import ProductStore
from millrace.queries import accounts_sql, events_sql, feeds_sql, logins_sql, logs_sql
from millrace.queries.inputs import read_json_feed, table, read_text_feed
from millrace.queries.logins import outbox_publish
from millrace.sources.topics import FolderTopic
from millrace.streaming.accounts import ingest_change_stream
from millrace.streaming.events import ingest_event_stream
from millrace.streaming.logins import ingest_login_stream, transfer_logins
from millrace.streaming.products import ingest_product_feed_stream
from millrace.streaming.replay import (
    assign_batch_by_range,
    replay,
    assign_batch_by_hash,
)
from millrace.streaming.sensors import SensorStore, ingest_sensor_log_stream
from tests.compare import assert_matches_sql, assert_rows, collect_rows


@pytest.fixture
def with_stops(spark, monkeypatch):
    """Build consumers that fail between writing a batch and checkpointing it, then restart."""

    def make_consumer(ingest_stream, store, method_name):
        original_write = getattr(store, method_name)

        def write_then_fail(*args):
            original_write(*args)
            raise RuntimeError("simulated stop")

        def consume(source, checkpoint_dir):
            with monkeypatch.context() as patch, pytest.raises(
                Exception, match="simulated stop"
            ):
                patch.setattr(store, method_name, write_then_fail)
                ingest_stream(spark, store, source, checkpoint_dir)
            ingest_stream(spark, store, source, checkpoint_dir)

        return consume

    return make_consumer


def test_event_rollup(spark, awkward_dir, folder, with_stops):
    store, totals = EventStore(spark, folder), []
    consume = with_stops(ingest_event_stream, store, "load")

    def consume_and_record_total(source, checkpoint_dir):
        consume(source, checkpoint_dir)
        totals.append(store.daily_metrics().agg(F.sum("total_actions")).first()[0])

    newest_first = (col("event_time") < "2024-01-01 12:00:00").cast("int")
    replay(
        table(spark, awkward_dir, "user_events"), newest_first, consume_and_record_total
    )
    assert totals == [18, 20] and store.raw.read().count() == 20
    assert_matches_sql(
        store.daily_metrics(), events_sql.DAILY_EVENT_ROLLUP, awkward_dir
    )


def test_new_stream_is_not_treated_as_replay(spark, awkward_dir, folder):
    store = EventStore(spark, folder)
    events = table(spark, awkward_dir, "user_events")
    for predicate in ("user_id > 1", "user_id <= 1"):
        replay(
            events.filter(predicate), lit(0), partial(ingest_event_stream, spark, store)
        )
    assert_matches_sql(
        store.daily_metrics(), events_sql.DAILY_EVENT_ROLLUP, awkward_dir
    )


def test_login_ingestion(spark, awkward_dir, folder, stop_before_commit, with_stops):
    store = LoginStore(spark, folder, keep_daily_counts=True)
    messages = read_json_feed(spark, awkward_dir, "login_topic")

    def consume(source, checkpoint_dir):
        with stop_before_commit(store.daily):
            ingest_login_stream(spark, store, source, checkpoint_dir)
        with_stops(ingest_login_stream, store, "ingest")(source, checkpoint_dir)

    replay(messages, assign_batch_by_range(messages, "doc_id", batches=2), consume)
    assert_matches_sql(store.logins.read(), logins_sql.STREAM_LOGIN_INGEST, awkward_dir)
    assert_matches_sql(
        store.daily_counts(), logins_sql.STREAM_LOGIN_DAILY_COUNTS, awkward_dir
    )
    assert_matches_sql(
        store.quarantine.read(), logins_sql.LOGIN_QUARANTINE, awkward_dir
    )


def test_late_versions_correct_audit_log(spark, awkward_dir, folder, with_stops):
    store = AccountStore(spark, folder)
    is_late = col("version_id").isin(3, 7, 11).cast("int")
    versions = table(spark, awkward_dir, "account_versions")
    replay(versions, is_late, with_stops(ingest_change_stream, store, "log_changes"))
    assert_matches_sql(store.audit_log(), accounts_sql.USER_CHANGE_AUDIT, awkward_dir)


def test_late_product_file_does_not_overwrite_newer_rows(
    spark, awkward_dir, folder, with_stops
):
    store = ProductStore(spark, folder)
    is_late = (col("load_date") < "2024-07-05").cast("int")
    feed = table(spark, awkward_dir, "product_feed")
    replay(feed, is_late, with_stops(ingest_product_feed_stream, store, "load"))
    assert_matches_sql(store.products(), feeds_sql.PRODUCT_FEED_LOAD, awkward_dir)
    assert_matches_sql(
        store.refused.merged(), feeds_sql.PRODUCT_REFUSED_FILES, awkward_dir
    )


def test_sensor_health(spark, awkward_dir, folder, with_stops):
    store = SensorStore(spark, folder)
    lines = read_text_feed(spark, awkward_dir, "sensor")
    replay(
        lines,
        assign_batch_by_hash("line_id", batches=2),
        with_stops(ingest_sensor_log_stream, store, "ingest"),
    )
    assert_matches_sql(
        store.daily_health(), logs_sql.STREAM_SENSOR_DAILY_HEALTH, awkward_dir
    )
    assert_matches_sql(
        store.quarantine.read(), logs_sql.SENSOR_REJECTED_LINES, awkward_dir
    )


def test_published_payloads_match_outbox_rows(spark, data_dir):
    sql = """
        SELECT id, username AS msg_user, event_type AS msg_event,
            epoch_us(event_time) / 1000000 AS msg_timestamp
        FROM login_outbox WHERE NOT sent_to_kafka
    """
    published = outbox_publish(spark, data_dir)
    assert_matches_sql(published.drop("message"), sql, data_dir)
    for row_id, message, user, event, epoch_seconds in collect_rows(published):
        expected = {
            "id": row_id,
            "user": user,
            "event": event,
            "timestamp": epoch_seconds,
        }
        assert json.loads(message) == expected


def test_failure_between_publish_and_mark_sent_ingests_logins_exactly_once(
    spark, awkward_dir, folder, stop_before_commit
):
    outbox = Outbox(spark, f"{folder}/outbox")
    store = LoginStore(spark, folder)
    outbox_df = table(spark, awkward_dir, "login_outbox")
    outbox.add(outbox_df)
    topic = f"{folder}/topic"
    transfer = partial(
        transfer_logins, spark, outbox, store, topic, f"{folder}/progress"
    )
    with stop_before_commit(outbox.table):
        transfer()
    assert [transfer(), transfer()] == [7, 0]
    assert FolderTopic(topic).read(spark).count() == 14
    assert_matches_sql(
        store.logins.read(), logins_sql.OUTBOX_TO_LOGIN_TABLE, awkward_dir
    )
    assert {doc_id for doc_id, _ in collect_rows(store.quarantine.read())} == {6, 8, 9}
    expected = outbox_df.withColumn(
        "sent_to_kafka", when(isnotnull("sent_to_kafka"), True)
    )
    assert_rows(outbox.table.read(), expected)
