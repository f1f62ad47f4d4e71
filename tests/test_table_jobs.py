"""Jobs that update keyed tables: incremental loads, reruns, failure recovery and reports."""

import json
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import day
from millrace.jobs.accounts import AccountStore, export_daily_audit
from millrace.jobs.documents import DocumentStore
from millrace.jobs.products import (
    ProductStore,
    write_quality_report,
    write_summary_report,
)
from millrace.jobs.retail import load_sales
from millrace.jobs.user_feed import refresh_users
from millrace.plans.accounts import VERSION_SCHEMA
from millrace.plans.products import PRODUCT_SCHEMA, build_products_from_feed
from millrace.plans.user_feed import parse_records
from millrace.queries import accounts_sql, feeds_sql, retail_sql
from millrace.queries.inputs import RUN_TIME, read_json_feed, table, read_text_feed
from millrace.queries.retail import retail_repair_fixpoint
from millrace.sources.keyed import open_table
from millrace.sources.tables import Table
from tests import brute_force
from tests.compare import assert_matches_sql, assert_rows, collect_rows, run_sql


def read_output_lines(path):
    part_files = sorted(Path(path).glob("part-*"))
    return "".join(part.read_text(encoding="utf-8") for part in part_files).splitlines()


def test_users_and_audit_log_are_consistent_after_retry(
    spark, awkward_dir, folder, stop_before_commit
):
    store = AccountStore(spark, folder)
    versions = table(spark, awkward_dir, "account_versions")
    store.apply_changes(versions.filter("version_id % 2 = 1"))
    with stop_before_commit(store.latest):
        store.apply_changes(versions.filter("version_id % 2 = 0"))
    assert store.apply_changes(versions.filter("version_id % 2 = 0")) == 0
    assert_matches_sql(store.users(), accounts_sql.APPLY_AUDITED_UPDATES, awkward_dir)
    assert store.log_changes(versions) == 0
    store.trail.compact()
    assert_matches_sql(store.audit_log(), accounts_sql.USER_CHANGE_AUDIT, awkward_dir)


def test_in_order_versions_skip_reading_existing_trail(
    spark, awkward_dir, folder, monkeypatch
):
    store = AccountStore(spark, folder)
    versions = table(spark, awkward_dir, "account_versions")
    store.log_changes(versions.filter("version_id <= 6"))
    existing_folders = set(store.trail.folders())
    original_read = store.trail.read
    folders_read = []

    def spy_read(folders=tuple(existing_folders)):
        folders_read.extend(folders)
        return original_read(folders)

    with monkeypatch.context() as patch:
        patch.setattr(store.trail, "read", spy_read)
        store.log_changes(versions.filter("version_id > 6"))
    assert existing_folders.isdisjoint(folders_read)
    assert_matches_sql(store.audit_log(), accounts_sql.USER_CHANGE_AUDIT, awkward_dir)


def test_late_versions_shorten_and_retract_validity_periods(spark, frame, folder):
    def make_versions(*changes):
        rows = [
            (n, 1, op, name, None, "", "app", datetime(2024, 1, n))
            for n, op, name in changes
        ]
        return frame(VERSION_SCHEMA, *rows)

    store = AccountStore(spark, folder)
    store.update_history(
        make_versions((1, "INSERT", "a"), (4, "UPDATE", "b"), (6, "DELETE", None))
    )
    late_versions = make_versions(
        (2, "UPDATE", "a"), (3, "UPDATE", "b"), (7, "UPDATE", None)
    )
    assert [
        store.update_history(late_versions),
        store.update_history(late_versions),
    ] == [4, 0]
    periods = store.history().select(
        "version_id", "name", day("valid_from"), day("valid_to")
    )
    assert_rows(periods, [(1, "a", 1, 3), (3, "b", 3, 6), (7, None, 7, None)])


def test_audit_export_has_header_and_timestamped_name(spark, awkward_dir, folder):
    store = AccountStore(spark, folder)
    store.log_changes(table(spark, awkward_dir, "account_versions"))
    run_time = datetime(2024, 8, 2, 3, 4, 5)
    path = export_daily_audit(
        store.audit_log(), date(2024, 8, 1), folder, run_time
    ).facts["export"]
    assert path.endswith("/users_audit_export_2024-08-02_0304")
    assert read_output_lines(path)[:2] == [
        "user_id,field_changed,old_value,new_value,changed_by,changed_at",
        "-7,name,Accent,accent,app,2024-08-01 00:00:00.000000",
    ]


def test_incremental_refreshes_match_full_refresh(
    spark, awkward_dir, folder, stop_before_commit
):
    store = ProductStore(spark, folder)
    feed = table(spark, awkward_dir, "product_feed")
    assert store.refresh(feed, date(2024, 7, 3)).rows.count() == 1
    with stop_before_commit(store.tiered):
        store.refresh(feed, date(2024, 7, 5))
    result = store.refresh(feed, date(2024, 7, 6))
    assert_matches_sql(result.rows, feeds_sql.PRODUCT_TIER_REFRESH, awkward_dir)
    assert (result.facts["rows_loaded"], result.facts["files_refused"]) == (10, 5)
    assert store.load(feed).rows.filter("category IS NULL").count() == 0


def test_product_reports(spark, awkward_dir, folder):
    products = build_products_from_feed(table(spark, awkward_dir, "product_feed"))
    summary_path = write_summary_report(products, folder, RUN_TIME).facts["report"]
    assert summary_path.endswith("/products_report_20240801_000000")
    assert read_output_lines(summary_path)[1:] == [
        "Run time: 2024-08-01 00:00:00",
        "Total products: 8",
        "Mean price: 2206.67",
        "",
        "Products per category:",
        "-  : 1",
        "- Art: 1",
        "- Lamps: 4",
        "- Unknown: 2",
    ]
    quality_lines = read_output_lines(
        write_quality_report(products, folder, RUN_TIME).facts["report"]
    )
    assert quality_lines[2].endswith(": 5") and len(quality_lines) == 10
    assert "- id: 7, name: Newest, price: missing, category: not given" in quality_lines


def test_product_reports_with_empty_input(frame, folder):
    empty_df = frame(PRODUCT_SCHEMA)
    summary_lines = read_output_lines(
        write_summary_report(empty_df, folder, RUN_TIME).facts["report"]
    )
    assert summary_lines[2:4] == ["Total products: 0", "Mean price: 0.00"]
    quality_lines = read_output_lines(
        write_quality_report(empty_df, folder, RUN_TIME).facts["report"]
    )
    assert quality_lines[-1].startswith("Nothing is wrong")


def test_user_files_upsert_into_existing_table(
    spark, awkward_dir, folder, stop_before_commit
):
    records = parse_records(read_text_feed(spark, awkward_dir, "users_csv"))
    first_run = refresh_users(records.filter("landed_on < '2024-07-09'"), folder)
    assert first_run.facts == {"rows_loaded": 1, "rows_skipped": 0, "files_refused": 1}
    users = open_table(spark, f"{folder}/users")
    with stop_before_commit(users):
        refresh_users(records, folder)
    assert_rows(users.current(), first_run.rows)
    second_run = refresh_users(records.filter("landed_on = '2024-07-09'"), folder)
    assert second_run.facts == {"rows_loaded": 3, "rows_skipped": 3, "files_refused": 0}
    assert_rows(
        second_run.rows,
        [
            (0, 'Ann, "A"', 30, "", datetime(2024, 7, 9)),
            (1, "Second", None, None, datetime(2024, 7, 2)),
        ],
    )


def test_document_reload_maintenance_and_sparse_export(spark, awkward_dir, folder):
    store = DocumentStore(spark, folder)
    docs = read_json_feed(spark, awkward_dir, "drinks")
    store.load(docs)
    assert store.load(docs).facts == {"documents": 8, "unreadable": 1}
    result = store.maintain("Quorvel Night Stout", 2.99, 100)
    assert result.facts == {"documents": 7, "deleted": 1}
    assert collect_rows(result.reports["repriced"].select("price", "available")) == [
        (2.99, False)
    ]
    exported = [json.loads(line) for line in read_output_lines(store.export())]
    assert {"doc_id", "stock"} in [set(document) for document in exported]
    assert {"sommelier": 4.5} in [document.get("rating") for document in exported]


def test_every_document_is_loaded_or_quarantined(spark, frame, folder):
    rating_by_body = {
        '{"rating": {"sommelier": 4.9, "x": 1, "x": 2}}': 4.9,
        '{"rating": {"sommelier": 1, "sommelier": 2}, "name": {"a": 1, "a": 2}}': 2.0,
        '{"rating": {"sommelier": 1}, "rating": {"sommelier": 3}, "tags": [{"a": 1, "a": 1}]}': 3.0,
    }
    invalid_bodies = ['{"rating": {"x": 1, "x": }}', "[]", None]
    docs = frame(
        "doc_id long, body string", *enumerate([*rating_by_body, *invalid_bodies])
    )
    result = DocumentStore(spark, folder).load(docs)
    assert_rows(
        result.rows.select("doc_id", "rating.sommelier"),
        enumerate(rating_by_body.values()),
    )
    assert_rows(
        result.reports["unreadable"], enumerate(invalid_bodies, len(rating_by_body))
    )


def test_incomplete_sales_are_quarantined_raw_or_fail_strict_load(
    spark, awkward_dir, folder
):
    raw_df = table(spark, awkward_dir, "retail_transactions")
    result = load_sales(raw_df, folder)
    assert_rows(
        result.reports["quarantine"].select(
            "transaction_id", "transaction_date", "lacking"
        ),
        [
            ("T1", "2024-02-30", ["transaction_date"]),
            ("null", "2024-07-07", ["transaction_id"]),
        ],
    )
    with pytest.raises(Exception, match="Required column"):
        load_sales(raw_df, folder, strict=True)
    assert_rows(Table.open(spark, f"{folder}/sales").read(), result.rows)


def test_repair_to_fixpoint(spark, data_dir):
    columns, typed_rows = run_sql(retail_sql.RETAIL_TYPED_LOAD, data_dir)
    repaired = retail_repair_fixpoint(spark, data_dir)
    assert_rows(
        repaired,
        brute_force.repair_to_fixpoint([dict(zip(columns, r)) for r in typed_rows]),
    )
    single_pass_sql = f"SELECT {', '.join(columns)} FROM ({retail_sql.RETAIL_REPAIR})"
    first_pass_df = repaired.filter("completed_in_round <= 1").drop(
        "completed_in_round"
    )
    assert_matches_sql(first_pass_df, single_pass_sql, data_dir)
