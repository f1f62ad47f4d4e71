"""End-to-end tests for every CLI command, using raw input files where supported."""

import csv
import json
import os
import re
import subprocess
import sys
from datetime import datetime
from itertools import count
from pathlib import Path

import pytest

from millrace import cli
from millrace.plans import products, titles
from millrace.queries import (
    accounts_sql,
    documents_sql,
    events_sql,
    feeds_sql,
    finance_sql,
    logins_sql,
    logs_sql,
    retail_sql,
    sessions_sql,
    titles_sql,
    word_lists_sql,
)
from millrace.queries.inputs import table
from millrace.sources.files import write_avro
from millrace.sources.keyed import open_table
from tests.brute_force import read_table
from tests.compare import assert_matches_sql, assert_rows, collect_rows

NOW = "2024-08-01"


@pytest.fixture
def run(spark, folder):
    """Run a command with keyword options, and return the rows that it wrote to --output."""
    output_ids = count()

    def run_command(command, **options):
        output_path = f"{folder}/output-{next(output_ids)}"
        arguments = [command, "--output", output_path, "--show", "0"]
        for name, value in options.items():
            arguments += [
                f"--{name.replace('_', '-')}",
                *([] if value is True else [str(value)]),
            ]
        cli.main(arguments, spark)
        return spark.read.parquet(output_path)

    return run_command


@pytest.fixture
def check(awkward_dir):
    return lambda df, sql: assert_matches_sql(df, sql, awkward_dir)


@pytest.fixture
def store(folder):
    return f"{folder}/store"


@pytest.fixture
def inbox(folder):
    path = Path(folder, "inbox")
    path.mkdir()
    return path


@pytest.fixture
def text_files(awkward_dir, inbox):
    """Recreate a feed's raw files from ``text_lines``, by default in one folder per landing date."""

    def write_feed_files(feed, dated=True):
        for row in read_table(awkward_dir, "text_lines"):
            if row["feed"] == feed:
                path = (
                    inbox / (str(row["landed_on"]) if dated else "") / row["file_name"]
                )
                path.parent.mkdir(exist_ok=True)
                with path.open("a", encoding="utf-8") as file:
                    file.write(row["line"].replace("\r", " ") + "\n")
        return inbox

    return write_feed_files


def write_csv(path, rows, columns, header=None):
    with open(path, "w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file).writerows(
            [header or columns, *[[row[column] for column in columns] for row in rows]]
        )
    return path


def write_json_lines(awkward_dir, feed, path):
    json_lines = [
        row["body"]
        for row in read_table(awkward_dir, "json_docs")
        if row["feed"] == feed
    ]
    path.write_text("\n".join(json_lines), encoding="utf-8")
    return path


def test_help_lists_all_commands_without_spark():
    project_root = Path(cli.__file__).parents[1]
    help_text = subprocess.check_output(
        [sys.executable, "-m", "millrace", "-h"], cwd=project_root, text=True
    )
    assert all(name.replace("_", "-") in help_text for name in cli.COMMANDS)


def test_event_commands(run, check, awkward_dir, store):
    source = f"{awkward_dir}/user_events.parquet"
    run("load-events", source=source, store=store, sketches=True, cohorts=True)
    check(run("load-events", source=source, store=store), events_sql.DAILY_EVENT_ROLLUP)
    check(
        run("event-metrics", store=store, period="month"),
        events_sql.ROLLUP_MERGE_MONTHLY,
    )
    assert "approx_users" in run("event-metrics", store=store, period="week").columns
    for location in (source, store):
        check(run("retention", source=location), events_sql.COHORT_RETENTION_7D)
    check(run("expire-events", store=store, as_of=NOW), events_sql.EVENT_STORE_EXPIRY)
    check(
        run("retention", source=store, from_sets=True), events_sql.COHORT_RETENTION_7D
    )
    assert "event_date=2024-01-01" in str(
        collect_rows(run("retired-folders", table=f"{store}/raw"))
    )


def test_archive_command(run, check, awkward_dir, store):
    all_events_df = run(
        "archive-users",
        store=store,
        as_of=NOW,
        source=f"{awkward_dir}/user_events.parquet",
    )
    check(
        all_events_df.select("*", "user_info.*").drop("user_info"),
        events_sql.ARCHIVE_INACTIVE_USERS,
    )


@pytest.mark.parametrize(
    ("command", "name", "sql"),
    [
        ("follow-events", "user_events", events_sql.DAILY_EVENT_ROLLUP),
        ("follow-changes", "account_versions", accounts_sql.USER_CHANGE_AUDIT),
    ],
    ids=["events", "changes"],
)
def test_streams_from_parquet_directory(
    run, check, awkward_dir, inbox, store, command, name, sql
):
    os.link(f"{awkward_dir}/{name}.parquet", inbox / "first.parquet")
    check(run(command, source=inbox, store=store, progress=f"{store}/progress"), sql)


def test_streaming_store_supports_cohort_retention_and_expiry(
    run, check, awkward_dir, inbox, store
):
    os.link(f"{awkward_dir}/user_events.parquet", inbox / "first.parquet")
    stream_options = {"source": inbox, "store": store, "progress": f"{store}/progress"}
    run("follow-events", **stream_options)
    check(run("retention", source=store), events_sql.COHORT_RETENTION_7D)
    check(
        run("maintain-events", **stream_options, as_of=NOW),
        events_sql.STREAM_EVENT_STORE,
    )


def test_login_commands(run, check, awkward_dir, store):
    outbox_options = {"outbox": f"{store}/outbox"}
    topic_options = {"topic": f"{store}/topic"}
    consumer_options = {
        "store": store,
        "progress": f"{store}/progress",
        **topic_options,
    }
    run("add-to-outbox", source=f"{awkward_dir}/login_outbox.parquet", **outbox_options)
    assert (
        run("publish-outbox", **outbox_options, **topic_options)
        .filter("NOT sent_to_kafka")
        .isEmpty()
    )
    check(run("follow-logins", **consumer_options), logins_sql.OUTBOX_TO_LOGIN_TABLE)
    check(
        run("transfer-logins", **outbox_options, **consumer_options),
        logins_sql.OUTBOX_TO_LOGIN_TABLE,
    )
    findings_df = (
        run("check-deliveries", **outbox_options, **topic_options)
        .groupBy("finding")
        .count()
    )
    assert dict(collect_rows(findings_df)) == {"ok": 4, "lost": 6, "stuck": 2}


def test_account_commands(run, check, awkward_dir, store):
    feed_options = {"source": f"{awkward_dir}/account_versions.parquet", "store": store}
    check(run("audit-changes", **feed_options), accounts_sql.USER_CHANGE_AUDIT)
    check(run("apply-changes", **feed_options), accounts_sql.APPLY_AUDITED_UPDATES)
    run("update-history", **feed_options)
    check(run("compact-table", table=f"{store}/history"), accounts_sql.ACCOUNT_HISTORY)
    exported_df = run(
        "export-audit", store=store, day="2024-07-15", folder=f"{store}/exports"
    )
    check(exported_df, accounts_sql.DAILY_AUDIT_EXPORT)


def test_product_commands(run, check, awkward_dir, inbox, store):
    feed_rows = read_table(awkward_dir, "product_feed")
    for load_date, file_name in {
        (row["load_date"], row["file_name"]) for row in feed_rows
    }:
        rows = [
            row
            for row in feed_rows
            if (row["load_date"], row["file_name"]) == (load_date, file_name)
        ]
        write_csv(inbox / f"{load_date}_{file_name}", rows, products.FILE_COLUMNS)
    with pytest.raises(FileNotFoundError):
        run("load-products", source=inbox / "absent.csv", store=store)
    check(run("load-products", source=inbox, store=store), feeds_sql.PRODUCT_FEED_LOAD)
    check(
        run("report-quality", store=store, folder=store),
        feeds_sql.PRODUCT_QUALITY_REPORT,
    )
    check(
        run("refresh-products", source=inbox, store=store),
        feeds_sql.PRODUCT_TIER_REFRESH,
    )
    check(
        run("report-products", store=store, folder=store),
        feeds_sql.PRODUCT_SUMMARY_REPORT,
    )
    streamed_df = run(
        "follow-products", source=inbox, store=f"{store}2", progress=f"{store}/progress"
    )
    check(streamed_df, feeds_sql.PRODUCT_FEED_LOAD)


def test_user_command(run, check, text_files, store):
    check(
        run("load-users", source=text_files("users_csv"), store=store),
        feeds_sql.USER_FEED_LOAD,
    )


def test_daily_multiline_csv_load_is_independent_of_arrival_order(
    spark, run, inbox, store
):
    files = {
        "2024-07-09_b.csv": ('1,"Lamp,\n""tall""",5000,', '1,"Ann\nLee",30,Rome'),
        "2024-07-09_a.csv": (
            "1,Same day,1,Old\n2,Pen,1,Office",
            "1,Same day,1,X\n2,Bo,,",
        ),
        "2024-07-02_z.csv": ("1,Earlier,1,Old", "1,Earlier,40,Old"),
    }

    def run_daily_feeds(file_names, folder, store_path):
        for feed, (index, header) in {
            "p": (0, "price,category"),
            "u": (1, "age,city"),
        }.items():
            (inbox / folder / feed).mkdir(parents=True)
            for name in file_names:
                (inbox / folder / feed / name).write_text(
                    f"id,name,{header}\n{files[name][index]}"
                )
        feed_paths = {"products": inbox / folder / "p", "users": inbox / folder / "u"}
        return run(
            "run-daily-feeds",
            **feed_paths,
            store=store_path,
            folder=store_path,
            run_date=NOW,
        )

    july_2 = datetime(2024, 7, 2)
    july_9 = datetime(2024, 7, 9)
    expected = [
        ("products", 1, 'Lamp,\n"tall"', 5000, "Unknown", "Medium", None, None, july_2),
        ("products", 2, "Pen", 1, "Office", "Budget", None, None, july_9),
        ("users", 1, "Ann\nLee", None, None, None, 30, "Rome", july_2),
        ("users", 2, "Bo", None, None, None, None, None, july_9),
    ]
    assert_rows(run_daily_feeds(files, "all", f"{store}-once"), expected)
    *newer_files, oldest_file = files
    for run_index, name in enumerate(newer_files):
        run_daily_feeds([name], f"run{run_index}", store)
    tables = [
        open_table(spark, f"{store}/{name}") for name in ("users", "tiered", "products")
    ]
    versions = [target_table.version() for target_table in tables]
    assert_rows(run_daily_feeds([oldest_file], "late", store), expected)
    for target_table, previous_version in zip(tables, versions):
        assert (
            target_table.read(target_table.folders_since(previous_version)).count() == 1
        )


def test_document_commands(run, check, awkward_dir, inbox, store):
    source = write_json_lines(awkward_dir, "drinks", inbox / "drinks.json")
    loaded_df = run("load-documents", source=source, store=store)
    expected_sql = (
        f"SELECT * EXCLUDE (doc_id) FROM ({documents_sql.DOCUMENT_COLLECTION_LOAD})"
    )
    check(loaded_df.drop("doc_id"), expected_sql)
    source.write_text(
        json.dumps([{"name": "A", "price": 1}, {"available": False}], indent=2)
    )
    run("load-documents", source=source, store=store, arrays=True)
    updated_df = run("maintain-documents", store=store, name="A", price=2.5)
    assert collect_rows(updated_df.select("name", "price", "stock")) == [
        ("A", 2.5, 100)
    ]


def test_crawl_commands(run, awkward_dir, store):
    pages_path = f"{awkward_dir}/shop_pages.parquet"
    exported_df = run(
        "export-categories",
        pages=pages_path,
        shop_url="https://s.example/",
        folder=store,
    )
    assert ("https://s.example/catalog/products/3",) in collect_rows(
        exported_df.select("product_url")
    )
    assert ("absent",) in collect_rows(
        run("list-refetches", pages=pages_path).select("target")
    )
    assert run("pages-to-products", pages=pages_path, store=store).count() == 3


def test_sales_analysis(run, check, awkward_dir, inbox, store):
    sales = read_table(awkward_dir, "retail_transactions")
    headers = [name.replace("_", " ").title().replace("Id", "ID") for name in sales[0]]
    write_csv(inbox / "sales.csv", sales, list(sales[0]), headers)
    check(run("load-sales", source=inbox, store=store), retail_sql.RETAIL_TYPED_LOAD)
    check(run("study-sales", source=inbox, store=store), retail_sql.RETAIL_REPAIR)
    impact_df = run("show-table", table=f"{store}/reports/cleaning_impact")
    check(impact_df, retail_sql.RETAIL_CLEANING_IMPACT)


def test_session_and_activity_analyses(spark, run, check, awkward_dir, inbox, store):
    log_path = write_avro(table(spark, awkward_dir, "session_log"), f"{inbox}/log")
    run("study-sessions", source=log_path, store=store)
    check(
        run("show-table", table=f"{store}/reports/overview"),
        sessions_sql.SESSION_OVERVIEW,
    )
    run("study-activity", source=f"{awkward_dir}/user_activity.parquet", store=store)
    totals_df = run("show-table", table=f"{store}/reports/user_totals")
    check(totals_df, sessions_sql.ACTIVITY_USER_TOTALS)


def test_title_analysis(run, check, awkward_dir, inbox, store):
    rows = read_table(awkward_dir, "film_titles")
    write_csv(inbox / "titles.csv", rows, titles.FILE_COLUMNS, list("abcdefgh"))
    check(
        run("study-titles", source=inbox, store=store), titles_sql.TITLE_CATALOG_CLEAN
    )


def test_multiline_title_is_reported_as_malformed_unless_multiline_is_enabled(
    run, inbox, store
):
    (inbox / "titles.csv").write_text(
        'a,b,c,d,e,f,g,h\n"Two\nlines",tv,Drama,2001,t1,5,9,US\n'
    )
    assert run("study-titles", source=inbox, store=store).isEmpty()
    assert run("show-table", table=f"{store}/reports/broken_records").count() == 2
    multiline_df = run("study-titles", source=inbox, store=store, multiline=True)
    assert collect_rows(multiline_df.select("title")) == [("Two\nlines",)]


def test_character_analysis(run, check, awkward_dir, inbox, store):
    source, species, organizations = (
        write_json_lines(awkward_dir, feed, inbox / f"{feed}.json")
        for feed in ("characters", "species", "organizations")
    )
    input_paths = {"source": source, "species": species, "organizations": organizations}
    run("study-characters", **input_paths, store=store, only="Guild")
    summary_df = run("show-table", table=f"{store}/reports/classifications")
    check(summary_df, documents_sql.CLASSIFICATION_SUMMARY)


@pytest.mark.parametrize(
    ("command", "feed", "report", "sql"),
    [
        (
            "study-finance",
            "finance_csv",
            "reports/profit_bands",
            finance_sql.FINANCE_PROFIT_BANDS,
        ),
        ("study-sensors", "sensor", "reports/health", logs_sql.SENSOR_HEALTH_REPORT),
        (
            "study-access-log",
            "access",
            "reports/traffic",
            logs_sql.ACCESS_TRAFFIC_SUMMARY,
        ),
        ("study-passwords", "passwords", "profile", word_lists_sql.PASSWORD_PROFILE),
        (
            "study-dictionary",
            "dictionary",
            "lengths",
            word_lists_sql.DICTIONARY_LENGTH_PROFILE,
        ),
    ],
    ids=["finance", "sensors", "access", "passwords", "dictionary"],
)
def test_text_file_analyses(run, check, text_files, store, command, feed, report, sql):
    run(command, source=text_files(feed), store=store)
    check(run("show-table", table=f"{store}/{report}"), sql)


def test_streams_sensor_files(run, check, text_files, store):
    source = text_files("sensor", dated=False)
    health_df = run(
        "follow-sensors", source=source, store=store, progress=f"{store}/progress"
    )
    check(health_df, logs_sql.STREAM_SENSOR_DAILY_HEALTH)
