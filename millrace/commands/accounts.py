"""Commands for the users table and its audit log."""

from datetime import date, datetime

from pyspark.sql import SparkSession

from millrace.jobs import Outcome
from millrace.jobs.accounts import AccountStore, export_daily_audit
from millrace.plans.accounts import VERSION_SCHEMA
from millrace.sources.files import BATCH_BYTES, read_parquet
from millrace.streaming import accounts as streams


def audit_changes(spark: SparkSession, source: str, store: str) -> Outcome:
    """Append a Parquet change feed to the audit log."""
    account_store = AccountStore(spark, store)
    logged_count = account_store.log_changes(
        read_parquet(spark, source, VERSION_SCHEMA)
    )
    return Outcome(account_store.audit_log(), {"versions_logged": logged_count})


def apply_changes(spark: SparkSession, source: str, store: str) -> Outcome:
    """Apply a Parquet change feed to the users table and record it in the audit log."""
    account_store = AccountStore(spark, store)
    logged_count = account_store.apply_changes(
        read_parquet(spark, source, VERSION_SCHEMA)
    )
    return Outcome(account_store.users(), {"versions_logged": logged_count})


def update_history(spark: SparkSession, source: str, store: str) -> Outcome:
    """Merge a Parquet change feed into the account history table (SCD Type 2)."""
    account_store = AccountStore(spark, store)
    written_count = account_store.update_history(
        read_parquet(spark, source, VERSION_SCHEMA)
    )
    return Outcome(account_store.history(), {"periods_written": written_count})


def follow_changes(
    spark: SparkSession,
    source: str,
    store: str,
    progress: str,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> Outcome:
    """Stream account versions from a directory of Parquet files into the audit log."""
    account_store = AccountStore(spark, store)
    streams.ingest_change_stream(
        spark, account_store, source, progress, every, batch_bytes
    )
    return Outcome(account_store.audit_log())


def export_audit(
    spark: SparkSession, store: str, day: date, folder: str, run_time: datetime
) -> Outcome:
    """Export one day of the audit log as CSV."""
    return export_daily_audit(
        AccountStore(spark, store).audit_log(), day, folder, run_time
    )
