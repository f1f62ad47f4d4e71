"""Queries over the change data capture (CDC) feed of the users table."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from millrace.jobs.accounts import AccountStore, export_daily_audit
from millrace.plans import accounts
from millrace.queries.inputs import RUN_TIME, table
from millrace.sources.workspace import create_scratch_folder
from millrace.streaming.accounts import ingest_change_stream
from millrace.streaming.replay import replay, assign_batch_by_hash

EXPORT_DAY = date(2024, 7, 15)
EARLIER_SNAPSHOT = datetime(2024, 4, 1)


def _read_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "account_versions")


def _create_store(spark: SparkSession) -> AccountStore:
    return AccountStore(spark, create_scratch_folder(spark, "accounts"))


def user_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist and return the audit log of name, email and role changes, with actor and timestamp.

    The command ``audit-changes`` does this for your own files and locations.
    """
    store = _create_store(spark)
    store.log_changes(_read_versions(spark, data_dir))
    return store.audit_log()


def stream_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the audit log from a stream that receives out-of-order versions and is restarted.

    The command ``follow-changes`` does this for your own files and locations.
    """
    store = _create_store(spark)
    ingest_stream = partial(ingest_change_stream, spark, store)
    replay(
        _read_versions(spark, data_dir),
        assign_batch_by_hash("version_id"),
        ingest_stream,
    )
    return store.audit_log()


def apply_audited_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply and log the full change feed, and return the resulting users table.

    The command ``apply-changes`` does this for your own files and locations.
    """
    store = _create_store(spark)
    store.apply_changes(_read_versions(spark, data_dir))
    return store.users()


def account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist and return the SCD Type 2 history of each account's name, email and role.

    The command ``update-history`` does this for your own files and locations.
    """
    store = _create_store(spark)
    store.update_history(_read_versions(spark, data_dir))
    return store.history()


def daily_audit_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one day of the audit log to CSV and read it back.

    The command ``export-audit`` does this for your own files and locations.
    """
    audit_log = user_change_audit(spark, data_dir)
    return export_daily_audit(
        audit_log, EXPORT_DAY, create_scratch_folder(spark, "exports"), RUN_TIME
    ).rows


def snapshot_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field-level diff between an earlier and the current snapshot of the users table."""
    return accounts.snapshot_changes(
        _read_versions(spark, data_dir), EARLIER_SNAPSHOT, RUN_TIME
    )


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each account to a connected component, linking accounts by shared email address."""
    return accounts.linked_accounts(_read_versions(spark, data_dir))
