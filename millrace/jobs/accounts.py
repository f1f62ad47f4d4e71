"""Maintain the users table and its audit log from the change feed."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, isnull, lit, struct

from millrace.jobs import Outcome
from millrace.operators.joins import filter_by_keys
from millrace.plans import accounts
from millrace.sources.files import read_csv_typed, write_csv
from millrace.sources.keyed import KeyedTable
from millrace.sources.ledger import sync_derived_table
from millrace.sources.tables import IncrementalTable
from millrace.sources.workspace import materialize


class AccountStore:
    """Account tables that depend only on the set of versions seen, not on order or duplicates.

    The feed can therefore be applied in any number of runs, and rerunning recovers a failed run.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.trail = IncrementalTable(
            spark,
            f"{path}/audit",
            accounts.AUDIT_TRAIL_SCHEMA,
            accounts.merge_audit_trail,
            sort_by=["changed_at"],
        )
        self.latest = IncrementalTable(
            spark, f"{path}/users", accounts.VERSION_SCHEMA, accounts.latest_versions
        )
        self.heads = IncrementalTable(
            spark,
            f"{path}/heads",
            accounts.AUDIT_TRAIL_SCHEMA,
            accounts.latest_audit_trail_rows,
        )
        self.periods = KeyedTable(
            spark,
            f"{path}/history",
            f"{accounts.PERIOD_SCHEMA}, run_no bigint, withdrawn boolean",
            keys=["user_id", "version_id"],
            order=["run_no"],
            deleted="withdrawn",
        )

    def log_changes(self, versions: DataFrame) -> int:
        """Append versions to the audit log and return the number of new or corrected rows.

        An in-order version needs only its account's latest audit row. The full audit trail is read
        only for accounts with late-arriving or duplicate versions.
        """
        self.trail.create()
        self._update_heads()
        stored = self.heads.read()
        if self.heads.folders():
            late = materialize(
                accounts.accounts_with_late_versions(stored, versions), "late"
            )
            if not late.isEmpty():
                stored = stored.unionByName(
                    filter_by_keys(self.trail.read(), late, ["user_id"])
                )
        num_logged = self.trail.add(
            accounts.build_audit_trail_updates(stored, versions)
        )
        self._update_heads()
        return num_logged

    def update_history(self, versions: DataFrame) -> int:
        """Log versions, then upsert new or changed validity periods and tombstone obsolete ones."""

        def upsert_periods(batch: DataFrame, load_id: str) -> int:
            keys = materialize(batch.select("user_id").distinct(), "touched")
            trail = accounts.merge_audit_trail(
                filter_by_keys(self.trail.read(), keys, ["user_id"])
            )
            trail = materialize(trail.select(*accounts.VERSION_COLUMNS), "versions")
            periods = accounts.validity_periods(trail)
            new_periods, old_periods = (
                df.select("version_id", struct(*periods.columns).alias(name))
                for name, df in (("new", periods), ("old", self.periods.current(keys)))
            )
            changes = new_periods.join(old_periods, "version_id", "full").filter(
                "NOT new <=> old"
            )
            updates = changes.withColumn("period", coalesce("new", "old")).select(
                "period.*",
                lit(self.periods.version()).alias("run_no"),
                isnull("new").alias("withdrawn"),
            )
            return self.periods.add(updates, load_id)

        self.periods.create()
        self.log_changes(versions)
        return sync_derived_table(self.periods, self.trail, upsert_periods)

    def apply_changes(self, versions: DataFrame) -> int:
        """Upsert versions into the users table, logging each change before it becomes visible."""
        self.latest.create()
        num_logged = self.log_changes(versions)
        self.latest.add(accounts.latest_versions(versions))
        return num_logged

    def audit_log(self) -> DataFrame:
        """Return one row per update and changed field."""
        return accounts.audit_entries(self.trail.merged())

    def history(self) -> DataFrame:
        """Return the SCD Type 2 history of each account's name, email and role."""
        return self.periods.current()

    def users(self) -> DataFrame:
        """Return the users that currently exist."""
        return accounts.current_users(self.latest.merged())

    def _update_heads(self) -> None:
        def add_latest_rows(batch: DataFrame, load_id: str) -> int:
            return self.heads.add(accounts.latest_audit_trail_rows(batch), load_id)

        sync_derived_table(self.heads, self.trail, add_latest_rows)


def export_daily_audit(
    entries: DataFrame, day: date, folder: str, run_time: datetime
) -> Outcome:
    """Export one day of the audit log as CSV, named by run time to the minute, and read it back."""
    daily_entries = accounts.audit_entries_for_day(entries, day)
    name = f"users_audit_export_{run_time:%Y-%m-%d_%H%M}"
    path = write_csv(daily_entries, f"{folder}/{name}", header_if_empty=True)
    schema = daily_entries.schema.toNullable().toDDL()
    exported = read_csv_typed(
        daily_entries.sparkSession, path, schema, strict=True, multiline=True
    )
    return Outcome(exported, {"export": path})
