"""The event store: raw events with short retention, and summary tables with longer retention."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, to_date

from millrace.functions.times import time_literal
from millrace.jobs import require_all_loads
from millrace.operators.rows import union_labelled
from millrace.plans import retention, rollup
from millrace.sources.ledger import FileLedger
from millrace.sources.tables import IncrementalTable, Table


class EventStore:
    """Raw events, their rollup, and optional sketch and cohort tables under one path.

    Each load is identified by a ``load_id``. Events have no unique id and duplicates are counted,
    so the ``load_id`` is the idempotency key that prevents double counting on reruns.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.raw = Table(
            spark,
            f"{path}/raw",
            f"{rollup.EVENT_SCHEMA}, event_date date",
            partition_by="event_date",
            sort_by=["event_time", "user_id"],
        )
        self.rollup = IncrementalTable(
            spark,
            f"{path}/rollup",
            rollup.STATE_SCHEMA,
            rollup.merge_rollup,
            partition_by="month_start",
            sort_by=["event_date", "event_type"],
        )
        self.sketches = IncrementalTable(
            spark, f"{path}/sketches", rollup.SKETCH_SCHEMA, rollup.merge_sketches
        )
        self.cohorts = IncrementalTable(
            spark,
            f"{path}/cohorts",
            retention.COHORT_STATE_SCHEMA,
            retention.merge_cohort_states,
            partition_by="is_day_0",
            sort_by=["user_block"],
        )
        self.ledger = FileLedger(spark, f"{path}/ledger")

    def create(
        self, recreate: bool = False, sketches: bool = False, cohorts: bool = False
    ) -> None:
        """Create any missing tables. With ``recreate``, truncate all of them.

        Once ``sketches`` or ``cohorts`` is enabled, every subsequent load updates that table.
        """
        optional_tables = ((self.sketches, sketches), (self.cohorts, cohorts))
        enabled = [
            table
            for table, requested in optional_tables
            if requested or table.version()
        ]
        for table in (self.raw, self.rollup, *enabled, self.ledger.files):
            table.create(recreate)

    def load(self, events: DataFrame, load_id: str) -> int:
        """Append events and update the summaries incrementally, without reading earlier events."""
        # Rebalance to write few files per date while still splitting skewed dates across tasks.
        dated_events = events.withColumn("event_date", to_date("event_time"))
        num_written = self.raw.append(
            dated_events.hint("rebalance", "event_date"), load_id
        )
        self.add_to_rollup(events, load_id)
        if self.sketches.version():
            self.add_to_sketches(events, load_id)
        if self.cohorts.version():
            self.add_to_cohorts(events, load_id)
        return num_written

    def add_to_rollup(self, events: DataFrame, load_id: str) -> None:
        """Add events to the exact daily aggregation state."""
        self.rollup.add(rollup.rollup_state(events), load_id)

    def add_to_sketches(self, events: DataFrame, load_id: str) -> None:
        """Add events to the approximate daily summaries."""
        self.sketches.add(rollup.daily_sketches(events), load_id)

    def add_to_cohorts(self, events: DataFrame, load_id: str) -> None:
        """Add events to the cohort user sets."""
        if not self.cohorts.has_load(load_id):
            self.cohorts.add(
                retention.cohort_changes(self.cohorts.read(), events), load_id
            )

    def daily_metrics(self) -> DataFrame:
        """Return unique users, points and actions per date and event type from the rollup only."""
        return rollup.daily_metrics(self.rollup.merged())

    def monthly_metrics(self) -> DataFrame:
        """Return metrics per month and event type, with a total row across event types."""
        return rollup.monthly_metrics(self.rollup.read())

    def weekly_estimates(self) -> DataFrame:
        """Return actions and estimated users per week and event type from the sketches only."""
        require_all_loads(self.sketches, self.rollup)
        return rollup.weekly_estimates(self.sketches.read())

    def retention(self, first_day: int = 1, last_day: int = 7) -> DataFrame:
        """Compute cohort retention from the stored user sets only."""
        require_all_loads(self.cohorts, self.rollup)
        return retention.retention_from_state(
            self.cohorts.merged(), first_day, last_day
        )

    def daily_overview(self) -> DataFrame:
        """Return daily rollup totals with the count and 7-day retention of remaining raw events."""
        raw = self.raw.read()
        raw_counts = raw.groupBy("event_date").agg(count("*").alias("raw_events"))
        cohorts = retention.cohort_retention(raw).withColumnRenamed(
            "cohort_date", "event_date"
        )
        return (
            rollup.daily_totals(self.rollup.read())
            .join(raw_counts, "event_date", "left")
            .join(cohorts, "event_date", "left")
            .fillna(0, ["raw_events", "total_users_day_0", "returned_in_7_days"])
        )

    def expire(
        self, as_of: datetime, raw_ttl_days: int = 30, rollup_ttl_days: int = 180
    ) -> None:
        """Remove raw events and rollup rows that are past their retention period."""
        _apply_retention(self.raw, "event_time", raw_ttl_days, as_of)
        _apply_retention(self.rollup, "event_date", rollup_ttl_days, as_of)

    def holdings(self) -> DataFrame:
        """Return daily metrics from both the raw table and the rollup, labelled by ``store``."""
        raw_metrics = rollup.daily_metrics(rollup.rollup_state(self.raw.read()))
        return union_labelled(
            {"raw": raw_metrics, "rollup": self.daily_metrics()}, "store"
        )


def _apply_retention(
    table: Table, time_column: str, ttl_days: int, as_of: datetime
) -> None:
    """Drop expired partitions without reading them; rewrite only the one containing the cutoff."""
    cutoff = as_of - timedelta(days=ttl_days)
    partitions = table.partitions()
    candidates = sorted(
        start for start in partitions if start <= cutoff.date().isoformat()
    )
    if not candidates:
        return
    table.drop([folder for start in candidates[:-1] for folder in partitions[start]])
    boundary_folders = partitions[candidates[-1]]
    df = table.read(boundary_folders)
    if not df.filter(col(time_column) <= time_literal(cutoff)).isEmpty():
        table.replace(
            rollup.drop_expired_rows(df, time_column, ttl_days, as_of), boundary_folders
        )
