"""The login topic's producer outbox and consumer-side analytics table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from millrace.jobs import require_all_loads
from millrace.operators.changes import rows_to_insert, with_defaults
from millrace.plans import logins
from millrace.sources.ledger import FileLedger
from millrace.sources.tables import IncrementalTable, Table
from millrace.sources.topics import MESSAGE_SCHEMA, Topic


class Outbox:
    """Rows waiting to be published.

    The table is partitioned by the sent flag, so a run reads and rewrites only the unsent rows.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(
            spark, path, logins.OUTBOX_SCHEMA, partition_by="sent_to_kafka"
        )
        self.ledger = FileLedger(spark, f"{path}/ledger")

    def add(self, df: DataFrame, load_id: str | None = None) -> int:
        """Insert rows, defaulting ``sent_to_kafka`` to false."""
        return self.table.append(
            with_defaults(df, {"sent_to_kafka": lit(False)}), load_id
        )

    def publish(self, topic: Topic) -> int:
        """Publish the unsent rows, mark exactly those rows as sent, and return the count.

        Delivery is at-least-once: a failure between the two steps causes a resend, and the
        consumer deduplicates.
        """
        folders = self.table.partitions().get("false")
        if not folders:
            return 0
        unsent = self.table.read(folders)
        topic.publish(logins.outbox_messages(unsent))
        return self.table.replace(
            unsent.withColumn("sent_to_kafka", lit(True)), folders
        )


class LoginStore:
    """The login analytics table, its quarantined messages, and optional daily counts.

    Daily counts must be enabled from the first batch. Once enabled, every batch updates them.
    """

    def __init__(self, spark: SparkSession, path: str, keep_daily_counts: bool = False):
        self.logins = IncrementalTable(
            spark,
            f"{path}/logins",
            logins.LOGIN_SCHEMA,
            sort_by=["event_time", "username"],
        )
        self.quarantine = IncrementalTable(spark, f"{path}/quarantine", MESSAGE_SCHEMA)
        self.daily = IncrementalTable(
            spark, f"{path}/daily", logins.DAILY_STATE_SCHEMA, logins.merge_daily_states
        )
        self.keep_daily_counts = keep_daily_counts or self.daily.version() > 0

    def ingest(self, messages: DataFrame, load_id: str) -> None:
        """Store a batch of decoded messages, keeping the first valid message per id.

        Deduplicates against the table itself, because a watermark would evict old ids and miss
        duplicates that arrive late enough.
        """
        self.quarantine.add(logins.invalid_messages(messages), load_id)
        valid_rows = messages.filter("valid").drop("body", "valid")
        self.logins.add(
            rows_to_insert(self.logins.read(), valid_rows, ["id"], ["doc_id"]), load_id
        )
        if self.keep_daily_counts:
            new_logins = self.logins.read(self.logins.folders_added(load_id))
            self.daily.add(logins.daily_state(new_logins), load_id)

    def daily_counts(self) -> DataFrame:
        """Return unique users and actions per date and event type."""
        require_all_loads(self.daily, self.logins)
        return logins.daily_counts(self.daily.merged())
