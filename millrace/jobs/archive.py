"""Move the events of inactive users from the live table to the archive."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, isnotnull, lit, when

from millrace.jobs import Outcome
from millrace.operators.rows import union_labelled
from millrace.operators.skew import lookup_join
from millrace.plans.archive import PROFILED_EVENT_SCHEMA, inactive_users
from millrace.sources import paths
from millrace.sources.files import write_report
from millrace.sources.ledger import FileLedger
from millrace.sources.tables import Table


def write_archive_report(
    users: DataFrame, as_of: date, folder: str
) -> dict[str, object]:
    """Write a dated report of the given stored users and return the user count and report path.

    The part files, concatenated in name order, form one JSON document. Ids are sorted and written
    in parallel, so the format is the same at any scale.
    """
    num_archived, min_user_id = users.agg(count("*"), F.min("user_id")).first()
    header = f'{{"date": "{as_of}", "archived_users_count": {num_archived}, "archived_user_ids": ['
    line = concat(when(col("user_id") == min_user_id, " ").otherwise(","), "user_id")
    path = write_report(
        [header], users, line, "user_id", f"{folder}/archive_{as_of}.json", ["]}"]
    )
    return {"archived_users": num_archived, "report": path}


class EventArchive:
    """Tables of live events, archived events, and the users selected by each run.

    A run persists its selected users, copies their events to the archive, and only then rewrites
    the live table. All three writes are tagged with the run id, which encodes the live table
    version that was read. The next run resumes an interrupted run from the same inputs.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.live = Table(spark, f"{path}/live", PROFILED_EVENT_SCHEMA)
        self.archive = Table(spark, f"{path}/archive", PROFILED_EVENT_SCHEMA)
        self.chosen = Table(spark, f"{path}/chosen", "user_id bigint, archived_on date")
        self.ledger = FileLedger(spark, f"{path}/ledger")
        self.reports = f"{path}/reports"

    def archive_inactive(
        self, as_of: date, registered_days: int = 30, idle_days: int = 14
    ) -> Outcome:
        """Archive all events of inactive users and report every user archived on ``as_of``."""
        self._finish_last_run()
        users = inactive_users(self.live.read(), as_of, registered_days, idle_days)
        run_id = f"{self.live.version()}-{self.chosen.version()}"
        self.chosen.append(users.withColumn("archived_on", lit(as_of)), run_id)
        self._finish_last_run()
        ids = (
            self.chosen.read()
            .filter(col("archived_on") == as_of)
            .select("user_id")
            .distinct()
        )
        return Outcome(
            self.both_stores(), write_archive_report(ids, as_of, self.reports)
        )

    def both_stores(self) -> DataFrame:
        """Union archived and live events, with a ``store`` column naming the source table."""
        return union_labelled(
            {"archive": self.archive.read(), "live": self.live.read()}, "store"
        )

    def _finish_last_run(self) -> None:
        run_id = self.chosen.last_load_id()
        if (
            not run_id
            or not self.chosen.folders_added(run_id)
            or self.live.has_load(run_id)
        ):
            return
        users = self.chosen.read(self.chosen.folders_added(run_id))
        folders = self.live.folders(version=int(run_id.partition("-")[0]))
        flagged_events = lookup_join(
            self.live.read(folders), users, ["user_id"]
        ).select(*self.live.schema.names, isnotnull("archived_on").alias("moves"))
        # Stage both partitions in one pass, then commit each to its table without rewriting it.
        staging = paths.TemporaryFolder(users.sparkSession, self.live.path, "_split")
        flagged_events.write.partitionBy("moves").parquet(f"{staging.path}/rows")
        for table, flag, replaced in (
            (self.archive, "true", []),
            (self.live, "false", folders),
        ):
            partition = f"{staging.path}/rows/moves={flag}"
            table.adopt(
                partition if paths.exists(table.spark, partition) else None,
                replaced,
                run_id,
            )
        staging.remove()
