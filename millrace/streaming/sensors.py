"""Incrementally update each sensor's daily aggregates as log lines arrive."""

from pyspark.sql import DataFrame, SparkSession

from millrace.plans import sensors
from millrace.sources.files import BATCH_BYTES
from millrace.sources.landing import (
    get_next_load_start_id,
    assign_row_ids,
    stream_lines,
)
from millrace.sources.tables import IncrementalTable
from millrace.sources.topics import read_folder_stream
from millrace.streaming.runner import run_batches


class SensorStore:
    """Daily sensor aggregates and a quarantine table for malformed lines."""

    def __init__(self, spark: SparkSession, path: str):
        self.daily = IncrementalTable(
            spark,
            f"{path}/daily",
            sensors.DAILY_STATE_SCHEMA,
            sensors.merge_daily_states,
        )
        self.quarantine = IncrementalTable(
            spark, f"{path}/quarantine", sensors.LINE_SCHEMA
        )

    def ingest(self, parsed_df: DataFrame, load_id: str) -> None:
        """Quarantine a batch's rejected lines and add its valid readings to the aggregates."""
        self.quarantine.add(sensors.rejected_lines(parsed_df), load_id)
        self.daily.add(sensors.daily_state(sensors.valid_readings(parsed_df)), load_id)

    def daily_health(self) -> DataFrame:
        """Return reading, error and critical counts and mean temperature per sensor and date."""
        return sensors.daily_health(self.daily.merged())


def ingest_sensor_log_stream(
    spark: SparkSession,
    store: SensorStore,
    source: str,
    progress: str,
    every: str | None = None,
    batch_bytes: int | None = BATCH_BYTES,
) -> None:
    """Ingest each micro-batch of landed lines. Late lines are counted under their event date."""
    lines = read_folder_stream(spark, source, sensors.LINE_SCHEMA, batch_bytes)
    run_batches(sensors.parse_lines(lines), progress, store.ingest, every, reused=True)


def ingest_sensor_file_stream(
    spark: SparkSession,
    store: SensorStore,
    source: str,
    progress: str,
    every: str | None = None,
    batch_bytes: int | None = BATCH_BYTES,
) -> None:
    """Ingest new plain-text log files from a folder into the store."""

    def ingest_batch(batch_df: DataFrame, load_id: str) -> None:
        lines = assign_row_ids(batch_df, "line_id", get_next_load_start_id(store.daily))
        store.ingest(sensors.parse_lines(lines), load_id)

    run_batches(stream_lines(spark, source, batch_bytes), progress, ingest_batch, every)
