"""Queries over sensor logs and web server access logs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from millrace.jobs.studies import load_sensor_log
from millrace.plans import access_log, sensors
from millrace.queries.inputs import read_text_feed
from millrace.sources.workspace import create_scratch_folder
from millrace.streaming.replay import replay, assign_batch_by_hash
from millrace.streaming.sensors import SensorStore, ingest_sensor_log_stream


def _read_valid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return sensors.valid_readings(
        sensors.parse_lines(read_text_feed(spark, data_dir, "sensor"))
    )


def sensor_log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sensor log and return the typed readings. Invalid lines are quarantined.

    Use the ``study-sensors`` command to run this on your own data.
    """
    lines = read_text_feed(spark, data_dir, "sensor")
    return load_sensor_log(lines, create_scratch_folder(spark, "sensors")).rows


def sensor_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-blank sensor log lines that fail to parse."""
    return sensors.rejected_lines(
        sensors.parse_lines(read_text_feed(spark, data_dir, "sensor"))
    )


def sensor_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts per status and per error code, errors per sensor, and mean temperature."""
    return sensors.health_report(_read_valid_readings(spark, data_dir))


def sensor_critical_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings above both the temperature and pressure thresholds, ordered by time."""
    return sensors.critical_readings(_read_valid_readings(spark, data_dir))


def stream_sensor_daily_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily metrics per sensor from a stream with late-arriving data and restarts.

    Use the ``follow-sensors`` command to run this on your own data.
    """
    store = SensorStore(spark, create_scratch_folder(spark, "sensors"))
    lines = read_text_feed(spark, data_dir, "sensor").select("line_id", "line")
    replay(
        lines,
        assign_batch_by_hash("line_id"),
        partial(ingest_sensor_log_stream, spark, store),
    )
    return store.daily_health()


def access_log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the client IP, request, status, size, method and target from each valid log line.

    Use the ``study-access-log`` command to run this on your own data.
    """
    return access_log.parse_access_log(read_text_feed(spark, data_dir, "access"))


def access_traffic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request count, mean response size, distinct client count and success rate."""
    return access_log.traffic_summary(access_log_parse(spark, data_dir))


def access_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per HTTP status and per method."""
    return access_log.request_counts(access_log_parse(spark, data_dir))


def access_top_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five endpoints by request count."""
    return access_log.top_endpoints(access_log_parse(spark, data_dir))


def access_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and tail quantiles of response size per HTTP status."""
    return access_log.size_quantiles(access_log_parse(spark, data_dir))


def access_heavy_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the client IPs that account for at least 1% of all requests (heavy hitters)."""
    return access_log.heavy_clients(access_log_parse(spark, data_dir))
