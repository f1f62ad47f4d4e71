"""Process sensor logs in the format ``time|sensor_id|temperature|pressure|status|error_code``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    get,
    isnotnull,
    lit,
    nullif,
    size,
    split,
    to_date,
    try_divide,
    when,
)

from millrace.functions.arithmetic import rounded_decimal_mean
from millrace.functions.parsing import parse_decimal, parse_timestamp
from millrace.functions.text import strip
from millrace.operators.rows import compute_once, stack_columns
from millrace.operators.skew import materialize_if_large
from millrace.sources.files import create_literal_df

FIELDS = (
    "reading_time",
    "sensor_id",
    "temperature",
    "pressure",
    "status",
    "error_code",
)
LINE_SCHEMA = "line_id bigint, line string"
DAILY_STATE_SCHEMA = (
    "sensor_id string, reading_date date, readings bigint, errors bigint, "
    "critical_readings bigint, temperatures bigint, temperature_sum double"
)

# Log tokens for null values and errors, and the thresholds for a critical reading.
NULL_TOKEN = "NULL"
ERROR_STATUS = "ERROR"
MAX_TEMPERATURE = 26
MAX_PRESSURE = 10


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into six typed fields and a ``valid`` flag. Whitespace is not trimmed."""
    fields = split("line", r"\|", len(FIELDS) + 1)
    split_lines = compute_once(lines.select("line_id", "line"), fields=fields)
    raw_fields = {name: get("fields", index) for index, name in enumerate(FIELDS)}
    typed = compute_once(
        split_lines,
        reading_time=parse_timestamp(raw_fields["reading_time"]),
        temperature=parse_decimal(raw_fields["temperature"], padded=False),
        pressure=parse_decimal(raw_fields["pressure"], padded=False),
    )
    is_valid = (size("fields") >= len(FIELDS)) & isnotnull("reading_time")
    for metric in ("temperature", "pressure"):
        is_valid &= isnotnull(metric) | (raw_fields[metric] == NULL_TOKEN)
    return typed.withColumns(
        {
            "sensor_id": raw_fields["sensor_id"],
            "status": raw_fields["status"],
            "error_code": nullif(raw_fields["error_code"], lit(NULL_TOKEN)),
            "valid": is_valid,
        }
    ).drop("fields")


def valid_readings(parsed: DataFrame) -> DataFrame:
    """Return the readings parsed from valid lines."""
    return parsed.filter("valid").select("line_id", *FIELDS)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return non-blank lines that failed validation."""
    return parsed.filter(~col("valid") & (strip("line") != "")).select(
        "line_id", "line"
    )


def is_critical(
    max_temp: float = MAX_TEMPERATURE, max_pressure: float = MAX_PRESSURE
) -> Column:
    """Check whether both temperature and pressure strictly exceed their thresholds."""
    return (col("temperature") > max_temp) & (col("pressure") > max_pressure)


def critical_readings(
    readings: DataFrame,
    max_temp: float = MAX_TEMPERATURE,
    max_pressure: float = MAX_PRESSURE,
) -> DataFrame:
    """Return readings that exceed both thresholds, regardless of status, sorted by time."""
    critical = readings.filter(is_critical(max_temp, max_pressure)).drop("error_code")
    # A global sort scans its input twice, first to sample the range partition boundaries.
    return materialize_if_large(critical, "critical").orderBy("reading_time", "line_id")


def health_report(readings: DataFrame) -> DataFrame:
    """Report readings per status, errors per sensor, error code counts and mean temperature.

    All four sections use a single scan. The temperature row is included even for empty input.
    """
    labels = {
        "status": col("status"),
        "sensor_errors": when(col("status") == ERROR_STATUS, col("sensor_id")),
        "error_code": col("error_code"),
        "temperature": when(isnotnull("temperature"), "all"),
    }
    unpivoted = (
        stack_columns(readings, labels, "section", "label", keep=["temperature"])
        .filter(isnotnull("label"))
        .withColumn("reading", lit(True))
    )
    placeholder = create_literal_df(
        readings.sparkSession, [("temperature", "all")], "section string, label string"
    )
    temperature = when(col("section") == "temperature", col("temperature"))
    return (
        unpivoted.unionByName(placeholder, allowMissingColumns=True)
        .groupBy("section", "label")
        .agg(
            count("reading").alias("readings"),
            rounded_decimal_mean(temperature, 2).alias("mean_temperature"),
        )
    )


def daily_state(readings: DataFrame) -> DataFrame:
    """Aggregate counts and sums per sensor and date. All metrics are additive across batches."""
    return readings.groupBy(
        "sensor_id", to_date("reading_time").alias("reading_date")
    ).agg(
        count("*").alias("readings"),
        count_if(col("status") == ERROR_STATUS).alias("errors"),
        count_if(is_critical()).alias("critical_readings"),
        count("temperature").alias("temperatures"),
        F.sum("temperature").alias("temperature_sum"),
    )


def merge_daily_states(states: DataFrame) -> DataFrame:
    """Merge daily states from multiple batches."""
    group_keys = ["sensor_id", "reading_date"]
    sum_exprs = [
        F.sum(name).alias(name) for name in states.columns if name not in group_keys
    ]
    return states.groupBy(*group_keys).agg(*sum_exprs)


def daily_health(state: DataFrame) -> DataFrame:
    """Return each sensor's daily counts and mean temperature from a merged state."""
    mean = try_divide("temperature_sum", "temperatures")
    return state.withColumn("mean_temperature", mean).drop(
        "temperatures", "temperature_sum"
    )
