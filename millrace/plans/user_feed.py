"""Parse the raw lines of the daily user files into typed, validated rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, struct

from millrace.functions.parsing import parse_integer
from millrace.functions.text import csv_fields, empty_to_null, strip
from millrace.operators.rows import compute_once
from millrace.operators.skew import materialize_if_large
from millrace.plans.feeds import with_file_order

FILE_COLUMNS = ("id", "name", "age", "city")
FILE_KEY = ("landed_on", "file_name")
REQUIRED_COLUMNS = ("id", "name")

# Sort key that determines the latest record for a user.
ORDER_COLUMNS = ("landed_on", "file_order", "line_id")
USER_SCHEMA = (
    "id bigint, name string, age int, city string, created_at timestamp_ntz, "
    "landed_on date, file_order string, line_id bigint"
)


def parse_records(lines: DataFrame) -> DataFrame:
    """The landed lines below each file's header, with their ``id,name,age,city`` as written."""
    headers = (
        lines.groupBy(*FILE_KEY)
        .agg(F.min("line_id").alias("line_id"))
        .select("line_id")
    )
    records = lines.join(
        materialize_if_large(headers, "headers"), "line_id", "left_anti"
    )
    fields = {name: get("fields", index) for index, name in enumerate(FILE_COLUMNS)}
    return (
        records.withColumn("fields", csv_fields("line"))
        .withColumns(fields)
        .drop("fields")
    )


def cast_records(records: DataFrame, by_name: bool = False) -> DataFrame:
    """Cast parsed user records to their target types.

    Fields are trimmed, and a blank id, name or age becomes null. A row is flagged as ``bad`` if
    it has a non-blank id or age that cannot be parsed as an integer.
    """
    raw_fields = col("written")
    packed = records.select(
        *FILE_KEY, "line_id", "line", struct(*FILE_COLUMNS).alias("written")
    )
    trimmed = compute_once(
        with_file_order(packed, by_name),
        id=strip(raw_fields["id"]),
        name=strip(raw_fields["name"]),
        age=strip(raw_fields["age"]),
        city=strip(empty_to_null(raw_fields["city"])),
    )
    user_id = parse_integer("id", "bigint")
    age = parse_integer("age")
    is_malformed = ((col("id") != "") & user_id.isNull()) | (
        (col("age") != "") & age.isNull()
    )
    return trimmed.select(
        user_id.alias("id"),
        empty_to_null("name").alias("name"),
        age.alias("age"),
        "city",
        col("landed_on").cast("timestamp_ntz").alias("created_at"),
        *FILE_KEY,
        "file_order",
        "line_id",
        "line",
        is_malformed.eqNullSafe(True).alias("bad"),
    )
