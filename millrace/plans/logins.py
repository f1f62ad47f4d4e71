"""Login messages: encoding outbox rows, decoding the topic, and reconciling the two."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    from_json,
    isnotnull,
    isnull,
    lit,
    struct,
    to_date,
    to_json,
    when,
)

from millrace.functions.json_values import (
    is_absent,
    json_integer,
    json_number,
    json_text,
)
from millrace.functions.times import epoch_seconds, from_epoch
from millrace.operators.changes import insert_if_absent
from millrace.operators.cleaning import dedup_by_key
from millrace.operators.rows import decode_documents
from millrace.operators.skew import materialize_if_large

LOGIN_SCHEMA = "id bigint, username string, event_type string, event_time timestamp_ntz"
OUTBOX_SCHEMA = f"{LOGIN_SCHEMA}, sent_to_kafka boolean"
PAYLOAD_SCHEMA = "id bigint, user string, event string, timestamp double"
DAILY_STATE_SCHEMA = (
    "event_date date, event_type string, username string, actions bigint"
)

# Event times are unsigned 32-bit epoch seconds, so millisecond timestamps are out of range.
EPOCH_SECONDS_LIMIT = 2**32


def outbox_messages(outbox: DataFrame) -> DataFrame:
    """Serialise unsent outbox rows as JSON messages. Rows with a null sent flag are skipped."""
    payload = struct(
        "id",
        col("username").alias("user"),
        col("event_type").alias("event"),
        epoch_seconds("event_time").alias("timestamp"),
    )
    body = to_json(payload, {"ignoreNullFields": "false"})
    unsent = outbox.filter(~col("sent_to_kafka"))
    return unsent.select(col("id").alias("doc_id"), body.alias("body"))


def extract_payloads(messages: DataFrame) -> DataFrame:
    """Return each raw message with its payload fields, without validation."""
    payloads = messages.select(
        "body", from_json("body", PAYLOAD_SCHEMA).alias("payload")
    )
    values = [
        col("payload")[key].alias(f"msg_{key}")
        for key in ("user", "event", "timestamp")
    ]
    return payloads.select("payload.id", col("body").alias("message"), *values)


def _optional_text(value: Column) -> Column:
    text = json_text(value)
    return struct(
        text.alias("text"), (is_absent(value) | text.isNotNull()).alias("usable")
    )


def _event_time(value: Column) -> Column:
    seconds = value.try_cast("bigint")
    return when(
        (json_number(value) >= 0) & (seconds < EPOCH_SECONDS_LIMIT), from_epoch(seconds)
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode messages into login columns and a ``valid`` flag, truncating times to seconds.

    A valid message is a single JSON object with an integer id and an in-range timestamp. The user
    and event fields are optional, but must be strings if present.
    """
    field_decoders = {
        "id": partial(json_integer, data_type="bigint"),
        "user": _optional_text,
        "event": _optional_text,
        "timestamp": _event_time,
    }
    decoded = decode_documents(
        messages.select("doc_id", "body"), "body", field_decoders
    )
    text_fields_valid = decoded["user"]["usable"] & decoded["event"]["usable"]
    return decoded.select(
        "doc_id",
        "body",
        "id",
        decoded["user"]["text"].alias("username"),
        decoded["event"]["text"].alias("event_type"),
        col("timestamp").alias("event_time"),
        (isnotnull("id") & isnotnull("timestamp") & text_fields_valid).alias("valid"),
    )


def invalid_messages(decoded: DataFrame) -> DataFrame:
    """Return the raw messages that failed validation."""
    return decoded.filter(~col("valid")).select("doc_id", "body")


def reconcile_deliveries(outbox: DataFrame, messages: DataFrame) -> DataFrame:
    """Reconcile each id's outbox sent flag against its count of valid messages."""
    valid_messages = decode_messages(messages).filter("valid")
    delivery_counts = valid_messages.groupBy("id").agg(count("*").alias("deliveries"))
    outbox_flags = outbox.select("id", "sent_to_kafka", lit(True).alias("in_outbox"))
    deliveries = coalesce("deliveries", lit(0))
    is_sent = col("sent_to_kafka")
    status = (
        when(isnull("in_outbox"), "unknown")
        .when(is_sent & (deliveries == 0), "lost")
        .when(is_sent & (deliveries == 1), "ok")
        .when(is_sent, "repeated")
        .when(deliveries > 0, "unmarked")
        .when(~is_sent, "waiting")
        .otherwise("stuck")
    )
    joined = outbox_flags.join(delivery_counts, "id", "full")
    return joined.select("id", deliveries.alias("deliveries"), status.alias("finding"))


def restore_lost_logins(outbox: DataFrame, messages: DataFrame) -> DataFrame:
    """Deduplicate delivered logins and backfill sent outbox rows that have no valid message."""
    valid_logins = decode_messages(messages).filter("valid").drop("body", "valid")
    delivered = dedup_by_key(valid_logins, ["id"], ["doc_id"]).drop("doc_id")
    sent = outbox.filter("sent_to_kafka").withColumn(
        "event_time", from_epoch(floor(epoch_seconds("event_time")).cast("bigint"))
    )
    return insert_if_absent(
        materialize_if_large(delivered, "delivered").withColumn("origin", lit("topic")),
        sent.withColumn("origin", lit("outbox")),
        ["id"],
        ["id"],
    )


def daily_state(logins: DataFrame) -> DataFrame:
    """Count actions per date, event type and user. Per-user rows keep distinct counts mergeable."""
    event_date = to_date("event_time").alias("event_date")
    return logins.groupBy(event_date, "event_type", "username").agg(
        count("*").alias("actions")
    )


def merge_daily_states(states: DataFrame) -> DataFrame:
    """Merge daily states from multiple batches."""
    return states.groupBy("event_date", "event_type", "username").agg(
        F.sum("actions").alias("actions")
    )


def daily_counts(state: DataFrame) -> DataFrame:
    """Count unique non-null users and total actions per date and event type from a merged state."""
    return state.groupBy("event_date", "event_type").agg(
        count("username").alias("unique_users"), F.sum("actions").alias("total_actions")
    )
