"""Message topics backed by Kafka or by a folder of Parquet files.

Both read and write rows of ``doc_id`` (the message position) and ``body`` (its UTF-8 text).
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millrace.sources import paths
from millrace.sources.files import BATCH_BYTES, create_file_stream_reader

MESSAGE_SCHEMA = "doc_id bigint, body string"

# Kafka limits micro-batches by message count rather than by size in bytes.
ASSUMED_MESSAGE_BYTES = 128


def read_folder_stream(
    spark: SparkSession, path: str, schema: str, batch_bytes: int | None = BATCH_BYTES
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders, oldest file first."""
    paths.make_folder(spark, path)
    return create_file_stream_reader(spark, batch_bytes).schema(schema).parquet(path)


@dataclass(frozen=True)
class FolderTopic:
    """A topic that stores messages as Parquet files in a shared folder."""

    path: str

    def publish(self, messages: DataFrame) -> None:
        messages.select("doc_id", "body").write.mode("append").parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        paths.make_folder(spark, self.path)
        return spark.read.schema(MESSAGE_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )

    def subscribe(
        self, spark: SparkSession, batch_bytes: int | None = BATCH_BYTES
    ) -> DataFrame:
        return read_folder_stream(spark, self.path, MESSAGE_SCHEMA, batch_bytes)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's ``spark-sql-kafka`` package.

    On write, ``doc_id`` is the record key, so duplicates of a message land in the same partition.
    On read, ``doc_id`` is the record offset, which orders those duplicates.
    """

    servers: str
    name: str

    def publish(self, messages: DataFrame) -> None:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "kafka.acks": "all",
            "topic": self.name,
        }
        self.to_records(messages).write.format("kafka").options(**options).save()

    def read(self, spark: SparkSession) -> DataFrame:
        return self.from_records(
            spark.read.format("kafka").options(**self._from_start()).load()
        )

    def subscribe(
        self, spark: SparkSession, batch_bytes: int | None = BATCH_BYTES
    ) -> DataFrame:
        options = self._from_start()
        if batch_bytes:
            options["maxOffsetsPerTrigger"] = str(
                batch_bytes // ASSUMED_MESSAGE_BYTES + 1
            )
        records = spark.readStream.format("kafka").options(**options).load()
        return self.from_records(records)

    @staticmethod
    def to_records(messages: DataFrame) -> DataFrame:
        key = col("doc_id").cast("string")
        return messages.select(key.alias("key"), col("body").alias("value"))

    @staticmethod
    def from_records(records: DataFrame) -> DataFrame:
        body = col("value").cast("string")
        return records.select(col("offset").alias("doc_id"), body.alias("body"))

    def _from_start(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
        }


Topic = FolderTopic | KafkaTopic


def open_topic(address: str) -> Topic:
    """Return a Kafka topic for ``kafka://host:port/name``, or a folder topic otherwise."""
    if not address.startswith("kafka://"):
        return FolderTopic(address)
    servers, _, name = address.removeprefix("kafka://").partition("/")
    if not servers or not name:
        raise ValueError(f"Expected kafka://host:port/topic, got {address!r}")
    return KafkaTopic(servers, name)
