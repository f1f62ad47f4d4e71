"""Incrementally update the products table as files land. Batch loads are idempotent."""

from pyspark.sql import DataFrame, SparkSession

from millrace.jobs.products import ProductStore
from millrace.plans.products import FEED_SCHEMA, FILE_COLUMNS
from millrace.sources.files import BATCH_BYTES
from millrace.sources.landing import (
    get_next_load_start_id,
    assign_row_ids,
    stream_csv_rows,
)
from millrace.sources.topics import read_folder_stream
from millrace.streaming.runner import run_batches


def ingest_product_feed_stream(
    spark: SparkSession,
    store: ProductStore,
    source: str,
    progress: str,
    every: str | None = None,
    batch_bytes: int | None = BATCH_BYTES,
) -> None:
    """Upsert landed feed rows. All rows of a product file must arrive in the same micro-batch."""
    feed = read_folder_stream(spark, source, FEED_SCHEMA, batch_bytes)
    run_batches(feed, progress, lambda batch_df, _: store.load(batch_df), every)


def ingest_product_file_stream(
    spark: SparkSession,
    store: ProductStore,
    source: str,
    progress: str,
    every: str | None = None,
    batch_bytes: int | None = BATCH_BYTES,
) -> None:
    """Upsert new CSV files from a folder, applying files with the same date in file name order."""

    def load_batch(batch_df: DataFrame, _load_id: str) -> None:
        feed = assign_row_ids(batch_df, "row_id", get_next_load_start_id(store.state))
        store.load(feed.withColumnRenamed("landed_on", "load_date"), by_name=True)

    run_batches(
        stream_csv_rows(spark, source, FILE_COLUMNS, batch_bytes),
        progress,
        load_batch,
        every,
    )
