"""Queries over the daily product and user feeds."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from millrace.jobs.products import (
    ProductStore,
    write_quality_report,
    write_summary_report,
)
from millrace.jobs.user_feed import refresh_users
from millrace.plans import products
from millrace.plans.feeds import find_rejected_files
from millrace.plans.user_feed import parse_records
from millrace.queries.inputs import RUN_TIME, table, read_text_feed
from millrace.sources.workspace import create_scratch_folder
from millrace.streaming.products import ingest_product_feed_stream
from millrace.streaming.replay import get_batch_count, replay, assign_batch_by_hash


def _read_product_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "product_feed")


def _create_store(spark: SparkSession) -> ProductStore:
    return ProductStore(spark, create_scratch_folder(spark, "products"))


def product_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every file that has no invalid rows and return the products table.

    Use the ``load-products`` command to run this on your own data.
    """
    return _create_store(spark).load(_read_product_feed(spark, data_dir)).rows


def product_refused_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected product files, with the first invalid row of each."""
    return find_rejected_files(
        products.cast_feed(_read_product_feed(spark, data_dir)),
        products.FILE_KEY,
        "row_id",
    )


def stream_product_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products table after a streaming upsert with out-of-order files and restarts.

    Use the ``follow-products`` command to run this on your own data.
    """
    store = _create_store(spark)
    feed = _read_product_feed(spark, data_dir)
    ingest_stream = partial(ingest_product_feed_stream, spark, store, batch_bytes=None)
    replay(
        feed,
        assign_batch_by_hash(*products.FILE_KEY, batches=get_batch_count(feed)),
        ingest_stream,
    )
    return store.products()


def product_tier_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all load dates and return the products table with price tiers.

    Use the ``refresh-products`` command to run this on your own data.
    """
    return _create_store(spark).refresh(_read_product_feed(spark, data_dir)).rows


def product_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the product summary report and return its metrics per category.

    Use the ``report-products`` command to run this on your own data.
    """
    products_df = products.build_products_from_feed(_read_product_feed(spark, data_dir))
    return write_summary_report(
        products_df, create_scratch_folder(spark, "reports"), RUN_TIME
    ).rows


def product_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the data quality report and return products with null, zero or negative prices.

    Use the ``report-quality`` command to run this on your own data.
    """
    products_df = products.build_products_from_feed(_read_product_feed(spark, data_dir))
    return write_quality_report(
        products_df, create_scratch_folder(spark, "reports"), RUN_TIME
    ).rows


def user_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and load the daily user files and return the users table.

    Use the ``load-users`` command to run this on your own data.
    """
    records = parse_records(read_text_feed(spark, data_dir, "users_csv"))
    return refresh_users(records, create_scratch_folder(spark, "users")).rows


def user_feed_skipped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows in accepted user files that are skipped for a missing id or name."""
    records = parse_records(read_text_feed(spark, data_dir, "users_csv"))
    return refresh_users(records, create_scratch_folder(spark, "users")).reports[
        "skipped_rows"
    ]
