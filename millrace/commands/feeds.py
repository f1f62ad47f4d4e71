"""Commands for the daily product and user files, and for the document collection."""

from datetime import date, datetime

from pyspark.sql import SparkSession

from millrace.jobs import Outcome, daily_feeds
from millrace.jobs.documents import DocumentStore
from millrace.jobs.products import (
    ProductStore,
    write_quality_report,
    write_summary_report,
)
from millrace.jobs.user_feed import refresh_users
from millrace.sources.files import BATCH_BYTES
from millrace.sources.landing import read_documents
from millrace.streaming.products import ingest_product_file_stream


def run_daily_feeds(
    spark: SparkSession,
    products: str,
    users: str,
    store: str,
    folder: str,
    run_date: date,
) -> Outcome:
    """Load product and user files up to the run date, refresh price tiers, and write reports."""
    return daily_feeds.run(spark, products, users, store, folder, run_date)


def load_products(spark: SparkSession, source: str, store: str) -> Outcome:
    """Upsert CSV files with the header id,name,price,category, each whole or not at all."""
    product_store = ProductStore(spark, store)
    return product_store.load(
        daily_feeds.read_products(spark, source, store), by_name=True
    )


def refresh_products(
    spark: SparkSession, source: str, store: str, run_date: date
) -> Outcome:
    """Load product files up to the run date and refresh the price tier table."""
    product_store = ProductStore(spark, store)
    return product_store.refresh(
        daily_feeds.read_products(spark, source, store), run_date, by_name=True
    )


def follow_products(
    spark: SparkSession,
    source: str,
    store: str,
    progress: str,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> Outcome:
    """Stream CSV files from a directory into the products table."""
    product_store = ProductStore(spark, store)
    ingest_product_file_stream(
        spark, product_store, source, progress, every, batch_bytes
    )
    return Outcome(
        product_store.products(),
        reports={"refused_files": product_store.refused.merged()},
    )


def report_products(
    spark: SparkSession, store: str, folder: str, run_time: datetime
) -> Outcome:
    """Write a text report of the product count, mean price and categories."""
    return write_summary_report(ProductStore(spark, store).products(), folder, run_time)


def report_quality(
    spark: SparkSession, store: str, folder: str, run_time: datetime
) -> Outcome:
    """Write a text report of products with a missing, zero or negative price."""
    return write_quality_report(ProductStore(spark, store).products(), folder, run_time)


def load_users(spark: SparkSession, source: str, store: str) -> Outcome:
    """Validate and upsert CSV files with the header id,name,age,city."""
    return refresh_users(
        daily_feeds.read_users(spark, source, store), store, by_name=True
    )


def load_documents(
    spark: SparkSession, source: str, store: str, arrays: bool = False
) -> Outcome:
    """Overwrite the collection from JSON Lines files (JSON arrays with --arrays) and export it."""
    document_store = DocumentStore(spark, store)
    outcome = document_store.load(read_documents(spark, source, arrays))
    return Outcome(
        outcome.rows,
        {**outcome.facts, "export": document_store.export()},
        outcome.reports,
    )


def maintain_documents(
    spark: SparkSession, store: str, name: str, price: float, stock: int = 100
) -> Outcome:
    """Reprice the first document matching --name, set stock on all, and delete unavailable ones."""
    return DocumentStore(spark, store).maintain(name, price, stock)
