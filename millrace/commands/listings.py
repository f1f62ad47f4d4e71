"""Commands for stored crawls and scraped listings."""

import json
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from millrace.jobs import Outcome, crawl, listings
from millrace.plans.crawl import find_pages_to_refetch
from millrace.plans.listings import CSV_COLUMNS
from millrace.sources import paths
from millrace.sources.files import read_parquet
from millrace.sources.jdbc import Database
from millrace.sources.landing import read_csv_rows


def _read_scraped_listings(spark: SparkSession, source: str) -> DataFrame:
    return read_csv_rows(spark, source).select("row_id", "file_name", *CSV_COLUMNS)


def export_categories(
    spark: SparkSession, pages: str, shop_url: str, folder: str, run_date: date
) -> Outcome:
    """Traverse each category's listing pages in a Parquet crawl and export its products as CSV."""
    return crawl.export_categories(
        read_parquet(spark, pages), shop_url, folder, run_date
    )


def list_refetches(spark: SparkSession, pages: str) -> Outcome:
    """List the listing and product pages missing from a Parquet crawl, with attempt counts."""
    return Outcome(find_pages_to_refetch(read_parquet(spark, pages)))


def pages_to_products(
    spark: SparkSession, pages: str, store: str, run_time: datetime
) -> Outcome:
    """Parse the product pages of a Parquet crawl into the raw and clean tables."""
    return crawl.pages_to_products(read_parquet(spark, pages), store, run_time)


def land_listings(spark: SparkSession, source: str, store: str) -> Outcome:
    """Insert new SKUs from scraped CSV files into the raw table."""
    return listings.land_raw(_read_scraped_listings(spark, source), store)


def clean_listings(
    spark: SparkSession, source: str, store: str, run_time: datetime
) -> Outcome:
    """Overwrite the clean table with all rows from scraped CSV files and count remaining nulls."""
    return listings.replace_clean(
        _read_scraped_listings(spark, source), store, run_time
    )


def upsert_listings(
    spark: SparkSession,
    source: str,
    store: str,
    run_time: datetime,
    strict: bool = False,
) -> Outcome:
    """Clean, validate and upsert scraped CSV files. With --strict, any bad row aborts the load."""
    return listings.checked_upsert(
        _read_scraped_listings(spark, source), store, run_time, strict
    )


def publish_listings(
    spark: SparkSession,
    url: str,
    raw_table: str,
    clean_table: str,
    run_time: datetime,
    properties: str | None = None,
    connections: int = 8,
) -> Outcome:
    """Clean the products in a database's raw table and write them to its clean table.

    --properties names a JSON file of JDBC properties, which keeps passwords off the command line.
    """
    jdbc_properties = (
        json.loads(paths.read_text(spark, properties)) if properties else {}
    )
    database = Database(url, jdbc_properties, connections)
    return listings.publish_clean_table(
        spark, database, raw_table, clean_table, run_time
    )
