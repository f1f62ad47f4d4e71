"""Build CSV exports and the clean product table from a stored crawl."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    floor,
    length,
    lit,
    sha2,
    substring,
    when,
)

from millrace.jobs import Outcome
from millrace.jobs.listings import land_raw, replace_clean
from millrace.plans import crawl
from millrace.plans.listings import CSV_COLUMNS
from millrace.sources.files import write_csv
from millrace.sources.workspace import materialize

# Categories with more listing pages than this are split across multiple tasks and files.
PAGES_PER_FILE = 100

# File systems limit names to 255 bytes, and a character can take up to four bytes.
MAX_NAME_LENGTH = 56
HASH_LENGTH = 16


def _folder_name(category: Column) -> Column:
    """Return the category name or, if it is too long, a prefix plus a hash of the full name."""
    prefix = substring(category, 1, MAX_NAME_LENGTH - HASH_LENGTH)
    shortened = concat_ws("-", prefix, substring(sha2(category, 256), 1, HASH_LENGTH))
    return when(length(category) <= MAX_NAME_LENGTH, category).otherwise(shortened)


def export_categories(
    pages: DataFrame, shop_url: str, folder: str, run_date: date
) -> Outcome:
    """Write each category's products, in listing order, under ``export=<category>_<run date>``.

    Empty categories are not exported. SKUs without a stored page are reported as skipped.
    """
    listings = materialize(crawl.scrape_categories(pages, shop_url), "scraped")
    products = listings.filter("scraped").drop("scraped")
    export_name = concat(_folder_name(col("list_category")), lit(f"_{run_date:%Y%m%d}"))
    num_partitions = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    exports = (
        products.withColumn("export", export_name)
        .repartition(num_partitions, "export", floor(col("list_page") / PAGES_PER_FILE))
        .sortWithinPartitions("export", "list_page", "list_position")
    )
    path = write_csv(
        exports.select(*CSV_COLUMNS, "export"), f"{folder}/{run_date}", ["export"]
    )
    skipped = listings.filter(~col("scraped")).select(
        *crawl.PAGE_KEY, "list_position", "sku"
    )
    return Outcome(products, {"exports": path}, {"skipped_articles": skipped})


def pages_to_products(pages: DataFrame, store: str, run_time: datetime) -> Outcome:
    """Extract products from pages, add new SKUs to the raw table, and rebuild the clean table."""
    products = materialize(crawl.extract_products(pages), "extracted")
    raw = land_raw(products, store, arrival="fetch_id")
    clean = replace_clean(raw.rows, store, run_time)
    metadata = {**raw.facts, **clean.facts}
    reports = {**raw.reports, **clean.reports}
    return Outcome(clean.rows, metadata, reports)
