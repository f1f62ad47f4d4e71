"""Daily pipeline for the product and user feeds: load, refresh price tiers, and write reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_join, col, lit

from millrace.functions.times import start_of_day
from millrace.jobs import Outcome
from millrace.jobs.products import (
    ProductStore,
    write_quality_report,
    write_summary_report,
)
from millrace.jobs.user_feed import refresh_users
from millrace.plans import products, user_feed
from millrace.sources.landing import get_next_load_start_id, read_csv_rows
from millrace.sources.tables import Table


def read_products(spark: SparkSession, source: str, store: str) -> DataFrame:
    """Read product CSV files, assigning row ids that follow those already loaded."""
    start_id = get_next_load_start_id(ProductStore(spark, store).state)
    df = read_csv_rows(spark, source, products.FILE_COLUMNS, start_id)
    return df.withColumnRenamed("landed_on", "load_date")


def read_users(spark: SparkSession, source: str, store: str) -> DataFrame:
    """Read user CSV files, assigning line ids that follow those already loaded.

    Missing fields are treated as empty, and extra fields are ignored.
    """
    start_id = get_next_load_start_id(Table(spark, f"{store}/users"))
    df = read_csv_rows(
        spark, source, user_feed.FILE_COLUMNS, start_id, check_header=False
    )
    line = array_join(array(*user_feed.FILE_COLUMNS), ",", "")
    return df.withColumnRenamed("row_id", "line_id").withColumn("line", line)


def run(
    spark: SparkSession,
    product_files: str,
    user_files: str,
    store: str,
    report_folder: str,
    run_date: date,
) -> Outcome:
    """Load both feeds up to ``run_date`` and return the union of tiered products and users.

    Files are applied by date and then name, so loads are idempotent and independent of arrival
    order. Both sources are read before anything is written.
    """
    product_rows = read_products(spark, product_files, store)
    user_rows = read_users(spark, user_files, store).filter(
        col("landed_on") <= run_date
    )
    tables = ProductStore(spark, store)
    loads = {
        "users": refresh_users(user_rows, store, by_name=True),
        "products": tables.refresh(product_rows, run_date, by_name=True),
    }
    outcomes = loads | {
        "summary": write_summary_report(
            tables.products(), report_folder, start_of_day(run_date)
        ),
        "quality": write_quality_report(
            tables.products(), report_folder, start_of_day(run_date)
        ),
    }
    users, tiers = (
        load.rows.withColumn("feed", lit(feed)) for feed, load in loads.items()
    )
    combined = tiers.unionByName(users, allowMissingColumns=True).select(
        "feed", *products.FILE_COLUMNS, "price_category", "age", "city", "created_at"
    )
    metadata, reports = {}, {}
    for step, outcome in outcomes.items():
        metadata |= {f"{step}.{name}": value for name, value in outcome.facts.items()}
        reports |= {f"{step}.{name}": df for name, df in outcome.reports.items()}
    return Outcome(combined, metadata, reports)
