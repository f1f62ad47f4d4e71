"""Landing table schemas and readers, and the fixed run time used by the named queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millrace.operators.skew import ensure_parallelism
from millrace.plans.accounts import VERSION_SCHEMA
from millrace.plans.archive import PROFILED_EVENT_SCHEMA
from millrace.plans.logins import OUTBOX_SCHEMA
from millrace.plans.products import FEED_SCHEMA
from millrace.sources.files import read_parquet

# The named queries use this as the current time so that their results are reproducible.
RUN_TIME = datetime(2024, 8, 1)
TODAY = RUN_TIME.date()

SCHEMAS = {
    "user_events": PROFILED_EVENT_SCHEMA,
    "login_outbox": OUTBOX_SCHEMA,
    "account_versions": VERSION_SCHEMA,
    "product_feed": FEED_SCHEMA,
    "session_log": (
        "event_id bigint, user_id bigint, session_id string, time_text string, event_type string, "
        "amount double"
    ),
    "user_activity": (
        "user_id bigint, activity_date date, sessions_by_device map<string, int>, "
        "visited_pages array<string>, usability_rating double"
    ),
    "retail_transactions": (
        "transaction_id string, customer_id string, category string, item string, "
        "price_per_unit string, quantity string, total_spent string, payment_method string, "
        "location string, transaction_date string, discount_applied string"
    ),
    "film_titles": (
        "row_id bigint, title string, title_type string, genres string, release_year string, "
        "title_code string, average_rating string, num_votes string, available_countries string"
    ),
    "raw_listings": (
        "row_id bigint, sku string, category string, subcategory string, name string, "
        "price string, old_price string, discount string, rating string, reviews string, "
        "parsed_date string, product_url string"
    ),
    "shop_pages": (
        "fetch_id bigint, page_kind string, url string, list_category string, list_page int, "
        "fetched_at timestamp_ntz, http_status int, body string"
    ),
    "pages": "page_id bigint, url string, html string",
    "broken_pages": "page_id bigint, url string, html string",
    "text_lines": "line_id bigint, feed string, file_name string, landed_on date, line string",
    "json_docs": "doc_id bigint, feed string, body string",
}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a landing table with its declared schema."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet", SCHEMAS[name])


def _select_feed(df: DataFrame, feed: str, id_column: str) -> DataFrame:
    """Filter to one feed and repartition if needed.

    A feed's rows are contiguous, so in a single-file table only a few tasks would parse them.
    """
    return ensure_parallelism(
        df.filter(col("feed") == feed).drop("feed"), id_column, min_bytes=2 * 2**20
    )


def read_text_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read the raw text lines of the given feed."""
    return _select_feed(table(spark, data_dir, "text_lines"), feed, "line_id")


def read_json_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read the raw JSON documents of the given feed."""
    return _select_feed(table(spark, data_dir, "json_docs"), feed, "doc_id")
