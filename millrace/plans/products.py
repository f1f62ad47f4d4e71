"""Daily product feed: type casting, deduplication, price tiers and reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)

from millrace.functions import ColumnOrName, as_column
from millrace.functions.arithmetic import rounded_ratio, unrounded_mean
from millrace.functions.parsing import parse_decimal, parse_integer
from millrace.functions.text import empty_to_null
from millrace.operators.cleaning import dedup_by_key, fill_blank
from millrace.operators.joins import exclude_by_keys
from millrace.operators.skew import materialize_if_large
from millrace.plans.feeds import find_rejected_files, with_file_order

FILE_COLUMNS = ("id", "name", "price", "category")
FILE_KEY = ("load_date", "file_name")
FEED_SCHEMA = (
    "row_id bigint, file_name string, load_date date, "
    "id string, name string, price string, category string"
)
PRODUCT_SCHEMA = "id bigint, name string, price decimal(10,2), category string"

# Sort key that determines the latest record for a product. A default-category update sorts after
# the original record.
ORDER_COLUMNS = ("load_date", "file_order", "row_id", "defaulted")
ORDER_SCHEMA = "load_date date, file_order string, row_id bigint, defaulted boolean"
STATE_SCHEMA = f"{PRODUCT_SCHEMA}, first_load_date date, {ORDER_SCHEMA}"
TIERED_SCHEMA = (
    f"{PRODUCT_SCHEMA}, price_category string, created_at timestamp_ntz, {ORDER_SCHEMA}"
)

DEFAULT_CATEGORY = "Unknown"


def cast_feed(feed: DataFrame, by_name: bool = False) -> DataFrame:
    """Cast the feed, flagging rows with a null id, null name or unparseable price as ``bad``."""
    product_id = parse_integer("id", "bigint")
    name = empty_to_null("name")
    price = parse_decimal("price", "decimal(10,2)")
    is_malformed_price = empty_to_null("price").isNotNull() & price.isNull()
    return with_file_order(feed, by_name).select(
        product_id.alias("id"),
        name.alias("name"),
        price.alias("price"),
        empty_to_null("category").alias("category"),
        *FILE_KEY,
        "file_order",
        "row_id",
        lit(False).alias("defaulted"),
        col("load_date").alias("first_load_date"),
        (product_id.isNull() | name.isNull() | is_malformed_price).alias("bad"),
    )


def build_default_category_updates(state: DataFrame) -> DataFrame:
    """Build update rows that replace null categories with the default."""
    updates = {"category": lit(DEFAULT_CATEGORY), "defaulted": lit(True)}
    return state.filter(isnull("category")).withColumns(updates)


def price_tier(
    price: ColumnOrName,
    cuts: tuple[int, int] = (1000, 5000),
    null_label: str = "Premium",
) -> Column:
    """Map a price to Budget, Medium or Premium. ``cuts`` is the inclusive range for Medium."""
    price = as_column(price)
    return (
        when(price.isNull(), null_label)
        .when(price < cuts[0], "Budget")
        .when(price <= cuts[1], "Medium")
        .otherwise("Premium")
    )


def tier_products(state: DataFrame) -> DataFrame:
    """Add each product's price tier and set ``created_at`` to midnight on its first load date."""
    return fill_blank(state, "category", DEFAULT_CATEGORY).select(
        *FILE_COLUMNS,
        price_tier("price").alias("price_category"),
        col("first_load_date").cast("timestamp_ntz").alias("created_at"),
        *ORDER_COLUMNS,
    )


def category_summary(products: DataFrame) -> DataFrame:
    """Return the product count and the count, sum and mean of non-null prices per category."""
    return (
        fill_blank(products, "category", DEFAULT_CATEGORY)
        .groupBy("category")
        .agg(
            count("*").alias("products"),
            unrounded_mean("price").alias("mean_price"),
            count("price").alias("priced"),
            F.sum("price").alias("price_sum"),
        )
    )


def weighted_price_summary(categories: DataFrame) -> DataFrame:
    """Return one row with the product count and count-weighted mean price, or zeros if empty.

    Unlike a simple mean, this values products with a null price at their category's mean.
    """
    category_mean = try_divide("price_sum", col("priced").cast("decimal(17,0)"))
    weighted_price = category_mean.cast("decimal(26,18)") * col("products").cast(
        "decimal(11,0)"
    )
    total_products = coalesce(F.sum("products"), lit(0))
    # Repeating decimals lose precision at scale 18. Pre-round the sum so ties round correctly.
    weighted_mean = rounded_ratio(F.round(F.sum(weighted_price), 9), total_products, 2)
    return categories.agg(
        total_products.alias("total_products"),
        coalesce(weighted_mean, lit(0))
        .cast("decimal(10,2)")
        .alias("overall_mean_price"),
    )


def summary_report(products: DataFrame) -> DataFrame:
    """Return one row per category, including the overall product count and weighted mean price."""
    categories = materialize_if_large(category_summary(products), "categories")
    overall = weighted_price_summary(categories).select(struct("*")).scalar()
    report = categories.withColumn("overall", overall)
    return report.select("category", "products", "mean_price", "overall.*")


def invalid_prices(products: DataFrame) -> DataFrame:
    """Return products with a null or non-positive price, with their total count on each row."""
    invalid = products.filter(isnull("price") | (col("price") <= 0)).select(
        *FILE_COLUMNS
    )
    invalid = materialize_if_large(invalid, "invalid-prices")
    return invalid.withColumn("problem_count", invalid.agg(count("*")).scalar())


def build_products_from_feed(feed: DataFrame) -> DataFrame:
    """Return the latest record per product for an initial load, excluding rejected files."""
    typed = cast_feed(feed)
    rejected = materialize_if_large(
        find_rejected_files(typed, FILE_KEY, "row_id"), "refused"
    )
    accepted = exclude_by_keys(typed, rejected, FILE_KEY).select(
        *FILE_COLUMNS, *ORDER_COLUMNS
    )
    return dedup_by_key(accepted, ["id"], ORDER_COLUMNS, keep="last").select(
        *FILE_COLUMNS
    )
