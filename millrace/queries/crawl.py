"""Queries over crawled web pages and listing API responses."""

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.html import Selector
from millrace.jobs.crawl import export_categories, pages_to_products
from millrace.jobs.listings import checked_upsert
from millrace.plans import crawl
from millrace.plans.listings import CSV_COLUMNS
from millrace.queries.inputs import RUN_TIME, TODAY, table
from millrace.sources.landing import read_csv_rows
from millrace.sources.workspace import create_scratch_folder

SHOP_URL = "https://shop.example"

ARTICLE_FIELDS = {
    "title": Selector("title", first=True, text="prose"),
    "heading": Selector("h1", text="prose"),
    "subheading": Selector("h2", text="prose"),
    "paragraph": Selector("p", inside="article", every_container=True, text="prose"),
    "advert": Selector("div.ad", text="prose"),
    "price": Selector("span.price", text="prose"),
    "link": Selector("a", text="prose"),
}


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "shop_pages")


def product_page_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract name, prices, discount, breadcrumbs, rating and review count from product pages."""
    return crawl.extract_products(_read_pages(spark, data_dir))


def catalog_link_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract absolute product URLs and article keys from catalogue pages."""
    return crawl.extract_links(_read_pages(spark, data_dir)).drop("list_category")


def listing_article_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract article keys, product URLs and the next-page flag from listing responses."""
    return crawl.extract_listing_articles(_read_pages(spark, data_dir), SHOP_URL)


def product_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each category's product pages from its listing, falling back to its catalogue page."""
    return crawl.discover_products(_read_pages(spark, data_dir), SHOP_URL)


def crawl_refetch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing and product pages missing from the crawl, with their fetch attempt counts.

    The command ``list-refetches`` does this for your own files and locations.
    """
    return crawl.find_pages_to_refetch(_read_pages(spark, data_dir))


def category_scrape_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each category's products to CSV, and return them with their listing position.

    The command ``export-categories`` does this for your own files and locations.
    """
    export_dir = create_scratch_folder(spark, "exports")
    return export_categories(
        _read_pages(spark, data_dir), SHOP_URL, export_dir, TODAY
    ).rows


def exports_to_product_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the validated product table by upserting the CSV exports of all categories."""
    export_dir = create_scratch_folder(spark, "exports")
    exports = export_categories(
        _read_pages(spark, data_dir), SHOP_URL, export_dir, TODAY
    ).facts["exports"]
    scraped_products = read_csv_rows(spark, exports, CSV_COLUMNS)
    return checked_upsert(scraped_products, f"{export_dir}/store", RUN_TIME).rows


def pages_to_product_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned product table from the first stored page for each SKU.

    The command ``pages-to-products`` does this for your own files and locations.
    """
    return pages_to_products(
        _read_pages(spark, data_dir), create_scratch_folder(spark, "crawl"), RUN_TIME
    ).rows


def broken_page_field_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract title, headings, paragraphs, ads, prices and links from pages with unclosed tags."""
    return crawl.extract_fields(
        table(spark, data_dir, "pages"), "page_id", "html", ARTICLE_FIELDS
    )


def misnested_page_field_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract article fields from multi-article pages with misnested tags, across many sites."""
    pages = table(spark, data_dir, "broken_pages")
    return crawl.extract_fields(pages, "page_id", "html", ARTICLE_FIELDS)
