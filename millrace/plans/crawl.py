"""Extract products from stored shop responses by parsing pages and resolving listing pagination."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_size,
    bool_or,
    col,
    concat,
    count,
    get,
    inline,
    isnotnull,
    lit,
    max_by,
    min_by,
    nvl,
    posexplode,
    regexp_extract,
    struct,
    to_date,
    when,
    zeroifnull,
)

from millrace.functions.html import Selector, select_elements
from millrace.functions.json_values import is_truthy, json_list, json_member, json_text
from millrace.functions.text import WHITE_SPACE, url_key
from millrace.operators.cleaning import dedup_by_key
from millrace.operators.joins import exclude_by_keys
from millrace.operators.rows import (
    compute_once,
    decode_documents,
    stack_columns,
    union_labelled,
)
from millrace.operators.skew import (
    lookup_join,
    materialize_if_large,
    ensure_parallelism,
)
from millrace.sources.workspace import materialize

PRODUCT_PATH = "/catalog/products/"

# CSS selectors for each value in the shop's HTML.
PRODUCT_LINK = Selector("a.product-card__name-link", text=None)
PRODUCT_FIELDS = {
    "name": Selector("h1.ui-h1.text-title-2-medium", first=True),
    "price": Selector("strong.product-price__simple-current", first=True),
    "old_price": Selector("span.product-price__simple-old", first=True),
    "discount": Selector("span.product-price__simple-discount", first=True),
    "reviews": Selector("div.text-caption-1-medium.text-text-brand", first=True),
    "crumbs": Selector("a", inside="ul.breadcrumbs"),
    "stars": Selector("div.icon-svg-box.active", inside="div.active-stars", text=None),
}

PAGE_KEY = ("list_category", "list_page")


def _filter_fetched_pages(pages: DataFrame, page_kind: str) -> DataFrame:
    return pages.filter((col("page_kind") == page_kind) & (col("http_status") == 200))


def _with_elements(
    pages: DataFrame, key: str, html_col: str, selectors: Mapping[str, Selector]
) -> DataFrame:
    non_empty = ensure_parallelism(pages.filter(col(html_col) != ""), key)
    return compute_once(
        non_empty, found=select_elements(col(html_col), col("url"), selectors)
    )


def extract_fields(
    pages: DataFrame, key: str, html_col: str, selectors: Mapping[str, Selector]
) -> DataFrame:
    """Return one row per page, field and matching element, with its text and any absolute link."""
    fields = {name: col("found")[name] for name in selectors}
    parsed = _with_elements(pages, key, html_col, selectors)
    elements = stack_columns(parsed, fields, "field", "elements", keep=[key]).select(
        key, "field", posexplode("elements").alias("position", "element")
    )
    return elements.select(
        key,
        "field",
        (col("position") + 1).alias("match_no"),
        "element.text",
        col("element.url").alias("link"),
    )


def extract_products(pages: DataFrame) -> DataFrame:
    """Extract the displayed fields of each fetched product page. Missing elements yield null."""

    def get_text(field: str) -> Column:
        return get(col("found")[field], 0)["text"]

    breadcrumbs = array_remove("found.crumbs.text", "")
    return _with_elements(
        _filter_fetched_pages(pages, "product"), "fetch_id", "body", PRODUCT_FIELDS
    ).select(
        "fetch_id",
        url_key("url", PRODUCT_PATH).alias("sku"),
        get(breadcrumbs, 1).alias("category"),
        get(breadcrumbs, 2).alias("subcategory"),
        *[
            get_text(name).alias(name)
            for name in ("name", "price", "old_price", "discount")
        ],
        array_size("found.stars").alias("rating"),
        regexp_extract(get_text("reviews"), f"^[^{WHITE_SPACE}]*", 0).alias("reviews"),
        to_date("fetched_at").alias("parsed_date"),
        col("url").alias("product_url"),
    )


def extract_links(pages: DataFrame) -> DataFrame:
    """Extract the product links from each fetched catalogue page, numbered in page order."""
    parsed = _with_elements(
        _filter_fetched_pages(pages, "catalog"),
        "fetch_id",
        "body",
        {"links": PRODUCT_LINK},
    )
    product_links = F.filter(
        "found.links", lambda link: link["href"].contains(PRODUCT_PATH)
    )
    links = parsed.select(
        "fetch_id", "list_category", posexplode(product_links).alias("at", "link")
    )
    return links.select(
        "fetch_id",
        "list_category",
        (col("at") + 1).alias("link_no"),
        col("link.url").alias("product_url"),
        url_key("link.href", PRODUCT_PATH).alias("article"),
    )


def _listing_pages(pages: DataFrame) -> DataFrame:
    """Parse each fetched listing response into its ``articles``, if any, and ``has_next``."""
    fields = {
        "results": json_list(lambda result: json_text(json_member(result, "article"))),
        "pagination": lambda pagination: is_truthy(
            json_member(pagination, "next_page_params")
        ),
    }
    return decode_documents(_filter_fetched_pages(pages, "api"), "body", fields).select(
        "fetch_id",
        *PAGE_KEY,
        F.filter("results", lambda article: article != "").alias("articles"),
        col("pagination").alias("has_next"),
    )


def _explode_articles(listings: DataFrame, shop_url: str) -> DataFrame:
    articles = listings.select("*", posexplode("articles").alias("at", "article"))
    return articles.select(
        "fetch_id",
        (col("at") + 1).alias("list_position"),
        *PAGE_KEY,
        "article",
        concat(lit(shop_url.rstrip("/") + PRODUCT_PATH), "article").alias(
            "product_url"
        ),
        "has_next",
    )


def extract_listing_articles(pages: DataFrame, shop_url: str) -> DataFrame:
    """Extract the articles of each fetched listing response. Malformed responses yield no rows."""
    return _explode_articles(_listing_pages(pages), shop_url)


def _resolve_pagination(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the non-empty listing pages and the exclusive ``end_page`` of their categories.

    No iteration is needed: each page flags whether it links to the next, and ``end_page`` is the
    lowest page that is missing or not linked to. ``is_gap`` is true if that page was linked to.
    """
    listings = _listing_pages(
        pages.filter(isnotnull("list_category") & (col("list_page") >= 1))
    )
    latest = dedup_by_key(listings, PAGE_KEY, ["fetch_id"], keep="last")
    non_empty = materialize(latest.filter(array_size("articles") > 0), "listings")

    def make_marker(page: Column, present: bool, linked: Column) -> Column:
        return struct(
            page.alias("page"), lit(present).alias("present"), linked.alias("led_to")
        )

    page = col("list_page").cast("bigint")
    page_markers = array(
        make_marker(lit(1).cast("bigint"), False, lit(True)),
        make_marker(page, True, lit(False)),
        make_marker(page + 1, False, col("has_next")),
    )
    end_pages = (
        non_empty.select("list_category", inline(page_markers))
        .groupBy("list_category", "page")
        .agg(bool_or("present").alias("present"), bool_or("led_to").alias("led_to"))
        .filter("NOT (present AND led_to)")
        .groupBy("list_category")
        .agg(F.min("page").alias("end_page"), min_by("led_to", "page").alias("is_gap"))
    )
    return non_empty, end_pages


def _articles_before_end_page(
    listings: DataFrame, end_pages: DataFrame, shop_url: str
) -> DataFrame:
    with_end_page = lookup_join(listings, end_pages, ["list_category"], "inner")
    return _explode_articles(with_end_page.filter("list_page < end_page"), shop_url)


def extract_paginated_articles(pages: DataFrame, shop_url: str) -> DataFrame:
    """Extract the articles reachable by following each category's pagination from page 1.

    The latest successful fetch of each page is used. Pagination stops at a missing or empty page,
    or after a page with no next page.
    """
    return _articles_before_end_page(*_resolve_pagination(pages), shop_url)


def discover_products(pages: DataFrame, shop_url: str) -> DataFrame:
    """Find each category's products in its listing, or in its catalogue page if none are listed."""
    return _with_catalogue_links(pages, extract_paginated_articles(pages, shop_url))


def find_pages_to_refetch(pages: DataFrame) -> DataFrame:
    """Find the gaps in a crawl, each with its attempt count and the outcome of the last attempt.

    A gap is a missing or empty listing page that interrupts pagination, or a discovered article
    without a usable product page.
    """
    listings, end_pages = _resolve_pagination(pages)
    categories = pages.select("list_category").dropna().distinct()
    listing_gaps = (
        categories.join(end_pages, "list_category", "left")
        .filter("is_gap IS NOT FALSE")
        .select(
            col("list_category").alias("target"), nvl("end_page", lit(1)).alias("page")
        )
    )
    sku = url_key("url", PRODUCT_PATH)
    scraped = (
        _filter_fetched_pages(pages, "product")
        .filter("body != ''")
        .select(sku.alias("target"))
        .distinct()
    )
    discovered = _with_catalogue_links(
        pages, _articles_before_end_page(listings, end_pages, "")
    )
    articles = discovered.select(col("article").alias("target"), lit(0).alias("page"))
    product_gaps = articles.distinct().join(scraped, "target", "left_anti")
    gaps = union_labelled({"api": listing_gaps, "product": product_gaps}, "page_kind")

    is_listing = col("page_kind") == "api"
    attempts = pages.groupBy(
        "page_kind",
        when(is_listing, col("list_category")).otherwise(sku).alias("target"),
        when(is_listing, col("list_page")).otherwise(0).cast("bigint").alias("page"),
    ).agg(
        count("*").alias("attempts"),
        max_by("http_status", "fetch_id").alias("last_status"),
        max_by("fetched_at", "fetch_id").alias("last_fetched_at"),
    )
    return gaps.join(attempts, ["page_kind", "target", "page"], "left").select(
        "page_kind",
        "target",
        when(is_listing, col("page").cast("int")).alias("list_page"),
        zeroifnull("attempts").alias("attempts"),
        "last_status",
        "last_fetched_at",
    )


def _with_catalogue_links(pages: DataFrame, paginated_articles: DataFrame) -> DataFrame:
    columns = ("list_category", "article", "product_url")
    listed = materialize_if_large(paginated_articles.select(*columns), "listed")
    catalogues = _filter_fetched_pages(pages, "catalog").filter(
        isnotnull("list_category")
    )
    latest = catalogues.groupBy("list_category").agg(
        F.max("fetch_id").alias("fetch_id")
    )
    fallback_ids = exclude_by_keys(
        latest, listed.select("list_category").distinct(), ["list_category"]
    )
    # Filter by fetch id first so that only the fallback pages are parsed.
    fallback_pages = catalogues.join(
        materialize_if_large(fallback_ids.select("fetch_id"), "needed"),
        "fetch_id",
        "left_semi",
    )
    sources = {"api": listed, "catalog": extract_links(fallback_pages).select(*columns)}
    discovered = union_labelled(sources, "found_by")
    return discovered.select("list_category", "found_by", "article", "product_url")


def scrape_categories(pages: DataFrame, shop_url: str) -> DataFrame:
    """Join each article in the paginated listings to the fields of its latest product page.

    ``scraped`` is false where no such page was stored.
    """
    extracted = extract_products(pages).drop("product_url").filter(isnotnull("sku"))
    products = dedup_by_key(extracted, ["sku"], ["fetch_id"], keep="last")
    listed = extract_paginated_articles(pages, shop_url).select(
        *PAGE_KEY, "list_position", col("article").alias("sku"), "product_url"
    )
    return lookup_join(listed, products, ["sku"]).select(
        *PAGE_KEY,
        "list_position",
        *products.drop("fetch_id").columns,
        "product_url",
        isnotnull("fetch_id").alias("scraped"),
    )
