"""Brute-force reference implementations of the jobs that cannot be expressed in SQL.

They share no code with the library.
"""

import json
import re
from decimal import ROUND_HALF_UP, Decimal, localcontext
from html.parser import HTMLParser
from urllib.parse import urljoin

import pyarrow.parquet as pq

PRODUCT_PATH_PREFIX = "/catalog/products/"
REPAIRABLE_COLUMNS = ("item", "total_spent", "quantity", "price_per_unit")


def read_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


class Node:
    def __init__(self, tag, attributes, parent):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.children = []

    def find_all(self, selector):
        tag, *classes = selector.split(".")
        for child in self.children:
            if isinstance(child, Node):
                child_classes = (child.attributes.get("class") or "").split()
                if child.tag == tag and all(name in child_classes for name in classes):
                    yield child
                yield from child.find_all(selector)

    def find(self, selector):
        return next(self.find_all(selector), None)

    def text(self):
        fragments = (
            c.text() if isinstance(c, Node) else c.strip() for c in self.children
        )
        return "" if self.tag in ("script", "style") else "".join(fragments)


def prose(node) -> str:
    def extract_text(part) -> str:
        if isinstance(part, str):
            return part
        return (
            ""
            if part.tag in ("script", "style")
            else "".join(map(extract_text, part.children))
        )

    return " ".join(extract_text(node).split())


class HtmlTreeParser(HTMLParser):
    def __init__(self, markup):
        super().__init__()
        self.root = self.current = Node("", {}, None)
        self.feed(markup + "<")

    def handle_starttag(self, tag, attrs):
        if tag in ("p", "a", "li"):
            self.handle_endtag(tag)
        node = Node(tag, dict(attrs), self.current)
        self.current.children.append(node)
        if tag not in ("br", "img", "meta"):
            self.current = node

    def handle_endtag(self, tag):
        node = self.current
        while node and node.tag != tag:
            node = node.parent
        if node:
            self.current = node.parent

    def handle_data(self, data):
        self.current.children.append(data)


def get_fetched_pages(pages, kind):
    matches = [
        page
        for page in pages
        if page["page_kind"] == kind and page["http_status"] == 200
    ]
    return sorted(matches, key=lambda page: page["fetch_id"])


def extract_product_key(url):
    return (
        url[url.rindex(PRODUCT_PATH_PREFIX) + len(PRODUCT_PATH_PREFIX) :].strip("/")
        if PRODUCT_PATH_PREFIX in url
        else None
    )


def extract_product(page) -> dict:
    root = HtmlTreeParser(page["body"]).root

    def find_text(selector):
        return root.find(selector) and root.find(selector).text()

    breadcrumb_node = root.find("ul.breadcrumbs")
    rating_node = root.find("div.active-stars")
    breadcrumbs = (
        [link.text() for link in breadcrumb_node.find_all("a") if link.text()]
        if breadcrumb_node
        else []
    )
    breadcrumbs += [None] * 3
    reviews = find_text("div.text-caption-1-medium.text-text-brand")
    return {
        "fetch_id": page["fetch_id"],
        "sku": extract_product_key(page["url"]),
        "category": breadcrumbs[1],
        "subcategory": breadcrumbs[2],
        "name": find_text("h1.ui-h1.text-title-2-medium"),
        "price": find_text("strong.product-price__simple-current"),
        "old_price": find_text("span.product-price__simple-old"),
        "discount": find_text("span.product-price__simple-discount"),
        "rating": rating_node
        and len(list(rating_node.find_all("div.icon-svg-box.active"))),
        "reviews": reviews and reviews.split()[0],
        "parsed_date": page["fetched_at"].date(),
        "product_url": page["url"],
    }


def products(pages) -> list[dict]:
    return [
        extract_product(page)
        for page in get_fetched_pages(pages, "product")
        if page["body"]
    ]


def extract_product_links(page) -> list[tuple]:
    anchors = HtmlTreeParser(page["body"] or "").root.find_all(
        "a.product-card__name-link"
    )
    hrefs = [anchor.attributes.get("href") or "" for anchor in anchors]
    return [
        (urljoin(page["url"], href), extract_product_key(href))
        for href in hrefs
        if PRODUCT_PATH_PREFIX in href
    ]


def walk(pages, category, gaps=None):
    """Paginate through a category's listing, yielding (page number, position, article).

    If a missing, malformed or empty page stops pagination, record it in ``gaps``.
    """
    gaps = [] if gaps is None else gaps
    pages_by_number = {
        p["list_page"]: p
        for p in get_fetched_pages(pages, "api")
        if p["list_category"] == category
    }
    page_number = 1
    while page_number in pages_by_number:
        try:
            response = json.loads(pages_by_number[page_number]["body"] or "")
        except ValueError:
            break
        raw_articles = [
            r.get("article") for r in response.get("results", []) if isinstance(r, dict)
        ]
        articles = [
            article for article in raw_articles if article and isinstance(article, str)
        ]
        yield from (
            (page_number, position, article)
            for position, article in enumerate(articles, 1)
        )
        pagination = response.get("pagination")
        if not articles:
            break
        if not isinstance(pagination, dict) or not pagination.get("next_page_params"):
            return
        page_number += 1
    gaps.append((category, page_number))


def parse_integer(text, bits=32):
    if text is not None and re.fullmatch(r" *[+-]?[0-9]+ *", text):
        return int(text) if -(2 ** (bits - 1)) <= int(text) < 2 ** (bits - 1) else None
    return None


def clean_product(product: dict) -> dict:
    is_ring = any(
        word in (product["name"] or "").lower() for word in ("кольцо", "печатка")
    )
    discount = parse_integer(
        (product["discount"] or "").replace("−", "-").replace("%", "")
    )
    return {name: value for name, value in product.items() if name != "fetch_id"} | {
        "sku": parse_integer(product["sku"], 64),
        "category": "Кольца" if is_ring else product["category"],
        "price": parse_integer(re.sub("[^0-9]", "", product["price"] or "")),
        "old_price": parse_integer(re.sub("[^0-9]", "", product["old_price"] or "")),
        "discount": discount and abs(discount),
        "reviews": parse_integer((product["reviews"] or "").replace("Без", "0")),
        "product_url": product["product_url"].removesuffix("%7C"),
    }


def _round_or_none(value: Decimal, scale: int, limit: int):
    result = value.quantize(Decimal(1).scaleb(-scale), ROUND_HALF_UP)
    return result if abs(result) < limit else None


def _fill_missing_values(sale: dict, catalog: set) -> None:
    def get_single_or_none(values):
        return values[0] if len(values) == 1 else None

    item_prices = [
        (item, price)
        for category, item, price in catalog
        if category == sale["category"]
    ]
    if sale["item"] is None:
        sale["item"] = get_single_or_none(
            [item for item, price in item_prices if price == sale["price_per_unit"]]
        )
    catalog_price = get_single_or_none(
        [price for item, price in item_prices if item == sale["item"]]
    )
    if sale["total_spent"] is None and None not in (catalog_price, sale["quantity"]):
        sale["total_spent"] = _round_or_none(
            catalog_price * sale["quantity"], 1, 10**16
        )
    total = sale["total_spent"]
    if sale["quantity"] is None and total is not None and sale["price_per_unit"]:
        sale["quantity"] = _round_or_none(total / sale["price_per_unit"], 0, 2**31)
    if sale["price_per_unit"] is None and total is not None and sale["quantity"]:
        sale["price_per_unit"] = _round_or_none(total / sale["quantity"], 2, 10**8)


def repair_to_fixpoint(sales: list[dict]) -> list[dict]:
    """Impute missing values in typed sales in place until convergence. Return complete rows."""

    def count_missing(sale):
        return sum(sale[name] is None for name in REPAIRABLE_COLUMNS)

    for sale in sales:
        sale["completed_in_round"] = 0
    round_number, missing_count = 0, None
    while missing_count != (missing_count := sum(map(count_missing, sales))):
        round_number += 1
        entries = {
            (sale["category"], sale["item"], sale["price_per_unit"]) for sale in sales
        }
        catalog = {entry for entry in entries if None not in entry}
        for sale in filter(count_missing, sales):
            with localcontext(prec=60):
                _fill_missing_values(sale, catalog)
            sale["completed_in_round"] = round_number
    return [sale for sale in sales if not count_missing(sale)]
