"""Test HTML extraction and listing pagination against a standard library reference parser."""

import csv
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, concat, length, lit

from millrace.functions.html import Selector, resolve_link, select_elements
from millrace.jobs.crawl import export_categories, pages_to_products
from millrace.plans.crawl import extract_fields, extract_listing_articles
from millrace.queries import crawl
from millrace.queries.inputs import RUN_TIME, SCHEMAS, TODAY, table
from tests import brute_force
from tests.compare import assert_rows, get_explain_output, collect_rows

PRODUCT_URL = "https://shop.example/catalog/products/"


@pytest.fixture
def pages(data_dir):
    return brute_force.read_table(data_dir, "shop_pages")


def get_categories(pages):
    return {page["list_category"] for page in pages} - {None}


def build_expected_products(pages):
    latest_by_sku = {product["sku"]: product for product in brute_force.products(pages)}
    return [
        (
            category,
            page,
            position,
            latest_by_sku[sku] | {"product_url": PRODUCT_URL + sku},
        )
        for category in get_categories(pages)
        for page, position, sku in brute_force.walk(pages, category)
        if sku in latest_by_sku
    ]


def test_product_page_extract(spark, data_dir, pages):
    assert_rows(
        crawl.product_page_extract(spark, data_dir), brute_force.products(pages)
    )


def test_catalog_link_extract(spark, data_dir, pages):
    expected = [
        (page["fetch_id"], position, *link)
        for page in brute_force.get_fetched_pages(pages, "catalog")
        for position, link in enumerate(brute_force.extract_product_links(page), 1)
    ]
    assert_rows(crawl.catalog_link_extract(spark, data_dir), expected)


def test_discovery_falls_back_to_latest_catalog_page(spark, data_dir, pages):
    catalog_pages = {
        page["list_category"]: page
        for page in brute_force.get_fetched_pages(pages, "catalog")
    }
    expected = []
    for category in get_categories(pages):
        articles = [article for _, _, article in brute_force.walk(pages, category)]
        expected += [
            (category, "api", article, PRODUCT_URL + article) for article in articles
        ]
        if not articles and category in catalog_pages:
            links = brute_force.extract_product_links(catalog_pages[category])
            expected += [(category, "catalog", article, url) for url, article in links]
    assert_rows(crawl.product_discovery(spark, data_dir), expected)


def test_refetch_list(spark, data_dir, pages):
    def build_refetch_row(kind, target, page_number, predicate):
        attempts = sorted(filter(predicate, pages), key=lambda page: page["fetch_id"])
        attempts = [page for page in attempts if page["page_kind"] == kind]
        last_attempt = (
            (attempts[-1]["http_status"], attempts[-1]["fetched_at"])
            if attempts
            else (None, None)
        )
        return kind, target, page_number, len(attempts), *last_attempt

    gaps = []
    for category in get_categories(pages):
        list(brute_force.walk(pages, category, gaps))
    listed_skus = {
        row.article for row in crawl.product_discovery(spark, data_dir).collect()
    }
    missing_skus = listed_skus - {
        product["sku"] for product in brute_force.products(pages)
    }
    expected = [
        build_refetch_row(
            "api", *gap, lambda page: (page["list_category"], page["list_page"]) == gap
        )
        for gap in gaps
    ] + [
        build_refetch_row(
            "product",
            sku,
            None,
            lambda page: brute_force.extract_product_key(page["url"]) == sku,
        )
        for sku in missing_skus
    ]
    assert_rows(crawl.crawl_refetch_list(spark, data_dir), expected)


def test_listing_extraction_tolerates_duplicate_json_keys(frame):
    body = '{"results": [{"article": "old", "article": "1"}, {"article": "2", "x": 1, "x": 2}]}'
    pages_df = frame(
        SCHEMAS["shop_pages"], (1, "api", "", "rings", 1, RUN_TIME, 200, body)
    )
    assert collect_rows(extract_listing_articles(pages_df, "").select("article")) == [
        ("1",),
        ("2",),
    ]


def test_category_scrape(spark, data_dir, pages):
    expected = [
        (*listing_key, *list(product.values())[1:])
        for *listing_key, product in build_expected_products(pages)
    ]
    assert_rows(crawl.category_scrape_export(spark, data_dir), expected)


def test_exports_to_product_table_enforces_constraints(spark, data_dir, pages):
    cleaned_rows = [
        brute_force.clean_product(product)
        for *_, product in build_expected_products(pages)
    ]
    complete_rows = [
        row
        for row in cleaned_rows
        if None not in (row["sku"], row["name"], row["reviews"])
    ]
    valid_rows = [
        row
        for row in complete_rows
        if (row["discount"] or 0) <= 100 and (row["rating"] or 0) <= 5
    ]
    expected = {row["sku"]: (*row.values(), RUN_TIME) for row in valid_rows}
    assert_rows(crawl.exports_to_product_table(spark, data_dir), expected.values())


def test_pages_to_product_table(spark, data_dir, pages):
    cleaned_rows = [
        brute_force.clean_product(product)
        for product in reversed(brute_force.products(pages))
    ]
    first_by_sku = {
        row["sku"]: (*row.values(), "2024-08-01 00:00:00") for row in cleaned_rows
    }
    first_by_sku.pop(None, None)
    assert_rows(crawl.pages_to_product_table(spark, data_dir), first_by_sku.values())


def test_extracts_fields_from_malformed_pages(spark, data_dir):
    expected = []
    for page in brute_force.read_table(data_dir, "pages"):
        root = brute_force.HtmlTreeParser(page["html"] or "").root
        for field, selector in crawl.ARTICLE_FIELDS.items():
            scope = root.find(selector.inside) if selector.inside else root
            nodes = list(scope.find_all(selector.element)) if scope else []
            for position, node in enumerate(nodes[:1] if selector.first else nodes, 1):
                href = node.attributes.get("href")
                link = href and brute_force.urljoin(page["url"] or "", href)
                expected.append(
                    (page["page_id"], field, position, brute_force.prose(node), link)
                )
    assert_rows(crawl.broken_page_field_extract(spark, data_dir), expected)


def test_extracts_fields_from_misnested_pages(frame):
    # Synthetic malformed HTML, mapped to the expected paragraph and advert texts.
    cases = {
        "<article><p>one</article><p>no<article><p>two<article><p>3": (
            ["one", "two", "3"],
            [],
        ),
        "<article><p>text<div class=ad>BUY</div><h2>Next</h2>": (["text"], ["BUY"]),
        "<article><b><p>one</b> two</p>": (["one two"], []),
        "<article><h1>Open<p>a<br>b<span> c</i><p>d</h2>e": (["a b c", "de"], []),
        "<div class=ad>a<div class='x ad'>b</div>c<div>d": ([], ["a c d", "b"]),
        "<div class=ad>x" * 4_000: ([], ["x"] * 4_000),
    }
    pages_df = frame("page_id int, html string", *enumerate(cases)).withColumn(
        "url", lit("")
    )
    actual = sorted(
        collect_rows(extract_fields(pages_df, "page_id", "html", crawl.ARTICLE_FIELDS))
    )
    for page_id, expected in enumerate(cases.values()):
        for field, texts in zip(("paragraph", "advert"), expected):
            assert [row[3] for row in actual if row[:2] == (page_id, field)] == texts


def test_misnested_page_text_is_not_duplicated(spark, small_dir):
    fields_df = crawl.misnested_page_field_extract(spark, small_dir)
    sizes_df = fields_df.groupBy("page_id", "field").agg(
        F.sum(length("text")).alias("size")
    )
    joined_df = sizes_df.join(table(spark, small_dir, "broken_pages"), "page_id")
    size_check_df = joined_df.groupBy("field").agg(
        bool_and(col("size") <= length("html"))
    )
    assert dict(collect_rows(size_check_df)) == dict.fromkeys(
        crawl.ARTICLE_FIELDS, True
    )


def test_product_page_matches_known_values(spark, awkward_dir):
    product_df = crawl.product_page_extract(spark, awkward_dir).filter("sku = '3'")
    assert collect_rows(product_df.drop("fetch_id", "parsed_date", "product_url")) == [
        ("3", "Акции", "Сузором", "Кольцо «A & B»", "4\xa0990₽", None, "−45%", 1, "Без")
    ]


def test_each_page_is_parsed_once(spark, small_dir):
    products_df = crawl.product_page_extract(spark, small_dir).filter(
        "rating > 1 AND name <> price"
    )
    assert get_explain_output(products_df).count(") ArrowEvalPython") == 1


def test_one_export_per_category_with_products(spark, awkward_dir, folder):
    pages_df = table(spark, awkward_dir, "shop_pages")
    result = export_categories(pages_df, crawl.SHOP_URL, folder, TODAY)
    export_dir = Path(result.facts["exports"])
    partition_names = {path.name for path in export_dir.glob("export=*")}
    categories = ("", "a%2Fb%3Dc", "full", "gap", "hollow", "odd")
    assert partition_names == {f"export={category}_20240801" for category in categories}
    (file,) = (export_dir / "export=full_20240801").glob("*.csv")
    rows = list(csv.DictReader(file.read_text(encoding="utf-8").splitlines()))
    assert [row["sku"] for row in rows] == ["1", "1", "2"]
    assert len(rows[0]) == 11
    skipped_df = result.reports["skipped_articles"]
    assert_rows(skipped_df, [("full", 1, 3, "absent"), ("full", 2, 2, "02")])


def test_long_categories_get_short_unique_export_names(spark, awkward_dir, folder):
    pages_df = table(spark, awkward_dir, "shop_pages")
    long_names_df = pages_df.withColumn(
        "list_category", concat(lit("😀/" * 150), "list_category")
    )
    export_dir = export_categories(long_names_df, crawl.SHOP_URL, folder, TODAY).facts[
        "exports"
    ]
    assert len(list(Path(export_dir).glob("export=*_20240801"))) == 6


def test_pages_to_products_is_idempotent(spark, awkward_dir, folder):
    pages_df = table(spark, awkward_dir, "shop_pages")
    first_run, second_run = (
        pages_to_products(pages_df, folder, RUN_TIME) for _ in range(2)
    )
    assert (first_run.facts["rows_inserted"], second_run.facts["rows_inserted"]) == (
        3,
        0,
    )
    assert second_run.facts["rows_rejected"] == 2
    assert_rows(second_run.rows, first_run.rows)


# Synthetic malformed HTML, mapped to the expected text of each "b.x" element.
MALFORMED_HTML_CASES = {
    "<b class=x>a < b <3</b>": ["a < b <3"],
    "<b class=x>a <!-- </b> --> b<script>'</b>'</script><style>c</style></b>": ["ab"],
    "<b class=x>open<i>deeper": ["opendeeper"],
    "<p><b class=x>ends with its parent</p>after": ["ends with its parent"],
    "<b class=x>stray</i></u> end</b>": ["strayend"],
    "<b class=x>out<b class=x>in</b>out</b>": ["outinout", "in"],
    "<![if x]><?php ?><!><!--><b class=x>after junk</b>": ["after junk"],
    "<b class='xx x-y'>no</b><b data-class=x>no</b><b title=' class=x '>no</b>": [],
    "<b class=x>cut <!-- <b class=x>in a comment": ["cut"],
    '<b class=x>cut <i title="in a > quote': ["cut"],
    "<b class=x>AT&T &copy 1 &#x451;&#0;&nope;</b>": ["AT&T © 1 ё\ufffd&nope;"],
    "<b class=x>1&nbsp990</b>": ["1\xa0990"],
    "<a>open<div><b class=x>a<a>b</a>c</b></div>": ["abc"],
    "<b class='x'/>empty": [""],
    "<i>" * 50_000 + "</u>" * 50_000 + "<b class=x>deep": ["deep"],
    "<b class=x>before" + "<a " * 50_000: ["before"],
}


def test_select_elements_handles_malformed_html(frame):
    pages_df = frame("number int, markup string", *enumerate(MALFORMED_HTML_CASES))
    elements = select_elements(col("markup"), lit("http://a/"), {"b": Selector("b.x")})
    assert_rows(
        pages_df.select("number", elements["b"]["text"]),
        enumerate(MALFORMED_HTML_CASES.values()),
    )


@pytest.mark.parametrize(
    ("href", "resolved"),
    [
        ("g:h", "g:h"),
        ("g", "http://a/b/c/g"),
        ("/./g", "http://a/g"),
        ("//g", "http://g"),
        ("?y", "http://a/b/c/d;p?y"),
        ("#s", "http://a/b/c/d;p?q#s"),
        ("", "http://a/b/c/d;p?q"),
        ("..", "http://a/b/"),
        ("../../../g", "http://a/g"),
        ("./g/.", "http://a/b/c/g/"),
        ("g?y/../x#s/../x", "http://a/b/c/g?y/../x#s/../x"),
        ("g//h?#", "http://a/b/c/g//h?#"),
        ("https://x/a/../b", "https://x/b"),
        ("//[broken/x", "http://[broken/x"),
    ],
)
def test_resolve_link_follows_rfc_3986(href, resolved):
    assert resolve_link("http://a/b/c/d;p?q", href) == resolved
