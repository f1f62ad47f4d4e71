"""DuckDB reference SQL for the listing queries."""

from millrace.queries.sql_parts import try_cast_decimal, try_cast_integer, try_cast_date

_CATEGORY = "if(regexp_matches(lower(name), 'кольцо|печатка'), 'Кольца', category)"


def _digits_to_integer_sql(column: str) -> str:
    return try_cast_integer(f"regexp_replace({column}, '[^0-9]', '', 'g')")


def _flagged_rows_sql(
    relation: str, label_column: str, conditions: dict[str, str]
) -> str:
    label_exprs = ", ".join(
        f"if({condition}, '{label}', NULL)" for label, condition in conditions.items()
    )
    flagged = (
        f"SELECT row_id, unnest([{label_exprs}]) AS {label_column} FROM {relation}"
    )
    return f"SELECT * FROM ({flagged}) WHERE {label_column} IS NOT NULL"


RAW_LISTING_LANDING = f"""
SELECT * EXCLUDE (row_id) FROM (
    SELECT * REPLACE ({try_cast_integer("sku", "BIGINT")} AS sku, {try_cast_date("parsed_date")} AS parsed_date)
    FROM raw_listings WHERE parsed_date IS NULL OR {try_cast_date("parsed_date")} IS NOT NULL
)
WHERE sku IS NOT NULL
QUALIFY row_id = min(row_id) OVER (PARTITION BY sku)
"""

_DISCOUNT = try_cast_integer(
    "replace(replace(discount, chr(8722), '-'), '%', '')", "HUGEINT"
)

LISTING_CLEAN = f"""
SELECT row_id, {try_cast_integer("sku", "BIGINT")} AS sku, {_CATEGORY} AS category, subcategory, name,
    {_digits_to_integer_sql("price")} AS price, {_digits_to_integer_sql("old_price")} AS old_price,
    TRY_CAST(abs({_DISCOUNT}) AS INTEGER) AS discount, {try_cast_integer("rating")} AS rating,
    {try_cast_integer("replace(reviews, 'Без', '0')")} AS reviews, {try_cast_date("parsed_date")} AS parsed_date,
    regexp_replace(product_url, '%7C$', '') AS product_url, '2024-08-01 00:00:00' AS inserted_date
FROM raw_listings
"""

LISTING_NULL_COUNTS = f"SELECT count(*) - count(COLUMNS(*)) FROM ({LISTING_CLEAN})"

LISTING_DATABASE_PUBLISH = f"""
SELECT {_CATEGORY} AS category, count(*) AS products FROM ({RAW_LISTING_LANDING}) GROUP BY 1
"""

LISTING_CONSTRAINT_VIOLATIONS = _flagged_rows_sql(
    f"(SELECT *, count(sku) OVER (PARTITION BY sku) AS copies FROM ({LISTING_CLEAN}))",
    "rule",
    {
        "sku_null": "sku IS NULL",
        "name_null": "name IS NULL",
        "reviews_null": "reviews IS NULL",
        "parsed_date_null": "parsed_date IS NULL",
        "product_url_null": "product_url IS NULL",
        "category_length": "length(category) > 255",
        "subcategory_length": "length(subcategory) > 255",
        "name_length": "length(name) > 500",
        "price_range": "price < 0",
        "old_price_range": "old_price < 0",
        "discount_range": "discount NOT BETWEEN 0 AND 100",
        "rating_range": "rating NOT BETWEEN 0 AND 5",
        "sku_unique": "copies > 1",
    },
)

LISTING_CHECKED_UPSERT = f"""
SELECT * EXCLUDE (row_id, inserted_date), TIMESTAMP '2024-08-01' AS upload_at
FROM ({LISTING_CLEAN})
WHERE row_id NOT IN (
    SELECT row_id FROM ({LISTING_CONSTRAINT_VIOLATIONS}) WHERE rule <> 'sku_unique'
)
QUALIFY row_id = max(row_id) OVER (PARTITION BY sku)
"""

LISTING_RAW_FINDINGS = _flagged_rows_sql(
    "raw_listings",
    "finding",
    {
        "category_outside": "category IS DISTINCT FROM 'Кольца'",
        "sku_not_integer": f"{try_cast_integer('sku', 'BIGINT')} IS NULL",
        "negative_price": " OR ".join(
            f"{try_cast_decimal(name, 'DOUBLE')} < 0" for name in ("price", "old_price")
        ),
        "missing_value": "(subcategory || price || old_price || discount) IS NULL",
    },
)

LISTING_VALUE_PROFILE = """
SELECT 'category' AS aspect, category AS label FROM raw_listings
UNION SELECT 'price_symbol', right(price, 1) FROM raw_listings
"""

LISTING_PRICE_CHANGES = f"""
WITH daily AS (
    SELECT sku, parsed_date, price FROM ({LISTING_CLEAN})
    WHERE sku IS NOT NULL AND parsed_date IS NOT NULL AND price IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY sku, parsed_date)
)
SELECT later.*, earlier.parsed_date AS previous_date, earlier.price AS previous_price,
    later.price - earlier.price AS price_change
FROM daily later JOIN daily earlier
ON later.sku = earlier.sku AND earlier.parsed_date < later.parsed_date
QUALIFY previous_date = max(earlier.parsed_date) OVER (PARTITION BY later.sku, later.parsed_date)
    AND price_change <> 0
"""
