"""DuckDB reference SQL for the product and user feed queries."""

from millrace.queries.sql_parts import (
    try_cast_decimal,
    try_cast_integer,
    rounded_quotient,
    strip_whitespace,
)

_TYPED_FEED = f"""
SELECT *, id IS NULL OR name IS NULL OR (has_price AND price IS NULL) AS bad
FROM (
    SELECT row_id, file_name, load_date, {try_cast_integer("f.id", "BIGINT")} AS id,
        nullif(name, '') AS name, {try_cast_decimal("f.price", "DECIMAL(10,2)")} AS price,
        nullif(category, '') AS category, coalesce(f.price <> '', false) AS has_price
    FROM product_feed f
)
"""

_LOADED_PRODUCTS = f"""
SELECT *, min(load_date) OVER (PARTITION BY id) AS first_date
FROM (
    SELECT * FROM ({_TYPED_FEED}) QUALIFY NOT bool_or(bad) OVER (PARTITION BY load_date, file_name)
)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY load_date DESC, row_id DESC) = 1
"""

PRODUCT_FEED_LOAD = f"SELECT id, name, price, category FROM ({_LOADED_PRODUCTS})"

PRODUCT_REFUSED_FILES = f"""
SELECT load_date, file_name, count(*) AS bad_rows, min(row_id) AS first_bad_row
FROM ({_TYPED_FEED}) WHERE bad GROUP BY load_date, file_name
"""

STREAM_PRODUCT_UPSERT = PRODUCT_FEED_LOAD

PRODUCT_TIER_REFRESH = f"""
SELECT id, name, price, coalesce(category, 'Unknown') AS category,
    if(price <= 5000, if(price >= 1000, 'Medium', 'Budget'), 'Premium') AS price_category,
    CAST(first_date AS TIMESTAMP) AS created_at
FROM ({_LOADED_PRODUCTS})
"""

PRODUCT_SUMMARY_REPORT = f"""
SELECT * EXCLUDE (worth),
    CAST({rounded_quotient("worth", "total_products", 2)} AS DECIMAL(10,2)) AS overall_mean_price
FROM (
    SELECT *, CAST(sum(products) OVER () AS BIGINT) AS total_products,
        round(sum(coalesce(mean_price, 0) * products) OVER (), 6) AS worth
    FROM (
        SELECT coalesce(category, 'Unknown') AS category, count(*) AS products,
            CAST(avg(price) AS DOUBLE) AS mean_price
        FROM ({_LOADED_PRODUCTS}) GROUP BY 1
    )
)
"""

PRODUCT_QUALITY_REPORT = f"""
SELECT *, count(*) OVER () AS problem_count
FROM ({PRODUCT_FEED_LOAD}) WHERE coalesce(price, 0) <= 0
"""

_USER_RECORDS = f"""
WITH records AS (
    SELECT * FROM text_lines WHERE feed = 'users_csv'
    QUALIFY line_id > min(line_id) OVER (PARTITION BY landed_on, file_name)
),
split AS (
    SELECT *, list_transform(
        regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda field: if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
    ) AS fields
    FROM records
),
fields AS (
    SELECT landed_on, file_name, line_id, line,
        nullif({strip_whitespace("fields[1]")}, '') AS id_text, nullif({strip_whitespace("fields[2]")}, '') AS name,
        nullif({strip_whitespace("fields[3]")}, '') AS age_text,
        {strip_whitespace("nullif(fields[4], '')")} AS city
    FROM split
),
typed AS (
    SELECT *, {try_cast_integer("id_text", "BIGINT")} AS id, {try_cast_integer("age_text")} AS age FROM fields
)
SELECT *, bool_or((id IS NULL) <> (id_text IS NULL) OR (age IS NULL) <> (age_text IS NULL))
    OVER (PARTITION BY landed_on, file_name) AS refused
FROM typed
"""

USER_FEED_LOAD = f"""
SELECT id, name, age, city, CAST(min(landed_on) OVER (PARTITION BY id) AS TIMESTAMP) AS created_at
FROM ({_USER_RECORDS}) WHERE NOT refused AND id IS NOT NULL AND name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_on DESC, line_id DESC) = 1
"""

USER_FEED_SKIPPED_ROWS = f"""
SELECT landed_on, file_name, line_id, line
FROM ({_USER_RECORDS}) WHERE NOT refused AND (id IS NULL OR name IS NULL)
"""
