"""DuckDB reference SQL for the retail queries."""

from millrace.queries.sql_parts import (
    try_cast_decimal,
    exact_mean,
    try_cast_date,
    percentage,
    rounded_quotient,
)

_TEXT_COLUMNS = (
    "transaction_id",
    "customer_id",
    "category",
    "item",
    "payment_method",
    "location",
)
_OTHER_COLUMNS = (
    "price_per_unit",
    "quantity",
    "total_spent",
    "transaction_date",
    "discount_applied",
)
_CLEANED_TEXT_COLUMNS = ", ".join(
    f"if(lower(trim({name}, ' ')) IN ('', 'null', 'na', 'none', 'nan'), NULL, {name}) AS {name}"
    for name in _TEXT_COLUMNS
)

_TYPED_SALES = f"""
SELECT {_CLEANED_TEXT_COLUMNS},
    {try_cast_decimal("price_per_unit", "DECIMAL(10,2)")} AS price_per_unit,
    TRY_CAST(trunc({try_cast_decimal("quantity", "DECIMAL(38,18)")}) AS INTEGER) AS quantity,
    {try_cast_decimal("total_spent", "DECIMAL(18,2)")} AS total_spent,
    {try_cast_date("transaction_date")} AS transaction_date,
    CASE
        WHEN lower(trim(discount_applied, ' ')) IN ('true', 'yes', '1', 't', 'y') THEN true
        WHEN lower(trim(discount_applied, ' ')) IN ('false', 'no', '0', 'f', 'n') THEN false
    END AS discount_applied
FROM retail_transactions
"""

RETAIL_TYPED_LOAD = f"""
SELECT * FROM ({_TYPED_SALES})
WHERE COLUMNS([
    'transaction_id', 'customer_id', 'category', 'payment_method', 'location', 'transaction_date'
]) IS NOT NULL
"""

RETAIL_COLUMN_PROFILE = f"WITH typed AS ({_TYPED_SALES})" + "UNION ALL".join(f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
        count(DISTINCT [{name}]) AS distinct_values
    FROM typed
    """ for name in _TEXT_COLUMNS + _OTHER_COLUMNS)

RETAIL_PRICE_CATALOGUE = f"""
SELECT *, count(*) OVER (PARTITION BY category, item) AS price_count,
    count(*) OVER (PARTITION BY category, price_per_unit) AS item_count
FROM (
    SELECT DISTINCT category, item, price_per_unit FROM ({RETAIL_TYPED_LOAD})
    WHERE item IS NOT NULL AND price_per_unit IS NOT NULL
)
"""

RETAIL_AMBIGUOUS_ITEMS = f"""
SELECT DISTINCT category, item, price_count FROM ({RETAIL_PRICE_CATALOGUE}) WHERE price_count > 1
"""

RETAIL_TRANSACTION_ID_CHECK = f"""
SELECT count(*) AS row_count, count(*) FILTER (copy_no = 1) AS distinct_keys,
    count(*) FILTER (copy_no = 2) AS repeated_keys
FROM (SELECT row_number() OVER (PARTITION BY transaction_id) AS copy_no FROM ({_TYPED_SALES}))
"""

_DERIVED_QUANTITY = (
    f"TRY_CAST({rounded_quotient('total_spent', 'price_per_unit', 0)} AS INTEGER)"
)
_DERIVED_PRICE = (
    f"TRY_CAST({rounded_quotient('total_spent', 'quantity', 2)} AS DECIMAL(10,2))"
)

_IMPUTED_SALES = f"""
WITH catalogue AS ({RETAIL_PRICE_CATALOGUE}),
items AS (
    SELECT s.* REPLACE (coalesce(s.item, c.item) AS item)
    FROM ({RETAIL_TYPED_LOAD}) s LEFT JOIN catalogue c
    ON c.category = s.category AND c.price_per_unit = s.price_per_unit AND item_count = 1
),
totals AS (
    SELECT s.* REPLACE (coalesce(total_spent, TRY_CAST(
        round(CAST(quantity AS DECIMAL(20,0)) * c.price_per_unit, 1) AS DECIMAL(18,2)
    )) AS total_spent)
    FROM items s LEFT JOIN catalogue c
    ON c.category = s.category AND c.item = s.item AND price_count = 1
),
quantities AS (SELECT * REPLACE (coalesce(quantity, {_DERIVED_QUANTITY}) AS quantity) FROM totals)
SELECT * REPLACE (coalesce(price_per_unit, {_DERIVED_PRICE}) AS price_per_unit) FROM quantities
"""

RETAIL_REPAIR = f"""
SELECT *, CAST(dayofweek(transaction_date) + 1 AS INTEGER) AS day_of_week,
    CAST(month(transaction_date) AS INTEGER) AS transaction_month
FROM ({_IMPUTED_SALES})
WHERE COLUMNS(['item', 'total_spent', 'quantity', 'price_per_unit']) IS NOT NULL
"""

_NULL_COUNTS = "UNION ALL".join(f"""
    SELECT '{name}' AS column_name,
        (SELECT count(*) FROM typed WHERE {name} IS NULL) AS nulls_before,
        (SELECT count(*) FROM filled WHERE {name} IS NULL) AS nulls_after
    """ for name in ("item", "total_spent", "quantity", "price_per_unit"))

RETAIL_CLEANING_IMPACT = f"""
WITH typed AS ({RETAIL_TYPED_LOAD}), filled AS ({_IMPUTED_SALES})
SELECT *, rows_before - rows_after AS rows_removed,
    {percentage("(rows_before - rows_after)", "rows_before")} AS removed_percent
FROM (
    SELECT *, (SELECT count(*) FROM typed) AS rows_before,
        (SELECT count(*) FROM ({RETAIL_REPAIR})) AS rows_after
    FROM ({_NULL_COUNTS})
)
"""

RETAIL_PATCH_BY_TRANSACTION = f"""
WITH sales AS ({RETAIL_TYPED_LOAD}),
patches AS (
    SELECT transaction_id, min(proposal) AS patch
    FROM (SELECT transaction_id, {_DERIVED_QUANTITY} AS proposal FROM sales WHERE quantity IS NULL)
    GROUP BY transaction_id HAVING count(DISTINCT proposal) = 1
)
SELECT transaction_id, price_per_unit, coalesce(quantity, patch) AS quantity, total_spent,
    sales.quantity IS NULL AND patch IS NOT NULL AS patched
FROM sales LEFT JOIN patches USING (transaction_id)
"""

RETAIL_TOP_CATEGORIES = f"""
SELECT CAST(row_number() OVER (ORDER BY sum(quantity) DESC, category) AS INTEGER) AS place,
    category, CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM ({RETAIL_REPAIR}) GROUP BY category QUALIFY place <= 5
"""

RETAIL_CUSTOMER_VALUE = f"""
SELECT CAST(row_number() OVER (ORDER BY sum(total_spent) DESC, customer_id) AS INTEGER) AS place,
    customer_id, CAST(sum(total_spent) AS DECIMAL(28,2)) AS clv
FROM ({RETAIL_REPAIR}) GROUP BY customer_id QUALIFY place <= 10
"""

RETAIL_MEAN_TICKET = f"""
SELECT dimension, label, CAST({exact_mean("total_spent", 2)} AS DECIMAL(18,2)) AS avg_total_spent
FROM (
    SELECT total_spent, unnest(['payment_method', 'location']) AS dimension,
        unnest([payment_method, location]) AS label
    FROM ({RETAIL_REPAIR})
)
GROUP BY dimension, label
"""

RETAIL_SEASONALITY = f"""
SELECT period_kind, period_no, CAST(avg(total_spent) AS DOUBLE) AS avg_total_spent
FROM (
    SELECT total_spent, unnest(['day_of_week', 'transaction_month']) AS period_kind,
        unnest([day_of_week, transaction_month]) AS period_no
    FROM ({RETAIL_REPAIR})
)
GROUP BY period_kind, period_no
"""
