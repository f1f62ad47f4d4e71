"""DuckDB reference SQL for the finance queries."""

from millrace.plans.finance import AMOUNT_COLUMNS
from millrace.queries.sql_parts import (
    try_cast_decimal,
    exact_mean,
    try_cast_integer,
    strip_whitespace,
)


def _csv_field_sql(name: str) -> str:
    return f"nullif(string_split(line, ',')[list_position(names, '{name}')], '')"


_AMOUNTS = ", ".join(
    f"{try_cast_decimal(_csv_field_sql(name), 'DECIMAL(18,2)')} AS {name}"
    for name in AMOUNT_COLUMNS
)

_HEADERS = rf"""
SELECT file_name, min(line_id) AS header_id, arg_min(line, line_id) AS header,
    list_transform(
        string_split(arg_min(line, line_id), ','),
        lambda name: regexp_replace(
            regexp_replace(lower({strip_whitespace("name")}), '[^\p{{L}}\p{{Nd}}]+', '_', 'g'), '_$', ''
        )
    ) AS names
FROM text_lines WHERE feed = 'finance_csv' GROUP BY file_name
"""

FINANCE_STATEMENT_LOAD = f"""
SELECT line_id, file_name, {try_cast_integer(_csv_field_sql("fiscal_year"))} AS fiscal_year,
    {_csv_field_sql("report_type")} AS report_type, {_AMOUNTS}
FROM text_lines JOIN ({_HEADERS}) USING (file_name)
WHERE feed = 'finance_csv' AND line_id > header_id AND line <> ''
    AND len(list_distinct(names)) = len(names)
"""

FINANCE_REFUSED_FILES = f"""
SELECT file_name, header FROM ({_HEADERS}) WHERE len(list_distinct(names)) < len(names)
"""

FINANCE_PROFIT_RANKING = f"""
SELECT *,
    CAST(rank() OVER (PARTITION BY file_name ORDER BY profit_change DESC NULLS LAST) AS INTEGER)
        AS change_rank
FROM (
    SELECT line_id, file_name, fiscal_year, net_profit,
        lag(net_profit) OVER (PARTITION BY file_name ORDER BY fiscal_year NULLS FIRST, line_id)
            AS previous_profit,
        CAST(CAST(net_profit AS DECIMAL(19,2)) - previous_profit AS DECIMAL(19,2)) AS profit_change
    FROM ({FINANCE_STATEMENT_LOAD})
)
"""

FINANCE_PROFIT_BANDS = f"""
SELECT file_name,
    CASE
        WHEN coalesce(net_profit, 0) = 0 THEN 'Нулевая прибыль'
        WHEN net_profit < 0 THEN 'Убыточный'
        WHEN net_profit <= 1000 THEN 'Низкоприбыльный'
        WHEN net_profit <= 5000 THEN 'Среднеприбыльный'
        ELSE 'Высокоприбыльный'
    END AS profit_band,
    count(fiscal_year) AS years,
    CAST({exact_mean("sales", 2)} AS DECIMAL(19,2)) AS mean_sales,
    CAST({exact_mean("net_profit", 2)} AS DECIMAL(18,2)) AS mean_profit,
    min(fiscal_year) AS first_year, max(fiscal_year) AS last_year
FROM (
    SELECT *, CAST(domestic_sales AS DECIMAL(19,2)) + export_sales AS sales
    FROM ({FINANCE_STATEMENT_LOAD})
)
GROUP BY 1, 2
"""
