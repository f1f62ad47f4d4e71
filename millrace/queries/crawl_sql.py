"""DuckDB reference SQL for the crawl queries that do not require an HTML parser."""

from millrace.queries.sql_parts import json_extract_as

LISTING_ARTICLE_EXTRACT = f"""
WITH responses AS (
    SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body)
    FROM shop_pages WHERE page_kind = 'api' AND http_status = 200
),
listed AS (
    SELECT *, list_filter(
            list_transform(
                json_extract(body, '$.results[*]'),
                lambda result: {json_extract_as("VARCHAR", "$.article", "result")}
            ),
            lambda article: article <> ''
        ) AS articles,
        coalesce(CAST(json_extract(body, '$.pagination.next_page_params') AS VARCHAR), 'null')
            NOT IN ('null', 'false', '0', '0.0', '""', '[]', '{{}}') AS has_next
    FROM responses
)
SELECT fetch_id, CAST(generate_subscripts(articles, 1) AS INTEGER) AS list_position,
    list_category, list_page, unnest(articles) AS article,
    'https://shop.example/catalog/products/' || unnest(articles) AS product_url, has_next
FROM listed
"""
