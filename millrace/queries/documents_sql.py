"""DuckDB reference SQL for the document queries."""

from millrace.queries.sql_parts import (
    json_extract_as,
    json_objects,
    mean_of_doubles,
    rounded_quotient,
)


def _fields(sql_type: str, *names: str) -> str:
    return ", ".join(
        f"{json_extract_as(sql_type, f'$.{name}')} AS {name}" for name in names
    )


def _json_list_sql(sql_type: str, path: str) -> str:
    items = f"json_extract(body, '{path}[*]')"
    typed_items = f"list_transform({items}, lambda item: {json_extract_as(sql_type, '$', 'item')})"
    return f"(CASE WHEN json_type(body, '{path}') = 'ARRAY' THEN {typed_items} END)"


DOCUMENT_COLLECTION_LOAD = f"""
SELECT doc_id, {_fields("VARCHAR", "name", "type")}, {_fields("DOUBLE", "price")},
    {_fields("VARCHAR", "country")}, {_fields("BOOLEAN", "available")},
    {_fields("INTEGER", "vintage")}, {_fields("VARCHAR", "region")},
    {_json_list_sql("VARCHAR", "$.grape")} AS grape,
    CASE WHEN json_type(body, '$.rating') = 'OBJECT' THEN struct_pack(
        sommelier := {json_extract_as("DOUBLE", "$.rating.sommelier")},
        users := {_json_list_sql("INTEGER", "$.rating.users")}
    ) END AS rating,
    {_fields("DOUBLE", "volume", "abv")}, {_json_list_sql("VARCHAR", "$.tags")} AS tags,
    {_fields("INTEGER", "age")}
FROM {json_objects("drinks")}
"""

DOCUMENT_MAINTENANCE = f"""
WITH drinks AS ({DOCUMENT_COLLECTION_LOAD})
SELECT doc_id, name, type,
    if(doc_id = (SELECT min(doc_id) FROM drinks WHERE name = 'Quorvel Night Stout'), 2.99, price)
        AS price,
    country, available, 100 AS stock
FROM drinks WHERE available IS DISTINCT FROM false
"""

DOCUMENT_EXPORT_RESTORE = DOCUMENT_COLLECTION_LOAD

DOCUMENT_PRICE_LIST = f"SELECT name, price FROM ({DOCUMENT_COLLECTION_LOAD})"

TOP_RATED_WINES = f"""
SELECT doc_id, name, price, rating.sommelier AS sommelier
FROM ({DOCUMENT_COLLECTION_LOAD}) WHERE type = 'wine' AND rating.sommelier > 4.5
"""

BEER_PRICE_BY_COUNTRY = f"""
SELECT country, avg(price) AS avg_price
FROM ({DOCUMENT_COLLECTION_LOAD}) WHERE type = 'beer' GROUP BY country
"""

DOCUMENT_COUNTRIES = f"SELECT DISTINCT country FROM ({DOCUMENT_COLLECTION_LOAD})"

CHARACTER_DEDUP = f"""
SELECT * FROM (
    SELECT doc_id, {_fields("VARCHAR", "name", "species", "homeworld")},
        {_fields("DOUBLE", "year_born", "height", "weight")}
    FROM {json_objects("characters")}
)
QUALIFY doc_id = min(doc_id) OVER (PARTITION BY name, species, homeworld, year_born)
"""

TOP_SPECIES = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, species NULLS LAST) AS INTEGER) AS place,
    species, count(*) AS character_count
FROM ({CHARACTER_DEDUP}) GROUP BY species QUALIFY place <= 10
"""

CLASSIFICATION_SUMMARY = f"""
WITH characters AS ({CHARACTER_DEDUP}),
records AS (
    SELECT DISTINCT {_fields("VARCHAR", "name", "classification", "designation")},
        {_fields("DOUBLE", "average_height")}
    FROM {json_objects("species")}
),
pairs AS (
    SELECT classification, count(*) AS total_character_count, count(doc_id) AS matched_count
    FROM records LEFT JOIN characters ON records.name = species GROUP BY classification
),
heights AS (
    SELECT classification, {mean_of_doubles("average_height", 1)} AS average_height_class
    FROM records GROUP BY classification
)
SELECT pairs.*, average_height_class
FROM pairs JOIN heights ON pairs.classification IS NOT DISTINCT FROM heights.classification
"""

CHARACTER_EXTREMES = f"""
WITH characters AS ({CHARACTER_DEDUP}),
scores AS (
    SELECT 'oldest' AS ranking, 1 AS direction, doc_id, name, year_born AS score FROM characters
    UNION ALL SELECT 'youngest', -1, doc_id, name, year_born FROM characters
    UNION ALL SELECT 'bmi', -1, doc_id, name,
        CAST({rounded_quotient("weight", "height * height", 2)} AS DOUBLE) FROM characters
)
SELECT ranking,
    CAST(row_number() OVER (PARTITION BY ranking ORDER BY score * direction, doc_id) AS INTEGER)
        AS place,
    doc_id, name, score
FROM scores WHERE score IS NOT NULL QUALIFY place <= 5
"""

ORGANIZATION_MEMBERS = f"""
WITH organizations AS (
    SELECT doc_id, {_fields("VARCHAR", "name", "leader", "members")}
    FROM {json_objects("organizations")}
)
SELECT doc_id, name AS organization, listed_in,
    unnest(coalesce(string_split(people, ', '), [NULL])) AS member_name
FROM (
    SELECT *, unnest(['leader', 'members']) AS listed_in, unnest([leader, members]) AS people
    FROM organizations
)
"""
