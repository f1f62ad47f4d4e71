"""DuckDB SQL equivalents of the film catalogue queries."""

from millrace.queries.sql_parts import (
    try_cast_decimal,
    try_cast_integer,
    mean_of_doubles,
)

TITLE_CATALOG_CLEAN = f"""
SELECT * FROM (
    SELECT row_id, nullif(title, '') AS title, nullif(title_type, '') AS title_type,
        string_split(nullif(genres, ''), ', ') AS genres, {try_cast_integer("release_year")} AS release_year,
        nullif(title_code, '') AS title_code,
        {try_cast_decimal("average_rating", "DOUBLE")} AS average_rating,
        {try_cast_integer("num_votes")} AS num_votes,
        string_split(nullif(available_countries, ''), ', ') AS available_countries
    FROM film_titles
)
QUALIFY row_id = min(row_id) OVER (PARTITION BY title, release_year, title_code)
    AND average_rating IS NOT NULL AND genres IS NOT NULL
"""

_EXPLODED_GENRES = f"(SELECT *, unnest(genres) AS genre FROM ({TITLE_CATALOG_CLEAN}))"
_TYPE_COUNTS = """nullif(count(*) FILTER (title_type = 'movie'), 0) AS movie,
    nullif(count(*) FILTER (title_type = 'tv'), 0) AS tv"""
_AVG_RATING = f"{mean_of_doubles('average_rating', 2)} AS average_rating"


def _top_ten_sql(relation: str, order: str) -> str:
    rank_expr = f"CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS place"
    return f"SELECT {rank_expr}, * FROM ({relation}) QUALIFY place <= 10"


TITLE_YEAR_TYPE_COUNTS = f"""
SELECT release_year, {_TYPE_COUNTS} FROM ({TITLE_CATALOG_CLEAN})
GROUP BY release_year ORDER BY release_year DESC NULLS LAST LIMIT 10
"""

TITLE_GENRE_TYPE_COUNTS = _top_ten_sql(
    f"SELECT genre, {_TYPE_COUNTS} FROM {_EXPLODED_GENRES} GROUP BY genre",
    "movie + tv DESC NULLS LAST, genre",
)

TITLE_GENRE_RATINGS = _top_ten_sql(
    f"""
    SELECT genre, {_AVG_RATING}, CAST(sum(num_votes) AS BIGINT) AS total_votes
    FROM {_EXPLODED_GENRES} GROUP BY genre
    """,
    "average_rating DESC, genre",
)

TITLE_YEARLY_OUTPUT = f"""
SELECT release_year, count(*) AS total_titles, {_AVG_RATING}
FROM ({TITLE_CATALOG_CLEAN}) GROUP BY release_year
"""

TITLE_GROWTH_YEARS = _top_ten_sql(
    f"""
    SELECT release_year, count(*) AS title_count,
        lag(count(*)) OVER (ORDER BY release_year NULLS FIRST) AS previous_count,
        title_count - previous_count AS growth
    FROM ({TITLE_CATALOG_CLEAN}) GROUP BY release_year
    """,
    "growth DESC NULLS LAST, release_year NULLS FIRST",
)
