"""Cleaning and aggregations for a streaming service's catalogue of movies and TV series."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, desc_nulls_last, explode

from millrace.functions.arithmetic import rounded_decimal_mean
from millrace.functions.text import empty_to_null, split_list
from millrace.operators.cleaning import cast_columns, dedup_by_key, drop_incomplete
from millrace.operators.profiling import pivot_counts, value_counts
from millrace.operators.ranking import first_rows, top_rows
from millrace.operators.sequences import period_change
from millrace.operators.skew import materialize_if_large

FILE_COLUMNS = (
    "title",
    "title_type",
    "genres",
    "release_year",
    "title_code",
    "average_rating",
    "num_votes",
    "available_countries",
)
NUMBER_TYPES = {"release_year": "int", "average_rating": "double", "num_votes": "int"}
TITLE_TYPES = ("movie", "tv")


def clean_titles(raw: DataFrame) -> DataFrame:
    """Cast columns, deduplicate to each title's first row, then drop rows missing rating or genres."""
    normalized = raw.select(
        "row_id", *[empty_to_null(name).alias(name) for name in FILE_COLUMNS]
    )
    typed = cast_columns(normalized, NUMBER_TYPES)
    deduplicated = dedup_by_key(
        typed, ["title", "release_year", "title_code"], ["row_id"]
    )
    complete = drop_incomplete(deduplicated, ["average_rating", "genres"])
    return complete.withColumns(
        {name: split_list(name) for name in ("genres", "available_countries")}
    )


def _explode_genres(titles: DataFrame) -> DataFrame:
    return titles.withColumn("genre", explode("genres"))


def year_type_counts(titles: DataFrame, k: int = 10) -> DataFrame:
    """Return title counts pivoted by type for the ``k`` latest release years."""
    yearly_counts = pivot_counts(titles, "release_year", "title_type", TITLE_TYPES)
    return first_rows(yearly_counts, k, [desc_nulls_last("release_year")])


def genre_type_counts(
    titles: DataFrame, k: int = 10, zero_filled: bool = False
) -> DataFrame:
    """Return title counts pivoted by type for the ``k`` genres with the most titles.

    Unless ``zero_filled`` is set, missing counts are null, so genres with only one type sort last.
    """
    genre_counts = pivot_counts(
        _explode_genres(titles), "genre", "title_type", TITLE_TYPES
    )
    if zero_filled:
        genre_counts = genre_counts.fillna(0)
    return top_rows(
        genre_counts, k, [desc_nulls_last(col("movie") + col("tv")), "genre"]
    )


def genre_ratings(titles: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` genres by mean rating (not weighted by votes), with their total votes."""
    genre_stats = (
        _explode_genres(titles)
        .groupBy("genre")
        .agg(
            rounded_decimal_mean("average_rating", 2).alias("average_rating"),
            F.sum("num_votes").alias("total_votes"),
        )
    )
    return top_rows(genre_stats, k, [desc("average_rating"), "genre"])


def yearly_title_stats(titles: DataFrame) -> DataFrame:
    """Return the title count and mean rating per release year, latest first."""
    yearly_stats = titles.groupBy("release_year").agg(
        count("*").alias("total_titles"),
        rounded_decimal_mean("average_rating", 2).alias("average_rating"),
    )
    return yearly_stats.orderBy(desc_nulls_last("release_year"))


def top_growth_years(titles: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` years by growth in title count over the previous year with data."""
    yearly_counts = materialize_if_large(
        value_counts(titles, ["release_year"], "title_count"), "years"
    )
    growth = period_change(
        yearly_counts, ["release_year"], "title_count", "previous_count", "growth"
    )
    return top_rows(growth, k, [desc_nulls_last("growth"), "release_year"])
