"""Queries over the film and series catalogue."""

from pyspark.sql import DataFrame, SparkSession

from millrace.jobs.studies import load_titles
from millrace.plans import titles
from millrace.queries.inputs import table
from millrace.sources.workspace import create_scratch_folder


def _read_clean_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return titles.clean_titles(table(spark, data_dir, "film_titles"))


def title_catalog_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the typed, deduplicated titles that have both a rating and genres.

    Use the ``study-titles`` command to run this with custom input and output paths.
    """
    return load_titles(
        table(spark, data_dir, "film_titles"), create_scratch_folder(spark, "titles")
    ).rows


def title_year_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count titles for the ten latest release years, pivoted by title type."""
    return titles.year_type_counts(_read_clean_titles(spark, data_dir))


def title_genre_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count titles for the ten largest genres, pivoted by title type."""
    return titles.genre_type_counts(_read_clean_titles(spark, data_dir))


def title_genre_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-rated genres with their vote totals."""
    return titles.genre_ratings(_read_clean_titles(spark, data_dir))


def title_yearly_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title count and mean rating per release year."""
    return titles.yearly_title_stats(_read_clean_titles(spark, data_dir))


def title_growth_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten years with the largest increase in title count."""
    return titles.top_growth_years(_read_clean_titles(spark, data_dir))
