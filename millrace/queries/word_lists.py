"""Queries that profile a password list and a dictionary."""

from pyspark.sql import DataFrame, SparkSession

from millrace.jobs.studies import profile_dictionary
from millrace.plans import word_lists
from millrace.queries.inputs import read_text_feed
from millrace.sources.workspace import create_scratch_folder


def _read_passwords(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_lists.extract_words(read_text_feed(spark, data_dir, "passwords"))


def _read_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_lists.extract_words(
        read_text_feed(spark, data_dir, "dictionary"), lower=True
    )


def password_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return length statistics and character class counts for the password list.

    Use the ``study-passwords`` command to run this with custom input and output paths.
    """
    return word_lists.length_and_class_profile(_read_passwords(spark, data_dir))


def password_top_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most common lengths, 3-character prefixes and 3-character suffixes."""
    return word_lists.top_patterns(_read_passwords(spark, data_dir))


def dictionary_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all words and those containing ё per length, and flag the most common length.

    Use the ``study-dictionary`` command to run this with custom input and output paths.
    """
    lines_df = read_text_feed(spark, data_dir, "dictionary")
    return profile_dictionary(
        lines_df, create_scratch_folder(spark, "dictionary"), letter="ё"
    ).rows


def dictionary_extreme_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five longest and the five shortest words."""
    return word_lists.longest_and_shortest_words(_read_dictionary(spark, data_dir))


def dictionary_palindromes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the palindromes in the dictionary."""
    return word_lists.palindromes(_read_dictionary(spark, data_dir))
