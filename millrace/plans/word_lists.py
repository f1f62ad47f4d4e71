"""Profile password lists and dictionaries with one entry per line. Lengths are in code points."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    left,
    lit,
    min_by,
    reverse,
    right,
    stddev_pop,
    struct,
    when,
)

from millrace.functions.arithmetic import ratio_half_even
from millrace.functions.text import strip
from millrace.operators.profiling import value_counts
from millrace.operators.ranking import top_rows, top_rows_per_group
from millrace.operators.rows import compute_once, stack_columns, union_labelled
from millrace.operators.skew import materialize_if_large


def extract_words(lines: DataFrame, lower: bool = False) -> DataFrame:
    """Extract a trimmed, optionally lowercased ``word`` from each non-blank line."""
    word = F.lower(strip("line")) if lower else strip("line")
    return (
        compute_once(lines, word=word)
        .filter(col("word") != "")
        .select("line_id", "word")
    )


def length_and_class_profile(words: DataFrame) -> DataFrame:
    """Return one row with length statistics and counts of digit-only and letter-only entries."""
    length = col("length")
    return words.withColumn("length", F.length("word")).agg(
        count("*").alias("entries"),
        ratio_half_even(F.sum(length), count("*")).cast("int").alias("mean_length"),
        stddev_pop(length).alias("stddev_length"),
        F.min(length).alias("min_length"),
        F.max(length).alias("max_length"),
        count_if(~col("word").rlike(r"\P{Nd}")).alias("digits_only"),
        count_if(~col("word").rlike(r"\P{L}")).alias("letters_only"),
    )


def top_patterns(words: DataFrame, affix_length: int = 3, k: int = 5) -> DataFrame:
    """Return the ``k`` most frequent lengths, prefixes and suffixes.

    An entry shorter than ``affix_length`` is used in full as both prefix and suffix.
    """
    patterns = {
        "length": F.length("word").cast("string"),
        "prefix": left("word", lit(affix_length)),
        "suffix": right("word", lit(affix_length)),
    }
    unpivoted = stack_columns(words, patterns, "ranking", "pattern")
    counts = value_counts(unpivoted, ["ranking", "pattern"], "entries")
    length_sort_key = when(col("ranking") == "length", col("pattern").try_cast("int"))
    return top_rows_per_group(
        counts, "ranking", k, [desc("entries"), length_sort_key, "pattern"]
    )


def length_histogram(words: DataFrame, letter: str) -> DataFrame:
    """Count all words and those containing ``letter`` per length, and flag the most frequent length."""
    histogram = words.groupBy(F.length("word").alias("word_length")).agg(
        count("*").alias("words"),
        count_if(col("word").contains(letter)).alias("words_with_letter"),
    )
    histogram = materialize_if_large(histogram, "lengths")
    most_frequent_length = histogram.agg(
        min_by("word_length", struct(-col("words"), "word_length"))
    )
    return histogram.withColumn(
        "is_commonest", col("word_length") == most_frequent_length.scalar()
    )


def histogram_totals(histogram: DataFrame) -> DataFrame:
    """Return one row with the total word count and the count of words containing the letter."""
    count_columns = ("words", "words_with_letter")
    return histogram.agg(
        *[coalesce(F.sum(name), lit(0)).alias(name) for name in count_columns]
    )


def longest_and_shortest_words(words: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` longest and ``k`` shortest words, breaking ties lexicographically."""
    word_lengths = words.select("word", F.length("word").alias("word_length"))
    rankings = {
        "longest": top_rows(word_lengths, k, [desc("word_length"), "word"]),
        "shortest": top_rows(word_lengths, k, ["word_length", "word"]),
    }
    return union_labelled(rankings, "ranking")


def palindromes(words: DataFrame) -> DataFrame:
    """Return the words that are palindromes, including single-letter words."""
    return words.filter(col("word") == reverse("word"))
