"""Predict a product's subcategory from the words in its name.

The model is a decision list. Each word maps to its most frequent training label, and a name is
assigned the label of its most reliable word. The model is a table with one row per word, so
training takes two aggregations and prediction one join, regardless of vocabulary or label count.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    explode,
    explode_outer,
    lit,
    lower,
    max_by,
    min_by,
    regexp_extract_all,
    struct,
)

from millrace.operators.skew import lookup_join, materialize_if_large
from millrace.sources.workspace import materialize

# Pseudocount of negative examples per word, so that a word seen once is not scored as fully reliable.
RELIABILITY_SMOOTHING = 5


def _distinct_words(column: str) -> Column:
    return array_distinct(
        regexp_extract_all(lower(column), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )


def _most_frequent_label() -> Column:
    return min_by("subcategory", struct(-col("count"), "subcategory"))


def learn_word_rules(training_data: DataFrame) -> DataFrame:
    """Return the most frequent ``label`` and its ``reliability`` for each ``word`` in the names."""
    word_labels = training_data.select(
        explode(_distinct_words("name")).alias("word"), "subcategory"
    )
    return (
        word_labels.groupBy("word", "subcategory")
        .count()
        .groupBy("word")
        .agg(
            _most_frequent_label().alias("label"),
            (F.max("count") / (F.sum("count") + RELIABILITY_SMOOTHING)).alias(
                "reliability"
            ),
        )
    )


def predict_subcategories(products: DataFrame, is_holdout: Column) -> DataFrame:
    """Train on labelled products where ``is_holdout`` is false, and predict labels for the rest.

    Names with no known words fall back to the most frequent training label.
    """
    products = materialize(products.select("sku", "name", "subcategory"), "products")
    is_training = coalesce(col("subcategory") != "", lit(False)) & ~is_holdout
    training_data = products.filter(is_training)
    fallback = (
        training_data.groupBy("subcategory")
        .count()
        .agg(_most_frequent_label())
        .scalar()
    )
    words = products.filter(~is_training).select(
        "sku", "subcategory", explode_outer(_distinct_words("name")).alias("word")
    )
    candidates = lookup_join(
        words,
        materialize_if_large(learn_word_rules(training_data), "word-rules"),
        ["word"],
    )
    best_label = max_by("label", struct("reliability", "word")).alias("label")
    predictions = candidates.groupBy("sku", "subcategory").agg(best_label)
    return predictions.select(
        "sku", "subcategory", coalesce("label", fallback).alias("predicted_subcategory")
    )
