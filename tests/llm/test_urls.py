"""Test URL rules against reference SQL, and the boosted tree classifier on held-out examples."""

import math
import random
from collections import Counter

from pyspark.sql.functions import col

from millrace.llm import queries, queries_sql
from millrace.llm.boosting import fit_trees
from millrace.llm.urls import entropy, filter_urls, has_abuse_word, train_url_model
from tests.compare import (
    assert_matches_sql,
    assert_rows,
    get_explain_output,
    collect_rows,
)


def generate_labelled_urls(seed: int, count: int) -> list[tuple[str, bool]]:
    """Generate ``(url, blocked)`` pairs. A different feature identifies each type of blocked URL."""
    rng = random.Random(seed)

    def random_name(alphabet: str = "aeioulnrst", length: int = 7) -> str:
        return "".join(rng.choices(alphabet, k=length))

    def random_tld() -> str:
        return rng.choice(["com", "org", "net"])

    allowed_generators = [
        lambda: f"https://{random_name()}.{random_tld()}/{random_name()}/{random_name()}",
        lambda: f"https://www.{random_name()}.{random_tld()}/{random_name()}?page={rng.randint(1, 9)}",
    ]
    blocked_generators = [
        lambda: f"https://{random_name()}.top/{random_name()}/{random_name()}",
        lambda: f"https://{random_name('0123456789abc')}.{random_tld()}/{random_name('0123456789')}/{random_name()}",
        lambda: f"https://{random_name()}.{random_tld()}/?a=b&c=d&e=f&g=h",
    ]
    labels = [rng.random() < 0.4 for _ in range(count)]
    return [
        (rng.choice(blocked_generators if label else allowed_generators)(), label)
        for label in labels
    ]


def test_rules_match_sql_and_take_precedence_over_model(spark, corpus):
    verdicts_df = queries.url_verdicts(spark, corpus)
    matches_df = verdicts_df.select("page_id", "host", "path", "rule")
    assert_matches_sql(matches_df, queries_sql.URL_RULE_MATCHES, corpus)
    for rule, verdict, probability in collect_rows(
        verdicts_df.select("rule", "verdict", "block_probability")
    ):
        assert verdict == queries.URL_RULES.get(
            rule, "block" if probability > 0.5 else "allow"
        )
    assert "Python" not in get_explain_output(verdicts_df)


def test_model_is_accurate_on_held_out_urls(frame):
    schema = "url string, blocked boolean"
    training_df = frame(
        schema, *generate_labelled_urls(1, 3_000), (None, False), ("http://a.b/", None)
    )
    model = train_url_model(training_df, max_examples=600, trees=5)
    verdicts_df = filter_urls(frame(schema, *generate_labelled_urls(2, 500)), model)
    assert verdicts_df.filter("blocked = (verdict = 'block')").count() >= 0.97 * 500
    assert "zone_block_rate" in {
        feature for tree in model.trees.trees for feature, _ in tree.splits
    }


def test_trees_learn_feature_interaction_regardless_of_partitioning(spark):
    grid_df = spark.range(400).selectExpr(
        "id % 20 x", "id DIV 20 y", "(x > 5) = (y > 12) AS label"
    )
    model = fit_trees(grid_df, ["x", "y"], "label", trees=2, depth=2)
    assert grid_df.filter((model.probability() > 0.5) != col("label")).isEmpty()
    assert (
        fit_trees(grid_df.repartition(7), ["x", "y"], "label", trees=2, depth=2)
        == model
    )


def test_applies_longest_matching_rule_and_overwrites_conflicting_columns(frame):
    model = train_url_model(frame("url string, blocked boolean"))
    rules = {"a.org/": "block", "org/xy": "allow", "b.a.org": "allow"}
    cases = {
        "http://a.org/xy": ("a.org/", "block"),
        "http://ba.org/xyz": ("org/xy", "allow"),
        "http://c.B.a.org": ("b.a.org", "allow"),
        "http://a.org?x": (None, "allow"),
    }
    pages_df = frame("link string, rule int, zone int", *[(url, 1, 2) for url in cases])
    verdicts_df = filter_urls(pages_df, model, rules, url="link").select(
        "link", "rule", "verdict", "zone"
    )
    assert_rows(verdicts_df, [(url, *expected, 2) for url, expected in cases.items()])


def test_entropy_and_weak_labels(frame):
    def compute_entropy(text: str) -> float:
        return (
            sum(
                n / len(text) * math.log2(len(text) / n) for n in Counter(text).values()
            )
            + 0.0
        )

    labels_by_url = {
        "": False,
        "http://Free-Bets.a/": True,
        "http://alphabets.a/casino\n😀": False,
    }
    actual_df = frame("url string", *zip(labels_by_url)).select(
        "url", entropy(col("url")), has_abuse_word(col("url"))
    )
    assert_rows(
        actual_df,
        [(url, compute_entropy(url), label) for url, label in labels_by_url.items()],
    )
