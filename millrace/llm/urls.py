"""Allow or block URLs using explicit rules, falling back to gradient-boosted trees.

The model uses only lexical URL features and host suffix statistics from the labelled data.
Training and inference use only DataFrame functions.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    concat,
    count,
    count_if,
    floor,
    greatest,
    length,
    lit,
    log2,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    substring_index,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from millrace.llm.boosting import BoostedTrees, fit_trees
from millrace.llm.frames import unpack
from millrace.operators.skew import lookup_join
from millrace.sources.workspace import materialize

HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Keywords that indicate gambling, adult, drug, advertising and spam sites.
ABUSE_WORDS = (
    "ads adserver adult bet bets betting casino escort pharma pills poker porn spam viagra xxx"
).split()

# Suffix statistics are computed for the last DNS label and the last two labels of each host.
SUFFIX_LABEL_COUNTS = {"zone": 1, "domain": 2}
NUM_FOLDS = 5
PRIOR_WEIGHT = 10


def extract_host(url: Column) -> Column:
    """Extract the host: from the first ``://`` up to ``/``, ``?`` or ``#``, lower-casing A-Z."""
    host = regexp_extract(coalesce(url, lit("")), HOST_AND_PATH, 1)
    return translate(host, ASCII_UPPERCASE, ASCII_UPPERCASE.lower())


def extract_path(url: Column) -> Column:
    """Extract the path: from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(coalesce(url, lit("")), HOST_AND_PATH, 2)


def has_abuse_word(url: Column, words: Sequence[str] = ABUSE_WORDS) -> Column:
    """Check the host for a whole-word match, as a weak label for crawls without reviewed URLs."""
    return arrays_overlap(split(extract_host(url), "[^a-z]+"), lit(list(words)))


def entropy(text: Column) -> Column:
    """Compute the Shannon entropy of a text's character distribution, in bits per character."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - length(replace(text, character)) / length(text)
        return acc - probability * log2(probability)

    characters = array_distinct(regexp_extract_all(text, lit("(?s)."), 0))
    return aggregate(characters, lit(0.0), add_entropy_term)


def lexical_features() -> dict[str, Column]:
    """Build lexical features from the non-null columns ``url``, ``host`` and ``path``."""

    def count_matches(column: str, pattern: str) -> Column:
        return regexp_count(column, lit(pattern))

    def match_ratio(column: str, pattern: str) -> Column:
        return F.round(
            count_matches(column, pattern) / greatest(length(column), lit(1)), 2
        )

    return {
        "url_length": length("url"),
        "host_length": length("host"),
        "host_depth": count_matches("host", r"\."),
        "path_depth": count_matches("path", "[^/]+"),
        "host_hyphens": count_matches("host", "-"),
        "digit_ratio": match_ratio("url", "[0-9]"),
        "host_digit_ratio": match_ratio("host", "[0-9]"),
        "entropy": F.round(entropy(col("url")), 1),
        "parameters": count_matches("url", "[?&][^?&#=]+="),
        "escapes": count_matches("url", "%[0-9A-Fa-f]{2}"),
    }


@dataclass(frozen=True)
class UrlModel:
    """Boosted trees, plus a lookup table of ``urls`` and ``blocked`` counts per suffix type."""

    trees: BoostedTrees
    suffixes: Mapping[str, DataFrame]
    prior: float


def train_url_model(
    labelled_df: DataFrame,
    url: str = "url",
    label: str = "blocked",
    max_examples: int = 200_000,
    **boosting_params: float,
) -> UrlModel:
    """Train a URL classifier on the boolean ``label`` column, ignoring rows with a null label.

    Suffix statistics cover all labelled rows. The trees are fitted on a hash-based sample of at
    most ``max_examples`` distinct examples. Training features use out-of-fold statistics, with
    folds assigned by host, to prevent target leakage.
    ``boosting_params`` is passed to ``fit_trees``.
    """
    df = _parse_urls(labelled_df, url, col(label).cast("boolean").alias("label"))
    df = df.filter("label IS NOT NULL").withColumn(
        "fold", pmod(xxhash64("host"), NUM_FOLDS)
    )
    aggs = [count("*").alias("urls"), count_if("label").alias("blocked")]
    counts_df = materialize(
        df.groupBy(*SUFFIX_LABEL_COUNTS, "fold").agg(*aggs), "suffixes"
    )
    num_urls, num_blocked = counts_df.agg(F.sum("urls"), F.sum("blocked")).first()
    prior = num_blocked / num_urls if num_urls else 0.5

    # Pre-filter by hash to keep the exact sampling step (sort and limit) small.
    sample_hash = xxhash64("url", "label")
    is_candidate = (
        pmod(sample_hash, lit(max((num_urls or 0) // (2 * max_examples), 1))) == 0
    )
    train_df = (
        df.filter(is_candidate).distinct().orderBy(sample_hash).limit(max_examples)
    )
    train_df = materialize(train_df.repartition("url"), "examples")
    suffix_stats, out_of_fold_stats = {}, {}
    for suffix_col in SUFFIX_LABEL_COUNTS:
        aggs = [F.sum(name).alias(name) for name in ("urls", "blocked")]
        out_of_fold_counts = {
            name: F.sum(name).over(Window.partitionBy(suffix_col)) - col(name)
            for name in ("urls", "blocked")
        }
        suffix_stats[suffix_col] = counts_df.groupBy(suffix_col).agg(*aggs)
        out_of_fold_stats[suffix_col] = (
            counts_df.groupBy(suffix_col, "fold")
            .agg(*aggs)
            .withColumns(out_of_fold_counts)
        )
    train_df, features = _with_features(
        train_df, out_of_fold_stats, prior, also_on=["fold"]
    )
    return UrlModel(
        fit_trees(train_df, features, "label", **boosting_params), suffix_stats, prior
    )


def filter_urls(
    pages_df: DataFrame,
    model: UrlModel,
    rules: Mapping[str, str] | None = None,
    url: str = "url",
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` (allow or block) and ``block_probability``.

    ``rules`` maps a host and path prefix, like ``example.com/en/``, to a verdict. A rule matches
    URLs on that host or its subdomains whose path starts with the prefix. The longest matching rule
    takes precedence, with ties broken by the longer host. If no rule matches, the URL is blocked
    when its predicted probability exceeds ``threshold``.

    A URL that is null or lacks ``://`` has an empty host and path, and is classified by the model.
    Rows are classified independently, so duplicate rows get the same result and empty input gives
    empty output. Existing columns with the output names are replaced.
    """
    df = _parse_urls(pages_df, url, struct("*").alias("row"))
    df, _ = _with_features(df, model.suffixes, model.prior)
    scored_df = df.withColumns(
        {"fit": _best_matching_rule(rules or {}), "chance": model.trees.probability()}
    )
    model_verdict = when(col("chance") > threshold, "block").otherwise("allow")
    return unpack(
        scored_df,
        host=col("host"),
        path=col("path"),
        rule=col("fit.rule"),
        verdict=coalesce("fit.verdict", model_verdict),
        block_probability=col("chance"),
    )


def _parse_urls(df: DataFrame, url: str, passthrough_col: Column) -> DataFrame:
    url_or_empty = coalesce(col(url), lit(""))
    parsed_df = df.select(
        passthrough_col,
        url_or_empty.alias("url"),
        extract_host(url_or_empty).alias("host"),
        extract_path(url_or_empty).alias("path"),
    )
    hostname = regexp_replace("host", ":[0-9]*$", "")
    return parsed_df.withColumns(
        {
            suffix_col: substring_index(hostname, ".", -num_labels)
            for suffix_col, num_labels in SUFFIX_LABEL_COUNTS.items()
        }
    )


def _with_features(
    df: DataFrame,
    suffix_stats: Mapping[str, DataFrame],
    prior: float,
    also_on: Sequence[str] = (),
) -> tuple[DataFrame, list[str]]:
    """Return ``df`` with all features added, and their names. Unseen suffixes use the prior."""
    features = lexical_features()
    for suffix_col, stats_df in suffix_stats.items():
        lookup_df = stats_df.withColumnsRenamed(
            {"urls": f"{suffix_col}_urls", "blocked": f"{suffix_col}_blocked"}
        )
        df = lookup_join(df, lookup_df, [suffix_col, *also_on])
        num_urls = zeroifnull(f"{suffix_col}_urls")
        num_blocked = zeroifnull(f"{suffix_col}_blocked")
        smoothed_rate = (num_blocked + PRIOR_WEIGHT * prior) / (num_urls + PRIOR_WEIGHT)
        features[f"{suffix_col}_block_rate"] = F.round(smoothed_rate, 3)
        features[f"{suffix_col}_frequency"] = floor(log2(num_urls + 1))
    return df.withColumns(features), list(features)


def _best_matching_rule(rules: Mapping[str, str]) -> Column:
    """Return the longest ``rule`` matching ``host`` and ``path``, with its ``verdict``."""
    best_match = when(
        lit(False), lit(None).cast("struct<rule: string, verdict: string>")
    )
    for rule in sorted(
        rules, key=lambda rule: (-len(rule), -len(rule.partition("/")[0]))
    ):
        if rules[rule] not in ("allow", "block"):
            raise ValueError(f"The verdict of rule {rule} must be allow or block")
        host, slash, path = rule.partition("/")
        host_matches = concat(lit("."), "host").endswith(f".{host.lower()}")
        result = struct(lit(rule).alias("rule"), lit(rules[rule]).alias("verdict"))
        best_match = best_match.when(
            host_matches & col("path").startswith(slash + path), result
        )
    return best_match
