"""Heuristic quality filtering with threshold rules compiled into a single projection.

The rules follow Rae et al., "Scaling Language Models" (2021), appendix A. Every metric is a
built-in expression over one document, so the filter is a single scan with no shuffle or Python UDF.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    get,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from millrace.functions import let
from millrace.functions.collections import names_where
from millrace.llm.frames import with_fields

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = "[#*$%&|<>]"
REPEAT_WINDOW = 5

# The most common function words of each language.
STOP_WORDS = {
    "de": "als auf das dem den der des die ein eine es für im in ist mit nicht sich und von zu",
    "en": "a and are as at be by for from have in is it not of on or that the this to was with",
    "es": "a al con de del el en es la las lo los no para por que se su un una y",
    "fr": "à au avec dans de des du en est et il la le les par pas pour que qui sur un une",
}


@dataclass(frozen=True)
class Threshold:
    """A rule that fails if ``measure / per`` (or ``measure`` alone) is outside ``[least, most]``.

    Ratios are noisy for short documents, so the rule only applies to those with at least
    ``min_words`` words. It also passes if the metric is null or the denominator is zero.
    """

    name: str
    measure: str
    per: str | None = None
    least: float | None = None
    most: float | None = None
    min_words: int = 0

    def fails(self, metrics: Column) -> Column:
        """Return whether a struct of metrics violates this rule."""
        value = metrics[self.measure]
        if self.per:
            value = try_divide(value, metrics[self.per])
        low = lit(False) if self.least is None else value < self.least
        high = lit(False) if self.most is None else value > self.most
        return coalesce(
            (metrics["n_words"] >= self.min_words) & (low | high), lit(False)
        )


BASE_RULES = (
    Threshold("too_short", "n_words", least=10),
    Threshold("repeated_phrases", "n_repeat_words", per="n_words", most=0.2),
)

RULES = (
    Threshold(
        "word_length", "word_chars", per="n_words", least=2.5, most=14, min_words=20
    ),
    Threshold("symbols", "n_symbols", per="n_words", most=0.25),
    Threshold(
        "few_letters", "n_letterless_words", per="n_words", most=0.4, min_words=20
    ),
    Threshold("capitals", "n_capital_words", per="n_words", most=0.5),
    Threshold(
        "few_stop_words", "n_stop_words", per="n_words", least=0.02, min_words=50
    ),
    Threshold("stutter", "n_stutter_words", per="n_words", most=0.3),
    Threshold("repeated_lines", "n_dup_lines", per="n_lines", most=0.5),
    Threshold("bullet_lines", "n_bullet_lines", per="n_lines", most=0.9, min_words=20),
    Threshold(
        "ellipsis_lines", "n_ellipsis_lines", per="n_lines", most=0.5, min_words=20
    ),
)


def judge_quality(
    docs: DataFrame,
    rules: Sequence[Threshold] = RULES,
    base_rules: Sequence[Threshold] = BASE_RULES,
    text: str = "text",
    lang: str | None = None,
    stop_words: Mapping[str, str] = STOP_WORDS,
) -> DataFrame:
    """Add the ``measure_text`` metrics, ``failed_rules``, ``base_failed`` and ``kept`` as columns.

    ``base_failed`` is true if any of ``base_rules`` failed, and ``kept`` if all rules passed. If
    ``lang`` names a column, the stop word count is null for rows whose language is null or has no
    stop word list.

    Each row is evaluated independently on its full text, so duplicate rows get the same result and
    empty input gives empty output. Null or empty text has no words and fails as too short.
    Thresholds are inclusive. Existing columns with the same names are overwritten.
    """
    has_stop_words = col(lang).isin(*stop_words) if lang else lit(True)
    words = " ".join(stop_words.values())
    vocab = sorted(set(f"{words} {words.title()} {words.upper()}".split()))

    def apply_rules(metrics: Column) -> Column:
        def get_failed_rules(rule_set: Sequence[Threshold]) -> Column:
            names = names_where({rule.name: rule.fails(metrics) for rule in rule_set})
            return names if rule_set else array().cast("array<string>")

        failed_rules = get_failed_rules([*base_rules, *rules])
        return (
            metrics.withField("failed_rules", failed_rules)
            .withField("base_failed", size(get_failed_rules(base_rules)) > 0)
            .withField("kept", size(failed_rules) == 0)
        )

    return with_fields(
        docs, let(measure_text(col(text), vocab, has_stop_words), apply_rules)
    )


def measure_text(
    text: Column, stop_words: Sequence[str], has_stop_words: Column
) -> Column:
    """Return a struct of text metrics. Words are split on ASCII whitespace, lines on ``\\n``.

    Blank lines are ignored. ``n_dup_lines`` counts lines that duplicate an earlier line,
    ``n_repeat_words`` counts words covered by a 5-gram that occurs more than once, and
    ``n_stutter_words`` counts words equal to the previous word.
    """
    text = coalesce(text, lit(""))

    def count_matches(items: Column, pattern: str) -> Column:
        return size(F.filter(items, lambda item: item.rlike(pattern)))

    def compute_metrics(words: Column, lines: Column) -> Column:
        n_stop_words = size(F.filter(words, lambda word: word.isin(*stop_words)))
        consecutive_repeats = F.filter(words, lambda word, i: word == get(words, i - 1))
        metrics = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": let(_word_ngrams(words), _count_repeated_ngram_words),
            "n_stutter_words": size(consecutive_repeats),
            "n_stop_words": when(has_stop_words, n_stop_words),
            "n_letterless_words": regexp_count(
                text, lit(r"(?:^|\s)[^\s\p{L}]++(?!\S)")
            ),
            "n_capital_words": regexp_count(text, lit(r"(?:^|\s)\p{Lu}{2,}+(?!\p{L})")),
            "n_lines": size(lines),
            "n_bullet_lines": count_matches(lines, r"^\s*+[-*•‣◦▪]\s"),
            "n_ellipsis_lines": size(F.filter(lines, _ends_in_ellipsis)),
        }
        return struct(
            *[value.cast("long").alias(name) for name, value in metrics.items()]
        )

    all_words = regexp_extract_all(text, lit(WORD), 0)
    all_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    return let(
        all_words,
        lambda words: let(all_lines, lambda lines: compute_metrics(words, lines)),
    )


def _ends_in_ellipsis(line: Column) -> Column:
    trimmed = rtrim(line, lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _word_ngrams(words: Column) -> Column:
    """Return all n-grams of ``REPEAT_WINDOW`` words as space-separated strings."""
    pattern = " ".join(["[^ ]++"] * REPEAT_WINDOW)
    return regexp_extract_all(
        concat_ws(" ", lit(""), words), lit(f" (?=({pattern}))"), 1
    )


def _count_repeated_ngram_words(windows: Column) -> Column:
    """Count the words covered by n-grams that occur more than once.

    Sorting makes duplicate n-grams adjacent, which keeps the cost at O(n log n) for any text length.
    """

    def find_duplicates(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["run"].isin(
                get(ngrams, i - 1)["run"], get(ngrams, i + 1)["run"]
            )

        return sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_words(starts: Column) -> Column:
        # Count each n-gram's words up to the start of the next one. The last n-gram counts in full.
        word_counts = transform(
            starts,
            lambda start, i: F.least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(word_counts, lit(0), lambda acc, count: acc + count)

    indexed = transform(
        windows, lambda ngram, i: struct(ngram.alias("run"), i.alias("start"))
    )
    has_dups = size(array_distinct(windows)) < size(windows)
    return when(
        has_dups, let(let(sort_array(indexed), find_duplicates), count_words)
    ).otherwise(0)
