"""Test quality rules against reference SQL, handcrafted texts and labelled data."""

import re

from millrace.llm import queries, queries_sql
from millrace.llm.quality import Threshold, judge_quality
from tests.compare import (
    assert_matches_sql,
    assert_rows,
    get_explain_output,
    collect_rows,
)
from tests.llm.odd_rows import prose


def test_base_metrics_match_sql(spark, corpus):
    verdicts_df = queries.quality_verdicts(spark, corpus)
    base_metrics_df = verdicts_df.drop("kept", "failed_rules")
    assert_matches_sql(base_metrics_df, queries_sql.BASE_QUALITY_MEASURES, corpus)


def test_reports_failed_rules_for_each_text(frame):
    words = prose(1).split()
    lines = [prose(seed, 8) for seed in range(10)]
    long_words_text = " ".join(word for word in prose(2, 100).split() if len(word) > 4)
    cases = {
        prose(1): [],
        " ".join(words[:10]): [],
        " ".join(words[:9]): ["too_short"],
        " ".join(words[:45] + words[:5]): [],
        " ".join(words[:44] + words[:5]): ["repeated_phrases"],
        " ".join(word * 5 for word in words[:40]): ["word_length"],
        " ".join(f"{word}##" for word in words[:40]): ["symbols"],
        " ".join(f"{word} {index}" for index, word in enumerate(words)): [
            "few_letters"
        ],
        prose(1).upper(): ["capitals"],
        long_words_text: ["few_stop_words"],
        " ".join(f"{word} {word}" for word in words[:8]): ["stutter"],
        f"{' '.join(words[:6])} very very very very": [],
        f"{prose(1)}\nMore\nMore\nMore\nMore": ["repeated_lines"],
        "\n".join(f" • {line}" for line in lines): ["bullet_lines"],
        "\n".join(f"{line}... \r" for line in lines): ["ellipsis_lines"],
    }
    verdicts_df = judge_quality(frame("n int, text string", *enumerate(cases)))
    expected = [
        (n, failed_rules, not failed_rules)
        for n, failed_rules in enumerate(cases.values())
    ]
    assert_rows(verdicts_df.select("n", "failed_rules", "kept"), expected)


def test_skips_stop_word_rule_for_languages_without_stop_words(frame):
    russian_text = " ".join(
        f"слово{chr(0x430 + n % 30)}{chr(0x430 + n // 30)}" for n in range(60)
    )
    docs_df = frame(
        "text string, lang string",
        (russian_text, "ru"),
        (russian_text, None),
        (russian_text, "en"),
    )
    verdicts_df = judge_quality(docs_df, lang="lang").select("lang", "kept")
    assert_rows(verdicts_df, [("ru", True), (None, True), ("en", False)])


def test_handles_custom_thresholds_and_column_name_collisions(frame):
    docs_df = frame(
        "body string, KEPT int, `a.b` int, text int",
        ("a b", 1, 2, 3),
        ("a b c", 4, 5, 6),
    )
    verdicts_df = judge_quality(
        docs_df, [Threshold("long", "n_words", most=2)], [], text="body"
    )
    assert_rows(
        verdicts_df.select("kept", "`a.b`", "text"), [(True, 2, 3), (False, 5, 6)]
    )


def test_rejects_low_quality_docs_and_extended_rules_keep_clean_docs(spark, medium_dir):
    labels_df = spark.read.parquet(f"{medium_dir}/labels.parquet")
    verdicts_df = queries.quality_verdicts(spark, medium_dir).join(labels_df, "doc_id")
    outcomes = collect_rows(verdicts_df.select("quality", "kept", "base_failed"))
    low_quality_kept_flags = [
        is_kept for quality, is_kept, _ in outcomes if quality == 0
    ]
    assert sum(low_quality_kept_flags) <= 0.05 * len(low_quality_kept_flags)
    assert (1, False, False) not in outcomes


def test_filter_uses_single_scan_without_recomputing_metrics(spark, small_dir):
    plan = get_explain_output(
        queries.quality_verdicts(spark, small_dir).filter("kept AND n_words > 20")
    )
    assert not re.search("Exchange|Python|Join", plan)
    assert "regexp" not in re.search(r"Condition : .*", plan)[0]
