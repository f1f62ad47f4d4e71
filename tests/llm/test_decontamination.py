"""Test the automaton against brute-force n-gram matching, and test benchmark overlap removal."""

import random

import pytest

from millrace.llm import queries, queries_sql
from millrace.llm.automaton import ItemAutomaton
from millrace.llm.decontamination import compile_benchmark, find_overlap, remove_overlap
from millrace.llm.tables import table
from tests.compare import (
    assert_matches_sql,
    assert_rows,
    get_explain_output,
    collect_rows,
)
from tests.llm.odd_rows import prose

BENCHMARK_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize("letters", [2, 3, 8])
def test_automaton_matches_brute_force_ngram_search(letters):
    rng = random.Random(letters)

    def generate_words(max_words: int) -> list[bytes]:
        return [
            bytes([97 + rng.randrange(letters)])
            for _ in range(rng.randint(1, max_words))
        ]

    for _ in range(300):
        items = [(str(n), generate_words(12)) for n in range(rng.randint(1, 6))]
        items = [
            (item_id, item, rng.randint(1, min(len(item), 5)))
            for item_id, item in items
        ]
        text = [*generate_words(30), b"unknown", *generate_words(30)]
        expected = {
            (start, start + ngram_size, item_id)
            for item_id, item, ngram_size in items
            for offset in range(len(item) - ngram_size + 1)
            for start in range(len(text))
            if text[start : start + ngram_size] == item[offset : offset + ngram_size]
        }
        automaton = ItemAutomaton.of(items)
        assert {
            (*span, item_id) for *span, ids in automaton.find(text) for item_id in ids
        } == expected
        assert len(automaton.moves) <= 2 * sum(len(item) for _, item, _ in items)


def test_overlap_matches_sql_without_a_shuffle(spark, corpus):
    overlap_df = queries.benchmark_overlap(spark, corpus)
    assert_matches_sql(overlap_df, queries_sql.BENCHMARK_OVERLAP, corpus)
    assert "Exchange" not in get_explain_output(overlap_df)


def test_overlap_is_independent_of_benchmark_block_size(spark, odd_corpus):
    items_df, docs_df = (
        table(spark, odd_corpus, name) for name in ("benchmark", "documents")
    )
    single_block = compile_benchmark(items_df)
    multi_block = compile_benchmark(items_df, block_bytes=120)
    assert len(single_block.blocks) == 1 < len(multi_block.blocks)
    assert_rows(find_overlap(docs_df, multi_block), find_overlap(docs_df, single_block))


def test_lower_item_coverage_allows_partial_matches_of_short_items(frame):
    benchmark = compile_benchmark(
        frame(BENCHMARK_SCHEMA, (1, "a b c d e f")), item_coverage=0.5
    )
    docs_df = frame("text string, n_hit string, row int", ("x c d e x a b", "old", 1))
    overlap_df = find_overlap(docs_df, benchmark).select(
        "row", "n_hit", "hit_spans", "cut_text"
    )
    assert collect_rows(overlap_df) == [(1, 3, ((1, 4),), "x\nx a b")]


def test_no_ngram_matches_remain_after_removal():
    rng = random.Random(0)
    for _ in range(2_000):
        items = [rng.choices([b"a", b"b", b"c"], k=rng.randint(2, 5)) for _ in range(2)]
        automaton = ItemAutomaton.of((None, item, min(len(item), 4)) for item in items)
        text = rng.choices([b"a", b"b", b"c"], k=40)
        matched_positions = {
            pos for start, end, _ in automaton.find(text) for pos in range(start, end)
        }
        remaining_positions = automaton.remainder(
            text, [(pos, pos + 1) for pos in sorted(matched_positions)]
        )
        assert not list(automaton.find([text[pos] for pos in remaining_positions]))
        unmatched_positions = sorted(set(range(len(text))) - matched_positions)
        if not list(automaton.find([text[pos] for pos in unmatched_positions])):
            assert remaining_positions == unmatched_positions


def test_deeply_nested_matches_are_removed_in_one_pass_and_count_towards_coverage(
    frame,
):
    nested_text = "open " * 2_000 + "shut " * 2_000
    clean_text = prose(1, 4_000)
    docs_df = frame(
        "text string", [nested_text + clean_text], [nested_text + prose(1, 3_999)]
    )
    cleaned_df = remove_overlap(
        docs_df, compile_benchmark(frame(BENCHMARK_SCHEMA, (1, "open shut")))
    )
    assert (
        get_explain_output(cleaned_df, "simple").count("ArrowEvalPython") == 1
        and not cleaned_df.inputFiles()
    )
    assert collect_rows(cleaned_df) == [(clean_text,)]


@pytest.mark.parametrize("block_bytes", [10, 2**20])
def test_removes_overlap_until_no_matches_remain(frame, block_bytes):
    prefix = prose(1)
    suffix = prose(2)
    item = prose(3, 12)
    items_df = frame(BENCHMARK_SCHEMA, (1, item), (2, "Split in two?"))
    benchmark = compile_benchmark(items_df, block_bytes=block_bytes)
    docs_df = frame(
        "n_hit int, text string",
        (1, f"{prefix}: {item.upper()} {suffix}"),
        (2, f"{prefix} split {item} in two {suffix}"),
        (3, f"mostly {item} leaked"),
        (4, f" {prefix}\t"),
        (5, None),
        (6, ""),
    )
    expected = [
        (1, f"{prefix}:\n{suffix}"),
        (2, f"{prefix}\n{suffix}"),
        (4, f" {prefix}\t"),
    ]
    assert_rows(remove_overlap(docs_df, benchmark), [*expected, (5, None), (6, "")])
