"""Test each pipeline stage on synthetic documents, and the pipeline end to end."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from millrace.sources.workspace import materialize
from tests.compare import assert_rows, collect_rows
from tests.llm.odd_rows import DOCUMENTS, SCHEMAS, replace_words, prose


def test_each_stage_removes_its_injected_bad_data(spark, frame, odd_corpus):
    clean_texts = {doc_id: prose(doc_id, 120) for doc_id in range(1, 30)}
    bad_texts = {
        50: "BUY!! NOW!! " * 50,
        51: None,
        60: clean_texts[1],
        61: replace_words(clean_texts[2], 60),
        70: f"{prose(70)} {prose(900, 30)} {prose(71)}",
        71: prose(900, 30),
    }
    rows = [
        (n, t, "en", f"src{min(n, 3)}", t and len(t))
        for n, t in (clean_texts | bad_texts).items()
    ]
    conflicting_cols = {
        name: lit("mine") for name in ("kept", "n_words", "copy", "row", "component_id")
    }
    docs_df = input_df = frame(SCHEMAS["documents"], *rows).withColumns(
        conflicting_cols
    )
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = stage_outputs[name] = materialize(
            stage(spark, docs_df, odd_corpus), name
        )

    def get_doc_ids(stage_name: str) -> list[int]:
        return sorted(row.doc_id for row in stage_outputs[stage_name].collect())

    assert get_doc_ids("quality_rules") == [*clean_texts, 60, 61, 70, 71]
    assert get_doc_ids("near_duplicates") == [*clean_texts, 70, 71]
    expected_texts = clean_texts | {70: f"{prose(70)}\n{prose(71)}"}
    expected = [
        (doc_id, text, len(text), *["mine"] * 5)
        for doc_id, text in expected_texts.items()
    ]
    assert_rows(stage_outputs["decontamination"].drop("lang", "source"), expected)
    assert set(collect_rows(stage_outputs["mixing"])) <= set(
        collect_rows(stage_outputs["decontamination"])
    )
    assert get_doc_ids("mixing").count(1) > 1
    assert_rows(
        stage_outputs["sharding"].select(*input_df.columns), stage_outputs["mixing"]
    )


def test_downstream_stages_accept_rows_that_fail_quality_rules(
    spark, frame, odd_corpus
):
    blank_rows = [(None, None, None, None, None)] * 20 + [(1, "", "en", "a", 7)] * 20
    docs_df = frame(SCHEMAS["documents"], *blank_rows)
    stages = dict(corpus_pipeline.STAGES)
    for name in ("near_duplicates", "decontamination", "sharding"):
        assert_rows(
            stages[name](spark, docs_df, odd_corpus).select(*docs_df.columns),
            blank_rows,
        )
    mixed_rows = collect_rows(stages["mixing"](spark, docs_df, odd_corpus))
    assert mixed_rows and all(
        row in blank_rows and mixed_rows.count(row) % 20 == 0 for row in mixed_rows
    )


@pytest.mark.parametrize("tables", ["odd_corpus", "empty_corpus"])
def test_pipeline_runs_end_to_end_on_edge_case_and_empty_input(spark, request, tables):
    sharded_df = corpus_pipeline.run(spark, request.getfixturevalue(tables))
    assert sharded_df.columns[:6] == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "shard_id",
    ]
    rows = sharded_df.collect()
    assert bool(rows) == (tables == "odd_corpus")
    assert all(row[:5] in DOCUMENTS or row.n_chars == len(row.text) for row in rows)
    assert {row.shard_id for row in rows} <= {1}
