"""Test Poisson replication against the reference distribution and target source shares."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from millrace.llm import queries
from millrace.llm.frames import COPIES_PER_TASK, replicate
from millrace.llm.mixing import (
    mix_sources,
    poisson_count,
    poisson_table,
    source_rates,
    text_size,
)
from tests.brute_force import read_table
from tests.compare import assert_rows, get_explain_output, collect_rows


def poisson_quantile(rate: float, probability: float) -> int:
    count, cdf = 0, math.exp(-rate)
    while cdf <= probability:
        count += 1
        cdf += math.exp(count * math.log(rate) - rate - math.lgamma(count + 1))
    return count


@pytest.fixture
def docs(spark):
    source_expr = "CASE WHEN id < 200 THEN 'rare' WHEN id < 2000 THEN NULL ELSE 'hot' END AS source"
    return spark.range(20_000).selectExpr(
        "id AS doc_id", "repeat('x', id % 9) AS text", source_expr
    )


def test_poisson_count_matches_inverse_cdf(frame):
    cases = [
        (rate, uniform)
        for rate in (0.0, 1e-6, 0.3, 1.0, 7.5, 90.0, 2000.0)
        for uniform in (1e-9, 0.01, 0.36, 0.37, 0.5, 0.99, 1 - 1e-9)
    ]
    count_col = poisson_count(poisson_table(col("rate")), col("uniform"))
    counts_df = frame("rate double, uniform double", *cases).select("*", count_col)
    assert_rows(counts_df, [(*case, poisson_quantile(*case)) for case in cases])


def test_mix_matches_target_weights_and_is_shuffled(docs):
    weights = {"rare": 2, None: 1, "hot": 1, "absent": 5}
    mixed_df = mix_sources(docs, source_rates(docs, weights, epochs=2))
    rows, source_sizes = mixed_df.collect(), Counter()
    for row in rows:
        source_sizes[row.source] += len(row.text) + 1
    assert source_sizes == pytest.approx(
        {"rare": 100_000, None: 50_000, "hot": 50_000}, rel=0.04
    )
    assert [row.shuffle_key for row in rows] == sorted(
        {row.shuffle_key for row in rows}
    )
    assert 400 < sum(row.source == "rare" for row in rows[:1000]) < 600
    copy_counts = Counter(row.doc_id for row in rows)
    assert all(row["copy"] < copy_counts[row.doc_id] for row in rows)
    assert "Python" not in get_explain_output(mixed_df)


def test_mix_depends_on_seed_but_not_on_partitioning(docs, no_broadcast, setting):
    rates_df = source_rates(docs, size=lit(1))
    shares = dict(collect_rows(rates_df.select("source", "target_share")))
    assert shares[None] == pytest.approx(3 * shares["rare"])
    baseline_rows = collect_rows(mix_sources(docs, rates_df))
    setting("spark.sql.shuffle.partitions", "3")
    assert collect_rows(mix_sources(docs.repartition(5), rates_df)) == baseline_rows
    assert collect_rows(mix_sources(docs, rates_df, seed=1)) != baseline_rows


def test_every_mixed_row_is_an_input_row(spark, corpus):
    input_rows = {tuple(row.values()) for row in read_table(corpus, "documents")}
    mixed_rows = collect_rows(
        queries.source_mix(spark, corpus).drop("copy", "shuffle_key")
    )
    assert set(mixed_rows) <= input_rows and bool(mixed_rows) == bool(input_rows)


def test_drops_unlisted_sources_and_preserves_conflicting_columns(frame):
    schema = "doc_id int, text string, source int, row string, hash string, copy string"
    docs_df = frame(schema, (1, None, 7, "r", "h", "c"), (2, "b", 8, "r", "h", "c"))
    mixed_df = mix_sources(docs_df, source_rates(docs_df, {"7": 1.0}, epochs=10))
    assert set(collect_rows(mixed_df.drop("copy", "shuffle_key"))) == {
        (1, None, 7, "r", "h")
    }


def test_replicate_distributes_copies_of_one_row_across_partitions(frame, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "true")
    num_copies = 40 * COPIES_PER_TASK + 1
    copies_df = replicate(frame("n long", [num_copies], [0]), "n", num_copies)
    rows = collect_rows(copies_df.select("copy", spark_partition_id()))
    assert sorted(copy for copy, _ in rows) == list(range(num_copies))
    assert (
        max(Counter(partition_id for _, partition_id in rows).values()) < num_copies / 3
    )


@pytest.mark.parametrize("weight", [-1, math.inf, math.nan])
def test_rejects_invalid_weights(docs, weight):
    with pytest.raises(ValueError, match="weights"):
        source_rates(docs, {"hot": weight})


def test_larger_mix_uses_more_partitions_of_bounded_size(docs, setting):
    setting("spark.sql.files.maxPartitionBytes", "20000")
    mixed_df = mix_sources(docs, source_rates(docs, epochs=4))
    partition_sizes = dict(
        collect_rows(mixed_df.groupBy(spark_partition_id()).agg(F.sum(text_size())))
    )
    assert len(partition_sizes) >= 20 and max(partition_sizes.values()) < 22_000
