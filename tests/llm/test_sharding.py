"""Test sharding by extendible hashing against a recursive pure-Python reference implementation."""

from collections import Counter
from itertools import groupby
from pathlib import Path

import pytest
from pyspark.sql.functions import col, octet_length, spark_partition_id, xxhash64

from millrace.llm import queries
from millrace.llm.sharding import shard_rows
from millrace.llm.tables import table
from tests.compare import assert_rows, get_explain_output, collect_rows

SHARD_COLUMNS = ("shard_id", "shard_prefix", "shard_bytes")


def split(
    rows: list[tuple[int, str, int]], max_bytes: int, prefix: str = ""
) -> dict[int, str]:
    """Recursively split ``(id, hash bits, size)`` rows and map each ID to its shard prefix."""
    if len(rows) <= 1 or sum(size for *_, size in rows) <= max_bytes:
        return {key: prefix for key, *_ in rows}
    buckets = [[row for row in rows if row[1].startswith(prefix + bit)] for bit in "01"]
    return split(buckets[0], max_bytes, prefix + "0") | split(
        buckets[1], max_bytes, prefix + "1"
    )


@pytest.fixture
def docs(spark):
    text_expr = "repeat('é', CASE WHEN id % 500 = 0 THEN 3000 ELSE id % 20 END) AS text"
    return spark.range(6_000).selectExpr("id AS doc_id", text_expr)


def test_splits_only_oversized_buckets(docs):
    hashed_rows = collect_rows(
        docs.select("doc_id", xxhash64("doc_id"), octet_length("text"))
    )
    expected = split(
        [
            (key, f"{hash_value % 2**64:064b}", size)
            for key, hash_value, size in hashed_rows
        ],
        5_000,
    )
    sharded_df = shard_rows(docs, 5_000).rows
    rows = sharded_df.collect()
    assert {row.doc_id: row.shard_prefix for row in rows} == expected
    assert max(map(len, expected.values())) > 12
    shards = [list(group) for _, group in groupby(rows, lambda row: row.shard_id)]
    assert len(shards) == len(set(expected.values()))
    for shard in shards:
        assert shard[0].shard_bytes == sum(len(row.text.encode()) for row in shard)
        assert shard[0].shard_bytes <= 5_000 or len(shard) == 1
        assert [row.doc_id for row in shard] == sorted(row.doc_id for row in shard)
    assert "Python" not in get_explain_output(sharded_df)


def test_respects_size_limit_with_skewed_keys_and_duplicate_rows(spark, no_broadcast):
    key_expr = "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN 7 ELSE id END AS doc_id"
    docs_df = spark.range(9_000).selectExpr(
        key_expr, "if(id % 3 = 1, 'the same', string(id)) AS text"
    )
    sharded_df = shard_rows(docs_df, 2_000).rows
    rows = sharded_df.collect()
    shard_sizes = Counter()
    for row in rows:
        shard_sizes[row.shard_id] += len(row.text)
    assert max(shard_sizes.values()) <= 2_000
    assert Counter(row[:2] for row in rows) == Counter(collect_rows(docs_df))


def test_assigns_each_document_to_exactly_one_shard(spark, corpus):
    sharded_df = queries.document_shards(spark, corpus)
    assert_rows(
        sharded_df.filter("shard_id >= 1").drop(*SHARD_COLUMNS),
        table(spark, corpus, "documents"),
    )


def test_writes_one_file_per_shard_and_preserves_input_columns(spark, folder):
    docs_df = spark.range(40).selectExpr(
        "id AS hash", "10 AS bytes", "'x' AS row", "0 AS shard_id"
    )
    path = shard_rows(docs_df, 100, ["hash"], col("bytes")).write(f"{folder}/out")
    directory_df = spark.read.parquet(f"{path}/directory")
    file_counts = Counter(
        file.parent.name for file in Path(path, "shards").rglob("*.parquet")
    )
    assert file_counts == {
        f"shard_id={row.shard_id}": 1 for row in directory_df.collect()
    }
    assert_rows(
        spark.read.parquet(f"{path}/shards").drop(*SHARD_COLUMNS),
        docs_df.drop("shard_id"),
    )


def test_distributes_shards_evenly_across_partitions_in_one_shuffle(spark, setting):
    setting("spark.sql.files.maxPartitionBytes", "20000")
    docs_df = spark.range(32_000).selectExpr("id AS doc_id", "'ten bytes.' AS text")
    sharded_df = shard_rows(docs_df, 7_500).rows
    assignments_df = sharded_df.select(spark_partition_id(), "shard_id").distinct()
    assert Counter(
        partition_id for partition_id, _ in collect_rows(assignments_df)
    ) == dict.fromkeys(range(16), 4)
    assert "hashpartitioning" not in get_explain_output(sharded_df)
