"""Skew handling: a key with a third of all rows is spread over tasks; results match plain Spark."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc_nulls_last,
    lit,
    spark_partition_id,
)

from millrace.operators import sequences, skew
from millrace.plans import accounts, crawl
from millrace.sources.files import create_literal_df
from tests.compare import get_explain_output

ROW_COUNT = 90_000

pytestmark = pytest.mark.usefixtures("no_broadcast")


@pytest.fixture
def facts(spark, setting):
    """Skewed data: keys 7 and null each hold a third of rows, with position outliers and value ties."""
    setting("spark.sql.shuffle.partitions", "16")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return spark.range(ROW_COUNT).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 5000 END AS key",
        "if(id % 1000 = 0, id * 1000000000000, id) AS position",
        "CASE id % 4 WHEN 0 THEN NULL WHEN 1 THEN 5 ELSE hash(id) % 100000 END AS value",
    )


def assert_equal_without_skew(actual, expected):
    assert actual.columns == expected.columns
    assert actual.exceptAll(expected).union(expected.exceptAll(actual)).isEmpty()
    stats = (
        actual.groupBy(spark_partition_id())
        .agg(count("*"), F.max(F.hash("*")))
        .collect()
    )
    assert max(row_count for _, row_count, _ in stats) < ROW_COUNT / 5


def test_detects_hot_keys(facts):
    hot_keys = skew.find_hot_keys(facts, ["key"])
    assert len(hot_keys.pieces) == 2
    assert all(15 <= bucket_count <= 30 for bucket_count in hot_keys.pieces.values())
    assert not skew.find_hot_keys(facts, ["position"])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join(spark, facts, how):
    lookup = spark.range(1, 4000, 2).selectExpr("INT(id) AS key", "id * 2 AS label")
    joined = skew.lookup_join(facts, lookup, ["key"], how)
    assert_equal_without_skew(joined, facts.join(lookup, "key", how))


def test_lookup_join_distributes_duplicate_rows(spark, facts):
    duplicates = spark.range(0, ROW_COUNT, 1, 32).selectExpr(
        "if(id % 3 = 0, 7, id) AS key"
    )
    lookup = spark.range(9).selectExpr("id AS key", "id AS label")
    joined = skew.lookup_join(duplicates, lookup, ["key"])
    assert_equal_without_skew(joined, duplicates.join(lookup, "key", "left"))


def test_repartitions_only_scans_with_too_few_splits(spark, folder):
    cores = spark.sparkContext.defaultParallelism
    spark.range(0, 1000, 1, cores).write.parquet(f"{folder}/many")
    multi_split_df = spark.read.parquet(f"{folder}/many")
    single_split_df = spark.range(0, 1000, 1, 1)
    assert skew.ensure_parallelism(multi_split_df, "id") is multi_split_df
    assert (
        skew.ensure_parallelism(single_split_df, "id", min_bytes=10**6)
        is single_split_df
    )
    assert "Exchange" in get_explain_output(
        skew.ensure_parallelism(single_split_df, "id")
    )


def test_small_lookup_is_broadcast_without_salting(spark, setting, facts):
    setting("spark.sql.autoBroadcastJoinThreshold", "1000")
    plan = get_explain_output(
        skew.lookup_join(facts, spark.range(9).toDF("key"), ["key"])
    )
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


@pytest.mark.parametrize(
    ("keys", "order"),
    [(["key"], ["position"]), (["key"], ["value", "position"]), ([], ["position"])],
)
def test_lag(facts, keys, order):
    lag = F.lag("value").over(Window.partitionBy(*keys).orderBy(*order))
    actual = sequences.with_lag(facts, keys, order, {"before": "value"})
    assert_equal_without_skew(actual, facts.withColumn("before", lag))


def test_exclusive_running_sum(facts):
    amount = coalesce("value", lit(0))
    running_sum = F.sum(amount).over(Window.partitionBy("key").orderBy("position"))
    expected = facts.withColumn("total", running_sum - amount)
    actual = sequences.with_exclusive_running_sum(
        facts, ["key"], ["position"], "value", "total"
    )
    assert_equal_without_skew(actual, expected)


def test_rank_with_many_ties(facts):
    rank = F.rank().over(Window.partitionBy("key").orderBy(desc_nulls_last("value")))
    actual = sequences.with_rank(facts, ["key"], "value", "rank")
    assert_equal_without_skew(actual, facts.withColumn("rank", rank))


def test_audit_trail_with_heavily_duplicated_version(spark):
    versions = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 1, id) AS version_id",
        "7L AS user_id",
        "'UPDATE' AS op",
        "STRING(if(id % 3 = 0, 1, id)) AS name",
        "'' AS email",
        "'' AS role",
        "'app' AS changed_by",
        "TIMESTAMP_NTZ'2024-01-01' AS changed_at",
    )
    trail = accounts.build_audit_trail_updates(
        create_literal_df(spark, [], accounts.AUDIT_TRAIL_SCHEMA), versions
    )
    entries = accounts.audit_entries(trail)
    delta_counts = entries.groupBy(
        col("new_value").cast("int") - col("old_value").cast("int")
    ).count()
    assert dict(delta_counts.collect()) == {1: 10_000, 2: 9_999}


def test_linked_accounts_with_skewed_email(spark):
    versions = spark.range(30_000).selectExpr(
        "id AS user_id", "if(id % 3 = 0, 'shared', STRING(id DIV 2)) AS email"
    )
    sizes = accounts.linked_accounts(versions).groupBy("group_size").count()
    # Of every six accounts, two use the shared email, two form a pair, and two are unlinked.
    assert dict(sizes.collect()) == {10_000: 10_000, 2: 10_000, 1: 10_000}


def test_pagination_with_skewed_category(spark):
    pages = spark.range(1, 30_001).selectExpr(
        "id AS fetch_id",
        "'api' AS page_kind",
        "if(id <= 10000, 'large', STRING(id)) AS list_category",
        "INT(if(id <= 10000, id, 1)) AS list_page",
        "if(id = 9000, 503, 200) AS http_status",
        """'{"results": [{"article": "1"}], "pagination": {"next_page_params": 1}}' AS body""",
    )
    articles = crawl.extract_paginated_articles(pages, "https://shop.example")
    assert "_salt" in get_explain_output(
        articles
    ) and "Window" not in get_explain_output(articles)
    assert tuple(articles.agg(count("*"), F.max("list_page")).first()) == (
        28_999,
        8_999,
    )
