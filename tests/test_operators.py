"""Test the generic DataFrame operators on small inputs."""

import random

import pytest
from pyspark.sql.functions import col, lit, md5

from millrace.operators import changes, cleaning, joins, profiling, ranking, rows
from millrace.operators.audit import audit_changes
from millrace.operators.components import connected_components
from millrace.operators.constraints import Constraints, check_constraints
from tests.compare import assert_rows, get_explain_output, collect_rows


def test_normalizes_column_names_and_rejects_collisions(frame):
    input_df = frame("`Цена, ₽` int, `(Net) Profit ` int", (1, 2))
    assert cleaning.normalize_names(input_df).columns == ["цена", "_net_profit"]
    assert cleaning.normalize_names(input_df, strict=False).columns == [
        "цена,_₽",
        "(net)_profit_",
    ]
    with pytest.raises(ValueError, match="a_b"):
        cleaning.normalize_names(frame("`a b` int, `A-B` int"))


def test_enforce_schema_rejects_null_in_required_column(frame):
    people_df = frame("id int, name string", (1, None))
    assert collect_rows(
        cleaning.enforce_schema(people_df, "name string, id bigint", ["id"])
    ) == [(None, 1)]
    with pytest.raises(Exception, match="Required column name is null"):
        cleaning.enforce_schema(people_df, "id int, name string", ["name"]).collect()


def test_dedup_keeps_whole_rows_and_treats_null_keys_as_equal(frame):
    input_df = frame(
        "key int, n int, v string", (None, 2, "b"), (None, 1, None), (1, 3, "c")
    )
    assert_rows(
        cleaning.dedup_by_key(input_df, ["key"], ["n"]), [(None, 1, None), (1, 3, "c")]
    )
    assert_rows(
        cleaning.dedup_by_key(input_df, ["key"], ["n"], "last"),
        [(None, 2, "b"), (1, 3, "c")],
    )


def test_projection_supports_nested_fields(frame):
    nested_df = frame("id int, a struct<b: int>, c int", (1, {"b": 2}, 3))
    projected_df = rows.project(
        nested_df, keep=["id", "a.b"], drop=["id"], rename={"b": "inner"}
    )
    assert (projected_df.columns, collect_rows(projected_df)) == (["inner"], [(2,)])


def test_compute_once_prevents_inlining_into_filters(spark):
    hashed_df = rows.compute_once(spark.range(9), digest=md5(col("id").cast("string")))
    assert (
        get_explain_output(hashed_df.filter("digest > 'a' AND digest < 'f'")).count(
            "md5("
        )
        == 1
    )


def test_upsert_overwrites_with_nulls_and_preserves_creation_timestamp(frame):
    target_df = frame("id int, v string, made int", (1, "old", 10), (2, "kept", 10))
    source_df = frame(
        "id int, v string, made int, n int",
        (1, None, 20, 1),
        (3, "a", 20, 2),
        (3, "b", 30, 3),
    )
    upserted_df = changes.upsert(target_df, source_df, ["id"], ["n"], keep=["made"])
    assert_rows(upserted_df, [(1, None, 10), (2, "kept", 10), (3, "b", 20)])
    assert_rows(
        changes.upsert(upserted_df, source_df, ["id"], ["n"], keep=["made"]),
        upserted_df,
    )


def test_insert_if_absent_inserts_first_row_per_new_key(frame):
    source_df = frame(
        "id int, v string, n int", (1, "new", 1), (2, "second", 3), (2, "first", 2)
    )
    merged_df = changes.insert_if_absent(
        frame("id int, v string", (1, "old")), source_df, ["id"], ["n"]
    )
    assert_rows(merged_df, [(1, "old"), (2, "first")])


def test_rows_to_insert_broadcasts_small_batch(spark, frame):
    batch_df = frame(
        "id bigint, n int", (5, 1), (-5, 2), (4_999_999, 3), (2**63 - 1, 4)
    )
    inserts_df = changes.rows_to_insert(spark.range(5_000_000), batch_df, ["id"], ["n"])
    assert "BroadcastHashJoin LeftSemi" in get_explain_output(inserts_df)
    assert_rows(inserts_df, [(-5, 2), (2**63 - 1, 4)])


def test_append_rows_applies_defaults_only_to_missing_columns(frame):
    defaults = {"sent": lit(False), "note": lit("none")}
    target_df = frame("id int, sent boolean, note string, other int")
    appended_df = changes.append_rows(
        target_df, frame("id int, note string", (1, None)), defaults
    )
    assert collect_rows(appended_df) == [(1, False, None, None)]


def test_updates_and_deletes_skip_rows_with_null_predicate(frame):
    stock_df = frame("id int, n int", (1, None), (2, 5), (3, 5))
    is_five = col("n") == 5
    updated_df = changes.update_where(stock_df, is_five, {"n": lit(0), "was": col("n")})
    assert_rows(updated_df, [(1, None, None), (2, 0, 5), (3, 0, 5)])
    first_updated_df = changes.update_first(stock_df, is_five, {"n": lit(0)}, "id")
    assert_rows(first_updated_df, [(1, None), (2, 0), (3, 5)])
    assert_rows(
        changes.update_first(stock_df, lit(False), {"n": lit(0)}, "id"), stock_df
    )
    assert_rows(changes.delete_where(stock_df, is_five), [(1, None)])


def test_imputation_skips_ambiguous_lookup_keys_without_adding_rows(frame):
    lookup_df = frame(
        "key int, v string", (1, "a"), (1, "a"), (1, None), (2, "b"), (2, "c")
    )
    input_df = frame(
        "key int, v string", (1, None), (1, "own"), (2, None), (None, None)
    )
    imputed_df = joins.impute_from_lookup(input_df, lookup_df, ["key"], "v")
    assert_rows(imputed_df, [(1, "a"), (1, "own"), (2, None), (None, None)])


def test_range_and_unique_constraints_allow_nulls(frame):
    input_df = frame(
        "id int, k int, s string",
        (1, None, None),
        (2, None, "ab"),
        (3, 9, ""),
        (4, 9, ""),
    )
    constraints = Constraints(
        not_null=["s"], max_length={"s": 1}, ranges={"k": (None, 8)}
    )
    expected = [(row_id, rule) for row_id in (3, 4) for rule in ("k_range", "k_unique")]
    expected += [(1, "s_null"), (2, "s_length")]
    assert_rows(check_constraints(input_df, "id", constraints, unique="k"), expected)


def test_audit_is_null_safe_and_ignores_inserts_and_deletes(frame):
    old_df = frame(
        "id int, a string, b int", (1, None, 1), (2, None, None), (3, "gone", 1)
    )
    new_df = frame(
        "id int, a string, b int", (1, "", 2), (2, None, None), (4, "new", 1)
    )
    assert_rows(
        audit_changes(old_df, new_df, "id", ["a", "b"]),
        [(1, "a", None, ""), (1, "b", "1", "2")],
    )


def test_key_profile_counts_null_as_a_key(frame):
    keys_df = frame("key int", [None], [None], [1], [2])
    assert collect_rows(profiling.key_profile(keys_df, "key")) == [(4, 3, 1)]


def test_top_values_sorts_nulls_last_on_ties(frame):
    values_df = frame("v string", [None], ["b"], ["a"], ["c"], ["c"])
    top_df = ranking.top_values(values_df, "v", 3, "n")
    assert collect_rows(top_df) == [(1, "c", 2), (2, "a", 1), (3, "b", 1)]


def test_top_rows_per_group_applies_limit_before_shuffle(spark):
    numbers_df = spark.range(99).selectExpr("id", "id % 2 AS parity")
    top_df = ranking.top_rows_per_group(numbers_df, "parity", 1, ["id"])
    assert "Partial" in get_explain_output(top_df)
    assert_rows(top_df, [(0, 1, 0), (1, 1, 1)])


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_components_match_union_find(frame, setting, broadcast_limit):
    setting("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    rng = random.Random(2)
    chain = rng.sample(range(1000, 1200), 200)
    edges = list(zip(chain, chain[1:])) + [(2000, n) for n in range(1990, 2010)]
    edges += [(rng.randint(-150, 150), rng.randint(-150, 150)) for _ in range(150)]
    parent = {node: node for edge in edges for node in edge}

    def find_root(node):
        return node if parent[node] == node else find_root(parent[node])

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    components_df = connected_components(
        frame("a bigint, b bigint", *edges, (7, None)), "a", "b"
    )
    assert_rows(
        components_df,
        [(node, find_root(node)) for node in parent if find_root(node) != node],
    )
