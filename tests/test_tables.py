"""Table writes are atomic and idempotent, and never delete data files."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error

from millrace.operators.changes import upsert
from millrace.sources.tables import IncrementalTable, Table
from tests.compare import assert_rows, get_explain_output, collect_rows

SCHEMA = "key int, amount bigint"


@pytest.fixture
def table(spark, folder):
    return Table(spark, f"{folder}/table", SCHEMA, partition_by="key")


def test_missing_table_reads_as_empty(table):
    assert table.version() == 0
    assert table.read().dtypes == [("key", "int"), ("amount", "bigint")]
    assert collect_rows(table.read()) == []


def test_first_upsert_skips_join(table, frame):
    assert "Join" not in get_explain_output(
        upsert(table.read(), frame(SCHEMA, (1, 5)), ["key"])
    )


def test_append_is_idempotent_per_load_id_until_table_is_recreated(table, frame):
    df = frame(SCHEMA, (1, 5), (None, 6))
    assert [table.append(df, "day [1]/*"), table.append(df, "day [1]/*")] == [2, 0]
    table.create()
    assert_rows(table.read(), df)
    table.create(recreate=True)
    assert (
        collect_rows(table.read())
        == collect_rows(Table.open(table.spark, table.path).read())
        == []
    )
    assert table.append(df, "day [1]/*") == 2


def test_self_overwrite_preserves_reader_snapshot(table, frame):
    table.append(frame(SCHEMA, (1, 5)))
    snapshot = table.read()
    table.replace(snapshot.withColumn("amount", col("amount") + 1))
    assert (collect_rows(snapshot), collect_rows(table.read())) == ([(1, 5)], [(1, 6)])


def test_failed_and_interrupted_writes_leave_table_intact(
    table, frame, stop_before_commit
):
    table.append(frame(SCHEMA, (1, 5)))
    with pytest.raises(Exception, match="broken task"):
        table.replace(table.read().withColumn("amount", raise_error("broken task")))
    with stop_before_commit(table):
        table.replace(frame(SCHEMA, (2, 9)), load_id="stopped")
    assert collect_rows(table.read()) == [(1, 5)]
    assert not table.has_load("stopped")
    assert [Path(path).name for path in table.retired_folders()] == ["key=2"]


def test_dropped_partitions_are_retired_but_not_deleted(spark, table, frame):
    table.append(frame(SCHEMA, (1, 5), (2, 6)))
    assert "PartitionFilters: [isnotnull(key" in get_explain_output(
        table.read().filter("key = 1")
    )
    table.drop(table.partitions()["1"])
    reopened = Table.open(spark, table.path)
    assert collect_rows(reopened.read().select("key", "amount")) == [(2, 6)]
    (retired_folder,) = reopened.retired_folders()
    assert retired_folder.endswith("key=1") and Path(retired_folder).exists()


def test_partial_aggregates_merge_on_read_and_auto_compact(spark, frame, folder):
    def merge(partials_df):
        return partials_df.groupBy("key").agg(F.sum("amount").alias("amount"))

    sums = IncrementalTable(
        spark, folder, SCHEMA, merge, partition_by="key", max_loads=3
    )
    sums.add(frame(SCHEMA, (1, 1), (2, 1)), "a")
    unchanged_partition = sums.partitions()["2"]
    sums.add(frame(SCHEMA, (1, 2)), "b")
    assert_rows(sums.merged(), [(1, 3), (2, 1)])
    sums.add(frame(SCHEMA, (1, 4)), "c")
    sums.add(frame(SCHEMA, (1, 2)), "b")
    assert_rows(sums.merged(), [(1, 7), (2, 1)])
    assert "Exchange" not in get_explain_output(sums.merged())
    assert sums.partitions()["2"] == unchanged_partition


def test_compacting_small_loads_does_not_rewrite_older_folders(spark, frame, folder):
    log = IncrementalTable(spark, folder, SCHEMA, max_loads=2)
    folder_history = []
    for batch_id in range(5):
        log.add(frame(SCHEMA, (1, batch_id)), f"batch-{batch_id}")
        folder_history.append(log.folders())
    assert [len(folders) for folders in folder_history] == [1, 1, 2, 2, 3]
    assert folder_history[1][0] == folder_history[4][0]
    assert_rows(log.read(), [(1, batch_id) for batch_id in range(5)])
    assert collect_rows(log.read(log.folders_added("batch-3"))) == [(1, 3)]
