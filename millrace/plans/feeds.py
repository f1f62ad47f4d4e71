"""Shared helpers for the CSV feeds, in which each file is either fully loaded or rejected."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when


def with_file_order(df: DataFrame, by_name: bool) -> DataFrame:
    """Add ``file_order``, a sort key for files of the same date that takes precedence over row ids.

    Files from a directory are ordered ``by_name``, so results do not depend on load order or
    batching. In a landing table, the row ids already reflect arrival order.
    """
    return df.withColumn("file_order", col("file_name") if by_name else lit(""))


def find_rejected_files(
    df: DataFrame,
    file_key: Sequence[str],
    row_id_col: str,
    observation: Observation | None = None,
) -> DataFrame:
    """Return the files with rows marked ``bad``, with the bad row count and first bad row id.

    In the same pass, ``observation`` records ``accepted_rows``: the row count of all other files.
    """
    file_stats = df.groupBy(*file_key).agg(
        count("*").alias("rows"),
        count_if("bad").alias("bad_rows"),
        F.min(when(col("bad"), col(row_id_col))).alias("first_bad_row"),
    )
    is_rejected = col("bad_rows") > 0
    if observation:
        accepted_rows = coalesce(F.sum(when(~is_rejected, col("rows"))), lit(0))
        file_stats = file_stats.observe(
            observation, accepted_rows.alias("accepted_rows")
        )
    return file_stats.filter(is_rejected).drop("rows")
