"""Replay a stored table through a streaming job in batches, for backfills or restart testing."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from millrace.operators.skew import estimated_bytes
from millrace.sources import paths
from millrace.sources.files import BATCH_BYTES
from millrace.sources.workspace import create_scratch_folder

NUM_BATCHES = 3


def get_batch_count(df: DataFrame) -> int:
    """Estimate how many batches are needed for a stream to read each one without splitting it."""
    return max(NUM_BATCHES, math.ceil(estimated_bytes(df) / BATCH_BYTES))


def assign_batch_by_hash(*keys: str, batches: int = NUM_BATCHES) -> Column:
    """Assign batch numbers by key hash, mixing early and late rows. Equal keys share a batch."""
    return pmod(xxhash64(*keys), lit(batches))


def assign_batch_by_range(
    df: DataFrame, order_col: str, batches: int = NUM_BATCHES
) -> Column:
    """Assign ascending batch numbers by quantile of a numeric column, for roughly equal sizes."""
    boundaries = df.approxQuantile(
        order_col, [n / batches for n in range(1, batches)], 0.01
    )
    return sum(
        ((col(order_col) > boundary).cast("int") for boundary in boundaries), lit(0)
    )


def write_batches(df: DataFrame, batch_number: Column) -> list[str]:
    """Write rows partitioned by batch in one pass and return the partition paths in order."""
    staging_path = f"{create_scratch_folder(df.sparkSession, 'batches')}/rows"
    df.withColumn("batch", batch_number).write.partitionBy("batch").parquet(
        staging_path
    )
    names = paths.list_matching_names(df.sparkSession, f"{staging_path}/batch=*")
    return [
        f"{staging_path}/{name}"
        for name in sorted(names, key=lambda name: (len(name), name))
    ]


def replay(
    df: DataFrame, batch_number: Column, consume: Callable[[str, str], None]
) -> None:
    """Replay all rows, calling ``consume(source, checkpoint_dir)`` once per batch."""
    spark = df.sparkSession
    source = create_scratch_folder(spark, "inbox")
    checkpoint_dir = create_scratch_folder(spark, "progress")
    for index, folder in enumerate(write_batches(df, batch_number)):
        paths.move(spark, folder, f"{source}/{index}")
        consume(source, checkpoint_dir)
