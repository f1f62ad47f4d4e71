"""DataFrame helpers shared by the corpus operators. All use only built-in expressions."""

import math
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    sequence,
    sha2,
    spark_partition_id,
    substring,
    unhex,
)

from millrace.functions import ColumnOrName

# Maximum number of copies of one row that a single task generates.
COPIES_PER_TASK = 256


def temp_column_name() -> str:
    """Return a unique temporary column name that won't collide with input columns."""
    return f"_{uuid.uuid4().hex[:12]}"


def with_fields(df: DataFrame, fields: Column) -> DataFrame:
    """Add the fields of an expensive struct as columns, replacing columns with the same names.

    The struct is wrapped in a generator so that downstream filters do not re-evaluate it.
    """
    temp_col = temp_column_name()
    extended_df = df.select("*", explode(array(fields)).alias(temp_col))
    field_names = extended_df.schema[temp_col].dataType.names
    return extended_df.drop(*field_names).select("*", f"{temp_col}.*").drop(temp_col)


def unpack(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Flatten the ``row`` struct and append ``extra_cols``, replacing fields with the same names.

    Operators pack their input into ``row`` so their internal columns can't clash with the caller's.
    """
    replaced = {name.lower() for name in extra_cols}
    field_names = [
        name for name in df.schema["row"].dataType.names if name.lower() not in replaced
    ]
    row_cols = [col("row")[name].alias(name) for name in field_names]
    return df.select(
        *row_cols, *[column.alias(name) for name, column in extra_cols.items()]
    )


def text_key(text: ColumnOrName) -> Column:
    """Return a 128-bit hash of the text for use as a join key. Null hashes as the empty string."""
    return unhex(substring(sha2(coalesce(text, lit("")), 256), 1, 32))


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def partitions_for(df: DataFrame, n_bytes: float) -> int:
    """Return the partition count for shuffling ``n_bytes``, at least the session default.

    Partitions are sized to at most ``spark.sql.files.maxPartitionBytes``, as in a file scan.
    """
    max_partition_bytes = df.sparkSession._jconf.filesMaxPartitionBytes()
    return max(shuffle_partitions(df), math.ceil(n_bytes / max_partition_bytes))


def replicate(df: DataFrame, count_col: str, max_count: float) -> DataFrame:
    """Repeat each row ``count_col`` times, adding a zero-based ``copy`` index.

    ``max_count`` is an upper bound on the counts. If it exceeds ``COPIES_PER_TASK``, each row's
    copies are split into batches of at most that size, which are repartitioned before exploding.
    """
    batches = df.filter(col(count_col) > 0).withColumn("copy", lit(0).cast("long"))
    if max_count > COPIES_PER_TASK:
        offsets = explode(sequence("copy", col(count_col) - 1, lit(COPIES_PER_TASK)))
        batches = batches.withColumn("copy", offsets).withColumn(
            "origin", spark_partition_id()
        )
        batches = batches.repartition(shuffle_partitions(df), "copy", "origin").drop(
            "origin"
        )
    last_copy = least(col("copy") + COPIES_PER_TASK, col(count_col)) - 1
    return batches.withColumn("copy", explode(sequence("copy", last_copy)))
