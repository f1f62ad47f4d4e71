"""File readers and writers. Readers fail fast on missing input; writers never overwrite output."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_replace
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from millrace.sources import paths

# Use the fully qualified class name because the "avro" alias is not registered in every build.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

# Standard CSV: header row, quotes escaped by doubling, whitespace kept, microsecond timestamps.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}

# Spark's default nullValue is the empty string, which turns "" into null. With a sentinel of
# Unicode noncharacters, only unquoted empty fields are read as null.
CSV_READ_OPTIONS = CSV_DIALECT | {"nullValue": "\uffffnull\uffff"}

# Soft limit on the input size of a micro-batch. A larger backlog is split across batches.
BATCH_BYTES = 8 * 2**30

# By default, Spark ignores files that are a week older than the newest one that it has seen.
UNLIMITED_FILE_AGE = "36500000d"


def to_struct_type(schema: str | StructType) -> StructType:
    """Return ``schema`` as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from literal rows, including nested types, without Python workers."""
    struct_type = to_struct_type(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def create_file_stream_reader(
    spark: SparkSession, batch_bytes: int | None = BATCH_BYTES
) -> DataStreamReader:
    """Create a stream reader that ingests each file once and in full, regardless of its age."""
    rate_limit = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
    return spark.readStream.options(
        maxFileAge=UNLIMITED_FILE_AGE, recursiveFileLookup=True, **rate_limit
    )


def read_parquet(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    """Read Parquet files. Passing ``schema`` avoids a schema inference job."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(paths.require_exists(spark, path))


def read_avro(spark: SparkSession, path: str) -> DataFrame:
    """Read Avro container files using their embedded schema."""
    return spark.read.format(AVRO_FORMAT).load(paths.require_exists(spark, path))


def read_csv(
    spark: SparkSession, path: str, sep: str = ",", multiline: bool = False
) -> DataFrame:
    """Read CSV files with a header and an optional byte-order mark into string columns.

    ``multiline`` allows line breaks in quoted fields but makes files unsplittable. Mismatched
    headers across files raise an error.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS, enforceSchema=False)
    return reader.csv(paths.require_exists(spark, path), sep=sep, multiLine=multiline)


def read_csv_typed(
    spark: SparkSession,
    path: str,
    schema: str,
    strict: bool = False,
    multiline: bool = False,
) -> DataFrame:
    """Read CSV files with a header using ``schema``. Bad values are null, or fail if ``strict``."""
    reader = spark.read.schema(schema).options(**CSV_READ_OPTIONS)
    mode = "FAILFAST" if strict else "PERMISSIVE"
    return reader.csv(paths.require_exists(spark, path), mode=mode, multiLine=multiline)


def write_parquet(df: DataFrame, path: str) -> str:
    """Write a folder of Parquet files and return its path."""
    path = paths.find_unused_path(df.sparkSession, path)
    df.write.parquet(path)
    return path


def write_avro(df: DataFrame, path: str) -> str:
    """Write a folder of Avro files and return its path."""
    path = paths.find_unused_path(df.sparkSession, path)
    df.write.format(AVRO_FORMAT).save(path)
    return path


def write_csv(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    header_if_empty: bool = False,
) -> str:
    """Write a folder of UTF-8 CSV files, each with a header, and return its path.

    Nulls are written as empty fields and empty strings as ``""``, so both round-trip. An empty
    DataFrame produces an empty folder, or a header-only file if ``header_if_empty`` is set.
    """
    path = paths.find_unused_path(df.sparkSession, path)
    if header_if_empty or partition_by or not df.isEmpty():
        df.write.options(**CSV_DIALECT).partitionBy(*partition_by).csv(path)
    else:
        paths.make_folder(df.sparkSession, path)
    return path


def write_json(df: DataFrame, path: str) -> str:
    """Write a folder of UTF-8 JSON Lines files, omitting null fields, and return its path."""
    path = paths.find_unused_path(df.sparkSession, path)
    df.write.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(path)
    return path


def write_report(
    header: Sequence[str],
    items_df: DataFrame,
    line_expr: Column,
    order_by: str,
    path: str,
    footer: Sequence[str] = (),
) -> str:
    """Write a UTF-8 report of ``header``, one line per item and ``footer``, and return its path.

    The output is a folder of part files ordered by name, so multiple tasks can write a long report.
    """
    single_line = regexp_replace(line_expr, r"\R", " ")
    body_df = items_df.select(
        lit(len(header)).alias("place"), order_by, single_line.alias("value")
    )
    static_lines = [*enumerate(header), *enumerate(footer, len(header) + 1)]
    static_df = create_literal_df(
        items_df.sparkSession, static_lines, "place int, value string"
    )
    path = paths.find_unused_path(items_df.sparkSession, path)
    report_df = body_df.unionByName(static_df, allowMissingColumns=True).orderBy(
        "place", order_by
    )
    report_df.select("value").write.text(path)
    return path
