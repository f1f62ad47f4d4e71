"""Ingest raw files with source file metadata and sequential row ids.

Rules such as "keep the latest row per id" and "reject a file with an invalid row" need row-level
lineage, which a plain scan does not retain. These readers add the file name, the file date and a
sequential id that follows the files in date and path order.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    count,
    explode,
    from_json,
    isnotnull,
    lit,
    ltrim,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    struct,
    to_date,
    trim,
    url_decode,
    when,
)

from millrace.functions.parsing import DATE, parse_date
from millrace.operators.sequences import with_exclusive_running_sum
from millrace.operators.skew import key_hash, lookup_join, materialize_if_large
from millrace.sources import paths
from millrace.sources.files import (
    BATCH_BYTES,
    CSV_READ_OPTIONS,
    create_file_stream_reader,
)
from millrace.sources.tables import Table
from millrace.sources.workspace import materialize

ROWS_PER_LOAD = 10**12

# Estimated cost of opening a file, used to pack files into partitions. At Spark's default of 4 MiB,
# a task reads at most 32 files however small they are, so task overhead dominates the read time.
FILE_OPEN_BYTES = 2**16

# The CSV parser allocates a buffer per file (2 MiB by default). It does not limit record size.
CSV_BUFFER_CHARS = 2**16


@contextmanager
def _pack_small_files(spark: SparkSession) -> Iterator[None]:
    """Lower the file open cost so scans planned in this block pack many small files per task."""
    key = "spark.sql.files.openCostInBytes"
    original_value = spark.conf.get(key)
    spark.conf.set(key, min(spark._jconf.filesOpenCostInBytes(), FILE_OPEN_BYTES))
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


def _with_file_metadata(df: DataFrame) -> DataFrame:
    """Add an ``_origin`` struct with the source file's date, path, name and split offset.

    The date is the last ``yyyy-MM-dd`` in the path, falling back to the modification date.
    """
    path_date = parse_date(regexp_extract("_metadata.file_path", f"^.*({DATE})", 1))
    file_date = coalesce(path_date, to_date("_metadata.file_modification_time"))
    file_metadata = struct(
        file_date.alias("day"),
        "_metadata.file_path",
        "_metadata.file_name",
        "_metadata.file_block_start",
    )
    return df.withColumn("_origin", file_metadata)


def assign_row_ids(df: DataFrame, id_col: str, first_id: int = 1) -> DataFrame:
    """Replace ``_origin`` with a sequential id, ``file_name`` and ``landed_on``.

    ``df`` must still be in scan order. Rows are counted per file split, so ids are assigned in
    parallel even for a single large file.
    """
    with _pack_small_files(df.sparkSession):
        scanned_df = materialize(
            df.withColumn("_seen", monotonically_increasing_id()), "landed"
        )
    splits_df = scanned_df.groupBy("_origin").agg(
        F.min("_seen").alias("_first_seen"),
        F.max("_seen").alias("_last_seen"),
        count("*").alias("_rows"),
    )
    splits_df = with_exclusive_running_sum(
        materialize_if_large(splits_df, "splits"), [], ["_origin"], "_rows", "_before"
    )
    # Hash the join key to keep long paths out of the join. The range filter resolves collisions.
    split_key = key_hash(["_origin"]).alias("_split")
    offsets_df = materialize(
        splits_df.select(split_key, "_first_seen", "_last_seen", "_before"), "offsets"
    )
    joined_df = lookup_join(
        scanned_df.select("*", split_key), offsets_df, ["_split"], "inner"
    )
    row_index = col("_before") + col("_seen") - col("_first_seen")
    return joined_df.filter(
        col("_seen").between(col("_first_seen"), col("_last_seen"))
    ).select(
        (row_index + first_id).alias(id_col),
        url_decode(replace("_origin.file_name", lit("+"), lit("%2B"))).alias(
            "file_name"
        ),
        col("_origin.day").alias("landed_on"),
        *[name for name in df.columns if name != "_origin"],
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read UTF-8 text files as ``line_id, file_name, landed_on, line``."""
    raw_df = spark.read.text(
        paths.require_exists(spark, path), recursiveFileLookup=True
    )
    return assign_row_ids(
        _with_file_metadata(raw_df).withColumnRenamed("value", "line"), "line_id"
    )


def read_documents(spark: SparkSession, path: str, arrays: bool = False) -> DataFrame:
    """Read JSON documents as ``doc_id, file_name, landed_on, body``, leaving bodies unparsed.

    Each file holds one document per line or, with ``arrays``, a single JSON array. Array files are
    not splittable, and a malformed array is returned as one row with an unparseable body.
    """
    text_df = spark.read.text(
        paths.require_exists(spark, path), wholetext=arrays, recursiveFileLookup=True
    )
    raw_df = _with_file_metadata(text_df)
    body = col("value")
    if arrays:
        elements = from_json(ltrim(body, lit("\ufeff")), "array<string>")
        body = explode(coalesce(elements, array(body)))
    documents_df = raw_df.filter(trim("value") != "").select(
        "_origin", body.alias("body")
    )
    return assign_row_ids(documents_df, "doc_id")


def _text_schema(columns: Sequence[str]) -> str:
    return ", ".join(f"`{name}` string" for name in columns)


def read_csv_rows(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    first_id: int = 1,
    check_header: bool = True,
    multiline: bool = True,
    broken: str | None = None,
) -> DataFrame:
    """Read CSV files with a header as ``row_id, file_name, landed_on`` plus string columns.

    Column names come from ``columns`` if given, otherwise from the header. A header mismatch raises
    an error unless ``check_header`` is false, in which case columns are matched by position.

    ``multiline`` lets quoted fields span lines but makes files unsplittable. Without it, a file can
    be read in parallel, but multiline records break into fragments. ``broken`` names a corrupt
    record column, appended to ``columns``, that holds the text of those fragments and of any record
    with the wrong number of fields.
    """
    raw_df = spark.read.options(
        **CSV_READ_OPTIONS, inputBufferSize=CSV_BUFFER_CHARS
    ).csv(
        paths.require_exists(spark, path),
        schema=_text_schema([*columns, *filter(None, [broken])]) if columns else None,
        columnNameOfCorruptRecord=broken,
        enforceSchema=not check_header,
        multiLine=multiline,
        recursiveFileLookup=True,
    )
    df = assign_row_ids(_with_file_metadata(raw_df), "row_id", first_id)
    if not broken:
        return df
    # If the line break was in the first field, the last fragment has the expected field count.
    # Detect it by the stray closing quote in the row after a corrupt record.
    next_row_ids_df = df.filter(isnotnull(broken)).select(
        (col("row_id") + 1).alias("_follower")
    )
    is_fragment = isnotnull("_follower") & col(columns[0]).endswith('"')
    corrupt_record = coalesce(
        broken, when(is_fragment, array_join(array(*columns), ",", ""))
    )
    joined_df = df.join(next_row_ids_df, col("row_id") == col("_follower"), "left")
    return joined_df.withColumn(broken, corrupt_record).drop("_follower")


def stream_csv_rows(
    spark: SparkSession,
    folder: str,
    columns: Sequence[str],
    batch_bytes: int | None = BATCH_BYTES,
) -> DataFrame:
    """Stream CSV files with a header. Pass each batch of whole files to ``assign_row_ids``."""
    reader = create_file_stream_reader(spark, batch_bytes).options(
        **CSV_READ_OPTIONS, multiLine=True
    )
    raw_df = reader.csv(
        paths.require_exists(spark, folder), _text_schema(columns), enforceSchema=False
    )
    return _with_file_metadata(raw_df)


def stream_lines(
    spark: SparkSession, folder: str, batch_bytes: int | None = BATCH_BYTES
) -> DataFrame:
    """Stream text files. Pass each batch of whole files to ``assign_row_ids``."""
    raw_df = create_file_stream_reader(spark, batch_bytes).text(
        paths.require_exists(spark, folder)
    )
    return _with_file_metadata(raw_df).withColumnRenamed("value", "line")


def get_next_load_start_id(table: Table) -> int:
    """Return the first row id for the table's next load, higher than all previous ids."""
    return (table.version() + 1) * ROWS_PER_LOAD
