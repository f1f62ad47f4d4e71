"""Pipeline that turns raw documents into training shards.

Each stage takes the Spark session, the previous stage's output and the table directory. All stages
except the last preserve their input columns, regardless of name, so any stage can run on its own.
Texts are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from millrace.llm.decontamination import compile_benchmark, remove_overlap
from millrace.llm.frames import temp_column_name, unpack
from millrace.llm.mixing import mix_sources, source_rates
from millrace.llm.near_duplicates import drop_near_duplicates
from millrace.llm.quality import judge_quality
from millrace.llm.sharding import shard_rows
from millrace.llm.tables import table
from millrace.sources.workspace import materialize


def _pack_documents(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Pack each row into a struct to avoid name collisions, keeping ``input_cols`` at top level."""
    return docs.select(struct("*").alias("row"), *input_cols)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass every quality rule.

    Null and empty texts are dropped. A null language skips the stop-word rule, thresholds are
    inclusive, and duplicate rows are kept or dropped together.
    """
    return unpack(
        judge_quality(_pack_documents(docs, "text", "lang"), lang="lang").filter("kept")
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (five-word shingle similarity of at least 0.8).

    The row with the smallest id is kept, once even if it is duplicated; null ids sort last.
    Texts that are null or contain no words are not clustered and are always kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove benchmark passages, and drop documents with more than 50% benchmark overlap.

    ``n_chars`` is recomputed for modified documents. All others pass through unchanged, including
    null and empty texts. Duplicate rows are treated identically.
    """
    benchmark = compile_benchmark(table(spark, sf_dir, "benchmark"))
    length = F.length("text")
    original_length_col = temp_column_name()
    cleaned_df = remove_overlap(docs.withColumn(original_length_col, length), benchmark)
    n_chars = when(length != col(original_length_col), length).otherwise(col("n_chars"))
    return cleaned_df.withColumn("n_chars", n_chars).drop(original_length_col)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so each source's share is proportional to the square root of its size.

    Upsampled copies keep their id. A null source is its own group, null texts are weighted as
    empty, and duplicate rows get the same number of copies.
    """
    return mix_sources(docs, source_rates(docs), annotate=False)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document to a shard, preserving the mix order within each shard.

    Rows with the same id, including null, go to the same shard if they fit. A null text has size
    zero, and a text over the size limit gets its own shard.
    """
    return shard_rows(docs).rows


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each as Parquet in the shared directory."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
