"""Queries that apply each corpus operator to its full input table."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    sha2,
    size,
    transform,
)

from millrace.llm import warc
from millrace.llm.decontamination import compile_benchmark, find_overlap
from millrace.llm.extraction import extract_main_text, infer_wrappers
from millrace.llm.mixing import mix_sources, source_rates
from millrace.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from millrace.llm.quality import judge_quality
from millrace.llm.secret_scan import BASE_KINDS, scan_secrets
from millrace.llm.sharding import shard_rows
from millrace.llm.tables import table
from millrace.llm.token_counts import count_tokens, read_model
from millrace.llm.urls import filter_urls, has_abuse_word, train_url_model
from millrace.sources.workspace import create_scratch_folder

URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}

# The pages have no capture timestamp, so all WARC records use this fixed value.
CAPTURE_TIME = datetime(2024, 8, 1)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    docs = table(spark, data_dir, "documents")
    return mix_sources(docs, source_rates(docs))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to a classifier for abusive hosts."""
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    model = train_url_model(pages.withColumn("blocked", has_abuse_word(col("url"))))
    return filter_urls(pages, model, URL_RULES).drop("url")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts for ``BASE_KINDS`` and the spans of all its secrets."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return scan_secrets(table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ],
        sha2(format_spans(filter_by_kind(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality metrics, filter result and failed rules."""
    return judge_quality(table(spark, data_dir, "documents"), lang="lang").select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "failed_rules"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's contaminated words and matching benchmark items by 10-gram overlap."""
    benchmark = compile_benchmark(table(spark, data_dir, "benchmark"))
    return find_overlap(table(spark, data_dir, "documents"), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = table(spark, data_dir, "pages")
    return extract_main_text(pages, infer_wrappers(pages)).select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 3-word shingles and a 0.85 similarity threshold."""
    config = SimilarityConfig(threshold=0.85, shingle_words=3)
    return near_duplicate_groups(table(spark, data_dir, "documents"), config)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files, normalise them, and read all records back via the index."""
    tmp_dir = create_scratch_folder(spark, "warc")
    files = warc.write_archives(
        table(spark, data_dir, "pages"), f"{tmp_dir}/whole", CAPTURE_TIME
    )
    indexed_dir = warc.normalise_archives(files, f"{tmp_dir}/indexed").folder
    return warc.resolve_pages(
        warc.read_records(warc.read_index(spark, indexed_dir), indexed_dir)
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the documents into size-bounded shards."""
    return shard_rows(table(spark, data_dir, "documents")).rows


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens using the default unigram vocabulary."""
    token_counts = count_tokens(table(spark, data_dir, "documents"), read_model(spark))
    return token_counts.select("doc_id", "n_pre_tokens", "n_tokens")
