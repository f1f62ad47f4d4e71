"""CLI commands that apply one corpus operator to Parquet files. ``--output`` saves the result."""

import json
from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from millrace.jobs import Outcome
from millrace.llm import (
    decontamination,
    extraction,
    mixing,
    near_duplicates,
    quality,
    secret_scan,
    sharding,
    token_counts,
    urls,
    warc,
)
from millrace.sources import paths
from millrace.sources.files import read_parquet


def archive_pages(
    spark: SparkSession, pages: str, folder: str, run_time: datetime
) -> Outcome:
    """Write pages to gzipped WARC files, deduplicating payloads."""
    return Outcome(warc.write_archives(read_parquet(spark, pages), folder, run_time))


def index_archives(spark: SparkSession, source: str, folder: str) -> Outcome:
    """Rewrite gzipped WARC files with one gzip member per record, and index the record offsets."""
    result = warc.normalise_archives(warc.list_archives(spark, source), folder)
    return Outcome(result.manifest, {"folder": result.folder})


def filter_urls(
    spark: SparkSession,
    pages: str,
    labelled: str | None = None,
    rules: str | None = None,
) -> Outcome:
    """Classify the URL of every page.

    --labelled has the columns url and blocked; without it, hosts with an abuse word are labelled
    as blocked. --rules is the path to a JSON file like {"example.com/ads/": "block"}.
    """
    pages_df = read_parquet(spark, pages)
    weak_labels_df = pages_df.select(
        "url", urls.has_abuse_word(col("url")).alias("blocked")
    )
    model = urls.train_url_model(
        read_parquet(spark, labelled) if labelled else weak_labels_df
    )
    return Outcome(urls.filter_urls(pages_df, model, _read_json(spark, rules)))


def extract_text(spark: SparkSession, pages: str) -> Outcome:
    """Infer a wrapper for each host, and replace every page's HTML with its main text."""
    pages_df = read_parquet(spark, pages)
    wrappers_df = extraction.infer_wrappers(pages_df)
    extracted_df = extraction.extract_main_text(pages_df, wrappers_df).drop("html")
    return Outcome(
        extracted_df, reports={"wrappers": wrappers_df.select("host", "expression")}
    )


def judge_quality(spark: SparkSession, docs: str, lang: str | None = None) -> Outcome:
    """Add quality metrics and the filter result to each document. --lang is a language column."""
    return Outcome(quality.judge_quality(read_parquet(spark, docs), lang=lang))


def redact_secrets(
    spark: SparkSession, docs: str, kinds: list[str] | None = None
) -> Outcome:
    """Redact secrets in every document, optionally limited to the given --kinds."""
    docs_df = read_parquet(spark, docs)
    return Outcome(secret_scan.redact_secrets(docs_df, kinds or secret_scan.KINDS))


def deduplicate(
    spark: SparkSession, docs: str, threshold: float = 0.8, shingle_words: int = 5
) -> Outcome:
    """Keep one document from each cluster of near duplicates."""
    config = near_duplicates.SimilarityConfig(threshold, shingle_words)
    return Outcome(
        near_duplicates.drop_near_duplicates(read_parquet(spark, docs), config)
    )


def decontaminate(
    spark: SparkSession,
    docs: str,
    items: str,
    window: int = 10,
    max_coverage: float = 0.5,
) -> Outcome:
    """Remove passages that overlap with benchmark items from the documents."""
    benchmark = decontamination.compile_benchmark(read_parquet(spark, items), window)
    docs_df = read_parquet(spark, docs)
    return Outcome(decontamination.remove_overlap(docs_df, benchmark, max_coverage))


def count_tokens(
    spark: SparkSession,
    docs: str,
    model: str | None = None,
    by: list[str] | None = None,
) -> Outcome:
    """Count tokens with a SentencePiece --model, per document or grouped --by the given columns."""
    vocabulary = token_counts.read_model(spark, model)
    counts_df = token_counts.count_tokens(read_parquet(spark, docs), vocabulary)
    return Outcome(token_counts.token_totals(counts_df, by) if by else counts_df)


def mix(
    spark: SparkSession,
    docs: str,
    weights: str | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
) -> Outcome:
    """Resample and shuffle documents. --weights is the path to a JSON file of source weights."""
    docs_df = read_parquet(spark, docs)
    rates_df = mixing.source_rates(
        docs_df, _read_json(spark, weights), temperature, epochs
    )
    return Outcome(
        mixing.mix_sources(docs_df, rates_df, seed=seed), reports={"rates": rates_df}
    )


def shard(
    spark: SparkSession,
    docs: str,
    folder: str,
    max_bytes: int = sharding.MAX_SHARD_BYTES,
) -> Outcome:
    """Write documents as shards of at most --max-bytes of text, and list the shards."""
    shards = sharding.shard_rows(read_parquet(spark, docs), max_bytes)
    return Outcome(shards.directory, {"folder": shards.write(folder)})


def _read_json(spark: SparkSession, path: str | None) -> dict | None:
    return json.loads(paths.read_text(spark, path)) if path else None
