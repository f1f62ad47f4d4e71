"""Queries over annual company financial statements."""

from pyspark.sql import DataFrame, SparkSession

from millrace.jobs.studies import load_statements
from millrace.plans import finance
from millrace.queries.inputs import read_text_feed
from millrace.sources.workspace import create_scratch_folder


def _read_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_text_feed(spark, data_dir, "finance_csv")
    return finance.parse_statements(lines, finance.parse_file_headers(lines))


def finance_statement_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every file with a valid header and return the typed statements.

    Use the ``study-finance`` command to run this on your own data.
    """
    lines = read_text_feed(spark, data_dir, "finance_csv")
    return load_statements(lines, create_scratch_folder(spark, "finance")).rows


def finance_refused_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files rejected for having duplicate column names after normalization."""
    return finance.find_rejected_files(
        finance.parse_file_headers(read_text_feed(spark, data_dir, "finance_csv"))
    )


def finance_profit_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the year-over-year changes in net profit within each company."""
    return finance.profit_ranking(_read_statements(spark, data_dir))


def finance_profit_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the annual statements by company and profit band."""
    return finance.profit_band_summary(_read_statements(spark, data_dir))
