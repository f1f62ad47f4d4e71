"""Input tables for the corpus queries.

``documents`` has doc_id, text, lang, source and n_chars; ``benchmark`` has item_id and text; and
``pages`` has page_id, url and html. Each table may have additional columns.
"""

from pyspark.sql import DataFrame, SparkSession

from millrace.sources.files import read_parquet


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet")
