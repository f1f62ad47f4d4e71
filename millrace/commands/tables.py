"""Commands that work on any stored or landing table."""

from pyspark.sql import SparkSession

from millrace.jobs import Outcome
from millrace.queries.catalog import named_queries
from millrace.sources.files import create_literal_df
from millrace.sources.keyed import KeyedTable, open_table


def query(spark: SparkSession, name: str, data: str) -> Outcome:
    """Run a named query against a directory of landing tables."""
    queries = named_queries()
    if name not in queries:
        raise ValueError(
            f"There is no query {name!r}. Choose from: {', '.join(queries)}"
        )
    return Outcome(queries[name](spark, data))


def show_table(spark: SparkSession, table: str) -> Outcome:
    """Read the current version of a stored table."""
    stored_table = open_table(spark, table)
    df = (
        stored_table.current()
        if isinstance(stored_table, KeyedTable)
        else stored_table.read()
    )
    return Outcome(df, {"version": stored_table.version()})


def compact_table(spark: SparkSession, table: str) -> Outcome:
    """Compact a keyed table's upserts into one row per key to avoid merging on read."""
    stored_table = open_table(spark, table)
    if not isinstance(stored_table, KeyedTable):
        raise ValueError(f"{table} is not a keyed table")
    stored_table.compact()
    return show_table(spark, table)


def retired_folders(spark: SparkSession, table: str) -> Outcome:
    """List directories a table no longer references, for cleanup by a storage lifecycle policy."""
    folders = open_table(spark, table).retired_folders()
    return Outcome(
        create_literal_df(spark, [[folder] for folder in folders], "folder string")
    )
