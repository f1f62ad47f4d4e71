"""Load the daily user files into the users table."""

from pyspark.sql import DataFrame, Observation

from millrace.jobs import Outcome
from millrace.operators.cleaning import split_by_required_fields
from millrace.operators.joins import exclude_by_keys
from millrace.plans.feeds import find_rejected_files
from millrace.plans.user_feed import (
    FILE_KEY,
    ORDER_COLUMNS,
    REQUIRED_COLUMNS,
    USER_SCHEMA,
    cast_records,
)
from millrace.sources.keyed import KeyedTable
from millrace.sources.tables import write_table
from millrace.sources.workspace import materialize


def refresh_users(raw_df: DataFrame, store_path: str, by_name: bool = False) -> Outcome:
    """Reject files with a malformed id or age, skip rows missing an id or name, upsert the rest.

    Each user records its source file and row, so a late file never overwrites newer values.
    Files with the same date are applied in line id order, or by file name if ``by_name`` is set.
    """
    users_table = KeyedTable(
        raw_df.sparkSession,
        f"{store_path}/users",
        USER_SCHEMA,
        ["id"],
        ORDER_COLUMNS,
        earliest=["created_at"],
    )
    users_table.create()
    records_df = materialize(cast_records(raw_df, by_name), "user-records")
    observation = Observation()
    rejections_df = find_rejected_files(records_df, FILE_KEY, "line_id", observation)
    rejected_files_df, rejected_file_count = write_table(
        rejections_df, f"{store_path}/refused"
    )
    accepted_df, incomplete_df = split_by_required_fields(
        exclude_by_keys(records_df, rejected_files_df, FILE_KEY), REQUIRED_COLUMNS
    )
    incomplete_lines_df = incomplete_df.select(*FILE_KEY, "line_id", "line")
    skipped_df, skipped_count = write_table(
        incomplete_lines_df, f"{store_path}/skipped"
    )
    users_table.upsert(accepted_df)
    metrics = {
        "rows_loaded": observation.get["accepted_rows"] - skipped_count,
        "rows_skipped": skipped_count,
        "files_refused": rejected_file_count,
    }
    return Outcome(
        users_table.current(),
        metrics,
        {"refused_files": rejected_files_df, "skipped_rows": skipped_df},
    )
