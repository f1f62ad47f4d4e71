"""Jobs that each load one kind of file into a typed table and report the rejected input."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from millrace.jobs import Outcome
from millrace.plans import finance, sensors, titles, word_lists
from millrace.sources.tables import write_table


def load_statements(lines_df: DataFrame, store_path: str) -> Outcome:
    """Write annual financial statements, and report files rejected for colliding column names."""
    headers_df = finance.parse_file_headers(lines_df)
    rejected_files_df, rejected_file_count = write_table(
        finance.find_rejected_files(headers_df), f"{store_path}/refused"
    )
    statements_df, loaded_count = write_table(
        finance.parse_statements(lines_df, headers_df), f"{store_path}/statements"
    )
    metrics = {"rows_loaded": loaded_count, "files_refused": rejected_file_count}
    return Outcome(statements_df, metrics, {"refused_files": rejected_files_df})


def load_titles(raw_df: DataFrame, store_path: str) -> Outcome:
    """Write the cleaned film catalogue, and report row counts before and after cleaning."""
    titles_df, row_count = write_table(
        titles.clean_titles(raw_df), f"{store_path}/titles"
    )
    return Outcome(titles_df, {"rows_before": raw_df.count(), "rows_after": row_count})


def load_sensor_log(lines_df: DataFrame, store_path: str) -> Outcome:
    """Write the valid readings, and quarantine invalid lines. Blank lines are ignored."""
    parsed_df = sensors.parse_lines(lines_df)
    quarantine_df, quarantined_count = write_table(
        sensors.rejected_lines(parsed_df), f"{store_path}/quarantine"
    )
    readings_df, loaded_count = write_table(
        sensors.valid_readings(parsed_df), f"{store_path}/readings"
    )
    metrics = {"readings": loaded_count, "lines_quarantined": quarantined_count}
    return Outcome(readings_df, metrics, {"quarantine": quarantine_df})


def profile_dictionary(lines_df: DataFrame, store_path: str, letter: str) -> Outcome:
    """Write a dictionary's word length histogram, and report its totals."""
    histogram_df = word_lists.length_histogram(
        word_lists.extract_words(lines_df, lower=True), letter
    )
    stored_df, _ = write_table(histogram_df, f"{store_path}/lengths")
    return Outcome(stored_df, word_lists.histogram_totals(stored_df).first().asDict())


def store_reports(
    reports: Mapping[str, DataFrame], store_path: str
) -> dict[str, DataFrame]:
    """Write each report as a table under ``reports``, and return the stored DataFrames by name."""
    return {
        name: write_table(df, f"{store_path}/reports/{name}")[0]
        for name, df in reports.items()
    }
