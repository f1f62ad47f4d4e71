"""Commands that each read one type of dataset and write all of its reports."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from millrace.jobs import Outcome, retail, studies
from millrace.plans import (
    access_log,
    activity,
    characters,
    finance,
    sensors,
    sessions,
    titles,
    word_lists,
)
from millrace.sources.files import BATCH_BYTES, read_avro, read_csv, read_parquet
from millrace.sources.landing import read_csv_rows, read_documents, read_lines
from millrace.sources.tables import write_table
from millrace.streaming.sensors import SensorStore, ingest_sensor_file_stream


def _attach_reports(
    outcome: Outcome, store: str, reports: Mapping[str, DataFrame]
) -> Outcome:
    stored_reports = studies.store_reports(reports, store)
    return Outcome(outcome.rows, outcome.facts, {**outcome.reports, **stored_reports})


def load_sales(
    spark: SparkSession,
    source: str,
    store: str,
    strict: bool = False,
    multiline: bool = False,
) -> Outcome:
    """Load and cast sales CSV files. Incomplete rows are quarantined, or raise with --strict.

    --multiline allows line breaks in quoted fields, but limits parallelism to one task per file.
    """
    return retail.load_sales(
        read_csv(spark, source, multiline=multiline), store, strict
    )


def study_sales(
    spark: SparkSession,
    source: str,
    store: str,
    strict: bool = False,
    multiline: bool = False,
) -> Outcome:
    """Cast, clean and report on sales CSV files. Takes the same options as load-sales."""
    return retail.run_sales_study(
        read_csv(spark, source, multiline=multiline), store, strict
    )


def study_sessions(spark: SparkSession, source: str, store: str) -> Outcome:
    """Report on an Avro session log."""
    log_df = read_avro(spark, source)
    reports = {
        "daily_events": sessions.events_per_day(log_df),
        "durations": sessions.session_durations(log_df),
        "sessions_per_user": sessions.sessions_per_user(log_df),
        "overview": sessions.session_overview(log_df),
    }
    return _attach_reports(Outcome(log_df), store, reports)


def study_activity(
    spark: SparkSession, source: str, store: str, threshold: float = 3.5
) -> Outcome:
    """Report on Parquet activity records."""
    activity_df = read_parquet(spark, source)
    reports = {
        "device_sessions": activity.device_sessions(activity_df),
        "user_totals": activity.user_totals(activity_df),
        "high_ratings": activity.high_ratings(activity_df, threshold),
    }
    return _attach_reports(Outcome(activity_df), store, reports)


def study_finance(spark: SparkSession, source: str, store: str) -> Outcome:
    """Load and report on annual financial statements, one CSV file per company."""
    outcome = studies.load_statements(read_lines(spark, source), store)
    reports = {
        "profit_ranking": finance.profit_ranking(outcome.rows),
        "profit_bands": finance.profit_band_summary(outcome.rows),
    }
    return _attach_reports(outcome, store, reports)


def study_titles(
    spark: SparkSession, source: str, store: str, multiline: bool = False
) -> Outcome:
    """Clean and report on the CSV catalogue of films and series. Columns are mapped by position.

    Records with too few or too many fields are reported and not loaded. --multiline allows line
    breaks in quoted fields, but limits parallelism to one task per file.
    """
    raw_df = read_csv_rows(
        spark,
        source,
        titles.FILE_COLUMNS,
        check_header=False,
        multiline=multiline,
        broken="record",
    )
    outcome = studies.load_titles(raw_df.filter("record IS NULL"), store)
    reports = {
        "broken_records": raw_df.filter("record IS NOT NULL").select(
            "row_id", "file_name", "record"
        ),
        "year_type_counts": titles.year_type_counts(outcome.rows),
        "genre_type_counts": titles.genre_type_counts(outcome.rows),
        "genre_ratings": titles.genre_ratings(outcome.rows),
        "yearly_output": titles.yearly_title_stats(outcome.rows),
        "growth_years": titles.top_growth_years(outcome.rows),
    }
    return _attach_reports(outcome, store, reports)


def study_characters(
    spark: SparkSession,
    source: str,
    species: str,
    organizations: str,
    store: str,
    only: list[str] | None = None,
) -> Outcome:
    """Report on JSON Lines characters, species and organizations; --only filters the members report."""
    deduped_df = characters.dedup_characters(read_documents(spark, source))
    characters_df, row_count = write_table(deduped_df, f"{store}/characters")
    species_df = characters.dedup_species(read_documents(spark, species))
    reports = {
        "top_species": characters.top_species(characters_df),
        "classifications": characters.classification_summary(species_df, characters_df),
        "extremes": characters.character_extremes(characters_df),
        "members": characters.organization_members(
            read_documents(spark, organizations), only
        ),
    }
    return _attach_reports(
        Outcome(characters_df, {"characters": row_count}), store, reports
    )


def study_sensors(spark: SparkSession, source: str, store: str) -> Outcome:
    """Parse and report on sensor log files."""
    outcome = studies.load_sensor_log(read_lines(spark, source), store)
    reports = {
        "health": sensors.health_report(outcome.rows),
        "critical_readings": sensors.critical_readings(outcome.rows),
    }
    return _attach_reports(outcome, store, reports)


def follow_sensors(
    spark: SparkSession,
    source: str,
    store: str,
    progress: str,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> Outcome:
    """Stream log files from a directory and update each sensor's daily metrics."""
    sensor_store = SensorStore(spark, store)
    ingest_sensor_file_stream(spark, sensor_store, source, progress, every, batch_bytes)
    return Outcome(
        sensor_store.daily_health(),
        reports={"quarantine": sensor_store.quarantine.read()},
    )


def study_access_log(spark: SparkSession, source: str, store: str) -> Outcome:
    """Parse and report on web server log files."""
    parsed_df = access_log.parse_access_log(read_lines(spark, source))
    requests_df, row_count = write_table(parsed_df, f"{store}/requests")
    reports = {
        "traffic": access_log.traffic_summary(requests_df),
        "request_counts": access_log.request_counts(requests_df),
        "top_endpoints": access_log.top_endpoints(requests_df),
        "size_quantiles": access_log.size_quantiles(requests_df),
        "heavy_clients": access_log.heavy_clients(requests_df),
    }
    return _attach_reports(
        Outcome(requests_df, {"requests": row_count}), store, reports
    )


def study_passwords(spark: SparkSession, source: str, store: str) -> Outcome:
    """Report on text files with one password per line."""
    passwords_df = word_lists.extract_words(read_lines(spark, source))
    profile_df, _ = write_table(
        word_lists.length_and_class_profile(passwords_df), f"{store}/profile"
    )
    return _attach_reports(
        Outcome(profile_df), store, {"patterns": word_lists.top_patterns(passwords_df)}
    )


def study_dictionary(
    spark: SparkSession, source: str, store: str, letter: str = "ё"
) -> Outcome:
    """Report on text files with one word per line."""
    lines_df = read_lines(spark, source)
    words_df = word_lists.extract_words(lines_df, lower=True)
    reports = {
        "extreme_words": word_lists.longest_and_shortest_words(words_df),
        "palindromes": word_lists.palindromes(words_df),
    }
    return _attach_reports(
        studies.profile_dictionary(lines_df, store, letter), store, reports
    )
