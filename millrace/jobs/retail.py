"""Retail jobs: cast the all-string sales export, repair the sales, and build the reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, struct

from millrace.functions.collections import names_where
from millrace.functions.predicates import any_null
from millrace.jobs import Outcome
from millrace.jobs.studies import store_reports
from millrace.operators.cleaning import (
    cast_with_null_tokens,
    enforce_schema,
    normalize_names,
)
from millrace.plans import retail, sales_reports
from millrace.sources.tables import write_table


def load_sales(raw_df: DataFrame, store_path: str, strict: bool = False) -> Outcome:
    """Write the typed sales. Rows missing a required value are quarantined with their raw values.

    With ``strict``, such rows fail the load instead, leaving the existing table unchanged.
    """
    if strict:
        sales_df = enforce_schema(
            retail.cast_sales(raw_df), retail.SALES_SCHEMA, retail.REQUIRED_COLUMNS
        )
    else:
        sales_df = retail.valid_sales(raw_df)
    stored_df, loaded_count = write_table(sales_df, f"{store_path}/sales")
    with_original_df = normalize_names(raw_df).withColumn(
        "original", struct(*retail.SALES_TYPES)
    )
    missing_fields = names_where(
        {name: isnull(name) for name in retail.REQUIRED_COLUMNS}
    )
    rejected_df = (
        cast_with_null_tokens(with_original_df, retail.SALES_TYPES)
        .filter(any_null(retail.REQUIRED_COLUMNS))
        .select("original.*", missing_fields.alias("lacking"))
    )
    quarantine_df, quarantined_count = write_table(
        rejected_df, f"{store_path}/quarantine"
    )
    metrics = {"rows_loaded": loaded_count, "rows_quarantined": quarantined_count}
    return Outcome(stored_df, metrics, {"quarantine": quarantine_df})


def repair(sales_df: DataFrame, store_path: str) -> Outcome:
    """Repair stored, typed sales; write the result and reports on impact and ambiguous prices."""
    catalogue_df, entry_count = write_table(
        retail.build_catalogue(sales_df), f"{store_path}/catalogue"
    )
    repaired_df, row_count = write_table(
        retail.repair_sales(sales_df, catalogue_df), f"{store_path}/repaired"
    )
    reports = {
        "ambiguous_items": retail.items_with_several_prices(catalogue_df),
        "cleaning_impact": retail.cleaning_impact(sales_df, catalogue_df),
    }
    metrics = {"catalogue_entries": entry_count, "rows_after_repair": row_count}
    return Outcome(repaired_df, metrics, store_reports(reports, store_path))


def run_sales_study(
    raw_df: DataFrame, store_path: str, strict: bool = False
) -> Outcome:
    """Load and repair the sales, then write every report under ``reports``."""
    load_result = load_sales(raw_df, store_path, strict)
    repair_result = repair(load_result.rows, store_path)
    reports = {
        name: build_report(repair_result.rows)
        for name, build_report in sales_reports.REPORTS.items()
    }
    stored_reports = {**repair_result.reports, **store_reports(reports, store_path)}
    return Outcome(
        repair_result.rows,
        {**load_result.facts, **repair_result.facts},
        {**load_result.reports, **stored_reports},
    )
