"""Queries over retail sales: type casting, imputation, reports and customer segmentation."""

from pyspark.sql import DataFrame, SparkSession

from millrace.jobs.retail import load_sales, repair
from millrace.operators.profiling import column_profile, key_profile
from millrace.plans import retail, sales_reports, segments
from millrace.queries.inputs import TODAY, table
from millrace.sources.workspace import materialize, create_scratch_folder


def _read_raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "retail_transactions")


def _read_valid_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return retail.valid_sales(_read_raw_transactions(spark, data_dir))


def _get_repaired_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return retail.repair_sales(_read_valid_sales(spark, data_dir))


def retail_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the typed sales. Rows missing a required value are quarantined.

    Use the ``load-sales`` command to run this on your own data.
    """
    return load_sales(
        _read_raw_transactions(spark, data_dir), create_scratch_folder(spark, "retail")
    ).rows


def retail_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values, drop rows that remain incomplete and return the stored sales.

    Use the ``study-sales`` command to run this on your own data.
    """
    valid_sales = materialize(_read_valid_sales(spark, data_dir), "sales")
    return repair(valid_sales, create_scratch_folder(spark, "retail")).rows


def retail_repair_fixpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat imputation until no more missing values can be filled."""
    return retail.repair_to_fixpoint(_read_valid_sales(spark, data_dir))


def retail_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row, null and distinct counts of each typed column."""
    return column_profile(retail.cast_sales(_read_raw_transactions(spark, data_dir)))


def retail_price_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's distinct prices, ordered by price count descending."""
    return retail.catalogue_with_counts(_read_valid_sales(spark, data_dir))


def retail_ambiguous_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items sold at multiple prices, whose missing totals cannot be imputed.

    Use the ``study-sales`` command to run this on your own data.
    """
    return retail.items_with_several_prices(
        retail.build_catalogue(_read_valid_sales(spark, data_dir))
    )


def retail_transaction_id_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check transaction id uniqueness by counting rows, distinct ids and duplicated ids."""
    return key_profile(
        retail.cast_sales(_read_raw_transactions(spark, data_dir)), "transaction_id"
    )


def retail_cleaning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many nulls are imputed and how many rows are dropped during cleaning.

    Use the ``study-sales`` command to run this on your own data.
    """
    return retail.cleaning_impact(_read_valid_sales(spark, data_dir))


def retail_patch_by_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing quantities by joining derived values back to the sales on transaction id."""
    return retail.impute_quantities_by_transaction(_read_valid_sales(spark, data_dir))


def retail_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five categories by units sold."""
    return sales_reports.top_categories(_get_repaired_sales(spark, data_dir))


def retail_mean_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean transaction value per payment method and per location."""
    return sales_reports.mean_transaction_value(_get_repaired_sales(spark, data_dir))


def retail_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean transaction value per day of week and per month."""
    return sales_reports.seasonality(_get_repaired_sales(spark, data_dir))


def retail_customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by lifetime spend."""
    return sales_reports.customer_lifetime_value(_get_repaired_sales(spark, data_dir))


def retail_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into four segments by recency, frequency and monetary value (RFM)."""
    return segments.customer_segments(_get_repaired_sales(spark, data_dir), TODAY)
