"""Product jobs: load the daily files, refresh price tiers, and write the text reports."""

from datetime import date, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, format_string, lit

from millrace.jobs import Outcome
from millrace.operators.joins import exclude_by_keys
from millrace.plans import products
from millrace.plans.feeds import find_rejected_files
from millrace.sources.files import write_report
from millrace.sources.keyed import KeyedTable
from millrace.sources.ledger import sync_derived_table, get_sync_load_id
from millrace.sources.tables import IncrementalTable
from millrace.sources.workspace import materialize

REJECTED_FILES_SCHEMA = (
    "load_date date, file_name string, bad_rows bigint, first_bad_row bigint"
)


class ProductStore:
    """Manages the products table, the derived price tier table, and the rejected files table.

    Each product records its source file date and row, so files can arrive out of order or twice
    without a late file overwriting newer values. A run writes only the affected products.
    """

    def __init__(self, spark: SparkSession, path: str):
        key_options = {"keys": ["id"], "order": products.ORDER_COLUMNS}
        self.state = KeyedTable(
            spark,
            f"{path}/products",
            products.STATE_SCHEMA,
            **key_options,
            earliest=["first_load_date"],
        )
        self.tiered = KeyedTable(
            spark,
            f"{path}/tiered",
            products.TIERED_SCHEMA,
            **key_options,
            earliest=["created_at"],
        )
        self.refused = IncrementalTable(
            spark, f"{path}/refused", REJECTED_FILES_SCHEMA, _deduplicate_rejected_files
        )

    def products(self) -> DataFrame:
        """Return the current row for each product."""
        return self.state.current().select(*products.FILE_COLUMNS)

    def load(self, feed_df: DataFrame, by_name: bool = False) -> Outcome:
        """Upsert rows from fully valid files, and record files with invalid rows as rejected.

        Files with the same date are applied in row id order, or by file name if ``by_name`` is set.
        """
        self.state.create()
        typed_df = products.cast_feed(feed_df, by_name)
        observation = Observation()
        check_id = f"check-{self.refused.version()}"
        rejections_df = find_rejected_files(
            typed_df, products.FILE_KEY, "row_id", observation
        )
        rejected_file_count = self.refused.add(rejections_df, check_id)
        rejected_files_df = self.refused.read(self.refused.folders_added(check_id))
        accepted_df = exclude_by_keys(typed_df, rejected_files_df, products.FILE_KEY)
        metrics = {
            "products_written": self.state.upsert(accepted_df),
            "rows_loaded": observation.get["accepted_rows"],
            "files_refused": rejected_file_count,
        }
        return Outcome(self.products(), metrics, {"refused_files": rejected_files_df})

    def refresh(
        self, feed_df: DataFrame, run_date: date | None = None, by_name: bool = False
    ) -> Outcome:
        """Load the files up to ``run_date``, default blank categories, and upsert the tiers.

        A product's creation date is the date of its first file, so a multi-day backfill produces
        the same table as one run per day.
        """

        def transform(changed_df: DataFrame, _load_id: str) -> int:
            self.state.upsert(products.build_default_category_updates(changed_df))
            # The tiers already include the defaults, so their checkpoint can skip that write too.
            return self.tiered.upsert(
                products.tier_products(changed_df), get_sync_load_id(self.state)
            )

        self.tiered.create()
        eligible_df = (
            feed_df
            if run_date is None
            else feed_df.filter(col("load_date") <= run_date)
        )
        load_result = self.load(eligible_df, by_name)
        written_count = sync_derived_table(self.tiered, self.state, transform)
        metrics = {**load_result.facts, "tiers_written": written_count}
        return Outcome(self.tiered.current(), metrics, load_result.reports)


def _deduplicate_rejected_files(refused: DataFrame) -> DataFrame:
    return refused.groupBy(*products.FILE_KEY).agg(
        F.max("bad_rows").alias("bad_rows"),
        F.min("first_bad_row").alias("first_bad_row"),
    )


def _report_path(output_dir: str, name: str, run_time: datetime) -> str:
    return f"{output_dir}/{name}_{run_time:%Y%m%d_%H%M%S}"


def write_summary_report(df: DataFrame, output_dir: str, run_time: datetime) -> Outcome:
    """Write a report with the product count, weighted mean price, and count per category."""
    summary_df = materialize(products.summary_report(df), "product-summary")
    total, mean_price = summary_df.select(
        "total_products", "overall_mean_price"
    ).first() or (0, 0)
    header = [
        "PRODUCT REPORT",
        f"Run time: {run_time:%Y-%m-%d %H:%M:%S}",
        f"Total products: {total}",
        f"Mean price: {mean_price:.2f}",
        "",
        "Products per category:",
    ]
    line = format_string("- %s: %d", "category", "products")
    path = _report_path(output_dir, "products_report", run_time)
    return Outcome(
        summary_df, {"report": write_report(header, summary_df, line, "category", path)}
    )


def write_quality_report(df: DataFrame, output_dir: str, run_time: datetime) -> Outcome:
    """Write a report listing each product whose price is missing, zero or negative."""
    invalid_df = materialize(products.invalid_prices(df), "product-problems")
    (invalid_count,) = invalid_df.select("problem_count").first() or (0,)
    header = [
        "DATA QUALITY REPORT",
        f"Run time: {run_time:%Y-%m-%d %H:%M:%S}",
        f"Products with a missing, zero or negative price: {invalid_count}",
        "",
        (
            "Products to check:"
            if invalid_count
            else "Nothing is wrong: all prices are valid."
        ),
    ]
    line = format_string(
        "- id: %d, name: %s, price: %s, category: %s",
        "id",
        "name",
        coalesce(col("price").cast("string"), lit("missing")),
        coalesce("category", lit("not given")),
    )
    path = _report_path(output_dir, "products_quality_report", run_time)
    metrics = {
        "problems": invalid_count,
        "report": write_report(header, invalid_df, line, "id", path),
    }
    return Outcome(invalid_df, metrics)
