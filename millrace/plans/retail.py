"""Cast and impute retail sales data. Amounts use decimal types so prices can be join keys."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    inline,
    isnull,
    lit,
    struct,
)

from millrace.functions.arithmetic import percent
from millrace.functions.predicates import any_null
from millrace.functions.times import calendar_features
from millrace.operators.cleaning import (
    cast_with_null_tokens,
    drop_incomplete,
    impute_ratio,
    normalize_names,
    split_by_required_fields,
)
from millrace.operators.joins import (
    unambiguous_values,
    impute_from_lookup,
    fill_nulls_by_key,
)
from millrace.operators.profiling import ambiguous_keys, value_counts
from millrace.operators.skew import is_broadcastable, lookup_join, materialize_if_large
from millrace.sources.workspace import materialize

SALES_TYPES = {
    "transaction_id": "string",
    "customer_id": "string",
    "category": "string",
    "item": "string",
    "payment_method": "string",
    "location": "string",
    "price_per_unit": "decimal(10,2)",
    "quantity": "int",
    "total_spent": "decimal(18,2)",
    "transaction_date": "date",
    "discount_applied": "boolean",
}
SALES_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in SALES_TYPES.items()
)
REQUIRED_COLUMNS = (
    "transaction_id",
    "customer_id",
    "category",
    "payment_method",
    "location",
    "transaction_date",
)
# Columns that can be imputed, in imputation order.
REPAIRABLE_COLUMNS = ("item", "total_spent", "quantity", "price_per_unit")
CATALOGUE_COLUMNS = ("category", "item", "price_per_unit")


def cast_sales(raw: DataFrame) -> DataFrame:
    """Normalise names and cast types, keeping all rows. Null tokens and bad values become null."""
    return cast_with_null_tokens(normalize_names(raw).select(*SALES_TYPES), SALES_TYPES)


def valid_sales(raw: DataFrame) -> DataFrame:
    """Cast raw sales and drop rows missing any of the ``REQUIRED_COLUMNS``."""
    return drop_incomplete(cast_sales(raw), REQUIRED_COLUMNS)


def build_catalogue(sales: DataFrame) -> DataFrame:
    """Return the distinct non-null combinations of category, item and unit price."""
    return drop_incomplete(
        sales.select(*CATALOGUE_COLUMNS), CATALOGUE_COLUMNS
    ).distinct()


def items_with_several_prices(catalogue: DataFrame) -> DataFrame:
    """Return items with multiple catalogue prices, sorted by descending price count."""
    return ambiguous_keys(
        catalogue, ["category", "item"], "price_per_unit", "price_count"
    )


def catalogue_with_counts(sales: DataFrame) -> DataFrame:
    """Build the catalogue with counts of prices per item and items per price in each category."""
    catalogue = materialize(build_catalogue(sales), "catalogue")
    result = catalogue
    for key, count_col in (("item", "price_count"), ("price_per_unit", "item_count")):
        keys = ["category", key]
        result = lookup_join(
            result, value_counts(catalogue, keys, count_col), keys, "inner"
        )
    return result.select(*CATALOGUE_COLUMNS, "price_count", "item_count").orderBy(
        desc("price_count"), *CATALOGUE_COLUMNS
    )


def impute_total(sales: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Impute null totals as quantity times the unambiguous catalogue price, to 1 decimal place."""
    prices = unambiguous_values(catalogue, ["category", "item"], "price_per_unit")
    prices = prices.withColumnRenamed("price_per_unit", "_listed")
    total = F.round(col("quantity") * col("_listed"), 1).try_cast(
        SALES_TYPES["total_spent"]
    )
    joined = lookup_join(sales, prices, ["category", "item"])
    return joined.withColumn("total_spent", coalesce("total_spent", total)).select(
        *sales.columns
    )


def _apply_imputations(sales: DataFrame, catalogue: DataFrame) -> DataFrame:
    sales = impute_from_lookup(sales, catalogue, ["category", "price_per_unit"], "item")
    sales = impute_total(sales, catalogue)
    sales = impute_ratio(sales, "quantity", "total_spent", "price_per_unit", scale=0)
    return impute_ratio(sales, "price_per_unit", "total_spent", "quantity", scale=2)


def impute_missing_values(
    sales: DataFrame, catalogue: DataFrame | None = None
) -> DataFrame:
    """Impute item, total, quantity and price in order, with each step using earlier results.

    The catalogue is built from ``sales`` by default. Only unambiguous entries are used, so the
    joins never duplicate rows.
    """
    if catalogue is None:
        catalogue = materialize(build_catalogue(sales), "catalogue")
    if is_broadcastable(catalogue):
        return _apply_imputations(sales, catalogue)
    # The joins require a shuffle, so only join the rows that need imputation.
    complete, pending = split_by_required_fields(sales, REPAIRABLE_COLUMNS)
    return complete.unionByName(
        _apply_imputations(materialize_if_large(pending, "gaps"), catalogue)
    )


def repair_sales(sales: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Impute missing values, drop rows that remain incomplete, and add calendar features."""
    weekday, month = calendar_features("transaction_date")
    repaired = drop_incomplete(
        impute_missing_values(sales, catalogue), REPAIRABLE_COLUMNS
    )
    return repaired.withColumns({"day_of_week": weekday, "transaction_month": month})


def repair_to_fixpoint(sales: DataFrame) -> DataFrame:
    """Repeat imputation until convergence, adding imputed values to the catalogue each time.

    Each iteration processes only incomplete rows. ``completed_in_round`` is the iteration that
    completed a row, or 0 if it was already complete.
    """
    catalogue = materialize(build_catalogue(sales), "catalogue")
    complete, pending = split_by_required_fields(sales, REPAIRABLE_COLUMNS)
    completed_dfs = [complete.withColumn("completed_in_round", lit(0))]
    null_count = sum(isnull(name).cast("int") for name in REPAIRABLE_COLUMNS)
    for iteration in count(1):
        imputed = materialize(
            _apply_imputations(pending.withColumn("_gaps", null_count), catalogue),
            "fills",
        )
        if imputed.filter(null_count < col("_gaps")).isEmpty():
            return reduce(DataFrame.unionByName, completed_dfs)
        complete, pending = split_by_required_fields(
            imputed.drop("_gaps"), REPAIRABLE_COLUMNS
        )
        completed_dfs.append(complete.withColumn("completed_in_round", lit(iteration)))
        extended_catalogue = catalogue.unionByName(imputed.select(*CATALOGUE_COLUMNS))
        catalogue = materialize_if_large(
            build_catalogue(extended_catalogue), "catalogue"
        )


def cleaning_impact(sales: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Count nulls per repairable column before and after imputation, and rows the repair drops.

    Each row retains its original null flags, so a single aggregation computes both counts.
    """
    was_null = struct(*[isnull(name).alias(name) for name in REPAIRABLE_COLUMNS])
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            count_if(col("_was_null")[name]).alias("nulls_before"),
            count_if(isnull(name)).alias("nulls_after"),
        )
        for name in REPAIRABLE_COLUMNS
    ]
    totals = impute_missing_values(
        sales.withColumn("_was_null", was_null), catalogue
    ).agg(
        array(*column_stats).alias("columns"),
        F.count("*").alias("rows_before"),
        count_if(any_null(REPAIRABLE_COLUMNS)).alias("rows_removed"),
    )
    return totals.select(
        inline("columns"),
        "rows_before",
        (col("rows_before") - col("rows_removed")).alias("rows_after"),
        "rows_removed",
        percent("rows_removed", "rows_before").alias("removed_percent"),
    )


def impute_quantities_by_transaction(sales: DataFrame) -> DataFrame:
    """Impute null quantities by transaction id, sharing the result across duplicate records.

    Candidates are total / price from rows with a null quantity, and apply only if they all agree.
    """
    amounts = sales.select(
        "transaction_id", "price_per_unit", "quantity", "total_spent"
    )
    missing_quantity = amounts.filter(isnull("quantity"))
    candidates = impute_ratio(
        missing_quantity, "quantity", "total_spent", "price_per_unit", scale=0
    )
    lookup = materialize_if_large(
        unambiguous_values(candidates, ["transaction_id"], "quantity"), "patch"
    )
    return fill_nulls_by_key(
        amounts, lookup, ["transaction_id"], "quantity", flag="patched"
    )
