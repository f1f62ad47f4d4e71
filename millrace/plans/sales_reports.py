"""Reports on cleaned sales data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from millrace.functions.arithmetic import rounded_mean, unrounded_mean
from millrace.operators.ranking import top_by_sum
from millrace.operators.rows import stack_columns


def top_categories(sales: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` categories by units sold."""
    return top_by_sum(sales, "category", "quantity", k, "total_quantity")


def customer_lifetime_value(sales: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` customers by total spend."""
    return top_by_sum(sales, "customer_id", "total_spent", k, "clv")


def mean_transaction_value(sales: DataFrame) -> DataFrame:
    """Return the mean transaction value per payment method and per location, highest first."""
    dimensions = {name: col(name) for name in ("payment_method", "location")}
    return (
        stack_columns(sales, dimensions, "dimension", "label", keep=["total_spent"])
        .groupBy("dimension", "label")
        .agg(
            rounded_mean("total_spent", 2)
            .cast("decimal(18,2)")
            .alias("avg_total_spent")
        )
        .orderBy("dimension", desc("avg_total_spent"), "label")
    )


def seasonality(sales: DataFrame) -> DataFrame:
    """Return the mean transaction value per weekday and per month of year, in calendar order."""
    periods = {name: col(name) for name in ("day_of_week", "transaction_month")}
    return (
        stack_columns(sales, periods, "period_kind", "period_no", keep=["total_spent"])
        .groupBy("period_kind", "period_no")
        .agg(unrounded_mean("total_spent").alias("avg_total_spent"))
        .orderBy("period_kind", "period_no")
    )


REPORTS = {
    "top_categories": top_categories,
    "mean_ticket": mean_transaction_value,
    "seasonality": seasonality,
    "customer_value": customer_lifetime_value,
}
