"""Annual financial statements. Each file covers one company and has its own header."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    col,
    count,
    get,
    min_by,
    size,
    transform,
    when,
)

from millrace.functions import ColumnOrName, as_column
from millrace.functions.arithmetic import rounded_mean
from millrace.functions.text import empty_to_null, normalized_name, split_list
from millrace.operators.cleaning import cast_columns
from millrace.operators.sequences import period_change, with_rank
from millrace.operators.skew import find_hot_keys, lookup_join, materialize_if_large
from millrace.sources.workspace import materialize

AMOUNT_COLUMNS = (
    "domestic_sales",
    "export_sales",
    "cost_of_sales",
    "gross_profit",
    "dividends",
    "net_profit",
    "current_assets",
    "investing_cash_flow",
    "financing_cash_flow",
    "operating_cash_flow",
    "pretax_profit",
)
STATEMENT_TYPES = {"fiscal_year": "int", "report_type": "string"} | dict.fromkeys(
    AMOUNT_COLUMNS, "decimal(18,2)"
)

# Russian labels for the profit bands: high, medium and low profit, loss, and zero.
HIGH_PROFIT_LABEL = "Высокоприбыльный"
MEDIUM_PROFIT_LABEL = "Среднеприбыльный"
LOW_PROFIT_LABEL = "Низкоприбыльный"
LOSS_LABEL = "Убыточный"
ZERO_PROFIT_LABEL = "Нулевая прибыль"


def parse_file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's header line id, normalised column names and duplicate-name flag."""
    headers = lines.groupBy("file_name").agg(
        F.min("line_id").alias("header_id"), min_by("line", "line_id").alias("header")
    )
    parsed = headers.withColumn(
        "names", transform(split_list("header", ","), normalized_name)
    )
    has_duplicates = size(array_distinct("names")) < size("names")
    return materialize_if_large(parsed.withColumn("collide", has_duplicates), "headers")


def find_rejected_files(headers: DataFrame) -> DataFrame:
    """Return files with duplicate column names after normalisation."""
    return headers.filter("collide").select("file_name", "header")


def parse_statements(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Parse data lines into typed columns, resolving column positions from each file's header."""
    positions = [
        array_position("names", name).cast("int") - 1 for name in STATEMENT_TYPES
    ]
    layouts = headers.filter(~col("collide")).select(
        "file_name", "header_id", array(*positions).alias("positions")
    )
    records = (
        lookup_join(
            lines.select("line_id", "file_name", "line"),
            layouts,
            ["file_name"],
            "inner",
        )
        .filter((col("line_id") != col("header_id")) & (col("line") != ""))
        .withColumn("fields", split_list("line", ","))
    )
    fields = [
        empty_to_null(get("fields", col("positions")[index])).alias(name)
        for index, name in enumerate(STATEMENT_TYPES)
    ]
    return cast_columns(
        records.select("line_id", "file_name", *fields), STATEMENT_TYPES
    )


def profit_ranking(statements: DataFrame) -> DataFrame:
    """Compute and rank the change in net profit from the previous statement, per company."""
    profits = statements.select("line_id", "file_name", "fiscal_year", "net_profit")
    profits = materialize(profits, "profits")
    hot_keys = find_hot_keys(profits, ["file_name"])
    changes = period_change(
        profits,
        order=["fiscal_year", "line_id"],
        value="net_profit",
        previous="previous_profit",
        change="profit_change",
        keys=["file_name"],
        hot=hot_keys,
    )
    return with_rank(changes, ["file_name"], "profit_change", "change_rank", hot_keys)


def profit_band(
    profit: ColumnOrName,
    cuts: tuple[int, int] = (1000, 5000),
    null_label: str = ZERO_PROFIT_LABEL,
) -> Column:
    """Map net profit to a band label, using ``cuts`` as inclusive upper bounds."""
    profit = as_column(profit)
    return (
        when(profit.isNull(), null_label)
        .when(profit < 0, LOSS_LABEL)
        .when(profit == 0, ZERO_PROFIT_LABEL)
        .when(profit <= cuts[0], LOW_PROFIT_LABEL)
        .when(profit <= cuts[1], MEDIUM_PROFIT_LABEL)
        .otherwise(HIGH_PROFIT_LABEL)
    )


def profit_band_summary(statements: DataFrame) -> DataFrame:
    """Summarise fiscal years, mean total sales and mean profit per company and profit band."""
    total_sales = col("domestic_sales") + col("export_sales")
    return statements.groupBy(
        "file_name", profit_band("net_profit").alias("profit_band")
    ).agg(
        count("fiscal_year").alias("years"),
        rounded_mean(total_sales, 2).cast("decimal(19,2)").alias("mean_sales"),
        rounded_mean("net_profit", 2).cast("decimal(18,2)").alias("mean_profit"),
        F.min("fiscal_year").alias("first_year"),
        F.max("fiscal_year").alias("last_year"),
    )
