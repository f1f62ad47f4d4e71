"""Parse and summarize web server logs in the format ``IP - - [time] "request" status bytes``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    left,
    length,
    lit,
    regexp_extract,
    substring,
    substring_index,
)

from millrace.functions.arithmetic import ratio_half_even
from millrace.functions.text import request_parts
from millrace.operators.profiling import value_counts
from millrace.operators.ranking import top_values
from millrace.operators.rows import compute_once, stack_columns

# Matches a valid line from its start and captures ``request" status bytes``. Matching once and
# splitting the capture group is cheaper than running the regex again for every field.
ACCESS_LINE = r'(?s)^\S++ - - \[(?>.*?\] ")(.*?" \d{3} \d+)'

# Size parameter of the KLL quantile sketch. It keeps the rank error within about 0.1%.
QUANTILE_SKETCH_SIZE = 4096


def parse_access_log(lines: DataFrame) -> DataFrame:
    """Parse each valid line into a request. Lines with a named user or no size are dropped."""
    matched = compute_once(lines, tail=regexp_extract("line", ACCESS_LINE, 1))
    status_and_bytes = substring_index("tail", '" ', -1)
    requests = matched.filter(col("tail") != "").select(
        "line_id",
        substring_index("line", " ", 1).alias("ip"),
        left("tail", length("tail") - length(status_and_bytes) - 2).alias("request"),
        substring(status_and_bytes, 1, 3).try_cast("int").alias("status"),
        substring_index("tail", " ", -1).try_cast("bigint").alias("response_bytes"),
    )
    method, target = request_parts("request")
    valid_requests = requests.filter(isnotnull("response_bytes"))
    return valid_requests.withColumns({"method": method, "target": target})


def traffic_summary(requests: DataFrame, success_status: int = 200) -> DataFrame:
    """Return one row with request count, mean response size, distinct clients and success rate."""
    total = count("*")
    successes = count_if(col("status") == success_status)
    total_bytes = F.sum(col("response_bytes").cast("decimal(19,0)"))
    success_per_mille = coalesce(ratio_half_even(successes * 1000, total), lit(0))
    return requests.agg(
        total.alias("requests"),
        ratio_half_even(total_bytes, total).alias("mean_bytes"),
        count_distinct("ip").alias("unique_ips"),
        successes.alias("successes"),
        (success_per_mille / 10).alias("success_percent"),
    )


def request_counts(requests: DataFrame) -> DataFrame:
    """Count requests per HTTP status and per method."""
    dimensions = {"status": col("status").cast("string"), "method": col("method")}
    unpivoted = stack_columns(requests, dimensions, "dimension", "label").filter(
        isnotnull("label")
    )
    return value_counts(unpivoted, ["dimension", "label"], "requests")


def top_endpoints(requests: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` most requested targets, query string included."""
    targets = (
        compute_once(requests, _target=col("target")).select("_target").toDF("target")
    )
    return top_values(targets.dropna(), "target", k, "requests")


def size_quantiles(
    requests: DataFrame, percentiles: tuple[int, ...] = (50, 95, 99)
) -> DataFrame:
    """Compute approximate response size percentiles per status. Each is an observed value."""
    sketch = kll_sketch_agg_bigint("response_bytes", QUANTILE_SKETCH_SIZE)
    sketches = requests.groupBy("status").agg(
        count("*").alias("requests"), sketch.alias("sizes")
    )
    quantiles = [
        kll_sketch_get_quantile_bigint("sizes", lit(pct / 100)).alias(f"p{pct}_bytes")
        for pct in percentiles
    ]
    return sketches.select("status", "requests", *quantiles)


def heavy_clients(requests: DataFrame, min_percent: float = 1) -> DataFrame:
    """Return the IP addresses that account for at least ``min_percent`` of all requests.

    Despite the column name, the counts are exact: map-side partial aggregation leaves little for a
    sketch to save.
    """
    client_counts = value_counts(requests, ["ip"], "estimated_requests")
    total = client_counts.agg(F.sum("estimated_requests")).scalar()
    return client_counts.filter(col("estimated_requests") * 100 >= total * min_percent)
