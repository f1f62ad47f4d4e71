"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    datediff,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from millrace.sources.workspace import materialize

RFM_COLUMNS = ("recency_days", "purchases", "clv")


def customer_rfm_metrics(sales: DataFrame, as_of: date) -> DataFrame:
    """Return days since the last purchase, purchase count and total spend per customer."""
    return sales.groupBy("customer_id").agg(
        datediff(lit(as_of), F.max("transaction_date")).alias("recency_days"),
        count("*").alias("purchases"),
        F.sum("total_spent").alias("clv"),
    )


def _standardised_features(customers: DataFrame) -> Column | None:
    """Log-transform and standardise the RFM metrics. Return None if all have zero variance."""
    log_cols = [
        log1p(greatest(col(name).cast("double"), lit(0.0))) for name in RFM_COLUMNS
    ]
    means, stddevs = customers.agg(
        array(*map(avg, log_cols)), array(*map(stddev_pop, log_cols))
    ).first()
    z_scores = [
        (value - mean) / stddev
        for value, mean, stddev in zip(log_cols, means, stddevs)
        if stddev and stddev > 1e-12
    ]
    return array(*z_scores) if z_scores else None


def customer_segments(
    sales: DataFrame, as_of: date, k: int = 4, seed: int = 1
) -> DataFrame:
    """Assign each customer a ``segment`` using k-means clustering.

    Log scaling prevents an outlier, such as the guest account, from dominating the clusters.
    """
    customers = materialize(customer_rfm_metrics(sales, as_of), "customers")
    features = _standardised_features(customers)
    if features is None:
        return customers.withColumn("segment", lit(0))
    features_df = customers.withColumn("features", array_to_vector(features))
    kmeans = KMeans(k=k, seed=seed, maxIter=100, tol=5e-3, predictionCol="segment")
    return kmeans.fit(features_df).transform(features_df).drop("features")
