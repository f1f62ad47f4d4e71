"""Test sketch error bounds and model accuracy on held-out data."""

from datetime import date, datetime

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from millrace.plans import access_log, rollup
from millrace.plans.return_model import predict_returns
from millrace.queries import events, logs, retail
from millrace.queries.inputs import table
from millrace.queries.listings_sql import LISTING_CHECKED_UPSERT
from millrace.queries.logs_sql import ACCESS_LOG_PARSE
from millrace.queries.retail_sql import RETAIL_REPAIR
from tests.compare import assert_matches_sql, collect_rows, run_sql

CUTOFF_DATE = date(2024, 7, 18)
TRAINING_QUERY = (
    f"SELECT * FROM ({LISTING_CHECKED_UPSERT}) WHERE subcategory <> '' AND sku % 5 <> 0"
)


def test_weekly_user_estimates_are_within_five_percent(spark, data_dir):
    sql = """
        SELECT CAST(date_trunc('week', event_time) AS DATE), event_type, count(*),
            count(DISTINCT user_id)
        FROM user_events GROUP BY ALL
    """
    exact = {row[:3]: row[3] for row in run_sql(sql, data_dir)[1]}
    estimated = {
        row[:3]: row[3]
        for row in collect_rows(events.approx_weekly_users(spark, data_dir))
    }
    assert estimated.keys() == exact.keys()
    assert all(
        abs(estimated[key] - user_count) <= max(2, user_count / 20)
        for key, user_count in exact.items()
    )


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    visits_df = spark.range(900_000).selectExpr(
        "id DIV 3 AS user_id",
        "'view' AS event_type",
        "DATE'2024-07-01' + INT(id % 7) AS event_time",
    )
    sketches_df = rollup.merge_sketches(rollup.daily_sketches(visits_df))
    assert sketches_df.agg(F.max(length("users"))).first()[0] < 17_000
    assert (
        abs(rollup.weekly_estimates(sketches_df).first().approx_users - 300_000)
        < 15_000
    )


def test_size_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    sql = (
        f"SELECT status, list(response_bytes) FROM ({ACCESS_LOG_PARSE}) GROUP BY status"
    )
    sizes_by_status = dict(run_sql(sql, data_dir)[1])
    actual = collect_rows(logs.access_size_quantiles(spark, data_dir))
    assert {row[:2] for row in actual} == {
        (status, len(sizes)) for status, sizes in sizes_by_status.items()
    }
    for status, request_count, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            assert estimate in sizes_by_status[status]
            assert (
                sum(size < estimate for size in sizes_by_status[status]) / request_count
                <= quantile + 0.005
            )
            assert (
                sum(size <= estimate for size in sizes_by_status[status])
                / request_count
                >= quantile - 0.005
            )


def test_size_quantiles_stay_accurate_at_sketch_capacity(spark):
    requests_df = spark.range(1_000_000).selectExpr(
        "200 AS status", "id AS response_bytes"
    )
    _, _, *estimates = access_log.size_quantiles(requests_df).first()
    assert np.allclose(estimates, [500_000, 950_000, 990_000], rtol=0, atol=5_000)


def test_return_model_scores_every_known_user(spark, data_dir):
    sql = """
        SELECT user_id, bool_or(event_time >= '2024-07-18' AND event_time < '2024-08-01') returned
        FROM user_events GROUP BY user_id HAVING min(event_time) < '2024-07-18'
    """
    scored_df = events.user_return_model(spark, data_dir)
    assert_matches_sql(scored_df.drop("return_probability"), sql, data_dir)
    assert all(0 <= probability <= 1 for *_, probability in collect_rows(scored_df))


def test_return_model_is_accurate_without_data_leakage(spark, medium_dir):
    history_df = table(spark, medium_dir, "user_events")
    scored_df = predict_returns(history_df, CUTOFF_DATE)
    _, returned, probability = map(np.array, zip(*collect_rows(scored_df)))
    margins = probability[returned][:, None] - probability[~returned]
    assert (margins > 0).mean() + (margins == 0).mean() / 2 >= 0.8
    assert abs(probability.mean() - returned.mean()) <= 0.1
    pre_cutoff_scored_df = predict_returns(
        history_df.filter(col("event_time") < datetime(2024, 7, 18)), CUTOFF_DATE
    )
    assert sorted(collect_rows(pre_cutoff_scored_df.drop("returned"))) == sorted(
        collect_rows(scored_df.drop("returned"))
    )


def test_segments_cover_every_customer(spark, data_dir):
    sql = f"""
        SELECT customer_id, DATE '2024-08-01' - max(transaction_date) AS recency_days,
            count(*) AS purchases, sum(total_spent) AS clv
        FROM ({RETAIL_REPAIR}) GROUP BY customer_id
    """
    customers_df = retail.retail_customer_segments(spark, data_dir)
    assert_matches_sql(customers_df.drop("segment"), sql, data_dir)
    assert {row[-1] for row in collect_rows(customers_df)} <= {0, 1, 2, 3}


def test_segments_are_compact(spark, medium_dir):
    customers_df = retail.retail_customer_segments(spark, medium_dir)
    rows = np.array([row[1:] for row in collect_rows(customers_df)])
    log_features = np.log1p(np.maximum(rows[:, :3].astype(float), 0))
    scaled_features = (log_features - log_features.mean(0)) / log_features.std(0)
    labels = rows[:, 3].astype(int)
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array(
        [scaled_features[labels == label].mean(0) for label in range(4)]
    )
    assert ((scaled_features - centroids[labels]) ** 2).sum() <= 0.5 * (
        scaled_features**2
    ).sum()
    nearest_labels = ((scaled_features[:, None] - centroids) ** 2).sum(2).argmin(1)
    assert (nearest_labels == labels).mean() >= 0.95
