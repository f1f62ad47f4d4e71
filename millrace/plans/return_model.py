"""Predict which users will return and which are likely to churn and be archived.

A logistic regression is trained on features as of one horizon before the cutoff, labelled by
whether the user returned within that horizon. It then scores users on features as of the cutoff.
"""

import math
from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    datediff,
    exists,
    exp,
    lit,
    log1p,
    size,
    transform,
)

from millrace.operators.skew import materialize_if_large
from millrace.plans.retention import active_dates
from millrace.sources.workspace import materialize

FEATURES = ("days_idle", "days_known", "days_active", "active_in_14", "active_in_56")


def _build_features(users: DataFrame, offset_days: int, horizon: int) -> DataFrame:
    """Build user features and the ``returned`` label as of ``offset_days`` before the cutoff."""
    days_ago = transform("days_before_cut", lambda days: days - offset_days)
    history = users.select(
        "user_id",
        exists(days_ago, lambda days: days.between(1 - horizon, 0)).alias("returned"),
        F.filter(days_ago, lambda days: days > 0).alias("past"),
    )
    return history.filter(size("past") > 0).select(
        "user_id",
        "returned",
        array_min("past").alias("days_idle"),
        array_max("past").alias("days_known"),
        size("past").alias("days_active"),
        size(F.filter("past", lambda days: days <= 14)).alias("active_in_14"),
        size(F.filter("past", lambda days: days <= 56)).alias("active_in_56"),
    )


def _fit_log_odds(examples: DataFrame) -> Column:
    """Fit the model and return its log-odds as a column expression over ``FEATURES``."""
    # The features are small integers, so grouping users yields far fewer weighted examples.
    label = col("returned").cast("double").alias("label")
    weighted_df = materialize(
        examples.groupBy(label, *FEATURES).count(), "return-examples"
    )
    totals = weighted_df.agg(F.sum(col("count") * col("label")), F.sum("count")).first()
    returned_count, user_count = (total or 0 for total in totals)
    if returned_count in (0, user_count):
        return lit(math.log((returned_count + 1) / (user_count - returned_count + 1)))
    training_df = weighted_df.withColumns({name: log1p(name) for name in FEATURES})
    model = GeneralizedLinearRegression(
        family="binomial", weightCol="count", regParam=1e-3
    ).fit(
        VectorAssembler(inputCols=FEATURES, outputCol="features").transform(training_df)
    )
    # Round to remove floating-point noise that depends on the order task results are summed in.
    terms = [
        log1p(name) * round(float(w), 6)
        for name, w in zip(FEATURES, model.coefficients)
    ]
    return sum(terms, lit(round(model.intercept, 6)))


def predict_returns(events: DataFrame, cutoff: date, horizon: int = 14) -> DataFrame:
    """Predict the return probability within ``horizon`` days for users seen before ``cutoff``.

    ``returned`` is the actual outcome, for evaluation. The model uses only pre-cutoff events.
    """
    days = transform("dates", lambda day: datediff(lit(cutoff), day)).alias(
        "days_before_cut"
    )
    users = materialize_if_large(
        active_dates(events).select("user_id", days), "active-days"
    )
    log_odds = _fit_log_odds(_build_features(users, horizon, horizon))
    probability = 1 / (1 + exp(-log_odds))
    return _build_features(users, 0, horizon).select(
        "user_id", "returned", probability.alias("return_probability")
    )
