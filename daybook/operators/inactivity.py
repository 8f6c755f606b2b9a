"""Customer inactivity prediction, including for customers whose status is unknown after cleaning."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_diff,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
    when,
)

from daybook.functions.amounts import signed_log
from daybook.functions.customers import KNOWN_STATUSES
from daybook.functions.times import utc_day
from daybook.session import checkpoint_to_shared_dir

# Hold out every fifth id to evaluate the model on unseen customers.
HOLDOUT_FOLDS = 5

_MIN_PROBABILITY = 1e-6


def _feature_columns(as_of: date) -> dict[str, Column]:
    def years_since(timestamp_col: str) -> Column:
        return date_diff(lit(as_of), utc_day(timestamp_col)) / 365

    value = col("original_value")
    purchases = coalesce("purchases", lit(0))
    return {
        "log_value": log(when(value > 0, value)),
        "account_age": years_since("created_at"),
        "record_age": years_since("updated_at"),
        "log_purchases": log1p(purchases),
        "typical_amount": col("typical_amount"),
        "time_since_purchase": years_since("last_purchase"),
    }


def build_customer_features(
    customers: DataFrame, transactions: DataFrame, as_of: date
) -> DataFrame:
    """Build each customer's label, split and ``features``. Null features are imputed with 0 and flagged."""
    purchase_stats = transactions.groupBy("customer_id").agg(
        count("*").alias("purchases"),
        signed_log(avg("amount")).alias("typical_amount"),
        F.max("transaction_date").alias("last_purchase"),
    )
    raw_features = _feature_columns(as_of).values()
    features = [coalesce(feature, lit(0.0)) for feature in raw_features]
    features += [feature.isNull().cast("double") for feature in raw_features]
    is_inactive = when(col("status").isin(*KNOWN_STATUSES), col("status") == "inactive")
    split = (
        when(is_inactive.isNull(), "unlabelled")
        .when(col("customer_id") % HOLDOUT_FOLDS == 0, "holdout")
        .otherwise("train")
    )
    return customers.join(purchase_stats, "customer_id", "left").select(
        "customer_id",
        is_inactive.alias("is_inactive"),
        split.alias("data_split"),
        array(*features).alias("features"),
    )


def predict_inactive_customers(
    customers: DataFrame, transactions: DataFrame, as_of: date
) -> DataFrame:
    """Fit a logistic regression on the full training split only, then score all customers."""
    features_df = checkpoint_to_shared_dir(
        build_customer_features(customers, transactions, as_of)
    )
    probability = _fitted_probability(features_df.filter(col("data_split") == "train"))
    clipped = least(
        greatest(probability, lit(_MIN_PROBABILITY)), lit(1 - _MIN_PROBABILITY)
    )
    return features_df.withColumn("p_inactive", clipped).drop("features")


def _fitted_probability(train_df: DataFrame) -> Column:
    row_count, inactive_count = train_df.agg(
        count("*"), count_if("is_inactive")
    ).first()
    if inactive_count in (0, row_count):
        return lit((inactive_count + 1) / (row_count + 2))
    examples = train_df.select(
        array_to_vector("features").alias("features"),
        col("is_inactive").cast("double").alias("label"),
    )
    # Regularization has the weight of a few rows, so it stabilizes small datasets and is negligible on large ones.
    model = LogisticRegression(regParam=5 / row_count, tol=1e-5).fit(examples)
    # Summation order across tasks is nondeterministic; round the coefficients to make scores reproducible.
    intercept, *weights = np.round([model.intercept, *model.coefficients], 6).tolist()
    terms = (col("features")[i] * weight for i, weight in enumerate(weights))
    return 1 / (1 + exp(-sum(terms, lit(intercept))))
