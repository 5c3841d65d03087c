"""Short-term repurchase propensity model, trained on the orders placed after a snapshot.

Unlike the lifetime value models, it also covers one-time buyers.
"""

import math
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronlens.functions.amounts import sum_amounts
from patronlens.functions.dates import elapsed_days
from patronlens.operators.backtest import select_holdout_orders
from patronlens.operators.diagnostics import is_held_out
from patronlens.operators.prepare import prepare_customers
from patronlens.operators.ranking import with_preceding_count
from patronlens.operators.rfm import rfm_metrics, filter_segmented
from patronlens.schema import FIRST_ORDER, CUSTOMER_KEY, ONLINE_ORDERS

# Model features. All are derived from the snapshot, and none depend on the customer key.
FEATURE_EXPRESSIONS = {
    "log_recency": "log1p(recency)",
    "root_recency": "sqrt(recency)",
    "log_age": "log1p(age)",
    "log_orders": "log1p(orders)",
    "log_spend": "log1p(monetary)",
    "one_time": "double(orders <= 1)",
    "online_share": "least(greatest(online_orders, 0) / greatest(orders, 1), 1)",
    # Expected number of orders since the last one, at the customer's historical order rate.
    "log_missed_orders": "log1p(orders * recency / (age - recency + 30))",
    "root_missed_orders": "sqrt(least(orders * recency / (age - recency + 30), 50))",
}


class PropensityModel(NamedTuple):
    """A logistic regression over :data:`FEATURE_EXPRESSIONS`."""

    intercept: float
    weights: dict[str, float]


def compute_metrics_and_features(snapshot: DataFrame) -> DataFrame:
    """Compute each paying customer's metrics and features in one shuffle. Some are null without a last order date."""
    extras = [
        F.min(FIRST_ORDER).alias(FIRST_ORDER),
        sum_amounts(ONLINE_ORDERS).alias("online_orders"),
    ]
    age = F.greatest(
        elapsed_days(F.col(FIRST_ORDER), F.col("analysis_date")), "recency"
    )
    return (
        rfm_metrics(prepare_customers(snapshot), extras=extras)
        .withColumns({"age": age, "orders": F.greatest("frequency", F.lit(0.0))})
        .withColumns(
            {
                name: F.expr(expression)
                for name, expression in FEATURE_EXPRESSIONS.items()
            }
        )
    )


def build_propensity_features(snapshot: DataFrame) -> DataFrame:
    """Return the features and analysis date for every paying customer with a known last order date."""
    return filter_segmented(compute_metrics_and_features(snapshot)).select(
        CUSTOMER_KEY, "analysis_date", *FEATURE_EXPRESSIONS
    )


def with_labels(features: DataFrame, orders: DataFrame, weeks: int = 12) -> DataFrame:
    """Add the ``bought`` label (ordered within ``weeks`` weeks after the analysis date) and the ``is_holdout`` flag."""
    buyers_df = (
        select_holdout_orders(features, orders, weeks)
        .select(CUSTOMER_KEY)
        .distinct()
        .withColumn("bought", F.lit(True))
    )
    return (
        features.join(buyers_df, CUSTOMER_KEY, "left")
        .fillna(False, "bought")
        .withColumn("is_holdout", is_held_out(CUSTOMER_KEY))
    )


def fit_propensity(labelled_df: DataFrame) -> PropensityModel:
    """Fit the model on non-holdout customers. Falls back to a smoothed base rate unless both classes are present."""
    train_df = labelled_df.filter("not is_holdout")
    n_customers, n_buyers = train_df.agg(F.count("*"), F.count_if("bought")).first()
    if n_buyers in (0, n_customers):
        return PropensityModel(
            math.log((n_buyers + 1) / (n_customers - n_buyers + 1)),
            dict.fromkeys(FEATURE_EXPRESSIONS, 0.0),
        )
    assembled_df = train_df.select(
        array_to_vector(F.array(*FEATURE_EXPRESSIONS)).alias("features"),
        F.col("bought").cast("double").alias("label"),
    )
    lr_model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(assembled_df)
    return PropensityModel(
        lr_model.intercept,
        dict(zip(FEATURE_EXPRESSIONS, lr_model.coefficients.toArray().tolist())),
    )


def with_propensity(features: DataFrame, model: PropensityModel) -> DataFrame:
    log_odds = sum(
        (F.col(name) * weight for name, weight in model.weights.items()),
        F.lit(model.intercept),
    )
    return features.withColumn("propensity", 1 / (1 + F.exp(-log_odds)))


def evaluate_holdout(scored_df: DataFrame) -> dict[str, float | None]:
    """Compute calibration metrics and ROC AUC on the holdout set, along with the AUC of a recency-only baseline."""
    holdout_df = scored_df.filter("is_holdout")
    calibration_df = holdout_df.selectExpr(
        "count(*) as n_customers",
        "avg(int(bought)) as share_bought",
        "avg(propensity) as mean_propensity",
        "avg(pow(propensity - int(bought), 2)) as brier_score",
    )
    rankings_df = holdout_df.selectExpr(
        "bought",
        "stack(2, 'auc', propensity, 'recency_auc', -log_recency) as (ranking, score)",
    )
    score_counts_df = rankings_df.groupBy("ranking", "score").agg(
        F.count_if("bought").alias("buyers"),
        F.count_if(~F.col("bought")).alias("others"),
    )
    # ROC AUC is the fraction of (buyer, non-buyer) pairs that the score ranks correctly, with ties counting as half.
    auc_df = (
        with_preceding_count(
            score_counts_df,
            "others_below",
            ["score"],
            ["ranking"],
            weight=F.col("others"),
        )
        .groupBy("ranking")
        .agg(
            F.expr(
                "try_divide(sum(buyers * (others_below + others / 2)), double(sum(buyers)) * sum(others))"
            )
        )
    )
    return {
        **calibration_df.first().asDict(),
        "auc": None,
        "recency_auc": None,
        **dict(auc_df.collect()),
    }
