"""Customer lifetime value (CLTV) queries: features, predictions from saved models, tiers and derived reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronlens.operators import features, insights, valuation
from patronlens.operators.diagnostics import likelihood_by_age
from patronlens.operators.profile import profile_numeric
from patronlens.operators.rfm import segment_snapshot
from patronlens.plans.valuation import action_lists_job, features_job
from patronlens.queries import inputs
from patronlens.schema import FIRST_ORDER
from patronlens.session import run_concurrently
from patronlens.sources.scratch import materialize, new_scratch_location


def lifetime_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency and customer age in weeks, order count and mean order value for each repeat buyer."""
    return features_job(
        spark, inputs.snapshot(spark, data_dir), new_scratch_location(spark)
    )


def lifetime_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each model feature, including its correlation with frequency."""
    features_df = features.lifetime_features(inputs.snapshot(spark, data_dir)).select(
        *features.FEATURES
    )
    return profile_numeric(materialize(features_df), correlate_with="frequency")


def repeat_purchase_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute model features from the order log, with frequency as the number of repeat purchase days."""
    return features.compute_repeat_purchase_features(inputs.orders(spark, data_dir))


def expected_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each repeat buyer's probability of being active and expected orders using the saved model."""
    features_df = features.lifetime_features(inputs.snapshot(spark, data_dir))
    return valuation.with_purchase_forecasts(features_df, inputs.SAVED_MODELS.purchase)


def cltv_with_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each repeat buyer's six-month CLTV using the saved models and assign a tier."""
    return valuation.with_tiers(_predict_cltv(inputs.snapshot(spark, data_dir)))


def top_customers_by_cltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 rows by CLTV, as predicted by the saved models."""
    return valuation.top_by_cltv(cltv_with_saved_models(spark, data_dir))


def cltv_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize CLTV tiers across four forecast horizons and three discount rates."""
    features_df = features.lifetime_features(inputs.snapshot(spark, data_dir))
    return valuation.compute_cltv_scenarios(features_df, inputs.SAVED_MODELS)


def model_fit_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean log-likelihood of the saved models by customer age in quarters."""
    return likelihood_by_age(
        features.lifetime_features(inputs.snapshot(spark, data_dir)),
        inputs.SAVED_MODELS,
    )


def tier_action_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the VIP and reactivation lists, with a contact channel for each customer."""
    return action_lists_job(
        spark,
        inputs.snapshot(spark, data_dir),
        inputs.SAVED_MODELS,
        new_scratch_location(spark),
    )


def segment_tier_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate RFM segments and CLTV tiers."""
    snapshot = inputs.snapshot(spark, data_dir)
    segments_df, tiers_df = run_concurrently(
        spark,
        lambda: segment_snapshot(snapshot),
        lambda: valuation.with_tiers(
            _predict_cltv(snapshot).select("customer_id", "cltv")
        ),
    )
    return insights.segment_tier_matrix(segments_df, tiers_df)


def cohort_segment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize segment mix, historical spend and predicted CLTV by monthly acquisition cohort."""
    snapshot = inputs.snapshot(spark, data_dir)
    segments_df, cltv_df = run_concurrently(
        spark,
        lambda: segment_snapshot(
            snapshot, extras=[F.min(FIRST_ORDER).alias(FIRST_ORDER)]
        ),
        lambda: _predict_cltv(snapshot),
    )
    return insights.cohort_segment_mix(segments_df, cltv_df)


def value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the six-month CLTV at risk from customer churn in each segment."""
    snapshot = inputs.snapshot(spark, data_dir)
    segments_df, features_df = run_concurrently(
        spark,
        lambda: segment_snapshot(snapshot),
        lambda: features.lifetime_features(snapshot),
    )
    return insights.value_at_risk(segments_df, features_df, inputs.SAVED_MODELS)


def _predict_cltv(snapshot: DataFrame) -> DataFrame:
    cltv_df = valuation.with_cltv_predictions(
        features.lifetime_features(snapshot), inputs.SAVED_MODELS
    )
    return cltv_df.drop(*valuation.FORECAST_WEEKS)
