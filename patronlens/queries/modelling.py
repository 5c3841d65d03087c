"""Queries that fit models: CLTV prediction, diagnostics, backtests, clustering and propensity scoring."""

from pyspark.sql import DataFrame, SparkSession

from patronlens.models.fitting import (
    PURCHASE_OBJECTIVE,
    SPEND_OBJECTIVE,
    approx_fit_models,
)
from patronlens.operators import backtest, diagnostics, valuation
from patronlens.operators.features import FEATURES, lifetime_features
from patronlens.plans import modelling
from patronlens.plans.updates import build_updated_snapshot
from patronlens.plans.valuation import order_valuation_job, valuation_job
from patronlens.queries import inputs
from patronlens.sources.scratch import materialize, new_scratch_location
from patronlens.sources.tables import create_local_dataframe

_PURCHASE = "r double, alpha double, a double, b double"
_SPEND = "p double, q double, v double"
_QUALITY = "n_rows bigint, mean_ll double, objective double"


def cltv_prediction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit both models and return each repeat buyer's forecasts, six-month CLTV and tier."""
    return valuation_job(
        spark, inputs.snapshot(spark, data_dir), new_scratch_location(spark)
    ).customers


def cltv_tier_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit both models and summarize the four CLTV tiers, highest value first."""
    return valuation_job(
        spark, inputs.snapshot(spark, data_dir), new_scratch_location(spark)
    ).summary


def purchase_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the BG/NBD model to all repeat buyers and return its parameters and fit metrics."""
    snapshot = inputs.snapshot(spark, data_dir)
    [fit] = modelling.fit_job(
        spark, snapshot, new_scratch_location(spark), objectives=[PURCHASE_OBJECTIVE]
    )
    return create_local_dataframe(
        spark,
        [(*fit.model, fit.n_rows, fit.mean_ll, fit.objective)],
        f"{_PURCHASE}, {_QUALITY}",
    )


def spend_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the Gamma-Gamma model and return its parameters. The population mean is finite only if q > 1."""
    snapshot = inputs.snapshot(spark, data_dir)
    [fit] = modelling.fit_job(
        spark, snapshot, new_scratch_location(spark), objectives=[SPEND_OBJECTIVE]
    )
    row = (*fit.model, fit.model.q > 1, fit.n_rows, fit.mean_ll, fit.objective)
    return create_local_dataframe(
        spark, [row], f"{_SPEND}, q_above_one boolean, {_QUALITY}"
    )


def approx_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit both models to coarsely binned features and evaluate their exact objectives on the full dataset."""
    features = materialize(
        lifetime_features(inputs.snapshot(spark, data_dir)).select(*FEATURES)
    )
    purchase_fit, spend_fit = approx_fit_models(features)
    row = (
        *purchase_fit.model,
        *spend_fit.model,
        purchase_fit.n_rows,
        purchase_fit.objective,
        spend_fit.objective,
    )
    objectives_schema = "purchase_objective double, spend_objective double"
    return create_local_dataframe(
        spark, [row], f"{_PURCHASE}, {_SPEND}, n_rows bigint, {objectives_schema}"
    )


def forecast_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers for each of three-month expected orders, six-month expected orders and expected order value."""
    return valuation.forecast_leaders(
        valuation.fit_and_value(inputs.snapshot(spark, data_dir)).valued
    )


def models_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit both models for each shopping channel with enough repeat buyers and return their parameters."""
    snapshot = inputs.snapshot(spark, data_dir)
    return modelling.channel_models_job(
        spark, snapshot, new_scratch_location(spark)
    ).drop("status")


def model_refit_after_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the model parameters fitted before and after applying the change feed."""
    snapshot = inputs.snapshot(spark, data_dir)
    models_path = new_scratch_location(spark)
    modelling.fit_job(spark, snapshot, models_path)
    updated_snapshot = build_updated_snapshot(
        spark, snapshot, inputs.location(data_dir, "snapshot_changes")
    )
    modelling.fit_job(spark, updated_snapshot, models_path)
    return modelling.compare_model_parameters(spark, models_path)


def penalizer_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare four penalizer values for each model on held-out customers."""
    return diagnostics.penalizer_search(
        materialize(lifetime_features(inputs.snapshot(spark, data_dir)))
    )


def cltv_uncertainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 90% bootstrap confidence intervals for the fitted parameters and each tier's total CLTV."""
    return diagnostics.bootstrap_intervals(
        materialize(lifetime_features(inputs.snapshot(spark, data_dir)))
    )


def purchase_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the fitted order forecasts against actual orders placed after the snapshot."""
    snapshot = inputs.snapshot(spark, data_dir)
    orders = inputs.orders(spark, data_dir)
    predictions_df, basis, _ = valuation.fit_and_value(snapshot)
    return backtest.backtest_purchases(
        predictions_df, snapshot, orders, basis.analysis_date
    )


def cltv_tier_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each tier's predicted CLTV against its actual revenue."""
    snapshot = inputs.snapshot(spark, data_dir)
    orders = inputs.orders(spark, data_dir)
    predictions_df, basis, _ = valuation.fit_and_value(snapshot)
    tiered_df = valuation.with_tiers(predictions_df.select("customer_id", "cltv"))
    return backtest.backtest_tiers(tiered_df, snapshot, orders, basis.analysis_date)


def forecast_from_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the purchase model to the order log and return each buyer's expected orders."""
    return modelling.order_forecast_job(
        spark, inputs.orders(spark, data_dir), new_scratch_location(spark)
    )


def cltv_from_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit both models to the order log and return each buyer's six-month CLTV and tier."""
    return order_valuation_job(
        spark, inputs.orders(spark, data_dir), new_scratch_location(spark)
    ).customers


def rfm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into ten clusters for comparison with the ten rule-based segments."""
    return modelling.clustering_job(
        spark, inputs.snapshot(spark, data_dir), new_scratch_location(spark)
    )


def repurchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's probability of purchasing within twelve weeks."""
    snapshot = inputs.snapshot(spark, data_dir)
    orders = inputs.orders(spark, data_dir)
    return modelling.propensity_job(
        spark, snapshot, orders, new_scratch_location(spark)
    )
