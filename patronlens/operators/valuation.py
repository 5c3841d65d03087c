"""Customer lifetime value (CLTV): forecasts, value tiers and their summaries."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronlens.models.fitting import fit_models
from patronlens.models.forecast import (
    Horizon,
    Models,
    alive_probability,
    expected_order_value,
    purchases_if_alive,
)
from patronlens.models.purchase import PurchaseModel
from patronlens.models.search import FitResult
from patronlens.operators.features import (
    FEATURES,
    FeatureParams,
    compute_feature_params,
    lifetime_features,
)
from patronlens.operators.quantiles import bin_label, with_quantile_bins
from patronlens.operators.ranking import top_k_by
from patronlens.sources.scratch import materialize

# CLTV quartile labels, from lowest to highest.
TIERS = ("D", "C", "B", "A")

# Order forecasts treat a month as four weeks.
FORECAST_WEEKS = {"exp_sales_3_month": 12, "exp_sales_6_month": 24}

PREDICTION_COLUMNS = (*FORECAST_WEEKS, "exp_average_value", "cltv")


class Valuation(NamedTuple):
    """A snapshot's CLTV predictions before tiering, with the feature parameters and model fits that produced them."""

    valued: DataFrame
    basis: FeatureParams
    fits: list[FitResult]


def fit_and_value(snapshot: DataFrame, horizon: Horizon = Horizon()) -> Valuation:
    """Fit the purchase and spend models on the snapshot's repeat buyers, and predict CLTV for the same rows."""
    feature_params = compute_feature_params(snapshot)
    features_df = materialize(lifetime_features(snapshot, feature_params))
    fits = fit_models(features_df)
    return Valuation(
        with_cltv_predictions(
            features_df, Models(*(fit.model for fit in fits)), horizon
        ),
        feature_params,
        fits,
    )


def with_purchase_forecasts(features_df: DataFrame, model: PurchaseModel) -> DataFrame:
    """Add the probability that the customer is still active and the expected orders over 12 and 24 weeks."""
    purchases = purchases_if_alive(
        [(model, {weeks: 1}) for weeks in FORECAST_WEEKS.values()]
    )
    forecast_exprs = [
        f"p_alive * _purchases[{i}] as {name}" for i, name in enumerate(FORECAST_WEEKS)
    ]
    scored_df = features_df.withColumns(
        {"p_alive": alive_probability(model), "_purchases": purchases}
    )
    return scored_df.selectExpr("*", *forecast_exprs).drop("_purchases")


def with_cltv_predictions(
    features_df: DataFrame, models: Models, horizon: Horizon = Horizon()
) -> DataFrame:
    """Add the two order forecasts, the expected order value and the discounted lifetime value ``cltv``."""
    schedules = [horizon.schedule(), *({weeks: 1} for weeks in FORECAST_WEEKS.values())]
    temp_cols = {
        "_alive": alive_probability(models.purchase),
        "_purchases": purchases_if_alive(
            [(models.purchase, schedule) for schedule in schedules]
        ),
        "_value": expected_order_value(models.spend),
    }
    prediction_exprs = [
        *(
            f"_alive * _purchases[{i}] as {name}"
            for i, name in enumerate(FORECAST_WEEKS, start=1)
        ),
        "_value as exp_average_value",
        "_alive * _purchases[0] * _value as cltv",
    ]
    return (
        features_df.withColumns(temp_cols)
        .selectExpr("*", *prediction_exprs)
        .drop(*temp_cols)
    )


def with_tiers(predictions_df: DataFrame) -> DataFrame:
    """Add the value tier ``cltv_segment``. The predictions are materialized first to avoid recomputing them."""
    binned_df = with_quantile_bins(
        materialize(predictions_df), {"cltv_segment": "cltv"}, len(TIERS)
    )
    return binned_df.withColumn("cltv_segment", bin_label("cltv_segment", TIERS))


def summarize_tiers(tiered_df: DataFrame) -> DataFrame:
    """Return each tier's count of non-null customer IDs and its feature and prediction means, highest CLTV first."""
    measures = [*FEATURES, *PREDICTION_COLUMNS]
    summary_df = (
        tiered_df.filter("cltv is not null")
        .groupBy("cltv_segment")
        .agg(
            F.count("customer_id").alias("customer_count"),
            *(F.avg(name).alias(name) for name in measures),
        )
    )
    ranked_df = top_k_by(summary_df, "cltv", "cltv_segment", len(TIERS))
    return ranked_df.select("cltv_segment", "place", "customer_count", *measures)


def top_by_cltv(predictions_df: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` rows by CLTV, keeping all columns."""
    return top_k_by(predictions_df, "cltv", "customer_id", k)


def forecast_leaders(predictions_df: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` rows for each of expected 12-week orders, 24-week orders and order value."""
    measures = [*FORECAST_WEEKS, "exp_average_value"]
    materialized_df = materialize(predictions_df.select("customer_id", *measures))
    top_k_dfs = (
        top_k_by(materialized_df, name, "customer_id", k).select(
            F.lit(name).alias("measure"),
            "place",
            "customer_id",
            F.col(name).alias("forecast"),
        )
        for name in measures
    )
    return reduce(DataFrame.unionByName, top_k_dfs)


def aggregate_customer_cltv(predictions_df: DataFrame, key: str) -> DataFrame:
    """Return the row count and total CLTV per customer, with ``customer_id`` renamed to ``key``."""
    grouped = predictions_df.filter("customer_id is not null").groupBy(
        F.col("customer_id").alias(key)
    )
    return grouped.agg(F.count("*").alias("n_valued_rows"), F.sum("cltv").alias("cltv"))


def compute_cltv_scenarios(
    features_df: DataFrame,
    models: Models,
    horizons_months: Sequence[int] = (3, 6, 12, 24),
    discounts_pct: Sequence[int] = (0, 1, 2),
    baseline: tuple[int, int] = (6, 1),
) -> DataFrame:
    """Return the row count, total CLTV and number of rows whose baseline tier differs, per horizon, discount and tier.

    Scenarios are computed in wide format, one column each, so they share the forecasts and the scans, and
    comparing tiers needs neither a row ID nor a join.
    """
    scenarios = [(months, pct) for months in horizons_months for pct in discounts_pct]
    if baseline not in scenarios:
        raise ValueError("the baseline must be one of the scenarios")
    scenario_indices = range(len(scenarios))
    forecast_specs = [
        (models.purchase, Horizon(months, pct / 100).schedule())
        for months, pct in scenarios
    ]
    cltv_df = features_df.select(
        alive_probability(models.purchase).alias("alive"),
        purchases_if_alive(forecast_specs).alias("purchases"),
        expected_order_value(models.spend).alias("value"),
    ).selectExpr(
        *(f"alive * purchases[{i}] * value as cltv_{i}" for i in scenario_indices)
    )
    tiered_df = with_quantile_bins(
        materialize(cltv_df),
        {f"tier_{i}": f"cltv_{i}" for i in scenario_indices},
        len(TIERS),
    )
    stack_args = ", ".join(
        f"{months}, {pct}, tier_{i}, cltv_{i}"
        for i, (months, pct) in enumerate(scenarios)
    )
    return (
        tiered_df.selectExpr(
            f"tier_{scenarios.index(baseline)} as baseline",
            f"stack({len(scenarios)}, {stack_args}) as (horizon_months, discount_pct, cltv_segment, cltv)",
        )
        .filter("cltv is not null")
        .groupBy("horizon_months", "discount_pct", "cltv_segment")
        .agg(
            F.count("*").alias("n_rows"),
            F.sum("cltv").alias("total_cltv"),
            F.expr("count_if(cltv_segment != baseline) as n_moved"),
        )
        .withColumn("cltv_segment", bin_label("cltv_segment", TIERS))
    )
