"""Exploratory analysis of a snapshot: profiling, top customers, quantiles and outliers."""

from pyspark.sql import DataFrame, SparkSession

from patronlens.operators import orders, outliers, profile, quantiles
from patronlens.queries import inputs
from patronlens.schema import (
    CUSTOMER_KEY,
    NUMERIC_COLUMNS,
    SNAPSHOT_COLUMNS,
    TOTAL_ORDERS,
    TOTAL_SPEND,
)


def preview_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten rows, sorted by all nine snapshot columns."""
    return profile.preview(inputs.snapshot(spark, data_dir).select(*SNAPSHOT_COLUMNS))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot's row and column counts, and each column's data type and missing value count."""
    return profile.profile_columns(inputs.snapshot(spark, data_dir))


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles of the order count and spend columns."""
    return profile.profile_numeric(inputs.snapshot(spark, data_dir), NUMERIC_COLUMNS)


def channel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customer count, orders and spend by shopping channel."""
    return profile.channel_summary(inputs.load_prepared_snapshot(spark, data_dir))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per channel for each month and its trailing twelve-month window."""
    return orders.approx_active_customers(inputs.orders(spark, data_dir))


def top_customers_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten rows by lifetime spend."""
    return profile.top_by_spend(inputs.load_prepared_snapshot(spark, data_dir))


def top_customers_by_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten rows by lifetime order count."""
    return profile.top_by_orders(inputs.load_prepared_snapshot(spark, data_dir))


def exact_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles 0 to 100 of the order count and spend columns and their totals."""
    return quantiles.compute_percentile_curves(
        inputs.load_prepared_snapshot(spark, data_dir),
        [*NUMERIC_COLUMNS, TOTAL_ORDERS, TOTAL_SPEND],
    )


def spend_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's total spend and its exact decile."""
    spend_df = inputs.load_prepared_snapshot(spark, data_dir).select(
        CUSTOMER_KEY, TOTAL_SPEND
    )
    return quantiles.with_quantile_bins(spend_df, {"decile": TOTAL_SPEND}, 10)


def outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the outlier fences of the order count and spend columns, and count the values outside them."""
    snapshot = inputs.snapshot(spark, data_dir)
    return outliers.build_fence_report(
        snapshot, outliers.compute_outlier_fences(snapshot)
    )


def approx_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the outlier fences in a single pass."""
    return outliers.approx_outlier_fences(inputs.snapshot(spark, data_dir))


def cap_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clamp each row's order count and spend columns to their outlier fences."""
    snapshot = inputs.snapshot(spark, data_dir).select(CUSTOMER_KEY, *NUMERIC_COLUMNS)
    return outliers.cap_outliers(snapshot, outliers.compute_outlier_fences(snapshot))
