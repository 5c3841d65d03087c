"""Backtest forecasts and segments against the actual orders placed after the snapshot."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronlens.functions.amounts import sum_amounts, nan_to_null
from patronlens.functions.dates import timestamp_literal
from patronlens.models.forecast import Horizon
from patronlens.operators.joins import join_lookup
from patronlens.operators.orders import deduplicate_orders
from patronlens.operators.rfm import filter_segmented
from patronlens.operators.valuation import FORECAST_WEEKS
from patronlens.schema import CUSTOMER_KEY

_TOP_FREQUENCY_BAND = 10


def is_placed_within(start: str, duration: timedelta) -> Column:
    """Return whether an order was placed after ``start`` and at most ``duration`` later."""
    ordered_at = F.col("ordered_at")
    return (ordered_at > timestamp_literal(start)) & (
        ordered_at <= timestamp_literal(start) + F.lit(duration)
    )


def select_holdout_orders(
    customers: DataFrame, orders: DataFrame, weeks: int
) -> DataFrame:
    """Return the orders placed within ``weeks`` after the ``analysis_date``, which all customers must share."""
    first_row = customers.select(F.col("analysis_date").cast("string")).first()
    analysis_date = first_row and first_row.analysis_date
    return orders.filter(
        is_placed_within(analysis_date, timedelta(weeks=weeks))
        if analysis_date
        else F.lit(False)
    )


def backtest_purchases(
    forecasts: DataFrame, snapshot: DataFrame, orders: DataFrame, as_of: str
) -> DataFrame:
    """Compare forecast and actual order counts for each forecast horizon, grouped by past order count."""
    horizons = {name: timedelta(weeks=weeks) for name, weeks in FORECAST_WEEKS.items()}
    holdout = deduplicate_orders(
        orders.filter(is_placed_within(as_of, max(horizons.values()))),
        CUSTOMER_KEY,
        "ordered_at",
    )
    actual_aggs = [
        F.count_if(is_placed_within(as_of, span)).alias(f"actual_{name}")
        for name, span in horizons.items()
    ]
    stack_args = ", ".join(
        f"{weeks}, {name}, coalesce(actual_{name}, 0)"
        for name, weeks in FORECAST_WEEKS.items()
    )
    return (
        _with_outcomes(forecasts, snapshot, holdout, actual_aggs)
        .selectExpr(
            f"int(least(frequency, {_TOP_FREQUENCY_BAND})) as frequency_band",
            f"stack({len(horizons)}, {stack_args}) as (horizon_weeks, forecast, actual)",
        )
        .groupBy("horizon_weeks", "frequency_band")
        .agg(
            F.count("*").alias("n_customers"),
            F.avg("actual").alias("mean_actual"),
            F.avg("forecast").alias("mean_forecast"),
            F.expr("avg(abs(forecast - actual)) as mae"),
            F.expr("sqrt(avg((forecast - actual) * (forecast - actual))) as rmse"),
        )
    )


def backtest_tiers(
    tiered_df: DataFrame,
    snapshot: DataFrame,
    orders: DataFrame,
    as_of: str,
    horizon: Horizon = Horizon(),
) -> DataFrame:
    """Compare forecast CLTV and realised value per tier, discounting actual orders the same way as the forecast."""
    month = timedelta(weeks=horizon.weeks_per_month)
    holdout = deduplicate_orders(
        orders.filter(is_placed_within(as_of, month * horizon.months)),
        CUSTOMER_KEY,
        "ordered_at",
        "amount",
    )
    elapsed_seconds = (F.col("ordered_at") - timestamp_literal(as_of)).cast(
        "decimal(18, 6)"
    )
    discount = F.pow(
        F.lit(1 + horizon.monthly_discount),
        F.ceil(elapsed_seconds / month.total_seconds()),
    )
    realised_agg = F.sum(nan_to_null("amount") / discount).alias("realised")
    return (
        _with_outcomes(
            tiered_df.filter("cltv is not null"), snapshot, holdout, [realised_agg]
        )
        .fillna(0, "realised")
        .groupBy("cltv_segment")
        .agg(
            F.count("*").alias("n_customers"),
            F.avg("cltv").alias("mean_cltv"),
            F.avg("realised").alias("mean_realised"),
            F.expr("avg(abs(cltv - realised)) as mae"),
        )
    )


def segment_backtest(
    customers: DataFrame, orders: DataFrame, weeks: int = 12
) -> DataFrame:
    """Aggregate each segment's orders in the ``weeks`` after the analysis date, to validate the segment labels."""
    holdout = deduplicate_orders(
        select_holdout_orders(customers, orders, weeks), CUSTOMER_KEY, "amount"
    )
    totals = holdout.groupBy(CUSTOMER_KEY).agg(
        F.count("*").alias("n_orders"), sum_amounts("amount").alias("revenue")
    )
    return (
        filter_segmented(customers)
        .join(totals, CUSTOMER_KEY, "left")
        .groupBy("segment")
        .agg(
            F.count("*").alias("n_customers"),
            F.count("n_orders").alias("n_buyers"),
            F.zeroifnull(F.sum("n_orders")).alias("n_orders"),
            sum_amounts("revenue").alias("revenue"),
        )
        .selectExpr(
            "*",
            "n_buyers / n_customers as buyer_share",
            "revenue / n_customers as revenue_per_customer",
        )
    )


def _with_outcomes(
    forecasts: DataFrame, snapshot: DataFrame, orders: DataFrame, aggs: Sequence[Column]
) -> DataFrame:
    """Join per-customer order aggregates to the forecasts, excluding keys that are duplicated in the snapshot.

    The orders of a duplicate key cannot be attributed to a single forecast.
    """
    duplicate_keys = (
        snapshot.groupBy(CUSTOMER_KEY).count().filter("count > 1").select(CUSTOMER_KEY)
    )
    keyed_forecasts = forecasts.filter("customer_id is not null").withColumnRenamed(
        "customer_id", CUSTOMER_KEY
    )
    unique_forecasts = join_lookup(
        keyed_forecasts, duplicate_keys, [CUSTOMER_KEY], "anti", likely_hot=snapshot
    )
    return unique_forecasts.join(
        orders.groupBy(CUSTOMER_KEY).agg(*aggs), CUSTOMER_KEY, "left"
    )
