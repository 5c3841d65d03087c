"""Features for the lifetime models: order count, weeks active, customer age in weeks and mean order value."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronlens.functions.amounts import (
    average_order_value,
    sum_amounts,
    nan_to_null,
    round_amount,
    whole_count,
)
from patronlens.functions.dates import elapsed_weeks, timestamp_literal
from patronlens.functions.expressions import with_pushdown_barrier, quoted
from patronlens.operators.orders import deduplicate_orders
from patronlens.operators.outliers import (
    Fence,
    FenceRule,
    cap_outliers,
    compute_outlier_fences,
)
from patronlens.operators.prepare import analysis_date, convert_date_columns
from patronlens.operators.quality import build_row_checks
from patronlens.schema import (
    DATE_COLUMNS,
    FIRST_ORDER,
    CUSTOMER_KEY,
    LAST_ORDER,
    OFFLINE_ORDERS,
    OFFLINE_SPEND,
    ONLINE_ORDERS,
    ONLINE_SPEND,
)
from patronlens.session import run_concurrently

FEATURES = ("recency_cltv_weekly", "t_weekly", "frequency", "monetary_cltv_avg")

# Quality checks that make a row unusable for the models. A row is reported under the first check it fails.
_UNUSABLE_REASONS = (
    "null_count",
    "unreadable_date",
    "null_spend",
    "null_date",
    "first_after_last",
)


class FeatureParams(NamedTuple):
    """Dataset-level parameters needed to compute a row's features."""

    fences: dict[str, Fence]
    analysis_date: str | None


def compute_feature_params(
    snapshot: DataFrame, rule: FenceRule = FenceRule()
) -> FeatureParams:
    """Compute the outlier fences and the analysis date over all rows, including those ineligible for the models."""
    fences, as_of_date = run_concurrently(
        snapshot.sparkSession,
        lambda: compute_outlier_fences(snapshot, rule=rule),
        lambda: analysis_date(convert_date_columns(snapshot, [LAST_ORDER])),
    )
    return FeatureParams(fences, as_of_date)


def lifetime_features(
    snapshot: DataFrame, basis: FeatureParams | None = None, carry: Sequence[str] = ()
) -> DataFrame:
    """Compute features for each usable repeat-buyer row, without grouping. ``carry`` columns are passed through."""
    fences, as_of_date = basis or compute_feature_params(snapshot)
    return compute_features_as_of(
        snapshot, fences, timestamp_literal(as_of_date), carry
    )


def compute_features_as_of(
    records: DataFrame,
    fences: Mapping[str, Fence],
    as_of_date: Column,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Cap outliers, truncate order counts, sum both channels and filter to repeat buyers, in that order.

    ``frequency`` counts all orders, since a snapshot does not distinguish repeat purchases.
    """
    capped = convert_date_columns(cap_outliers(records, fences), DATE_COLUMNS)
    total_orders = F.try_add(
        whole_count(F.col(ONLINE_ORDERS)), whole_count(F.col(OFFLINE_ORDERS))
    )
    total_spend = round_amount(F.col(ONLINE_SPEND) + F.col(OFFLINE_SPEND))
    history = F.struct(
        F.col(FIRST_ORDER).alias("first"),
        F.col(LAST_ORDER).alias("last"),
        total_orders.alias("orders"),
        total_spend.alias("spend"),
    )
    first_order = F.col("_history.first")
    last_order = F.col("_history.last")
    return (
        capped.withColumn("_history", with_pushdown_barrier(history))
        .filter("_history.orders > 1 and _history.spend > 0")
        .filter(last_order.between(first_order, as_of_date))
        .select(
            *carry,
            F.col(CUSTOMER_KEY).alias("customer_id"),
            elapsed_weeks(first_order, last_order).alias("recency_cltv_weekly"),
            elapsed_weeks(first_order, as_of_date).alias("t_weekly"),
            F.col("_history.orders").alias("frequency"),
            average_order_value(
                F.col("_history.spend"), F.col("_history.orders")
            ).alias("monetary_cltv_avg"),
        )
    )


def find_unusable_rows(records: DataFrame) -> DataFrame:
    """Return the rows that yield no features because of missing numbers or invalid dates, with a ``reason``."""
    checked, checks = build_row_checks(records)
    reason = F.coalesce(*(F.when(checks[name], name) for name in _UNUSABLE_REASONS))
    with_reason = checked.select(
        *map(quoted, records.columns), with_pushdown_barrier(reason).alias("reason")
    )
    return with_reason.filter("reason is not null")


def compute_repeat_purchase_features(orders: DataFrame) -> DataFrame:
    """Compute features directly from orders, following the definitions of the published models.

    A customer's paid orders on the same day count as one purchase. ``frequency`` and the mean value cover only
    repeat purchases, so one-time buyers are kept with zeros.
    """
    as_of_date = timestamp_literal(analysis_date(orders, "ordered_at")).cast("date")
    paid_orders = orders.filter(
        F.isnotnull(CUSTOMER_KEY) & (nan_to_null("amount") > 0)
    ).withColumn("day", F.to_date("ordered_at"))
    purchases = (
        deduplicate_orders(paid_orders, CUSTOMER_KEY, "day", "amount")
        .groupBy(CUSTOMER_KEY, "day")
        .agg(sum_amounts("amount").alias("worth"))
    )
    n_repeats = F.count("*") - 1
    repeat_spend = round_amount(sum_amounts("worth") - F.min_by("worth", "day"))
    return purchases.groupBy(F.col(CUSTOMER_KEY).alias("customer_id")).agg(
        (F.datediff(F.max("day"), F.min("day")) / 7).alias("recency_cltv_weekly"),
        (F.datediff(as_of_date, F.min("day")) / 7).alias("t_weekly"),
        n_repeats.alias("frequency"),
        F.coalesce(average_order_value(repeat_spend, n_repeats), F.lit(0.0)).alias(
            "monetary_cltv_avg"
        ),
    )
