"""Aggregate an order log into customer totals."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronlens.functions.amounts import sum_amounts
from patronlens.functions.categories import category_text
from patronlens.functions.dates import month_start, timestamp_literal
from patronlens.operators.prepare import convert_date_columns
from patronlens.schema import (
    CATEGORIES,
    CHANNEL,
    DATE_COLUMNS,
    FIRST_ORDER,
    CUSTOMER_KEY,
    LAST_ORDER,
    NUMERIC_COLUMNS,
    OFFLINE_ORDERS,
    OFFLINE_SPEND,
    ONLINE_ORDERS,
    ONLINE_SPEND,
    SNAPSHOT_COLUMNS,
)
from patronlens.sources.scratch import materialize_with_metrics

TOTALS_COLUMNS = (CUSTOMER_KEY, *DATE_COLUMNS, *NUMERIC_COLUMNS)

# Order columns required to compute customer totals.
TOTALS_INPUT_COLUMNS = (CUSTOMER_KEY, "is_online", "ordered_at", "amount")

_INTEREST_LOOKBACK_MONTHS = 12
_SKETCH_BITS = 15


class OrderRollup(NamedTuple):
    snapshot: DataFrame
    orders_without_buyer: int


def deduplicate_orders(orders: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate orders, keeping ``order_id`` and ``columns``. Assumes redelivered records are exact duplicates."""
    return orders.select("order_id", *columns).distinct()


def orders_as_totals(orders: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Map each order to the lifetime totals schema, as if it were the customer's only order."""
    is_online = F.col("is_online")
    amount = F.col("amount")
    return orders.select(
        CUSTOMER_KEY,
        F.col("ordered_at").alias(FIRST_ORDER),
        F.col("ordered_at").alias(LAST_ORDER),
        is_online.cast("double").alias(ONLINE_ORDERS),
        (~is_online).cast("double").alias(OFFLINE_ORDERS),
        F.when(is_online, amount).alias(ONLINE_SPEND),
        F.when(~is_online, amount).alias(OFFLINE_SPEND),
        *passthrough_columns,
    )


def snapshot_as_totals(snapshot: DataFrame) -> DataFrame:
    """Select the customer key, parsed dates and numeric columns from the snapshot."""
    return convert_date_columns(snapshot.select(*TOTALS_COLUMNS), DATE_COLUMNS)


def sum_totals(
    totals: DataFrame, by: Sequence[str] = (), extras: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate totals into one row per customer. The aggregation is commutative and associative."""
    return (
        totals.filter(F.isnotnull(CUSTOMER_KEY))
        .groupBy(CUSTOMER_KEY, *by)
        .agg(*_totals_agg_exprs(), *extras)
    )


def merge_lifetime_totals(snapshot: DataFrame, orders: DataFrame) -> DataFrame:
    """Add the orders to the snapshot and return the updated lifetime totals per customer."""
    order_totals_df = orders_as_totals(
        deduplicate_orders(orders, *TOTALS_INPUT_COLUMNS)
    )
    return sum_totals(snapshot_as_totals(snapshot).unionByName(order_totals_df))


def roll_up(orders: DataFrame) -> OrderRollup:
    """Roll up an order log into a customer snapshot, in two scans and without sorting the orders.

    The channel comes from the customer's first order, and the categories from purchases in the log's last
    twelve months. Spark's hash aggregation requires fixed-width values, so orders are first aggregated by customer
    and channel, with the timestamp and order ID packed into one numeric sort key that identifies the first channel.
    """
    epoch_micros = F.timestamp_diff(
        "MICROSECOND", timestamp_literal("1970-01-01"), F.col(FIRST_ORDER)
    )
    sort_key = epoch_micros.cast("decimal(18)") * F.lit(str(2**64)).cast(
        "decimal(20)"
    ) + F.col("order_id")
    order_totals_df = orders_as_totals(
        deduplicate_orders(orders, *TOTALS_INPUT_COLUMNS, CHANNEL), "order_id", CHANNEL
    )
    channel_totals_df, log_metrics = materialize_with_metrics(
        order_totals_df.groupBy(CUSTOMER_KEY, CHANNEL).agg(
            *_totals_agg_exprs(), F.min(sort_key).alias("turn"), F.count("*").alias("n")
        ),
        latest=F.max(LAST_ORDER).cast("string"),
        without_buyer=F.sum(F.when(F.isnull(CUSTOMER_KEY), F.col("n"))),
    )
    lookback_start = timestamp_literal(log_metrics["latest"]) - F.make_ym_interval(
        months=F.lit(_INTEREST_LOOKBACK_MONTHS)
    )
    tags_df = orders.filter(
        F.isnotnull(CUSTOMER_KEY) & (F.col("ordered_at") > lookback_start)
    ).select(CUSTOMER_KEY, F.explode("categories"))
    interests_df = tags_df.groupBy(CUSTOMER_KEY).agg(F.collect_set("col").alias("tags"))
    categories = category_text(F.flatten(F.collect_list("tags")))
    extras = [F.min_by(CHANNEL, "turn").alias(CHANNEL), categories.alias(CATEGORIES)]
    snapshot = sum_totals(
        channel_totals_df.unionByName(interests_df, allowMissingColumns=True),
        extras=extras,
    )
    return OrderRollup(
        snapshot.select(*SNAPSHOT_COLUMNS), log_metrics["without_buyer"] or 0
    )


def approx_active_customers(orders: DataFrame, months: int = 12) -> DataFrame:
    """Count orders exactly and estimate monthly and trailing-window distinct buyers, per month and channel.

    Each month's buyers are aggregated into a HyperLogLog sketch (about 0.6% error). The trailing count comes from
    the union of those sketches, so the log is scanned once regardless of the window length.
    """
    orders_with_month = orders.filter(F.isnotnull(CHANNEL)).withColumn(
        "month", month_start(F.col("ordered_at"))
    )
    buyer_hash = F.when(F.isnotnull(CUSTOMER_KEY), F.xxhash64(CUSTOMER_KEY))
    monthly_df = (
        deduplicate_orders(
            orders_with_month.withColumn("buyer", buyer_hash), "month", CHANNEL, "buyer"
        )
        .groupBy("month", CHANNEL)
        .agg(
            F.count("*").alias("n_orders"),
            F.hll_sketch_agg("buyer", _SKETCH_BITS).alias("buyers"),
        )
    )
    is_report_month = F.col("later") == 0
    return (
        monthly_df.withColumn(
            "later", F.explode(F.sequence(F.lit(0), F.lit(months - 1)))
        )
        .groupBy(F.add_months("month", F.col("later")).alias("month_start"), CHANNEL)
        .agg(
            F.sum(F.when(is_report_month, F.col("n_orders"))).alias("n_orders"),
            F.sum(F.when(is_report_month, F.hll_sketch_estimate("buyers"))).alias(
                "buyers_month"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias(
                f"buyers_{months}_months"
            ),
        )
        .filter("n_orders is not null")
    )


def _totals_agg_exprs() -> list[Column]:
    sum_exprs = [sum_amounts(name).alias(name) for name in NUMERIC_COLUMNS]
    return [
        F.min(FIRST_ORDER).alias(FIRST_ORDER),
        F.max(LAST_ORDER).alias(LAST_ORDER),
        *sum_exprs,
    ]
