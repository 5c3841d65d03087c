"""Retention analysis of monthly acquisition cohorts, based on the order log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronlens.functions.amounts import sum_amounts, round_amount
from patronlens.functions.dates import month_start
from patronlens.functions.expressions import nested_literal
from patronlens.operators.orders import deduplicate_orders, snapshot_as_totals
from patronlens.schema import FIRST_ORDER, CUSTOMER_KEY
from patronlens.sources.scratch import materialize_with_metrics


def cohort_retention(snapshot: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute retention and cumulative revenue per customer for each cohort and log month since acquisition.

    A customer's cohort is the month of their first order, in the snapshot or in the log. Orders are aggregated per
    customer and month first, so the window that assigns the cohort sees one row per month even for a hot key.
    """
    cohort_months, observed = materialize_with_metrics(
        _aggregate_cohort_months(snapshot, orders),
        months=F.collect_set(F.col("month_start").cast("string")),
    )
    cohort_sizes = cohort_months.groupBy("cohort_month").agg(
        F.sum("n_members").alias("n_customers")
    )
    month_spine = cohort_sizes.withColumn(
        "month_start",
        F.explode(nested_literal(sorted(observed["months"]), "array<date>")),
    )
    cumulative_window = Window.partitionBy("cohort_month").orderBy("month_start")
    return (
        month_spine.filter("month_start >= cohort_month")
        .join(cohort_months, ["cohort_month", "month_start"], "left")
        .fillna(0, ["n_buyers", "n_orders", "revenue"])
        .select(
            "cohort_month",
            "month_start",
            F.months_between("month_start", "cohort_month")
            .cast("int")
            .alias("months_since"),
            "n_customers",
            "n_buyers",
            "n_orders",
            "revenue",
            (F.col("n_buyers") / F.col("n_customers")).alias("retention"),
            (
                round_amount(F.sum("revenue").over(cumulative_window))
                / F.col("n_customers")
            ).alias("cumulative_value"),
        )
    )


def _aggregate_cohort_months(snapshot: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate orders by cohort and month. ``n_members`` counts each customer once; null keys get no cohort."""
    orders_with_month = orders.withColumn(
        "month_start", month_start(F.col("ordered_at"))
    )
    unique_orders = deduplicate_orders(
        orders_with_month, CUSTOMER_KEY, "month_start", "amount"
    )
    acquisitions = snapshot_as_totals(snapshot).select(
        CUSTOMER_KEY, month_start(F.col(FIRST_ORDER)).alias("won_in")
    )
    activity = unique_orders.unionByName(
        acquisitions, allowMissingColumns=True
    ).groupBy(CUSTOMER_KEY, "month_start")
    activity = activity.agg(
        F.min("won_in").alias("won_in"),
        F.count("order_id").alias("n_orders"),
        sum_amounts("amount").alias("revenue"),
    )
    activity_month = F.coalesce("month_start", "won_in")
    customer_window = Window.partitionBy(CUSTOMER_KEY).orderBy(activity_month)
    cohort_columns = {
        "cohort_month": F.when(
            F.isnotnull(CUSTOMER_KEY),
            F.min(activity_month).over(Window.partitionBy(CUSTOMER_KEY)),
        ),
        "is_first_row": F.row_number().over(customer_window) == 1,
    }
    return (
        activity.withColumns(cohort_columns)
        .groupBy("cohort_month", "month_start")
        .agg(
            F.count_if("is_first_row").alias("n_members"),
            F.count("*").alias("n_buyers"),
            F.sum("n_orders").alias("n_orders"),
            sum_amounts("revenue").alias("revenue"),
        )
    )
