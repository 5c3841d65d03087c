"""Streaming customer totals, RFM segments and daily channel metrics from the order stream."""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from patronlens.functions.amounts import sum_amounts
from patronlens.operators.rfm import SCORE_COLUMNS, rfm_metrics, score_customers
from patronlens.schema import CHANNEL, CUSTOMER_KEY, ORDER_SCHEMA
from patronlens.session import run_concurrently
from patronlens.sources.scratch import scratch_scope
from patronlens.sources.store import MergedTable, Release, Store
from patronlens.sources.tables import Source
from patronlens.streaming.runner import deduplicate_batch, read_stream, publish_batches


def _sum_customer_totals(totals: DataFrame) -> DataFrame:
    """Aggregate totals per customer. The null key is kept, since its orders also advance the analysis date."""
    return totals.groupBy(CUSTOMER_KEY).agg(
        F.max("last_order_at").alias("last_order_at"),
        F.sum("frequency").alias("frequency"),
        sum_amounts("monetary").alias("monetary"),
    )


def _sum_daily_figures(figures: DataFrame) -> DataFrame:
    return figures.groupBy("order_day", CHANNEL).agg(
        F.sum("n_orders").alias("n_orders"),
        sum_amounts("revenue").alias("revenue"),
        F.sum("n_late").alias("n_late"),
        sum_amounts("late_revenue").alias("late_revenue"),
    )


CUSTOMER_TOTALS = MergedTable("customer_totals", _sum_customer_totals)
CHANNEL_DAILY = MergedTable("channel_daily", _sum_daily_figures)


def start_segments(
    spark: SparkSession,
    orders: Source,
    output: str,
    *,
    every: str | None = None,
    segment_minutes: float = 60.0
) -> StreamingQuery:
    """Update ``customer_totals`` on every batch, and periodically recompute ``segments`` from it.

    Quintiles depend on all customers, so segmentation scans all totals. With ``every``, it runs in the first batch
    after ``segment_minutes`` have elapsed. Without it, the call blocks until the stream catches up, then segments once.
    """

    def write_batch(release: Release, batch_df: DataFrame) -> None:
        new_orders = deduplicate_batch(release, batch_df, "order_id", "ordered_at")
        increments = new_orders.selectExpr(
            CUSTOMER_KEY,
            "ordered_at as last_order_at",
            "1L as frequency",
            "amount as monetary",
        )
        CUSTOMER_TOTALS.update(release, _sum_customer_totals(increments))
        release.notes["segments_are_current"] = False
        if (
            every
            and time.time()
            >= release.notes.get("segmented_at", 0) + 60 * segment_minutes
        ):
            _refresh_segments(release)

    stream = read_stream(spark, orders, ORDER_SCHEMA).select(
        "order_id", CUSTOMER_KEY, "ordered_at", "amount"
    )
    query = publish_batches("segments", stream, output, write_batch, every)
    if not every:
        query.awaitTermination()
        store = Store(spark, output)
        if not store.notes.get("segments_are_current", True):
            with scratch_scope(spark), store.publish() as release:
                _refresh_segments(release)
    return query


def _refresh_segments(release: Release) -> None:
    totals = release.read(CUSTOMER_TOTALS.name)
    metrics = rfm_metrics(
        totals, last_order="last_order_at", orders="frequency", spend="monetary"
    )
    columns = [
        CUSTOMER_KEY,
        "last_order_at",
        "recency",
        "bigint(frequency) as frequency",
        "monetary",
        *SCORE_COLUMNS,
        "segment",
    ]
    release.replace("segments", score_customers(metrics).selectExpr(*columns))
    release.notes.update(segments_are_current=True, segmented_at=time.time())


def start_channel_daily(
    spark: SparkSession,
    orders: Source,
    output: str,
    *,
    late_after_hours: int = 72,
    every: str | None = None
) -> StreamingQuery:
    """Maintain ``channel_daily``. Late orders are aggregated separately and appended to ``late_orders``.

    Lateness depends on the delay between ``ordered_at`` and ``received_at``, not on processing time.
    """
    is_late = F.col("received_at") > F.col("ordered_at") + F.make_dt_interval(
        hours=F.lit(late_after_hours)
    )

    def write_batch(release: Release, batch_df: DataFrame) -> None:
        new_orders = deduplicate_batch(
            release, batch_df, "order_id", "ordered_at"
        ).withColumn("is_late", is_late)
        increments = new_orders.selectExpr(
            "date(ordered_at) as order_day",
            CHANNEL,
            "bigint(not is_late) as n_orders",
            "if(is_late, null, amount) as revenue",
            "bigint(is_late) as n_late",
            "if(is_late, amount, null) as late_revenue",
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: CHANNEL_DAILY.update(release, _sum_daily_figures(increments)),
            lambda: release.append(
                "late_orders", new_orders.filter("is_late").drop("is_late")
            ),
        )

    stream = read_stream(spark, orders, ORDER_SCHEMA).filter(F.isnotnull(CHANNEL))
    channel_orders = stream.select(
        "order_id", CUSTOMER_KEY, CHANNEL, "ordered_at", "received_at", "amount"
    )
    return publish_batches("channel_daily", channel_orders, output, write_batch, every)
