"""Streaming win-back and lapse alerts."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from patronlens.errors import StoreError
from patronlens.functions.amounts import nan_to_null
from patronlens.functions.dates import add_days, timestamp_literal
from patronlens.operators.rfm import segment_snapshot
from patronlens.schema import CUSTOMER_KEY, ORDER_SCHEMA
from patronlens.sources.scratch import materialize_with_metrics
from patronlens.sources.store import MergedTable, Release, Store
from patronlens.sources.tables import Source, read_snapshot
from patronlens.streaming.runner import read_stream, publish_batches, epoch_week

LAPSED_SEGMENTS = ("hibernating", "at_risk", "cant_loose")


def _get_earliest_orders(orders: DataFrame) -> DataFrame:
    value_columns = [name for name in orders.columns if name != CUSTOMER_KEY]
    earliest = F.min_by(F.struct(*value_columns), F.struct("ordered_at", "order_id"))
    return (
        orders.groupBy(CUSTOMER_KEY)
        .agg(earliest.alias("earliest"))
        .select(CUSTOMER_KEY, "earliest.*")
    )


def _get_latest_period_records(periods: DataFrame) -> DataFrame:
    value_columns = [
        name for name in periods.columns if name not in (CUSTOMER_KEY, "period")
    ]
    latest = F.max_by(F.struct(*value_columns), "version")
    return (
        periods.groupBy(CUSTOMER_KEY, "period")
        .agg(latest.alias("latest"))
        .select(CUSTOMER_KEY, "period", "latest.*")
    )


WINBACK_ALERTS = MergedTable("winback_alerts", _get_earliest_orders)
_ACTIVITY = MergedTable("activity", _get_latest_period_records)
_DEADLINES_TABLE = "deadlines"


def start_winback_alerts(
    spark: SparkSession,
    orders: Source,
    snapshot: Source,
    output: str,
    *,
    buckets: int = 16,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``winback_alerts``: the first paid order of each customer who had lapsed in the snapshot.

    The lapsed customers are persisted on the first start, so the set is stable across restarts. They are
    hash-partitioned by key into ``buckets``, and each batch reads only the buckets that contain its customers.
    """
    store = Store(spark, output)
    _require_unchanged_settings(store, buckets=buckets)
    if "lapsed" not in store.tables:
        customers = segment_snapshot(read_snapshot(spark, snapshot)).select(
            CUSTOMER_KEY, "segment"
        )
        with store.publish() as release:
            release.append(
                "lapsed",
                customers.filter(F.col("segment").isin(*LAPSED_SEGMENTS)),
                part=_hash_bucket(buckets),
            )
            release.notes["buckets"] = buckets

    def write_batch(release: Release, batch_df: DataFrame) -> None:
        earliest_orders, metrics = materialize_with_metrics(
            _get_earliest_orders(batch_df), buckets=F.collect_set(_hash_bucket(buckets))
        )
        WINBACK_ALERTS.update(
            release,
            store.read_parts("lapsed", metrics["buckets"]).join(
                earliest_orders, CUSTOMER_KEY
            ),
        )

    paid_orders = read_stream(spark, orders, ORDER_SCHEMA).filter(
        F.isnotnull(CUSTOMER_KEY) & (nan_to_null("amount") > 0)
    )
    return publish_batches(
        "winback",
        paid_orders.select(CUSTOMER_KEY, "order_id", "ordered_at", "amount"),
        output,
        write_batch,
        every,
    )


def start_lapse_alerts(
    spark: SparkSession,
    orders: Source,
    output: str,
    *,
    days: int = 90,
    buckets: int = 16,
    every: str | None = None,
) -> StreamingQuery:
    """Track every lapse, defined as more than ``days`` of inactivity after an order.

    Event time is split into fixed periods of ``days``. A lapse cannot fit inside one period, so the only state needed
    is each customer's first and last order per period, regardless of order volume. A batch updates only customers
    who ordered in it and those whose lapse deadline has just passed, based on the stream's maximum event time.
    It looks up the latter in a deadlines table partitioned by week, and reads only the hash ``buckets`` that
    contain an affected customer. Read the result with :func:`read_lapse_alerts`.
    """
    _require_unchanged_settings(Store(spark, output), lapse_days=days, buckets=buckets)
    deadline = add_days(F.col("last_at"), days)

    def write_batch(release: Release, batch_df: DataFrame) -> None:
        periods, metrics = materialize_with_metrics(
            _merge_periods(batch_df), clock=F.max("last_at").cast("string")
        )
        prev_max_event_time = release.notes.get("clock")
        max_event_time = max(
            filter(None, (prev_max_event_time, metrics["clock"])),
            key=datetime.fromisoformat,
            default=None,
        )
        if prev_max_event_time:
            keys = (
                periods.select(CUSTOMER_KEY)
                .union(
                    _find_due_customers(
                        release.store, prev_max_event_time, max_event_time
                    )
                )
                .dropna()
                .distinct()
            )
            affected_keys, metrics = materialize_with_metrics(
                keys, buckets=F.collect_set(_hash_bucket(buckets))
            )
            stored_periods = release.store.read_parts(
                _ACTIVITY.name, metrics["buckets"]
            ).select(*periods.columns)
            periods = _merge_periods(
                periods.unionByName(
                    stored_periods.join(affected_keys, CUSTOMER_KEY, "semi")
                )
            )
        returned_at = F.lead("first_at").over(
            Window.partitionBy(CUSTOMER_KEY).orderBy("period")
        )
        is_lapsed = (
            F.coalesce("returned_at", timestamp_literal(max_event_time)) > deadline
        )
        updates = periods.filter(F.isnotnull(CUSTOMER_KEY)).withColumn(
            "returned_at", returned_at
        )
        updates = updates.withColumns(
            {
                "lapsed_at": F.when(is_lapsed, deadline),
                "version": F.lit(release.version),
            }
        )
        pending = _ACTIVITY.update(release, updates, _hash_bucket(buckets)).filter(
            "returned_at is null and lapsed_at is null"
        )
        release.append(
            _DEADLINES_TABLE,
            pending.select(CUSTOMER_KEY, deadline.alias("due_at")),
            part=epoch_week("due_at"),
        )
        release.notes.update(clock=max_event_time, lapse_days=days, buckets=buckets)

    order_times = read_stream(spark, orders, ORDER_SCHEMA).selectExpr(
        CUSTOMER_KEY,
        f"floor(unix_date(date(ordered_at)) / {days}) as period",
        "ordered_at as first_at",
        "ordered_at as last_at",
    )
    return publish_batches("lapses", order_times, output, write_batch, every)


def read_lapse_alerts(store: Store) -> DataFrame:
    """Return each lapse not retracted by a late order, with its last order time, lapse time and return time."""
    lapses = _ACTIVITY.read(store).filter("lapsed_at is not null")
    return lapses.selectExpr(
        CUSTOMER_KEY, "last_at as last_order_at", "lapsed_at", "returned_at"
    )


def _find_due_customers(store: Store, start_time: str, end_time: str) -> DataFrame:
    """Return customers with a deadline in ``[start_time, end_time)``. Some may have ordered again since it was set."""
    first_week, last_week = (
        (datetime.fromisoformat(time) - datetime(1970, 1, 1)).days // 7
        for time in (start_time, end_time)
    )
    is_due = (F.col("due_at") >= timestamp_literal(start_time)) & (
        F.col("due_at") < timestamp_literal(end_time)
    )
    return (
        store.read_parts(_DEADLINES_TABLE, range(first_week, last_week + 1))
        .filter(is_due)
        .select(CUSTOMER_KEY)
    )


def _hash_bucket(n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(CUSTOMER_KEY), F.lit(n_buckets))


def _require_unchanged_settings(store: Store, **settings: int) -> None:
    """Raise if the settings changed across a restart, since they determine the layout of the stream's tables."""
    for name, value in settings.items():
        if store.notes.get(name, None if "batch_no" in store.notes else value) != value:
            raise StoreError(f"{store.location} was started with other {name}")


def _merge_periods(periods: DataFrame) -> DataFrame:
    return periods.groupBy(CUSTOMER_KEY, "period").agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
    )
