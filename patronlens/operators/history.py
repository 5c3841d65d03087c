"""Segment history: month-end segments, validity intervals (SCD type 2) and migration between two dates."""

from collections.abc import Sequence
from datetime import date
from hashlib import sha256
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronlens.functions.amounts import sum_amounts, nan_to_null, round_amount
from patronlens.functions.dates import add_days, elapsed_days, month_start
from patronlens.functions.expressions import nested_literal
from patronlens.operators.joins import is_hot_key
from patronlens.operators.orders import (
    TOTALS_INPUT_COLUMNS,
    deduplicate_orders,
    snapshot_as_totals,
)
from patronlens.operators.prepare import ANALYSIS_LAG_DAYS
from patronlens.operators.ranking import with_boundary_count_below
from patronlens.operators.rfm import METRIC_COLUMNS, score_customers, filter_segmented
from patronlens.schema import (
    CUSTOMER_KEY,
    LAST_ORDER,
    ORDER_COUNT_COLUMNS,
    SPEND_COLUMNS,
)
from patronlens.session import run_concurrently
from patronlens.sources.scratch import materialize_with_metrics

NO_SEGMENT = "none"
SEGMENT_INTERVAL_COLUMNS = (
    CUSTOMER_KEY,
    "valid_from",
    "valid_to",
    "segment",
    "n_months",
)

_WORD_BITS = 64


def compute_month_digests(snapshot: DataFrame, orders: DataFrame) -> dict[date, str]:
    """Compute a digest of the segmentation inputs for each calendar month that has an order, oldest first.

    The inputs are the snapshot and all orders placed up to the month's end. Duplicate orders do not change a digest.
    """

    def checksum(row_hash: Column) -> Column:
        return F.concat_ws(":", F.count("*"), F.sum(row_hash.cast("decimal(20)")))

    totals = snapshot_as_totals(snapshot)
    # xxhash64 skips nulls, so each value is followed by a null indicator.
    row_hash = F.xxhash64(
        *(part for name in totals.columns for part in (F.col(name), F.isnull(name)))
    )
    order_hash = F.xxhash64("order_id", *TOTALS_INPUT_COLUMNS)
    hashed_orders = orders.select(
        month_start(F.col("ordered_at")).alias("month"), order_hash.alias("hash")
    )
    [running_digest], month_checksums = run_concurrently(
        orders.sparkSession,
        totals.agg(checksum(row_hash)).first,
        hashed_orders.distinct().groupBy("month").agg(checksum(F.col("hash"))).collect,
    )
    digests = {}
    for month, month_checksum in sorted(month_checksums):
        running_digest = digests[month] = sha256(
            f"{running_digest},{month_checksum}".encode()
        ).hexdigest()[:16]
    return digests


def monthly_segments(
    snapshot: DataFrame, orders: DataFrame, months: Sequence[date]
) -> DataFrame:
    """Compute each paying customer's metrics and segment at the end of each of the ascending ``months``.

    Each month uses the snapshot and the orders placed up to its end, and has its own analysis date and quintiles.
    All months are computed in the same passes: a customer has one row per month in which their totals changed,
    and that row is forward-filled until the next change.
    """
    spans = _build_customer_spans(snapshot, orders, months)
    latest_by_month = [
        F.max(F.when(F.col("month_no") <= i, F.col(LAST_ORDER)))
        for i in range(len(months))
    ]
    spans, observed = materialize_with_metrics(
        spans, latest=F.to_json(F.array(*latest_by_month).cast("array<string>"))
    )
    latest_order_dates = F.from_json(F.lit(observed["latest"]), "array<string>").cast(
        "array<timestamp_ntz>"
    )
    as_of_date = add_days(F.get(latest_order_dates, "month_no"), ANALYSIS_LAG_DAYS)
    metrics = (
        spans.filter("monetary > 0")
        .withColumn("month_no", F.explode(F.sequence("month_no", "last_month_no")))
        .withColumn("recency", elapsed_days(F.col(LAST_ORDER), as_of_date))
    )
    month = _month_at(months, F.col("month_no")).alias("month_start")
    return score_customers(metrics, by=["month_no"]).select(
        month, CUSTOMER_KEY, *METRIC_COLUMNS, "segment"
    )


def filter_months(monthly: DataFrame, months: Sequence[date]) -> DataFrame:
    """Filter to the given ``months``. A single array literal keeps the generated code the same for any selection."""
    return monthly.filter(F.array_contains(_month_array(months), F.col("month_start")))


def segment_trend(monthly: DataFrame) -> DataFrame:
    """Compute the customer count, mean recency and total spend per month and segment."""
    return (
        filter_segmented(monthly)
        .groupBy("month_start", "segment")
        .agg(
            F.count("*").alias("n_customers"),
            F.avg("recency").alias("recency_mean"),
            sum_amounts("monetary").alias("total_monetary"),
        )
    )


def build_segment_intervals(
    monthly: DataFrame, months: Sequence[date], open_intervals: DataFrame | None = None
) -> DataFrame:
    """Collapse the ascending ``months`` into intervals of consecutive months in the same segment.

    ``open_intervals`` are those still open in the preceding month; each is extended or closed. ``valid_to`` is the
    first month after an interval, or null while it is open. Expects at most one row per customer and month.

    A customer's months in a segment are collected into a bitset, which is partially aggregated before the shuffle.
    When a customer's rows are co-located, only one row per segment is shuffled, and no sort by month is needed.
    """
    # The months occupy slots from 1 onwards; slot 0 is the preceding month.
    slot = F.array_position(_month_array(months), F.col("month_start")).cast("int")
    segment_slots = (
        filter_months(monthly, months)
        .filter(F.isnotnull("segment"))
        .select(CUSTOMER_KEY, "segment", slot.alias("slot"))
    )
    segment_slots = segment_slots.withColumns(
        {"valid_from": F.lit(None).cast("date"), "n_months": F.lit(None).cast("int")}
    )
    if open_intervals is not None:
        segment_slots = segment_slots.unionByName(
            open_intervals.withColumn("slot", F.lit(0))
        )
    n_slots = len(months) + 1
    bitsets = segment_slots.groupBy(CUSTOMER_KEY, "segment").agg(
        _collect_slot_bitset(n_slots).alias("bits"),
        F.min("valid_from").alias("open_since"),
        F.max("n_months").alias("open_months"),
    )
    first_slot = F.col("first")
    last_slot = F.col("last")
    extends_open_interval = first_slot == 0
    validity_columns = {
        "valid_from": F.when(extends_open_interval, F.col("open_since")).otherwise(
            _month_at(months, first_slot - 1)
        ),
        "valid_to": _month_at(months, last_slot),
        "n_months": (
            last_slot
            - first_slot
            + F.when(extends_open_interval, F.col("open_months")).otherwise(1)
        ).cast("int"),
    }
    return (
        bitsets.select("*", F.inline(_bitset_runs(F.col("bits"), n_slots)))
        .withColumns(validity_columns)
        .select(*SEGMENT_INTERVAL_COLUMNS)
    )


def get_open_intervals_as_of(intervals: DataFrame, months: Sequence[date]) -> DataFrame:
    """Return the intervals that were open in the last of the ascending ``months``, truncated to that month."""
    was_open = (F.col("valid_from") <= months[-1]) & (
        F.isnull("valid_to") | (F.col("valid_to") > months[-1])
    )
    n_months = (
        len(months) + 1 - F.array_position(_month_array(months), F.col("valid_from"))
    )
    return intervals.filter(was_open).select(
        CUSTOMER_KEY, "segment", "valid_from", n_months.cast("int").alias("n_months")
    )


def segment_migration(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count the customers for each transition between segments; ``none`` means the customer had no segment."""
    origin = filter_segmented(before).select(
        CUSTOMER_KEY, F.col("segment").alias("from_segment")
    )
    destination = filter_segmented(after).select(
        CUSTOMER_KEY, F.col("segment").alias("to_segment")
    )
    transitions = (
        origin.join(destination, CUSTOMER_KEY, "full")
        .fillna(NO_SEGMENT, ["from_segment", "to_segment"])
        .groupBy("from_segment", "to_segment")
        .agg(F.count("*").alias("n_customers"))
    )
    origin_total = F.sum("n_customers").over(Window.partitionBy("from_segment"))
    return transitions.withColumn("from_share", F.col("n_customers") / origin_total)


def _build_customer_spans(
    snapshot: DataFrame, orders: DataFrame, months: Sequence[date]
) -> DataFrame:
    """Compute each customer's running totals and the range of months for which they are valid.

    A single shuffle by customer is reused for order deduplication, monthly aggregation and the running totals.
    Only hot keys are reshuffled at each step, so that no single task receives all their rows.
    """
    keys = (
        snapshot.select(CUSTOMER_KEY)
        .union(orders.select(CUSTOMER_KEY))
        .filter(F.isnotnull(CUSTOMER_KEY))
    )
    is_hot = is_hot_key(keys, [CUSTOMER_KEY])
    # Equal keys hash to the same partition only if they have the same type.
    key = F.col(CUSTOMER_KEY).cast(keys.schema[CUSTOMER_KEY].dataType)
    tables = [
        table.filter(F.isnotnull(CUSTOMER_KEY)).withColumn(CUSTOMER_KEY, key)
        for table in (snapshot, orders)
    ]
    hot_increments = _monthly_increments(
        *(table.filter(is_hot) for table in tables), months
    )
    other_increments = _monthly_increments(
        *(table.filter(~is_hot).repartition(CUSTOMER_KEY) for table in tables), months
    )
    return _running_total_spans(other_increments, len(months)).unionByName(
        _running_total_spans(hot_increments, len(months))
    )


def _monthly_increments(
    snapshot: DataFrame, orders: DataFrame, months: Sequence[date]
) -> DataFrame:
    """Aggregate the increments to each customer's totals, by the index of the first of ``months`` to include them."""

    def sum_channels(columns: Sequence[str]) -> Column:
        online, offline = (F.zeroifnull(nan_to_null(name)) for name in columns)
        return online + offline

    initial_totals = snapshot_as_totals(snapshot).select(
        CUSTOMER_KEY,
        F.lit(0).alias("month_no"),
        LAST_ORDER,
        sum_channels(ORDER_COUNT_COLUMNS).alias("frequency"),
        sum_channels(SPEND_COLUMNS).alias("monetary"),
    )
    unique_orders = deduplicate_orders(
        orders.filter(month_start(F.col("ordered_at")) <= months[-1]),
        *TOTALS_INPUT_COLUMNS,
    )
    indexed_orders = with_boundary_count_below(
        unique_orders,
        "month_no",
        month_start(F.col("ordered_at")),
        _month_array(months),
        len(months),
    )
    order_increments = indexed_orders.selectExpr(
        CUSTOMER_KEY,
        "month_no",
        f"ordered_at as {LAST_ORDER}",
        "1d as frequency",
        "amount as monetary",
    )
    return (
        initial_totals.unionByName(order_increments)
        .filter(F.isnotnull(CUSTOMER_KEY))
        .groupBy(CUSTOMER_KEY, "month_no")
        .agg(
            F.max(LAST_ORDER).alias(LAST_ORDER),
            sum_amounts("frequency").alias("frequency"),
            sum_amounts("monetary").alias("monetary"),
        )
    )


def _running_total_spans(increments: DataFrame, n_months: int) -> DataFrame:
    customer_window = Window.partitionBy(CUSTOMER_KEY).orderBy("month_no")
    return increments.select(
        CUSTOMER_KEY,
        "month_no",
        (F.lead("month_no", default=n_months).over(customer_window) - 1).alias(
            "last_month_no"
        ),
        F.max(LAST_ORDER).over(customer_window).alias(LAST_ORDER),
        round_amount(F.sum("frequency").over(customer_window)).alias("frequency"),
        round_amount(F.sum("monetary").over(customer_window)).alias("monetary"),
    )


def _collect_slot_bitset(n_slots: int) -> Column:
    """Aggregate a group's ``slot`` values into a bitset of 64-bit words. Fixed-width buffers avoid a sort aggregate."""
    words = [
        F.expr(
            f"bit_or(if(slot div {_WORD_BITS} = {word}, shiftleft(1L, slot % {_WORD_BITS}), 0L))"
        )
        for word in range(ceil(n_slots / _WORD_BITS))
    ]
    return F.array(*words)


def _bitset_runs(bits: Column, n_slots: int) -> Column:
    """Return the ``first`` and ``last`` slot of each run of set bits in a bitset from :func:`_collect_slot_bitset`."""

    def is_set(slot: Column) -> Column:
        return (
            F.bit_get(F.get(bits, (slot / _WORD_BITS).cast("int")), slot % _WORD_BITS)
            == 1
        )

    slots = nested_literal(list(range(n_slots)), "array<int>")
    run_starts = F.filter(
        slots,
        lambda slot: is_set(slot) & F.when(slot > 0, ~is_set(slot - 1)).otherwise(True),
    )
    run_ends = F.filter(
        slots,
        lambda slot: is_set(slot)
        & F.when(slot < n_slots - 1, ~is_set(slot + 1)).otherwise(True),
    )
    return F.zip_with(
        run_starts,
        run_ends,
        lambda first, last: F.struct(first.alias("first"), last.alias("last")),
    )


def _month_array(months: Sequence[date]) -> Column:
    return nested_literal([month.isoformat() for month in months], "array<date>")


def _month_at(months: Sequence[date], index: Column) -> Column:
    return F.get(_month_array(months), index)
