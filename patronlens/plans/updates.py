"""Jobs that incrementally update a stored snapshot from order batches and change feeds."""

import logging
from datetime import timedelta
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronlens.functions.dates import timestamp_literal
from patronlens.operators import changes as feed
from patronlens.operators.audiences import (
    DEFAULT_AUDIENCES,
    audience_delta,
    segment_with_membership,
)
from patronlens.operators.orders import (
    TOTALS_INPUT_COLUMNS,
    deduplicate_orders,
    orders_as_totals,
    snapshot_as_totals,
    sum_totals,
)
from patronlens.schema import CUSTOMER_KEY
from patronlens.session import run_concurrently
from patronlens.sources.scratch import materialize
from patronlens.sources.store import MergedTable, Store
from patronlens.sources.tables import Source, read_changes, read_orders, read_snapshot

log = logging.getLogger(__name__)

TOTALS = MergedTable("totals", sum_totals)
_APPLIED_CHANGES = MergedTable("applied_changes", feed.latest_records)


def merge_orders_job(
    spark: SparkSession,
    snapshot: Source,
    orders: Source,
    output: str,
    *,
    batches: int = 3,
) -> DataFrame:
    """Merge an order log into the stored lifetime ``totals``, initializing them from the snapshot on the first run.

    The log is split into ``batches`` intervals of ``received_at``, each committed separately, so a failure loses at
    most one batch of work. The job is idempotent: rerunning with the same or a longer log never double-counts an order.
    """
    store = Store(spark, output)
    orders_df = read_orders(spark, orders)
    if TOTALS.name not in store.tables:
        initialize_totals(store, read_snapshot(spark, snapshot))
    min_received_at, max_received_at = orders_df.agg(
        F.min("received_at"), F.max("received_at")
    ).first()
    if min_received_at is not None:
        time_span = max_received_at - min_received_at + timedelta(seconds=1)
        received_at = F.col("received_at")
        for start, end in pairwise(
            timestamp_literal(min_received_at + time_span * i / batches)
            for i in range(batches + 1)
        ):
            merge_order_batch(
                store, orders_df.filter((received_at >= start) & (received_at < end))
            )
    return TOTALS.read(store)


def initialize_totals(store: Store, snapshot: DataFrame) -> None:
    with store.publish() as release:
        release.replace(TOTALS.name, sum_totals(snapshot_as_totals(snapshot)))


def merge_order_batch(store: Store, batch: DataFrame) -> None:
    """Append the orders not seen in earlier batches and update the totals in one atomic commit."""
    orders = deduplicate_orders(
        batch.filter(F.isnotnull(CUSTOMER_KEY)), *TOTALS_INPUT_COLUMNS
    )
    if "merged_orders" in store.tables:
        # Order IDs roughly increase over time, so this range filter lets the scan skip most earlier batches.
        min_order_id, max_order_id = batch.agg(
            F.min("order_id"), F.max("order_id")
        ).first()
        existing_orders = store.read("merged_orders").filter(
            F.col("order_id").between(min_order_id, max_order_id)
        )
        orders = orders.join(existing_orders, "order_id", "anti")
    with store.publish() as release:
        TOTALS.update(
            release,
            sum_totals(orders_as_totals(release.append("merged_orders", orders))),
        )


def apply_changes_job(
    spark: SparkSession, snapshot: Source, changes: Source, output: str
) -> DataFrame:
    """Apply a change feed to the stored ``snapshot``, initializing it from the input snapshot on the first run.

    The table is rewritten, so erased customers are physically deleted from it. Only the key, ID and timestamp of each
    applied change are retained, which prevents a replayed or late-arriving feed from overwriting a newer change.
    """
    store = Store(spark, output)
    changes_df = read_changes(spark, changes)
    records = feed.latest_records(feed.build_change_records(changes_df))
    if "snapshot" not in store.tables:
        with store.publish() as release:
            release.replace(
                "snapshot", feed.init_change_table(read_snapshot(spark, snapshot))
            )
    if _APPLIED_CHANGES.name in store.tables:
        records = feed.filter_newer_records(records, _APPLIED_CHANGES.read(store))
    invalid_change_ids = (
        changes_df.filter(f"not ({feed.IS_VALID_CHANGE})")
        .select("change_id")
        .distinct()
    )
    records, n_ignored = run_concurrently(
        spark, partial(materialize, records), invalid_change_ids.count
    )
    with store.publish() as release:
        run_concurrently(
            spark,
            lambda: release.replace(
                "snapshot", feed.upsert_records(store.read("snapshot"), records)
            ),
            lambda: _APPLIED_CHANGES.update(
                release, records.select(CUSTOMER_KEY, "change_id", "changed_at")
            ),
        )
        release.notes["ignored_changes"] = n_ignored
    log.info("%d changes had no key or no known type and were ignored", n_ignored)
    return store.read("snapshot")


def build_updated_snapshot(
    spark: SparkSession, snapshot: Source, changes: Source
) -> DataFrame:
    """Return the snapshot with the change feed applied, without publishing it."""
    records = materialize(
        feed.latest_records(feed.build_change_records(read_changes(spark, changes)))
    )
    return feed.upsert_records(
        feed.init_change_table(read_snapshot(spark, snapshot)), records
    )


def audience_delta_job(
    spark: SparkSession, snapshot: Source, changes: Source, output: str
) -> DataFrame:
    """Export the keys that the change feed adds to or removes from each audience, as ``<audience>_add`` and ``_remove``."""
    snapshot_df = read_snapshot(spark, snapshot)
    before, after = run_concurrently(
        spark,
        lambda: segment_with_membership(snapshot_df),
        lambda: segment_with_membership(
            build_updated_snapshot(spark, snapshot_df, changes)
        ),
    )
    delta = materialize(audience_delta(before, after))
    exports = {
        f"{audience.name}_{operation}": delta.filter(
            (F.col("audience") == audience.name) & (F.col("delta") == operation)
        )
        for audience in DEFAULT_AUDIENCES
        for operation in ("add", "remove")
    }
    with Store(spark, output).publish() as release:
        release.export_all(
            **{name: df.select(CUSTOMER_KEY) for name, df in exports.items()}
        )
    return delta
