"""Jobs that validate, clean, build and export customer snapshots."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from patronlens.operators import quality
from patronlens.operators.orders import roll_up
from patronlens.operators.prepare import prepare_customers
from patronlens.session import run_concurrently
from patronlens.sources.store import Store
from patronlens.sources.tables import (
    Source,
    create_local_dataframe,
    read_orders,
    read_snapshot,
)

log = logging.getLogger(__name__)


def read_prepared_snapshot(
    spark: SparkSession, snapshot: Source, *, strict: bool = False
) -> DataFrame:
    """Read a snapshot, count its unparseable dates, and return the typed customer table with totals."""
    snapshot_df = read_snapshot(spark, snapshot)
    quality.count_unreadable_dates(snapshot_df, strict)
    return prepare_customers(snapshot_df)


def export_table_job(spark: SparkSession, snapshot: Source, output: str) -> DataFrame:
    """Export the typed table as ``customers`` and read it back from the exported files."""
    store = Store(spark, output)
    with store.publish() as release:
        release.export("customers", prepare_customers(read_snapshot(spark, snapshot)))
    return store.read("customers")


def validation_job(
    spark: SparkSession, snapshot: Source, output: str, *, strict: bool = False
) -> DataFrame:
    """Count the rows that fail each data quality check, and publish those rows as ``quarantine``.

    With ``strict``, the job fails after publishing if a date is unparseable or an order count is missing.
    """
    snapshot_df = read_snapshot(spark, snapshot)
    with Store(spark, output).publish() as release:
        quarantine = release.replace(
            "quarantine", quality.find_failing_rows(snapshot_df)
        )
        n_rows, failure_counts = run_concurrently(
            spark, snapshot_df.count, partial(quality.failure_counts, quarantine)
        )
        release.notes.update(n_rows=n_rows, failures=failure_counts)
    if strict:
        quality.require_strict_quality(failure_counts)
    report_rows = [
        (check, n_rows, n_failed) for check, n_failed in failure_counts.items()
    ]
    return create_local_dataframe(
        spark, report_rows, "check_name string, n_rows bigint, n_failed bigint"
    )


def consolidation_job(spark: SparkSession, snapshot: Source, output: str) -> DataFrame:
    """Publish a deduplicated ``snapshot`` with normalized keys and one row per customer."""
    with Store(spark, output).publish() as release:
        return release.replace(
            "snapshot", quality.consolidate_customers(read_snapshot(spark, snapshot))
        )


def rollup_job(spark: SparkSession, orders: Source, output: str) -> DataFrame:
    """Aggregate an order log into a published ``snapshot`` and count the orders not attributable to a customer."""
    rollup_df, n_anonymous_orders = roll_up(read_orders(spark, orders))
    with Store(spark, output).publish() as release:
        snapshot = release.replace("snapshot", rollup_df)
        release.notes["orders_without_buyer"] = n_anonymous_orders
    log.info("%d orders have no buyer", n_anonymous_orders)
    return snapshot
