"""Queries that track segment and audience changes as new orders and corrections arrive."""

from pyspark.sql import DataFrame, SparkSession

from patronlens.operators import cohorts, history
from patronlens.operators.orders import merge_lifetime_totals
from patronlens.operators.prepare import with_channel_totals
from patronlens.operators.rfm import rfm_metrics, score_customers, segment_snapshot
from patronlens.plans.history import backfill_job, history_job
from patronlens.plans.updates import audience_delta_job
from patronlens.queries import inputs
from patronlens.session import run_concurrently
from patronlens.sources.scratch import new_scratch_location


def audience_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer keys that the change feed adds to or removes from each predefined audience."""
    changes_path = inputs.location(data_dir, "snapshot_changes")
    return audience_delta_job(
        spark,
        inputs.snapshot(spark, data_dir),
        changes_path,
        new_scratch_location(spark),
    )


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count segment transitions between the snapshot and the end of the order log."""
    snapshot = inputs.snapshot(spark, data_dir)
    orders = inputs.orders(spark, data_dir)
    before_df, after_df = run_concurrently(
        spark,
        lambda: segment_snapshot(snapshot),
        lambda: score_customers(
            rfm_metrics(with_channel_totals(merge_lifetime_totals(snapshot, orders)))
        ),
    )
    return history.segment_migration(before_df, after_df)


def monthly_segment_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each segment's size, mean recency and total spend as of every month end in the order log."""
    snapshot = inputs.snapshot(spark, data_dir)
    orders = inputs.orders(spark, data_dir)
    return backfill_job(spark, snapshot, orders, new_scratch_location(spark))


def segment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each customer's segment history as SCD Type 2 rows with validity dates."""
    snapshot = inputs.snapshot(spark, data_dir)
    orders = inputs.orders(spark, data_dir)
    return history_job(spark, snapshot, orders, new_scratch_location(spark))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and revenue for each monthly acquisition cohort."""
    return cohorts.cohort_retention(
        inputs.snapshot(spark, data_dir), inputs.orders(spark, data_dir)
    )
