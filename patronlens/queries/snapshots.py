"""Queries that prepare, validate, build and update customer snapshots."""

from pyspark.sql import DataFrame, SparkSession

from patronlens.plans import snapshots, updates
from patronlens.queries import inputs
from patronlens.sources.scratch import new_scratch_location


def prepare_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot with parsed dates and cross-channel totals."""
    return snapshots.read_prepared_snapshot(spark, inputs.snapshot(spark, data_dir))


def validate_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that fail each of the eleven data quality checks."""
    return snapshots.validation_job(
        spark, inputs.snapshot(spark, data_dir), new_scratch_location(spark)
    )


def export_table_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the typed snapshot to CSV and read it back."""
    return snapshots.export_table_job(
        spark, inputs.snapshot(spark, data_dir), new_scratch_location(spark)
    )


def consolidate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize customer keys, drop duplicate rows and aggregate to one row per customer."""
    return snapshots.consolidation_job(
        spark, inputs.snapshot(spark, data_dir), new_scratch_location(spark)
    )


def snapshot_from_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the order log into a customer snapshot."""
    return snapshots.rollup_job(
        spark, inputs.orders(spark, data_dir), new_scratch_location(spark)
    )


def merge_orders_into_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the order log into the snapshot in batches and return the lifetime totals."""
    snapshot = inputs.snapshot(spark, data_dir)
    orders = inputs.orders(spark, data_dir)
    return updates.merge_orders_job(
        spark, snapshot, orders, new_scratch_location(spark)
    )


def apply_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed's upserts and deletes and return the updated snapshot."""
    changes_path = inputs.location(data_dir, "snapshot_changes")
    return updates.apply_changes_job(
        spark,
        inputs.snapshot(spark, data_dir),
        changes_path,
        new_scratch_location(spark),
    )
