"""Queries that load, validate and profile delivered CSV files."""

from pyspark.sql import DataFrame, SparkSession

from patronlens.operators.deliveries import infer_column_types
from patronlens.plans.loading import check_job, load_job, profile_job
from patronlens.plans.modelling import learning_job
from patronlens.plans.refresh import refresh_job
from patronlens.plans.scoring import delivery_scoring_job
from patronlens.queries import inputs
from patronlens.sources.lines import read_delivery
from patronlens.sources.scratch import new_scratch_location


def load_snapshot_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all valid CSV lines into typed snapshot rows, regardless of each file's column layout."""
    return load_job(
        spark, inputs.location(data_dir, "export_lines"), new_scratch_location(spark)
    )


def csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CSV lines that fail validation, each with its rejection reason."""
    return check_job(
        spark, inputs.location(data_dir, "export_lines"), new_scratch_location(spark)
    )


def full_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline and return each delivered customer's segment, audiences and lifetime value."""
    return refresh_job(
        spark, inputs.location(data_dir, "export_lines"), new_scratch_location(spark)
    )


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the data type of each column in each file from all of its values."""
    return infer_column_types(
        read_delivery(spark, inputs.location(data_dir, "export_lines"))
    )


def csv_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each delivered file: row and column counts, inferred types, null counts and numeric statistics."""
    return profile_job(
        spark, inputs.location(data_dir, "export_lines"), new_scratch_location(spark)
    )


def score_delivery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the main snapshot, then score the delivered customers using only the saved artifacts."""
    artifacts_path = new_scratch_location(spark)
    learning_job(
        spark,
        inputs.snapshot(spark, data_dir),
        inputs.orders(spark, data_dir),
        artifacts_path,
    )
    return delivery_scoring_job(
        spark,
        inputs.location(data_dir, "export_lines"),
        artifacts_path,
        new_scratch_location(spark),
    )
