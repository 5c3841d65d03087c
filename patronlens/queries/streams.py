"""Queries that run a streaming job over all available input and return its published output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from patronlens.operators.outliers import compute_outlier_fences
from patronlens.queries import inputs
from patronlens.sources.loaded import read_loaded_table
from patronlens.sources.scratch import new_scratch_location
from patronlens.sources.store import Store
from patronlens.streaming import alerts, changes, ingest, orders


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingestion ledger, with counts of empty, accepted and rejected lines per file."""
    return read_loaded_table(
        _run_stream_to_completion(ingest.start_ingest, spark, data_dir, "export_lines"),
        "ledger",
    )


def stream_rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM scores and segments from the running totals of the order stream."""
    return _run_stream_to_completion(
        orders.start_segments, spark, data_dir, "order_log"
    ).read("segments")


def stream_channel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders and revenue by day and channel, reporting late-arriving orders separately."""
    return orders.CHANNEL_DAILY.read(
        _run_stream_to_completion(
            orders.start_channel_daily, spark, data_dir, "order_log"
        )
    )


def stream_snapshot_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record or tombstone for each customer in the change feed."""
    return changes.LATEST_RECORDS.read(
        _run_stream_to_completion(
            changes.start_upserts, spark, data_dir, "snapshot_changes"
        )
    )


def stream_cltv_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict CLTV for each upserted record using the snapshot's outlier fences and the saved models."""
    fences = compute_outlier_fences(inputs.snapshot(spark, data_dir))
    store = _run_stream_to_completion(
        changes.start_scoring,
        spark,
        data_dir,
        "snapshot_changes",
        models=inputs.SAVED_MODELS,
        fences=fences,
    )
    return store.read("values")


def stream_winback_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first paid order of each customer who had lapsed as of the snapshot."""
    snapshot = inputs.snapshot(spark, data_dir)
    store = _run_stream_to_completion(
        alerts.start_winback_alerts, spark, data_dir, "order_log", snapshot=snapshot
    )
    return alerts.WINBACK_ALERTS.read(store)


def stream_lapse_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each period of more than 90 days of customer inactivity after an order."""
    return alerts.read_lapse_alerts(
        _run_stream_to_completion(
            alerts.start_lapse_alerts, spark, data_dir, "order_log"
        )
    )


def _run_stream_to_completion(
    start: Callable[..., StreamingQuery],
    spark: SparkSession,
    data_dir: str,
    table: str,
    **options
) -> Store:
    output = new_scratch_location(spark)
    start(
        spark, inputs.location(data_dir, table), output=output, **options
    ).awaitTermination()
    return Store(spark, output)
