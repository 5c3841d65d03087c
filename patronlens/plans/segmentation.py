"""Jobs that score and segment a snapshot and export the results."""

import logging
from collections.abc import Sequence
from functools import partial, reduce
from itertools import starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronlens.operators import profile
from patronlens.operators.audiences import (
    DEFAULT_AUDIENCES,
    Audience,
    select_audience_keys,
)
from patronlens.operators.edges import build_edge_table, score_edges, score_with_edges
from patronlens.operators.prepare import prepare_customers, infer_numeric_columns
from patronlens.operators.quality import count_unreadable_dates
from patronlens.operators.rfm import (
    METRIC_COLUMNS,
    SCORE_COLUMNS,
    attach_categories,
    rfm_metrics,
    segment_snapshot,
    segment_summary,
)
from patronlens.schema import CUSTOMER_KEY
from patronlens.session import run_concurrently
from patronlens.sources.scratch import materialize, materialize_with_metrics
from patronlens.sources.store import Release, Store
from patronlens.sources.tables import Source, read_snapshot

log = logging.getLogger(__name__)


def segmentation_job(
    spark: SparkSession,
    snapshot: Source,
    output: str,
    *,
    strict: bool = False,
    export: bool = True,
) -> DataFrame:
    """Score and segment every paying customer, and export the table as ``rfm``.

    Unparseable dates are counted and treated as missing; with ``strict``, they fail the job instead.
    """
    snapshot_df = read_snapshot(spark, snapshot)
    unparseable_date_counts, customers = _validate_and_segment(snapshot_df, strict)
    rfm_df = attach_categories(customers, snapshot_df)
    if export:
        rfm_df = materialize(rfm_df)
        with Store(spark, output).publish() as release:
            release.export("rfm", rfm_df)
            release.notes["unreadable_dates"] = unparseable_date_counts
    return rfm_df


def segment_summary_job(
    spark: SparkSession, snapshot: Source, output: str
) -> DataFrame:
    """Export each segment's size and mean recency, frequency and spend as ``segment_summary``."""
    summary = segment_summary(segment_snapshot(read_snapshot(spark, snapshot)))
    store = Store(spark, output)
    with store.publish() as release:
        release.export("segment_summary", _to_single_partition(summary))
    return store.read("segment_summary")


def audience_job(
    spark: SparkSession, snapshot: Source, output: str, audience: Audience
) -> DataFrame:
    """Export an audience's customer keys under its name and record its size."""
    snapshot_df = read_snapshot(spark, snapshot)
    audience_keys, metrics = materialize_with_metrics(
        select_audience_keys(segment_snapshot(snapshot_df), snapshot_df, audience),
        size=F.count("*"),
    )
    with Store(spark, output).publish() as release:
        release.export(audience.name, audience_keys)
        size = release.notes[f"{audience.name}_size"] = metrics["size"]
    log.info("audience %s has %d rows", audience.name, size)
    return audience_keys


def campaign_export_job(
    spark: SparkSession,
    snapshot: Source,
    output: str,
    *,
    audiences: Sequence[Audience] = DEFAULT_AUDIENCES,
    strict: bool = False,
) -> DataFrame:
    """Profile the snapshot and export the RFM table, segment summary and audiences from a single segmentation.

    The profile is published as five ``report_*`` tables. Returns the row count and distinct key count of each
    export, computed from the materialized data it was written from.
    """
    snapshot_df = read_snapshot(spark, snapshot)
    with Store(spark, output).publish() as release:

        def segment_and_export() -> dict[str, DataFrame]:
            release.notes["unreadable_dates"], customers = _validate_and_segment(
                snapshot_df, strict
            )
            exports = build_segmentation_exports(customers, snapshot_df, audiences)
            release.export_all(**exports)
            return exports

        exported_tables, _ = run_concurrently(
            spark, segment_and_export, partial(_write_profile, release, snapshot_df)
        )
    return reduce(
        DataFrame.unionByName, starmap(_audit_export, exported_tables.items())
    )


def build_segmentation_exports(
    customers: DataFrame,
    snapshot: DataFrame,
    audiences: Sequence[Audience] = DEFAULT_AUDIENCES,
) -> dict[str, DataFrame]:
    """Build the segmentation tables, keyed by export name. The RFM table and audiences share one materialized join."""
    rfm_df = materialize(attach_categories(customers, snapshot))
    return {
        "rfm": rfm_df,
        "segment_summary": _to_single_partition(segment_summary(customers)),
        **{audience.name: audience.keys_in(rfm_df) for audience in audiences},
    }


def score_edges_job(
    spark: SparkSession, snapshot: Source, output: str, *, strict: bool = False
) -> DataFrame:
    """Save the snapshot's quintile edges. With ``strict``, fail on duplicate recency or spend edges."""
    edges = score_edges(
        rfm_metrics(prepare_customers(read_snapshot(spark, snapshot))), strict
    )
    Store(spark, output).save_notes(score_edges=edges)
    return build_edge_table(spark, edges)


def score_with_saved_edges(
    spark: SparkSession, snapshot: Source, store_location: str
) -> DataFrame:
    """Score a snapshot using the quintile edges that :func:`score_edges_job` saved at ``store_location``."""
    metrics = rfm_metrics(prepare_customers(read_snapshot(spark, snapshot)))
    return score_with_edges(
        metrics, Store(spark, store_location).note("score_edges")
    ).select(CUSTOMER_KEY, *METRIC_COLUMNS, *SCORE_COLUMNS, "segment")


def _validate_and_segment(snapshot: DataFrame, strict: bool) -> list:
    """Return the unparseable date counts and segmented customers. The steps run concurrently unless ``strict``."""
    steps = (
        partial(count_unreadable_dates, snapshot, strict),
        partial(segment_snapshot, snapshot),
    )
    return (
        [step() for step in steps]
        if strict
        else run_concurrently(snapshot.sparkSession, *steps)
    )


def _write_profile(release: Release, snapshot: DataFrame) -> None:
    """Write reports on shape, types, missing values, numeric statistics, channels and the top ten by spend and orders."""
    prepared_df = prepare_customers(snapshot)
    typed_df = infer_numeric_columns(snapshot)
    run_concurrently(
        snapshot.sparkSession,
        lambda: release.replace("report_columns", profile.profile_columns(typed_df)),
        lambda: release.replace("report_numeric", profile.profile_numeric(typed_df)),
        lambda: release.replace(
            "report_channels", profile.channel_summary(prepared_df)
        ),
        lambda: release.replace(
            "report_top_by_spend", profile.top_by_spend(prepared_df)
        ),
        lambda: release.replace(
            "report_top_by_orders", profile.top_by_orders(prepared_df)
        ),
    )


def _to_single_partition(summary: DataFrame) -> DataFrame:
    return summary.repartition(1).sortWithinPartitions("segment")


def _audit_export(name: str, written: DataFrame) -> DataFrame:
    key_counts = written.groupBy(written.columns[0]).count()
    return key_counts.agg(
        F.lit(name).alias("output_name"),
        F.zeroifnull(F.sum("count")).alias("n_rows"),
        F.count("*").alias("n_keys"),
    )
