"""End-to-end pipeline from delivered CSV files to published segments, audiences and lifetime values."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from patronlens.models.forecast import Horizon
from patronlens.operators.audiences import DEFAULT_AUDIENCES, segment_with_membership
from patronlens.operators.deliveries import select_accepted_rows, refused_lines
from patronlens.operators.rfm import METRIC_COLUMNS
from patronlens.operators.valuation import (
    aggregate_customer_cltv,
    fit_and_value,
    summarize_tiers,
    with_tiers,
)
from patronlens.plans.loading import materialize_classified_lines
from patronlens.plans.registry import save_version
from patronlens.plans.segmentation import build_segmentation_exports
from patronlens.plans.valuation import set_aside
from patronlens.schema import CUSTOMER_KEY
from patronlens.session import run_concurrently
from patronlens.sources.lines import fingerprint, read_delivery
from patronlens.sources.store import Release, Store

log = logging.getLogger(__name__)


def refresh_job(
    spark: SparkSession, delivery: str, output: str, *, months: int = 6
) -> DataFrame:
    """Load a delivery, compute segments and CLTV, and export six tables; return one row per customer.

    The intermediate stages publish to ``load``, ``segments`` and ``values`` under ``output``. Each stage
    records a fingerprint of its input, so a restart skips completed stages unless that input has
    changed. The previous exports stay current until all the new ones are complete.
    """
    input_fingerprint = fingerprint(spark, delivery)
    run_fingerprint = f"{input_fingerprint}, {months} months"

    def run_stage(
        location: str, stage_fingerprint: str, write_outputs: Callable[[Release], None]
    ) -> Store:
        store = Store(spark, location)
        if store.notes.get("run_on") == stage_fingerprint:
            log.info("%s is up to date", location)
            return store
        with store.publish() as release:
            write_outputs(release)
            release.notes["run_on"] = stage_fingerprint
        return store

    snapshot = run_stage(
        f"{output}/load", input_fingerprint, partial(_load_delivery, spark, delivery)
    ).read("snapshot")
    customers, tiered = run_concurrently(
        spark,
        lambda: run_stage(
            f"{output}/segments", input_fingerprint, partial(_write_segments, snapshot)
        ).read("customers"),
        lambda: run_stage(
            f"{output}/values", run_fingerprint, partial(_value, snapshot, months)
        ).read("cltv"),
    )
    run_stage(
        output, run_fingerprint, partial(_export_results, snapshot, customers, tiered)
    )

    customer_cltv = aggregate_customer_cltv(tiered, CUSTOMER_KEY)
    membership_columns = [f"in_{audience.name}" for audience in DEFAULT_AUDIENCES]
    overview = customers.select(
        CUSTOMER_KEY, *METRIC_COLUMNS, "segment", *membership_columns
    ).join(customer_cltv, CUSTOMER_KEY, "left")
    return overview.fillna(0, "n_valued_rows")


def _load_delivery(spark: SparkSession, delivery: str, release: Release) -> None:
    classified_lines = materialize_classified_lines(read_delivery(spark, delivery))
    run_concurrently(
        spark,
        lambda: release.replace("snapshot", select_accepted_rows(classified_lines)),
        lambda: release.replace("quarantine", refused_lines(classified_lines)),
    )


def _write_segments(snapshot: DataFrame, release: Release) -> None:
    release.replace("customers", segment_with_membership(snapshot))


def _value(snapshot: DataFrame, months: int, release: Release) -> None:
    _, valuation = run_concurrently(
        snapshot.sparkSession,
        partial(set_aside, release, snapshot),
        partial(fit_and_value, snapshot, Horizon(months)),
    )
    save_version(release, valuation.fits, valuation.basis)
    release.replace("cltv", with_tiers(valuation.valued))


def _export_results(
    snapshot: DataFrame, customers: DataFrame, tiered: DataFrame, release: Release
) -> None:
    release.export_all(
        **build_segmentation_exports(customers, snapshot),
        cltv=tiered,
        cltv_summary=summarize_tiers(tiered),
    )
