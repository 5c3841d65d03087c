"""Jobs that predict customer lifetime value (CLTV) and export the results."""

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronlens.models.fitting import PURCHASE_OBJECTIVE, SPEND_OBJECTIVE, fit_models
from patronlens.models.forecast import Horizon, Models
from patronlens.operators.features import (
    lifetime_features,
    compute_repeat_purchase_features,
    find_unusable_rows,
)
from patronlens.operators.insights import ACTION_LISTS, build_tier_action_lists
from patronlens.operators.quality import require_strict_quality
from patronlens.operators.valuation import (
    fit_and_value,
    summarize_tiers,
    with_tiers,
    with_cltv_predictions,
)
from patronlens.plans.registry import ModelSource, resolve_models, save_version
from patronlens.schema import CHANNEL
from patronlens.session import run_concurrently
from patronlens.sources.scratch import materialize
from patronlens.sources.store import Release, Store
from patronlens.sources.tables import Source, read_orders, read_snapshot

log = logging.getLogger(__name__)


class ValuationTables(NamedTuple):
    """Customer rows with CLTV and tier, and their summary by tier."""

    customers: DataFrame
    summary: DataFrame


def valuation_job(
    spark: SparkSession,
    snapshot: Source,
    output: str,
    *,
    months: int = 6,
    strict: bool = False
) -> ValuationTables:
    """Cap outliers, fit both models, and export every repeat buyer's ``cltv`` and the ``cltv_summary``.

    Rows that the models cannot use are quarantined in ``set_aside``; with ``strict``, a missing order count or an
    unparseable date fails the job. The outlier fences and models are saved for :func:`revaluation_job`.
    """
    snapshot_df = read_snapshot(spark, snapshot)
    with Store(spark, output).publish() as release:
        steps = (
            partial(set_aside, release, snapshot_df, strict),
            partial(fit_and_value, snapshot_df, Horizon(months)),
        )
        _, valuation = (
            [step() for step in steps] if strict else run_concurrently(spark, *steps)
        )
        save_version(release, valuation.fits, valuation.basis)
        return export_valuation(release, with_tiers(valuation.valued))


def revaluation_job(
    spark: SparkSession,
    snapshot: Source,
    models: ModelSource,
    output: str,
    *,
    months: int = 6
) -> ValuationTables:
    """Export ``cltv`` and ``cltv_summary`` using saved models. Intended for daily runs between refits."""
    snapshot_df = read_snapshot(spark, snapshot)
    fitted_models = resolve_models(spark, models)
    with Store(spark, output).publish() as release:
        _, features = run_concurrently(
            spark,
            partial(set_aside, release, snapshot_df),
            partial(lifetime_features, snapshot_df),
        )
        return export_valuation(
            release,
            with_tiers(with_cltv_predictions(features, fitted_models, Horizon(months))),
        )


def order_valuation_job(
    spark: SparkSession, orders: Source, output: str, *, months: int = 6
) -> ValuationTables:
    """Fit both models to an order log, and export every buyer's ``cltv`` and the ``cltv_summary``.

    Predictions for one-time buyers use the population mean order value. The spend model is fitted without
    regularization here, because the default penalizer shrinks q below 1, where that mean is undefined.
    """
    features = materialize(compute_repeat_purchase_features(read_orders(spark, orders)))
    [purchase_fit], [spend_fit] = run_concurrently(
        spark,
        lambda: fit_models(features, [PURCHASE_OBJECTIVE]),
        lambda: fit_models(
            features.filter("frequency > 0"), [SPEND_OBJECTIVE._replace(penalizer=0)]
        ),
    )
    predictions = with_cltv_predictions(
        features, Models(purchase_fit.model, spend_fit.model), Horizon(months)
    )
    with Store(spark, output).publish() as release:
        save_version(release, [purchase_fit, spend_fit])
        return export_valuation(release, with_tiers(predictions))


def features_job(
    spark: SparkSession, snapshot: Source, output: str, *, strict: bool = False
) -> DataFrame:
    """Return the model features and quarantine unusable rows in ``set_aside``."""
    snapshot_df = read_snapshot(spark, snapshot)
    with Store(spark, output).publish() as release:
        return run_concurrently(
            spark,
            partial(set_aside, release, snapshot_df, strict),
            partial(lifetime_features, snapshot_df),
        )[1]


def action_lists_job(
    spark: SparkSession, snapshot: Source, models: ModelSource, output: str
) -> DataFrame:
    """Export the top tier's customers as ``vip`` and the bottom tier's as ``reactivation``."""
    features = lifetime_features(read_snapshot(spark, snapshot), carry=[CHANNEL])
    predictions = with_cltv_predictions(features, resolve_models(spark, models)).select(
        "customer_id", CHANNEL, "cltv"
    )
    action_lists = materialize(build_tier_action_lists(with_tiers(predictions)))
    with Store(spark, output).publish() as release:
        release.export_all(
            **{
                name: action_lists.filter(F.col("list_name") == name)
                for name in ACTION_LISTS.values()
            }
        )
    return action_lists


def set_aside(release: Release, snapshot: DataFrame, strict: bool = False) -> None:
    """Quarantine rows with missing numeric values or invalid dates, and record the row count for each reason."""
    counts_by_reason = dict(
        release.replace("set_aside", find_unusable_rows(snapshot))
        .groupBy("reason")
        .count()
        .collect()
    )
    release.notes["set_aside"] = counts_by_reason
    log.info("rows set aside: %s", counts_by_reason)
    if strict:
        require_strict_quality(counts_by_reason)


def export_valuation(release: Release, tiered: DataFrame) -> ValuationTables:
    tables = ValuationTables(tiered, summarize_tiers(tiered))
    release.export_all(cltv=tables.customers, cltv_summary=tables.summary)
    return tables
