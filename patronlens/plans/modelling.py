"""Jobs that fit models and save them for later scoring."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronlens.errors import StoreError
from patronlens.models.fitting import (
    MAX_PASSES,
    PURCHASE_OBJECTIVE,
    STANDARD_OBJECTIVES,
    fit_models,
)
from patronlens.models.grouped import fit_each_group
from patronlens.models.search import FitResult, Objective
from patronlens.operators import propensity
from patronlens.operators.clustering import ClusteringModel, fit_clusters, with_clusters
from patronlens.operators.edges import ScoreEdges, score_edges
from patronlens.operators.features import (
    FEATURES,
    compute_feature_params,
    lifetime_features,
    compute_repeat_purchase_features,
)
from patronlens.operators.joins import join_stored_lookup
from patronlens.operators.rfm import METRIC_COLUMNS, segment_snapshot, filter_segmented
from patronlens.operators.valuation import (
    FORECAST_WEEKS,
    fit_and_value,
    with_purchase_forecasts,
)
from patronlens.plans.registry import (
    MODEL_NAMES,
    load_fit,
    save_version,
    list_versions_with,
)
from patronlens.schema import CHANNEL, CUSTOMER_KEY
from patronlens.session import run_concurrently
from patronlens.sources.scratch import materialize, materialize_with_metrics
from patronlens.sources.store import Store
from patronlens.sources.tables import (
    Source,
    create_local_dataframe,
    read_orders,
    read_snapshot,
)

log = logging.getLogger(__name__)


def fit_job(
    spark: SparkSession,
    snapshot: Source,
    output: str,
    *,
    objectives: Sequence[Objective] = STANDARD_OBJECTIVES,
    max_passes: int = MAX_PASSES,
) -> list[FitResult]:
    """Fit the models to the snapshot's repeat buyers and save them as a new version.

    Progress is checkpointed before every pass, so an interrupted fit resumes when rerun on the same input. A fit
    that does not converge raises an error and saves no version, so the previous version stays active.
    """
    store = Store(spark, output)
    snapshot_df = read_snapshot(spark, snapshot)
    feature_params = compute_feature_params(snapshot_df)
    features, metrics = materialize_with_metrics(
        lifetime_features(snapshot_df, feature_params).select(*FEATURES),
        n=F.count("*"),
        digest=F.bit_xor(F.xxhash64(*FEATURES)),
    )
    checkpoint_key = f"{metrics['n']}:{metrics['digest']}:{[(MODEL_NAMES[family], penalizer) for family, penalizer in objectives]}"
    checkpoint = store.notes.get("fit_progress", {})
    fits = fit_models(
        features,
        objectives,
        max_passes=max_passes,
        resume_from=(
            checkpoint["starts"] if checkpoint.get("task") == checkpoint_key else None
        ),
        on_progress=lambda start_points: store.save_notes(
            fit_progress={"task": checkpoint_key, "starts": start_points}
        ),
    )
    with store.publish() as release:
        save_version(release, fits, feature_params)
        del release.notes["fit_progress"]
    return fits


def compare_model_parameters(spark: SparkSession, models: str) -> DataFrame:
    """Compare each model's parameters between its active and previous versions."""
    store = Store(spark, models)
    rows = []
    for family, model_name in MODEL_NAMES.items():
        latest_versions = list_versions_with(store, model_name)[-2:]
        if len(latest_versions) < 2:
            raise StoreError(
                f"{models} has no two versions of the {model_name} model to compare"
            )
        old_fit, new_fit = (
            load_fit(store, family, version) for version in latest_versions
        )
        rows += [
            (name, model_name, old_value, new_value, old_fit.n_rows, new_fit.n_rows)
            for name, old_value, new_value in zip(
                family._fields, old_fit.model, new_fit.model
            )
        ]
    schema = "param_name string, model_name string, old_value double, new_value double, old_rows long, new_rows long"
    return create_local_dataframe(spark, rows, schema)


def channel_models_job(
    spark: SparkSession,
    snapshot: Source,
    output: str,
    *,
    min_rows: int = 100,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """Fit both models separately for each shopping channel and publish the parameters as ``channel_models``.

    ``status`` is ``fitted``, ``too_small`` or ``not_converged``; a model that was not fitted has null parameters.
    """
    features = lifetime_features(read_snapshot(spark, snapshot), carry=[CHANNEL])
    features = materialize(features.filter(F.isnotnull(CHANNEL)).drop("customer_id"))
    has_min_rows = F.col("n_rows") >= min_rows
    channel_counts = features.groupBy(CHANNEL).agg(F.count("*").alias("n_rows"))
    channel_counts, metrics = materialize_with_metrics(
        channel_counts, n_large=F.count_if(has_min_rows)
    )
    eligible_features = join_stored_lookup(
        features, channel_counts.filter(has_min_rows), [CHANNEL], "semi"
    )
    fitted_params = fit_each_group(
        eligible_features, CHANNEL, STANDARD_OBJECTIVES, metrics["n_large"], max_passes
    )
    status = (
        F.when(F.col("n_rows") < min_rows, "too_small")
        .when(F.isnull("r") | F.isnull("p"), "not_converged")
        .otherwise("fitted")
    )
    channel_models = channel_counts.join(fitted_params, CHANNEL, "left").withColumn(
        "status", status
    )
    with Store(spark, output).publish() as release:
        channel_models = release.replace("channel_models", channel_models)
        release.notes["channel_status"] = dict(
            channel_models.groupBy("status").count().collect()
        )
    log.info("channels by status: %s", release.notes["channel_status"])
    return channel_models


def order_forecast_job(spark: SparkSession, orders: Source, output: str) -> DataFrame:
    """Fit the purchase model to an order log, save it, and forecast orders for all buyers, including one-time buyers."""
    features = materialize(compute_repeat_purchase_features(read_orders(spark, orders)))
    fits = fit_models(features, [PURCHASE_OBJECTIVE])
    with Store(spark, output).publish() as release:
        save_version(release, fits)
    forecasts = with_purchase_forecasts(features, fits[0].model)
    return forecasts.select("customer_id", "frequency", "p_alive", *FORECAST_WEEKS)


def clustering_job(
    spark: SparkSession, snapshot: Source, output: str, *, clusters: int = 10
) -> DataFrame:
    """Fit customer clusters, save the scaling and centroids in the ``clustering`` note, and return the assignments."""
    customers = filter_segmented(segment_snapshot(read_snapshot(spark, snapshot)))
    customers = materialize(customers.select(CUSTOMER_KEY, "segment", *METRIC_COLUMNS))
    model = fit_clusters(customers, clusters)
    Store(spark, output).save_notes(clustering=model._asdict())
    return with_clusters(customers, model).select(
        CUSTOMER_KEY, "segment", "cluster_no", "distance"
    )


def propensity_job(
    spark: SparkSession,
    snapshot: Source,
    orders: Source,
    output: str,
    *,
    weeks: int = 12,
) -> DataFrame:
    """Model each customer's probability of buying within ``weeks``; save the model and its holdout metrics as notes."""
    features = propensity.build_propensity_features(read_snapshot(spark, snapshot))
    labelled = materialize(
        propensity.with_labels(features, read_orders(spark, orders), weeks)
    )
    model = propensity.fit_propensity(labelled)
    scored = propensity.with_propensity(labelled, model)
    holdout_metrics = propensity.evaluate_holdout(scored)
    Store(spark, output).save_notes(
        propensity_model=model._asdict(), propensity_quality=holdout_metrics
    )
    log.info("quality on held-out customers: %s", holdout_metrics)
    return scored.select(CUSTOMER_KEY, "is_holdout", "bought", "propensity")


def learning_job(
    spark: SparkSession, snapshot: Source, orders: Source, output: str
) -> None:
    """Fit and publish together the outlier fences, quintile edges, clusters and three models used to score a delivery."""
    snapshot_df = read_snapshot(spark, snapshot)

    def fit_edges_and_clusters() -> tuple[ScoreEdges, ClusteringModel]:
        customers = materialize(
            segment_snapshot(snapshot_df).select("segment", *METRIC_COLUMNS)
        )
        return score_edges(customers), fit_clusters(filter_segmented(customers))

    def fit_propensity_model() -> propensity.PropensityModel:
        labelled = propensity.with_labels(
            propensity.build_propensity_features(snapshot_df),
            read_orders(spark, orders),
        )
        return propensity.fit_propensity(materialize(labelled))

    valuation, (edges, clustering_model), propensity_model = run_concurrently(
        spark,
        lambda: fit_and_value(snapshot_df),
        fit_edges_and_clusters,
        fit_propensity_model,
    )
    with Store(spark, output).publish() as release:
        save_version(release, valuation.fits, valuation.basis)
        release.notes.update(
            score_edges=edges,
            clustering=clustering_model._asdict(),
            propensity_model=propensity_model._asdict(),
        )
