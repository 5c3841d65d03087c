"""Jobs that score new data with previously saved models and parameters, without refitting."""

from pyspark.sql import DataFrame, SparkSession

from patronlens.models.forecast import Horizon
from patronlens.models.purchase import PurchaseModel
from patronlens.operators.clustering import ClusteringModel, with_nearest_clusters
from patronlens.operators.deliveries import select_accepted_rows, refused_lines
from patronlens.operators.edges import score_with_edges
from patronlens.operators.features import (
    FeatureParams,
    lifetime_features,
    compute_repeat_purchase_features,
)
from patronlens.operators.prepare import analysis_date, prepare_customers
from patronlens.operators.propensity import (
    PropensityModel,
    build_propensity_features,
    compute_metrics_and_features,
    with_propensity,
)
from patronlens.operators.rfm import rfm_metrics, filter_segmented
from patronlens.operators.valuation import (
    FORECAST_WEEKS,
    aggregate_customer_cltv,
    with_purchase_forecasts,
    with_tiers,
    with_cltv_predictions,
)
from patronlens.plans.loading import materialize_classified_lines
from patronlens.plans.registry import (
    ALL_ORDERS,
    REPEAT_DAYS,
    ModelSource,
    load_basis,
    load_model,
    load_models,
    resolve_models,
)
from patronlens.plans.segmentation import score_with_saved_edges
from patronlens.plans.valuation import ValuationTables, export_valuation
from patronlens.schema import CUSTOMER_KEY
from patronlens.sources.lines import read_delivery
from patronlens.sources.scratch import materialize
from patronlens.sources.store import Store
from patronlens.sources.tables import Source, read_orders, read_snapshot


def delivery_scoring_job(
    spark: SparkSession, delivery: Source, saved: str, output: str
) -> DataFrame:
    """Score a CSV delivery without refitting and export segment, CLTV, cluster and propensity as ``scored_customers``.

    ``saved`` holds the outlier fences, quintile edges and models from ``learning_job``. If any is missing or was fitted
    to an order log, the job fails before reading the delivery. Rejected lines are published as ``quarantine``.
    """
    model_store = Store(spark, saved)
    models = load_models(model_store)
    fences = load_basis(model_store).fences
    edges = model_store.note("score_edges")
    clustering_model = ClusteringModel(**model_store.note("clustering"))
    propensity_model = PropensityModel(**model_store.note("propensity_model"))

    classified_lines = materialize_classified_lines(read_delivery(spark, delivery))
    accepted_rows = select_accepted_rows(classified_lines)
    customers = with_nearest_clusters(
        score_with_edges(compute_metrics_and_features(accepted_rows), edges),
        clustering_model,
    )
    predictions = with_cltv_predictions(
        lifetime_features(
            accepted_rows, FeatureParams(fences, analysis_date(accepted_rows))
        ),
        models,
    )
    scored = materialize(
        with_propensity(customers, propensity_model)
        .join(aggregate_customer_cltv(predictions, CUSTOMER_KEY), CUSTOMER_KEY, "left")
        .select(
            CUSTOMER_KEY, "segment", "n_valued_rows", "cltv", "cluster_no", "propensity"
        )
        .fillna(0, "n_valued_rows")
    )
    with Store(spark, output).publish() as release:
        release.replace("quarantine", refused_lines(classified_lines))
        release.export("scored_customers", scored)
    return scored


def edge_scoring_job(
    spark: SparkSession, snapshot: Source, saved: str, output: str
) -> DataFrame:
    """Publish RFM ``scores`` and segments using saved quintile edges, so results are comparable across runs."""
    return _publish_table(
        output, "scores", score_with_saved_edges(spark, snapshot, saved)
    )


def cluster_scoring_job(
    spark: SparkSession, snapshot: Source, saved: str, output: str
) -> DataFrame:
    """Publish ``clusters``: each customer's nearest cluster in a saved model and the distance to its centroid."""
    model = ClusteringModel(**Store(spark, saved).note("clustering"))
    customers = filter_segmented(
        rfm_metrics(prepare_customers(read_snapshot(spark, snapshot)))
    )
    assignments = with_nearest_clusters(customers, model)
    return _publish_table(
        output, "clusters", assignments.select(CUSTOMER_KEY, "cluster_no", "distance")
    )


def propensity_scoring_job(
    spark: SparkSession, snapshot: Source, saved: str, output: str
) -> DataFrame:
    """Publish ``propensities``: each customer's near-term purchase probability, predicted by a saved model."""
    model = PropensityModel(**Store(spark, saved).note("propensity_model"))
    scored = with_propensity(
        build_propensity_features(read_snapshot(spark, snapshot)), model
    )
    return _publish_table(
        output, "propensities", scored.select(CUSTOMER_KEY, "propensity")
    )


def forecast_job(
    spark: SparkSession, snapshot: Source, models: str, output: str
) -> DataFrame:
    """Publish ``forecasts`` of each repeat buyer's orders. Requires only a purchase model fitted to a snapshot."""
    model = load_model(Store(spark, models), PurchaseModel, ALL_ORDERS)
    return _publish_table(
        output,
        "forecasts",
        _forecast_purchases(lifetime_features(read_snapshot(spark, snapshot)), model),
    )


def order_reforecast_job(
    spark: SparkSession, orders: Source, models: str, output: str
) -> DataFrame:
    """Publish ``forecasts`` of every buyer's orders. Requires only a purchase model fitted to an order log."""
    model = load_model(Store(spark, models), PurchaseModel, REPEAT_DAYS)
    return _publish_table(
        output,
        "forecasts",
        _forecast_purchases(
            compute_repeat_purchase_features(read_orders(spark, orders)), model
        ),
    )


def order_revaluation_job(
    spark: SparkSession,
    orders: Source,
    models: ModelSource,
    output: str,
    *,
    months: int = 6
) -> ValuationTables:
    """Export every buyer's ``cltv`` and the ``cltv_summary`` using models fitted to an order log."""
    fitted_models = resolve_models(spark, models, REPEAT_DAYS)
    predictions = with_cltv_predictions(
        compute_repeat_purchase_features(read_orders(spark, orders)),
        fitted_models,
        Horizon(months),
    )
    with Store(spark, output).publish() as release:
        return export_valuation(release, with_tiers(predictions))


def _forecast_purchases(features: DataFrame, model: PurchaseModel) -> DataFrame:
    return with_purchase_forecasts(features, model).select(
        "customer_id", "frequency", "p_alive", *FORECAST_WEEKS
    )


def _publish_table(output: str, name: str, df: DataFrame) -> DataFrame:
    with Store(df.sparkSession, output).publish() as release:
        return release.replace(name, df)
