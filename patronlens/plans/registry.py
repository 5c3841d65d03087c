"""Model registry: numbered versions, each recording the feature type and feature parameters used for fitting.

The purchase and spend models may be fitted in separate runs. A model's active version is the latest that contains it.
"""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from patronlens.errors import StoreError
from patronlens.models.forecast import Models
from patronlens.models.purchase import PurchaseModel
from patronlens.models.search import FitResult
from patronlens.models.spend import SpendModel
from patronlens.operators.features import FeatureParams
from patronlens.operators.outliers import Fence
from patronlens.sources.store import Release, Store

MODEL_NAMES = {PurchaseModel: "purchase", SpendModel: "spend"}

# Definition of ``frequency`` in snapshot and order log features. A model is only valid for the one it was fitted to.
ALL_ORDERS = "all orders"
REPEAT_DAYS = "repeat purchase days"

# In-memory models, or the store location where a job saved them.
type ModelSource = Models | str


def save_version(
    release: Release,
    fits: Sequence[FitResult],
    feature_params: FeatureParams | None = None,
) -> None:
    """Register a new version, which becomes active. Only models fitted to a snapshot have ``feature_params``."""
    entry = {
        MODEL_NAMES[type(fit.model)]: {**fit._asdict(), "model": fit.model._asdict()}
        for fit in fits
    }
    entry["frequency_counts"] = ALL_ORDERS if feature_params else REPEAT_DAYS
    if feature_params:
        entry["fences"] = {
            name: fence._asdict() for name, fence in feature_params.fences.items()
        }
        entry["analysis_date"] = feature_params.analysis_date
    release.notes.setdefault("model_versions", []).append(entry)


def load_fit(
    store: Store,
    family: type[PurchaseModel] | type[SpendModel],
    version: int | None = None,
) -> FitResult:
    """Load a model and its fit statistics. ``version`` is 1-based and defaults to the active version."""
    saved_fit = _get_version_entry(store, MODEL_NAMES[family], version)[
        MODEL_NAMES[family]
    ]
    return FitResult(**{**saved_fit, "model": family(**saved_fit["model"])})


def load_model[Model](
    store: Store, family: type[Model], counting: str, version: int | None = None
) -> Model:
    """Load a model, raising ``StoreError`` if it was fitted with a frequency definition other than ``counting``."""
    entry = _get_version_entry(store, MODEL_NAMES[family], version)
    frequency_definition = entry.get(
        "frequency_counts", ALL_ORDERS if "fences" in entry else REPEAT_DAYS
    )
    if frequency_definition != counting:
        raise StoreError(
            f"the {MODEL_NAMES[family]} model at {store.location} counts {frequency_definition}, not {counting}"
        )
    return load_fit(store, family, version).model


def load_models(
    store: Store, version: int | None = None, counting: str = ALL_ORDERS
) -> Models:
    return Models(
        *(load_model(store, family, counting, version) for family in MODEL_NAMES)
    )


def resolve_models(
    spark: SparkSession, models: ModelSource, counting: str = ALL_ORDERS
) -> Models:
    return (
        load_models(Store(spark, models), counting=counting)
        if isinstance(models, str)
        else models
    )


def load_basis(store: Store, version: int | None = None) -> FeatureParams:
    entry = _get_version_entry(store, "fences", version)
    return FeatureParams(
        {name: Fence(**fence) for name, fence in entry["fences"].items()},
        entry["analysis_date"],
    )


def list_versions_with(store: Store, name: str) -> list[int]:
    """Return the version numbers that contain ``name`` (a model name or ``fences``), oldest first."""
    return [
        number
        for number, entry in enumerate(store.notes.get("model_versions", ()), start=1)
        if name in entry
    ]


def _get_version_entry(store: Store, name: str, version: int | None) -> dict:
    matching_versions = [
        number
        for number in list_versions_with(store, name)
        if version in (None, number)
    ]
    if not matching_versions:
        version_label = f"model version {version}" if version else "any model version"
        raise StoreError(f"{store.location} has no {name} in {version_label}")
    return store.note("model_versions")[matching_versions[-1] - 1]
