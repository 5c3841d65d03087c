"""Streaming upserts and CLTV scoring from the customer change feed."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from patronlens.functions.dates import add_days
from patronlens.operators.changes import build_change_records, latest_records
from patronlens.operators.features import compute_features_as_of, find_unusable_rows
from patronlens.operators.outliers import Fence
from patronlens.operators.prepare import ANALYSIS_LAG_DAYS, convert_date_columns
from patronlens.operators.valuation import with_cltv_predictions
from patronlens.plans.registry import ModelSource, load_basis, resolve_models
from patronlens.schema import CHANGE_SCHEMA, DATE_COLUMNS, CUSTOMER_KEY
from patronlens.session import run_concurrently
from patronlens.sources.store import MergedTable, Release, Store
from patronlens.sources.tables import Source
from patronlens.streaming.runner import deduplicate_batch, read_stream, publish_batches

LATEST_RECORDS = MergedTable("latest_records", latest_records)


def start_upserts(
    spark: SparkSession, changes: Source, output: str, *, every: str | None = None
) -> StreamingQuery:
    """Upsert changes into ``latest_records``. Deletes are kept as tombstones, so an older change cannot undo them.

    The latest record by event time wins regardless of arrival order, so upserts are idempotent and need no state.
    """

    def write_batch(release: Release, batch_df: DataFrame) -> None:
        LATEST_RECORDS.update(
            release, convert_date_columns(latest_records(batch_df), DATE_COLUMNS)
        )

    return publish_batches(
        "upserts",
        build_change_records(read_stream(spark, changes, CHANGE_SCHEMA)),
        output,
        write_batch,
        every,
    )


def start_scoring(
    spark: SparkSession,
    changes: Source,
    models: ModelSource,
    output: str,
    *,
    fences: Mapping[str, Fence] | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Score each upsert as of its change time and append it to ``values``; invalid records go to ``set_aside``.

    Outliers are capped to ``fences``, which default to those saved with the models.
    """
    fences = fences or load_basis(Store(spark, models)).fences
    models = resolve_models(spark, models)
    analysis_date = add_days(F.col("changed_at"), ANALYSIS_LAG_DAYS)

    def write_batch(release: Release, batch_df: DataFrame) -> None:
        records = deduplicate_batch(release, batch_df, "change_id", "changed_at")
        predictions = with_cltv_predictions(
            compute_features_as_of(records, fences, analysis_date, carry=["change_id"]),
            models,
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: release.append("values", predictions),
            lambda: release.append("set_aside", find_unusable_rows(records)),
        )

    upserts = read_stream(spark, changes, CHANGE_SCHEMA).filter(
        f"change_type = 'upsert' and {CUSTOMER_KEY} is not null"
    )
    return publish_batches("scoring", upserts, output, write_batch, every)
