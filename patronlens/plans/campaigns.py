"""Jobs that export customer key lists from a campaign plan, with one CSV subdirectory per campaign."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from patronlens.operators.campaigns import (
    campaign_audiences,
    campaign_lift,
    contact_lists,
    control_split,
)
from patronlens.operators.features import lifetime_features
from patronlens.operators.valuation import (
    aggregate_customer_cltv,
    with_cltv_predictions,
)
from patronlens.plans.registry import ModelSource, resolve_models
from patronlens.schema import CUSTOMER_KEY
from patronlens.session import run_concurrently
from patronlens.sources.scratch import materialize
from patronlens.sources.store import Release, Store
from patronlens.sources.tables import Source, read_campaigns, read_orders, read_snapshot


def campaign_audiences_job(
    spark: SparkSession, snapshot: Source, campaigns: Source, output: str
) -> DataFrame:
    """Export the full audience of every planned campaign as ``audiences``."""
    campaigns_df = read_campaigns(spark, campaigns)
    audiences_df = materialize(
        campaign_audiences(read_snapshot(spark, snapshot), campaigns_df)
    )
    with Store(spark, output).publish() as release:
        _export_key_lists(release, "audiences", audiences_df, campaigns_df)
    return audiences_df


def contact_lists_job(
    spark: SparkSession,
    snapshot: Source,
    campaigns: Source,
    models: ModelSource,
    output: str,
) -> DataFrame:
    """Export each audience's highest-CLTV members as ``contacts``, up to the campaign's budget."""
    snapshot_df = read_snapshot(spark, snapshot)
    campaigns_df = read_campaigns(spark, campaigns)
    audiences_df, features_df = run_concurrently(
        spark,
        partial(campaign_audiences, snapshot_df, campaigns_df),
        partial(lifetime_features, snapshot_df),
    )
    cltv_df = aggregate_customer_cltv(
        with_cltv_predictions(features_df, resolve_models(spark, models)), CUSTOMER_KEY
    )
    contacts_df = materialize(contact_lists(audiences_df, campaigns_df, cltv_df))
    with Store(spark, output).publish() as release:
        _export_key_lists(release, "contacts", contacts_df, campaigns_df)
    return contacts_df


def control_split_job(
    spark: SparkSession,
    snapshot: Source,
    campaigns: Source,
    output: str,
    *,
    seed: int = 0,
    control_percent: int = 10
) -> DataFrame:
    """Publish each audience member's experiment arm as ``assignment``, and export ``contacts`` without the control group."""
    campaigns_df = read_campaigns(spark, campaigns)
    arms_df = control_split(
        campaign_audiences(read_snapshot(spark, snapshot), campaigns_df),
        seed,
        control_percent,
    )
    with Store(spark, output).publish() as release:
        assignment_df = release.replace("assignment", arms_df)
        _export_key_lists(
            release, "contacts", assignment_df.filter("arm = 'contact'"), campaigns_df
        )
        release.notes.update(seed=seed, control_percent=control_percent)
    return assignment_df


def lift_job(
    spark: SparkSession, split: str, campaigns: Source, orders: Source, output: str
) -> DataFrame:
    """Publish each campaign's ``lift`` of contacts over controls, using the assignment stored at ``split`` at launch."""
    assignment_df = Store(spark, split).read("assignment")
    lift_df = campaign_lift(
        assignment_df, read_campaigns(spark, campaigns), read_orders(spark, orders)
    )
    with Store(spark, output).publish() as release:
        return release.replace("lift", lift_df)


def _export_key_lists(
    release: Release, name: str, members_df: DataFrame, campaigns_df: DataFrame
) -> None:
    campaign_ids = [
        row.campaign_id for row in campaigns_df.select("campaign_id").collect()
    ]
    release.export_lists(
        name,
        members_df.select("campaign_id", CUSTOMER_KEY),
        "campaign_id",
        campaign_ids,
    )
