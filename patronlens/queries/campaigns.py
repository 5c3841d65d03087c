"""Campaign queries: audiences, contact lists and results."""

from pyspark.sql import DataFrame, SparkSession

from patronlens.operators import campaigns
from patronlens.plans.campaigns import (
    campaign_audiences_job,
    contact_lists_job,
    control_split_job,
    lift_job,
)
from patronlens.queries import inputs
from patronlens.sources.scratch import new_scratch_location


def campaign_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers who match each planned campaign's targeting criteria."""
    snapshot = inputs.snapshot(spark, data_dir)
    campaign_plan = inputs.campaigns(spark, data_dir)
    return campaign_audiences_job(
        spark, snapshot, campaign_plan, new_scratch_location(spark)
    )


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of campaigns whose audiences overlap."""
    snapshot = inputs.snapshot(spark, data_dir)
    campaign_plan = inputs.campaigns(spark, data_dir)
    return campaigns.audience_overlap(
        campaigns.campaign_audiences(snapshot, campaign_plan), campaign_plan
    )


def campaign_contact_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-CLTV customers within each campaign's contact budget."""
    snapshot = inputs.snapshot(spark, data_dir)
    campaign_plan = inputs.campaigns(spark, data_dir)
    return contact_lists_job(
        spark, snapshot, campaign_plan, inputs.SAVED_MODELS, new_scratch_location(spark)
    )


def campaign_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the orders placed by each campaign's audience during the campaign period."""
    snapshot = inputs.snapshot(spark, data_dir)
    campaign_plan = inputs.campaigns(spark, data_dir)
    audiences = campaigns.campaign_audiences(snapshot, campaign_plan)
    return campaigns.campaign_results(
        audiences, campaign_plan, inputs.orders(spark, data_dir)
    )


def audience_control_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every audience with a random 10% of each segment held out as the control group."""
    snapshot = inputs.snapshot(spark, data_dir)
    campaign_plan = inputs.campaigns(spark, data_dir)
    return control_split_job(
        spark, snapshot, campaign_plan, new_scratch_location(spark)
    )


def campaign_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchase lift of each campaign's treatment group over its control group."""
    snapshot = inputs.snapshot(spark, data_dir)
    campaign_plan = inputs.campaigns(spark, data_dir)
    split_location = new_scratch_location(spark)
    control_split_job(spark, snapshot, campaign_plan, split_location)
    return lift_job(
        spark,
        split_location,
        campaign_plan,
        inputs.orders(spark, data_dir),
        new_scratch_location(spark),
    )
