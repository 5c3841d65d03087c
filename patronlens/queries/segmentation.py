"""RFM (recency, frequency, monetary) queries: metrics, scores, segments and predefined audiences."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronlens.operators import backtest, edges, insights, rfm
from patronlens.operators.audiences import DISCOUNT, NEW_BRAND
from patronlens.operators.prepare import prepare_customers
from patronlens.plans import segmentation
from patronlens.queries import inputs
from patronlens.schema import CHANNEL, CUSTOMER_KEY
from patronlens.session import run_concurrently
from patronlens.sources.scratch import new_scratch_location
from patronlens.sources.tables import read_table

_SCORED = (*rfm.METRIC_COLUMNS, *rfm.SCORE_COLUMNS, "segment")


def rfm_segmentation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot rows of paying customers, enriched with their RFM metrics, scores and segment."""
    return segmentation.segmentation_job(
        spark, inputs.snapshot(spark, data_dir), new_scratch_location(spark)
    )


def campaign_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four campaign analysis exports and return the record and distinct key counts of each."""
    return segmentation.campaign_export_job(
        spark, inputs.snapshot(spark, data_dir), new_scratch_location(spark)
    )


def rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary value for each paying customer."""
    return rfm.rfm_metrics(inputs.load_prepared_snapshot(spark, data_dir)).select(
        CUSTOMER_KEY, "analysis_date", *rfm.METRIC_COLUMNS
    )


def frequency_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank paying customers by order count, with and without tie-breaking."""
    return rfm.compute_frequency_ranks(
        rfm.rfm_metrics(inputs.load_prepared_snapshot(spark, data_dir))
    )


def rfm_score_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quintile bin edges of the three RFM metrics and flag duplicate edges."""
    return segmentation.score_edges_job(
        spark, inputs.snapshot(spark, data_dir), new_scratch_location(spark)
    )


def rfm_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's size and its mean recency, frequency and monetary value."""
    return segmentation.segment_summary_job(
        spark, inputs.snapshot(spark, data_dir), new_scratch_location(spark)
    )


def segments_by_rule_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer a segment under every configured rule set."""
    rules = read_table(spark, inputs.location(data_dir, "segment_rules"))
    return rfm.label_by_rule_sets(
        rfm.segment_snapshot(inputs.snapshot(spark, data_dir)), rules
    )


def audience_new_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select loyal, high-spending customers interested in the women's category."""
    return segmentation.audience_job(
        spark, inputs.snapshot(spark, data_dir), new_scratch_location(spark), NEW_BRAND
    )


def audience_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select lapsed and new customers interested in the men's or children's categories."""
    return segmentation.audience_job(
        spark, inputs.snapshot(spark, data_dir), new_scratch_location(spark), DISCOUNT
    )


def rfm_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM scores and segments within each shopping channel."""
    return rfm.segment_snapshot(inputs.snapshot(spark, data_dir), by=[CHANNEL]).select(
        CHANNEL, CUSTOMER_KEY, *_SCORED
    )


def rfm_with_saved_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the delivered customers using the bin edges saved from the main snapshot."""
    edges_path = new_scratch_location(spark)
    _, delivered_df = run_concurrently(
        spark,
        lambda: segmentation.score_edges_job(
            spark, inputs.snapshot(spark, data_dir), edges_path
        ),
        lambda: inputs.load_delivered_snapshot(spark, data_dir),
    )
    return segmentation.score_with_saved_edges(spark, delivered_df, edges_path)


def snapshot_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in the distribution of delivered customers across the main snapshot's quintiles."""
    baseline_df, delivered_df = run_concurrently(
        spark,
        lambda: rfm.rfm_metrics(inputs.load_prepared_snapshot(spark, data_dir)),
        lambda: rfm.rfm_metrics(
            prepare_customers(inputs.load_delivered_snapshot(spark, data_dir))
        ),
    )
    return edges.drift(baseline_df, delivered_df, edges.score_edges(baseline_df))


def rfm_from_order_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM scores and segments directly from a warehouse order table with custom column names."""
    orders = read_table(
        spark,
        inputs.location(data_dir, "orders"),
        ["o_custkey", "o_orderdate", "o_totalprice"],
    )
    metrics = rfm.rfm_metrics(
        orders,
        key="o_custkey",
        last_order="o_orderdate",
        orders=F.lit(1.0),
        spend="o_totalprice",
    )
    customers = rfm.score_customers(metrics, key="o_custkey")
    return customers.withColumn("frequency", F.col("frequency").cast("long")).select(
        "o_custkey", *_SCORED
    )


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM scores and segments using approximate quintiles."""
    return rfm.approx_score_customers(
        rfm.rfm_metrics(inputs.load_prepared_snapshot(spark, data_dir))
    ).select(CUSTOMER_KEY, *_SCORED)


def value_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of total spend from the top 1%, 2%, ... of customers."""
    return insights.value_concentration(
        rfm.rfm_metrics(inputs.load_prepared_snapshot(spark, data_dir))
    )


def segment_category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each segment's interest in each category with that of the overall customer base."""
    snapshot = inputs.snapshot(spark, data_dir)
    return insights.category_affinity(rfm.segment_snapshot(snapshot), snapshot)


def segment_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each segment's actual purchases in the twelve weeks after the snapshot."""
    customers = rfm.segment_snapshot(inputs.snapshot(spark, data_dir))
    return backtest.segment_backtest(customers, inputs.orders(spark, data_dir))
