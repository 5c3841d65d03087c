"""Reports that break down segments by customer value, category and cohort."""

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronlens.functions.amounts import sum_amounts
from patronlens.functions.categories import category_tags
from patronlens.functions.dates import month_start
from patronlens.functions.expressions import nested_literal
from patronlens.models.forecast import (
    Horizon,
    Models,
    alive_probability,
    expected_order_value,
    purchases_if_alive,
)
from patronlens.operators.history import NO_SEGMENT
from patronlens.operators.joins import join_lookup
from patronlens.operators.ranking import (
    compute_order_statistics,
    with_boundary_count_below,
)
from patronlens.operators.rfm import filter_segmented
from patronlens.operators.valuation import TIERS, aggregate_customer_cltv
from patronlens.schema import CATEGORIES, CHANNEL, FIRST_ORDER, CUSTOMER_KEY
from patronlens.sources.tables import create_local_dataframe

ACTION_LISTS = {TIERS[-1]: "vip", TIERS[0]: "reactivation"}


def build_tier_action_lists(tiered_df: DataFrame) -> DataFrame:
    """List top-tier customers for the loyalty programme and bottom-tier ones for reactivation, with their channel.

    Each customer is deduplicated to their highest-CLTV row, so nobody appears on both lists.
    """
    sort_key = F.struct(
        F.negative("cltv"), F.isnull(CHANNEL), CHANNEL, "cltv", "cltv_segment"
    )
    top_rows_df = (
        tiered_df.dropna(subset=["customer_id", "cltv"])
        .groupBy("customer_id")
        .agg(F.min(sort_key).alias("row"))
    )
    list_name = F.try_element_at(
        nested_literal(ACTION_LISTS, "map<string, string>"), "row.cltv_segment"
    )
    assignments_df = top_rows_df.select(
        "customer_id", list_name.alias("list_name"), f"row.{CHANNEL}", "row.cltv"
    )
    return assignments_df.filter("list_name is not null")


def segment_tier_matrix(customers: DataFrame, tiered_df: DataFrame) -> DataFrame:
    """Cross-tabulate CLTV rows by behavioural segment and value tier to show where the two disagree."""
    per_customer_df = tiered_df.groupBy(
        F.col("customer_id").alias(CUSTOMER_KEY), "cltv_segment"
    ).agg(F.count("*").alias("n_rows"), F.sum("cltv").alias("cltv"))
    return (
        per_customer_df.join(
            customers.select(CUSTOMER_KEY, "segment"), CUSTOMER_KEY, "left"
        )
        .fillna(NO_SEGMENT, "segment")
        .groupBy("segment", "cltv_segment")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count(CUSTOMER_KEY).alias("n_customers"),
            F.sum("cltv").alias("total_cltv"),
        )
        .withColumn(
            "share_of_segment",
            F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy("segment")),
        )
    )


def value_at_risk(
    customers: DataFrame,
    features: DataFrame,
    models: Models,
    horizon: Horizon = Horizon(),
) -> DataFrame:
    """Compute each segment's expected repeat-buyer value assuming no churn, and the portion at risk from churn.

    The value at risk is the most a win-back campaign can recover, so it is an upper bound on the campaign budget.
    """
    purchases = purchases_if_alive([(models.purchase, horizon.schedule())])[0]
    per_customer_df = (
        features.withColumns(
            {"alive": alive_probability(models.purchase), "purchases": purchases}
        )
        .withColumn(
            "if_active", F.col("purchases") * expected_order_value(models.spend)
        )
        .groupBy(F.col("customer_id").alias(CUSTOMER_KEY))
        .agg(
            F.sum("if_active").alias("if_active"),
            F.expr("sum((1 - alive) * if_active) as at_risk"),
        )
    )
    return (
        per_customer_df.join(
            filter_segmented(customers).select(CUSTOMER_KEY, "segment"), CUSTOMER_KEY
        )
        .groupBy("segment")
        .agg(
            F.count("*").alias("n_customers"),
            F.sum("if_active").alias("value_if_active"),
            F.sum("at_risk").alias("value_at_risk"),
        )
        .withColumn("share_at_risk", F.try_divide("value_at_risk", "value_if_active"))
    )


def category_affinity(customers: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Compute the share of each segment with each category tag, and its lift over all segmented customers."""
    segments_df = filter_segmented(customers).select(CUSTOMER_KEY, "segment")
    segment_sizes = dict(segments_df.groupBy("segment").count().collect())
    tags_df = snapshot.filter(F.isnotnull(CUSTOMER_KEY)).select(
        CUSTOMER_KEY, F.explode(category_tags(F.col(CATEGORIES))).alias("tag")
    )
    by_segment_tag = join_lookup(
        tags_df.distinct(), segments_df, [CUSTOMER_KEY], likely_hot=snapshot
    ).groupBy("segment", "tag")
    tag_share = (
        F.col("n_customers")
        / nested_literal(segment_sizes, "map<string, long>")[F.col("segment")]
    )
    overall_share = F.sum("n_customers").over(Window.partitionBy("tag")) / sum(
        segment_sizes.values()
    )
    return by_segment_tag.agg(F.count("*").alias("n_customers")).withColumns(
        {"tag_share": tag_share, "lift": tag_share / overall_share}
    )


def value_concentration(metrics: DataFrame) -> DataFrame:
    """Compute the cumulative spend of the top 1%, 2%, ... of customers.

    To avoid a global sort, the 100 spend cutoffs are computed as order statistics and spend is summed per band
    between them. The spend of customers tied at a cutoff in excess of the target count is then subtracted.
    """
    target_count_sql = "(n * target + 99) div 100"
    percents = F.sequence(F.lit(1), F.lit(100))
    order_stats_df = compute_order_statistics(
        metrics, ["monetary"], percents, F.expr(f"n - {target_count_sql}")
    )
    cutoffs = sorted(
        order_stats_df.selectExpr("target", target_count_sql, "monetary").collect()
    )

    # Band 0 covers spend at or above the highest cutoff, band 1 from the next cutoff up to that one, and so on.
    negated_cutoffs = sorted({-cutoff.monetary for cutoff in cutoffs})
    banded_df = with_boundary_count_below(
        metrics,
        "band",
        -F.col("monetary"),
        nested_literal(negated_cutoffs, "array<double>"),
        len(negated_cutoffs),
    )
    band_totals = sorted(
        banded_df.groupBy("band").agg(F.count("*"), sum_amounts("monetary")).collect()
    )
    cumulative_counts = list(
        accumulate(n_customers for _, n_customers, _ in band_totals)
    )
    cumulative_spend = list(accumulate(spend for _, _, spend in band_totals))

    rows = []
    for pct, n_customers, min_spend in cutoffs:
        band = negated_cutoffs.index(-min_spend)
        total_spend = round(
            cumulative_spend[band]
            - (cumulative_counts[band] - n_customers) * min_spend,
            2,
        )
        rows.append(
            (
                pct,
                n_customers,
                total_spend,
                min_spend,
                total_spend / round(cumulative_spend[-1], 2),
            )
        )
    schema = "top_pct int, n_customers bigint, total_monetary double, min_monetary double, spend_share double"
    return create_local_dataframe(metrics.sparkSession, rows, schema)


def cohort_segment_mix(customers: DataFrame, cltv_df: DataFrame) -> DataFrame:
    """Break down each monthly cohort by segment. ``customers`` must include the earliest ``first_order_date``."""
    cohort_size = F.sum(F.count("*")).over(Window.partitionBy("cohort_month"))
    return (
        filter_segmented(customers)
        .filter(F.isnotnull(FIRST_ORDER))
        .select(
            CUSTOMER_KEY,
            month_start(F.col(FIRST_ORDER)).alias("cohort_month"),
            "segment",
            "monetary",
        )
        .join(aggregate_customer_cltv(cltv_df, CUSTOMER_KEY), CUSTOMER_KEY, "left")
        .groupBy("cohort_month", "segment")
        .agg(
            F.count("*").alias("n_customers"),
            (F.count("*") / cohort_size).alias("cohort_share"),
            sum_amounts("monetary").alias("total_monetary"),
            F.coalesce(F.sum("cltv"), F.lit(0.0)).alias("total_cltv"),
        )
    )
