"""Recency, frequency and monetary value (RFM): metrics, quintile scores and behavioural segments."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from patronlens.functions.amounts import sum_amounts
from patronlens.functions.dates import elapsed_days, timestamp_literal
from patronlens.functions.expressions import with_pushdown_barrier, nested_literal
from patronlens.functions.segments import (
    RF_CODES,
    SCORE_LEVELS,
    STANDARD_RULES,
    SegmentRules,
    rf_code,
    segment_label,
)
from patronlens.operators.joins import join_lookup, join_small
from patronlens.operators.prepare import analysis_date_agg, prepare_customers
from patronlens.operators.quantiles import with_approx_quantile_bins, with_quantile_bins
from patronlens.operators.ranking import rank_distinct_values, with_ordinal_rank
from patronlens.schema import (
    CATEGORIES,
    CUSTOMER_KEY,
    LAST_ORDER,
    TOTAL_ORDERS,
    TOTAL_SPEND,
)
from patronlens.session import run_concurrently
from patronlens.sources.scratch import materialize

METRIC_COLUMNS = ("recency", "frequency", "monetary")
SCORE_COLUMNS = ("recency_score", "frequency_score", "monetary_score")


def segment_snapshot(
    snapshot: DataFrame, by: Sequence[str] = (), extras: Sequence[Column] = ()
) -> DataFrame:
    """Score and segment a raw snapshot, returning one row per paying customer."""
    return score_customers(
        rfm_metrics(prepare_customers(snapshot), by=by, extras=extras), by=by
    )


def rfm_metrics(
    purchases_df: DataFrame,
    *,
    key: str = CUSTOMER_KEY,
    last_order: Column | str = LAST_ORDER,
    orders: Column | str = TOTAL_ORDERS,
    spend: Column | str = TOTAL_SPEND,
    by: Sequence[str] = (),
    extras: Sequence[Column] = (),
) -> DataFrame:
    """Compute days since the last order, order count and total spend for each customer with positive spend.

    ``purchases_df`` may hold lifetime totals or individual orders. With ``by``, metrics are computed per customer and
    group. The analysis date is always derived from the whole table, including rows with a null key. ``extras`` are
    additional per-customer aggregates; they share the same shuffle, which avoids a later join.
    """
    grain = [*by, key]
    totals_df = purchases_df.groupBy(*grain).agg(
        F.max(last_order).cast("timestamp_ntz").alias("last_order_at"),
        sum_amounts(orders).alias("frequency"),
        sum_amounts(spend).alias("monetary"),
        *extras,
    )
    observation = Observation()
    totals_df = totals_df.observe(
        observation, analysis_date_agg("last_order_at").alias("today")
    )
    paying_df = materialize(totals_df.dropna(subset=grain).filter("monetary > 0"))
    analysis_date = timestamp_literal(observation.get["today"])
    return paying_df.withColumns(
        {
            "analysis_date": analysis_date,
            "recency": elapsed_days(F.col("last_order_at"), analysis_date),
        }
    )


def score_customers(
    metrics_df: DataFrame,
    *,
    key: str = CUSTOMER_KEY,
    by: Sequence[str] = (),
    rules: SegmentRules = STANDARD_RULES,
) -> DataFrame:
    """Score each metric from 1 to 5 by its quintile within the ``by`` group, and assign the segment.

    Order counts have so many ties that their quintiles would collapse, so those ties are broken by key.
    """
    binned_df = with_quantile_bins(
        metrics_df,
        dict(zip(SCORE_COLUMNS, METRIC_COLUMNS)),
        SCORE_LEVELS,
        by=by,
        split_ties=("frequency", key),
    )
    return assign_segments_from_bins(binned_df, rules)


def approx_score_customers(
    metrics_df: DataFrame, *, key: str = CUSTOMER_KEY, rank_error: float = 0.005
) -> DataFrame:
    """Score customers using approximate recency and spend quintiles, with a relative rank error of ``rank_error``.

    The estimates come from sketches over all customers. Sketches cannot break ties by key, so frequency edges are exact.
    """
    binned_df = with_quantile_bins(
        metrics_df,
        {"frequency_score": "frequency"},
        SCORE_LEVELS,
        split_ties=("frequency", key),
    )
    approx_cols = {"recency_score": "recency", "monetary_score": "monetary"}
    return assign_segments_from_bins(
        with_approx_quantile_bins(binned_df, approx_cols, SCORE_LEVELS, rank_error)
    )


def assign_segments_from_bins(
    binned_df: DataFrame, rules: SegmentRules = STANDARD_RULES
) -> DataFrame:
    """Invert the recency bin so the most recent quintile scores 5, then add the RF code and its segment."""
    scores = F.col("recency_score"), F.col("frequency_score")
    return binned_df.withColumn(
        "recency_score", SCORE_LEVELS + 1 - F.col("recency_score")
    ).withColumns(
        {
            "rf_score": rf_code(*scores),
            "segment": with_pushdown_barrier(segment_label(*scores, rules)),
        }
    )


def attach_categories(customers_df: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Join scores to the snapshot's category text, returning one row per snapshot row of a scored customer."""
    scores_df = customers_df.select(
        CUSTOMER_KEY, *METRIC_COLUMNS, *SCORE_COLUMNS, "rf_score", "segment"
    )
    return join_lookup(
        snapshot.select(CUSTOMER_KEY, CATEGORIES), scores_df, [CUSTOMER_KEY]
    ).select(*scores_df.columns, CATEGORIES)


def segment_summary(customers_df: DataFrame) -> DataFrame:
    """Return the mean and count of each metric per segment."""
    aggs = [
        agg_fn(metric).alias(f"{metric}_{name}")
        for metric in METRIC_COLUMNS
        for name, agg_fn in (("mean", F.avg), ("count", F.count))
    ]
    return filter_segmented(customers_df).groupBy("segment").agg(*aggs)


def filter_segmented(customers_df: DataFrame) -> DataFrame:
    """Filter to customers with a segment, i.e. those with a non-null last order date."""
    return customers_df.filter("recency is not null")


def compute_frequency_ranks(
    metrics_df: DataFrame, key: str = CUSTOMER_KEY
) -> DataFrame:
    """Rank customers by order count: ``ordinal_rank`` breaks ties by key, and ``shared_rank`` gives ties the same rank."""
    frequency_df = metrics_df.select(key, "frequency")
    ordinal_ranks_df, shared_ranks_df = run_concurrently(
        metrics_df.sparkSession,
        lambda: with_ordinal_rank(frequency_df, "ordinal_rank", "frequency", key),
        lambda: rank_distinct_values(frequency_df, "shared_rank", "frequency"),
    )
    return join_small(ordinal_ranks_df, shared_ranks_df, ["frequency"]).select(
        *ordinal_ranks_df.columns, "shared_rank"
    )


def label_by_rule_sets(customers_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return each customer's segment under every rule set in a configuration table.

    The first matching rule in a set wins, and an unmatched RF code falls back to the code itself. The rules are
    resolved for the 25 possible codes before the join, so overlapping rules cannot cause join fan-out.
    """
    null_code_sentinel = ""
    is_match = F.regexp_like(
        "code", F.concat(F.lit(r"\A(?:"), "code_pattern", F.lit(r")\z"))
    )
    first_match = F.min(
        F.when(is_match, F.struct("rule_order", "rule_id", "segment_name"))
    )["segment_name"]
    labels_df = (
        rules_df.withColumn(
            "code",
            F.explode(nested_literal([null_code_sentinel, *RF_CODES], "array<string>")),
        )
        .groupBy("rule_set", "code")
        .agg(first_match.alias("name"))
    )
    codes_df = customers_df.select(
        CUSTOMER_KEY,
        "rf_score",
        F.coalesce("rf_score", F.lit(null_code_sentinel)).alias("code"),
    )
    segment = F.coalesce("name", "rf_score").alias("segment")
    return join_small(codes_df, labels_df, ["code"]).select(
        CUSTOMER_KEY, "rule_set", "rf_score", segment
    )
