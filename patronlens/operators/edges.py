"""Quintile edges that are persisted across runs, so that scores stay comparable between deliveries."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronlens.functions.expressions import nested_literal
from patronlens.functions.segments import SCORE_LEVELS
from patronlens.operators.prepare import select_renamed
from patronlens.operators.quantiles import exact_quantiles, require_distinct_edges
from patronlens.operators.ranking import with_boundary_count_below
from patronlens.operators.rfm import (
    METRIC_COLUMNS,
    SCORE_COLUMNS,
    assign_segments_from_bins,
)
from patronlens.sources.tables import create_local_dataframe

# Maps each metric to its minimum, four inner edges and maximum; all None if the metric has no values.
type ScoreEdges = dict[str, list[float | None]]


def score_edges(metrics: DataFrame, strict: bool = False) -> ScoreEdges:
    """Compute exact quintile edges, rounded to three decimals. ``strict`` raises on duplicate recency or spend edges."""
    quantiles = exact_quantiles(
        metrics, METRIC_COLUMNS, [i / SCORE_LEVELS for i in range(SCORE_LEVELS + 1)]
    )
    edges = {
        metric: [edge and round(edge, 3) for edge in values]
        for metric, values in quantiles.items()
    }
    if strict:
        require_distinct_edges(
            {metric: edges[metric] for metric in ("recency", "monetary")}
        )
    return edges


def build_edge_table(spark: SparkSession, edges: ScoreEdges) -> DataFrame:
    """Return one row per edge, flagging edges that equal the previous one."""
    rows = [
        (metric, i, edge, i > 0 and edge is not None and edge == values[i - 1])
        for metric, values in edges.items()
        for i, edge in enumerate(values)
    ]
    return create_local_dataframe(
        spark, rows, "metric string, edge_no int, edge_value double, coincides boolean"
    )


def score_with_edges(metrics: DataFrame, edges: ScoreEdges) -> DataFrame:
    """Score and segment customers using saved edges. A value equal to an edge falls in the lower bin."""
    return assign_segments_from_bins(_with_bins(metrics, edges))


def drift(base: DataFrame, new: DataFrame, edges: ScoreEdges) -> DataFrame:
    """Compare two customer sets' bin distributions. A metric's ``drift`` sums to its population stability index."""

    def unpivot_bins(metrics: DataFrame, n_base: int, n_new: int) -> DataFrame:
        bins = select_renamed(
            _with_bins(metrics, edges), dict(zip(SCORE_COLUMNS, METRIC_COLUMNS))
        )
        unpivoted = bins.unpivot([], list(METRIC_COLUMNS), "metric", "bin_no").filter(
            "bin_no is not null"
        )
        return unpivoted.withColumns({"n_base": F.lit(n_base), "n_new": F.lit(n_new)})

    all_bins = create_local_dataframe(
        base.sparkSession,
        [
            (metric, bin_no, 0, 0)
            for metric in METRIC_COLUMNS
            for bin_no in range(1, SCORE_LEVELS + 1)
        ],
        "metric string, bin_no int, n_base int, n_new int",
    )
    metric_window = Window.partitionBy("metric")
    base_share = F.col("base_share")
    new_share = F.col("new_share")
    return (
        all_bins.unionByName(unpivot_bins(base, 1, 0))
        .unionByName(unpivot_bins(new, 0, 1))
        .groupBy("metric", "bin_no")
        .agg(F.sum("n_base").alias("n_base"), F.sum("n_new").alias("n_new"))
        .withColumn(
            "base_share", F.try_divide("n_base", F.sum("n_base").over(metric_window))
        )
        .withColumn(
            "new_share", F.try_divide("n_new", F.sum("n_new").over(metric_window))
        )
        .withColumn(
            "drift",
            (new_share - base_share) * F.log(F.try_divide(new_share, base_share)),
        )
    )


def _with_bins(metrics: DataFrame, edges: ScoreEdges) -> DataFrame:
    for metric, score in zip(METRIC_COLUMNS, SCORE_COLUMNS):
        inner_edges = edges[metric][1:-1]
        metrics = with_boundary_count_below(
            metrics,
            score,
            F.col(metric),
            nested_literal(inner_edges, "array<double>"),
            len(inner_edges),
        )
        has_bin = F.isnotnull(metric) & F.lit(None not in inner_edges)
        metrics = metrics.withColumn(score, F.when(has_bin, F.col(score) + 1))
    return metrics
