"""Exact quantiles and quantile binning for columns of any cardinality."""

from collections.abc import Collection, Mapping, Sequence
from fractions import Fraction
from functools import partial
from itertools import pairwise
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from patronlens.errors import DataQualityError
from patronlens.functions.amounts import nan_to_null
from patronlens.functions.expressions import nested_literal, quoted
from patronlens.operators.joins import join_small
from patronlens.operators.ranking import (
    compute_order_statistics,
    sorts_after,
    with_boundary_count_below,
    with_boundary_index,
)
from patronlens.sources.tables import create_local_dataframe

_MAX_DENOMINATOR = 1_000_000


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float | None]]:
    """Return each column's exact quantiles, linearly interpolated at the zero-based positions (n - 1)p.

    Null and NaN are ignored, and a column with no values yields None. All columns share the same two scans.
    """
    prob_fractions = _as_fractions(probabilities)
    brackets_df = _find_bracketing_values(
        _unpivot_columns(df, columns), "value", prob_fractions, ["series"]
    )
    brackets: dict[tuple[int, int, int], list[float]] = {}
    for col_idx, prob_idx, n, value in brackets_df.select(
        "series", "target.no", "n", "value"
    ).collect():
        brackets.setdefault((col_idx, prob_idx, n), []).append(value)
    quantiles: dict[str, list[float | None]] = {
        column: [None] * len(prob_fractions) for column in columns
    }
    for (col_idx, prob_idx, n), values in brackets.items():
        low, high = min(values), max(values)
        quantiles[columns[col_idx]][prob_idx] = min(
            high, low + (high - low) * float((n - 1) * prob_fractions[prob_idx] % 1)
        )
    return quantiles


def compute_grouped_quantiles(
    df: DataFrame, column: str, probabilities: Mapping[str, float], by: Sequence[str]
) -> DataFrame:
    """Compute :func:`exact_quantiles` per group, with one row per group that has values and one column per probability."""
    brackets_df = _find_bracketing_values(
        df.filter(nan_to_null(column).isNotNull()),
        column,
        _as_fractions(probabilities.values()),
        by,
    )
    interp_weight = F.max(F.expr("(n - 1) * target.part % target.whole / target.whole"))
    low, high = F.min(column), F.max(column)
    quantiles_df = brackets_df.groupBy(*by, "target.no").agg(
        F.least(high, low + (high - low) * interp_weight).alias(column)
    )
    pivot_aggs = [
        F.max(F.when(F.col("no") == prob_idx, F.col(column))).alias(name)
        for prob_idx, name in enumerate(probabilities)
    ]
    return quantiles_df.groupBy(*by).agg(*pivot_aggs)


def compute_percentile_curves(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return every integer percentile of each column, from 0 (minimum) to 100 (maximum)."""
    curves = exact_quantiles(df, columns, [pct / 100 for pct in range(101)])
    points = [
        (name, pct, value)
        for name, curve in curves.items()
        for pct, value in enumerate(curve)
    ]
    return create_local_dataframe(
        df.sparkSession, points, "column_name string, pct int, quantile_value double"
    )


def with_quantile_bins(
    df: DataFrame,
    columns: Mapping[str, str],
    num_bins: int,
    *,
    by: Sequence[str] = (),
    split_ties: tuple[str, str] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Add 1-based bin numbers, using each column's exact quantiles as right-closed bin edges.

    ``columns`` maps each output column to its input column. Among n values, a value with s smaller values gets bin
    max(1, ceil(num_bins * s / (n - 1))). Unlike ``ntile``, equal values share a bin and a bin may be
    empty. Null and NaN get a null bin. ``split_ties`` names one input column and a unique key used to break
    its ties instead. Quantiles are computed per ``by`` group.
    ``strict`` raises if a column without a tie-breaker has duplicate bin edges over the whole table.

    Under this rule, a row falls above bin j if and only if it sorts after the row at position (n - 1)j div num_bins.
    Only those boundary rows are looked up, so the table itself is neither sorted nor shuffled.
    """
    if num_bins < 2:
        raise ValueError("there must be at least two bins")
    input_cols = list(columns.values())
    tie_break_col, tie_key = split_ties or (None, None)
    cols_without_tie_break = [
        column for column in input_cols if column != tie_break_col
    ]
    if strict and cols_without_tie_break:
        require_distinct_edges(
            exact_quantiles(
                df, cols_without_tie_break, [j / num_bins for j in range(num_bins + 1)]
            )
        )

    if split_ties:
        tie_breaker = F.when(
            F.col("series") == input_cols.index(tie_break_col), F.col(tie_key)
        )
        values_df = _unpivot_columns(df, input_cols, [*by, tie_key]).withColumn(
            "tie", tie_breaker
        )
        order = ["value", "tie"]
    else:
        values_df = _unpivot_columns(df, input_cols, by)
        order = ["value"]
    edges_df = compute_order_statistics(
        values_df,
        order,
        targets=F.sequence(F.lit(1), F.lit(num_bins - 1)),
        position=F.expr(f"(n - 1) * target div {num_bins}"),
        by=[*by, "series"],
    ).select(*by, "series", "target", F.struct(*order).alias("cut"))

    def exceeds_edge(col_idx: int, edge_idx: Column | int) -> Column:
        value = F.col(input_cols[col_idx])
        edge = F.get(edge_arrays[col_idx], edge_idx)
        if input_cols[col_idx] == tie_break_col:
            return sorts_after(value, F.col(tie_key), edge["value"], edge["tie"])
        return value > edge["value"]

    binned_df, edge_arrays = _attach_bin_edges(df, edges_df, by, len(input_cols))
    for col_idx in range(len(input_cols)):
        binned_df = with_boundary_index(
            binned_df,
            f"_passed_{col_idx}",
            partial(exceeds_edge, col_idx),
            num_bins - 1,
        )
    bin_cols = [
        F.when(nan_to_null(column).isNotNull(), F.col(f"_passed_{col_idx}") + 1).alias(
            name
        )
        for col_idx, (name, column) in enumerate(columns.items())
    ]
    return binned_df.select(*df.columns, *bin_cols)


def with_approx_quantile_bins(
    df: DataFrame, columns: Mapping[str, str], num_bins: int, rank_error: float
) -> DataFrame:
    """Approximate :func:`with_quantile_bins`, with bin edges accurate to a relative rank error of ``rank_error``.

    All rows are aggregated into a mergeable sketch of bounded size, so no rows are shuffled or sorted.
    """
    value_cols = [
        nan_to_null(F.col(column).cast("double")) for column in columns.values()
    ]
    counts = [max(n, 1) for n in df.agg(*map(F.count, value_cols)).first()]
    sketches = [
        F.percentile_approx(
            value,
            [((n - 1) * j // num_bins + 0.5) / n for j in range(1, num_bins)],
            ceil(4 / rank_error),
        )
        for value, n in zip(value_cols, counts)
    ]
    for name, value, edges in zip(columns, value_cols, df.agg(*sketches).first()):
        df = with_boundary_count_below(
            df, name, value, nested_literal(edges or [], "array<double>"), num_bins - 1
        )
        df = df.withColumn(name, F.when(value.isNotNull(), F.col(name) + 1))
    return df


def require_distinct_edges(edges: Mapping[str, Sequence[float | None]]) -> None:
    """Raise ``DataQualityError`` if two adjacent bin edges of a column are equal, giving a zero-width bin."""
    for column, values in edges.items():
        if any(low is not None and low == high for low, high in pairwise(values)):
            raise DataQualityError(f"bin edges of {column} coincide: {list(values)}")


def bin_label(bin_number: Column | str, labels: Sequence[str]) -> Column:
    """Map a bin number to its label, given ``labels`` ordered from the lowest bin to the highest."""
    return F.try_element_at(nested_literal(list(labels), "array<string>"), bin_number)


def _as_fractions(probabilities: Collection[float]) -> list[Fraction]:
    if not all(0 <= p <= 1 for p in probabilities):
        raise ValueError("probabilities must lie between 0 and 1")
    return [Fraction(p).limit_denominator(_MAX_DENOMINATOR) for p in probabilities]


def _find_bracketing_values(
    df: DataFrame, column: str, probabilities: Sequence[Fraction], by: Sequence[str]
) -> DataFrame:
    """Return the values at the floor and ceiling of each quantile's position."""
    targets = [
        {
            "no": prob_idx,
            "part": prob.numerator,
            "whole": prob.denominator,
            "lift": rounding_offset,
        }
        for prob_idx, prob in enumerate(probabilities)
        for rounding_offset in {0, prob.denominator - 1}
    ]
    return compute_order_statistics(
        df,
        order=[column],
        targets=nested_literal(
            targets, "array<struct<no: int, part: long, whole: long, lift: long>>"
        ),
        position=F.expr("((n - 1) * target.part + target.lift) div target.whole"),
        by=by,
    )


def _unpivot_columns(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` to long format, dropping null and NaN. ``series`` is the index of the source column."""
    value_cols = [
        F.col(quoted(name)).cast("double").alias(str(col_idx))
        for col_idx, name in enumerate(columns)
    ]
    wide_df = df.select(*id_cols, *value_cols)
    long_df = wide_df.unpivot(list(id_cols), None, "series", "value").filter(
        "value is not null and not isnan(value)"
    )
    return long_df.withColumn("series", F.col("series").cast("int"))


def _attach_bin_edges(
    df: DataFrame, edges_df: DataFrame, by: Sequence[str], series_count: int
) -> tuple[DataFrame, list[Column]]:
    """Return the DataFrame and an ascending array of bin edges per series, as a literal or a column joined on ``by``."""
    if not by:
        edge_rows = sorted(edges_df.collect(), key=lambda row: row.target)
        array_type = ArrayType(edges_df.schema["cut"].dataType)
        return df, [
            nested_literal(
                [row.cut.asDict() for row in edge_rows if row.series == col_idx],
                array_type,
            )
            for col_idx in range(series_count)
        ]
    edge_cols = [f"_cuts_{col_idx}" for col_idx in range(series_count)]
    edge_aggs = [
        F.sort_array(
            F.collect_list(F.when(F.col("series") == col_idx, F.col("cut")))
        ).alias(name)
        for col_idx, name in enumerate(edge_cols)
    ]
    return join_small(df, edges_df.groupBy(*by).agg(*edge_aggs), by, "left"), [
        F.col(name) for name in edge_cols
    ]
