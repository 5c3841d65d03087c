"""Exact ranks and order statistics for groups of any size.

A window function sends each group to a single task, or the whole table if there is no partition key. To avoid this,
the sort key is first bucketed into histogram cells. Counting rows per cell needs no row-level shuffle and gives each
cell's offset, so the window only has to run within a cell. Cells that are too large for one task are
split further by range partitioning, so data skew cannot overload a task.

The sort key is a numeric column, optionally followed by a string or numeric tie-breaker. The order is ascending.
Grouping columns and the leading sort column must not be null.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronlens.functions.expressions import with_pushdown_barrier
from patronlens.operators.joins import join_lookup, join_small, collect_if_broadcastable
from patronlens.sources.scratch import materialize
from patronlens.tuning import WINDOW_ROWS

_CELL_COLUMNS = ("_cell", "_tie_cell")
_CELLS_PER_LOG_UNIT = 128
_SMALL_INT_LIMIT = 32
_MAX_RANGES = 100_000
_MAX_LINEAR_SEARCH_LENGTH = 12


def top_k(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """Return the first ``k`` rows in the given order, ranked in ``place``. Each task emits at most ``k`` rows."""
    top_df = df.orderBy(*order).limit(k).coalesce(1).sortWithinPartitions(*order)
    return top_df.select(
        (F.monotonically_increasing_id() + 1).cast("int").alias("place"), "*"
    )


def top_k_by(df: DataFrame, measure: str, key: str, k: int) -> DataFrame:
    """Return the ``k`` rows with the highest ``measure``, breaking ties by ascending key. Nulls sort last."""
    return top_k(df, k, F.desc_nulls_last(measure), F.asc_nulls_last(key))


def with_boundary_count_below(
    df: DataFrame,
    output_col: str,
    value: Column,
    boundaries: Column,
    num_boundaries: int,
) -> DataFrame:
    """Add the number of boundaries strictly below ``value``, given an ascending array of ``num_boundaries`` elements."""
    return with_boundary_index(
        df, output_col, lambda index: value > F.get(boundaries, index), num_boundaries
    )


def with_boundary_index(
    df: DataFrame,
    output_col: str,
    exceeds_boundary: Callable[[Column | int], Column],
    num_boundaries: int,
) -> DataFrame:
    """Add the number of ascending boundaries each row exceeds, using binary search if there are many."""
    if num_boundaries <= _MAX_LINEAR_SEARCH_LENGTH:
        return df.withColumn(
            output_col,
            sum(
                (
                    F.when(exceeds_boundary(i), 1).otherwise(0)
                    for i in range(num_boundaries)
                ),
                F.lit(0),
            ),
        )
    index = F.col(output_col)
    df = df.withColumn(output_col, F.lit(0))
    for bit in reversed(range(num_boundaries.bit_length())):
        df = df.withColumn(
            output_col,
            index + F.when(exceeds_boundary(index + (2**bit - 1)), 2**bit).otherwise(0),
        )
    return df.withColumn(output_col, with_pushdown_barrier(index))


def with_preceding_count(
    df: DataFrame,
    output_col: str,
    order: Sequence[str],
    by: Sequence[str] = (),
    weight: Column | None = None,
) -> DataFrame:
    """Add the count, or total ``weight``, of the rows that precede each row in its group.

    ``order`` must be unique within a group; aggregate duplicate values first and pass their count as ``weight``.
    """
    cell_key = [*by, *_CELL_COLUMNS]
    bucketed_df = _with_histogram_cell(df, order, weight)
    cell_counts_df = bucketed_df.groupBy(cell_key).agg(
        F.sum("_count").alias("_count"), F.count("*").alias("_keys")
    )
    histogram = _CellHistogram(
        _with_offsets(cell_counts_df, by, _CELL_COLUMNS).select(
            *cell_key, "_offset", "_keys"
        ),
        cell_key,
    )
    return histogram.place(bucketed_df, order).select(
        *df.columns, F.col("_before").alias(output_col)
    )


def with_ordinal_rank(
    df: DataFrame, output_col: str, column: str, tie_key: str
) -> DataFrame:
    """Add a rank from 1 to n by ``column``, breaking ties by the unique ``tie_key``."""
    return with_preceding_count(df, output_col, [column, tie_key]).withColumn(
        output_col, F.col(output_col) + 1
    )


def rank_distinct_values(df: DataFrame, output_col: str, column: str) -> DataFrame:
    """Return each distinct non-null value with its rank: 1 plus the number of rows with a strictly smaller value."""
    value_counts_df = df.filter(F.isnotnull(column)).groupBy(column).count()
    preceding_df = with_preceding_count(
        value_counts_df, output_col, [column], weight=F.col("count")
    )
    return preceding_df.select(column, (F.col(output_col) + 1).alias(output_col))


def compute_order_statistics(
    df: DataFrame,
    order: Sequence[str],
    targets: Column,
    position: Column,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the values at the requested positions of each sorted group.

    ``targets`` is an array, and ``position`` computes a zero-based position from the columns ``target`` (one
    element) and ``n`` (the group size). The result has one row of ``by``, ``target``, ``n`` and ``order``
    per in-range position. The input is scanned twice, and only the distinct keys of the few cells
    that contain a target are shuffled and sorted.
    """
    cell_key = [*by, *_CELL_COLUMNS]
    count_agg = F.sum("_count").alias("_count")

    def contains_target(offset_col: str) -> Column:
        return (position - F.col(offset_col)).between(0, F.col("_count") - 1)

    bucketed_df = _with_histogram_cell(df.select(*by, *order), order)
    max_distinct_keys = F.expr("if(bool_and(_alone), 1, count(*)) as _keys")
    target_cells = _CellHistogram(
        _with_offsets(
            bucketed_df.groupBy(cell_key).agg(count_agg, max_distinct_keys),
            by,
            _CELL_COLUMNS,
        )
        .withColumn("target", F.explode(targets))
        .filter(contains_target("_offset"))
        .groupBy(*cell_key, "_offset", "_keys", "n")
        .agg(F.collect_list("target").alias("_targets")),
        cell_key,
    )
    candidates_df = (
        target_cells.narrow(bucketed_df).groupBy(*cell_key, *order).agg(count_agg)
    )
    ranked_df = target_cells.place(candidates_df, order).withColumn(
        "target", F.explode("_targets")
    )
    return ranked_df.filter(contains_target("_before")).select(
        *by, "target", "n", *order
    )


def with_top_n_flag(
    df: DataFrame,
    output_col: str,
    column: str,
    tie_key: str,
    by: Sequence[str],
    how_many: Column,
) -> DataFrame:
    """Flag the first ``how_many`` rows of each group by ``column`` and ``tie_key``, without sorting the groups.

    ``how_many`` may reference the grouping columns and the group size ``n``, and must not exceed ``n``.
    """
    nth_row_df = compute_order_statistics(
        df, [column, tie_key], F.array(F.lit(0)), how_many - 1, by
    )
    cutoff_df = nth_row_df.select(
        *by, F.col(column).alias("_last"), F.col(tie_key).alias("_last_tie")
    )
    is_top_n = ~sorts_after(
        F.col(column), F.col(tie_key), F.col("_last"), F.col("_last_tie")
    )
    return join_small(df, cutoff_df, by, "left").select(
        *df.columns, is_top_n.eqNullSafe(True).alias(output_col)
    )


def sorts_after(
    value: Column, tie_breaker: Column, other_value: Column, other_tie_breaker: Column
) -> Column:
    """Compare two sort keys field by field, which is several times faster than comparing structs."""
    return (value > other_value) | (
        (value == other_value) & (tie_breaker > other_tie_breaker)
    )


class _CellHistogram:
    """Histogram cells, each with its preceding row count (``_offset``) and an upper bound on distinct keys (``_keys``)."""

    def __init__(self, cells_df: DataFrame, key: Sequence[str]):
        self._key = list(key)
        local_df = collect_if_broadcastable(cells_df)
        self._is_small = local_df is not None
        self._cells = local_df if self._is_small else materialize(cells_df)

    def narrow(self, df: DataFrame) -> DataFrame:
        """Filter to the rows in these cells if a broadcast semi join is possible; otherwise return ``df`` unchanged."""
        return (
            df.join(F.broadcast(self._cells), self._key, "semi")
            if self._is_small
            else df
        )

    def place(self, df: DataFrame, order: Sequence[str]) -> DataFrame:
        """Join rows with distinct sort keys to their cells and add ``_before``, the preceding count within the group."""
        max_window_rows = WINDOW_ROWS.of(df.sparkSession)
        partition_cols = self._key
        if self._is_small:
            df = df.join(F.broadcast(self._cells), partition_cols)
        else:
            df = join_lookup(df, self._cells, partition_cols)
        if not self._cells.filter(F.col("_keys") > max_window_rows).isEmpty():
            num_ranges = min(
                _MAX_RANGES,
                1 + self._cells.agg(F.sum("_keys")).first()[0] // max_window_rows,
            )
            df = _partition_by_range(df, partition_cols, order, num_ranges)
            partition_cols = [*partition_cols, "_range"]
        return df.withColumn(
            "_before", F.col("_offset") + _preceding_count(partition_cols, order)
        )


def _with_histogram_cell(
    df: DataFrame, order: Sequence[str], weight: Column | None = None
) -> DataFrame:
    """Assign each row to one of a bounded number of histogram cells, monotonically non-decreasing in the sort key.

    Cells are about 1% wide. Small integers are hot values (order counts, zero amounts), so each gets its own cell,
    subdivided by the tie-breaker's prefix or magnitude. ``_alone`` flags cells that can hold only one key.
    """

    def log_bucket(column: str) -> str:
        return f"rint(signum({column}) * log1p(abs({column} * 1e6d)) * {_CELLS_PER_LOG_UNIT})"

    value = f"`{order[0]}`"
    tie_breaker = f"`{order[1]}`" if order[1:] else "null"
    clamped = f"greatest(-{_SMALL_INT_LIMIT}.5d, least({value}, {_SMALL_INT_LIMIT}.5d))"
    is_small_int = f"rint({clamped}) = {value}"
    is_string = dict(df.dtypes)[order[-1]] == "string"
    tie_bucket, default_bucket = (
        (f"substring(binary({tie_breaker}), 1, 2)", "X''")
        if is_string
        else (log_bucket(tie_breaker), "0")
    )
    return df.withColumns(
        {
            "_cell": F.expr(
                f"{log_bucket(value)} + floor({clamped}) + ceil({clamped})"
            ),
            "_tie_cell": F.expr(
                f"if({is_small_int} and {tie_breaker} is not null, {tie_bucket}, {default_bucket})"
            ),
            "_alone": F.expr(f"{is_small_int} and {tie_breaker} is null"),
            "_count": F.lit(1) if weight is None else weight,
        }
    )


def _partition_by_range(
    df: DataFrame, cell_key: Sequence[str], order: Sequence[str], num_ranges: int
) -> DataFrame:
    """Add the range partition ID ``_range`` and advance ``_offset`` to the start of that range.

    Spark resamples the range boundaries in every job, so the rows are materialized before they are counted.
    """
    partitioned_df = df.repartitionByRange(num_ranges, *cell_key, *order).withColumn(
        "_range", F.spark_partition_id()
    )
    materialized_df = materialize(partitioned_df)
    range_counts_df = materialized_df.groupBy(*cell_key, "_range").agg(
        F.sum("_count").alias("_count")
    )
    offsets_df = range_counts_df.select(
        *cell_key, "_range", _preceding_count(cell_key, ["_range"]).alias("_earlier")
    )
    return join_small(materialized_df, offsets_df, [*cell_key, "_range"]).withColumn(
        "_offset", F.expr("_offset + _earlier")
    )


def _with_offsets(
    counts_df: DataFrame, by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add each cell's ``_offset`` and the group size ``n``. This is the only group-wide window; it reads just the histogram."""
    group_window = Window.partitionBy(*by).orderBy(*order)
    group_size = F.sum("_count").over(
        group_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return counts_df.withColumns(
        {"_offset": _preceding_count(by, order), "n": group_size}
    )


def _preceding_count(by: Sequence[str], order: Sequence[str]) -> Column:
    running_window = (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("_count").over(running_window) - F.col("_count")
