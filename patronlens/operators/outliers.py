"""Cap outliers so that a few resellers do not distort the models."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronlens.functions.amounts import nan_to_null
from patronlens.operators.quantiles import exact_quantiles
from patronlens.schema import NUMERIC_COLUMNS
from patronlens.sources.tables import create_local_dataframe


class Fence(NamedTuple):
    """A column's lower and upper quantiles and the integer limits derived from them; all None if it has no values."""

    low_quantile: float | None
    high_quantile: float | None
    low_limit: int | None
    up_limit: int | None


class FenceRule(NamedTuple):
    """Rule that places outlier fences ``reach`` times the interquantile range beyond the two quantiles."""

    low_quantile: float = 0.01
    high_quantile: float = 0.99
    reach: float = 1.5

    def fence(self, low: float | None, high: float | None) -> Fence:
        """Compute the limits, rounding half to even after removing floating-point error around ties such as 52.5."""
        if low is None:
            return Fence(None, None, None, None)
        margin = (high - low) * self.reach
        return Fence(
            low,
            high,
            *(round(round(limit, 7)) for limit in (low - margin, high + margin))
        )


def compute_outlier_fences(
    df: DataFrame,
    columns: Sequence[str] = NUMERIC_COLUMNS,
    rule: FenceRule = FenceRule(),
) -> dict[str, Fence]:
    """Compute each column's outlier fence from its exact quantiles."""
    quantiles = exact_quantiles(df, columns, [rule.low_quantile, rule.high_quantile])
    return {name: rule.fence(low, high) for name, (low, high) in quantiles.items()}


def build_fence_report(df: DataFrame, fences: Mapping[str, Fence]) -> DataFrame:
    """Return one row per fence, with the number of values outside each limit."""
    report_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(fence.low_quantile).cast("double").alias("p01"),
            F.lit(fence.high_quantile).cast("double").alias("p99"),
            F.lit(fence.low_limit).cast("long").alias("low_limit"),
            F.lit(fence.up_limit).cast("long").alias("up_limit"),
            F.count_if(nan_to_null(name) < fence.low_limit).alias("n_below"),
            F.count_if(nan_to_null(name) > fence.up_limit).alias("n_above"),
        )
        for name, fence in fences.items()
    ]
    return df.agg(F.array(*report_structs).alias("report")).select(F.inline("report"))


def approx_outlier_fences(
    df: DataFrame,
    columns: Sequence[str] = NUMERIC_COLUMNS,
    rule: FenceRule = FenceRule(),
    rank_error: float = 0.0002,
) -> DataFrame:
    """Estimate fences in one pass using mergeable quantile sketches with a rank error of at most ``rank_error``."""
    probabilities = [rule.low_quantile, rule.high_quantile]
    sketch_exprs = [
        F.struct(
            F.count(value),
            F.percentile_approx(value, probabilities, round(1 / rank_error)),
        )
        for value in map(nan_to_null, columns)
    ]
    fence_rows = [
        (name, n_values, *rule.fence(*(quantiles or (None, None))))
        for name, (n_values, quantiles) in zip(columns, df.agg(*sketch_exprs).first())
    ]
    schema = "column_name string, n_values bigint, p01 double, p99 double, low_limit bigint, up_limit bigint"
    return create_local_dataframe(df.sparkSession, fence_rows, schema)


def cap_outliers(df: DataFrame, fences: Mapping[str, Fence]) -> DataFrame:
    """Clamp each column in ``fences`` to its limits and count the capped values per row in ``n_capped``.

    No rows are dropped, and missing values stay missing.
    """
    capped_columns: dict[str, Column] = {}
    n_capped = F.lit(0)
    for name, fence in fences.items():
        value = nan_to_null(name)
        is_below = value < fence.low_limit
        is_above = value > fence.up_limit
        capped_columns[name] = (
            F.when(is_below, fence.low_limit)
            .when(is_above, fence.up_limit)
            .otherwise(value)
        )
        n_capped += F.when(is_below | is_above, 1).otherwise(0)
    return df.withColumns({**capped_columns, "n_capped": n_capped})
