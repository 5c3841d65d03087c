"""Data profiling: shape, missing values, summary statistics, channel totals and top customers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from patronlens.functions.amounts import sum_amounts
from patronlens.functions.expressions import quoted
from patronlens.operators.prepare import replace_nan_with_null
from patronlens.operators.quantiles import exact_quantiles
from patronlens.operators.ranking import top_k_by, top_k
from patronlens.schema import CHANNEL, CUSTOMER_KEY, TOTAL_ORDERS, TOTAL_SPEND
from patronlens.session import run_concurrently
from patronlens.sources.tables import create_local_dataframe

_NUMERIC_PROFILE_SCHEMA = (
    "column_name string, n_values bigint, mean_value double, std_value double, min_value double, "
    "p25 double, p50 double, p75 double, max_value double"
)


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """Return the first ``n`` rows sorted by all columns, so the result does not depend on storage order."""
    return top_k(
        replace_nan_with_null(df),
        n,
        *(F.asc_nulls_last(quoted(name)) for name in df.columns),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Report the table's shape and each column's type and counts of present and missing (null or NaN) values."""
    n_rows = F.count("*")
    column_profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(position).alias("column_no"),
            F.lit(dtype).alias("data_type"),
            n_rows.alias("n_rows"),
            F.lit(len(df.columns)).alias("n_columns"),
            F.count(quoted(name)).alias("n_present"),
            (n_rows - F.count(quoted(name))).alias("n_missing"),
        )
        for position, (name, dtype) in enumerate(df.dtypes, start=1)
    ]
    return (
        replace_nan_with_null(df)
        .agg(F.array(*column_profiles).alias("columns"))
        .select(F.inline("columns"))
    )


def profile_numeric(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    correlate_with: str | None = None,
) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles for ``columns`` (default: all numeric).

    ``correlate_with`` adds each column's Pearson correlation with that column, or null if either has zero variance.
    """
    if columns is None:
        columns = [
            field.name for field in df.schema if isinstance(field.dataType, NumericType)
        ]
    agg_exprs = []
    for name in columns:
        value = F.col(quoted(name)).cast("double")
        stat_exprs = [
            F.count(value),
            F.avg(value),
            F.stddev_samp(value),
            F.min(value),
            F.max(value),
        ]
        if correlate_with:
            denominator = F.sqrt(
                F.regr_sxx(value, correlate_with) * F.regr_syy(value, correlate_with)
            )
            stat_exprs.append(
                F.try_divide(F.regr_sxy(value, correlate_with), denominator)
            )
        agg_exprs.append(F.struct(*stat_exprs))
    column_stats, quartiles = run_concurrently(
        df.sparkSession,
        replace_nan_with_null(df).agg(*agg_exprs).first,
        lambda: exact_quantiles(df, columns, [0.25, 0.5, 0.75]),
    )
    profile_rows = [
        (name, n, mean, stddev, min_value, *quartiles[name], max_value, *correlation)
        for name, (n, mean, stddev, min_value, max_value, *correlation) in zip(
            columns, column_stats
        )
    ]
    schema_suffix = f", corr_with_{correlate_with} double" if correlate_with else ""
    return create_local_dataframe(
        df.sparkSession, profile_rows, _NUMERIC_PROFILE_SCHEMA + schema_suffix
    )


def channel_summary(prepared_df: DataFrame) -> DataFrame:
    """Count non-null customer keys and sum orders and spend per channel. Rows with a null channel are excluded."""
    return (
        prepared_df.filter(F.col(CHANNEL).isNotNull())
        .groupBy(CHANNEL)
        .agg(
            F.count(CUSTOMER_KEY).alias("customer_count"),
            sum_amounts(TOTAL_ORDERS).alias(TOTAL_ORDERS),
            sum_amounts(TOTAL_SPEND).alias(TOTAL_SPEND),
        )
    )


def top_by_spend(prepared_df: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` snapshot rows by lifetime spend."""
    return top_k_by(
        prepared_df.select(CUSTOMER_KEY, TOTAL_SPEND), TOTAL_SPEND, CUSTOMER_KEY, k
    )


def top_by_orders(prepared_df: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` snapshot rows by lifetime order count."""
    return top_k_by(
        prepared_df.select(CUSTOMER_KEY, TOTAL_ORDERS), TOTAL_ORDERS, CUSTOMER_KEY, k
    )
