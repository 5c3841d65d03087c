"""Convert the raw snapshot into the typed table used by downstream analyses."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronlens.functions.amounts import nan_to_null, round_amount
from patronlens.functions.dates import add_days, parse_timestamp
from patronlens.functions.expressions import quoted
from patronlens.schema import (
    LAST_ORDER,
    NUMERIC_COLUMNS,
    OFFLINE_ORDERS,
    OFFLINE_SPEND,
    ONLINE_ORDERS,
    ONLINE_SPEND,
    SNAPSHOT_COLUMNS,
    TOTAL_ORDERS,
    TOTAL_SPEND,
    require_columns,
)

# Days between the latest order in the data and the analysis date.
ANALYSIS_LAG_DAYS = 2


def prepare_customers(snapshot: DataFrame) -> DataFrame:
    """Parse dates, replace NaN with null in the four numeric columns and add cross-channel totals."""
    require_columns(snapshot, SNAPSHOT_COLUMNS)
    return with_channel_totals(
        convert_date_columns(replace_nan_with_null(snapshot, NUMERIC_COLUMNS))
    )


def replace_nan_with_null(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Replace NaN with null in ``columns`` (default: all floating-point columns)."""
    if columns is None:
        columns = [name for name, dtype in df.dtypes if dtype in ("double", "float")]
    return df.withColumns({name: nan_to_null(quoted(name)) for name in columns})


def infer_numeric_columns(snapshot: DataFrame) -> DataFrame:
    """Cast extra string columns (e.g. from CSV) to long or double if all their values are numeric. Costs one scan."""
    extra_columns = [
        name
        for name, dtype in snapshot.dtypes
        if dtype == "string" and name not in SNAPSHOT_COLUMNS
    ]
    if not extra_columns:
        return snapshot

    def infer_narrowest_type(column: Column) -> Column:
        cast_checks = {
            dtype: F.count(column.try_cast(dtype)) == F.nullifzero(F.count(column))
            for dtype in ("long", "double")
        }
        return F.coalesce(
            *(F.when(is_castable, dtype) for dtype, is_castable in cast_checks.items())
        )

    inferred_types = snapshot.agg(
        *(infer_narrowest_type(F.col(quoted(name))) for name in extra_columns)
    ).first()
    return snapshot.withColumns(
        {
            name: F.col(quoted(name)).cast(dtype)
            for name, dtype in zip(extra_columns, inferred_types)
            if dtype
        }
    )


def find_date_columns(df: DataFrame, substring: str = "date") -> list[str]:
    """Return the columns treated as dates because their name contains ``substring``."""
    return [name for name in df.columns if substring in name]


def convert_date_columns(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Convert ``columns`` (default: :func:`find_date_columns`) to ``timestamp_ntz``. Invalid strings become null."""
    date_columns = find_date_columns(df) if columns is None else columns
    return df.withColumns({name: as_timestamp(df, name) for name in date_columns})


def as_timestamp(df: DataFrame, name: str) -> Column:
    """Return a string, date or timestamp column as ``timestamp_ntz``."""
    if dict(df.dtypes)[name] in ("date", "timestamp", "timestamp_ntz"):
        return F.col(quoted(name)).cast("timestamp_ntz")
    return parse_timestamp(F.col(quoted(name)).cast("string"))


def with_channel_totals(df: DataFrame) -> DataFrame:
    """Add total orders and total spend across online and offline. A total is null if either input is null."""
    return df.withColumns(
        {
            TOTAL_ORDERS: round_amount(F.col(ONLINE_ORDERS) + F.col(OFFLINE_ORDERS)),
            TOTAL_SPEND: round_amount(F.col(ONLINE_SPEND) + F.col(OFFLINE_SPEND)),
        }
    )


def select_renamed(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename the mapped columns, for example to conform an external table to our schema."""
    return require_columns(df, column_mapping).select(
        *(F.col(quoted(old)).alias(new) for old, new in column_mapping.items())
    )


def analysis_date(prepared_df: DataFrame, column: str = LAST_ORDER) -> str | None:
    """Return the reference date for measuring recency and age, or None if the table has no dates."""
    return prepared_df.agg(analysis_date_agg(column)).first()[0]


def analysis_date_agg(column: str) -> Column:
    """Build the aggregate for the analysis date, cast to string because Python datetimes end at 9999-12-31."""
    return add_days(F.max(column), ANALYSIS_LAG_DAYS).cast("string")
