"""Data quality checks and cleanup for a raw snapshot."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronlens.errors import DataQualityError
from patronlens.functions.amounts import sum_amounts
from patronlens.functions.dates import is_unparseable_date, timestamp_literal
from patronlens.functions.expressions import with_pushdown_barrier, quoted
from patronlens.operators.joins import join_lookup
from patronlens.operators.prepare import (
    as_timestamp,
    convert_date_columns,
    find_date_columns,
    replace_nan_with_null,
)
from patronlens.schema import (
    CATEGORIES,
    CHANNEL,
    DATE_COLUMNS,
    FIRST_ORDER,
    CUSTOMER_KEY,
    LAST_ORDER,
    NUMERIC_COLUMNS,
    ORDER_COUNT_COLUMNS,
    SNAPSHOT_COLUMNS,
    SPEND_COLUMNS,
    require_columns,
)
from patronlens.sources.scratch import materialize

log = logging.getLogger(__name__)

CHECKS = (
    "null_key",
    "repeated_key",
    "repeated_row",
    "null_channel",
    "null_date",
    "unreadable_date",
    "first_after_last",
    "null_count",
    "bad_count",
    "null_spend",
    "negative_spend",
)

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def build_row_checks(snapshot: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
    """Return the DataFrame to validate and the row-level checks, as predicates that are true for failing rows."""

    def any_column_matches(columns: Sequence[str], condition_template: str) -> Column:
        return F.expr(" or ".join(condition_template.format(name) for name in columns))

    parsed_dates = {f"_{name}": as_timestamp(snapshot, name) for name in DATE_COLUMNS}
    return replace_nan_with_null(snapshot, NUMERIC_COLUMNS).withColumns(parsed_dates), {
        "null_key": F.isnull(CUSTOMER_KEY),
        "null_channel": F.isnull(CHANNEL),
        "null_date": any_column_matches(DATE_COLUMNS, "{} is null"),
        "unreadable_date": any_column_matches(
            DATE_COLUMNS, "({0} is not null and _{0} is null)"
        ),
        "first_after_last": F.col(f"_{FIRST_ORDER}") > F.col(f"_{LAST_ORDER}"),
        "null_count": any_column_matches(ORDER_COUNT_COLUMNS, "{} is null"),
        "bad_count": any_column_matches(
            ORDER_COUNT_COLUMNS, "{0} < 0 or {0} != rint({0})"
        ),
        "null_spend": any_column_matches(SPEND_COLUMNS, "{} is null"),
        "negative_spend": any_column_matches(SPEND_COLUMNS, "{} < 0"),
    }


def require_strict_quality(failures: Mapping[str, int]) -> None:
    """Raise :class:`DataQualityError` if any row has a missing order count or an unparseable date."""
    fatal_failures = {
        name: failures[name]
        for name in ("null_count", "unreadable_date")
        if failures.get(name)
    }
    if fatal_failures:
        raise DataQualityError(f"rows fail strict checks: {fatal_failures}")


def count_unreadable_dates(snapshot: DataFrame, strict: bool = False) -> dict[str, int]:
    """Count the values in each string date column that would parse to null. If ``strict``, raise when any exist."""
    string_columns = [
        name
        for name in find_date_columns(snapshot)
        if dict(snapshot.dtypes)[name] == "string"
    ]
    if not string_columns:
        return {}
    counts = dict(
        zip(
            string_columns,
            snapshot.agg(
                *(
                    F.count_if(is_unparseable_date(F.col(quoted(name))))
                    for name in string_columns
                )
            ).first(),
        )
    )
    if any(counts.values()):
        if strict:
            raise DataQualityError(f"unreadable dates: {counts}")
        log.info("unreadable dates are treated as missing: %s", counts)
    return counts


def find_failing_rows(snapshot: DataFrame) -> DataFrame:
    """Return the distinct rows that fail a check, with their occurrence count and the names of the failed checks.

    A duplicate row always has a null or duplicate key, so only rows that already fail are compared on all columns.
    """
    df = require_columns(snapshot, SNAPSHOT_COLUMNS).select(*SNAPSHOT_COLUMNS)
    duplicate_keys_df = materialize(
        df.groupBy(CUSTOMER_KEY)
        .agg(F.count("*").alias("key_rows"))
        .filter("key_rows > 1")
    )
    check_input_df, checks = build_row_checks(
        join_lookup(df, duplicate_keys_df, [CUSTOMER_KEY], "left")
    )
    checks["repeated_key"] = F.isnotnull("key_rows")
    failed_checks = F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in checks.items())
    )
    failing_df = (
        check_input_df.select(
            *SNAPSHOT_COLUMNS, with_pushdown_barrier(failed_checks).alias("failed")
        )
        .filter("failed != ''")
        .groupBy(*SNAPSHOT_COLUMNS, "failed")
        .agg(F.count("*").alias("n_copies"))
    )
    all_failed_checks = F.concat_ws(
        ",", "failed", F.when(F.col("n_copies") > 1, "repeated_row")
    )
    return failing_df.select(
        *SNAPSHOT_COLUMNS,
        "n_copies",
        F.split(all_failed_checks, ",").alias("failed_checks"),
    )


def failure_counts(failing: DataFrame) -> dict[str, int]:
    """Count snapshot rows per check from :func:`find_failing_rows`. ``repeated_row`` excludes first occurrences."""
    by_check = failing.select(
        "n_copies", F.explode("failed_checks").alias("check")
    ).groupBy("check")
    counts_df = by_check.agg(F.expr("sum(n_copies - if(check = 'repeated_row', 1, 0))"))
    return dict.fromkeys(CHECKS, 0) | dict(counts_df.collect())


def consolidate_customers(snapshot: DataFrame) -> DataFrame:
    """Merge into one row per customer after trimming and lowercasing the key. Duplicate rows count once.

    Numeric columns are summed, the dates span all rows, and channel and categories take the latest non-null value.
    """
    require_columns(snapshot, SNAPSHOT_COLUMNS)
    normalized_key = F.translate(F.trim(CUSTOMER_KEY), _UPPER_CASE, _UPPER_CASE.lower())
    normalized_df = (
        replace_nan_with_null(snapshot.select(*SNAPSHOT_COLUMNS))
        .filter(F.trim(CUSTOMER_KEY) != "")
        .withColumn(CUSTOMER_KEY, normalized_key)
    )
    return (
        convert_date_columns(normalized_df.distinct(), DATE_COLUMNS)
        .groupBy(CUSTOMER_KEY)
        .agg(
            _latest_non_null(CHANNEL),
            F.min(FIRST_ORDER).alias(FIRST_ORDER),
            F.max(LAST_ORDER).alias(LAST_ORDER),
            *(sum_amounts(name).alias(name) for name in NUMERIC_COLUMNS),
            _latest_non_null(CATEGORIES),
            F.count("*").alias("n_rows"),
        )
    )


def _latest_non_null(name: str) -> Column:
    """Aggregate to the latest non-null value by last order date. Null dates sort last; ties take the smallest value."""
    descending_date_key = timestamp_literal("1970-01-01") - F.col(LAST_ORDER)
    candidate = F.struct(
        F.isnull(LAST_ORDER), descending_date_key, F.col(name).alias("text")
    )
    return F.min(F.when(F.isnotnull(name), candidate))["text"].alias(name)
