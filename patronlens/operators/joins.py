"""Skew-aware joins for tables where a hot key, such as a shared walk-in account, has a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from patronlens.functions.expressions import quoted
from patronlens.tuning import BROADCAST_ROWS, HOT_KEY_ROWS

_BROADCAST_BYTES = 64 * 1024**2
_MAX_HOT_KEYS = 1000
_HOT_KEY_SAMPLE_HITS = 50
_SALT_BUCKETS = 64


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the row count and estimated size, computed on the executors, are within the broadcast limits."""
    n_rows, n_bytes = df.agg(F.count("*"), F.sum(_estimate_row_bytes(df))).first()
    return (
        n_rows <= BROADCAST_ROWS.of(df.sparkSession)
        and (n_bytes or 0) <= _BROADCAST_BYTES
    )


def collect_if_broadcastable(df: DataFrame) -> DataFrame | None:
    """Return an in-memory copy of ``df`` if it is within the broadcast row and byte limits, otherwise None.

    Rows larger than their share of the byte limit are not collected until the total size has been checked.
    """
    spark = df.sparkSession
    max_rows = BROADCAST_ROWS.of(spark)
    is_wide = _estimate_row_bytes(df) > _BROADCAST_BYTES // (max_rows + 1)
    masked_columns = [
        F.when(~is_wide, F.col(quoted(name))).alias(name) for name in df.columns
    ]
    head = (
        df.select(is_wide.alias("_is_wide"), *masked_columns)
        .limit(max_rows + 1)
        .toArrow()
    )
    has_wide_rows = head[0].to_numpy().any()
    if len(head) > max_rows or (has_wide_rows and not fits_broadcast(df)):
        return None
    return spark.createDataFrame(
        df.toArrow() if has_wide_rows else head.remove_column(0), df.schema
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    likely_hot: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table of any size that has at most a few rows per join key.

    Hot keys are split out of the main shuffle and handled with a broadcast join, or a salted join if their lookup
    rows are too large to broadcast. The choice of hot keys affects only performance, never the result.

    ``how`` is inner, left, semi or anti. If ``rows`` is expensive to compute, pass a cheaper DataFrame as
    ``likely_hot`` to sample for hot keys instead.
    """
    on = list(on)
    hot_hashes = _sample_hot_key_hashes(rows if likely_hot is None else likely_hot, on)
    if not hot_hashes:
        return rows.join(lookup, on, how)
    is_hot = F.xxhash64(*on).isin(hot_hashes)
    hot_rows = rows.filter(is_hot)
    hot_lookup = lookup.filter(is_hot)
    broadcast_df = collect_if_broadcastable(hot_lookup)
    hot_joined_df = (
        _join_salted(hot_rows, hot_lookup, on, how)
        if broadcast_df is None
        else hot_rows.join(F.broadcast(broadcast_df), on, how)
    )
    return rows.filter(~is_hot).join(lookup, on, how).unionByName(hot_joined_df)


def join_small(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Broadcast join to a lookup table that is usually small, falling back to :func:`join_lookup` if it is not."""
    broadcast_df = collect_if_broadcastable(lookup)
    return (
        join_lookup(rows, lookup, on, how)
        if broadcast_df is None
        else rows.join(F.broadcast(broadcast_df), list(on), how)
    )


def join_stored_lookup(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like :func:`join_small`, but for a stored table, which is cheap to measure and is broadcast from its files."""
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), list(on), how)
    return join_lookup(rows, lookup, on, how)


def is_hot_key(rows: DataFrame, on: Sequence[str]) -> Column:
    """Return a non-null predicate that is true for the hot keys detected by sampling ``rows``."""
    hot_hashes = _sample_hot_key_hashes(rows, list(on))
    return F.xxhash64(*on).isin(hot_hashes) if hot_hashes else F.lit(False)


def _estimate_row_bytes(df: DataFrame) -> Column:
    return F.expr(
        " + ".join(
            _estimate_bytes_sql(quoted(field.name), field.dataType)
            for field in df.schema
        )
    )


def _estimate_bytes_sql(value_sql: str, data_type: DataType) -> str:
    """Build SQL that estimates a value's size in a Spark row: an 8-byte slot plus any variable-length data."""
    match data_type:
        case StringType() | BinaryType():
            size_sql = f"octet_length({value_sql})"
        case ArrayType(elementType=NumericType()):
            size_sql = f"8L * array_size({value_sql})"
        case ArrayType():
            size_sql = f"aggregate({value_sql}, 0L, (total, item) -> total + {_estimate_bytes_sql('item', data_type.elementType)})"
        case StructType():
            size_sql = " + ".join(
                _estimate_bytes_sql(f"{value_sql}.{quoted(field.name)}", field.dataType)
                for field in data_type
            )
        case _:
            return "8L"
    return f"8L + coalesce({size_sql}, 0)"


def _join_salted(
    rows: DataFrame, lookup: DataFrame, on: list[str], how: str
) -> DataFrame:
    """Join with the input partition ID as salt, which spreads even identical rows and is stable across task retries."""
    salted_df = rows.withColumn("_salt", F.spark_partition_id() % _SALT_BUCKETS)
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(_SALT_BUCKETS - 1)))
    )
    return salted_df.join(replicated_lookup, [*on, "_salt"], how).drop("_salt")


def _sample_hot_key_hashes(rows: DataFrame, on: list[str]) -> list[int]:
    """Return the hashes of hot keys detected by sampling. Any other key has under 0.1% of a large table's rows."""
    hot_key_threshold = HOT_KEY_ROWS.of(rows.sparkSession)
    min_hits = min(_HOT_KEY_SAMPLE_HITS, hot_key_threshold)
    sample_df = rows.select(*on).sample(min_hits / hot_key_threshold, seed=0)
    key_counts_df = (
        sample_df.groupBy(F.xxhash64(*on).alias("key_hash"))
        .count()
        .filter(F.col("count") >= min_hits)
    )
    return [
        row.key_hash
        for row in key_counts_df.orderBy(F.desc("count")).limit(_MAX_HOT_KEYS).collect()
    ]
