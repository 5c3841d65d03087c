"""Readers for the input tables."""

import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from patronlens.schema import (
    CHANGE_SCHEMA,
    NUMERIC_COLUMNS,
    ORDER_SCHEMA,
    SNAPSHOT_COLUMNS,
    require_columns,
)
from patronlens.sources.csv import SingleLineCsv, read_csv
from patronlens.sources.files import contains_parquet, is_file
from patronlens.sources.loaded import read_loaded_table
from patronlens.sources.scratch import materialize
from patronlens.sources.store import Store

# An input source: a Parquet path, a catalog table name, or a DataFrame.
type Source = str | DataFrame

_TABLE_NAME_PATTERN = re.compile(r"\w+(\.\w+){0,2}")

CAMPAIGN_COLUMNS = (
    "campaign_id",
    "segments",
    "min_spend",
    "category_words",
    "contact_percent",
    "starts_on",
    "ends_on",
)


def read_snapshot(spark: SparkSession, source: Source | SingleLineCsv) -> DataFrame:
    """Read a customer snapshot. Unlike the other inputs, it may also be CSV with a header or another job's output.

    The nine declared columns are required, in any order; extra columns pass through. The four numeric columns
    are cast to double, and date columns keep their stored type. A non-numeric value fails the job; files that
    may contain malformed rows should go through the load job, which quarantines them.

    CSV is parsed once and materialized here, since every job makes several passes over its snapshot.
    """
    if isinstance(source, SingleLineCsv):
        return materialize(
            _cast_numeric_columns(read_csv(spark, source.location, single_line=True))
        )
    if isinstance(source, str):
        if not is_file(spark, source) and (store := Store(spark, source)).version:
            source = (
                read_loaded_table(store, "snapshot")
                if "ledger" in store.tables
                else store.read("snapshot")
            )
        elif contains_parquet(spark, source) is False:
            return materialize(_cast_numeric_columns(read_csv(spark, source)))
    return _cast_numeric_columns(read_table(spark, source))


def read_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Read an order log, which may contain duplicates of an order."""
    return read_table(spark, source, ORDER_SCHEMA.names)


def read_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Read a change feed of customer upserts and deletes."""
    return read_table(spark, source, CHANGE_SCHEMA.names)


def read_campaigns(spark: SparkSession, source: Source) -> DataFrame:
    """Read the audience definitions of planned campaigns."""
    return read_table(spark, source, CAMPAIGN_COLUMNS)


def read_table(
    spark: SparkSession, source: Source, required_columns: Iterable[str] = ()
) -> DataFrame:
    """Read any source, failing fast if one of ``required_columns`` is missing."""
    if isinstance(source, str):
        is_catalog_table = (
            _TABLE_NAME_PATTERN.fullmatch(source)
            and contains_parquet(spark, source) is None
        )
        source = (
            spark.read.table(source) if is_catalog_table else spark.read.parquet(source)
        )
    return require_columns(source, required_columns)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as fitted parameters, without needing a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _cast_numeric_columns(snapshot: DataFrame) -> DataFrame:
    dtypes = dict(require_columns(snapshot, SNAPSHOT_COLUMNS).dtypes)
    casts = {
        name: _cast_to_double_strict(name)
        for name in NUMERIC_COLUMNS
        if dtypes[name] != "double"
    }
    return snapshot.withColumns(casts) if casts else snapshot


def _cast_to_double_strict(name: str) -> Column:
    error_message = F.concat(
        F.lit(f"{name} is not a number: "), F.col(name).cast("string")
    )
    return F.when(
        F.isnotnull(name),
        F.coalesce(F.col(name).try_cast("double"), F.raise_error(error_message)),
    )
