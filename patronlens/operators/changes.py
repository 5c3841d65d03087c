"""Apply a change data capture (CDC) feed of customer upserts and deletes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronlens.operators.joins import join_lookup
from patronlens.operators.prepare import replace_nan_with_null
from patronlens.schema import CUSTOMER_KEY, SNAPSHOT_COLUMNS

IS_VALID_CHANGE = f"{CUSTOMER_KEY} is not null and change_type in ('upsert', 'delete')"


def build_change_records(changes: DataFrame) -> DataFrame:
    """Convert each valid change to a record. A delete becomes a tombstone with null non-key snapshot columns."""
    is_deleted = F.col("change_type") == "delete"
    value_cols = [
        F.when(~is_deleted, F.col(name)).alias(name)
        for name in SNAPSHOT_COLUMNS
        if name != CUSTOMER_KEY
    ]
    valid_changes = replace_nan_with_null(changes.filter(IS_VALID_CHANGE))
    return valid_changes.select(
        CUSTOMER_KEY,
        *value_cols,
        "change_id",
        "changed_at",
        is_deleted.alias("is_deleted"),
    )


def latest_records(records: DataFrame) -> DataFrame:
    """Return each customer's latest record by ``changed_at``, then ``change_id``, regardless of arrival order."""
    non_key_cols = [name for name in records.columns if name != CUSTOMER_KEY]
    latest = F.max_by(F.struct(*non_key_cols), F.struct("changed_at", "change_id"))
    return (
        records.groupBy(CUSTOMER_KEY)
        .agg(latest.alias("latest"))
        .select(CUSTOMER_KEY, "latest.*")
    )


def filter_newer_records(records: DataFrame, applied_records: DataFrame) -> DataFrame:
    """Keep records newer than their customer's applied record, if any. Both inputs must have one row per key."""
    version = F.struct("changed_at", "change_id")
    applied_versions = applied_records.select(CUSTOMER_KEY, version.alias("applied"))
    return (
        records.join(applied_versions, CUSTOMER_KEY, "left")
        .filter(F.isnull("applied") | (version > F.col("applied")))
        .drop("applied")
    )


def init_change_table(snapshot: DataFrame) -> DataFrame:
    """Convert a snapshot to the change table schema, with a null ``change_id`` on every row."""
    return replace_nan_with_null(snapshot.select(*SNAPSHOT_COLUMNS)).withColumn(
        "change_id", F.lit(None).cast("long")
    )


def upsert_records(target_df: DataFrame, records: DataFrame) -> DataFrame:
    """Replace all rows of each changed customer with its new record, or delete them if the record is a tombstone."""
    unchanged_df = join_lookup(
        target_df, records.select(CUSTOMER_KEY), [CUSTOMER_KEY], "anti"
    )
    return unchanged_df.unionByName(
        records.filter("not is_deleted").select(*target_df.columns)
    )
