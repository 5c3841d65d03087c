"""Stream readers and exactly-once publishing of micro-batches."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from patronlens.errors import StoreError
from patronlens.schema import require_columns
from patronlens.sources.files import contains_parquet, is_file, list_names
from patronlens.sources.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)
from patronlens.sources.store import Release, Store
from patronlens.sources.tables import Source
from patronlens.tuning import BATCH_BYTES

SEEN_IDS_TABLE = "seen_ids"


def build_stream_reader(spark: SparkSession, in_steps: bool = True) -> DataStreamReader:
    """Build a reader that, unlike Spark's default, never skips old files. ``in_steps`` caps the bytes per trigger."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxBytesPerTrigger", BATCH_BYTES.of(spark))
        if in_steps
        else reader
    )


def read_stream(
    spark: SparkSession, source: Source, schema: StructType, in_steps: bool = True
) -> DataFrame:
    """Stream Parquet files from a path, or accept any streaming DataFrame that has the schema's columns."""
    if isinstance(source, DataFrame):
        return require_columns(source, schema.names)
    if contains_parquet(spark, source):
        # A declared column that is missing from the files would silently read as null.
        require_columns(spark.read.parquet(source), schema.names)
    if is_file(spark, source):
        # Spark streams only directories and globs, so convert a single file path to a glob that matches only it.
        parent_dir, separator, file_name = source.rpartition("/")
        source = f"{parent_dir}{separator}{{{file_name}}}"
    return build_stream_reader(spark, in_steps).schema(schema).parquet(source)


def epoch_week(timestamp: Column | str) -> Column:
    """Return the weeks since the Unix epoch, or 0 for a null timestamp. Used to partition streaming tables."""
    return F.zeroifnull(F.floor(F.unix_date(F.to_date(timestamp)) / 7))


def deduplicate_batch(
    release: Release, batch_df: DataFrame, id_column: str, time_column: str
) -> DataFrame:
    """Deduplicate a batch, also against earlier batches, and materialize it. New ids are recorded in this release.

    Duplicates are exact copies, so they share an event time. The seen-ids table is partitioned by event week, and a
    batch reads only the weeks it touches, however long the stream has run and however late a duplicate arrives.
    """
    week = epoch_week(time_column)
    deduped_df, metrics = materialize_with_metrics(
        batch_df.distinct(), weeks=F.collect_set(week)
    )
    if SEEN_IDS_TABLE in release.store.tables:
        deduped_df = materialize(
            deduped_df.join(
                release.store.read_parts(SEEN_IDS_TABLE, metrics["weeks"]),
                id_column,
                "anti",
            )
        )
    elif "batch_no" in release.notes:
        raise StoreError(
            f"{release.store.location} has no ledger of ids; start the stream in a new location"
        )
    release.append(SEEN_IDS_TABLE, deduped_df.select(id_column, time_column), part=week)
    return deduped_df


def publish_batches(
    job_name: str,
    stream: DataFrame,
    output: str,
    write_batch: Callable[[Release, DataFrame], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start the stream, calling ``write_batch`` to write each micro-batch as one release of the store at ``output``.

    Spark may replay the last batch after a restart. The batch id is committed atomically with the results, so
    a replayed batch is detected and skipped.
    """
    spark = stream.sparkSession
    store = Store(spark, output)
    checkpoint = f"{store.location}/_checkpoint"
    if store.notes.get("stream", job_name) != job_name:
        raise StoreError(f"{output} belongs to the stream {store.notes['stream']!r}")
    if "batch_no" in store.notes and not list_names(spark, checkpoint):
        raise StoreError(
            f"{checkpoint} is gone, so new batches could not be told from published ones"
        )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.notes.get("batch_no", -1):
            return
        with scratch_scope(spark), store.publish() as release:
            write_batch(release, batch_df)
            release.notes.update(stream=job_name, batch_no=batch_id)

    writer = stream.writeStream.foreachBatch(commit_batch).option(
        "checkpointLocation", checkpoint
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()
