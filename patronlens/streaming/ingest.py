"""Streaming ingestion of CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from patronlens.plans.loading import load_lines
from patronlens.schema import LINE_SCHEMA
from patronlens.sources.files import contains_parquet
from patronlens.sources.lines import assign_line_numbers, with_file_metadata
from patronlens.sources.store import Release
from patronlens.sources.tables import Source
from patronlens.streaming.runner import (
    build_stream_reader,
    read_stream,
    publish_batches,
)


def start_ingest(
    spark: SparkSession, landing: Source, output: str, *, every: str | None = None
) -> StreamingQuery:
    """Ingest each CSV file moved into the landing directory exactly once, using the same logic as the batch load.

    ``landing`` may also hold numbered lines as Parquet, provided that all lines of a file arrive together.
    """
    if isinstance(landing, DataFrame) or contains_parquet(spark, landing):
        # Parquet files that arrive together must share a micro-batch, or a CSV file could be split across batches.
        lines = read_stream(spark, landing, LINE_SCHEMA, in_steps=False)
        return publish_batches("ingest", lines, output, load_lines, every)

    def write_batch(release: Release, batch_df: DataFrame) -> None:
        load_lines(release, assign_line_numbers(batch_df))

    text_stream = build_stream_reader(spark).text(landing, recursiveFileLookup=True)
    return publish_batches(
        "ingest", with_file_metadata(text_stream, landing), output, write_batch, every
    )
