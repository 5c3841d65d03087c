"""Read delivered CSV files as a DataFrame of numbered lines."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronlens.operators.joins import join_small
from patronlens.schema import LINE_SCHEMA
from patronlens.sources.files import contains_parquet, get_root_depth
from patronlens.sources.scratch import materialize
from patronlens.sources.tables import Source, read_table


def read_delivery(spark: SparkSession, source: Source) -> DataFrame:
    """Read numbered lines from a directory of CSV files or from a table that already contains them."""
    if isinstance(source, str) and contains_parquet(spark, source) is False:
        return assign_line_numbers(
            with_file_metadata(
                spark.read.text(source, recursiveFileLookup=True), source
            )
        )
    return read_table(spark, source, LINE_SCHEMA.names).select(*LINE_SCHEMA.names)


def with_file_metadata(text_df: DataFrame, location: str) -> DataFrame:
    """Add the source file name and block offset to each row of a batch or streaming text source.

    File names are relative to ``location``, or to the last directory before a wildcard, so files with the
    same name in different directories do not collide.
    """
    root_pattern = f"^[^:/]+:(//[^/]*)?(/[^/]+){{{get_root_depth(text_df.sparkSession, location)}}}/"
    return text_df.selectExpr(
        f"url_decode(replace(regexp_replace(_metadata.file_path, '{root_pattern}', ''), '+', '%2B')) as file_name",
        "_metadata.file_block_start as block",
        "value as line_text",
    )


def assign_line_numbers(text_df: DataFrame) -> DataFrame:
    """Assign per-file line numbers without requiring a single task to read a whole file.

    Each task reads a block's lines in order and assigns consecutive IDs, which are materialized to keep them
    stable. Per-block offsets, derived from the file's cumulative line counts, convert the IDs to line numbers.
    """
    lines_df = materialize(text_df.withColumn("id", F.monotonically_increasing_id()))
    cumulative_line_count = F.sum("size").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    offsets_df = (
        lines_df.groupBy("file_name", "block")
        .agg(F.count("*").alias("size"), F.max("id").alias("last_id"))
        .select(
            "file_name",
            "block",
            (cumulative_line_count - F.col("last_id")).alias("shift"),
        )
    )
    joined_df = join_small(lines_df, offsets_df, ["file_name", "block"])
    return joined_df.selectExpr("file_name", "id + shift as line_no", "line_text")


def fingerprint(spark: SparkSession, location: str) -> str:
    """Return a metadata fingerprint that changes when a file is added, removed or rewritten. No file is opened."""
    files_df = spark.read.load(location, format="binaryFile", recursiveFileLookup=True)
    n_files, digest = files_df.agg(
        F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{n_files}:{digest}"
