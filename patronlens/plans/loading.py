"""Jobs that ingest CSV deliveries into a typed table and quarantine rejected lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronlens.operators.deliveries import (
    ACCEPTED,
    select_accepted_rows,
    classify_lines,
    summarise_files,
    profile_files,
    refused_lines,
)
from patronlens.session import run_concurrently
from patronlens.sources.lines import read_delivery
from patronlens.sources.loaded import read_loaded_table
from patronlens.sources.scratch import materialize
from patronlens.sources.store import Release, Store
from patronlens.sources.tables import Source


def load_job(spark: SparkSession, delivery: Source, output: str) -> DataFrame:
    """Load a directory of CSV files, or a table of their lines, and return all rows accepted so far.

    Publishes ``snapshot``, ``quarantine`` and a ``ledger`` with one row per file; read them with
    :func:`read_loaded_table`. Reloading a file with the same name replaces its previously loaded rows.
    """
    store = Store(spark, output)
    with store.publish() as release:
        load_lines(release, read_delivery(spark, delivery))
    return read_loaded_table(store, "snapshot")


def check_job(spark: SparkSession, delivery: Source, output: str) -> DataFrame:
    """Validate a delivery without loading it, and publish the rejected lines as ``refused_lines``."""
    with Store(spark, output).publish() as release:
        return release.replace(
            "refused_lines",
            refused_lines(classify_lines(read_delivery(spark, delivery))),
        )


def profile_job(spark: SparkSession, delivery: Source, output: str) -> DataFrame:
    """Publish a ``profile`` of any CSV files with a header row: each column's inferred type, missing values and statistics."""
    with Store(spark, output).publish() as release:
        return release.replace("profile", profile_files(read_delivery(spark, delivery)))


def load_lines(release: Release, lines: DataFrame) -> None:
    """Append the accepted rows, rejected lines and ledger entries, tagged with the release version as ``load_no``."""
    classified_df = materialize_classified_lines(lines)
    load_no = F.lit(release.version)
    run_concurrently(
        lines.sparkSession,
        lambda: release.append(
            "snapshot",
            select_accepted_rows(classified_df).withColumn("load_no", load_no),
        ),
        lambda: release.append(
            "quarantine", refused_lines(classified_df).withColumn("load_no", load_no)
        ),
        lambda: release.append(
            "ledger", summarise_files(classified_df).withColumn("load_no", load_no)
        ),
    )


def materialize_classified_lines(lines: DataFrame) -> DataFrame:
    """Classify and materialize the lines, nulling the raw text of accepted lines since it is not needed downstream."""
    rejected_text = F.when(F.col("status") != ACCEPTED, F.col("line_text"))
    return materialize(classify_lines(lines).withColumn("line_text", rejected_text))
