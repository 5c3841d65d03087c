"""Read and write RFC 4180 CSV files (UTF-8, comma-separated, with a header row)."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from patronlens.functions.expressions import quoted

# Spark's defaults would escape quotes with backslashes, trim fields and truncate timestamps to milliseconds.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Cap the file size: multiline CSV is not splittable, so each file is read by a single task.
_RECORDS_PER_FILE = 2_000_000


@dataclass(frozen=True)
class SingleLineCsv:
    """Location of CSV files with no embedded line breaks, so each file can be split across tasks."""

    location: str


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` to a new CSV directory, encoding nulls as empty fields and empty strings as ``""``."""
    timestamp_casts = {
        name: df[quoted(name)].cast("string")
        for name, dtype in df.dtypes
        if dtype == "timestamp_ntz"
    }
    writer = df.withColumns(timestamp_casts).write.options(
        **_CSV_OPTIONS, maxRecordsPerFile=_RECORDS_PER_FILE
    )
    writer.partitionBy(*partition_by).csv(path, lineSep="\n")


def read_csv(
    spark: SparkSession,
    location: str | list[str],
    schema: StructType | None = None,
    *,
    infer_types: bool = False,
    line_end: str | None = None,
    single_line: bool = False,
) -> DataFrame:
    """Read CSV files that share a header, failing on a header mismatch.

    Column types come from ``schema``. Without one, all columns are strings unless ``infer_types`` enables schema
    inference, which costs an extra pass. Setting ``line_end`` preserves carriage returns inside quoted fields.
    Each file is read by a single task unless ``single_line`` declares that no record spans multiple lines.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=not single_line, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(
        location, schema=schema, inferSchema=infer_types, lineSep=line_end
    )
