"""Five-stage pipeline that turns raw documents into packed training windows.

Each stage takes ``(spark, docs, sf_dir)``, processes the full output of the previous stage, and is materialized as
Parquet in the session's shared directory before the next one starts. All but the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronlens.llm import mixing
from patronlens.llm.language import fit_language_model, filter_identified_languages
from patronlens.llm.line_dedup import remove_duplicate_blocks
from patronlens.llm.near_duplicates import drop_near_duplicates
from patronlens.llm.queries import (
    build_balanced_mixture,
    documents,
    build_window_manifest,
)
from patronlens.sources.scratch import materialize


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters or match none of the languages learned from the labelled rows."""
    return filter_identified_languages(docs, fit_language_model(docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove blocks that also occur in an earlier document, then drop documents left with only whitespace."""
    deduplicated = remove_duplicate_blocks(docs, count_as=None).filter(
        F.col("text").rlike(r"\S")
    )
    return deduplicated.withColumn("n_chars", F.length("text").cast("long"))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each group sharing 80% of its five-word shingles. Texts without words are kept."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the balanced mixture. A null source, language or topic is treated as its own category."""
    return mixing.sample(docs, build_balanced_mixture(docs))


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in a window. Null text is treated as empty."""
    return build_window_manifest(docs)


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("mix_sources", mix_sources),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in a data directory. An empty table yields an empty result."""
    docs = documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
