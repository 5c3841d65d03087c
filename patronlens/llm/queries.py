"""Entry points that run the corpus operators with production settings, each taking ``(spark, data_dir)``.

``data_dir`` contains ``documents.parquet`` (doc_id, text, lang, source, n_chars) and ``embeddings.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronlens.llm import mixing, vector_search
from patronlens.llm.credentials import HIGH_CONFIDENCE_KINDS, find_secrets
from patronlens.llm.language import fit_language_model, identify_languages
from patronlens.llm.line_dedup import remove_duplicate_blocks
from patronlens.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from patronlens.llm.packing import tokenize_into_pieces, pack_pieces
from patronlens.llm.personal_data import find_personal_data, fit_tagger_unlabelled
from patronlens.llm.personal_patterns import PATTERN_KINDS
from patronlens.llm.spans import count_spans_of_kind, format_spans
from patronlens.llm.token_counts import count_tokens
from patronlens.llm.tokenizer import load_tokenizer
from patronlens.sources.tables import read_table

WINDOW_TOKENS = 2048
CONTEXT_LIMIT = 4096
END_OF_DOCUMENT = 1

# DuckDB SQL equivalent of nearest_vectors.
NEAREST_VECTORS_SQL = """
with vectors as (
    select vec_id, list_transform(embedding, lambda x: floor(1024 * x::double)) as vector
    from embeddings
    where len(list_filter(embedding, lambda x: x is null or not isfinite(x))) = 0
),
scores as (
    select asked.vec_id as query_id, other.vec_id, list_dot_product(asked.vector, other.vector)::bigint as score
    from vectors asked join vectors other on asked.vec_id != other.vec_id
    where asked.vec_id % 100 = 0
)
select query_id, (row_number() over (partition by query_id order by score desc, vec_id))::int as rank, vec_id, score
from scores
qualify rank <= 10
"""


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, f"{data_dir}/documents.parquet", ("doc_id", "text"))


def build_balanced_mixture(docs: DataFrame) -> mixing.Mixture:
    """Build a mixture of 60% of the words, balanced by topic, language and source. Derives ``topic`` if it is missing."""
    topic = mixing.Margin(
        "topic",
        None if "topic" in docs.columns else mixing.keyword_topic(F.col("text")),
    )
    margins = [topic, mixing.Margin("lang"), mixing.Margin("source")]
    return mixing.calibrate_mixture(docs, margins, mixing.word_count(F.col("text")))


def build_window_manifest(docs: DataFrame) -> DataFrame:
    """Return each document piece's position in the training windows, with a checksum in place of its token ids."""
    pieces = tokenize_into_pieces(
        docs, load_tokenizer("word_bpe_49k.json"), WINDOW_TOKENS, END_OF_DOCUMENT
    )
    digests = pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_pieces(digests, WINDOW_TOKENS)


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's calibrated sampling probability and whether it is selected for the balanced mixture."""
    docs = documents(spark, data_dir)
    return mixing.draw(docs, build_balanced_mixture(docs))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours by inner product, excluding itself, of each vector whose id is divisible by 100."""
    vectors = vector_search.quantize(
        read_table(spark, f"{data_dir}/embeddings.parquet", ("vec_id", "embedding"))
    )
    index = vector_search.build_index(vectors)
    return vector_search.search_top_k(
        index, index.entries.filter("vec_id % 100 = 0"), k=10
    )


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The third of the documents flagged ``held_out`` is excluded from training."""
    docs = documents(spark, data_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at 85% similarity and whether the document is kept."""
    return find_near_duplicate_groups(
        documents(spark, data_dir), SimilarityConfig(percent=85)
    )


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the positions of each document's secrets and linked credential parts, without their values."""
    scanned = find_secrets(documents(spark, data_dir))
    return scanned.select(
        "doc_id", *_span_report_columns(F.col("secrets"), HIGH_CONFIDENCE_KINDS)
    )


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the blocks of lines that also appear in an earlier document."""
    return remove_duplicate_blocks(documents(spark, data_dir).select("doc_id", "text"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training windows and return one row per piece."""
    return build_window_manifest(documents(spark, data_dir))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the model's context limit."""
    counts = count_tokens(
        documents(spark, data_dir), load_tokenizer("piece_bpe_32k.model")
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_LIMIT)


def scan_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the positions of each document's personal data, without the values."""
    docs = documents(spark, data_dir)
    scanned = find_personal_data(docs, fit_tagger_unlabelled(docs))
    return scanned.select(
        "doc_id", *_span_report_columns(F.col("personal_data"), PATTERN_KINDS)
    )


def _span_report_columns(spans: Column, kinds: tuple[str, ...]) -> list[Column]:
    """Return per-kind counts and a checksum of the ``certain`` spans, for comparing scans, plus the list of all spans."""
    certain_spans = F.filter(spans, lambda span: span.certain)
    counts = [
        count_spans_of_kind(certain_spans, kind).alias(f"n_{kind}") for kind in kinds
    ]
    return [
        *counts,
        F.sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]
