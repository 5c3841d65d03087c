"""Exact token counts without tokenizing the full corpus.

Each distinct pre-token is encoded once. The resulting piece counts are joined to the per-document pre-token
frequencies and summed, so a document's token ids are never materialized.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronlens.llm.batches import iter_text_chunks
from patronlens.llm.corpus import (
    broadcast_with_code,
    doc_id,
    sanitize_text,
    configure_arrow_batch_size,
)
from patronlens.llm.tokenizer import Tokenizer, split_pretokens
from patronlens.sources.scratch import materialize

_CHUNK_BYTES = 4 * 2**20
_LEVELS_PER_DOUBLING = 4
_ENTRY_OVERHEAD_BYTES = 8


def count_pretoken_pieces(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return each distinct ``pretoken`` in the corpus with its ``occurrences`` and its number of ``pieces``."""
    configure_arrow_batch_size(docs.sparkSession)
    broadcast_tokenizer = broadcast_with_code(docs.sparkSession, tokenizer)

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            pieces = broadcast_tokenizer.value.encode_pretokens(
                chunk["text"]
            ).value_lengths()
            yield pa.record_batch(
                {"pretoken": chunk["text"], "occurrences": chunk["n"], "pieces": pieces}
            )

    partial_counts = docs.select(sanitize_text()).mapInArrow(
        _count_pretokens, "text string, n long"
    )
    pretoken_counts = partial_counts.groupBy("text").agg(F.sum("n").alias("n"))
    return pretoken_counts.mapInArrow(
        count_pieces, "pretoken string, occurrences long, pieces int"
    )


def count_tokens(
    docs: DataFrame, tokenizer: Tokenizer, broadcast_bytes: int = 16 * 2**20
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` per document, as if each full text were tokenized.

    The join is split by frequency to avoid skew. The most frequent pre-tokens (the hot keys) are broadcast, up to
    ``broadcast_bytes``, and joined map-side. The remaining keys are rare, so they shuffle evenly. The split
    threshold does not affect the result.

    Null text is treated as empty. Rows with the same id (including null) and text count as one document.
    """
    vocabulary = materialize(count_pretoken_pieces(docs, tokenizer))
    vocabulary = vocabulary.withColumn(
        "level", F.floor(F.log2("occurrences") * _LEVELS_PER_DOUBLING)
    )
    is_frequent = F.col("level") > _find_max_rare_level(vocabulary, broadcast_bytes)
    frequent = vocabulary.filter(is_frequent).select("pretoken", "pieces").toArrow()
    rare = vocabulary.filter(~is_frequent).select("pretoken", "pieces")

    frequencies = docs.select(
        doc_id(), F.xxhash64("text").alias("version"), sanitize_text()
    ).mapInArrow(
        partial(
            _join_frequent_pretokens, docs.sparkSession.sparkContext.broadcast(frequent)
        ),
        "doc_id long, version long, pretoken string, frequency long, n_bytes long",
    )
    # Subtotal rows have a null pre-token, so salt the join key to distribute them across tasks.
    salt = F.when(F.isnull("pretoken"), F.hash("doc_id", "version")).otherwise(0)
    joined = frequencies.withColumn("spread", salt).join(
        rare.withColumn("spread", F.isnull("pretoken").cast("int")),
        ["pretoken", "spread"],
        "left",
    )
    totals = joined.groupBy("doc_id", "version").agg(
        F.max("n_bytes").alias("n_bytes"),
        F.expr("sum(frequency * nvl2(pretoken, pieces, 1)) div count(n_bytes)").alias(
            "n_tokens"
        ),
    )
    return totals.drop("version")


def _find_max_rare_level(vocabulary: DataFrame, budget_bytes: int) -> int:
    """Return the highest frequency level that does not fit in the broadcast, or -1. At most 256 levels exist."""
    entry_bytes = F.octet_length("pretoken") + _ENTRY_OVERHEAD_BYTES
    for level, level_bytes in sorted(
        vocabulary.groupBy("level").agg(F.sum(entry_bytes)).collect(), reverse=True
    ):
        budget_bytes -= level_bytes
        if budget_bytes < 0:
            return level
    return -1


def _count_pretokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
        pretokens = split_pretokens(chunk["text"])
        yield pa.record_batch(
            {"text": pretokens.distinct, "n": np.bincount(pretokens.codes)}
        )


def _join_frequent_pretokens(
    frequent: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each document, emit one subtotal row for its frequent pre-tokens and one row per rare pre-token."""
    for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
        pretokens = split_pretokens(chunk["text"])
        lookup_indices = pretokens.places_in(frequent.value["pretoken"])
        pieces = np.append(frequent.value["pieces"].to_numpy(), 0)[lookup_indices]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "version": chunk["version"],
                "pretoken": pa.nulls(len(chunk), pa.string()),
                "frequency": np.add.reduceat(
                    pieces[pretokens.codes], pretokens.offsets[:-1], dtype=np.int64
                ),
                "n_bytes": pc.binary_length(chunk["text"]).cast(pa.int64()),
            }
        )
        rare_positions = np.flatnonzero((lookup_indices < 0)[pretokens.codes])
        pair_keys, frequencies = np.unique(
            pretokens.owners(rare_positions) * len(lookup_indices)
            + pretokens.codes[rare_positions],
            return_counts=True,
        )
        doc_indices, codes = np.divmod(pair_keys, len(lookup_indices))
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(doc_indices),
                "version": chunk["version"].take(doc_indices),
                "pretoken": pretokens.distinct.take(codes),
                "frequency": frequencies,
                "n_bytes": pa.nulls(len(pair_keys), pa.int64()),
            }
        )
