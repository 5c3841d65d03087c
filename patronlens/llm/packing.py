"""Sequence packing: bin-pack documents into training windows by multiway differencing (Karmarkar and Karp, 1982).

``tokenize_into_pieces`` tokenizes, ``pack_pieces`` assigns each piece to a window, and ``assemble_windows`` builds
the padded windows. A document is split only if it is longer than a window. Token ids are stored as little-endian
unsigned 32-bit integers in a binary column, which a data loader can map without parsing.
"""

import heapq
from bisect import insort
from collections.abc import Iterator, Sequence
from functools import partial
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from patronlens.llm.batches import lengths_to_offsets, iter_text_chunks
from patronlens.llm.corpus import (
    broadcast_with_code,
    doc_id,
    sanitize_text,
    configure_arrow_batch_size,
    row_struct,
)
from patronlens.llm.tokenizer import TextEncoder, Tokenizer
from patronlens.sources.scratch import materialize

_TOKEN_ID_DTYPE = np.dtype("<u4")
_CHUNK_BYTES = 4 * 2**20
_WINDOW_BITS = 24
_get_load = itemgetter(0)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer: Tokenizer, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each row, append ``end_id`` and split after every ``capacity`` tokens. Requires no shuffle.

    Each piece has ``doc_id``, ``start`` (its token offset in the document), ``length``, ``doc_tokens`` and ``ids``.
    A null or empty text yields only ``end_id``, and duplicate rows yield duplicate pieces.
    """
    configure_arrow_batch_size(docs.sparkSession)
    encoder = broadcast_with_code(docs.sparkSession, TextEncoder(tokenizer))
    return docs.select(doc_id(), sanitize_text()).mapInArrow(
        partial(_tokenize_and_split, encoder, capacity, end_id),
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int, pool_size: int = 2000) -> DataFrame:
    """Assign each piece a window ``sequence_id`` and an ``offset`` within it, replacing columns of those names.

    Each piece needs a ``length`` from 1 to ``capacity``; other columns are passed through. The pieces are
    materialized once and hash-partitioned into pools of about ``pool_size``, which spreads out duplicate rows too.
    Each pool is packed independently. Window ids are unique but not consecutive.
    """
    unassigned = pieces.drop("sequence_id", "offset")
    materialized = materialize(
        unassigned.select(
            row_struct(), "length", F.monotonically_increasing_id().alias("serial")
        )
    )
    n_pools = max(1, ceil(materialized.count() / pool_size))
    pools = materialized.withColumn(
        "pool", F.pmod(F.xxhash64("serial"), F.lit(n_pools))
    ).groupBy("pool")

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("serial")
        lengths = pool["length"].to_numpy()
        windows = fill_windows(lengths.tolist(), capacity)
        sizes = [len(window) for window in windows]
        order = np.concatenate(windows)
        token_offsets = lengths_to_offsets(lengths[order])
        return pa.table(
            {
                "row": pool["row"].take(order),
                "sequence_id": (pool["pool"][0].as_py() << _WINDOW_BITS)
                + np.repeat(np.arange(len(sizes)), sizes),
                "offset": token_offsets[:-1]
                - np.repeat(token_offsets[lengths_to_offsets(sizes)[:-1]], sizes),
            }
        )

    schema = (
        StructType([materialized.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return pools.applyInArrow(pack_pool, schema).select(
        "row.*", "sequence_id", "offset"
    )


def assemble_windows(packed: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Return one row per window: ``ids`` padded to ``capacity``, unpadded ``n_tokens``, and ``pieces`` for masking."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "length", "doc_id", "start", "ids"))
    )
    windows = packed.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return windows.select(
        "sequence_id",
        F.rpad(
            ids,
            capacity * _TOKEN_ID_DTYPE.itemsize,
            F.lit(np.array(pad_id, _TOKEN_ID_DTYPE).tobytes()),
        ).alias("ids"),
        "n_tokens",
        F.transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


def fill_windows(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Bin-pack pieces into windows of at most ``capacity`` and return the piece indices in each window.

    Differencing starts with the lower bound on the number of windows, so they all end up close to capacity.
    Overflowing windows are partitioned again; their total exceeds their capacity, so this adds at least one window.
    """
    if not all(0 < length <= capacity for length in lengths):
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    packed = [[piece] for piece, length in enumerate(lengths) if length == capacity]
    pending = {
        piece: length for piece, length in enumerate(lengths) if length < capacity
    }
    while pending:
        windows = balanced_partition(pending, ceil(sum(pending.values()) / capacity))
        packed += [pieces for load, pieces in windows if load <= capacity]
        pending = {
            piece: lengths[piece]
            for load, pieces in windows
            if load > capacity
            for piece in pieces
        }
    return packed


def balanced_partition(
    lengths: dict[int, int], n_windows: int
) -> list[tuple[int, list[int]]]:
    """Return at most ``n_windows`` (load, pieces) pairs by ascending load, using the largest differencing method.

    Each piece starts as its own partial partition. The two with the largest spread between their maximum and minimum
    load are merged, pairing the fullest windows with the emptiest, until one remains. Empty windows are omitted.
    """
    partitions = [
        (-length, piece, [(length, [piece])]) for piece, length in lengths.items()
    ]
    heapq.heapify(partitions)
    while len(partitions) > 1:
        _, tiebreaker, partition = heapq.heappop(partitions)
        merged = _merge_partitions(partition, partitions[0][2], n_windows)
        spread = _get_load(merged[-1]) - (
            _get_load(merged[0]) if len(merged) == n_windows else 0
        )
        heapq.heapreplace(partitions, (-spread, tiebreaker, merged))
    return partitions[0][2]


def _merge_partitions(left: list, right: list, n_windows: int) -> list:
    """Pair each side's fullest windows with the other's empty ones, and the rest in opposite order of load."""
    longer, shorter = (left, right) if len(left) >= len(right) else (right, left)
    n_paired = max(0, len(longer) + len(shorter) - n_windows)
    pairs = zip(longer[:n_paired], reversed(shorter[:n_paired]))
    merged = [
        (load + other_load, pieces + other_pieces)
        for (load, pieces), (other_load, other_pieces) in pairs
    ]
    del longer[:n_paired]
    for window in merged + shorter[n_paired:]:
        insort(longer, window, key=_get_load)
    return longer


def _tokenize_and_split(
    encoder: Broadcast, capacity: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
        encoded = encoder.value.encode(chunk["text"])
        doc_offsets = encoded.offsets.to_numpy().astype(np.int64)
        ids = np.insert(
            encoded.values.to_numpy().astype(_TOKEN_ID_DTYPE), doc_offsets[1:], end_id
        )
        doc_tokens = np.diff(doc_offsets) + 1
        n_pieces = -(-doc_tokens // capacity)
        doc_indices = np.repeat(np.arange(len(chunk)), n_pieces)
        starts = (
            np.arange(len(doc_indices)) - lengths_to_offsets(n_pieces)[doc_indices]
        ) * capacity
        lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
        byte_offsets = (lengths_to_offsets(lengths) * _TOKEN_ID_DTYPE.itemsize).astype(
            np.int32
        )
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(doc_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": doc_tokens[doc_indices],
                "ids": pa.Array.from_buffers(pa.binary(), len(doc_indices), buffers),
            }
        )
