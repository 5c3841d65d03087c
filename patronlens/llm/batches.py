"""Helpers for processing Arrow batches within a task, with memory usage independent of Spark's batch size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = 2**20
) -> Iterator[pa.RecordBatch]:
    """Yield slices of whole rows, each with about ``chunk_bytes`` of data in its ``text`` column."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
        starts = find_run_starts((np.cumsum(sizes) - sizes) // chunk_bytes)
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)
    # Python workers are reused across tasks, so an idle worker would otherwise retain this memory.
    pa.default_memory_pool().release_unused()


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def build_list_array(
    values: np.ndarray | pa.Array, lengths: Sequence[int] | np.ndarray
) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts: text i is ``codes[offsets[i]:offsets[i + 1]]``, as indices into ``distinct``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given position in ``codes``."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def places_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each distinct token's index in ``vocabulary``, or -1. The much larger vocabulary is only scanned."""
        codes = (
            pc.index_in(vocabulary, value_set=self.distinct).fill_null(-1).to_numpy()
        )
        vocab_indices = np.full(len(self.distinct), -1)
        vocab_indices[codes[codes >= 0]] = np.flatnonzero(codes >= 0)
        return vocab_indices


def split_texts(
    texts: pa.Array, find_boundaries: Callable[[np.ndarray], np.ndarray]
) -> TokenizedTexts:
    """Tokenize non-null texts losslessly. ``find_boundaries`` returns a mask of the UTF-8 bytes that start a token."""
    _, offset_buffer, data_buffer = pa.concat_arrays(
        [texts.cast(pa.string())]
    ).buffers()
    text_offsets = np.frombuffer(offset_buffer, np.int32, len(texts) + 1)
    is_boundary = np.append(
        find_boundaries(np.frombuffer(data_buffer, np.uint8, text_offsets[-1])), True
    )
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    encoded = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), data_buffer
    ).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(boundaries, text_offsets),
    )
