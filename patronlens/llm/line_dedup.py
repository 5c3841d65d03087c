"""Line-level deduplication: use pairwise alignment to remove blocks of lines that occur in an earlier document.

An anchor is the hash of a minimal block: a single line or, if the line is too short, that line extended forwards and,
separately, backwards. Every non-blank line of a shared block is therefore covered by an anchor within that block.
Each anchor maps to the first document containing it, and the resulting candidate pairs are aligned. This gives at most
two pairs per line, even among a million duplicates. Alignment runs on hashes, so it does not shuffle the text.

Long documents are split into pages, and each page is aligned only with the source pages its anchors map to. The cost
therefore stays linear in a document's line count, even if it quotes, or is quoted by, a million other documents.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronlens.functions.expressions import with_pushdown_barrier
from patronlens.llm.batches import build_list_array, lengths_to_offsets
from patronlens.llm.corpus import document_key, configure_arrow_batch_size, row_struct
from patronlens.llm.patience import find_matching_blocks
from patronlens.operators.joins import join_lookup
from patronlens.sources.scratch import materialize

_TRIM_CHARS = " \t\r"

_DOC_KEY_SCHEMA = "doc struct<doc_id: long, text_hash: long>"
_LINES_SCHEMA = "hashes array<long>, anchors array<long>, starts array<int>, ends array<int>, repeats array<boolean>"
_PAGE_SCHEMA = f"{_DOC_KEY_SCHEMA}, page int, {_LINES_SCHEMA}"
_BLOCK_SCHEMA = (
    f"{_DOC_KEY_SCHEMA}, first_line int, n_lines int, source_id long, source_line int"
)


@dataclass(frozen=True)
class LineDedupConfig:
    """Deduplication settings. Shared blocks of at least ``min_block_chars`` are removed at any document frequency.

    Each alignment covers ``page_lines`` lines of each document. Blocks that span page boundaries are still detected.
    """

    min_block_chars: int = 50
    page_lines: int = 256

    def __post_init__(self):
        if self.min_block_chars < 1 or self.page_lines < 1:
            raise ValueError(
                "a block needs at least one character and a page at least one line"
            )


class _Page(NamedTuple):
    hashes: list[int]
    anchors: list[int]
    starts: list[int]
    ends: list[int]


def find_duplicate_blocks(
    docs: DataFrame, overlap: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Return duplicate blocks: ``doc`` (key), ``first_line`` (zero-based), ``n_lines``, ``source_id``, ``source_line``.

    Text is split on line feeds and lines are trimmed before comparison. Blank lines are removed only as part of a block.
    Documents are ordered by id, so rows with the same id are not compared. Rows with a null id or text are ignored.
    Moved and repeated blocks are also detected. The returned blocks may overlap.
    """
    configure_arrow_batch_size(docs.sparkSession)
    lines = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(_TRIM_CHARS))
    )
    lines_df = docs.dropna(subset=["doc_id", "text"]).select(
        document_key(), lines.alias("lines")
    )
    hashes = F.transform("lines", lambda line: F.xxhash64(line))
    sizes = F.transform("lines", F.length)
    hashed_df = lines_df.select(
        "doc", hashes.alias("hashes"), sizes.alias("sizes")
    ).distinct()
    pages_df = materialize(
        hashed_df.mapInArrow(partial(_paginate, overlap), _PAGE_SCHEMA)
    )

    pairs_df = materialize(_find_candidate_page_pairs(pages_df))
    target_df = pages_df.select("doc", "page", *_Page._fields)
    source_df = pages_df.select("doc.doc_id", "page", *_Page._fields)
    source_df = source_df.toDF(
        "source_id", "source_page", *(f"source_{name}" for name in _Page._fields)
    )
    joined_df = join_lookup(pairs_df, source_df, ["source_id", "source_page"]).join(
        target_df, ["doc", "page"]
    )
    return joined_df.mapInArrow(_align_pages, _BLOCK_SCHEMA)


def remove_duplicate_blocks(
    docs: DataFrame,
    overlap: LineDedupConfig = LineDedupConfig(),
    count_as: str | None = "lines_deleted",
) -> DataFrame:
    """Remove duplicate blocks from each row's ``text``. If set, column ``count_as`` holds the number of lines removed.

    Everything else is preserved byte for byte. A full duplicate ends up with empty text, and null text stays null.
    """
    line_numbers = F.explode(
        F.sequence("first_line", F.col("first_line") + F.col("n_lines") - 1)
    )
    duplicate_lines_df = find_duplicate_blocks(docs, overlap).select(
        "doc", line_numbers.alias("number")
    )
    deletions_df = materialize(
        duplicate_lines_df.groupBy("doc").agg(F.collect_set("number").alias("deleted"))
    )

    joined_df = join_lookup(
        docs.select(document_key(), row_struct()), deletions_df, ["doc"], "left"
    )
    lines = F.when(F.isnotnull("deleted"), F.split("row.text", "\n"))
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.array_size("lines") - 1), "deleted"
    )
    deduped_text = F.array_join(
        F.transform(retained_indices, lambda idx: F.get("lines", idx)), "\n"
    )
    deduped_df = joined_df.withColumn("lines", lines).withColumn(
        "text", with_pushdown_barrier(F.coalesce(deduped_text, "row.text"))
    )
    row = F.col("row").withField("text", F.col("text"))
    if count_as:
        row = row.withField(count_as, F.coalesce(F.array_size("deleted"), F.lit(0)))
    return deduped_df.select(row.alias("row")).select("row.*")


def _find_candidate_page_pairs(pages_df: DataFrame) -> DataFrame:
    """Return the page pairs to align: ``doc``, ``page``, ``source_id``, ``source_page``."""
    exploded_anchors = F.inline(F.arrays_zip("anchors", "repeats")).alias(
        "anchor", "is_repeat"
    )
    first_occurrences_df = pages_df.select(
        "doc.doc_id", "page", exploded_anchors
    ).filter("not is_repeat")
    sources_df = first_occurrences_df.groupBy("anchor").agg(
        F.min("doc_id").alias("source_id"),
        F.min_by("page", "doc_id").alias("source_page"),
        F.count("*").alias("n_docs"),
    )
    anchors_df = pages_df.select("doc", "page", F.explode("anchors").alias("anchor"))
    matched_df = join_lookup(
        anchors_df,
        materialize(sources_df.filter("n_docs > 1").drop("n_docs")),
        ["anchor"],
    )
    return (
        matched_df.filter("source_id < doc.doc_id")
        .select("doc", "page", "source_id", "source_page")
        .distinct()
    )


def _paginate(
    overlap: LineDedupConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split documents into pages and yield those on which at least one anchor starts.

    A page is identified by its first line number, and ``starts`` and ``ends`` are relative to that line. ``repeats``
    flags anchors already seen in the same document. ``hashes`` extends one minimal block past the end of the page,
    which is the furthest its anchors can extend.
    """
    for batch in filter(len, batches):
        hashes, sizes = (
            batch["hashes"].flatten().to_numpy(),
            batch["sizes"].flatten().to_numpy(),
        )
        n_lines = batch["sizes"].value_lengths().to_numpy()
        doc_indices = np.repeat(np.arange(len(batch)), n_lines)
        doc_offsets = lengths_to_offsets(n_lines)
        char_offsets = lengths_to_offsets(sizes)
        line_numbers = np.arange(len(doc_indices)) - doc_offsets[doc_indices]
        starts, ends = _find_minimal_blocks(
            char_offsets, doc_indices, overlap.min_block_chars
        )
        anchors = _hash_anchors(hashes, starts, ends)

        page_starts = np.flatnonzero(line_numbers % overlap.page_lines == 0)
        page_ends = np.append(page_starts[1:], len(doc_indices))
        extended_ends = np.searchsorted(
            char_offsets, char_offsets[page_ends] + overlap.min_block_chars
        )
        extended_ends = np.minimum(
            extended_ends, doc_offsets[doc_indices[page_starts] + 1]
        )
        page_hashes = np.concatenate(
            [hashes[start:end] for start, end in zip(page_starts, extended_ends)]
        )
        n_anchors = np.searchsorted(starts, page_ends) - np.searchsorted(
            starts, page_starts
        )
        anchor_page_starts = np.repeat(page_starts, n_anchors)
        yield pa.record_batch(
            {
                "doc": batch["doc"].take(doc_indices[page_starts]),
                "page": line_numbers[page_starts].astype(np.int32),
                "hashes": build_list_array(page_hashes, extended_ends - page_starts),
                "anchors": build_list_array(anchors, n_anchors),
                "starts": build_list_array(
                    (starts - anchor_page_starts).astype(np.int32), n_anchors
                ),
                "ends": build_list_array(
                    (ends - anchor_page_starts).astype(np.int32), n_anchors
                ),
                "repeats": build_list_array(
                    _flag_repeated_anchors(doc_indices[starts], anchors), n_anchors
                ),
            }
        ).filter(n_anchors > 0)


def _find_minimal_blocks(
    char_offsets: np.ndarray, doc_indices: np.ndarray, min_chars: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted starts and exclusive ends of the minimal blocks that begin or end at each non-blank line."""
    lines = np.flatnonzero(np.diff(char_offsets))
    n_offsets = len(char_offsets)
    starts = np.append(
        lines,
        np.searchsorted(char_offsets, char_offsets[lines + 1] - min_chars, "right") - 1,
    )
    ends = np.append(
        np.searchsorted(char_offsets, char_offsets[lines] + min_chars), lines + 1
    )
    is_same_doc = doc_indices.take(starts, mode="clip") == doc_indices.take(
        ends - 1, mode="clip"
    )
    is_valid = is_same_doc & (starts >= 0) & (ends < n_offsets)
    return np.divmod(
        np.unique(starts[is_valid] * n_offsets + ends[is_valid]), n_offsets
    )


def _hash_anchors(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    anchors = hashes[starts].view(np.uint64)
    for idx in np.flatnonzero(ends > starts + 1):
        anchors[idx] = xxhash.xxh3_64_intdigest(hashes[starts[idx] : ends[idx]])
    return anchors.view(np.int64)


def _flag_repeated_anchors(doc_indices: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    order = np.argsort(anchors, kind="stable")
    is_repeat = np.zeros(len(order), bool)
    is_repeat[order[1:]] = (np.diff(anchors[order]) == 0) & (
        np.diff(doc_indices[order]) == 0
    )
    return is_repeat


def _align_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_pages(batch: pa.RecordBatch, prefix: str = "") -> Iterator[_Page]:
        columns = (batch[prefix + name] for name in _Page._fields)
        return (
            _Page(*(field.values.to_numpy().tolist() for field in row))
            for row in zip(*columns)
        )

    for batch in batches:
        page_pairs = zip(iter_pages(batch, "source_"), iter_pages(batch))
        blocks = [
            (idx, *block)
            for idx, pair in enumerate(page_pairs)
            for block in _find_shared_blocks(*pair)
        ]
        pair_indices, source_lines, first_lines, n_lines = (
            np.array(blocks, np.int32).reshape(-1, 4).T
        )
        yield pa.record_batch(
            {
                "doc": batch["doc"].take(pair_indices),
                "first_line": batch["page"].to_numpy()[pair_indices] + first_lines,
                "n_lines": n_lines,
                "source_id": batch["source_id"].take(pair_indices),
                "source_line": batch["source_page"].to_numpy()[pair_indices]
                + source_lines,
            }
        )


def _find_shared_blocks(source: _Page, target: _Page) -> Iterator[tuple[int, int, int]]:
    """Yield (source line, target line, length) for the aligned anchors, extended over adjacent matching lines.

    A diff preserves order and matches each line only once, so unmatched target anchors are realigned until none remain.
    """
    common = set(source.anchors).intersection(target.anchors)
    source_indices, pending = (
        [idx for idx, anchor in enumerate(page.anchors) if anchor in common]
        for page in (source, target)
    )
    source_anchors = [source.anchors[idx] for idx in source_indices]
    while pending:
        aligned = set()
        for source_pos, target_pos, n_anchors in find_matching_blocks(
            source_anchors, [target.anchors[idx] for idx in pending]
        ):
            for i, j in zip(
                source_indices[source_pos : source_pos + n_anchors],
                pending[target_pos : target_pos + n_anchors],
            ):
                if j not in aligned:
                    source_start = source.starts[i]
                    target_start = target.starts[j]
                    source_line, first_line, n_lines = _extend_match(
                        source.hashes, target.hashes, source_start, target_start
                    )
                    end_idx = bisect_right(target.ends, first_line + n_lines)
                    aligned.update(
                        [j], range(bisect_left(target.starts, first_line), end_idx)
                    )
                    yield source_line, first_line, n_lines
        pending = [idx for idx in pending if idx not in aligned]


def _extend_match(
    source: list[int], target: list[int], i: int, j: int
) -> tuple[int, int, int]:
    """Extend the match of ``source[i]`` and ``target[j]`` in both directions, returning both starts and the length."""
    length = 1
    while i and j and source[i - 1] == target[j - 1]:
        i, j, length = i - 1, j - 1, length + 1
    while (
        i + length < len(source)
        and j + length < len(target)
        and source[i + length] == target[j + length]
    ):
        length += 1
    return i, j, length
