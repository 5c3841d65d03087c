"""Tests for pre-token encoding, token counts and sequence packing, using the tokenizer libraries as the reference."""

import os
import random
import zlib
from collections import defaultdict
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from patronlens.errors import ConfigurationError
from patronlens.llm import queries
from patronlens.llm.packing import (
    assemble_windows,
    balanced_partition,
    tokenize_into_pieces,
    fill_windows,
    pack_pieces,
)
from patronlens.llm.token_counts import count_tokens, count_pretoken_pieces
from patronlens.llm.tokenizer import TextEncoder, load_tokenizer
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    generate_text,
    read_documents,
)
from tests.support import assert_same_rows, collect_rows

PIECES = "piece_bpe_32k.model"
WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
FRAGMENTS = [
    *" \n\t\r.,;'▁\xa0\u2003\u3000\x85\x00\x1c\u0301ßΣ漢\U0001f600",
    "  ",
    "the",
    "A",
]
FRAGMENTS += ["'s", "12", "...", "<s>", "</s>", "<unk>", "<|endoftext|>", "<0x0A>"]
RNG = random.Random(2)
ROWS = [
    *enumerate(
        [
            *EDGE_CASE_TEXTS,
            "".join(FRAGMENTS),
            generate_text(RNG, 30_000),
            "漢字" * 3000,
            generate_text(RNG, 40, "ru"),
        ]
    )
]


def load_reference_encoder(name: str):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name == PIECES:
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", [PIECES, WORDS, BYTES])
def test_pretoken_encoding_matches_reference_regardless_of_cache_state(name):
    encoder = TextEncoder(load_tokenizer(name), capacity=20)
    reference_encode = load_reference_encoder(name)
    text_strategy = st.lists(
        st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=14
    ).map("".join)

    @given(st.lists(text_strategy, min_size=1, max_size=8))
    @settings(max_examples=200, deadline=None)
    def assert_matches_reference(texts):
        assert encoder.encode(pa.array(["cut off", *texts])[1:]).to_pylist() == list(
            map(reference_encode, texts)
        )

    assert_matches_reference()


def test_rejects_tokenizer_that_merges_across_words(tmp_path):
    cross_word_bpe = tokenizers.models.BPE({"f": 0, " ": 1, "f ": 2}, [("f", " ")])
    tokenizers.Tokenizer(cross_word_bpe).save(str(tmp_path / "merging.json"))
    with pytest.raises(ConfigurationError, match="merges across"):
        load_tokenizer("merging.json", str(tmp_path))


@pytest.mark.parametrize("broadcast_bytes", [0, 3000, 2**24])
def test_token_counts_are_exact_for_any_broadcast_threshold(spark, broadcast_bytes):
    rows = [*ROWS, *ROWS[-2:], (None, "no id"), (3, "same id, other text")]
    encode = load_reference_encoder(PIECES)
    expected = [
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in set(rows)
    ]
    assert_same_rows(
        collect_rows(
            count_tokens(
                create_corpus_df(spark, rows), load_tokenizer(PIECES), broadcast_bytes
            )
        ),
        expected,
    )


def test_each_distinct_pretoken_is_counted_once(spark):
    docs_df = create_corpus_df(
        spark, [(doc_id, "the cat, the unfathomable cat") for doc_id in range(9)]
    )
    counts_df = count_pretoken_pieces(docs_df, load_tokenizer(PIECES))
    assert sorted(collect_rows(counts_df))[1:] == [
        (" cat", 18, 1),
        (" the", 9, 1),
        (" unfathomable", 9, 4),
        (",", 9, 1),
    ]


def test_document_token_counts_match_reference(spark, small_data):
    encode = load_reference_encoder(PIECES)
    texts = {row["doc_id"]: row["text"] for row in read_documents(small_data)}
    sizes = [
        (doc_id, len(text.encode()), len(encode(text)))
        for doc_id, text in texts.items()
    ]
    assert_same_rows(
        collect_rows(queries.document_token_counts(spark, small_data)),
        [(*s, s[2] > 4096) for s in sizes],
    )


def test_balanced_partition_matches_karmarkar_karp_example():
    def get_window_loads(n_windows: int) -> list[int]:
        return [
            load
            for load, _ in balanced_partition(
                dict(enumerate([8, 7, 6, 5, 4])), n_windows
            )
        ]

    assert (get_window_loads(2), get_window_loads(3)) == ([14, 16], [8, 11, 11])


def test_window_count_increases_when_capacity_is_exceeded():
    assert len(fill_windows([8, 7, 6, 5, 4], 16)) == 2
    assert len(fill_windows([8, 7, 6, 5, 4], 15)) == 3
    assert len(fill_windows([1025] * 300, 2048)) == 300
    with pytest.raises(ValueError, match="from 1 to 4"):
        fill_windows([5], 4)


@given(st.lists(st.integers(1, 64), max_size=60))
@settings(deadline=None)
def test_each_piece_is_assigned_to_one_window_within_capacity(lengths):
    windows = fill_windows(lengths, 64)
    assert sorted(chain(*windows)) == list(range(len(lengths)))
    assert all(0 < sum(lengths[piece] for piece in window) <= 64 for window in windows)


def test_documents_round_trip_through_packed_windows(spark):
    rows = [*ROWS, (None, "no id")]
    encode = load_reference_encoder(WORDS)
    packed_df = pack_pieces(
        tokenize_into_pieces(
            create_corpus_df(spark, rows), load_tokenizer(WORDS), 512, 1
        ),
        512,
        pool_size=40,
    )
    pieces_by_doc = defaultdict(list)
    for window in assemble_windows(packed_df, 512, pad_id=70_000).collect():
        ids = np.frombuffer(window.ids, "<u4").tolist()
        assert ids[window.n_tokens :] == [70_000] * (512 - window.n_tokens)
        for piece in window.pieces:
            pieces_by_doc[piece.doc_id].append(
                (piece.start, ids[piece.offset : piece.offset + piece.length])
            )
    reconstructed = {
        doc_id: [token for _, ids in sorted(pieces) for token in ids]
        for doc_id, pieces in pieces_by_doc.items()
    }
    assert reconstructed == {doc_id: [*encode(text or ""), 1] for doc_id, text in rows}


def test_duplicate_rows_are_all_packed_and_distributed_across_pools(spark):
    pieces_df = spark.range(600).selectExpr(
        "7L as doc_id", "3L as length", "'old' as offset", "'x' as pool"
    )
    windows = (
        pack_pieces(pieces_df, 9, pool_size=100)
        .groupBy("sequence_id")
        .count()
        .collect()
    )
    assert sum(count for _, count in windows) == 600
    assert len({sequence_id >> 24 for sequence_id, _ in windows}) == 6


def test_packing_manifest_is_contiguous_with_low_padding(spark, medium_data):
    encode = load_reference_encoder(WORDS)
    ids_by_doc = {
        row["doc_id"]: np.array([*encode(row["text"]), 1], "<u4")
        for row in read_documents(medium_data)
    }
    pieces = queries.pack_documents(spark, medium_data).toArrow().to_pandas()
    for piece in pieces.itertuples():
        token_ids = ids_by_doc[piece.doc_id]
        assert (piece.doc_tokens, piece.ids_crc32) == (
            len(token_ids),
            zlib.crc32(token_ids[piece.start :][: piece.length]),
        )
    for group_col, position_col in (("doc_id", "start"), ("sequence_id", "offset")):
        for _, group in pieces.sort_values(position_col).groupby(group_col):
            assert list(group[position_col]) == [0, *accumulate(group.length)][:-1]
    window_loads = pieces.groupby("sequence_id").length.sum()
    assert window_loads.sum() == sum(map(len, ids_by_doc.values()))
    assert window_loads.max() <= 2048 and window_loads.mean() > 0.97 * 2048


def test_empty_corpus_returns_no_rows(spark):
    assert (
        count_tokens(create_corpus_df(spark, []), load_tokenizer(PIECES)).count() == 0
    )
    assert queries.build_window_manifest(create_corpus_df(spark, [])).count() == 0
