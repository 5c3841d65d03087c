"""Tests for patience diff and for removing blocks of lines that already appear in an earlier document."""

import random
from collections import defaultdict
from itertools import combinations, groupby, islice, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from patronlens.llm import queries
from patronlens.llm.line_dedup import (
    LineDedupConfig,
    remove_duplicate_blocks,
    find_duplicate_blocks,
)
from patronlens.llm.patience import find_matching_blocks
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    conflicting_columns_preserved,
    generate_text,
    read_documents,
)
from tests.support import assert_same_rows, collect_rows

RNG = random.Random(6)


def random_line() -> str:
    return generate_text(RNG, 30)[:70].strip()


def shortest_runs(lines: tuple[str, ...]) -> dict[int, tuple[str, ...]]:
    def iter_long_runs(start: int):
        runs = (lines[start : end + 1] for end in range(start, len(lines)))
        return (run for run in runs if sum(map(len, run)) >= 50)

    return {
        start: run
        for start, line in enumerate(lines)
        if line
        for run in islice(iter_long_runs(start), 1)
    }


def find_common_lines(source: tuple[str, ...], lines: tuple[str, ...]) -> set[int]:
    """Return the indices of lines in any block of 50+ characters shared with `source`, checking every offset."""
    common_indices = set()
    for offset in {
        i - j
        for i, old in enumerate(source)
        for j, new in enumerate(lines)
        if old == new != ""
    }:
        overlap = range(max(0, -offset), min(len(lines), len(source) - offset))
        for is_match, indices in groupby(
            overlap, lambda idx: lines[idx] == source[idx + offset]
        ):
            block = list(indices)
            if is_match and sum(len(lines[idx]) for idx in block) >= 50:
                common_indices.update(block)
    return common_indices


def reference_deleted_lines(blocks_df) -> dict[int, set[int]]:
    deleted = defaultdict(set)
    for doc_id, first_line, n_lines in collect_rows(
        blocks_df.select("doc.doc_id", "first_line", "n_lines")
    ):
        deleted[doc_id].update(range(first_line, first_line + n_lines))
    return deleted


@given(
    st.lists(st.integers(0, 9), max_size=25), st.lists(st.integers(0, 9), max_size=25)
)
def test_matching_blocks_are_equal_ordered_and_maximal(old, new):
    blocks = find_matching_blocks(old, new)
    assert bool(blocks) == bool(set(old) & set(new))
    assert all(old[i : i + n] == new[j : j + n] != [] for i, j, n in blocks)
    for (i, j, n), (next_i, next_j, _) in pairwise(blocks):
        assert (
            next_i >= i + n and next_j >= j + n and (next_i, next_j) != (i + n, j + n)
        )


@given(st.permutations(range(8)))
def test_unique_items_align_as_longest_common_subsequence(new):
    lcs_length = max(
        n
        for n in range(9)
        for subsequence in combinations(new, n)
        if list(subsequence) == sorted(subsequence)
    )
    assert sum(n for _, _, n in find_matching_blocks(range(8), new)) == lcs_length


def test_unique_items_take_precedence_over_longer_match_of_repeated_items():
    assert find_matching_blocks("Axxxy", "xxxAz") == [(0, 3, 1)]
    assert find_matching_blocks("pxAxxBq", "rxAxxBs") == [(1, 1, 5)]


def test_removes_duplicate_blocks_from_later_document(spark, either_size):
    a, b, c, d, unique_line, footer, repeated_line = (random_line() for _ in range(7))
    passage = generate_text(RNG, 60)
    long_text = "\n".join(f"{i} {passage[:50]}" for i in range(5000))
    cases = [
        (f"{a}\n\n{b}\n{c}\n{d}\nShort.", 0, None),
        (f"{unique_line}\r\n  {a} \r\n\n{b}\nnew\n{d}\n", 4, f"{unique_line}\r\nnew\n"),
        (f"{c}\n{d}\n{a}", 3, ""),
        (f"once\n{b}\ntwice\n{b}\nend", 2, "once\ntwice\nend"),
        (f"first\n{repeated_line}\nsecond\n{repeated_line}\nthird", 0, None),
        (f"before\n{repeated_line}\nafter", 1, "before\nafter"),
        (f"{a}\n\n{b}\n{c}\n{d}\nShort.", 6, ""),
        (f"{random_line()}\nShort.", 0, None),
        (f"{random_line()}\n{footer}", 0, None),
        *((f"page {i}\n{footer}", 1, f"page {i}") for i in range(120)),
        (passage, 0, None),
        *((f"{i}\n{passage}", 1, str(i)) for i in range(8)),
        (long_text, 0, None),
        (f"{long_text}\nend", 5000, "end"),
        *((text, 0, None) for text in EDGE_CASE_TEXTS * 2),
    ]
    rows = [(doc_id, text) for doc_id, (text, _, _) in enumerate(cases)]
    expected = [
        (doc_id, remaining if n_deleted else text, n_deleted)
        for doc_id, (text, n_deleted, remaining) in enumerate(cases)
    ]
    result_df = remove_duplicate_blocks(
        create_corpus_df(spark, [*rows[::-1], *rows[:2], (None, a)])
    )
    actual = collect_rows(result_df.select("doc_id", "text", "lines_deleted"))
    assert_same_rows(actual, [*expected, *expected[:2], (None, a, 0)])
    assert conflicting_columns_preserved(result_df)


def test_finds_block_of_short_lines_first_seen_in_different_documents(spark):
    lines = [f"short line {i}" for i in range(6)]
    block = "\n".join(lines)
    blocks_df = find_duplicate_blocks(
        create_corpus_df(
            spark, enumerate([*lines, f"{block}\none end", f"another start\n{block}"])
        )
    )
    assert collect_rows(
        blocks_df.select(
            "doc.doc_id", "first_line", "n_lines", "source_id", "source_line"
        )
    ) == [(7, 1, 6, 6, 0)]


def test_large_duplicate_group_is_aligned_only_with_first_document(spark):
    line = random_line()
    blocks_df = find_duplicate_blocks(
        create_corpus_df(spark, [(doc_id, line) for doc_id in range(500)])
    )
    assert sorted(collect_rows(blocks_df.select("doc.doc_id", "source_id"))) == [
        (doc_id, 0) for doc_id in range(1, 500)
    ]


@pytest.mark.parametrize("page_lines", [1, 7, 256])
def test_removes_all_and_only_duplicate_runs_for_any_page_size(spark, page_lines):
    rng = random.Random(page_lines)
    line_pool = [
        "",
        *(f"line {i} " + "x" * rng.choice([1, 15, 30, 60]) for i in range(12)),
    ]
    texts = [tuple(rng.choices(line_pool, k=rng.randint(1, 40))) for _ in range(30)]
    docs_df = create_corpus_df(spark, enumerate(map("\n".join, texts)))
    deleted = reference_deleted_lines(
        find_duplicate_blocks(docs_df, LineDedupConfig(page_lines=page_lines))
    )
    seen = set()
    for doc_id, lines in enumerate(texts):
        runs = shortest_runs(lines)
        repeated = {
            start + offset
            for start, run in runs.items()
            if run in seen
            for offset in range(len(run))
        }
        common = set().union(
            *(find_common_lines(source, lines) for source in texts[:doc_id])
        )
        assert (
            repeated | {idx for idx in common if lines[idx]}
            <= deleted[doc_id]
            <= common
        )
        seen.update(runs.values())


def test_removes_frequent_passage_across_page_boundaries(spark):
    passage = "\n".join([*(random_line() for _ in range(3)), "Short."])
    docs_df = create_corpus_df(
        spark, [(doc_id, f"{passage}\n{random_line()}") for doc_id in range(120)]
    )
    blocks_df = find_duplicate_blocks(docs_df, LineDedupConfig(page_lines=1))
    assert reference_deleted_lines(blocks_df) == {
        doc_id: {0, 1, 2, 3} for doc_id in range(1, 120)
    }


@pytest.mark.parametrize("n_holders", [90, 1000])
def test_removes_passage_whose_lines_first_appear_in_different_documents(
    spark, n_holders
):
    passage = [random_line() for _ in range(4)]
    texts = [passage[:2], *([f"page {i}", *passage] for i in range(n_holders))]
    deleted = reference_deleted_lines(
        find_duplicate_blocks(create_corpus_df(spark, enumerate(map("\n".join, texts))))
    )
    assert deleted == {1: {1, 2}} | {
        doc_id: {1, 2, 3, 4} for doc_id in range(2, n_holders + 1)
    }


@pytest.mark.parametrize(
    "changed", [2, 5], ids=["long line inside", "short line at the end"]
)
def test_removes_duplicate_line_that_differs_in_first_near_duplicate(spark, changed):
    lines = [*(random_line() for _ in range(5)), "Short."]
    texts = [
        [*lines[:changed], "edited", *lines[changed + 1 :]],
        *([*lines, f"page {i}"] for i in range(150)),
    ]
    deleted = reference_deleted_lines(
        find_duplicate_blocks(create_corpus_df(spark, enumerate(map("\n".join, texts))))
    )
    assert deleted == {1: set(range(6)) - {changed}} | {
        doc_id: set(range(6)) for doc_id in range(2, 151)
    }


def test_handles_documents_sharing_lines_with_many_others(spark):
    n = 20_000
    quoted, quoting = (
        [f"{kind} {i} {'x' * 50}" for i in range(n)] for kind in ("quoted", "quoting")
    )
    texts = [
        "\n".join(quoted),
        *map("\n".join, zip(quoted, quoting)),
        "\n".join(quoting[::-1]),
    ]
    deleted = reference_deleted_lines(
        find_duplicate_blocks(create_corpus_df(spark, enumerate(texts)))
    )
    assert deleted == {doc_id: {0} for doc_id in range(1, n + 1)} | {
        n + 1: set(range(n))
    }


def test_line_dedup_of_stored_documents_matches_reference(spark, medium_data):
    raw_lines = {
        row["doc_id"]: row["text"].split("\n") for row in read_documents(medium_data)
    }
    stripped_lines = {
        doc_id: tuple(line.strip(" \t\r") for line in lines)
        for doc_id, lines in raw_lines.items()
    }
    docs_by_forward_run = defaultdict(set)
    docs_by_backward_run = defaultdict(set)
    for doc_id, lines in stripped_lines.items():
        for run in shortest_runs(lines).values():
            docs_by_forward_run[run].add(doc_id)
        for run in shortest_runs(lines[::-1]).values():
            docs_by_backward_run[run].add(doc_id)
    expected = []
    for doc_id, lines in stripped_lines.items():
        doc_groups = [docs_by_forward_run[run] for run in shortest_runs(lines).values()]
        doc_groups += [
            docs_by_backward_run[run] for run in shortest_runs(lines[::-1]).values()
        ]
        common = {
            source_id: find_common_lines(stripped_lines[source_id], lines)
            for source_id in set().union(*doc_groups)
            if source_id < doc_id
        }
        deleted = set().union(*(common.get(min(group), ()) for group in doc_groups))
        assert deleted >= {
            idx for block in common.values() for idx in block if lines[idx]
        }
        expected.append(
            (
                doc_id,
                "\n".join(
                    line
                    for idx, line in enumerate(raw_lines[doc_id])
                    if idx not in deleted
                ),
                len(deleted),
            )
        )
    actual = collect_rows(queries.deduplicate_lines(spark, medium_data))
    assert_same_rows(actual, expected)
    assert {
        line.strip(" \t\r") for _, text, _ in actual for line in text.split("\n")
    } >= set().union(*stripped_lines.values())


def test_handles_empty_input(spark):
    assert remove_duplicate_blocks(create_corpus_df(spark, [])).count() == 0
