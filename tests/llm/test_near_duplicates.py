"""Tests for SuperMinHash, connected components and near-duplicate grouping against brute-force references."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from patronlens.llm import queries, superminhash
from patronlens.llm.components import UNION_FIND_NODES, connected_components
from patronlens.llm.near_duplicates import (
    BLOCK_SHINGLES,
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    edited,
    conflicting_columns_preserved,
    generate_text,
    read_documents,
)
from tests.support import HUGE_TABLE_SETTINGS, assert_same_rows, collect_rows, settings


def shingles(text: str | None) -> set:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def reference_connected_components(edges: list[tuple[int, int]]) -> dict[int, int]:
    components: dict[int, set] = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_deduplicate(rows: list[tuple], percent: int) -> list[tuple]:
    shingle_sets = [(doc_id, shingles(text)) for doc_id, text in rows]
    pairs = combinations(
        [
            (doc_id, doc_shingles)
            for doc_id, doc_shingles in shingle_sets
            if doc_shingles and doc_id is not None
        ],
        2,
    )
    group_ids = reference_connected_components(
        [(i, j) for (i, a), (j, b) in pairs if 100 * len(a & b) >= percent * len(a | b)]
    )
    return [
        (
            doc_id,
            len(doc_shingles),
            group_ids.get(doc_id, doc_id),
            group_ids.get(doc_id, doc_id) == doc_id,
        )
        for doc_id, doc_shingles in shingle_sets
    ]


def generate_edge_case_rows() -> list[tuple]:
    """Generate a cluster near the threshold, a long edit chain, exact duplicates, and pairs at and just below 85% similarity."""
    rng = random.Random(3)
    base_text = generate_text(rng, 150)
    long_text = generate_text(rng, 20_000)
    texts = [edited(rng, base_text, rng.randint(1, 4)) for _ in range(60)] + [
        generate_text(rng, 100)
    ]
    for _ in range(25):
        texts.append(edited(rng, texts[-1], 1))
    texts += [
        long_text,
        edited(rng, long_text, 100),
        long_text[: len(long_text) // 2],
        *[generate_text(rng, 30)] * 40,
    ]
    texts += [
        " ".join(f"{prefix}{i}" for i in range(n + 4))
        for prefix, n in zip("aabb", (100, 85, 100, 84))
    ]
    texts += [
        "Two WORDS",
        "two\n\twords ",
        "É",
        "é",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rows = list(zip(rng.sample(range(-50, 1000), len(texts)), texts))
    return [*rows, *rows[:3], (None, base_text), (2**62, texts[70])]


def test_signatures_match_reference_without_early_stopping():
    rng, n_slots = np.random.default_rng(0), 16
    sets = [
        rng.integers(2**64, size=size, dtype=np.uint64) for size in (1, 0, 2, 9, 200)
    ]
    for elements, signature in zip(
        sets, superminhash.compute_signatures(sets, n_slots)
    ):
        min_hashes = [n_slots << 32] * n_slots
        for element in elements:
            permutation = list(range(n_slots))
            random_values = superminhash._splitmix64_mix(
                element
                + np.arange(1, n_slots + 1, dtype=np.uint64)
                * superminhash._GOLDEN_GAMMA
            )
            for rank, value in enumerate(random_values.tolist()):
                swap_idx = rank + ((value >> 32) * (n_slots - rank) >> 32)
                permutation[rank], permutation[swap_idx] = (
                    permutation[swap_idx],
                    permutation[rank],
                )
                min_hashes[permutation[rank]] = min(
                    min_hashes[permutation[rank]], (rank << 32) + value % 2**32
                )
        assert signature.tolist() == min_hashes


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = np.random.default_rng(1).integers(2**64, size=(2000, 60), dtype=np.uint64)
    left_signatures, right_signatures = (
        superminhash.compute_signatures(list(sets), 128)
        for sets in (unions[:, :45], unions[:, 15:])
    )
    estimates = (left_signatures == right_signatures).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.003)
    assert estimates.var() < 0.65 * 0.5 * 0.5 / 128


def test_distributed_connected_components_handle_long_chain_and_high_degree_node(spark):
    rng = random.Random(4)
    path = rng.sample(range(1000), 150)
    edges = [
        *zip(path, path[1:]),
        *((5000, leaf) for leaf in range(4900, 5100)),
        (7, 7),
        (-1, -2),
        (-1, -2),
    ]
    rng.shuffle(edges)
    with settings(spark, {UNION_FIND_NODES.key: 100}):
        actual = collect_rows(
            connected_components(spark.createDataFrame(edges, "one long, other long"))
        )
    assert sorted(actual) == sorted(
        pair
        for pair in reference_connected_components(edges).items()
        if pair[0] != pair[1]
    )


@pytest.mark.parametrize(
    "limits",
    [{}, {**HUGE_TABLE_SETTINGS, BLOCK_SHINGLES.key: 1500}],
    ids=["small", "as if huge"],
)
def test_groups_match_all_pairs_comparison(spark, limits):
    rows = generate_edge_case_rows()
    with settings(spark, limits):
        actual = collect_rows(
            find_near_duplicate_groups(
                create_corpus_df(spark, rows), SimilarityConfig(percent=85)
            )
        )
    assert_same_rows(actual, brute_force_deduplicate(rows, 85))


def test_groups_of_stored_documents_match_reference(spark, medium_data):
    rows = [(row["doc_id"], row["text"]) for row in read_documents(medium_data)]
    shingle_sets = [(doc_id, set(map(hash, shingles(text)))) for doc_id, text in rows]
    candidate_pairs = [
        (i, a, j, b)
        for (i, a), (j, b) in combinations(shingle_sets, 2)
        if 0.8 < len(a) / len(b) < 1.25
    ]
    group_ids = reference_connected_components(
        [
            (i, j)
            for i, a, j, b in candidate_pairs
            if 185 * len(a & b) >= 85 * (len(a) + len(b))
        ]
    )
    expected = [
        (
            doc_id,
            len(doc_shingles),
            group_ids.get(doc_id, doc_id),
            group_ids.get(doc_id, doc_id) == doc_id,
        )
        for doc_id, doc_shingles in shingle_sets
    ]
    assert group_ids
    assert_same_rows(
        collect_rows(queries.group_near_duplicates(spark, medium_data)), expected
    )


def test_keeps_one_row_per_group(spark):
    rng = random.Random(5)
    text = generate_text(rng, 200)
    other_text = generate_text(rng, 200)
    rows = [
        (3, text),
        (1, edited(rng, text, 2)),
        (2, text),
        (4, other_text),
        (4, other_text),
        (5, None),
        (6, ""),
        (None, text),
    ]
    deduplicated_df = drop_near_duplicates(create_corpus_df(spark, rows))
    assert_same_rows(
        collect_rows(deduplicated_df.select("doc_id")),
        [(1,), (4,), (5,), (6,), (None,)],
    )
    assert conflicting_columns_preserved(deduplicated_df)


def test_handles_empty_input(spark):
    assert drop_near_duplicates(create_corpus_df(spark, [])).count() == 0
