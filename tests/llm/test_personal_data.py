"""Tests for personal data (PII) detection. All names, addresses and numbers in this module are fake."""

import hashlib
import random
import re
from dataclasses import replace
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from patronlens.llm import queries, skip_chain
from patronlens.llm.personal_data import (
    find_personal_data,
    fit_tagger,
    fit_tagger_unlabelled,
)
from patronlens.llm.personal_patterns import pattern_spans
from patronlens.llm.surrogates import inject_surrogates
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    conflicting_columns_preserved,
    generate_text,
    read_documents,
)
from tests.support import get_physical_plan

FRAGMENTS = [
    *"@.+- ()_\né",
    "a",
    "b.c",
    "1",
    "25",
    "256",
    "0",
    "0007",
    "4111",
    "1111",
    "4111111111111111",
    "1.2.3",
    "٣",
]


def reference_spans(text: str) -> list[tuple]:
    def extract_digits(value: str) -> list[int]:
        return [int(char) for char in value if char in "0123456789"]

    def is_luhn_valid(digits: list[int]) -> bool:
        return (
            sum(digits[::-2])
            + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
        ) % 10 == 0

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 16 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(extract_digits(value)),
        ),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark, medium_data):
    return fit_tagger_unlabelled(
        queries.documents(spark, medium_data).filter("doc_id % 2 = 0")
    )


def tag_entities(tagger, text: str) -> list[tuple[str, str]]:
    return [
        (kind, text[start:end])
        for kind, start, end, _ in tagger.tag(pa.array([text]))[0]
    ]


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
@settings(max_examples=600, deadline=None)
def test_pattern_spans_match_reference_regexes(text):
    assert pattern_spans(text) == reference_spans(text)


def test_patterns_run_in_linear_time_on_long_inputs():
    assert pattern_spans("a" * 300_000 + "@ " + "7" * 300_000) == []
    assert pattern_spans("1.2.3." + "0" * 9000 + "4") == [("ip", 0, 9007)]
    assert pattern_spans("a@b.c_d@e.f") == [("email", 0, 5), ("email", 5, 11)]


@pytest.mark.parametrize(
    ("skips", "tolerance"),
    [(([2], [4]), 2e-3), (([0, 2], [3, 4]), 0.02)],
    ids=["tree", "loop"],
)
def test_belief_propagation_matches_exact_marginals(skips, tolerance):
    rng = np.random.default_rng(0)
    unary = rng.normal(size=(3, 5))
    pairwise = 0.7 * rng.normal(size=(2, 3, 3))
    edges = tuple(
        tuple(map(np.array, endpoints)) for endpoints in (([0, 1, 3], [1, 2, 4]), skips)
    )
    exact = np.zeros((3, 5))
    for labels in map(np.array, product(range(3), repeat=5)):
        score = unary[labels, range(5)].sum()
        score += sum(
            potentials[labels[heads], labels[tails]].sum()
            for potentials, (heads, tails) in zip(pairwise, edges)
        )
        exact[labels, range(5)] += np.exp(score)
    beliefs = skip_chain.compute_marginals(
        skip_chain.Graph(np.arange(5)[None], edges), unary, pairwise
    )
    assert beliefs == pytest.approx(exact / exact.sum(axis=0), abs=tolerance)


def test_skip_edges_propagate_labels_to_distant_mentions(tagger):
    ambiguous_text = (
        f"{generate_text(random.Random(0), 20_000)} and then Okafor went to Lisbon."
    )
    assert tag_entities(tagger, ambiguous_text) == []
    assert (
        tag_entities(tagger, f"\U0001f600 We met Dr. Okafor there. {ambiguous_text}")
        == [("name", "Okafor")] * 2
    )
    assert (
        len(
            tag_entities(
                tagger, "We met Dr. Okafor there. " + "and then Okafor left. " * 40
            )
        )
        == 41
    )


def test_tags_lowercase_mention_of_detected_name(tagger):
    ambiguous_text = "and then okafor went to Lisbon."
    assert tag_entities(tagger, ambiguous_text) == []
    assert tag_entities(tagger, f"We met Dr. Okafor there, {ambiguous_text}") == [
        ("name", "Okafor"),
        ("name", "okafor"),
    ]


@pytest.mark.parametrize("name", ["王伟", "سمير", "शर्मा"])
def test_tags_names_in_caseless_scripts(tagger, name):
    ambiguous_text = f"and then {name} went to Lisbon."
    assert tag_entities(tagger, ambiguous_text) == []
    assert (
        tag_entities(tagger, f"We met Dr. {name} there, {ambiguous_text}")
        == [("name", name)] * 2
    )


def test_tagger_learns_from_lowercase_annotations(spark):
    rng = random.Random(1)
    names = [generate_text(rng, 3).replace(" ", "") for _ in range(80)]
    rows = [
        (f"agent {name} saw {other} today", [("name", 6, 6 + len(name))])
        for name, other in zip(names, names[40:])
    ]
    annotated_df = spark.createDataFrame(
        rows, "text string, spans array<struct<kind: string, start: int, end: int>>"
    )
    assert tag_entities(fit_tagger(annotated_df), "agent zed saw rome today") == [
        ("name", "zed")
    ]


def test_zeroing_skip_edge_weights_lowers_f1_score(tagger):
    text = "Paid by card 4111 1111 1111 4242 today, so 4242 was charged."
    linear_chain_weights = replace(
        tagger.weights,
        pairwise=tagger.weights.pairwise * np.array([1, 0])[:, None, None],
    )
    assert ("card", "4242") in tag_entities(tagger, text)
    examples = [
        inject_surrogates(generate_text(random.Random(seed), 80), random.Random(seed))
        for seed in range(300)
    ]
    assert f1_score(replace(tagger, weights=linear_chain_weights), examples) < f1_score(
        tagger, examples
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "Dear Mara Lind, we saw Oslo and then Lind left.",
            [("name", "Mara Lind"), ("name", "Lind")],
        ),
        (
            "ask jonas.berg@a.example or wait for Jonas here",
            [("email", "jonas.berg@a.example"), ("name", "Jonas")],
        ),
        (
            "+1 (202) 555-0199 or just 555-0199, order 555-0123",
            [("phone", "+1 (202) 555-0199"), ("phone", "555-0199")],
        ),
        ("Tel: (202) 555-0142.", [("phone", "(202) 555-0142")]),
        ("In 2019 the Harbour Bridge cost 1,200 and had version 1.2.3 of it.", []),
    ],
)
def test_evidence_propagates_between_similar_mentions(tagger, text, expected):
    assert tag_entities(tagger, text) == expected


def f1_score(tagger, examples: list[tuple]) -> float:
    def to_char_labels(spans_by_text) -> set:
        spans = [
            (text_idx, *span[:3])
            for text_idx, text_spans in enumerate(spans_by_text)
            for span in text_spans
        ]
        return {
            (text_idx, kind, offset)
            for text_idx, kind, start, end in spans
            for offset in range(start, end)
        }

    predicted = to_char_labels(tagger.tag(pa.array([text for text, _ in examples])))
    expected = to_char_labels(spans for _, spans in examples)
    return 2 * len(predicted & expected) / (len(predicted) + len(expected))


def test_accuracy_on_held_out_documents(tagger, medium_data):
    texts = [row["text"] for row in read_documents(medium_data) if row["doc_id"] % 2]
    rng = random.Random(99)
    assert (
        f1_score(tagger, [inject_surrogates(text, rng) for text in texts[:200]]) > 0.98
    )
    clean_texts = [text for text in texts if not reference_spans(text)]
    assert sum(map(bool, tagger.tag(pa.array(clean_texts)))) == 0


def test_handles_edge_case_rows(spark, tagger):
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(None, "é a@b.example")] * 2]
    scanned_df = find_personal_data(create_corpus_df(spark, rows), tagger)
    spans = [
        [tuple(span) for span in row.personal_data] for row in scanned_df.collect()
    ]
    assert spans == [[]] * len(EDGE_CASE_TEXTS) + [[("email", 2, 13, True)]] * 2
    assert conflicting_columns_preserved(
        scanned_df
    ) and "Exchange" not in get_physical_plan(scanned_df)
    assert tagger.tag(pa.array([""])) == [[]]


def test_tagger_fits_on_annotated_or_empty_training_data(spark):
    rng = random.Random(1)
    names = [generate_text(rng, 3).replace(" ", "").title() for _ in range(80)]
    rows = [
        (f"agent {name} saw {other} today", [("name", 6, 6 + len(name))])
        for name, other in zip(names, names[40:])
    ]
    annotated_df = spark.createDataFrame(
        rows, "text string, spans array<struct<kind: string, start: int, end: int>>"
    )
    assert tag_entities(fit_tagger(annotated_df), "agent Zed saw Rome today") == [
        ("name", "Zed")
    ]
    assert tag_entities(fit_tagger(annotated_df.limit(0)), "agent Zed at 10.0.0.1") == [
        ("ip", "10.0.0.1")
    ]
    empty_df = create_corpus_df(spark, [])
    assert (
        find_personal_data(
            empty_df, fit_tagger_unlabelled(empty_df, sample_size=30)
        ).count()
        == 0
    )


def test_report_on_stored_documents_matches_reference(spark, small_data):
    texts = {row["doc_id"]: row["text"] for row in read_documents(small_data)}
    report = queries.scan_personal_data(spark, small_data).collect()
    assert len(report) == len(texts)
    for doc_id, *counts, digest, spans in report:
        expected_spans = reference_spans(texts[doc_id])
        serialized_spans = [
            f"{kind}:{start}:{end}" for kind, start, end in expected_spans
        ]
        assert counts == [
            sum(span[0] == kind for span in expected_spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert digest == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        assert set(serialized_spans) <= set(spans.split(","))
