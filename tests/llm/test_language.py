"""Tests for language identification: parity with a reference implementation and accuracy on held-out documents."""

import random
import zlib
from collections import Counter

import pytest
import regex

from patronlens.llm import language, queries
from patronlens.llm.language import (
    fit_language_model,
    identify_languages,
    filter_identified_languages,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    create_corpus_df,
    conflicting_columns_preserved,
    generate_text,
    read_documents,
)
from tests.support import assert_same_rows, get_physical_plan, collect_rows

RNG = random.Random(1)
LABELLED_ROWS = [
    (doc_id, generate_text(RNG, 80, lang), lang)
    for doc_id, lang in enumerate([*SYLLABLES] * 4)
]


def top_ngrams(text: str, size: int) -> list[str]:
    words = [f" {word} " for word in regex.findall(r"[\p{L}\p{M}]+", text.lower())]
    counts = Counter(
        word[i : i + n]
        for word in words
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:size]


def reference_language_prediction(text: str | None) -> tuple[str, float]:
    if not regex.search(r"\p{L}", text or ""):
        return "und", 0.0
    doc_profile, distances = top_ngrams(text, 50), []
    for lang in SYLLABLES:
        lang_profile = top_ngrams(
            " ".join(row[1] for row in LABELLED_ROWS if row[2] == lang), 120
        )
        rank_diffs = (
            abs(lang_profile.index(ngram) - rank) if ngram in lang_profile else 120
            for rank, ngram in enumerate(doc_profile)
        )
        distances.append((sum(rank_diffs), lang))
    distance, lang = min(distances)
    return lang, 1 - distance / (120 * len(doc_profile))


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        create_corpus_df(
            spark,
            [*LABELLED_ROWS, (50, None, "fr"), (51, "no label"), (52, "12", "xx")],
        ),
        120,
        50,
    )


def test_predictions_and_scores_match_reference(spark, model, monkeypatch):
    monkeypatch.setattr(language, "_SLICE_CHARS", 5000)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(RNG, n, lang) for lang in SYLLABLES for n in (1, 9, 200)),
    ]
    texts.append(
        generate_text(RNG, 2000, "en") + " " + generate_text(RNG, 20_000, "de")
    )
    rows = [*enumerate(texts), (None, "ing"), (None, "ing")]
    predictions_df = identify_languages(create_corpus_df(spark, rows), model)
    assert_same_rows(
        collect_rows(predictions_df),
        [(doc_id, *reference_language_prediction(text)) for doc_id, text in rows],
    )
    assert "Exchange" not in get_physical_plan(predictions_df)


def test_filter_drops_unknown_scripts_and_fills_missing_labels(spark, model):
    rows = [
        (1, generate_text(RNG, 30, "de")),
        (2, generate_text(RNG, 30, "ru"), "xx"),
        (3, "αβγ δεζ"),
        (4, None),
        (5, "42"),
    ]
    filtered_df = filter_identified_languages(create_corpus_df(spark, rows), model)
    assert sorted(collect_rows(filtered_df.select("doc_id", "lang"))) == [
        (1, "de"),
        (2, "xx"),
    ]
    assert conflicting_columns_preserved(filtered_df)


def test_model_without_training_labels_predicts_undetermined(spark):
    empty_model = fit_language_model(create_corpus_df(spark, []))
    assert collect_rows(
        identify_languages(create_corpus_df(spark, [(1, "word")]), empty_model)
    ) == [(1, "und", 0.0)]
    assert identify_languages(create_corpus_df(spark, []), empty_model).count() == 0


def test_accuracy_on_held_out_documents(spark, medium_data):
    true_labels = {row["doc_id"]: row["lang"] for row in read_documents(medium_data)}
    predictions = queries.predict_languages(spark, medium_data).collect()
    assert len(predictions) == len(true_labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in predictions
    )
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) / len(is_correct) > 0.99
