"""Tests for I-Match fingerprints: lexicon construction against reference counts, and sensitivity to text edits."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from patronlens.llm.fingerprints import (
    SUBSET_HALVINGS,
    build_lexicon,
    fingerprint_similarity,
    with_fingerprints,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    conflicting_columns_preserved,
)
from tests.support import (
    HUGE_TABLE_SETTINGS,
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    settings,
)

RNG = random.Random(8)
TERMS = [f"w{i}" for i in range(3000)]
TEXTS = [f"The, {' '.join(RNG.sample(TERMS, 200))} only{i}." for i in range(200)]
IDF_RANGE = math.log(2), math.log(200 / 1.5)


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_lexicon(create_corpus_df(spark, enumerate(TEXTS)), *IDF_RANGE)


def compute_fingerprints(spark, lexicon, texts: list) -> list[str]:
    fingerprinted_df = with_fingerprints(
        create_corpus_df(spark, enumerate(texts)), lexicon
    )
    return [
        fingerprint
        for _, fingerprint in sorted(
            collect_rows(fingerprinted_df.select("doc_id", "fingerprint"))
        )
    ]


def compute_similarities(spark, left: list[str], right: list[str]) -> list[float]:
    pairs_df = spark.createDataFrame(list(zip(left, right)), "one string, other string")
    return [
        similarity
        for (similarity,) in collect_rows(
            pairs_df.select(fingerprint_similarity(F.col("one"), F.col("other")))
        )
    ]


def test_lexicon_contains_terms_within_idf_range(spark, lexicon):
    doc_freqs = Counter(
        term for text in TEXTS for term in set(re.findall(r"\w+", text.lower()))
    )
    expected_rows = [
        (term, math.log(200 / n)) for term, n in doc_freqs.items() if 2 <= n <= 100
    ]
    expected_df = spark.createDataFrame(
        expected_rows, "term string, idf double"
    ).select(F.xxhash64("term"), "idf")
    assert_same_rows(collect_rows(lexicon), collect_rows(expected_df))


def test_fingerprint_depends_only_on_set_of_lexicon_terms(spark, lexicon):
    words = TEXTS[0].split()
    equivalent_texts = [
        TEXTS[0],
        " ".join(words[::-1]).upper(),
        "\n".join(words * 100),
        f"{TEXTS[0]} the the typo only7",
    ]
    fingerprints = compute_fingerprints(
        spark, lexicon, [*equivalent_texts, " ".join(words[:5] + words[6:])]
    )
    assert len(set(fingerprints[:-1])) == 1
    before, after = (fingerprint.split("-") for fingerprint in fingerprints[-2:])
    assert len(before) == 1 + len(SUBSET_HALVINGS) and before[0] != after[0]
    assert sum(old_hash == new_hash for old_hash, new_hash in zip(before, after)) > 25


def test_similarity_decreases_as_more_terms_change(spark, lexicon):
    def replace_terms(text: str, n_terms: int) -> str:
        return " ".join(RNG.sample(TERMS, n_terms) + text.split()[n_terms + 1 :])

    fingerprints = compute_fingerprints(
        spark,
        lexicon,
        [replace_terms(text, n) for n in (0, 4, 30, 100, 200) for text in TEXTS[:40]],
    )
    similarities = compute_similarities(spark, fingerprints[:40] * 5, fingerprints)
    means = [sum(similarities[start : start + 40]) / 40 for start in range(0, 200, 40)]
    assert means == sorted(means, reverse=True)
    assert means[0] == 1 and means[1] > 0.6 and means[3] > 0.04 and means[4] < 0.02


@pytest.mark.parametrize(
    ("n_copies", "n_changed", "least"), [(100, 3, 0.6), (400, 3, 0.6), (100, 12, 0.4)]
)
def test_near_duplicates_match_when_they_make_up_at_least_a_third_of_corpus(
    spark, n_copies, n_changed, least
):
    rng = random.Random(n_copies)
    words = rng.sample(TERMS, 300)
    near_duplicates = [
        " ".join(rng.sample(words, 300 - n_changed) + rng.sample(TERMS, n_changed))
        for _ in range(n_copies)
    ]
    fingerprints = compute_fingerprints(
        spark,
        build_lexicon(create_corpus_df(spark, enumerate(TEXTS + near_duplicates))),
        near_duplicates[:41] + TEXTS[:40],
    )
    similarities = compute_similarities(spark, fingerprints[:40] * 2, fingerprints[1:])
    assert sum(similarities[:40]) / 40 > least and sum(similarities[40:]) / 40 < 0.02


def test_texts_without_lexicon_terms_match_only_equivalent_texts(spark, lexicon):
    fingerprints = compute_fingerprints(
        spark, lexicon, ["some rare words", "other rare words", *EDGE_CASE_TEXTS]
    )
    assert compute_similarities(spark, fingerprints, fingerprints) == [1.0] * len(
        fingerprints
    )
    assert compute_similarities(spark, fingerprints[:3], fingerprints[1:4]) == [
        0.0,
        0.0,
        1.0,
    ]


def test_fingerprint_starts_with_hash_of_sorted_lexicon_terms(spark, lexicon):
    words_df = spark.createDataFrame(
        zip(re.findall(r"\w+", TEXTS[0].lower())), "word string"
    )
    lexicon_terms_df = words_df.select(F.xxhash64("word").alias("term")).join(
        lexicon, "term"
    )
    [expected] = lexicon_terms_df.agg(
        F.hex(F.xxhash64(F.sort_array(F.collect_list("term"))))
    ).first()
    assert compute_fingerprints(spark, lexicon, TEXTS[:1])[0].startswith(
        expected.lower() + "-"
    )


def test_fingerprints_are_unchanged_when_lexicon_is_too_large_to_broadcast(
    spark, lexicon
):
    texts = [
        *TEXTS[:9],
        *[TEXTS[0]] * 20,
        *EDGE_CASE_TEXTS,
        "w1 and six words outside the lexicon",
    ]
    with settings(spark, HUGE_TABLE_SETTINGS):
        fingerprints_via_join = compute_fingerprints(spark, lexicon, texts)
    assert fingerprints_via_join == compute_fingerprints(spark, lexicon, texts)


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, lexicon):
    docs_df = create_corpus_df(
        spark, [(1, TEXTS[0]), (1, TEXTS[0]), (1, TEXTS[1]), (None, TEXTS[0])]
    )
    result_df = with_fingerprints(docs_df, lexicon, name="print")
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(result_df))
    assert sorted(Counter(collect_rows(result_df.select("print"))).values()) == [1, 3]
    assert conflicting_columns_preserved(result_df)
    assert (
        with_fingerprints(
            create_corpus_df(spark, []), build_lexicon(create_corpus_df(spark, []))
        ).count()
        == 0
    )
