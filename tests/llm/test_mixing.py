"""Tests for data mixing: raking against closed-form and NumPy references, and sampling against the target margins."""

import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from patronlens.llm import queries
from patronlens.llm.mixing import Margin, calibrate_mixture, draw, sample, word_count
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    conflicting_columns_preserved,
    generate_text,
    read_documents,
)
from tests.support import assert_same_rows, get_physical_plan, collect_rows

TOKEN_COUNTS = np.array([[9000, 1000, 2000], [1000, 3000, 4000]])


def create_token_counts_df(spark):
    rows = [
        (f"s{i}", f"l{j}", int(tokens))
        for (i, j), tokens in np.ndenumerate(TOKEN_COUNTS)
    ]
    return spark.createDataFrame(rows, "source string, lang string, n long").coalesce(2)


def test_probabilities_match_reference_raking(spark, either_size):
    margins = [
        Margin("source", weights={"s0": 1, "s1": 1}),
        Margin("lang", weights={"l0": 2, "l1": 1, "l2": 1}),
    ]
    mixture = calibrate_mixture(
        create_token_counts_df(spark), margins, F.col("n"), share=0.2, tolerance=1e-7
    )
    raked = TOKEN_COUNTS.astype(float)
    for _ in range(200):
        raked *= 2000 / raked.sum(axis=1, keepdims=True)
        raked *= [2000, 1000, 1000] / raked.sum(axis=0)
    expected = [
        (f"s{i}", f"l{j}", probability)
        for (i, j), probability in np.ndenumerate(raked / TOKEN_COUNTS)
    ]
    assert_same_rows(
        collect_rows(mixture.cells.select("cell.*", "probability")), expected, 1e-5
    )


def test_undersized_level_is_fully_sampled_and_unlisted_level_is_excluded(spark):
    mixture = calibrate_mixture(
        create_token_counts_df(spark),
        [Margin("lang", weights={"l0": 1, "l1": 9, "absent": 5})],
        F.col("n"),
        0.5,
    )
    expected = [
        ("l0", 6000.0, 10_000, 6000.0),
        ("l1", 4000.0, 4000, 4000.0),
        ("l2", 0.0, 6000, 0.0),
    ]
    assert_same_rows(collect_rows(mixture.report().drop("margin")), expected)


def test_last_margin_takes_precedence_when_targets_conflict(spark):
    counts_df = create_token_counts_df(spark).withColumn("twin", F.col("source"))
    margins = [
        Margin("twin", weights={"s0": 9, "s1": 1}),
        Margin("source", smoothing=0),
    ]
    report_df = (
        calibrate_mixture(counts_df, margins, F.col("n"), 0.2)
        .report()
        .where("margin = 'source'")
    )
    assert [row.expected for row in report_df.collect()] == pytest.approx([2000, 2000])


def test_sample_of_skewed_data_meets_all_margins_regardless_of_partitioning(spark):
    docs_df = spark.range(60_000, numPartitions=4).selectExpr(
        "id as doc_id",
        "repeat('w ', 1 + id % 7) as text",
        "if(id % 3 = 0, 'hot', string(id % 5)) as source",
        "if(pmod(hash(id), 10) < if(id % 3 = 0, 8, 5), 'en', null) as lang",
        "least(pmod(hash(id, 1), 4), 2) as topic",
    )
    margins = [Margin(name, smoothing=0) for name in ("topic", "lang", "source")]
    mixture = calibrate_mixture(docs_df, margins, word_count(F.col("text")), share=0.3)
    sampled_pdf = (
        sample(docs_df, mixture)
        .toArrow()
        .to_pandas()
        .assign(n=lambda pdf: 1 + pdf.doc_id % 7)
    )
    for name, n_levels in (("topic", 3), ("lang", 2), ("source", 6)):
        tokens = sampled_pdf.groupby(name, dropna=False).n.sum()
        assert list(tokens) == pytest.approx([72_000 / n_levels] * n_levels, rel=0.05)
    assert {
        doc_id
        for (doc_id,) in collect_rows(
            sample(docs_df.repartition(3), mixture).select("doc_id")
        )
    } == set(sampled_pdf.doc_id)
    assert {
        doc_id
        for (doc_id,) in collect_rows(sample(docs_df, mixture, seed=1).select("doc_id"))
    } != set(sampled_pdf.doc_id)


def test_edge_case_rows_get_valid_probabilities_and_duplicates_are_sampled_consistently(
    spark,
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(random.Random(0), 20_000), "en", "web"),
        *[(99, "same words")] * 9,
    ]
    docs_df = create_corpus_df(spark, rows)
    mixture = queries.build_balanced_mixture(docs_df)
    result_df = draw(docs_df, mixture)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))
    actual = result_df.collect()
    assert len(actual) == len(rows) and all(0 <= row.probability <= 1 for row in actual)
    assert len({row for row in actual if row.doc_id == 99}) == 1
    assert conflicting_columns_preserved(sample(docs_df, mixture))


def test_balanced_mixture_of_stored_documents_meets_targets(spark, medium_data):
    word_counts = {
        row["doc_id"]: len(row["text"].split()) for row in read_documents(medium_data)
    }
    result_pdf = (
        queries.mix_sources(spark, medium_data)
        .toArrow()
        .to_pandas()
        .assign(n=lambda pdf: pdf.doc_id.map(word_counts))
    )
    assert len(result_pdf) == len(word_counts)
    for name in ("topic", "lang", "source"):
        weights = result_pdf.groupby(name, dropna=False).n.sum() ** 0.7
        expected_tokens = (
            (result_pdf.n * result_pdf.probability)
            .groupby(result_pdf[name], dropna=False)
            .sum()
        )
        assert list(expected_tokens / result_pdf.n.sum()) == pytest.approx(
            list(0.6 * weights / weights.sum()), abs=0.002
        )


def test_handles_empty_input_and_rejects_invalid_settings(spark):
    assert (
        draw(
            create_corpus_df(spark, []),
            queries.build_balanced_mixture(create_corpus_df(spark, [])),
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="negative"):
        Margin("source", weights={"a": -1})
    with pytest.raises(ValueError, match="share"):
        calibrate_mixture(
            create_token_counts_df(spark),
            [Margin("source")],
            F.col("n"),
            share=math.nan,
        )
