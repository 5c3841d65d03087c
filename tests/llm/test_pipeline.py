"""End-to-end tests for the corpus pipeline, checking each stage's output as it feeds the next stage."""

import random

import corpus_pipeline
from patronlens.llm.queries import documents
from patronlens.sources.scratch import materialize
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    SYLLABLES,
    edited,
    generate_text,
    write_documents,
)

RNG = random.Random(10)
CLEAN_ROWS = [
    (
        doc_id,
        f"{generate_text(RNG, 120, lang)}\n{generate_text(RNG, 120, lang)}",
        lang,
        "hot" if doc_id % 2 else f"s{doc_id % 5}",
    )
    for doc_id, lang in enumerate([*SYLLABLES] * 40)
]
UNIQUE_LINE = generate_text(RNG, 50)
DIRTY_ROWS = [
    (200, None, "en", "hot"),
    (201, "123 456", None, None),
    (202, "αβγ δεζ ηθι", None, "hot"),
    (203, CLEAN_ROWS[0][1], "en", "hot"),
    (204, f"{UNIQUE_LINE}\n{CLEAN_ROWS[3][1].splitlines()[0]}", None, None),
    (
        205,
        "\n".join(edited(RNG, line, 1) for line in CLEAN_ROWS[6][1].splitlines()),
        "en",
        "hot",
    ),
    CLEAN_ROWS[9],
]


def test_every_stage_takes_effect_and_keeps_clean_documents(spark, tmp_path):
    data_dir = write_documents(tmp_path, CLEAN_ROWS + DIRTY_ROWS)
    docs_df = documents(spark, data_dir).selectExpr(
        "*", *(f"'{name}' as `{name}`" for name in CONFLICTING_COLUMNS)
    )
    input_dtypes, rows_by_stage = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        rows_by_stage[name] = sorted(docs_df.collect(), key=lambda row: row.doc_id)
        assert name == "packing" or docs_df.dtypes == input_dtypes
    ids_by_stage = {
        name: [row.doc_id for row in rows] for name, rows in rows_by_stage.items()
    }

    clean_ids = [row[0] for row in CLEAN_ROWS]
    assert ids_by_stage["language_id"] == sorted([*clean_ids, 9, 203, 204, 205])
    assert ids_by_stage["line_dedup"] == sorted([*clean_ids, 9, 204, 205])
    assert [row[:4] for row in rows_by_stage["near_dedup"]] == [
        *CLEAN_ROWS,
        (204, UNIQUE_LINE, "en", None),
    ]
    assert all(row.n_chars == len(row.text) for row in rows_by_stage["near_dedup"])
    assert (
        set(rows_by_stage["mix_sources"]) < set(rows_by_stage["near_dedup"])
        and 55 < len(ids_by_stage["mix_sources"]) < 90
    )
    assert set(ids_by_stage["packing"]) == set(ids_by_stage["mix_sources"])


def test_handles_empty_corpus(spark, tmp_path):
    packed_df = corpus_pipeline.run(spark, write_documents(tmp_path, []))
    assert packed_df.count() == 0
    assert packed_df.columns == [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    ]
