"""Personal data (PII) detection with regex patterns and a skip-chain conditional random field (CRF).

The patterns match data with a fixed format. The CRF adds what can only be detected from context: a name after a
title, a local phone number, a mistyped card number. Its skip edges propagate a label to related mentions anywhere
in the document: from "Dr. Okafor" to a bare "Okafor", from an e-mail address to its owner's first name, and from a
card number to its last four digits.
"""

import random
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronlens.functions.expressions import with_pushdown_barrier
from patronlens.llm import skip_chain
from patronlens.llm.batches import iter_text_chunks
from patronlens.llm.corpus import (
    sample_by_hash,
    sanitize_text,
    configure_arrow_batch_size,
)
from patronlens.llm.mentions import Lexicon, Mentions
from patronlens.llm.personal_patterns import PATTERN_KINDS, pattern_spans
from patronlens.llm.surrogates import inject_surrogates

LABELS = ("none", *PATTERN_KINDS, "name")

# Minimum confidence in one mention, from its local context alone, for the tagger to report it and related mentions.
MIN_EVIDENCE = 0.5

_MIN_LEXICON_TEXTS = 10
_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "certain": pa.bool_(),
        }
    )
)


@dataclass(frozen=True)
class Tagger:
    lexicon: Lexicon
    weights: skip_chain.Weights
    every_word: bool = False

    def tag(
        self, texts: pa.Array, min_evidence: float = MIN_EVIDENCE
    ) -> list[list[tuple[str, int, int, bool]]]:
        """Return each text's (kind, start, end, certain) spans: all pattern matches, plus CRF spans that overlap none."""
        mentions = Mentions(texts, self.every_word)
        matches = list(map(pattern_spans, texts.to_pylist()))
        pattern_labels = mentions.labels_from(_encode_span_labels(matches))
        graph = mentions.graph(self.lexicon, pattern_labels)
        labels = np.where(
            pattern_labels, 0, skip_chain.decode(graph, self.weights, min_evidence)
        )
        spans_by_text = [[(*span, True) for span in spans] for spans in matches]
        for text_index, label, start, end in mentions.spans(graph, labels):
            spans_by_text[text_index].append((LABELS[label], start, end, False))
        return [
            sorted(spans, key=lambda span: (LABELS.index(span[0]), span[1]))
            for spans in spans_by_text
        ]


def fit_tagger(
    annotated: DataFrame, sample_size: int = 2000, max_chars: int = 5000
) -> Tagger:
    """Train on at most ``sample_size`` rows of ``text`` (up to ``max_chars`` long) and ``spans`` (kind, start, end)."""
    eligible = (
        annotated.select("text", "spans").dropna().filter(F.length("text") <= max_chars)
    )
    rows = sample_by_hash(eligible, sample_size, "text").collect()
    return train_tagger(
        [
            (text, [(span.kind, span.start, span.end) for span in spans])
            for text, spans in rows
        ]
    )


def fit_tagger_unlabelled(
    docs: DataFrame, sample_size: int = 1000, max_chars: int = 1000, seed: int = 0
) -> Tagger:
    """Train without annotations by injecting synthetic mentions into ``sample_size`` texts of up to ``max_chars``.

    Texts are reused if the corpus is smaller than the sample. If it is empty, mentions are injected into empty strings.
    """
    short_docs = docs.select("text").filter(F.length("text") <= max_chars)
    passages = [
        row.text for row in sample_by_hash(short_docs, sample_size, "text").collect()
    ] or [""]
    rng = random.Random(seed)
    return train_tagger(
        [
            inject_surrogates(passages[i % len(passages)], rng)
            for i in range(sample_size)
        ]
    )


def train_tagger(examples: Sequence[tuple[str, list[tuple[str, int, int]]]]) -> Tagger:
    """Fit the CRF to in-memory texts and their spans.

    If a span covers a word that is neither a candidate nor related to one, every word becomes a node, in both
    training and inference.
    """
    texts = [text for text, _ in examples]
    spans = _encode_span_labels([spans for _, spans in examples])
    matches = _encode_span_labels(list(map(pattern_spans, texts)))
    candidates, all_words = (
        Mentions(pa.array(texts, pa.string()), every_word)
        for every_word in (False, True)
    )
    every_word = not np.isin(
        all_words.nodes[all_words.labels_from(spans) > 0], candidates.nodes
    ).all()
    mentions = all_words if every_word else candidates
    lexicon = mentions.lexicon(_MIN_LEXICON_TEXTS)
    graph = mentions.graph(lexicon, mentions.labels_from(matches))
    weights = skip_chain.fit(
        graph, mentions.labels_from(spans), lexicon.n_features, len(LABELS)
    )
    return Tagger(lexicon, weights, every_word)


def find_personal_data(
    docs: DataFrame, tagger: Tagger, min_evidence: float = MIN_EVIDENCE
) -> DataFrame:
    """Add or replace the column ``personal_data`` with each row's detected spans, sorted by kind, then start.

    A span has ``kind``, ``start`` and ``end`` (code points, end exclusive), and is ``certain`` if a pattern matched
    it. The CRF processes each text in full. A null or empty text has no spans, and duplicate rows get the same spans.
    Requires no shuffle.
    """
    configure_arrow_batch_size(docs.sparkSession)

    @F.arrow_udf("array<struct<kind: string, start: int, end: int, certain: boolean>>")
    def tag_personal_data(texts: pa.Array) -> pa.Array:
        chunks = iter_text_chunks([pa.record_batch({"text": texts})], 2 * 2**20)
        return pa.array(
            [
                spans
                for chunk in chunks
                for spans in tagger.tag(chunk["text"], min_evidence)
            ],
            _SPANS_TYPE,
        )

    return docs.withColumn(
        "personal_data", with_pushdown_barrier(tag_personal_data(sanitize_text()))
    )


def _encode_span_labels(
    spans_by_text: Sequence[list[tuple[str, int, int]]],
) -> list[list[tuple[int, int, int]]]:
    return [
        [(LABELS.index(kind), start, end) for kind, start, end in spans]
        for spans in spans_by_text
    ]
