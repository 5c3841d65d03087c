"""Language identification with rank-order profiles (Cavnar and Trenkle, "N-Gram-Based Text Categorization", 1994).

A profile lists character n-grams by descending frequency. Each document is assigned the language whose profile has
the smallest out-of-place distance to its own. N-grams are one to three characters long and are extracted from
lowercased, space-padded words. Frequency ties are broken by code point.
"""

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronlens.errors import FitError
from patronlens.functions.expressions import with_pushdown_barrier
from patronlens.llm.batches import find_run_starts, iter_text_chunks
from patronlens.llm.corpus import sanitize_text, configure_arrow_batch_size, row_struct

UNDETERMINED = "und"

# Each n-gram is packed into one integer: up to three 21-bit code points, with the first in the highest bits.
_POINT_BITS = 21
_POINT_MASK = 2**_POINT_BITS - 1
_BLANK = ord(" ")
_OTHER, _MARK, _LETTER = range(3)
_SLICE_CHARS = 2**20
_MAX_PROFILE_ROWS = 2_000_000
_GUESS = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])


@dataclass(frozen=True)
class LanguageProfile:
    """A language's most frequent n-grams, sorted by packed value, with their zero-based frequency ranks."""

    language: str
    grams: np.ndarray
    ranks: np.ndarray

    def ranks_of(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the rank of each n-gram, or -1 if it is not in the profile."""
        indices = np.minimum(np.searchsorted(self.grams, ngrams), len(self.grams) - 1)
        return np.where(self.grams[indices] == ngrams, self.ranks[indices], -1)


@dataclass(frozen=True)
class LanguageModel:
    profiles: tuple[LanguageProfile, ...]
    profile_size: int
    document_size: int


def fit_language_model(
    labelled_df: DataFrame, profile_size: int = 1000, document_size: int = 300
) -> LanguageModel:
    """Build an n-gram profile for each ``lang`` from its ``text``, ignoring rows where either is missing.

    Each profile keeps the top ``profile_size`` n-grams, and documents are compared on their top ``document_size``.
    Counts are pre-aggregated within each task, so a dominant language does not cause skew.
    """
    configure_arrow_batch_size(labelled_df.sparkSession)
    training_df = labelled_df.dropna(subset="lang").select(
        F.col("lang").cast("string"), sanitize_text()
    )
    counts_df = training_df.mapInArrow(
        partial(_count_ngrams_by_language, _build_char_class_table()),
        "lang string, gram long, n long",
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    ranked_df = (
        counts_df.groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .select("lang", "gram", rank.alias("rank"))
    )
    table = (
        ranked_df.where(F.col("rank") <= profile_size)
        .limit(_MAX_PROFILE_ROWS + 1)
        .toArrow()
    )
    if len(table) > _MAX_PROFILE_ROWS:
        raise FitError(
            f"the profiles hold over {_MAX_PROFILE_ROWS:,} n-grams; does lang really name languages?"
        )
    profiles = tuple(
        LanguageProfile(
            language, group["gram"].to_numpy(), group["rank"].to_numpy() - 1
        )
        for language, group in table.sort_by("gram").to_pandas().groupby("lang")
    )
    return LanguageModel(profiles, profile_size, min(document_size, profile_size))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for every row, including duplicates, based only on its full text.

    The score is 1 minus the out-of-place distance divided by its maximum possible value. Ties go to the language
    that sorts first. Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the
    model has no profiles. No shuffle is required.
    """
    return docs.select("doc_id", _predict_language(docs.sparkSession, model)).select(
        "doc_id", "guess.*"
    )


def filter_identified_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.2
) -> DataFrame:
    """Keep rows that match a known language, preserving all columns and filling null ``lang`` with the prediction."""
    predictions_df = docs.select(
        row_struct(), _predict_language(docs.sparkSession, model)
    )
    identified_df = predictions_df.where(
        (F.col("guess.lang_pred") != UNDETERMINED) & (F.col("guess.score") >= min_score)
    )
    labelled_row = F.col("row").withField(
        "lang", F.coalesce("row.lang", "guess.lang_pred")
    )
    return identified_df.select(labelled_row.alias("row")).select("row.*")


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    configure_arrow_batch_size(spark)
    char_classes = _build_char_class_table()

    @F.arrow_udf("lang_pred string, score double")
    def detect_language(texts: pa.Array) -> pa.Array:
        chunks = iter_text_chunks([pa.record_batch({"text": texts})])
        return pa.array(
            [
                pred
                for chunk in chunks
                for pred in _classify_texts(model, char_classes, chunk["text"])
            ],
            _GUESS,
        )

    return with_pushdown_barrier(detect_language(sanitize_text())).alias("guess")


def _classify_texts(
    model: LanguageModel, kinds: np.ndarray, texts: pa.Array
) -> list[tuple[str, float]]:
    if not model.profiles:
        return [(UNDETERMINED, 0.0)] * len(texts)
    doc_ngrams = [
        _top_ngrams(kinds, text, model.document_size) for text in texts.to_pylist()
    ]
    sizes = np.array([len(ngrams) for ngrams in doc_ngrams])
    doc_indices = np.repeat(np.arange(len(sizes)), sizes)
    doc_ranks = np.concatenate([np.arange(size) for size in sizes])
    encoded = pc.dictionary_encode(pa.array(np.concatenate(doc_ngrams)))
    unique_ngrams = encoded.dictionary.to_numpy()
    ngram_indices = encoded.indices.to_numpy()

    def compute_distances(profile: LanguageProfile) -> np.ndarray:
        ranks = profile.ranks_of(unique_ngrams)[ngram_indices]
        return np.bincount(
            doc_indices,
            np.where(ranks < 0, model.profile_size, np.abs(ranks - doc_ranks)),
            len(sizes),
        )

    distances = np.stack([compute_distances(profile) for profile in model.profiles])
    scores = 1 - distances.min(axis=0) / (np.maximum(sizes, 1) * model.profile_size)
    return [
        (model.profiles[nearest].language, score) if size else (UNDETERMINED, 0.0)
        for nearest, score, size in zip(
            distances.argmin(axis=0), scores.tolist(), sizes
        )
    ]


def _count_ngrams_by_language(
    kinds: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        for language in chunk["lang"].unique():
            texts = chunk["text"].filter(pc.equal(chunk["lang"], language))
            ngrams, counts = _count_ngrams(kinds, " ".join(texts.to_pylist()))
            yield pa.record_batch(
                {"lang": pa.repeat(language, len(ngrams)), "gram": ngrams, "n": counts}
            )


def _top_ngrams(kinds: np.ndarray, text: str, how_many: int) -> np.ndarray:
    ngrams, counts = _count_ngrams(kinds, text)
    return ngrams[np.lexsort((ngrams, -counts))[:how_many]]


def _count_ngrams(kinds: np.ndarray, text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams of a text and their counts, or empty arrays if it contains no letters.

    Only trigrams are counted directly. Every shorter n-gram is a trigram prefix, so its count is aggregated from them.
    """
    trigrams, trigram_counts = _count_trigrams(kinds, f" {text.lower()}  ")
    bigrams, bigram_counts = _sum_by_sorted_key(trigrams >> _POINT_BITS, trigram_counts)
    unigrams, unigram_counts = _sum_by_sorted_key(bigrams >> _POINT_BITS, bigram_counts)
    is_within_word = np.concatenate(
        [
            unigrams != _BLANK,
            bigrams != (_BLANK << _POINT_BITS | _BLANK),
            (trigrams >> _POINT_BITS & _POINT_MASK) != _BLANK,
        ]
    )
    is_valid = is_within_word & (kinds[unigrams] == _LETTER).any()
    ngrams = np.concatenate(
        [unigrams << 2 * _POINT_BITS, bigrams << _POINT_BITS, trigrams]
    )
    return (
        ngrams[is_valid],
        np.concatenate([unigram_counts, bigram_counts, trigram_counts])[is_valid],
    )


def _count_trigrams(kinds: np.ndarray, text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted trigrams and their counts. Very long texts are split in half recursively to bound memory use."""
    if len(text) > _SLICE_CHARS:
        middle = len(text) // 2
        halves = _count_trigrams(kinds, text[: middle + 2]), _count_trigrams(
            kinds, text[middle:]
        )
        trigrams, counts = map(np.concatenate, zip(*halves))
        order = np.argsort(trigrams)
        return _sum_by_sorted_key(trigrams[order], counts[order])
    codepoints = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
    codepoints[kinds[codepoints] == _OTHER] = _BLANK
    return np.unique(
        codepoints[:-2] << 2 * _POINT_BITS
        | codepoints[1:-1] << _POINT_BITS
        | codepoints[2:],
        return_counts=True,
    )


def _sum_by_sorted_key(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    starts = find_run_starts(keys)
    return keys[starts], np.add.reduceat(counts, starts)


@cache
def _build_char_class_table() -> np.ndarray:
    """Build a lookup table classifying each code point as a letter, a combining mark (also part of a word) or other."""
    class_by_category = {"L": _LETTER, "M": _MARK}
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    return np.fromiter(
        (class_by_category.get(category[0], _OTHER) for category in categories),
        np.uint8,
    )
