"""I-Match fingerprints (Chowdhury et al., 2002) with randomised lexicons (Kolcz et al., 2004).

Very common terms are uninformative, and very rare ones are mostly typos, ids and dates. A fingerprint hashes the
sorted distinct terms between those extremes, so it ignores word order and edits to all other words. Changing one
lexicon term would still change that hash, so additional hashes are computed over progressively smaller random
subsets of the lexicon: the more terms two texts share, the more hashes match. Only built-in Spark functions are used.

In a large cluster of near-duplicates, the shared terms become too frequent for the lexicon, leaving only the edits.
For a text with low lexicon coverage, empty subsets therefore fall back to sampling from all of the text's terms.
"""

import math
import random
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronlens.functions.expressions import nested_literal
from patronlens.llm.corpus import sanitize_text, row_struct
from patronlens.operators.joins import fits_broadcast, join_lookup
from patronlens.sources.scratch import materialize

# Number of random halvings for each lexicon subset: n halvings give a sampling rate of 1 / 2**n.
SUBSET_HALVINGS = (1, 2, 3, 4, 4, *[5] * 4, *[6] * 6, *[7] * 8, *[8] * 8)

# A text with fewer lexicon terms would collide with unrelated texts, so its first hash uses all of its terms.
MIN_TERMS = 5

# Minimum fraction of a text's terms that must be in the lexicon to fingerprint it from lexicon terms alone.
MIN_COVERAGE = 1 / 3

_SEPARATOR = "-"
_TERMS_PER_BUCKET = 2


def build_lexicon(
    docs: DataFrame, min_idf: float = math.log(5), max_idf: float = math.log(1000)
) -> DataFrame:
    """Materialize each ``term`` (a hash) whose ``idf``, ln(document count / document frequency), is within the bounds.

    Terms are lowercased runs of letters and digits, counted over all rows. The lexicon does not grow with the
    corpus: its size is at most e^``max_idf`` times the mean number of distinct terms per document.
    """
    terms = docs.select(F.explode(_extract_term_hashes("text")).alias("term"))
    idf = F.log(docs.count() / F.col("count"))
    terms_in_range = terms.groupBy("term").count().filter(idf.between(min_idf, max_idf))
    return materialize(terms_in_range.select("term", idf.alias("idf")))


def with_fingerprints(
    docs: DataFrame,
    lexicon: DataFrame,
    text: str = "text",
    name: str = "fingerprint",
    seed: int = 0,
) -> DataFrame:
    """Add or replace the column ``name`` with the fingerprint of the column ``text``.

    A fingerprint is the dash-separated hexadecimal hashes for the full lexicon and for each subset. A subset with
    none of the text's terms leaves its slot empty; if coverage is below ``MIN_COVERAGE`` and the text has at least
    ``MIN_TERMS`` terms, the subset is first resampled from all of them. Null text is treated as empty, and identical
    texts get identical fingerprints. No shuffle is needed unless the lexicon is too large to broadcast.
    """
    terms = F.sort_array(_extract_term_hashes(text))
    if fits_broadcast(lexicon):
        in_lexicon = _build_membership_test(lexicon)
        fingerprint = _bind_once(
            terms,
            lambda all_terms: _compute_fingerprint(
                all_terms, F.filter(all_terms, in_lexicon), seed
            ),
        )
        return docs.withColumn(name, fingerprint)

    keyed_docs = docs.select(row_struct(), terms.alias("terms")).withColumn(
        "whole", F.xxhash64("terms")
    )
    matched_terms = join_lookup(
        keyed_docs.select("whole", F.explode("terms").alias("term")),
        lexicon,
        ["term"],
        "semi",
    )
    terms_by_key = materialize(
        matched_terms.groupBy("whole").agg(
            F.sort_array(F.collect_set("term")).alias("kept")
        )
    )
    fingerprinted_row = F.col("row").withField(
        name, _compute_fingerprint(F.col("terms"), F.coalesce("kept", F.array()), seed)
    )
    return (
        join_lookup(keyed_docs, terms_by_key, ["whole"], "left")
        .select(fingerprinted_row.alias("row"))
        .select("row.*")
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction (0 to 1) of slots in which two fingerprints match, ignoring slots that are empty in both."""
    slot_matches = F.zip_with(
        F.split(left, _SEPARATOR),
        F.split(right, _SEPARATOR),
        lambda left_hash, right_hash: F.when(
            (left_hash != "") | (right_hash != ""), left_hash == right_hash
        ),
    )
    return F.try_divide(
        F.array_size(F.filter(slot_matches, lambda is_match: is_match)),
        F.array_size(F.array_compact(slot_matches)),
    )


def _extract_term_hashes(column: str) -> Column:
    words = F.regexp_extract_all(sanitize_text(column), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return F.array_distinct(F.transform(words, lambda word: F.xxhash64(F.lower(word))))


def _build_membership_test(lexicon: DataFrame) -> Callable[[Column], Column]:
    """Build a constant-time membership test. Spark scans arrays linearly, so terms are split into small hash buckets."""
    terms = sorted(row.term for row in lexicon.select("term").collect())
    buckets = [[] for _ in range(1 + len(terms) // _TERMS_PER_BUCKET)]
    for term in terms:
        buckets[term % len(buckets)].append(term)
    hash_table = nested_literal(buckets, "array<array<long>>")
    return lambda term: F.array_contains(hash_table[F.pmod(term, len(buckets))], term)


def _compute_fingerprint(all_terms: Column, lexicon_terms: Column, seed: int) -> Column:
    """Compute a fingerprint from all of a text's terms and those found in the lexicon, both sorted ascending."""

    def hash_subsets(terms: Column) -> Column:
        rng = random.Random(seed)
        subsets = F.array(
            *(_random_subset(terms, halvings, rng) for halvings in SUBSET_HALVINGS)
        )
        return F.transform(
            subsets, lambda subset: F.when(F.size(subset) > 0, F.xxhash64(subset))
        )

    def compute_slot_hashes(terms: Column) -> Column:
        has_low_coverage = (F.size(all_terms) >= MIN_TERMS) & (
            F.size(terms) < MIN_COVERAGE * F.size(all_terms)
        )
        fallback_hashes = F.when(has_low_coverage, hash_subsets(all_terms)).otherwise(
            F.array()
        )
        subset_hashes = F.zip_with(
            hash_subsets(terms),
            fallback_hashes,
            lambda primary, fallback: F.coalesce(primary, fallback),
        )
        return F.array_prepend(
            subset_hashes,
            F.xxhash64(F.when(F.size(terms) >= MIN_TERMS, terms).otherwise(all_terms)),
        )

    return F.lower(
        F.array_join(
            F.transform(_bind_once(lexicon_terms, compute_slot_hashes), F.hex),
            _SEPARATOR,
            "",
        )
    )


def _random_subset(terms: Column, halvings: int, rng: random.Random) -> Column:
    """Select the terms whose hash matches a random bit pattern at ``halvings`` random bit positions."""
    mask = sum(1 << bit for bit in rng.sample(range(63), halvings))
    pattern = rng.getrandbits(63) & mask
    return F.filter(
        terms, lambda term: term.bitwiseAND(F.lit(mask).cast("long")) == pattern
    )


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once no matter how often ``func`` references it."""
    return F.transform(F.array(value), func)[0]
