"""Shingle sets and their SuperMinHash signatures (Ertl, "SuperMinHash", 2017), vectorized over a chunk of documents.

MinHash assigns each element an independent random value in each of m slots. SuperMinHash assigns it a random
permutation of the ranks 0 to m - 1, each plus a random fraction. An element with a low value in one slot then has
higher values in the others, so more elements contribute to the signature and the variance of the Jaccard similarity
estimate is reduced by up to half.
"""

from collections.abc import Sequence

import numpy as np
import xxhash

from patronlens.llm.batches import find_run_starts

_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_FRACTION_BITS = 32
_FRACTION_MASK = 2**_FRACTION_BITS - 1


def shingle_set(text: bytes, words_per_shingle: int) -> np.ndarray:
    """Return the sorted 64-bit hashes of a text's distinct word shingles.

    A text with fewer than ``words_per_shingle`` words is hashed as a single shingle. Words are split on ASCII
    whitespace, and only A to Z are lowercased.
    """
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
    )
    width = min(words_per_shingle, len(word_hashes))
    n_shingles = len(word_hashes) - width + 1
    shingles = word_hashes[:n_shingles]
    for position in range(1, width):
        shingles = (shingles ^ shingles >> 29) * _GOLDEN_GAMMA + word_hashes[
            position : position + n_shingles
        ]
    shingles = np.sort(shingles)
    return shingles[find_run_starts(shingles)]


def compute_signatures(shingle_sets: Sequence[np.ndarray], n_slots: int) -> np.ndarray:
    """Return one signature row per set. Each slot holds the minimum rank plus fraction, as a fixed-point number.

    Step j samples the slot in which each element has rank j, using the next swap of a Fisher-Yates shuffle. A set
    exits early once all its slots are filled, since later ranks cannot lower a minimum; a long document exits after
    the first step.
    """
    elements = np.concatenate(shingle_sets)
    set_indices = np.repeat(np.arange(len(shingle_sets)), list(map(len, shingle_sets)))
    empty_sentinel = n_slots << _FRACTION_BITS
    signatures = np.full((len(shingle_sets), n_slots), empty_sentinel, np.int64)
    permutations = rows = None
    for rank in range(n_slots):
        hashes = _splitmix64_mix(elements + (rank + 1) * _GOLDEN_GAMMA % 2**64)
        slots = swap_indices = rank + (
            (hashes >> _FRACTION_BITS) * (n_slots - rank) >> _FRACTION_BITS
        ).astype(np.int64)
        if rank:
            slots = permutations[rows, swap_indices]
            permutations[rows, swap_indices] = permutations[rows, rank]
        values = (rank << _FRACTION_BITS) + (hashes & _FRACTION_MASK).astype(np.int64)
        np.minimum.at(signatures.reshape(-1), set_indices * n_slots + slots, values)

        active = (signatures.max(axis=1) == empty_sentinel)[set_indices]
        elements = elements[active]
        set_indices = set_indices[active]
        if not len(elements):
            break
        if rank:
            rows = rows[active]
        else:
            rows = np.arange(len(elements))
            permutations = np.tile(
                np.arange(n_slots, dtype=np.min_scalar_type(n_slots)),
                (len(elements), 1),
            )
            permutations[rows, swap_indices[active]] = 0
    return signatures


def compute_band_buckets(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one row per signature with a 64-bit hash of each LSH band. Different bands share a bucket only by collision."""
    bands = signatures.view(np.uint64).reshape(len(signatures), n_bands, -1)
    buckets = _splitmix64_mix(np.arange(1, n_bands + 1, dtype=np.uint64))
    for slot in range(bands.shape[2]):
        buckets = _splitmix64_mix(buckets + bands[:, :, slot])
    return buckets.view(np.int64)


def _splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function, using its published constants."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31
