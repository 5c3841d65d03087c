"""Poisson bootstrap: refit the models on resampled customers, with all refits sharing a few passes over the data.

Instead of drawing n customers with replacement, each resample gives every customer a Poisson(1) weight. The weight
is derived from a hash of the customer and the resample id, so resamples are never materialized and task retries
are deterministic.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronlens.models.fitting import (
    STANDARD_OBJECTIVES,
    sum_over_chunks,
    history_columns,
)
from patronlens.models.forecast import Models
from patronlens.models.histories import Histories
from patronlens.models.search import Search, likelihood_sums

_MAX_PASSES = 25
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(18)])


def customer_hash(seed: int) -> Column:
    """Return the resampling key: a hash of ``customer_id``, or of the features if the id is null.

    Hashing the id ensures that all of a customer's rows are resampled together.
    """
    feature_hash = F.xxhash64(F.lit(seed), *history_columns())
    return F.when(F.isnull("customer_id"), feature_hash).otherwise(
        F.xxhash64(F.lit(seed), "customer_id")
    )


def poisson_resample_weights(
    customer_hashes: np.ndarray, resample_id: int
) -> np.ndarray:
    """Return each customer's Poisson(1) weight in a resample. The uniform draws and constants are from SplitMix64."""
    bits = (
        customer_hashes.view(np.uint64) + (resample_id + 1) * 0x9E3779B97F4A7C15 % 2**64
    )
    bits = (bits ^ bits >> 30) * 0xBF58476D1CE4E5B9
    bits = (bits ^ bits >> 27) * 0x94D049BB133111EB
    return np.searchsorted(_POISSON_CDF, bits / 2.0**64).astype(float)


def fit_bootstrap_models(
    features: DataFrame, base_models: Models, n_resamples: int, seed: int = 0
) -> dict[int, Models]:
    """Fit both models exactly on each resample, and return those for the resamples where both converge.

    Each search is warm-started from ``base_models``, the full-data fit, which is a few Newton steps from its optimum.
    """
    history_df = features.select(
        customer_hash(seed).alias("customer"), *history_columns()
    )
    max_age = history_df.agg(F.max("age")).first()[0]
    search_pairs = [
        [
            Search(objective, max_age, start)
            for objective, start in zip(STANDARD_OBJECTIVES, base_models)
        ]
        for _ in range(n_resamples)
    ]
    active = [
        (resample_id, search)
        for resample_id, pair in enumerate(search_pairs)
        for search in pair
    ]
    for _ in range(_MAX_PASSES):
        sums_by_trial = sum_over_chunks(
            history_df,
            partial(
                _resample_likelihood_sums,
                [(resample_id, search.model) for resample_id, search in active],
            ),
        )
        for trial_idx, sums in sums_by_trial.items():
            active[trial_idx][1].advance(sums)
        active = [
            active[trial_idx]
            for trial_idx in sums_by_trial
            if not active[trial_idx][1].finished
        ]
        if not active:
            break
    return {
        resample_id: Models(*(search.best.model for search in pair))
        for resample_id, pair in enumerate(search_pairs)
        if all(search.best and search.best.converged for search in pair)
    }


def _resample_likelihood_sums(
    trials: Sequence[tuple], chunk: pa.Table
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the likelihood sums for each (resample id, model) trial, skipping resamples with no rows in the chunk."""
    histories = Histories(chunk)
    customer_hashes = chunk["customer"].to_numpy()
    cached_resample_id = None
    for trial_idx, (resample_id, model) in enumerate(trials):
        if resample_id != cached_resample_id:
            resampled = histories.weighted(
                poisson_resample_weights(customer_hashes, resample_id)
            )
            cached_resample_id = resample_id
        if len(resampled.weight):
            yield trial_idx, likelihood_sums(model, resampled)
