"""Fit the models to a feature table of any size by penalised maximum likelihood.

A fit takes about twenty Newton steps, and a full scan per step would dominate every job. Instead:

1. One pass bins the rows into a grid of bounded size, and the early steps run on the grid cells.
2. Two or three exact passes then finish the fit. Each task computes partial sums of the likelihood and its
   derivatives, Spark aggregates them, and only about twenty numbers per fit are collected to the driver.

Any number of independent fits (both models, several channels or penalizers) share the same passes.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronlens.errors import FitError
from patronlens.models.grid import Start, build_grid, fit_grid
from patronlens.models.histories import Histories
from patronlens.models.purchase import PurchaseModel
from patronlens.models.search import FitResult, Objective, Search, likelihood_sums
from patronlens.models.spend import SpendModel

# Objectives with the default penalizer for each model.
PURCHASE_OBJECTIVE = Objective(PurchaseModel, 0.001)
SPEND_OBJECTIVE = Objective(SpendModel, 0.01)
STANDARD_OBJECTIVES = (PURCHASE_OBJECTIVE, SPEND_OBJECTIVE)

MAX_PASSES = 100

# Maps each Histories array to its source feature column.
HISTORY_SOURCES = {
    "orders": "frequency",
    "active": "recency_cltv_weekly",
    "age": "t_weekly",
    "value": "monetary_cltv_avg",
}

_CHUNK_ROWS = 100_000


def fit_models(
    features: DataFrame,
    objectives: Sequence[Objective] = STANDARD_OBJECTIVES,
    *,
    max_passes: int = MAX_PASSES,
    resume_from: Sequence[Start] | None = None,
    on_progress: Callable[[list[Start]], None] | None = None,
) -> list[FitResult]:
    """Fit each objective on all rows. Raises ``FitError`` if there are no rows or a fit does not converge."""
    fits_by_group = fit_groups(
        features,
        objectives,
        max_passes=max_passes,
        resume_from=resume_from,
        on_progress=on_progress,
    )
    return require_converged(fits_by_group.get(0))


def approx_fit_models(
    features: DataFrame, objectives: Sequence[Objective] = STANDARD_OBJECTIVES
) -> list[FitResult]:
    """Fit on the coarse grid only, then evaluate each fit exactly on all rows. Scans the data twice."""
    return _require_rows(fit_groups(features, objectives, max_passes=1).get(0))


def require_converged(fits: list[FitResult] | None) -> list[FitResult]:
    for fit in _require_rows(fits):
        if not fit.converged:
            raise FitError(f"the fit did not converge; it stopped at {fit.model}")
    return fits


def fit_groups(
    features: DataFrame,
    objectives: Sequence[Objective],
    *,
    group: Column | None = None,
    n_groups: int = 1,
    max_passes: int = MAX_PASSES,
    resume_from: Sequence[Start] | None = None,
    on_progress: Callable[[list[Start]], None] | None = None,
) -> dict[int, list[FitResult]]:
    """Fit every objective to every non-empty group. ``group`` gives the group id, from 0 to ``n_groups`` - 1.

    Before each exact pass, ``on_progress`` is called with a checkpoint that can be passed as ``resume_from``.
    """
    history_df = features.select(
        (F.lit(0) if group is None else group).cast("long").alias("group"),
        *history_columns(),
    )
    starts = (
        resume_from
        or fit_grid(build_grid(history_df, objectives), objectives, n_groups).collect()
    )
    age_by_group = {group_id: age for group_id, _, age, _ in starts}
    searches = {
        (group_id, objective_idx): Search(objectives[objective_idx], age, start)
        for group_id, objective_idx, age, start in starts
    }
    for _ in range(max_passes):
        trials = {
            key: search.model for key, search in searches.items() if not search.finished
        }
        if not trials:
            break
        if on_progress:
            on_progress(
                [
                    (*key, age_by_group[key[0]], search.model)
                    for key, search in searches.items()
                ]
            )
        for key, sums in _exact_likelihood_sums(history_df, trials).items():
            searches[key].advance(sums)
    return {
        group_id: [
            searches[group_id, objective_idx].best
            for objective_idx in range(len(objectives))
        ]
        for group_id in age_by_group
    }


def history_columns() -> list[Column]:
    """Return the feature columns, cast and aliased to the schema that :class:`Histories` expects."""
    columns = [
        F.col(source).cast("double").alias(name)
        for name, source in HISTORY_SOURCES.items()
    ]
    return [*columns, F.lit(1.0).alias("weight")]


def sum_over_chunks(
    df: DataFrame, chunk_fn: Callable[[pa.Table], Iterable[tuple[int, np.ndarray]]]
) -> dict[int, np.ndarray]:
    """Apply ``chunk_fn`` to each chunk of rows and sum the resulting (key, vector) pairs by key, in one pass."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for chunk in iter_chunks(batches):
            for key, vector in chunk_fn(chunk):
                totals[key] = totals.get(key, 0) + vector
        for key, sums in totals.items():
            yield pa.record_batch(
                {"number": [key] * len(sums), "term": range(len(sums)), "value": sums}
            )

    partial_sums = df.mapInArrow(sum_partition, "number long, term long, value double")
    totals: dict[int, list[float]] = {}
    for key, _, value in sorted(
        partial_sums.groupBy("number", "term").sum("value").collect()
    ):
        totals.setdefault(key, []).append(value)
    return {key: np.array(values) for key, values in totals.items()}


def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine a partition's record batches into tables of bounded size."""
    for first_batch in batches:
        buffered = [first_batch]
        while (
            sum(map(len, buffered)) < _CHUNK_ROWS
            and (next_batch := next(batches, None)) is not None
        ):
            buffered.append(next_batch)
        yield pa.Table.from_batches(buffered)


def split_by_group(chunk: pa.Table) -> Iterator[tuple[int | str, pa.Table]]:
    sorted_chunk, start = chunk.sort_by("group"), 0
    for run in sorted_chunk["group"].value_counts().to_pylist():
        yield run["values"], sorted_chunk.slice(start, run["counts"])
        start += run["counts"]


def _require_rows(fits: list[FitResult] | None) -> list[FitResult]:
    if not fits:
        raise FitError("no row is eligible for the models")
    return fits


def _exact_likelihood_sums(
    history_df: DataFrame, trials: Mapping[tuple[int, int], PurchaseModel | SpendModel]
) -> dict[tuple[int, int], np.ndarray]:
    """Compute the likelihood sums of each trial model over its group's rows, in one pass."""
    keys = list(trials)
    trials_by_group: dict[int, list] = {}
    for trial_idx, key in enumerate(keys):
        trials_by_group.setdefault(key[0], []).append((trial_idx, trials[key]))

    def evaluate_chunk(chunk: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
        for group_id, group_rows in split_by_group(chunk):
            histories = Histories(group_rows)
            for trial_idx, model in trials_by_group[group_id]:
                yield trial_idx, likelihood_sums(model, histories)

    return {
        keys[trial_idx]: sums
        for trial_idx, sums in sum_over_chunks(
            history_df.filter(F.col("group").isin(*trials_by_group)), evaluate_chunk
        ).items()
    }
