"""Fit the models per group for any number of groups, materializing optimizer state in a table between passes."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronlens.models.fitting import (
    MAX_PASSES,
    iter_chunks,
    history_columns,
    split_by_group,
)
from patronlens.models.grid import build_grid, fit_grid
from patronlens.models.histories import Histories
from patronlens.models.search import Objective, Search, likelihood_sums
from patronlens.operators.joins import join_stored_lookup
from patronlens.sources.scratch import materialize, materialize_with_metrics

_SEARCH_STATE_SCHEMA = "group string, no long, age double, state array<double>, trial array<double>, fitted array<double>"
_DOUBLE_LIST_TYPE = pa.list_(pa.float64())


def fit_each_group(
    features_df: DataFrame,
    group_col: str,
    objectives: Sequence[Objective],
    n_groups: int,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """One row per value of the text column ``by``, with a column for each parameter; null if its fit did not converge.

    All groups share the passes. In each, the rows meet their group's trial parameters by a join, the sums are added
    up by group, and the searches take their next step on the executors. Only a count is collected.
    """
    histories_df = features_df.select(
        F.col(group_col).alias("group"), *history_columns()
    )
    step_input_df = fit_grid(build_grid(histories_df, objectives), objectives, n_groups)
    for passes_left in range(max_passes, -1, -1):
        step_output_df = step_input_df.mapInArrow(
            partial(_step, objectives), _SEARCH_STATE_SCHEMA
        )
        state_df, metrics = materialize_with_metrics(
            step_output_df, unfinished=F.count("trial")
        )
        if not (metrics["unfinished"] and passes_left):
            break
        step_input_df = state_df.join(
            _trial_likelihood_sums(histories_df, state_df, objectives),
            ["group", "no"],
            "left",
        )
    param_cols = [
        F.max(F.when(F.col("no") == objective_idx, F.col("fitted")[param_idx])).alias(
            name
        )
        for objective_idx, objective in enumerate(objectives)
        for param_idx, name in enumerate(objective.family._fields)
    ]
    return state_df.groupBy(F.col("group").alias(group_col)).agg(*param_cols)


def _trial_likelihood_sums(
    histories_df: DataFrame, state_df: DataFrame, objectives: Sequence[Objective]
) -> DataFrame:
    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            results = []
            for group, group_rows in split_by_group(chunk):
                histories = Histories(group_rows)
                for objective_idx, trial_params in group_rows["trials"][0].as_py():
                    sums = likelihood_sums(
                        objectives[objective_idx].family(*trial_params), histories
                    )
                    results.append({"group": group, "no": objective_idx, "sums": sums})
            yield pa.RecordBatch.from_pylist(results)

    trials_agg = F.map_from_entries(F.collect_list(F.struct("no", "trial"))).alias(
        "trials"
    )
    trials_df = materialize(
        state_df.filter("trial is not null").groupBy("group").agg(trials_agg)
    )
    return (
        join_stored_lookup(histories_df, trials_df, ["group"])
        .mapInArrow(compute_partial_sums, "group string, no long, sums array<double>")
        .select("group", "no", F.posexplode("sums").alias("term", "value"))
        .groupBy("group", "no", "term")
        .agg(F.sum("value").alias("value"))
        .groupBy("group", "no")
        .agg(
            F.sort_array(F.collect_list(F.struct("term", "value")))["value"].alias(
                "sums"
            )
        )
    )


def _step(
    objectives: Sequence[Objective], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Initialise each search from ``start``, or restore it from ``state`` and advance it with its trial's ``sums``."""

    def init_or_advance_search(row: dict) -> Search:
        if "start" in row:
            return Search(objectives[row["no"]], row["age"], row["start"])
        search = Search.resumed(objectives[row["no"]], row["age"], row["state"])
        if row["sums"]:
            search.advance(np.array(row["sums"]))
        return search

    for batch in batches:
        searches = list(map(init_or_advance_search, batch.to_pylist()))
        columns = {
            "state": [search.state() for search in searches],
            "trial": [None if search.finished else search.model for search in searches],
            "fitted": [
                search.best.model if search.best and search.best.converged else None
                for search in searches
            ],
        }
        keys = {name: batch[name] for name in ("group", "no", "age")}
        yield pa.record_batch(
            keys
            | {
                name: pa.array(values, _DOUBLE_LIST_TYPE)
                for name, values in columns.items()
            }
        )
