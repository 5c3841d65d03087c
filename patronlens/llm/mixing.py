"""Sample a corpus to target mixture weights using iterative proportional fitting (Deming and Stephan, 1940).

Targets are set for several margins at once, such as source, language and topic. Documents with the same level in
every margin form a cell. The cells' token weights are raked to each margin in turn until all targets are met, and
each document is then sampled with its cell's calibrated probability. Only built-in Spark functions are used.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronlens.functions.expressions import nested_literal
from patronlens.llm.corpus import deterministic_uniform, row_struct
from patronlens.operators.joins import join_stored_lookup
from patronlens.sources.scratch import materialize, materialize_with_metrics
from patronlens.tuning import WINDOW_ROWS

_SWEEPS_PER_JOB = 6
# Raking has stalled if the largest gap to a target after a job exceeds this fraction of its previous value.
_STALL_RATIO = 0.9
# Keeps the scaling factor finite when a level is fully sampled but still below its target.
_MAX_FACTOR = 1e12
_REPORT_ENTRY_SCHEMA = "struct<margin: string, level: string, target: double>"


@dataclass(frozen=True)
class Margin:
    """A document attribute and the target token weights of its levels. Null is treated as a regular level.

    ``weights`` are relative, and levels without a weight are excluded. If omitted, each level's weight is its token
    count raised to the power ``smoothing``: 1 preserves the corpus proportions and 0 gives uniform weights.
    """

    name: str
    level: Column | None = None
    weights: Mapping[str, float] | None = None
    smoothing: float = 0.7

    def __post_init__(self):
        if self.weights is not None and not all(
            weight >= 0 for weight in self.weights.values()
        ):
            raise ValueError(f"the weights of {self.name} must not be negative")


@dataclass(frozen=True)
class Mixture:
    """A calibrated mixture. ``cells`` has each ``cell`` (a struct of levels), its ``tokens`` and its ``probability``."""

    margins: Sequence[Margin]
    cells: DataFrame

    def report(self) -> DataFrame:
        """Return the ``target``, ``available`` and ``expected`` token counts per ``margin`` and ``level``."""
        entries = [
            F.struct(F.lit(margin.name), _margin_level(margin), f"target_{i}").cast(
                _REPORT_ENTRY_SCHEMA
            )
            for i, margin in enumerate(self.margins)
        ]
        levels_df = self.cells.select(
            F.inline(F.array(*entries)), "tokens", "probability"
        )
        expected = F.sum(F.col("tokens") * F.col("probability")).alias("expected")
        return levels_df.groupBy("margin", "level", "target").agg(
            F.sum("tokens").alias("available"), expected
        )


def word_count(text: Column) -> Column:
    """Count whitespace-separated words, as a proxy when a corpus has no token counts. Null text counts as 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def keyword_topic(text: Column, n_topics: int = 8) -> Column:
    """Return the hash bucket of the text's keyword (null if it has none), as a proxy when a corpus has no topic labels.

    The keyword is the word of six or more letters with the smallest hash. As in MinHash, the probability that two
    texts share a keyword equals the Jaccard similarity of their vocabularies.
    """
    words = F.regexp_extract_all(text, F.lit(r"\p{L}{6,}"), 0)
    return F.pmod(
        F.array_min(F.transform(words, lambda word: F.xxhash64(F.lower(word)))),
        F.lit(n_topics),
    )


def calibrate_mixture(
    docs: DataFrame,
    margins: Sequence[Margin],
    token_count: Column,
    share: float = 0.6,
    tolerance: float = 1e-4,
    max_sweeps: int = 60,
) -> Mixture:
    """Fit sampling probabilities so that a sample contains ``share`` of all tokens and matches every margin's weights.

    Sampling is without replacement: a level with too few tokens is fully sampled, and the others cover the shortfall.
    Raking converges when every level is within ``tolerance`` of its target, as a fraction of the token budget.
    Conflicting targets cannot be met; raking then stalls or reaches ``max_sweeps``, with the last margin fitted most
    closely. Use :meth:`Mixture.report` to check the fit.
    """
    if not 0 < share <= 1:
        raise ValueError("the share must be above 0 and at most 1")
    counts_df = docs.groupBy(_cell(margins)).agg(
        F.sum(F.greatest(token_count, F.lit(0))).alias("tokens")
    )
    cells_df, totals = materialize_with_metrics(
        counts_df, n=F.count("*"), tokens=F.sum("tokens")
    )
    budget = share * (totals["tokens"] or 0)
    cell_targets_df = cells_df
    for i, margin in enumerate(margins):
        targets_df = _targets(cells_df, margin, budget).withColumnRenamed(
            "target", f"target_{i}"
        )
        cell_targets_df = _join_levels(cell_targets_df, margin, targets_df)

    is_small = totals["n"] <= WINDOW_ROWS.of(docs.sparkSession)
    raked_df = cell_targets_df.withColumn("factor", F.lit(float(share)))
    gap = math.inf
    for completed_sweeps in range(0, max_sweeps, _SWEEPS_PER_JOB):
        updated_df = _run_raking_sweeps(
            raked_df,
            margins,
            min(_SWEEPS_PER_JOB, max_sweeps - completed_sweeps),
            is_small,
        )
        raked_df, metrics = materialize_with_metrics(updated_df, gap=F.max("gap"))
        previous_gap, gap = gap, metrics["gap"] or 0
        if gap <= tolerance * budget or gap > _STALL_RATIO * previous_gap:
            break
    return Mixture(
        margins,
        raked_df.withColumn("probability", _sampling_probability()).drop(
            "factor", "gap"
        ),
    )


def draw(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Return each row's ``doc_id``, level in each margin, ``probability`` and ``sampled`` flag.

    Sampling uses a hash of id, text and seed, so duplicate rows get the same outcome. Rows in cells not seen during
    calibration have probability 0.
    """
    return _with_sample_flag(docs, mixture, seed).select(
        "row.doc_id", "cell.*", "probability", "sampled"
    )


def sample(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Return the rows that :func:`draw` flags as sampled, with all their columns."""
    return _with_sample_flag(docs, mixture, seed).filter("sampled").select("row.*")


def _with_sample_flag(docs: DataFrame, mixture: Mixture, seed: int) -> DataFrame:
    keyed_df = docs.select(
        row_struct(),
        _cell(mixture.margins),
        deterministic_uniform(F.lit(seed), "doc_id", "text").alias("draw"),
    )
    joined_df = join_stored_lookup(
        keyed_df, mixture.cells.select("cell", "probability"), ["cell"], "left"
    )
    return joined_df.fillna({"probability": 0.0}).withColumn(
        "sampled", F.col("draw") < F.col("probability")
    )


def _targets(cells_df: DataFrame, margin: Margin, budget: float) -> DataFrame:
    """Allocate each ``level`` a token ``target`` proportional to its weight, capped at its available tokens."""
    if margin.weights is None:
        weight = F.pow("tokens", margin.smoothing)
    else:
        configured_weight = F.try_element_at(
            nested_literal(dict(margin.weights), "map<string, double>"),
            F.col("level.value"),
        )
        weight = F.coalesce(configured_weight, F.lit(0.0))
    totals_df = cells_df.groupBy(_level_key(margin)).agg(
        F.sum("tokens").alias("tokens")
    )
    levels_df = materialize(totals_df.withColumn("weight", weight))

    tokens_per_weight = 0.0
    while True:
        target = F.least("tokens", F.col("weight") * tokens_per_weight)
        allocated, uncapped_weight = levels_df.agg(
            F.sum(target), F.sum(F.when(target < F.col("tokens"), F.col("weight")))
        ).first()
        if not uncapped_weight or allocated >= budget * (1 - 1e-9):
            return levels_df.select("level", target.alias("target"))
        tokens_per_weight += (budget - allocated) / uncapped_weight


def _run_raking_sweeps(
    cells_df: DataFrame, margins: Sequence[Margin], n_sweeps: int, is_small: bool
) -> DataFrame:
    """Rescale the factors to each margin in turn. ``gap`` is the largest error among a cell's levels in the last sweep.

    Small inputs are coalesced to a single partition, which avoids a shuffle and a job at every step.
    """
    expected = F.sum(F.col("tokens") * _sampling_probability())
    cells_df = cells_df.coalesce(1) if is_small else cells_df
    for _, (i, margin) in product(range(n_sweeps), enumerate(margins)):
        if is_small:
            cells_df = cells_df.withColumn(
                "expected", expected.over(Window.partitionBy(_margin_level(margin)))
            )
        else:
            totals_df = cells_df.groupBy(_level_key(margin)).agg(
                expected.alias("expected")
            )
            cells_df = materialize(_join_levels(cells_df, margin, totals_df))
        target = F.col(f"target_{i}")
        factor = F.least(
            F.col("factor") * F.zeroifnull(F.try_divide(target, "expected")),
            F.lit(_MAX_FACTOR),
        )
        gap = F.greatest(
            F.abs(F.col("expected") - target), F.col("gap") if i else F.lit(0.0)
        )
        cells_df = cells_df.withColumns({"factor": factor, "gap": gap}).drop("expected")
    return cells_df


def _join_levels(
    cells_df: DataFrame, margin: Margin, levels_df: DataFrame
) -> DataFrame:
    return join_stored_lookup(
        cells_df.select("*", _level_key(margin)), levels_df, ["level"]
    ).drop("level")


def _sampling_probability() -> Column:
    return F.least("factor", F.lit(1.0))


def _cell(margins: Sequence[Margin]) -> Column:
    levels = {
        margin.name: F.col(margin.name) if margin.level is None else margin.level
        for margin in margins
    }
    return F.struct(
        *(level.cast("string").alias(name) for name, level in levels.items())
    ).alias("cell")


def _margin_level(margin: Margin) -> Column:
    return F.col("cell")[margin.name]


def _level_key(margin: Margin) -> Column:
    """Wrap the level in a struct to make a null-safe join key."""
    return F.struct(_margin_level(margin).alias("value")).alias("level")
