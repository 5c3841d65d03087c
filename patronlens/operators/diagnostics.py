"""Goodness-of-fit and uncertainty diagnostics for the lifetime models."""

from collections.abc import Sequence
from statistics import NormalDist, stdev

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronlens.errors import FitError
from patronlens.functions.expressions import nested_literal
from patronlens.models.bootstrap import fit_bootstrap_models
from patronlens.models.fitting import fit_groups, fit_models, require_converged
from patronlens.models.forecast import (
    Horizon,
    Models,
    alive_probability,
    expected_order_value,
    log_likelihood,
    purchases_if_alive,
)
from patronlens.models.purchase import PurchaseModel
from patronlens.models.search import Objective
from patronlens.models.spend import SpendModel
from patronlens.operators.features import FEATURES
from patronlens.operators.valuation import with_tiers, with_cltv_predictions
from patronlens.session import run_concurrently
from patronlens.sources.scratch import materialize
from patronlens.sources.tables import create_local_dataframe

_PENALIZER_SEARCH_SCHEMA = (
    "model_name string, penalizer_exp int, n_train bigint, n_holdout bigint, "
    "train_ll double, holdout_ll double, is_best boolean"
)
_INTERVALS_SCHEMA = (
    "quantity string, name string, estimate double, std_error double, "
    "lower_bound double, upper_bound double, n_resamples int"
)


def is_held_out(key: str) -> Column:
    """Flag keys starting with 0 to 3, a deterministic 25% holdout of hexadecimal keys. Null keys are not held out."""
    return F.isnotnull(key) & F.substring(key, 1, 1).isin("0", "1", "2", "3")


def likelihood_by_age(
    features: DataFrame, models: Models, band_weeks: int = 13
) -> DataFrame:
    """Compute both models' mean log-likelihood per customer age band. A drop in a young band calls for a refit."""
    scored = features.select(
        F.floor(F.col("t_weekly") / band_weeks).cast("int").alias("age_band"),
        log_likelihood(models.purchase).alias("purchase_ll"),
        log_likelihood(models.spend).alias("spend_ll"),
    )
    means = [F.avg(name).alias(name) for name in ("purchase_ll", "spend_ll")]
    return scored.groupBy("age_band").agg(F.count("*").alias("n_rows"), *means)


def penalizer_search(
    features: DataFrame, exponents: Sequence[int] = (-4, -3, -2, -1)
) -> DataFrame:
    """Fit both models with each penalizer ``10 ** exponent`` and compare their log-likelihoods on the holdout set."""
    spark = features.sparkSession
    model_classes = {"purchase": PurchaseModel, "spend": SpendModel}
    candidates = [(name, exponent) for name in model_classes for exponent in exponents]
    held_out = is_held_out("customer_id")
    objectives = [
        Objective(model_classes[name], 10.0**exponent) for name, exponent in candidates
    ]
    fits = fit_groups(features.filter(~held_out), objectives).get(0)
    if not fits:
        n_holdout = features.count()
        return create_local_dataframe(
            spark,
            [(*candidate, 0, n_holdout, None, None, False) for candidate in candidates],
            _PENALIZER_SEARCH_SCHEMA,
        )

    likelihoods = [
        log_likelihood(fit.model).alias(f"ll_{i}")
        for i, fit in enumerate(require_converged(fits))
    ]
    scores = features.filter(held_out).select(*likelihoods)
    n_holdout, *holdout_lls = scores.agg(
        F.count("*"), *map(F.avg, scores.columns)
    ).first()
    # Candidates are inserted from worst to best, so the dict keeps each model's best exponent.
    best_exponents = (
        dict(candidate for _, candidate in sorted(zip(holdout_lls, candidates)))
        if n_holdout
        else {}
    )
    rows = [
        (
            name,
            exponent,
            fit.n_rows,
            n_holdout,
            fit.mean_ll,
            ll,
            exponent == best_exponents.get(name),
        )
        for (name, exponent), fit, ll in zip(candidates, fits, holdout_lls)
    ]
    return create_local_dataframe(spark, rows, _PENALIZER_SEARCH_SCHEMA)


def bootstrap_intervals(
    features: DataFrame,
    resamples: int = 200,
    level: float = 0.9,
    seed: int = 0,
    horizon: Horizon = Horizon(),
) -> DataFrame:
    """Compute bootstrap confidence intervals for the seven model parameters and each tier's total value.

    Each refit on resampled customers is exact and scores the original customers in their original tiers, so a
    tier's interval shows how parameter uncertainty affects its budget. Intervals use the normal approximation:
    the estimate plus or minus the normal quantile times the standard deviation of the refits. This needs far
    fewer resamples than percentile intervals: 200 estimate the standard error to within about 5%.
    """
    spark = features.sparkSession
    # Each row is evaluated hundreds of times, so repartitioning pays off even if the table would fit in one task.
    features = materialize(
        features.select("customer_id", *FEATURES).repartition(
            spark.sparkContext.defaultParallelism
        )
    )
    models = Models(*(fit.model for fit in fit_models(features)))
    tiered, refits = run_concurrently(
        spark,
        lambda: with_tiers(
            with_cltv_predictions(features, models, horizon).select(*FEATURES, "cltv")
        ),
        lambda: list(fit_bootstrap_models(features, models, resamples, seed).values()),
    )
    if len(refits) < 2:
        raise FitError("fewer than two resamples could be fitted")
    tiered = tiered.filter("cltv is not null")
    totals, refit_totals = run_concurrently(
        spark,
        tiered.groupBy("cltv_segment").sum("cltv").collect,
        lambda: compute_tier_totals(tiered, refits, horizon),
    )

    def build_interval_row(
        quantity: str, name: str, estimate: float, draws: Sequence[float]
    ) -> tuple:
        std_error = stdev(draws)
        margin = std_error * NormalDist().inv_cdf(0.5 + level / 2)
        return (
            quantity,
            name,
            estimate,
            std_error,
            max(0.0, estimate - margin),
            estimate + margin,
            len(draws),
        )

    param_names = [*PurchaseModel._fields, *SpendModel._fields]
    param_values = zip(*([*purchase, *spend] for purchase, spend in (models, *refits)))
    rows = [
        build_interval_row("parameter", name, estimate, draws)
        for name, (estimate, *draws) in zip(param_names, param_values)
    ]
    rows += [
        build_interval_row("tier_total", tier, total, refit_totals[tier])
        for tier, total in sorted(totals)
    ]
    return create_local_dataframe(spark, rows, _INTERVALS_SCHEMA)


def compute_tier_totals(
    tiered: DataFrame, models: Sequence[Models], horizon: Horizon
) -> dict[str, list[float]]:
    """Compute each tier's total value under each pair of models, in a single pass over the rows."""
    purchases = purchases_if_alive(
        [(purchase, horizon.schedule()) for purchase, _ in models]
    )
    param_matrix = nested_literal(
        [[*purchase, *spend] for purchase, spend in models], "array<array<double>>"
    )
    r, alpha, a, b, p, q, v = (param_matrix[F.col("pair")][i] for i in range(7))
    value = (
        alive_probability((r, alpha, a, b))
        * F.col("purchases")
        * expected_order_value((p, q, v))
    )
    sums = (
        tiered.select(
            "cltv_segment",
            *FEATURES,
            F.posexplode(purchases).alias("pair", "purchases"),
        )
        .groupBy("cltv_segment", "pair")
        .agg(F.zeroifnull(F.sum(value)))
    )
    totals: dict[str, list[float]] = {}
    for tier, _, total in sorted(sums.collect()):
        totals.setdefault(tier, []).append(total)
    return totals
