"""Tests for the purchase and spend models: likelihoods, forecasts and distributed fitting."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from patronlens.errors import FitError
from patronlens.models.bootstrap import poisson_resample_weights, customer_hash
from patronlens.models.fitting import (
    PURCHASE_OBJECTIVE,
    STANDARD_OBJECTIVES,
    fit_groups,
    fit_models,
)
from patronlens.models.forecast import Horizon, Models
from patronlens.models.histories import Histories, log_gamma
from patronlens.models.purchase import PurchaseModel
from patronlens.models.search import Objective, Search, likelihood_sums
from patronlens.models.spend import SpendModel
from patronlens.operators.diagnostics import bootstrap_intervals
from patronlens.operators.valuation import (
    with_purchase_forecasts,
    with_tiers,
    with_cltv_predictions,
)
from tests import by_hand

PURCHASE_MODEL = PurchaseModel(r=0.243, alpha=4.414, a=0.793, b=2.426)
SPEND_MODEL = SpendModel(p=6.25, q=3.74, v=15.44)

# Each tuple is (frequency, recency in weeks, customer age in weeks, average order value).
TYPICAL_HISTORIES = [
    (2, 30.43, 38.86, 22.35),
    (7, 29.43, 38.86, 73.74),
    (29, 37.71, 38.0, 50.0),
    (2, 0.0, 52.0, 100.0),
]
EXTREME_HISTORIES = [
    (450, 1.0, 250.0, 0.01),
    (900, 128.0, 128.3, 9e6),
    (2, 0.0, 2 / 7, 5.0),
    (60, 0.0, 2 / 7, 5.0),
    (1, 3.0, 3.0, 1.0),
]


def build_feature_table(rows) -> pa.Table:
    frequency, recency, age, monetary = zip(*rows)
    return pa.table(
        {
            "customer_id": [f"{i:x}" for i in range(len(frequency))],
            "recency_cltv_weekly": recency,
            "t_weekly": age,
            "frequency": frequency,
            "monetary_cltv_avg": monetary,
        }
    )


def to_histories(rows) -> Histories:
    columns = [
        *by_hand.extract_feature_arrays(build_feature_table(rows)),
        np.arange(1.0, len(rows) + 1),
    ]
    return Histories(pa.table(dict(zip(Histories.COLUMNS, columns))))


def simulate_customers(
    n: int, purchase_model: PurchaseModel, seed: int, leaves: bool = True
) -> list[tuple]:
    """Simulate customer histories under the models' assumptions. Frequency excludes the first order."""
    rng = np.random.default_rng(seed)
    rows = []
    for age in rng.uniform(20, 100, n):
        arrival_times = np.sort(
            rng.uniform(
                0,
                age,
                rng.poisson(
                    rng.gamma(purchase_model.r, 1 / purchase_model.alpha) * age
                ),
            )
        )
        order_times = (
            arrival_times[
                : rng.geometric(max(rng.beta(purchase_model.a, purchase_model.b), 1e-9))
            ]
            if leaves
            else arrival_times
        )
        order_values = rng.gamma(
            SPEND_MODEL.p,
            1 / rng.gamma(SPEND_MODEL.q, 1 / SPEND_MODEL.v),
            len(order_times),
        )
        rows.append(
            (len(order_times), order_times[-1], age, order_values.mean())
            if len(order_times)
            else (0, 0.0, age, 0.0)
        )
    return rows


def test_log_gamma_and_its_derivatives():
    z = np.array([1e-9, 0.01, 0.5, 1.0, 2.5, 17.0, 4000.5, 1e9])
    assert log_gamma(z)[0] == pytest.approx(
        [math.lgamma(value) for value in z], rel=1e-13, abs=1e-13
    )
    assert log_gamma(1.0)[1:, 0] == pytest.approx(
        [-np.euler_gamma, np.pi**2 / 6], rel=1e-12
    )


@pytest.mark.parametrize(
    "model",
    [
        PURCHASE_MODEL,
        PurchaseModel(3.0, 40.0, 1e-4, 0.3),
        SPEND_MODEL,
        SpendModel(4.0, 0.4, 3.0),
    ],
)
def test_likelihood_and_derivatives(model):
    is_purchase = isinstance(model, PurchaseModel)
    cases = TYPICAL_HISTORIES + EXTREME_HISTORIES + [(0, 0.0, 10.0, 0.0)] * is_purchase
    histories = to_histories(cases)
    reference_fn = by_hand.purchase_ll if is_purchase else by_hand.spend_ll
    expected_ll = reference_fn(
        model, *by_hand.extract_feature_arrays(build_feature_table(cases))
    )
    assert model.log_likelihood(histories) == pytest.approx(expected_ll, rel=1e-10)

    gradient, hessian = model.derivatives(histories)
    for i, name in enumerate(model._fields):
        step = model[i] * 1e-4
        model_plus, model_minus = (
            model._replace(**{name: model[i] + sign * step}) for sign in (1, -1)
        )
        numeric_gradient = (
            histories.weight
            @ (
                model_plus.log_likelihood(histories)
                - model_minus.log_likelihood(histories)
            )
            / (2 * step)
        )
        assert gradient[i] == pytest.approx(numeric_gradient, rel=1e-5)
        numeric_hessian_row = (
            model_plus.derivatives(histories)[0] - model_minus.derivatives(histories)[0]
        ) / (2 * step)
        assert hessian[i] == pytest.approx(numeric_hessian_row, rel=1e-4, abs=1e-6)


def test_cltv_predictions_match_known_values(spark):
    predictions_df = with_cltv_predictions(
        spark.createDataFrame(build_feature_table(TYPICAL_HISTORIES)),
        Models(PURCHASE_MODEL, SPEND_MODEL),
    )
    actual_df = predictions_df.orderBy("customer_id").select(
        "exp_sales_3_month", "exp_sales_6_month", "exp_average_value", "cltv"
    )
    expected = [
        (0.424116, 0.802290, 24.663714, 20.600636),
        (1.188109, 2.215543, 71.469671, 164.541866),
        (7.287325, 13.447328, 49.779879, 694.689820),
        (0.006375, 0.012195, 88.353018, 1.123332),
    ]
    assert np.array(actual_df.collect()) == pytest.approx(np.array(expected), abs=1e-6)


@pytest.mark.parametrize(
    "model",
    [
        PURCHASE_MODEL,
        PURCHASE_MODEL._replace(a=1.0),
        PURCHASE_MODEL._replace(a=1 + 1e-12),
        PurchaseModel(0.5, 0.3, 0.4, 0.6),
        PurchaseModel(9.0, 270.0, 1e-11, 1e-3),
        PurchaseModel(2.0, 8.0, 12.0, 40.0),
        PurchaseModel(80.0, 10.0, 0.5, 0.7),
    ],
)
def test_forecasts_match_reference_implementation(spark, model):
    features = build_feature_table(
        TYPICAL_HISTORIES + EXTREME_HISTORIES + [(0, 0.0, 2 / 7, 0.0)]
    )
    actual = (
        with_purchase_forecasts(spark.createDataFrame(features), model)
        .orderBy("customer_id")
        .toArrow()
    )
    frequency, recency, age, _ = by_hand.extract_feature_arrays(features)
    assert np.asarray(actual["p_alive"]) == pytest.approx(
        by_hand.alive(model, frequency, recency, age), rel=1e-9
    )
    for name, weeks in (("exp_sales_3_month", 12), ("exp_sales_6_month", 24)):
        expected = by_hand.expected_purchases(model, frequency, recency, age, weeks)
        assert np.asarray(actual[name]) == pytest.approx(expected, rel=1e-8, abs=1e-300)


def test_cltv_increases_with_horizon_and_decreases_with_discount_rate(spark):
    features_df = spark.createDataFrame(build_feature_table(TYPICAL_HISTORIES))

    def sum_cltv(horizon: Horizon) -> float:
        return (
            with_cltv_predictions(
                features_df, Models(PURCHASE_MODEL, SPEND_MODEL), horizon
            )
            .agg(F.sum("cltv"))
            .first()[0]
        )

    assert (
        sum_cltv(Horizon(1))
        < sum_cltv(Horizon(6, 0.02))
        < sum_cltv(Horizon(6))
        < sum_cltv(Horizon(6, 0))
        < sum_cltv(Horizon(12))
    )
    with pytest.raises(ValueError, match="one month"):
        sum_cltv(Horizon(0))


def test_cltv_and_tier_are_null_without_finite_mean_spend(spark):
    predictions_df = with_cltv_predictions(
        spark.createDataFrame(build_feature_table(TYPICAL_HISTORIES)),
        Models(PURCHASE_MODEL, SpendModel(0.2, 0.5, 3.0)),
    )
    tiers_df = (
        with_tiers(predictions_df)
        .orderBy("customer_id")
        .select(F.isnull("cltv"), "cltv_segment")
    )
    assert tiers_df.collect() == [
        (True, None),
        (False, "D"),
        (False, "A"),
        (True, None),
    ]


def test_unpenalised_fit_recovers_true_parameters(spark):
    features_df = spark.createDataFrame(
        build_feature_table(simulate_customers(30_000, PURCHASE_MODEL, seed=1))
    )
    [purchase_fit] = fit_models(features_df, [Objective(PurchaseModel, 0)])
    [spend_fit] = fit_models(
        features_df.filter("frequency > 0"), [Objective(SpendModel, 0)]
    )
    assert purchase_fit.model == pytest.approx(PURCHASE_MODEL, rel=0.15)
    assert spend_fit.model == pytest.approx(SPEND_MODEL, rel=0.15)


def test_fit_is_independent_of_partitioning_and_converges_in_few_passes(spark):
    table = build_feature_table(
        [row for row in simulate_customers(4000, PURCHASE_MODEL, seed=2) if row[0]]
        + EXTREME_HISTORIES
    )
    arrays = by_hand.extract_feature_arrays(table)
    expected_purchase = by_hand.fit_purchases(arrays)
    expected_spend = by_hand.fit_spend(arrays)
    for n_partitions in (1, 13):
        passes = []
        purchase_fit, spend_fit = fit_models(
            spark.createDataFrame(table).repartition(n_partitions),
            on_progress=passes.append,
        )
        assert purchase_fit.model == pytest.approx(expected_purchase, rel=2e-4)
        assert spend_fit.model == pytest.approx(expected_spend, rel=2e-4)
        assert purchase_fit.objective == pytest.approx(
            by_hand.purchase_objective(purchase_fit.model, arrays), abs=1e-10
        )
        assert spend_fit.mean_ll == pytest.approx(
            by_hand.spend_ll(spend_fit.model, *arrays).mean(), abs=1e-10
        )
        assert purchase_fit.n_rows == spend_fit.n_rows == len(table)
        assert len(passes) <= 4


def test_fit_converges_when_no_customer_churns(spark):
    no_churn_rows = simulate_customers(
        1500, PurchaseModel(20.0, 200.0, 1.0, 1.0), seed=3, leaves=False
    )
    table = build_feature_table([row for row in no_churn_rows if row[0] > 1])
    arrays = by_hand.extract_feature_arrays(table)
    expected = by_hand.fit_purchases(arrays)
    [fit] = fit_models(spark.createDataFrame(table), [PURCHASE_OBJECTIVE])
    assert fit.model.a < 1e-6
    assert fit.model[:2] == pytest.approx(expected[:2], rel=1e-3)
    assert fit.objective == pytest.approx(
        by_hand.purchase_objective(expected, arrays), abs=1e-7
    )


def test_non_converging_group_does_not_affect_other_groups(spark):
    same_day_buyers = [(2, 0.0, 52.0, 100.0)] * 50
    groups = [
        [row for row in simulate_customers(900, PURCHASE_MODEL, seed=4) if row[0]],
        TYPICAL_HISTORIES[:1],
        same_day_buyers,
    ]
    group_ids = [group_id for group_id, rows in enumerate(groups) for _ in rows]
    table = build_feature_table(sum(groups, [])).append_column(
        "no", pa.array(group_ids)
    )
    passes = []
    fits = fit_groups(
        spark.createDataFrame(table),
        STANDARD_OBJECTIVES,
        group=F.col("no"),
        n_groups=3,
        on_progress=passes.append,
    )
    assert [
        purchase_fit.converged for _, (purchase_fit, _) in sorted(fits.items())
    ] == [True, True, False]
    assert len(passes) <= 4
    for group_id, group in enumerate(groups):
        arrays, (purchase_fit, spend_fit) = (
            by_hand.extract_feature_arrays(build_feature_table(group)),
            fits[group_id],
        )
        assert spend_fit.model == pytest.approx(by_hand.fit_spend(arrays), rel=1e-3)
        if purchase_fit.converged:
            assert (
                purchase_fit.objective
                <= by_hand.purchase_objective(by_hand.fit_purchases(arrays), arrays)
                + 1e-7
            )


def test_fit_raises_on_empty_input_or_non_convergence(spark):
    features_df = spark.createDataFrame(build_feature_table(TYPICAL_HISTORIES))
    with pytest.raises(FitError, match="no row"):
        fit_models(features_df.filter("frequency > 100"))
    with pytest.raises(FitError, match="did not converge"):
        fit_models(
            features_df,
            [PURCHASE_OBJECTIVE],
            max_passes=2,
            resume_from=[(0, 0, 52.0, [50.0] * 4)],
        )


def test_search_converges_from_distant_starting_points():
    cases = [row for row in simulate_customers(800, PURCHASE_MODEL, seed=6) if row[0]]
    histories, optima = to_histories(cases), []
    for initial_params in ([1e-3] * 4, [1.0] * 4, [300.0] * 4, [50.0, 0.5, 1e-4, 20.0]):
        search = Search(PURCHASE_OBJECTIVE, 100.0, initial_params)
        while not search.finished:
            search.advance(likelihood_sums(search.model, histories))
        assert search.best.converged
        optima.append(search.best.model)
    assert np.array(optima) == pytest.approx(np.array([optima[0]] * 4), rel=3e-4)


def test_search_resumes_from_saved_state():
    histories = to_histories(
        [row for row in simulate_customers(300, PURCHASE_MODEL, seed=6) if row[0]]
    )
    uninterrupted, resumed = (
        Search(PURCHASE_OBJECTIVE, 100.0, [300.0] * 4) for _ in range(2)
    )
    while not uninterrupted.finished:
        resumed = Search.resumed(PURCHASE_OBJECTIVE, 100.0, resumed.state())
        for search in (uninterrupted, resumed):
            search.advance(likelihood_sums(search.model, histories))
    assert (
        Search.resumed(PURCHASE_OBJECTIVE, 100.0, resumed.state()).best
        == uninterrupted.best
    )


def test_resample_weights_are_independent_and_poisson_distributed():
    weights_a, weights_b = (
        poisson_resample_weights(np.arange(200_000), resample) for resample in (0, 1)
    )
    assert np.bincount(weights_a.astype(int))[:4] / len(weights_a) == pytest.approx(
        np.array([6, 6, 3, 1]) / 6 / math.e, abs=0.004
    )
    assert abs(np.corrcoef(weights_a, weights_b)[0, 1]) < 0.01


def test_standard_errors_match_reference_bootstrap_with_same_resamples(spark):
    table = build_feature_table(
        [
            row
            for row in simulate_customers(
                1200, PurchaseModel(2.0, 12.0, 0.8, 3.0), seed=5
            )
            if row[0]
        ]
    )
    features_df = spark.createDataFrame(table)
    arrays = np.array(by_hand.extract_feature_arrays(table))
    customer_hashes = features_df.select(customer_hash(seed=3)).toArrow()[0].to_numpy()

    def fit_and_predict(sample: np.ndarray) -> tuple[list, np.ndarray]:
        purchase_params = by_hand.fit_purchases(sample)
        spend_params = by_hand.fit_spend(sample)
        return [*purchase_params, *spend_params], by_hand.compute_predictions(
            purchase_params, spend_params, arrays
        )["cltv"]

    tiers = by_hand.quantile_bins(fit_and_predict(arrays)[1], 4)
    refits = [
        fit_and_predict(
            arrays.repeat(
                poisson_resample_weights(customer_hashes, i).astype(int), axis=1
            )
        )
        for i in range(12)
    ]
    reference_estimates = [
        [*params, *np.bincount(tiers, cltv)[:0:-1]] for params, cltv in refits
    ]
    actual = bootstrap_intervals(features_df, resamples=12, seed=3).collect()
    assert [row.std_error for row in actual] == pytest.approx(
        np.std(reference_estimates, axis=0, ddof=1), rel=0.005
    )
    assert [
        (row.upper_bound - row.estimate) / row.std_error for row in actual
    ] == pytest.approx([1.644854] * 11)
