"""Test the lifetime model analyses against a reference implementation run on SQL-built features."""

from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from patronlens.queries import modelling
from patronlens.queries.catalog import all_queries
from patronlens.queries.deliveries_sql import LOAD_SNAPSHOT_CSV
from patronlens.queries.inputs_sql import DISTINCT_ORDERS, features
from patronlens.queries.segmentation_sql import (
    AUDIENCE_DISCOUNT,
    AUDIENCE_NEW_BRAND,
    RFM_METRICS,
    RFM_SEGMENTATION_JOB,
    RFM_WITH_SAVED_EDGES,
)
from patronlens.queries.snapshots_sql import APPLY_SNAPSHOT_CHANGES
from patronlens.queries.valuation_sql import LIFETIME_FEATURES, REPEAT_PURCHASE_FEATURES
from tests import by_hand
from tests.support import assert_same_rows, create_derived_folder, collect_rows, run_sql

PREDICTION_COLUMNS = [
    "exp_sales_3_month",
    "exp_sales_6_month",
    "exp_average_value",
    "cltv",
]


class ReferenceResults:
    """Reference features, fitted models, CLTV predictions and tiers for a data directory."""

    def __init__(self, data_dir: str):
        self.features = run_sql(data_dir, LIFETIME_FEATURES)
        self.rows = by_hand.extract_feature_arrays(self.features)
        self.purchase, self.spend = by_hand.fit_purchases(self.rows), by_hand.fit_spend(
            self.rows
        )
        self.valued = self.features.to_pandas().assign(
            **by_hand.compute_predictions(self.purchase, self.spend, self.rows)
        )
        self.valued["cltv_segment"] = assign_tiers(self.valued.cltv)


def assign_tiers(values) -> np.ndarray:
    return np.array(list("DCBA"))[by_hand.quantile_bins(np.asarray(values), 4) - 1]


def to_tuples(pdf: pd.DataFrame) -> list[tuple]:
    return list(pdf.itertuples(index=False, name=None))


@pytest.fixture(scope="module", params=["medium_data", "odd_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def running(request, spark, data_dir):
    """Submit the selected tests' queries to a thread pool and yield the futures by query name.

    Each test that uses this fixture must be named ``test_<query name>``.
    """
    queries = all_queries()
    selected_tests = [
        item for item in request.session.items if "running" in item.fixturenames
    ]
    query_names = [item.originalname.removeprefix("test_") for item in selected_tests]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        name: pool.submit(queries[name], spark, data_dir)
        for name in dict.fromkeys(query_names)
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, running):
    return running[request.node.originalname.removeprefix("test_")].result()


@pytest.fixture(scope="module")
def truth(data_dir) -> ReferenceResults:
    return ReferenceResults(data_dir)


@pytest.fixture(scope="module")
def followed_up(data_dir, truth) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return predictions for customers with one snapshot row, and later orders with time since the analysis date."""
    unique_keys = run_sql(
        data_dir,
        "select master_id from customer_snapshot group by 1 having count(master_id) = 1",
    )
    orders = run_sql(
        data_dir, f"select master_id, ordered_at, amount from {DISTINCT_ORDERS}"
    ).to_pandas()
    orders["after"] = (
        orders.ordered_at - run_sql(data_dir, RFM_METRICS)["analysis_date"][0].as_py()
    )
    return (
        truth.valued[truth.valued.customer_id.isin(unique_keys[0].to_pylist())],
        orders[orders.after > timedelta(0)],
    )


def test_purchase_model_fit(result, truth):
    *model, n_rows, mean_ll, objective = result.first()
    assert model == pytest.approx(truth.purchase, rel=2e-4)
    assert n_rows == len(truth.features)
    assert mean_ll == pytest.approx(
        by_hand.purchase_ll(model, *truth.rows).mean(), abs=1e-10
    )
    assert objective == pytest.approx(
        by_hand.purchase_objective(truth.purchase, truth.rows), abs=1e-7
    )


def test_spend_model_fit(result, truth):
    *model, q_above_one, n_rows, mean_ll, objective = result.first()
    assert model == pytest.approx(truth.spend, rel=2e-4)
    assert (q_above_one, n_rows) == (truth.spend[1] > 1, len(truth.features))
    assert mean_ll == pytest.approx(
        by_hand.spend_ll(model, *truth.rows).mean(), abs=1e-10
    )
    assert objective == pytest.approx(
        by_hand.spend_objective(truth.spend, truth.rows), abs=1e-7
    )


def test_approx_model_fit(result, truth):
    actual = result.first()
    assert actual.n_rows == len(truth.features)
    assert actual.purchase_objective == pytest.approx(
        by_hand.purchase_objective(actual[:4], truth.rows), abs=1e-10
    )
    assert actual.spend_objective == pytest.approx(
        by_hand.spend_objective(actual[4:7], truth.rows), abs=1e-10
    )
    assert (
        actual.purchase_objective
        < by_hand.purchase_objective(truth.purchase, truth.rows) + 2e-4
    )
    assert (
        actual.spend_objective < by_hand.spend_objective(truth.spend, truth.rows) + 2e-4
    )


def test_cltv_prediction_job(result, truth):
    actual = result.toArrow()
    assert actual.column_names == list(truth.valued.columns)
    assert_same_rows(
        collect_rows(actual.drop("cltv_segment")),
        to_tuples(truth.valued.drop(columns="cltv_segment")),
        2e-3,
    )
    assert actual["cltv_segment"].to_pylist() == list(assign_tiers(actual["cltv"]))


def test_cltv_tier_summary_job(result, truth):
    by_tier = truth.valued.groupby("cltv_segment")
    expected = by_tier.mean(numeric_only=True)
    expected.insert(0, "customer_count", by_tier.customer_id.count())
    expected.insert(0, "place", [1, 2, 3, 4])
    actual = collect_rows(result)
    assert [row[0] for row in actual] == list("ABCD")
    assert_same_rows(actual, to_tuples(expected.reset_index()), 2e-3)


def test_forecast_leaders(result, truth):
    expected = []
    for metric in PREDICTION_COLUMNS[:3]:
        top_customers = truth.valued.sort_values(
            [metric, "customer_id"], ascending=[False, True]
        )[:10]
        expected += [
            (metric, rank, *row)
            for rank, row in enumerate(
                to_tuples(top_customers[["customer_id", metric]]), 1
            )
        ]
    assert_same_rows(collect_rows(result), expected, 1e-3)


def test_models_by_channel(result, data_dir):
    features_pdf = run_sql(
        data_dir, f"from {features(carry='order_channel,')}"
    ).to_pandas()
    expected = []
    for channel, group in features_pdf.groupby("order_channel"):
        arrays = by_hand.extract_feature_arrays(group)
        parameters = (
            [*by_hand.fit_purchases(arrays), *by_hand.fit_spend(arrays)]
            if len(group) >= 100
            else [None] * 7
        )
        expected.append((channel, len(group), *parameters))
    assert_same_rows(collect_rows(result), expected, 3e-4)


def test_model_refit_after_changes(result, data_dir, truth, tmp_path):
    refitted = ReferenceResults(
        create_derived_folder(data_dir, APPLY_SNAPSHOT_CHANGES, tmp_path)
    )
    expected = [
        (
            name,
            "purchase" if i < 4 else "spend",
            old,
            new,
            len(truth.features),
            len(refitted.features),
        )
        for i, (name, old, new) in enumerate(
            zip(
                "r alpha a b p q v".split(),
                [*truth.purchase, *truth.spend],
                [*refitted.purchase, *refitted.spend],
            )
        )
    ]
    assert_same_rows(collect_rows(result), expected, 3e-4)


def test_penalizer_search(result, truth):
    is_holdout = truth.valued.customer_id.str[:1].isin(list("0123"))
    train = by_hand.extract_feature_arrays(truth.valued[~is_holdout])
    test = by_hand.extract_feature_arrays(truth.valued[is_holdout])
    expected = []
    for name, fit, log_likelihood in (
        ("purchase", by_hand.fit_purchases, by_hand.purchase_ll),
        ("spend", by_hand.fit_spend, by_hand.spend_ll),
    ):
        models = {exponent: fit(train, 10.0**exponent) for exponent in (-4, -3, -2, -1)}
        best_ll = max(log_likelihood(model, *test).mean() for model in models.values())
        for exponent, model in models.items():
            train_ll = log_likelihood(model, *train).mean()
            test_ll = log_likelihood(model, *test).mean()
            expected.append(
                (
                    name,
                    exponent,
                    len(train[0]),
                    len(test[0]),
                    train_ll,
                    test_ll,
                    test_ll == best_ll,
                )
            )
    assert_same_rows(collect_rows(result), expected, 1e-4)


def test_purchase_forecast_backtest(result, followed_up):
    customers, orders = followed_up
    expected = []
    for weeks, forecast_col in ((12, "exp_sales_3_month"), (24, "exp_sales_6_month")):
        order_counts = orders[
            orders.after <= timedelta(weeks=weeks)
        ].master_id.value_counts()
        for frequency_bucket, group in customers.groupby(
            customers.frequency.clip(upper=10)
        ):
            actual = group.customer_id.map(order_counts).fillna(0)
            error = group[forecast_col] - actual
            metrics = (
                actual.mean(),
                group[forecast_col].mean(),
                error.abs().mean(),
                (error**2).mean() ** 0.5,
            )
            expected.append((weeks, int(frequency_bucket), len(group), *metrics))
    assert_same_rows(collect_rows(result), expected, 1e-3)


def test_cltv_tier_backtest(result, followed_up):
    customers, orders = followed_up
    month = np.ceil(orders.after / timedelta(weeks=4.345))
    discounted_spend = (
        (orders.amount / 1.01**month)[month <= 6].groupby(orders.master_id).sum()
    )
    expected = []
    for tier, group in customers.groupby("cltv_segment"):
        realised = group.customer_id.map(discounted_spend).fillna(0)
        expected.append(
            (
                tier,
                len(group),
                group.cltv.mean(),
                realised.mean(),
                (group.cltv - realised).abs().mean(),
            )
        )
    assert_same_rows(collect_rows(result), expected, 5e-3)


def test_forecast_from_orders(result, data_dir):
    features_pdf = run_sql(data_dir, REPEAT_PURCHASE_FEATURES).to_pandas()
    arrays = by_hand.extract_feature_arrays(features_pdf)
    model = by_hand.fit_purchases(arrays)
    expected = features_pdf[["customer_id", "frequency"]].assign(
        alive=by_hand.alive(model, *arrays[:3]),
        short=by_hand.expected_purchases(model, *arrays[:3], 12),
        long=by_hand.expected_purchases(model, *arrays[:3], 24),
    )
    assert_same_rows(collect_rows(result), to_tuples(expected), 2e-3)


def test_cltv_from_orders(spark, medium_data):
    features_pdf = run_sql(medium_data, REPEAT_PURCHASE_FEATURES).to_pandas()
    arrays = by_hand.extract_feature_arrays(features_pdf)
    repeat_arrays = by_hand.extract_feature_arrays(
        features_pdf[features_pdf.frequency > 0]
    )
    predictions = by_hand.compute_predictions(
        by_hand.fit_purchases(arrays), by_hand.fit_spend(repeat_arrays, 0), arrays
    )
    actual = modelling.cltv_from_orders(spark, medium_data).toArrow()
    assert_same_rows(
        collect_rows(actual.drop("cltv_segment")),
        to_tuples(features_pdf.assign(**predictions)),
        2e-3,
    )
    assert actual["cltv_segment"].to_pylist() == list(assign_tiers(actual["cltv"]))


def test_cltv_uncertainty(result, truth):
    actual = result.toArrow().to_pandas().set_index("name")
    assert list(actual.index) == "r alpha a b p q v A B C D".split()
    tier_totals = truth.valued.groupby("cltv_segment").cltv.sum()
    assert list(actual.estimate) == pytest.approx(
        [*truth.purchase, *truth.spend, *tier_totals], rel=1e-3
    )
    assert (
        (actual.lower_bound < actual.estimate) & (actual.estimate < actual.upper_bound)
    ).all()
    assert (actual.n_resamples == 200).all()


def test_full_refresh_job(result, data_dir, tmp_path):
    date_casts = "first_order_date::text as first_order_date, last_order_date::text as last_order_date"
    loaded_dir = create_derived_folder(
        data_dir,
        f"select * replace ({date_casts}) from ({LOAD_SNAPSHOT_CSV})",
        tmp_path,
    )
    cltv_by_customer = ReferenceResults(loaded_dir).valued.groupby("customer_id").cltv
    counts = cltv_by_customer.size().to_dict()
    sums = cltv_by_customer.sum().to_dict()
    segments_sql = f"""
        select distinct master_id, recency, frequency, monetary, segment,
               master_id in ({AUDIENCE_NEW_BRAND}) as in_new_brand, master_id in ({AUDIENCE_DISCOUNT}) as in_discount
        from ({RFM_SEGMENTATION_JOB})"""
    expected = [
        (*row, counts.get(row[0], 0), sums.get(row[0]))
        for row in collect_rows(run_sql(loaded_dir, segments_sql))
    ]
    assert_same_rows(collect_rows(result), expected, 2e-3)


def test_score_delivery_job(result, data_dir, truth):
    date_casts = "first_order_date::text as first_order_date, last_order_date::text as last_order_date"
    delivery_features = run_sql(
        data_dir,
        "from "
        + features(f"(select * replace ({date_casts}) from ({LOAD_SNAPSHOT_CSV}))"),
    )
    cltv = by_hand.compute_predictions(
        truth.purchase, truth.spend, by_hand.extract_feature_arrays(delivery_features)
    )["cltv"]
    cltv_by_customer = (
        delivery_features.to_pandas().assign(cltv=cltv).groupby("customer_id").cltv
    )
    counts = cltv_by_customer.size().to_dict()
    sums = cltv_by_customer.sum().to_dict()
    customers = collect_rows(
        run_sql(
            data_dir,
            f"select master_id, segment, recency is null from ({RFM_WITH_SAVED_EDGES})",
        )
    )
    expected = [
        (key, segment, counts.get(key, 0), sums.get(key), *[null_recency] * 2)
        for key, segment, null_recency in customers
    ]
    actual = result.selectExpr(
        *result.columns[:4], "cluster_no is null", "propensity is null"
    )
    assert_same_rows(collect_rows(actual), expected, 2e-3)
