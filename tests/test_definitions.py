"""Tests that every query expressible in SQL matches its reference SQL."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from patronlens.queries.catalog import all_queries
from tests import made_up
from tests.support import (
    HUGE_TABLE_SETTINGS,
    assert_matches_sql,
    get_queries_with_sql,
    get_physical_plan,
)

QUERIES_WITH_SQL = get_queries_with_sql()
# These queries have no exact expected result; test_fitted_analyses and test_estimates cover them instead.
FITTED_OR_APPROX_QUERIES = """
    approx_active_customers approx_model_fit approx_outlier_fences approx_rfm_scores audience_control_split
    campaign_lift cltv_from_orders cltv_prediction_job cltv_tier_backtest cltv_tier_summary_job cltv_uncertainty
    forecast_from_orders forecast_leaders full_refresh_job model_refit_after_changes models_by_channel
    penalizer_search purchase_forecast_backtest purchase_model_fit repurchase_propensity rfm_clusters score_delivery_job
    spend_model_fit
""".split()
CASES = ("shop tables", "odd rows", "odd rows as if huge", "empty tables")


@pytest.fixture(scope="module")
def comparisons(request, spark, medium_data, odd_data, tmp_path_factory):
    """Run the selected comparisons in a thread pool, as each spends most of its time in single-threaded planning."""
    huge_table_session = spark.newSession()
    for key, value in HUGE_TABLE_SETTINGS.items():
        huge_table_session.conf.set(key, value)
    empty_data = made_up.write_data_folder(tmp_path_factory.mktemp("empty"), {})
    inputs_by_case = dict(
        zip(
            CASES,
            [
                (spark, medium_data),
                (spark, odd_data),
                (huge_table_session, odd_data),
                (spark, empty_data),
            ],
        )
    )

    def compare(case: str, name: str) -> None:
        (session, data_dir), (query, sql) = inputs_by_case[case], QUERIES_WITH_SQL[name]
        result_df = query(session, data_dir)
        assert_matches_sql(result_df, data_dir, sql)
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|BatchEvalPython",
            get_physical_plan(result_df),
        )

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (params["case"], params["name"]): pool.submit(compare, **params)
        for params in selected_params
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("case", CASES)
def test_query_matches_reference_sql(comparisons, case, name):
    comparisons[case, name].result()


@pytest.mark.parametrize(
    "name", ["rfm_segmentation_job", "cltv_with_saved_models", "segment_backtest"]
)
def test_handles_min_and_max_sentinel_dates(spark, tmp_path, name):
    sentinel_row = (
        "c13",
        "web",
        "0001-01-01",
        "9999-12-31 23:59:59",
        2.0,
        1.0,
        10.0,
        5.0,
        "[]",
    )
    data_dir = made_up.write_data_folder(
        tmp_path, {"customer_snapshot": [*made_up.SHOP_ROWS, sentinel_row]}
    )
    query, sql = QUERIES_WITH_SQL[name]
    assert_matches_sql(query(spark, data_dir), data_dir, sql)


def test_all_catalog_queries_are_covered():
    assert sorted(all_queries()) == sorted(
        [*QUERIES_WITH_SQL, *FITTED_OR_APPROX_QUERIES]
    )
