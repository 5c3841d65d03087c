"""Tests for the error bounds and invariants of queries that have no exact expected result."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from patronlens.functions.segments import STANDARD_RULES
from patronlens.operators import propensity
from patronlens.operators.campaigns import campaign_audiences, control_split
from patronlens.operators.clustering import ClusteringModel, fit_clusters, with_clusters
from patronlens.operators.orders import approx_active_customers
from patronlens.operators.rfm import METRIC_COLUMNS, approx_score_customers
from patronlens.plans.campaigns import control_split_job, lift_job
from patronlens.plans.modelling import clustering_job, propensity_job
from patronlens.queries import campaigns, exploration, inputs, segmentation
from patronlens.queries.campaigns_sql import CAMPAIGN_AUDIENCES
from patronlens.queries.catalog import all_queries
from patronlens.queries.inputs_sql import (
    SCORED_CUSTOMERS,
    DISTINCT_ORDERS,
    exact_sum_sql,
)
from patronlens.sources.store import Store
from patronlens.sources.tables import create_local_dataframe
from tests import made_up
from tests.support import assert_matches_sql, assert_same_rows, collect_rows, run_sql


def test_approx_outlier_fences_are_within_rank_error(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    snapshot = run_sql(data_dir, "from customer_snapshot").to_pandas()
    for row in exploration.approx_outlier_fences(spark, data_dir).collect():
        values = np.sort(snapshot[row.column_name].dropna())
        assert row.n_values == len(values)
        for p, estimate in ((0.01, row.p01), (0.99, row.p99)):
            min_rank = math.floor(len(values) * (p - 0.001))
            max_rank = math.ceil(len(values) * (p + 0.001))
            assert values[min_rank] <= estimate <= values[max_rank]
        margin = 1.5 * (row.p99 - row.p01)
        assert (row.low_limit, row.up_limit) == (
            round(round(row.p01 - margin, 6)),
            round(round(row.p99 + margin, 6)),
        )


def assert_scores_within_rank_error(scores: pd.DataFrame, rank_error: float) -> None:
    """Assert that scores are monotonic and each matches a rank within ``rank_error * n + 1`` of the exact rank."""
    scores = scores.sort_values("master_id")
    assert (scores.recency.isna() == scores.segment.isna()).all()
    for metric, tie_method in zip(METRIC_COLUMNS, ("min", "first", "min")):
        non_null = scores.dropna(subset=metric)
        ranks, max_rank, tolerance = (
            non_null[metric].rank(method=tie_method) - 1,
            len(non_null) - 1,
            int(rank_error * len(non_null)) + 1,
        )
        min_bin, max_bin = (
            np.ceil(5 * (ranks + shift).clip(0, max_rank) / max_rank).clip(1)
            for shift in (-tolerance, tolerance)
        )
        bins = (
            6 - non_null.recency_score
            if metric == "recency"
            else non_null[f"{metric}_score"]
        )
        assert bins.between(min_bin, max_bin).all()
        assert bins[ranks.sort_values().index].is_monotonic_increasing
        assert (bins.groupby(ranks).nunique() == 1).all()


def test_approx_scores_are_within_rank_error(spark):
    metrics_df = spark.range(300_000, numPartitions=40).selectExpr(
        "format_string('k%06d', id) as master_id",
        "nullif(pmod(hash(id), 400), 0) as recency",
        "double(greatest(1, pmod(hash(id, 1), 9) - 3)) as frequency",
        "exp(id / 30000 + pmod(hash(id, 2), 9000) / 1000) as monetary",
    )
    scores = approx_score_customers(metrics_df).toArrow().to_pandas()
    assert_scores_within_rank_error(scores, 0.005)
    assert (scores.monetary_score.value_counts() != 60_000).any()


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_approx_rfm_scores_match_reference_within_rank_error(
    spark, data_root, odd_data, folder
):
    data_dir = odd_data if folder == "odd" else str(data_root / folder)
    scores_df = segmentation.approx_rfm_scores(spark, data_dir)
    metrics_sql = (
        f"select master_id, {', '.join(METRIC_COLUMNS)} from {SCORED_CUSTOMERS}"
    )
    assert_matches_sql(
        scores_df.select("master_id", *METRIC_COLUMNS), data_dir, metrics_sql
    )
    assert_scores_within_rank_error(scores_df.toArrow().to_pandas(), 0.005)
    segments_sql = f"select distinct recency_score, frequency_score, segment from {SCORED_CUSTOMERS}"
    assert_matches_sql(
        scores_df.select("recency_score", "frequency_score", "segment").distinct(),
        data_dir,
        segments_sql,
    )


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_approx_active_customers_are_within_two_percent(
    spark, data_root, odd_data, folder
):
    data_dir = odd_data if folder == "odd" else str(data_root / folder)
    exact_counts_sql = """
        with dated as (select *, date_trunc('month', ordered_at)::date as month_start from order_log)
        select month_start, order_channel, count(distinct order_id), count(distinct master_id),
               (select count(distinct master_id) from dated earlier where earlier.order_channel = dated.order_channel
                and earlier.month_start between dated.month_start - interval 11 month and dated.month_start)
        from dated where order_channel is not null group by month_start, order_channel"""
    actual = sorted(
        collect_rows(approx_active_customers(inputs.orders(spark, data_dir)))
    )
    expected = sorted(collect_rows(run_sql(data_dir, exact_counts_sql)))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert np.array([row[3:] for row in actual]) == pytest.approx(
        np.array([row[3:] for row in expected]), rel=0.02
    )


def test_control_groups_are_stratified_ten_percent_and_excluded_from_contacts(
    spark, medium_data, output
):
    snapshot_df = inputs.snapshot(spark, medium_data)
    campaigns_df = inputs.campaigns(spark, medium_data)
    assignment_df = control_split_job(spark, snapshot_df, campaigns_df, output)
    assert_matches_sql(
        assignment_df.drop("arm"),
        medium_data,
        f"select * exclude (monetary) from ({CAMPAIGN_AUDIENCES})",
    )
    deviation = F.expr("abs(count_if(arm = 'control') - count(*) / 10) as off")
    assert (
        assignment_df.groupBy("campaign_id", "segment")
        .agg(deviation)
        .agg(F.max("off"))
        .first()[0]
        < 1
    )
    contacts_df = assignment_df.where("arm = 'contact'").select(
        "campaign_id", "master_id"
    )
    assert_same_rows(
        collect_rows(Store(spark, output).read("contacts")), collect_rows(contacts_df)
    )


def test_control_split_is_deterministic_unbiased_and_independent(spark):
    audiences_df = spark.range(20_000).selectExpr(
        "id % 2 as campaign_id",
        "format_string('%05d', id div 2) as master_id",
        "'s' as segment",
    )

    def get_control_ids(df, seed: int) -> list[set[int]]:
        control_rows = collect_rows(control_split(df, seed).where("arm = 'control'"))
        return [
            {
                int(key)
                for campaign_id, key, *_ in control_rows
                if campaign_id == target_id
            }
            for target_id in (0, 1)
        ]

    first, second = get_control_ids(audiences_df, seed=1)
    assert get_control_ids(audiences_df.repartition(7), seed=1) == [first, second]
    assert len(first) == len(second) == 1000
    assert abs(np.mean(list(first)) - 5000) < 350
    assert 60 < len(first & second) < 140
    assert 60 < len(first & get_control_ids(audiences_df, seed=2)[0]) < 140


@pytest.mark.parametrize("seed", [0, 5])
def test_lift_uses_persisted_arm_assignments(spark, odd_data, output, seed):
    campaigns_df = inputs.campaigns(spark, odd_data)
    assignments = (
        control_split_job(
            spark, inputs.snapshot(spark, odd_data), campaigns_df, output, seed=seed
        )
        .toArrow()
        .to_pandas()
    )
    purchases_sql = f"""
        select campaign_id, master_id, 1 as response, {exact_sum_sql("amount")} as revenue
        from {DISTINCT_ORDERS} join campaigns on ordered_at::date between starts_on and ends_on group by all"""
    outcomes = assignments.merge(
        run_sql(odd_data, purchases_sql).to_pandas(), how="left"
    ).fillna(0)
    expected = []
    for campaign_id, group in outcomes.groupby("campaign_id"):
        contact = group[group.arm == "contact"]
        control = group[group.arm == "control"]
        stats = []
        for metric in ("response", "revenue"):
            std_error = math.hypot(contact[metric].sem(), control[metric].sem())
            stats += [
                control[metric].mean(),
                contact[metric].mean() - control[metric].mean(),
                std_error,
            ]
        expected.append(
            (
                campaign_id,
                len(contact),
                len(control),
                *(None if math.isnan(x) else x for x in stats),
            )
        )
    assert_same_rows(
        collect_rows(
            lift_job(
                spark, output, campaigns_df, inputs.orders(spark, odd_data), output
            )
        ),
        expected,
    )
    if not seed:
        assert_same_rows(
            collect_rows(campaigns.campaign_lift(spark, odd_data)), expected
        )


def test_audiences_match_reference_when_bitmask_word_limit_is_exceeded(
    spark, odd_data, monkeypatch
):
    monkeypatch.setattr("patronlens.operators.campaigns._MAX_MASKED_WORDS", 0)
    audiences_df = campaign_audiences(
        inputs.snapshot(spark, odd_data), inputs.campaigns(spark, odd_data)
    )
    assert_matches_sql(audiences_df, odd_data, CAMPAIGN_AUDIENCES)


@pytest.mark.parametrize("n_words", [70, 700])
def test_campaigns_support_any_number_of_category_words(spark, shop, n_words):
    filler_words = "|".join(f"A{i}" for i in range(n_words))
    campaigns_df = create_local_dataframe(
        spark,
        [
            (1, ["champions"], None, f"{filler_words}|ERKEK"),
            (2, ["champions"], None, filler_words),
        ],
        "campaign_id long, segments array<string>, min_spend double, category_words string",
    )
    assert collect_rows(campaign_audiences(shop, campaigns_df)) == [
        (1, "c01", "champions", 1200.0)
    ]


@pytest.mark.parametrize(
    ("folder", "grid_steps"), [("medium_data", 100), ("odd_data", 100), ("odd_data", 0)]
)
def test_clusters_are_converged_ordered_and_no_worse_than_segments(
    spark, request, output, monkeypatch, folder, grid_steps
):
    monkeypatch.setattr("patronlens.operators.clustering._GRID_STEPS", grid_steps)
    data_dir = request.getfixturevalue(folder)
    actual = (
        clustering_job(spark, inputs.snapshot(spark, data_dir), output)
        .toArrow()
        .to_pandas()
        .set_index("master_id")
    )
    customers = run_sql(data_dir, f"from {SCORED_CUSTOMERS} where segment is not null")
    reference = customers.to_pandas().set_index("master_id").loc[actual.index]
    assert len(actual) == len(customers) and (actual.segment == reference.segment).all()

    log_metrics = np.log1p(reference[list(METRIC_COLUMNS)].clip(lower=0))
    points = (log_metrics - log_metrics.mean()) / log_metrics.std(ddof=0)
    centroids = points.groupby(actual.cluster_no).mean()
    assert (
        list(centroids.index) == list(range(1, 11))
        and centroids.monetary.is_monotonic_increasing
    )
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert actual.distance.to_numpy() == pytest.approx(
        distances[range(len(actual)), actual.cluster_no - 1], abs=1e-9
    )
    assert (distances.argmin(axis=1) + 1 == actual.cluster_no).mean() >= 0.99
    assert (actual.distance**2).sum() <= (
        (points - points.groupby(actual.segment).transform("mean")) ** 2
    ).sum().sum()

    repartitioned_df = spark.createDataFrame(
        customers.select(["master_id", "segment", *METRIC_COLUMNS])
    ).repartition(5)
    for model in (
        fit_clusters(repartitioned_df),
        ClusteringModel(**Store(spark, output).note("clustering")),
    ):
        reassigned_df = with_clusters(repartitioned_df, model).select(
            "master_id", "cluster_no"
        )
        assert dict(collect_rows(reassigned_df)) == actual.cluster_no.to_dict()


@pytest.mark.parametrize(
    ("spends", "clusters"),
    [([], 0), ([5], 1), ([5, 5, 9, 9.01, 700], 4), ([*range(1000, 1012), 1], 10)],
)
def test_cluster_count_is_capped_by_distinct_points(spark, spends, clusters):
    rows = [
        (STANDARD_RULES[i % 2][1], 3, 1.0, spend) for i, spend in enumerate(spends * 3)
    ]
    customers_df = create_local_dataframe(
        spark, rows, "segment string, recency long, frequency double, monetary double"
    )
    assignments = set(
        collect_rows(
            with_clusters(customers_df, fit_clusters(customers_df)).select(
                "monetary", "cluster_no"
            )
        )
    )
    assert len(assignments) == len(set(spends))
    assert {cluster_no for _, cluster_no in assignments} == set(range(1, clusters + 1))


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_propensity_outperforms_recency_baseline_on_holdout(spark, medium_data, output):
    snapshot_df = inputs.snapshot(spark, medium_data)
    orders_df = inputs.orders(spark, medium_data)
    scored_df = propensity_job(spark, snapshot_df, orders_df, output)
    labels_sql = f"""
        select master_id, master_id[1] in ('0', '1', '2', '3') as is_holdout,
               exists(from order_log where order_log.master_id = known.master_id
                      and ordered_at > analysis_date and ordered_at <= analysis_date + interval 12 week) as bought,
               recency
        from {SCORED_CUSTOMERS} known where recency is not null"""
    assert_matches_sql(
        scored_df.drop("propensity"),
        medium_data,
        f"select * exclude (recency) from ({labels_sql})",
    )

    holdout = (
        scored_df.toArrow()
        .to_pandas()
        .merge(run_sql(medium_data, labels_sql).to_pandas())
        .query("is_holdout")
    )
    store = Store(spark, output)
    metrics = store.note("propensity_quality")
    assert metrics["auc"] == pytest.approx(roc_auc(holdout.propensity, holdout.bought))
    assert metrics["recency_auc"] == pytest.approx(
        roc_auc(-holdout.recency, holdout.bought)
    )
    assert metrics["auc"] > metrics["recency_auc"]
    assert abs(holdout.propensity.mean() - holdout.bought.mean()) < 0.03

    saved_model = propensity.PropensityModel(**store.note("propensity_model"))
    features_df = propensity.build_propensity_features(snapshot_df)
    train_orders_df = orders_df.where("left(master_id, 1) > '3'")
    train_only_model = propensity.fit_propensity(
        propensity.with_labels(features_df, train_orders_df)
    )
    assert train_only_model.weights == pytest.approx(saved_model.weights, abs=1e-6)


@pytest.mark.parametrize("with_orders", [True, False])
def test_edge_case_customers_get_valid_propensity_scores(
    spark, odd_data, output, with_orders
):
    orders_df = inputs.orders(spark, odd_data).where(F.lit(with_orders))
    scored_df = propensity_job(
        spark, inputs.snapshot(spark, odd_data), orders_df, output
    )
    probabilities = [row.propensity for row in scored_df.collect()]
    assert probabilities and all(0 <= p <= 1 for p in probabilities)


@pytest.mark.parametrize(
    ("name", "n_rows"),
    [
        ("approx_outlier_fences", 4),
        ("approx_rfm_scores", 0),
        ("approx_active_customers", 0),
        ("audience_control_split", 0),
        ("campaign_lift", 0),
        ("models_by_channel", 0),
        ("penalizer_search", 8),
        ("rfm_clusters", 0),
        ("repurchase_propensity", 0),
    ],
)
def test_handles_empty_tables(spark, tmp_path, name, n_rows):
    assert (
        len(
            all_queries()[name](
                spark, made_up.write_data_folder(tmp_path, {})
            ).collect()
        )
        == n_rows
    )
