"""Test batch job outputs, strict mode, recovery from interruptions and reruns."""

import csv
import logging
import math
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from patronlens import cli
from patronlens.errors import DataQualityError, FitError, StoreError
from patronlens.models import fitting
from patronlens.operators.audiences import DISCOUNT
from patronlens.plans import (
    campaigns,
    history,
    loading,
    modelling,
    refresh,
    scoring,
    segmentation,
    snapshots,
    updates,
    valuation,
)
from patronlens.plans.registry import load_basis, load_models
from patronlens.queries import (
    campaigns_sql,
    deliveries_sql,
    history_sql,
    inputs,
    snapshots_sql,
)
from patronlens.schema import SNAPSHOT_COLUMNS
from patronlens.sources.loaded import read_loaded_table
from patronlens.sources.store import Store
from tests import made_up
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_csv_export,
    collect_rows,
    run_sql,
    stopping_before_release,
)


@pytest.fixture(scope="module")
def odd(spark, odd_data):
    return lambda table_name: spark.read.parquet(inputs.location(odd_data, table_name))


@pytest.fixture
def shop_csv(tmp_path) -> Path:
    folder = tmp_path / "delivery"
    folder.mkdir()
    with (folder / "shop.csv").open("w", newline="") as file:
        csv.writer(file).writerows([SNAPSHOT_COLUMNS, *made_up.SHOP_ROWS])
    return folder


def with_customer_value(df, column: str, value):
    return df.withColumn(
        column, F.when(F.col("master_id") == "c01", value).otherwise(F.col(column))
    )


def keys(store: Store, export_name: str) -> list[str]:
    return sorted(record["master_id"] for record in read_csv_export(store, export_name))


def test_segmentation_matches_expected_scores(spark, shop, output):
    rfm_df = segmentation.segmentation_job(spark, shop, output, export=False)
    assert not Path(output).exists()
    assert sorted(
        collect_rows(rfm_df.drop("rf_score", "interested_in_categories_12"))
    ) == [
        ("c01", 3, 12, 1200, 5, 5, 5, "champions"),
        ("c02", 5, 2, 90, 5, 1, 1, "new_customers"),
        ("c03", 13, 8, 250, 5, 4, 2, "champions"),
        ("c04", 33, 2, 130, 4, 1, 1, "promising"),
        ("c05", 62, 4, 400, 4, 2, 3, "potential_loyalists"),
        ("c06", 93, 7, 720, 3, 4, 4, "loyal_customers"),
        ("c07", 121, 3, 180, 3, 2, 2, "about_to_sleep"),
        ("c08", 183, 15, 1650, 2, 5, 5, "cant_loose"),
        ("c09", 244, 6, 610, 2, 3, 4, "at_risk"),
        ("c10", 305, 1, 35, 1, 1, 1, "hibernating"),
        *[("c11", 336, 5, 470, 1, 3, 3, "at_risk")] * 2,
    ]


def test_unparseable_dates_are_counted_or_raise_in_strict_mode(spark, shop, output):
    invalid_df = with_customer_value(shop, "first_order_date", "soon")
    with pytest.raises(DataQualityError, match="first_order_date"):
        segmentation.segmentation_job(spark, invalid_df, output, strict=True)
    with pytest.raises(DataQualityError):
        snapshots.read_prepared_snapshot(spark, invalid_df, strict=True)
    segmentation.segmentation_job(spark, invalid_df, output)
    assert Store(spark, output).note("unreadable_dates") == {
        "first_order_date": 1,
        "last_order_date": 0,
    }


def test_campaign_export_publishes_outputs_atomically(spark, shop, output):
    segmentation.campaign_export_job(spark, shop.filter("master_id < 'c06'"), output)
    with stopping_before_release(1):
        segmentation.campaign_export_job(spark, shop, output)
    assert len(keys(Store(spark, output), "rfm")) == 5

    audit_df = segmentation.campaign_export_job(spark, shop, output)
    assert collect_rows(audit_df) == [
        ("rfm", 12, 11),
        ("segment_summary", 9, 9),
        ("new_brand", 1, 1),
        ("discount", 2, 2),
    ]
    store = Store(spark, output)
    assert (keys(store, "new_brand"), keys(store, "discount")) == (
        ["c01"],
        ["c02", "c08"],
    )
    expected_channels = [
        ("app", 5, 32, 2470),
        ("store", 2, 19, 2050),
        ("web", 5, 10, 605),
    ]
    assert sorted(collect_rows(store.read("report_channels"))) == expected_channels
    for report, n_rows in {
        "columns": 9,
        "numeric": 4,
        "top_by_spend": 10,
        "top_by_orders": 10,
    }.items():
        assert store.read(f"report_{report}").count() == n_rows


def test_audience_export_records_audience_size(spark, shop, output):
    segmentation.audience_job(spark, shop, output, DISCOUNT)
    assert Store(spark, output).note("discount_size") == 2


def test_duplicate_bin_edges_raise_in_strict_mode(spark, shop, output):
    same_day_df = shop.withColumn("last_order_date", F.lit("2021-06-01"))
    with pytest.raises(DataQualityError, match="recency"):
        segmentation.score_edges_job(spark, same_day_df, output, strict=True)


def test_strict_validation_quarantines_invalid_rows_before_raising(spark, shop, output):
    invalid_df = with_customer_value(shop, "order_num_total_ever_online", made_up.NAN)
    with pytest.raises(DataQualityError, match="null_count"):
        snapshots.validation_job(spark, invalid_df, output, strict=True)
    quarantine_df = (
        Store(spark, output).read("quarantine").select("master_id", "failed_checks")
    )
    assert sorted(collect_rows(quarantine_df)) == [
        ("c01", ["null_count"]),
        ("c09", ["null_channel"]),
        *[("c11", ["repeated_key"])] * 2,
    ]


def test_rollup_counts_orders_with_null_customer_id(spark, odd, odd_data, output):
    snapshots.rollup_job(spark, odd("order_log"), output)
    [(expected,)] = collect_rows(
        run_sql(
            odd_data,
            "select count(distinct order_id) from order_log where master_id is null",
        )
    )
    assert Store(spark, output).note("orders_without_buyer") == expected > 0


def test_valuation_publishes_tables_counts_and_models_for_revaluation(
    spark, odd, output, tmp_path
):
    cltv_6m = valuation.valuation_job(spark, odd("customer_snapshot"), output)
    store = Store(spark, output)
    assert [
        record["cltv_segment"] for record in read_csv_export(store, "cltv_summary")
    ] == list("ABCD")
    assert len(read_csv_export(store, "cltv")) == cltv_6m.customers.count()
    assert sum(store.note("set_aside").values()) == store.read("set_aside").count() > 0
    assert set(load_basis(store).fences) == set(SNAPSHOT_COLUMNS[4:8])

    cltv_12m = valuation.revaluation_job(
        spark, odd("customer_snapshot"), output, str(tmp_path / "daily"), months=12
    )
    assert_same_rows(
        *(
            collect_rows(tables.customers.drop("cltv", "cltv_segment"))
            for tables in (cltv_6m, cltv_12m)
        )
    )
    assert cltv_12m.summary.first().cltv > cltv_6m.summary.first().cltv


@pytest.mark.parametrize(
    ("column", "value"),
    [("order_num_total_ever_offline", None), ("last_order_date", "")],
)
def test_strict_valuation_raises_on_null_count_or_unparseable_date(
    spark, shop, output, column, value
):
    with pytest.raises(DataQualityError):
        valuation.valuation_job(
            spark, with_customer_value(shop, column, value), output, strict=True
        )
    assert Store(spark, output).tables == {}


def test_valuation_raises_without_repeat_customers(spark, shop, output):
    with pytest.raises(FitError, match="no row"):
        valuation.valuation_job(spark, shop.filter("master_id = 'c10'"), output)


def test_failed_refit_keeps_previous_version_and_retry_resumes(
    spark, odd, output, monkeypatch
):
    old_models = [
        fit.model for fit in modelling.fit_job(spark, odd("customer_snapshot"), output)
    ]
    changed_df = odd("customer_snapshot").filter("order_channel = 'app'")
    with pytest.raises(FitError, match="did not converge"):
        modelling.fit_job(spark, changed_df, output, max_passes=1)
    assert list(load_models(Store(spark, output))) == old_models

    monkeypatch.delattr(fitting, "fit_grid")
    new_models = [fit.model for fit in modelling.fit_job(spark, changed_df, output)]
    store = Store(spark, output)
    assert (list(load_models(store, 1)), list(load_models(store))) == (
        old_models,
        new_models,
    )


def test_channel_models_report_small_and_non_converged_channels(spark, odd, output):
    same_day_row = ("k", "kiosk", "2022-01-01", "2022-01-01", 1.0, 1.0, 5.0, 5.0, "")
    same_day_df = made_up.table(spark, "customer_snapshot", [same_day_row] * 70)
    models_df = modelling.channel_models_job(
        spark, odd("customer_snapshot").union(same_day_df), output, min_rows=60
    )
    status = dict(collect_rows(models_df.select("order_channel", "status")))
    assert (status["app"], status["kiosk"], status["mağaza"]) == (
        "fitted",
        "not_converged",
        "too_small",
    )
    assert Store(spark, output).note("channel_status")["not_converged"] == 1


def test_every_campaign_gets_an_audience_partition_even_if_empty(
    spark, odd, odd_data, output
):
    campaigns.campaign_audiences_job(
        spark, odd("customer_snapshot"), odd("campaigns"), output
    )
    store = Store(spark, output)
    folder = Path(store.folders("audiences")[0])
    assert len(list(folder.glob("campaign_id=*"))) == odd("campaigns").count()
    assert (folder / "campaign_id=3" / "part-00000.csv").read_text() == "master_id\n"
    expected_sql = f"select campaign_id, nullif(master_id, '') as master_id from ({campaigns_sql.CAMPAIGN_AUDIENCES})"
    assert_matches_sql(store.read("audiences"), odd_data, expected_sql)


def test_reloading_a_file_overwrites_its_rows(spark, odd, odd_data, shop_csv, output):
    (shop_csv / "plain.csv").write_text(f"{made_up.CSV_HEADER}\nold,,,,,,,,\ncut,off\n")
    assert (
        loading.load_job(spark, str(shop_csv), output).count()
        == len(made_up.SHOP_ROWS) + 1
    )
    loaded_df = loading.load_job(spark, odd("export_lines"), output)
    assert loaded_df.filter("file_name = 'shop.csv'").count() == len(made_up.SHOP_ROWS)
    assert_matches_sql(
        loaded_df.filter("file_name != 'shop.csv'"),
        odd_data,
        deliveries_sql.LOAD_SNAPSHOT_CSV,
    )
    assert_matches_sql(
        read_loaded_table(Store(spark, output), "quarantine"),
        odd_data,
        deliveries_sql.CSV_REJECTS,
    )


def test_job_reads_snapshot_published_by_upstream_job(
    spark, shop_csv, tmp_path, output
):
    loaded_dir = str(tmp_path / "loaded")
    consolidated_dir = str(tmp_path / "consolidated")
    for _ in range(2):
        loading.load_job(spark, str(shop_csv), loaded_dir)
    assert (
        segmentation.segmentation_job(spark, loaded_dir, output, export=False).count()
        == 12
    )
    snapshots.consolidation_job(spark, loaded_dir, consolidated_dir)
    assert segmentation.segmentation_job(spark, consolidated_dir, output).count() == 11
    with pytest.raises(StoreError, match="no published table 'snapshot'"):
        segmentation.segmentation_job(spark, output, output)


def test_refresh_resumes_after_interruption_and_restarts_on_new_input(
    spark, shop_csv, output, caplog
):
    def get_stage_versions() -> list[int]:
        return [
            Store(spark, f"{output}/{stage}").version
            for stage in ("load", "segments", "values", "")
        ]

    first_run_rows = collect_rows(refresh.refresh_job(spark, str(shop_csv), output))
    expected_exports = {
        "rfm",
        "segment_summary",
        "new_brand",
        "discount",
        "cltv",
        "cltv_summary",
    }
    assert set(Store(spark, output).tables) == expected_exports
    assert (
        load_basis(Store(spark, f"{output}/values")).analysis_date
        == "2021-06-02 00:00:00"
    )

    (shop_csv / "more.csv").write_text("not,a,header\nnor,a,record\n")
    with stopping_before_release(4):
        refresh.refresh_job(spark, str(shop_csv), output)
    assert get_stage_versions() == [2, 2, 2, 1]
    assert keys(Store(spark, output), "new_brand") == ["c01"]

    with caplog.at_level(logging.INFO, "patronlens"):
        assert_same_rows(
            collect_rows(refresh.refresh_job(spark, str(shop_csv), output)),
            first_run_rows,
            1e-6,
        )
    assert get_stage_versions() == [2, 2, 2, 2]
    assert caplog.text.count("is up to date") == 3
    assert (
        Store(spark, f"{output}/load").read("quarantine").first().reason == "bad_header"
    )


def test_orders_are_merged_exactly_once_regardless_of_batching(
    spark, odd, odd_data, output
):
    snapshot_df = odd("customer_snapshot")
    orders_df = odd("order_log")
    with stopping_before_release(3):
        updates.merge_orders_job(spark, snapshot_df, orders_df, output, batches=4)
    store = Store(spark, output)
    assert updates.TOTALS.read(store).count() > 0
    updates.merge_order_batch(store, orders_df.filter("order_id % 3 = 0"))
    updates.merge_order_batch(store, orders_df.filter("order_id % 3 = 0"))
    merged_df = updates.merge_orders_job(
        spark, snapshot_df, orders_df, output, batches=2
    )
    assert_matches_sql(merged_df, odd_data, snapshots_sql.MERGE_ORDERS_INTO_SNAPSHOT)


def test_apply_changes_handles_out_of_order_and_replayed_batches(
    spark, odd, odd_data, output
):
    snapshot_df = odd("customer_snapshot")
    changes_df = odd("snapshot_changes")
    committed_rows = collect_rows(
        updates.apply_changes_job(
            spark, snapshot_df, changes_df.filter("change_id % 2 = 0"), output
        )
    )
    with stopping_before_release(1):
        updates.apply_changes_job(spark, snapshot_df, changes_df, output)
    assert_same_rows(
        collect_rows(Store(spark, output).read("snapshot")), committed_rows
    )
    for batch_df in (changes_df.filter("change_id % 2 = 1"), changes_df):
        updated_df = updates.apply_changes_job(spark, snapshot_df, batch_df, output)
        assert_matches_sql(updated_df, odd_data, snapshots_sql.APPLY_SNAPSHOT_CHANGES)
    n_ignored = (
        changes_df.filter("master_id is null or change_type in ('touch', 'UPSERT')")
        .distinct()
        .count()
    )
    assert Store(spark, output).note("ignored_changes") == n_ignored


def test_audience_deltas_and_action_lists_are_exported_separately(spark, odd, output):
    delta_rows = updates.audience_delta_job(
        spark, odd("customer_snapshot"), odd("snapshot_changes"), output
    ).collect()
    action_rows = valuation.action_lists_job(
        spark, odd("customer_snapshot"), inputs.SAVED_MODELS, output
    ).collect()
    store = Store(spark, output)
    for audience in ("new_brand", "discount"):
        for delta in ("add", "remove"):
            expected_ids = sorted(
                row.master_id
                for row in delta_rows
                if (row.audience, row.delta) == (audience, delta)
            )
            assert keys(store, f"{audience}_{delta}") == expected_ids != []
    for name in ("vip", "reactivation"):
        assert (
            len(read_csv_export(store, name))
            == sum(row.list_name == name for row in action_rows)
            > 0
        )


def test_backfill_resumes_reprocesses_months_and_updates_history_incrementally(
    spark, odd, odd_data, output
):
    snapshot_df = odd("customer_snapshot")
    orders_df = odd("order_log")
    with stopping_before_release(2):
        history.backfill_job(
            spark, snapshot_df, orders_df, output, months_per_release=4
        )
    initial_folders = Store(spark, output).folders("monthly_segments")
    trend_df = history.backfill_job(
        spark, snapshot_df, orders_df, output, redo=[date(2023, 8, 1)]
    )
    assert_matches_sql(trend_df, odd_data, history_sql.MONTHLY_SEGMENT_BACKFILL)
    store = Store(spark, output)
    assert [
        folder in store.folders("monthly_segments") for folder in initial_folders
    ] == [True, False, True, True]

    monthly_df = store.read("monthly_segments")
    months = [date.fromisoformat(month) for month in store.note("segmented_months")]
    for month_batch in (months[:1], months[1:2], months[1:2], months[:5], months):
        history.update_segment_history(store, monthly_df, month_batch)
    assert_matches_sql(
        history.read_history(store), odd_data, history_sql.SEGMENT_HISTORY
    )
    with pytest.raises(StoreError, match="already"):
        history.update_segment_history(store, monthly_df, [date(2023, 11, 1)])


def test_backfill_and_history_track_order_log_changes(spark, odd, odd_data, output):
    snapshot_df = odd("customer_snapshot")
    orders_df = odd("order_log")
    history.history_job(
        spark,
        snapshot_df,
        orders_df.filter("ordered_at < '2023-09-20' or month(ordered_at) = 12"),
        output,
    )
    old_folders = {
        name: Store(spark, output).folders(name)
        for name in ("monthly_segments", "stays")
    }
    assert_matches_sql(
        history.history_job(spark, snapshot_df, orders_df, output),
        odd_data,
        history_sql.SEGMENT_HISTORY,
    )
    store = Store(spark, output)
    reused_partitions = {
        name: [
            folder[-10:]
            for folder in store.folders(name)
            if folder in old_folders[name]
        ]
        for name in old_folders
    }
    assert reused_partitions == {
        "monthly_segments": ["2023-07-01", "2023-08-01"],
        "stays": ["2023-08-01"],
    }

    trend_df = history.backfill_job(
        spark, snapshot_df, orders_df.union(orders_df), output
    )
    assert_matches_sql(trend_df, odd_data, history_sql.MONTHLY_SEGMENT_BACKFILL)
    assert Store(spark, output).version == store.version
    july_df = history.history_job(
        spark, snapshot_df, orders_df.filter("ordered_at < '2023-08-01'"), output
    )
    assert set(collect_rows(july_df.select("valid_from", "valid_to", "n_months"))) == {
        (date(2023, 7, 1), None, 1)
    }


def test_extra_columns_are_preserved_and_profiled(spark, shop, output):
    extra_columns = {
        "avg.basket": F.lit(made_up.NAN),
        "visits`": F.lit("3"),
        "zip": F.lit("A1"),
        "x.date": F.lit("never"),
    }
    wide_df = shop.withColumns(extra_columns)
    assert all(
        math.isnan(row["avg.basket"])
        for row in snapshots.read_prepared_snapshot(spark, wide_df).collect()
    )
    segmentation.campaign_export_job(spark, wide_df, output)
    means = dict(
        collect_rows(
            Store(spark, output)
            .read("report_numeric")
            .select("column_name", "mean_value")
        )
    )
    assert (means["avg.basket"], means["visits`"], "zip" in means) == (None, 3, False)
    assert valuation.features_job(spark, wide_df, output).count() == 11
    assert snapshots.export_table_job(spark, wide_df, output).count() == len(
        made_up.SHOP_ROWS
    )


def test_scoring_combines_models_fitted_in_separate_runs(spark, odd, output, tmp_path):
    snapshot_df = odd("customer_snapshot")
    model_dir = str(tmp_path / "models")
    modelling.fit_job(
        spark, snapshot_df, model_dir, objectives=[fitting.PURCHASE_OBJECTIVE]
    )
    forecasts_df = scoring.forecast_job(spark, snapshot_df, model_dir, output).drop(
        "p_alive"
    )
    with pytest.raises(StoreError, match="no spend"):
        valuation.revaluation_job(spark, snapshot_df, model_dir, output)
    modelling.fit_job(
        spark, snapshot_df, model_dir, objectives=[fitting.SPEND_OBJECTIVE]
    )
    cltv_df = valuation.revaluation_job(spark, snapshot_df, model_dir, output).customers
    assert_same_rows(
        collect_rows(cltv_df.select(forecasts_df.columns)), collect_rows(forecasts_df)
    )
    with pytest.raises(StoreError, match="counts all orders, not repeat"):
        scoring.order_reforecast_job(spark, odd("order_log"), model_dir, output)


def test_models_fitted_on_order_log_only_score_order_logs(spark, odd, output, tmp_path):
    orders_df = odd("order_log")
    model_dir = str(tmp_path / "models")
    cltv_df = valuation.order_valuation_job(spark, orders_df, model_dir).customers
    assert_same_rows(
        collect_rows(
            scoring.order_revaluation_job(spark, orders_df, model_dir, output).customers
        ),
        collect_rows(cltv_df),
    )
    with pytest.raises(StoreError, match="counts repeat purchase days, not all"):
        valuation.revaluation_job(spark, odd("customer_snapshot"), model_dir, output)
    forecasts_df = modelling.order_forecast_job(spark, orders_df, output)
    assert_same_rows(
        collect_rows(scoring.order_reforecast_job(spark, orders_df, output, output)),
        collect_rows(forecasts_df),
    )


def test_scoring_reuses_saved_bin_edges_clusters_and_propensity_model(
    spark, odd, shop, output
):
    snapshot_df = odd("customer_snapshot")
    fitted = modelling.propensity_job(
        spark, snapshot_df, odd("order_log"), output
    ).select("master_id", "propensity")
    assert_same_rows(
        collect_rows(
            scoring.propensity_scoring_job(spark, snapshot_df, output, output)
        ),
        collect_rows(fitted),
    )
    fitted = {
        row.master_id: row
        for row in modelling.clustering_job(spark, snapshot_df, output).collect()
    }
    rescored_rows = scoring.cluster_scoring_job(
        spark, snapshot_df, output, output
    ).collect()
    assert all(row.distance <= fitted[row.master_id].distance for row in rescored_rows)
    assert sum(
        row.cluster_no == fitted[row.master_id].cluster_no for row in rescored_rows
    ) >= 0.98 * len(fitted)
    segmentation.score_edges_job(spark, shop, output)
    scores_df = scoring.edge_scoring_job(
        spark, shop.filter("master_id in ('c05', 'c12')"), output, output
    )
    assert collect_rows(scores_df) == [
        ("c05", 62, 4, 400, 4, 2, 3, "potential_loyalists")
    ]


def test_delivery_scoring_requires_all_saved_models(
    spark, shop, odd, shop_csv, output, tmp_path
):
    model_dir = str(tmp_path / "learned")
    with pytest.raises(StoreError, match="no purchase"):
        scoring.delivery_scoring_job(spark, str(shop_csv), model_dir, output)
    modelling.learning_job(spark, odd("customer_snapshot"), odd("order_log"), model_dir)
    (shop_csv / "cut.csv").write_text(f"{made_up.CSV_HEADER}\ncut,off\n")
    scored_df = scoring.delivery_scoring_job(spark, str(shop_csv), model_dir, output)
    store = Store(spark, output)
    assert (
        len(keys(store, "scored_customers")) == 11
        and store.read("quarantine").first().reason == "field_count"
    )
    for job, column in (
        (scoring.propensity_scoring_job, "propensity"),
        (scoring.cluster_scoring_job, "cluster_no"),
    ):
        standalone_df = job(spark, shop, model_dir, output)
        assert_same_rows(
            *(
                collect_rows(df.select("master_id", column))
                for df in (scored_df, standalone_df)
            )
        )

    with Store(spark, model_dir).publish() as release:
        del release.notes["propensity_model"]
    with pytest.raises(StoreError, match="no saved propensity_model"):
        scoring.delivery_scoring_job(spark, str(shop_csv), model_dir, output)


def test_profile_job_handles_arbitrary_csv_schema(spark, tmp_path, output):
    (tmp_path / "any.csv").write_text(
        'n,n,note\n1,,a\n"2",0.5,7\n3,,8\n4,,9\ncut,off\n'
    )
    assert_same_rows(
        collect_rows(
            loading.profile_job(spark, str(tmp_path / "any.csv"), output).drop(
                "file_name"
            )
        ),
        [
            (
                1,
                "n",
                "bigint",
                4,
                3,
                4,
                0,
                2.5,
                math.sqrt(5 / 3),
                1.0,
                1.75,
                2.5,
                3.25,
                4.0,
            ),
            (2, "n", "double", 4, 3, 1, 3, 0.5, None, 0.5, 0.5, 0.5, 0.5, 0.5),
            (3, "note", "string", 4, 3, 4, 0, *[None] * 7),
        ],
    )


def test_cli_runs_job_with_csv_input_and_output(spark, shop_csv, output, capsys):
    assert (
        cli.main(
            ["segment", "--snapshot", str(shop_csv), "--output", output, "--strict"]
        )
        == 0
    )
    assert capsys.readouterr().out == f"rfm\t{Store(spark, output).folders('rfm')[0]}\n"
    assert len(keys(Store(spark, output), "rfm")) == 12

    (shop_csv / "shop.csv").write_text("master_id\n")
    assert (
        cli.main(
            ["value", "--snapshot", str(shop_csv), "--output", output, "--months", "3"]
        )
        == 1
    )
    assert "no column order_channel" in capsys.readouterr().err


def test_cli_runs_analyses_and_streams_and_lists_superseded_folders(
    spark, odd_data, output, capsys
):
    analyse_args = ["analyse", "--data-dir", odd_data, "--output", output, "--name"]
    assert [
        cli.main([*analyse_args, name])
        for name in ("channel_summary", "channel_summary", "unknown")
    ] == [0, 0, 1]
    changes_path = inputs.location(odd_data, "snapshot_changes")
    assert (
        cli.main(["stream-upserts", "--changes", changes_path, "--output", output]) == 0
    )
    capsys.readouterr()
    cli.main(["show", "--output", output, "--superseded"])
    listed_names = [
        line.split("\t")[0] for line in capsys.readouterr().out.splitlines()
    ]
    assert listed_names == ["(superseded)", "channel_summary", "latest_records"]


@pytest.mark.parametrize("job", cli.JOBS)
def test_cli_prints_help_for_every_job(job, capsys):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args([job, "--help"])
    assert "--output" in capsys.readouterr().out
