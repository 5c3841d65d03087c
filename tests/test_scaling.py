"""Tests for query plan properties that determine scalability: scans, shuffles, sorts and skew."""

import csv
import re

import pytest
from pyspark.sql import functions as F

from patronlens.operators.joins import collect_if_broadcastable
from patronlens.operators.ranking import with_ordinal_rank
from patronlens.operators.rfm import attach_categories, segment_snapshot
from patronlens.plans.segmentation import campaign_export_job, segmentation_job
from patronlens.plans.snapshots import rollup_job
from patronlens.plans.valuation import valuation_job
from patronlens.queries import exploration, inputs, valuation
from patronlens.schema import SNAPSHOT_COLUMNS
from patronlens.sources.csv import SingleLineCsv
from patronlens.sources.tables import read_snapshot
from patronlens.tuning import HOT_KEY_ROWS, WINDOW_ROWS
from tests import made_up
from tests.support import (
    assert_same_rows,
    executed_plans,
    get_physical_plan,
    collect_rows,
    settings,
)

NO_BROADCAST_OR_AQE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.enabled": False,
}


def max_partition_share(df) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_top_customers_query_reads_three_columns_and_avoids_global_sort(
    spark, small_data
):
    plan = get_physical_plan(exploration.top_customers_by_spend(spark, small_data))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan
    assert re.search(r"FileScan parquet \[(.*?)\]", plan)[1].count("#") == 3


def test_scoring_and_tiering_do_not_shuffle(spark, small_data):
    for result_df in (
        segment_snapshot(inputs.snapshot(spark, small_data)),
        exploration.spend_deciles(spark, small_data),
        valuation.cltv_with_saved_models(spark, small_data),
    ):
        assert not re.search("Exchange|Window|Python", get_physical_plan(result_df))


def test_hot_customer_key_does_not_skew_partitions(spark, shop):
    constant_columns = {
        name: F.lit(value)
        for name, value in shop.first().asDict().items()
        if name != "master_id"
    }
    snapshot_df = spark.range(30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 'hot', string(id)) as master_id"
    )
    snapshot_df = snapshot_df.withColumns(constant_columns)
    with settings(spark, {**NO_BROADCAST_OR_AQE_SETTINGS, HOT_KEY_ROWS.key: 1000}):
        assert (
            max_partition_share(
                attach_categories(segment_snapshot(snapshot_df), snapshot_df)
            )
            < 0.15
        )


def test_ranking_avoids_skew_with_tied_values_and_common_key_prefix(spark):
    df = spark.range(30_000).selectExpr(
        "format_string('customer-%05d', id) as key", "1d as value", "id"
    )
    with settings(spark, {**NO_BROADCAST_OR_AQE_SETTINGS, WINDOW_ROWS.key: 500}):
        ranked_df = with_ordinal_rank(df, "rank", "value", "key").filter(
            "rank = id + 1"
        )
        assert ranked_df.count() == 30_000
        assert max_partition_share(ranked_df) < 0.3


@pytest.fixture
def shop_file(tmp_path) -> str:
    with (tmp_path / "shop.csv").open("w", newline="") as file:
        csv.writer(file).writerows([SNAPSHOT_COLUMNS, *made_up.SHOP_ROWS])
    return str(tmp_path / "shop.csv")


@pytest.mark.parametrize(
    ("job", "n_joins"),
    [(segmentation_job, 1), (campaign_export_job, 1), (valuation_job, 0)],
)
def test_job_scans_csv_once_and_joins_categories_at_most_once(
    spark, shop_file, output, job, n_joins
):
    with executed_plans(spark) as plans:
        job(spark, shop_file, output)
    assert sum("Scan csv" in plan for plan in plans) == 1
    assert (
        sum(bool(re.search(r"Left keys \[1]: \[master_id", plan)) for plan in plans)
        == n_joins
    )


def test_single_line_csv_is_split_across_tasks(spark, shop_file):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 300}):
        parsed_df = read_snapshot(spark, SingleLineCsv(shop_file))
    assert len(parsed_df.inputFiles()) >= 3
    assert_same_rows(collect_rows(parsed_df), made_up.SHOP_ROWS)


def test_rollup_scans_order_log_twice_without_sorting(spark, small_data, output):
    with settings(spark, NO_BROADCAST_OR_AQE_SETTINGS), executed_plans(spark) as plans:
        rollup_job(spark, inputs.location(small_data, "order_log"), output)
    assert [plan.count("order_log.parquet") for plan in plans] == [1, 1]
    assert not any("Sort" in plan for plan in plans)
    assert "ObjectHashAggregate" not in plans[0]


def test_broadcast_check_measures_wide_rows_before_collecting(spark):
    def create_wide_df(n_rows: int):
        return spark.range(n_rows).selectExpr(
            "array(named_struct('a.b', repeat('x', 1000000 + int(id)))) as wide"
        )

    assert collect_if_broadcastable(create_wide_df(70)) is None
    assert collect_if_broadcastable(create_wide_df(2)).count() == 2
