"""Test the shuffle and storage behaviour of segment history. All keys and amounts are synthetic."""

import random
import re
from datetime import date, datetime
from itertools import cycle, groupby
from pathlib import Path
from uuid import UUID

import pytest

from patronlens.operators.history import (
    monthly_segments,
    build_segment_intervals,
    get_open_intervals_as_of,
)
from patronlens.plans.history import backfill_job, history_job
from patronlens.queries import history_sql, inputs
from patronlens.sources.store import Store
from patronlens.sources.tables import create_local_dataframe
from patronlens.tuning import HOT_KEY_ROWS
from tests import made_up
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    executed_plans,
    collect_rows,
    settings,
    shuffled_rows,
)

N_CUSTOMERS = 2000


def month_start_dates(n_months: int) -> list[date]:
    return [date(2022 + i // 12, i % 12 + 1, 1) for i in range(n_months)]


def build_orders(customer_ids: list[str | None], months: list[date]) -> list[tuple]:
    timestamps = cycle(datetime(month.year, month.month, 5) for month in months)
    return [
        (i, key, "web", True, ts, ts, 10.0, [])
        for i, (key, ts) in enumerate(zip(customer_ids, timestamps))
    ]


@pytest.fixture(scope="module")
def quiet_shop(tmp_path_factory) -> str:
    """Write a dataset of customers that differ only by key, one of whom orders monthly for a year."""
    rng = random.Random(0)
    keys = [str(UUID(int=rng.getrandbits(128))) for _ in range(N_CUSTOMERS)]
    tables = {
        "customer_snapshot": [(key, *made_up.SHOP_ROWS[0][1:]) for key in keys],
        "order_log": build_orders(keys[:1] * 12, month_start_dates(12)),
    }
    return made_up.write_data_folder(tmp_path_factory.mktemp("quiet"), tables)


def test_history_does_not_shuffle_one_row_per_customer_month(spark, quiet_shop, output):
    with shuffled_rows(spark) as rows_per_stage:
        intervals_df = history_job(
            spark,
            inputs.snapshot(spark, quiet_shop),
            inputs.orders(spark, quiet_shop),
            output,
        )
    assert 0 < rows_per_stage[-1] < 2 * N_CUSTOMERS
    assert max(rows_per_stage) < 12 * N_CUSTOMERS
    assert_matches_sql(intervals_df, quiet_shop, history_sql.SEGMENT_HISTORY)


def test_monthly_segments_are_written_unsorted_and_smaller_than_raw_keys(
    spark, quiet_shop, output
):
    with executed_plans(spark) as plans:
        backfill_job(
            spark,
            inputs.snapshot(spark, quiet_shop),
            inputs.orders(spark, quiet_shop),
            output,
        )
    write_plans = [plan for plan in plans if "/monthly_segments/" in plan]
    assert write_plans and not any(re.search(r"\bSort\b", plan) for plan in write_plans)
    n_rows = Store(spark, output).read("monthly_segments").count()
    assert n_rows == 12 * N_CUSTOMERS
    assert (
        sum(path.stat().st_size for path in Path(output).rglob("*.parquet"))
        < 36 * n_rows
    )


def test_monthly_partitions_are_written_with_one_scan_per_release(
    spark, quiet_shop, output
):
    with executed_plans(spark) as plans:
        history_job(
            spark,
            inputs.snapshot(spark, quiet_shop),
            inputs.orders(spark, quiet_shop),
            output,
        )
    write_plans = [plan for plan in plans if "/monthly_segments/" in plan]
    assert [
        plan.partition("== Initial Plan ==")[0].count("Scan parquet")
        for plan in write_plans
    ] == [1, 1]
    store = Store(spark, output)
    for month in month_start_dates(12):
        partition_df = store.read_parts("monthly_segments", [month])
        assert collect_rows(partition_df.groupBy("month_start").count()) == [
            (month, N_CUSTOMERS)
        ]


def test_backfill_scans_running_totals_equally_often_for_one_and_six_months(
    spark, tmp_path_factory
):
    scan_counts = []
    for n_months in (1, 6):
        order_rows = 2 * build_orders(
            ["c01", None, "c12", "new", "", "c11"], month_start_dates(n_months)
        )
        folder = tmp_path_factory.mktemp("months")
        data_dir = made_up.write_data_folder(
            folder, {"customer_snapshot": made_up.SHOP_ROWS, "order_log": order_rows}
        )
        with executed_plans(spark) as plans:
            trend_df = backfill_job(
                spark,
                inputs.snapshot(spark, data_dir),
                inputs.orders(spark, data_dir),
                str(folder / "out"),
            )
            assert_matches_sql(trend_df, data_dir, history_sql.MONTHLY_SEGMENT_BACKFILL)
        scan_counts.append(sum("last_month_no" in plan for plan in plans))
    assert scan_counts[0] == scan_counts[1] > 0


def test_months_without_paying_customers_are_empty_and_drop_stale_rows(spark, output):
    empty_snapshot_df = made_up.table(spark, "customer_snapshot", [])
    months = month_start_dates(3)
    orders_df = made_up.table(
        spark, "order_log", 2 * build_orders([None, "", None], months)
    )
    assert collect_rows(history_job(spark, empty_snapshot_df, orders_df, output)) == [
        ("", months[1], None, "new_customers", 2)
    ]
    stored_df = Store(spark, output).read("monthly_segments")
    assert_same_rows(
        collect_rows(stored_df.select("month_start", "monetary")),
        [(month, 10.0) for month in months[1:]],
    )

    anonymous_orders_df = made_up.table(
        spark, "order_log", build_orders([None] * 3, months)
    )
    assert history_job(spark, empty_snapshot_df, anonymous_orders_df, output).isEmpty()
    assert Store(spark, output).read("monthly_segments").isEmpty()


def test_orders_are_shuffled_once_and_hot_key_handling_preserves_segments(spark, shop):
    months = month_start_dates(2)
    customer_ids = ["c11"] * 9 + ["c01", "c02", "c02", "new", None]
    orders_df = made_up.table(
        spark, "order_log", 2 * build_orders(customer_ids, months)
    )
    with executed_plans(spark) as plans:
        baseline_rows = collect_rows(monthly_segments(shop, orders_df, months))
    [totals_plan] = [
        plan for plan in plans if "last_month_no" in plan and "WriteFiles" in plan
    ]
    assert set(
        re.findall(r"hashpartitioning\(master_id#\d+, \d+\), (\w+)", totals_plan)
    ) == {"REPARTITION_BY_COL"}
    assert "ENSURE_REQUIREMENTS" not in totals_plan
    with settings(spark, {HOT_KEY_ROWS.key: 10}), executed_plans(spark) as plans:
        assert_same_rows(
            collect_rows(monthly_segments(shop, orders_df, months)), baseline_rows
        )
    assert any("hashpartitioning(order_id" in plan for plan in plans)


@pytest.mark.parametrize(
    ("n_months", "n_applied"), [(1, 0), (63, 0), (64, 0), (130, 0), (130, 3), (5, 5)]
)
def test_segment_intervals_merge_consecutive_months_for_any_history_length(
    spark, n_months, n_applied
):
    rng = random.Random(n_months)
    months = month_start_dates(n_months)
    timelines = {
        f"k{i}": rng.choices(["a", "b", None], [i + 1, 1, 1], k=n_months)
        for i in range(20)
    }
    timelines["steady"] = ["a"] * n_months
    expected = []
    for key, timeline in timelines.items():
        for segment, run in groupby(range(n_months), timeline.__getitem__):
            run = list(run)
            if segment and run[-1] >= n_applied - 1:
                expected.append(
                    (
                        key,
                        months[run[0]],
                        [*months, None][run[-1] + 1],
                        segment,
                        len(run),
                    )
                )
    rows = [
        (key, *month_segment)
        for key, timeline in timelines.items()
        for month_segment in zip(months, timeline)
    ]
    monthly_df = create_local_dataframe(
        spark, rows, "master_id string, month_start date, segment string"
    )
    applied_months = months[:n_applied]
    open_intervals_df = (
        get_open_intervals_as_of(
            build_segment_intervals(monthly_df, applied_months), applied_months
        )
        if applied_months
        else None
    )
    assert_same_rows(
        collect_rows(
            build_segment_intervals(monthly_df, months[n_applied:], open_intervals_df)
        ),
        expected,
    )
