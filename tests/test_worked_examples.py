"""Check queries on the 13-row shop dataset against hand-computed results, independent of the SQL definitions.

The analysis date is 2021-06-02. The paying customers' recency, frequency, monetary value and RFM scores are:

    c01    3  12  1200  555      c05   62  4   400  423      c09  244  6  610  234
    c02    5   2    90  511      c06   93  7   720  344      c10  305  1   35  111
    c03   13   8   250  542      c07  121  3   180  322      c11  336  5  470  133
    c04   33   2   130  411      c08  183 15  1650  255
"""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest

from patronlens.queries.catalog import all_queries
from patronlens.queries.inputs import SAVED_MODELS
from patronlens.schema import SNAPSHOT_COLUMNS
from tests import by_hand, made_up
from tests.support import assert_same_rows, collect_rows

JUNE_END = date(2021, 6, 30)
ORDERS = [
    *[(1, "c10", datetime(2021, 6, 10), 50.0)] * 2,
    (2, "c10", datetime(2021, 6, 30, 23, 59), -10.0),
    (3, "c01", datetime(2021, 7, 1), 100.0),
    (4, "c99", datetime(2021, 9, 30), 20.0),
    (5, None, datetime(2021, 6, 15), 999.0),
]
INCOMING_CSV_LINES = [
    "n1,web,,2021-07-01,1,1,100,30,[]",
    "n2,web,,2021-05-02,4,1,2000.5,0,[]",
    "n3,web,,,9,0,300,0,[]",
]
TABLES = {
    "customer_snapshot": made_up.SHOP_ROWS[::-1],
    "order_log": [
        (order_id, key, "web", True, ts, ts, amount, [])
        for order_id, key, ts, amount in ORDERS
    ],
    "export_lines": [
        ("new.csv", line_no, line)
        for line_no, line in enumerate(
            [made_up.CSV_HEADER, *INCOMING_CSV_LINES], start=1
        )
    ],
    "segment_rules": [
        (1, "a", 2, "[1-5][1-5]", "rest"),
        (2, "a", 1, "5[45]", "best"),
        (3, "b", 1, "[12]3", "weak"),
    ],
    "campaigns": [
        (1, ["champions", "hibernating"], None, None, 100, date(2021, 6, 1), JUNE_END),
        (2, ["champions", "at_risk"], 250.0, "KADIN", 100, JUNE_END, date(2021, 7, 31)),
        (3, ["at_risk"], None, None, 100, date(2021, 8, 1), date(2021, 8, 31)),
        (4, [], None, None, 100, date(2021, 6, 1), JUNE_END),
    ],
}
CUSTOMER_KEYS = [f"c{i:02}" for i in range(1, 12)]
RF_SCORES = "55 51 54 41 42 34 32 25 23 11 13".split()
SEGMENTS = """champions new_customers champions promising potential_loyalists loyal_customers about_to_sleep cant_loose
    at_risk hibernating at_risk""".split()


def expected_summary_row(
    column_index: int, total: int, sum_of_squares: int, *quantiles: int
) -> tuple:
    return (
        SNAPSHOT_COLUMNS[column_index],
        13,
        total / 13,
        math.sqrt((sum_of_squares - total**2 / 13) / 12),
        *quantiles,
    )


def expected_leaderboard(customer_numbers: str, totals: list[int]) -> list[tuple]:
    return [
        (rank, f"c{number:0>2}", total)
        for rank, (number, total) in enumerate(
            zip(customer_numbers.split(), totals), start=1
        )
    ]


def drift(metric: str, new_counts: list[int]) -> list[tuple]:
    shares = [
        (score, n_old, n_new, n_old / 11, n_new / sum(new_counts))
        for score, (n_old, n_new) in enumerate(
            zip([3, 2, 2, 2, 2], new_counts), start=1
        )
    ]
    return [
        (
            metric,
            *row,
            (row[4] - row[3]) * math.log(row[4] / row[3]) if row[2] else None,
        )
        for row in shares
    ]


def compute_expected_cltv() -> pd.DataFrame:
    """Compute CLTV for repeat-buyer rows with the reference formulas. No value in the dataset needs outlier capping."""
    rows = [row for row in made_up.SHOP_ROWS if row[0] not in ("c10", "c12")]
    first_order, last_order = (
        pd.to_datetime([row[column] for row in rows]) for column in (2, 3)
    )
    orders, spend = (
        np.array([row[column] + row[column + 1] for row in rows]) for column in (4, 6)
    )
    history = (
        orders,
        np.array((last_order - first_order).days / 7),
        np.array((datetime(2021, 6, 2) - first_order).days / 7),
    )
    p, q, v = SAVED_MODELS.spend
    cumulative_purchases = [
        by_hand.expected_purchases(SAVED_MODELS.purchase, *history, 4.345 * month)
        for month in range(1, 25)
    ]
    monthly_revenue = (
        np.diff(cumulative_purchases, axis=0, prepend=0)
        * p
        * (v + spend)
        / (p * orders + q - 1)
    )
    df = pd.DataFrame(
        {"key": [row[0] for row in rows], "first": first_order, "spend": spend}
    )
    df["segment"] = df.key.map(dict(zip(CUSTOMER_KEYS, SEGMENTS)))
    df["alive"] = by_hand.alive(SAVED_MODELS.purchase, *history)
    for months, discount_pct in SCENARIOS:
        cltv = df[f"cltv_{months}_{discount_pct}"] = (
            1 + discount_pct / 100
        ) ** -np.arange(1, months + 1) @ monthly_revenue[:months]
        df[f"tier_{months}_{discount_pct}"] = np.array(list("DCBA"))[
            by_hand.quantile_bins(cltv, 4) - 1
        ]
    return df.assign(
        cltv=df.cltv_6_1, tier=df.tier_6_1, if_active=df.cltv_6_1 / df.alive
    )


SCENARIOS = [
    (months, discount_pct) for months in (3, 6, 12, 24) for discount_pct in (0, 1, 2)
]
EXPECTED_CLTV = compute_expected_cltv()
# Each cohort has one customer. Maps (customer, month of 2021) to (buyers, orders, revenue, retention, cumulative value).
MONTHLY_PURCHASES = {
    ("c10", 6): (1, 2, 40, 1, 40),
    ("c10", 7): (0, 0, 0, 0, 40),
    ("c10", 9): (0, 0, 0, 0, 40),
    ("c01", 7): (1, 1, 100, 1, 100),
    ("c01", 9): (0, 0, 0, 0, 100),
}
EXPECTED = {
    "preview_customers": [
        (position, *row) for position, row in enumerate(made_up.SHOP_ROWS[:10], start=1)
    ],
    "profile_columns": [
        (
            name,
            position,
            "double" if 5 <= position <= 8 else "string",
            13,
            9,
            13 - (position in (2, 9)),
            int(position in (2, 9)),
        )
        for position, name in enumerate(SNAPSHOT_COLUMNS, start=1)
    ],
    "profile_numeric": [
        expected_summary_row(4, 44, 268, 1, 1, 2, 5, 10),
        expected_summary_row(5, 23, 61, 0, 1, 1, 2, 5),
        expected_summary_row(6, 3625, 2_302_725, 0, 60, 150, 330, 1000),
        expected_summary_row(7, 2110, 714_500, 0, 60, 100, 220, 650),
    ],
    "top_customers_by_spend": expected_leaderboard(
        "8 1 6 9 5 11 3 7 11 4", [1650, 1200, 720, 610, 400, 300, 250, 180, 170, 130]
    ),
    "top_customers_by_orders": expected_leaderboard(
        "8 1 3 6 9 5 7 11 2 4", [15, 12, 8, 7, 6, 4, 3, 3, 2, 2]
    ),
    "consolidate_customers": [
        *(
            (*row[:2], *map(datetime.fromisoformat, row[2:4]), *row[4:], 1)
            for row in made_up.SHOP_ROWS
            if row[0] != "c11"
        ),
        (
            "c11",
            "app",
            datetime(2019, 10, 7),
            datetime(2020, 7, 1),
            3,
            2,
            280,
            190,
            "[KADIN]",
            2,
        ),
    ],
    "infer_csv_types": [
        ("new.csv", i + 1, SNAPSHOT_COLUMNS[i], n_values, 3 - n_values, data_type)
        for i, (n_values, data_type) in enumerate(
            zip(
                [3, 3, 0, 2, 3, 3, 3, 3, 3],
                "string string double string bigint bigint double bigint string".split(),
            )
        )
    ],
    "rfm_score_edges": [
        *(
            ("recency", i, edge, False)
            for i, edge in enumerate([3, 13, 62, 121, 244, 336])
        ),
        *(("frequency", i, edge, False) for i, edge in enumerate([1, 2, 4, 6, 8, 15])),
        *(
            ("monetary", i, edge, False)
            for i, edge in enumerate([35, 130, 250, 470, 720, 1650])
        ),
    ],
    "rfm_segment_summary": [
        ("champions", 8, 2, 10, 2, 725, 2),
        ("at_risk", 290, 2, 5.5, 2, 540, 2),
        ("new_customers", 5, 1, 2, 1, 90, 1),
        ("promising", 33, 1, 2, 1, 130, 1),
        ("potential_loyalists", 62, 1, 4, 1, 400, 1),
        ("loyal_customers", 93, 1, 7, 1, 720, 1),
        ("about_to_sleep", 121, 1, 3, 1, 180, 1),
        ("cant_loose", 183, 1, 15, 1, 1650, 1),
        ("hibernating", 305, 1, 1, 1, 35, 1),
    ],
    "rfm_by_channel": [
        ("app", "c01", 3, 12, 1200, 5, 5, 5, "champions"),
        ("app", "c03", 13, 8, 250, 4, 4, 1, "loyal_customers"),
        ("app", "c06", 93, 7, 720, 2, 2, 4, "hibernating"),
        ("app", "c11", 336, 3, 300, 1, 1, 2, "hibernating"),
        ("store", "c05", 62, 4, 400, 5, 1, 1, "new_customers"),
        ("store", "c08", 183, 15, 1650, 1, 5, 5, "cant_loose"),
        ("web", "c02", 5, 2, 90, 5, 2, 2, "potential_loyalists"),
        ("web", "c04", 33, 2, 130, 4, 3, 3, "potential_loyalists"),
        ("web", "c07", 121, 3, 180, 3, 5, 5, "loyal_customers"),
        ("web", "c10", 305, 1, 35, 2, 1, 1, "hibernating"),
        ("web", "c11", 366, 2, 170, 1, 4, 4, "at_risk"),
    ],
    "rfm_with_saved_edges": [
        ("n1", 2, 2, 130, 5, 1, 1, "new_customers"),
        ("n2", 62, 5, 2000.5, 4, 3, 5, "potential_loyalists"),
        ("n3", None, 9, 300, None, 5, 3, None),
    ],
    "snapshot_drift": [
        *drift("recency", [1, 1, 0, 0, 0]),
        *drift("frequency", [1, 0, 1, 0, 1]),
        *drift("monetary", [1, 0, 1, 0, 1]),
    ],
    "segments_by_rule_set": [
        *(
            (key, "a", rf_score, "best" if key in ("c01", "c03") else "rest")
            for key, rf_score in zip(CUSTOMER_KEYS, RF_SCORES)
        ),
        *(
            (key, "b", rf_score, "weak" if key in ("c09", "c11") else rf_score)
            for key, rf_score in zip(CUSTOMER_KEYS, RF_SCORES)
        ),
    ],
    "segment_category_affinity": [
        ("champions", "KADIN", 2, 1, 11 / 3),
        ("champions", "ERKEK", 1, 0.5, 11 / 8),
        ("new_customers", "AKTIFCOCUK", 1, 1, 11),
        ("potential_loyalists", "ERKEK", 1, 1, 11 / 4),
        ("about_to_sleep", "COCUK", 1, 1, 11 / 3),
        ("cant_loose", "ERKEK", 1, 1, 11 / 4),
        ("at_risk", "ERKEK", 1, 0.5, 11 / 8),
        ("at_risk", "COCUK", 2, 1, 11 / 3),
        ("at_risk", "KADIN", 1, 0.5, 11 / 6),
        ("hibernating", "erkek", 1, 1, 11),
    ],
    "segment_migration": [
        ("none", "new_customers", 1, 1),
        ("champions", "champions", 1, 0.5),
        ("champions", "loyal_customers", 1, 0.5),
        ("hibernating", "potential_loyalists", 1, 1),
        ("new_customers", "promising", 1, 1),
        ("promising", "about_to_sleep", 1, 1),
        ("potential_loyalists", "need_attention", 1, 1),
        ("loyal_customers", "at_risk", 1, 1),
        ("about_to_sleep", "hibernating", 1, 1),
        ("cant_loose", "cant_loose", 1, 1),
        ("at_risk", "at_risk", 2, 1),
    ],
    "segment_backtest": [
        ("champions", 2, 1, 1, 100, 0.5, 50),
        ("hibernating", 1, 1, 2, 40, 1, 40),
        *(
            (name, SEGMENTS.count(name), 0, 0, 0, 0, 0)
            for name in set(SEGMENTS) - {"champions", "hibernating"}
        ),
    ],
    "cohort_retention": [
        *(
            (
                cohort,
                date(2021, month, 1),
                (2021 - cohort.year) * 12 + month - cohort.month,
                1,
                *MONTHLY_PURCHASES.get((key, month), [0] * 5),
            )
            for key, cohort in {
                row[0]: date.fromisoformat(row[2]).replace(day=1)
                for row in made_up.SHOP_ROWS
            }.items()
            for month in (6, 7, 9)
        ),
        (date(2021, 9, 1), date(2021, 9, 1), 0, 1, 1, 1, 20, 1, 20),
    ],
    "audience_overlap": [(1, 2, 3, 2, 1, 1 / 4, True), (2, 3, 2, 2, 1, 1 / 3, False)],
    "campaign_results": [
        (1, 3, 1, 2, 40, 1 / 3),
        (2, 2, 1, 1, 100, 0.5),
        (3, 2, 0, 0, 0, 0),
        (4, 0, 0, 0, 0, None),
    ],
    "cltv_scenarios": [
        (
            months,
            discount_pct,
            tier,
            len(group),
            group[f"cltv_{months}_{discount_pct}"].sum(),
            int((group.tier != tier).sum()),
        )
        for months, discount_pct in SCENARIOS
        for tier, group in EXPECTED_CLTV.groupby(f"tier_{months}_{discount_pct}")
    ],
    "segment_tier_matrix": [
        (
            segment,
            tier,
            len(group),
            group.key.nunique(),
            group.cltv.sum(),
            len(group) / sum(EXPECTED_CLTV.segment == segment),
        )
        for (segment, tier), group in EXPECTED_CLTV.groupby(["segment", "tier"])
    ],
    "cohort_segment_mix": [
        (date(2020, 8, 1), "hibernating", 1, 1, 35, 0),
        *(
            (
                group["first"].min().date().replace(day=1),
                segment,
                1,
                1,
                group.spend.sum(),
                group.cltv.sum(),
            )
            for (_, segment), group in EXPECTED_CLTV.groupby(["key", "segment"])
        ),
    ],
    "value_at_risk": [
        (
            segment,
            group.key.nunique(),
            cltv_if_active,
            cltv_if_active - group.cltv.sum(),
            1 - group.cltv.sum() / cltv_if_active,
        )
        for segment, group in EXPECTED_CLTV.groupby("segment")
        for cltv_if_active in [group.if_active.sum()]
    ],
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected queries on the shop dataset in a thread pool and yield their futures by query name."""
    data_dir = made_up.write_data_folder(tmp_path_factory.mktemp("shop"), TABLES)
    queries = all_queries()
    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        name: pool.submit(lambda query: query(spark, data_dir).toArrow(), queries[name])
        for name in selected_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_result(results, name):
    actual = results[name].result()
    double_flags = [data_type == "double" for data_type in actual.schema.types]
    expected = [
        tuple(
            float(x) if is_double and x is not None else x
            for x, is_double in zip(row, double_flags, strict=True)
        )
        for row in EXPECTED[name]
    ]
    assert_same_rows(collect_rows(actual), expected, 1e-8)
