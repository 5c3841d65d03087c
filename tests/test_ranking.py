"""Tests comparing distributed ranks, quantiles, bins and joins with reference implementations."""

import random

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from patronlens.errors import DataQualityError
from patronlens.operators.joins import join_lookup, join_small, collect_if_broadcastable
from patronlens.operators.outliers import (
    FenceRule,
    cap_outliers,
    compute_outlier_fences,
)
from patronlens.operators.quantiles import exact_quantiles, with_quantile_bins
from patronlens.operators.ranking import (
    rank_distinct_values,
    with_top_n_flag,
    with_ordinal_rank,
)
from patronlens.sources.tables import create_local_dataframe
from tests.made_up import NAN
from tests.support import assert_same_rows, get_physical_plan, collect_rows


def create_indexed_df(spark, values):
    return create_local_dataframe(
        spark, enumerate(values), "id long, value double"
    ).repartition(3)


def compute_bins(spark, values, bins: int = 5, **options) -> list[int | None]:
    binned_df = with_quantile_bins(
        create_indexed_df(spark, values), {"bin": "value"}, bins, **options
    )
    return [row.bin for row in sorted(binned_df.collect())]


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([1, 2, 3, 4, 5, 6, 7], [1, 1, 2, 3, 4, 5, 5]),
        ([1, 2, 2, 2, 3, 4, 5, 6, 7, 8], [1, 1, 1, 1, 3, 3, 4, 4, 5, 5]),
        ([1, 2, 3, 4, 5, None, NAN], [1, 2, 3, 4, 5, None, None]),
        ([7, 7, 7, 7, 7], [1, 1, 1, 1, 1]),
        ([3], [1]),
        ([None], [None]),
    ],
)
def test_assigns_quantile_bins(spark, values, expected):
    assert compute_bins(spark, values) == expected


def test_strict_binning_rejects_duplicate_edges_unless_ties_are_split(spark):
    assert compute_bins(spark, [7] * 5, split_ties=("value", "id"), strict=True) == [
        1,
        2,
        3,
        4,
        5,
    ]
    with pytest.raises(DataQualityError, match="coincide"):
        compute_bins(spark, [7] * 5, strict=True)


@pytest.mark.parametrize("bins", [2, 37])
def test_bins_match_pandas_qcut(spark, either_size, bins):
    values = np.round(np.random.default_rng(bins).lognormal(3, 1, 500) - 10, 1)
    assert compute_bins(spark, values, bins) == list(
        pd.qcut(values, bins, labels=False) + 1
    )


@settings(
    max_examples=12,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.floats(-1e300, 1e300) | st.integers(-40, 40).map(float) | st.floats(-1, 1),
        min_size=1,
        max_size=60,
    )
)
def test_quantiles_match_numpy(spark, values):
    probabilities = [0, 0.01, 0.25, 0.5, 0.99, 1]
    actual = exact_quantiles(
        create_indexed_df(spark, values), ["value"], probabilities
    )["value"]
    assert actual == pytest.approx(
        np.quantile(values, probabilities), rel=1e-9, abs=1e-300
    )


@pytest.mark.parametrize("key_type", ["string", "long"])
def test_ranking_handles_skewed_values_and_common_key_prefixes(
    spark, either_size, key_type
):
    rng = random.Random(1)
    keys = [
        f"customer-{i}" if key_type == "string" else i * 10**15
        for i in range(-150, 150)
    ]
    tied_values = [1.0, 1.0, 0.0, -0.0, 32.0, 32.5, 33.0, 99.99, -32.0]
    rows = [(key, rng.choice([*tied_values, rng.uniform(-40, 40)])) for key in keys]
    df = create_local_dataframe(
        spark, rows, f"key {key_type}, value double"
    ).repartition(5)
    expected = [
        (*row, rank)
        for rank, row in enumerate(sorted(rows, key=lambda row: row[::-1]), start=1)
    ]
    assert_same_rows(
        collect_rows(with_ordinal_rank(df, "rank", "value", "key")), expected
    )
    rank_by_value = {
        value: 1 + sum(other < value for _, other in rows) for _, value in rows
    }
    assert (
        dict(collect_rows(rank_distinct_values(df, "rank", "value"))) == rank_by_value
    )


def test_flags_top_n_rows_per_group(spark, either_size):
    rows = [
        (group, i, float(i % 7))
        for group, size in enumerate([1, 2, 3, 100])
        for i in range(size)
    ]
    df = create_local_dataframe(spark, rows, "team int, id long, value double")
    flagged_df = with_top_n_flag(
        df, "leads", "value", "id", ["team"], F.expr("n div 3")
    )
    expected = []
    for group in range(4):
        group_rows = sorted(
            (row for row in rows if row[0] == group), key=lambda row: row[::-1]
        )
        expected += [
            (*row, position < len(group_rows) // 3)
            for position, row in enumerate(group_rows)
        ]
    assert_same_rows(collect_rows(flagged_df), expected)


@pytest.mark.parametrize(
    ("low", "high", "limits"),
    [(0, 21, (-32, 52)), (0, 1, (-2, 2)), (0.85, 1.11, (0, 2))],
)
def test_fence_limits_round_half_to_even_despite_float_error(low, high, limits):
    assert FenceRule().fence(low, high)[2:] == limits


def test_fences_round_half_to_even_and_capping_preserves_missing_values(spark):
    df = create_indexed_df(spark, [-50, 500, None, NAN, *[2] * 100, *[3] * 99])
    fences = compute_outlier_fences(df, ["value"])
    assert fences == {"value": (2, 3, 0, 4)}
    capped_rows = sorted(collect_rows(cap_outliers(df, fences)))
    assert capped_rows[:5] == [
        (0, 0, 1),
        (1, 4, 1),
        (2, None, 0),
        (3, None, 0),
        (4, 2, 0),
    ]
    assert compute_outlier_fences(
        create_indexed_df(spark, range(9)), ["value"], FenceRule(0.25, 0.75, 3)
    ) == {"value": (2, 6, -10, 18)}


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("join", [join_lookup, join_small])
def test_skew_aware_joins_match_regular_joins(spark, as_if_huge, join, how):
    keys = (
        ["hot"] * 60
        + ["hot but unknown"] * 30
        + [None] * 30
        + [f"k{i}" for i in range(30)]
    )
    skewed_df = create_local_dataframe(
        spark, [(key, 1) for key in keys], "key string, x int"
    )
    lookup_df = create_local_dataframe(
        spark,
        [("hot", 0), (None, 0), *((f"k{i}", i) for i in range(15, 45))],
        "key string, y int",
    )
    joined_df = join(skewed_df, lookup_df, ["key"], how)
    assert "Union" in get_physical_plan(joined_df)
    assert_same_rows(
        collect_rows(joined_df), collect_rows(skewed_df.join(lookup_df, "key", how))
    )


def test_only_tables_within_size_limit_are_broadcast(spark, as_if_huge):
    assert collect_if_broadcastable(spark.range(7)) is not None
    assert collect_if_broadcastable(spark.range(8)) is None
