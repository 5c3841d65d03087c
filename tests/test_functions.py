"""Test column expressions on edge cases where Spark's built-in functions behave differently."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from patronlens.errors import MissingColumnError
from patronlens.functions import amounts, categories, csv_fields, dates, segments
from patronlens.operators.prepare import (
    analysis_date,
    convert_date_columns,
    prepare_customers,
    select_renamed,
)
from patronlens.sources.tables import create_local_dataframe
from tests.made_up import NAN
from tests.support import collect_rows


@pytest.fixture
def check(spark):
    """Return a helper that checks a column function against ``(*inputs, expected)`` test cases."""

    def assert_cases(column_fn, input_types: list[str], cases: list[tuple]) -> None:
        schema = ", ".join(f"c{i} {dtype}" for i, dtype in enumerate(input_types))
        df = create_local_dataframe(spark, [case[:-1] for case in cases], schema)
        actual_df = df.select(column_fn(*map(F.col, df.columns)))
        assert [row[0] for row in actual_df.collect()] == [case[-1] for case in cases]

    return assert_cases


def test_parse_timestamp_accepts_only_two_formats(check):
    valid = [
        ("2020-02-29", datetime(2020, 2, 29)),
        ("2022-09-11 00:30:05", datetime(2022, 9, 11, 0, 30, 5)),
    ]
    invalid = ["", None, "2021-02-29", "2021", "2021-1-5"]
    invalid += ["2021-01-05T10:00:00", "2021-01-05 ", "2021-01-05 10:00:60"]
    check(dates.parse_timestamp, ["string"], valid + [(text, None) for text in invalid])


def test_date_arithmetic_uses_floored_24_hour_periods(check):
    start = datetime(2022, 9, 10, 23)
    cases = [
        (start, datetime(2022, 9, 11, 1), 0),
        (start, datetime(2022, 9, 11, 22, 59, 59, 999999), 0),
        (start, datetime(2022, 9, 11, 23), 1),
        (start, datetime(2022, 9, 10, 22, 59, 59, 999999), -1),
        (start, datetime(2022, 9, 9, 23), -1),
        (start, None, None),
    ]
    check(dates.elapsed_days, ["timestamp_ntz"] * 2, cases)
    check(
        dates.elapsed_weeks,
        ["timestamp_ntz"] * 2,
        [(start, datetime(2022, 9, 21, 22), 10 / 7)],
    )
    check(
        lambda timestamp: dates.add_days(timestamp, 2),
        ["timestamp_ntz"],
        [(start, datetime(2022, 9, 12, 23))],
    )


def test_amount_functions(check):
    check(amounts.whole_count, ["double"], [(2.9, 2), (-0.9, 0), (None, None)])
    check(
        amounts.average_order_value, ["double", "long"], [(9.0, 2, 4.5), (9.0, 0, None)]
    )
    check(
        lambda left, right: amounts.round_amount(left + right),
        ["double"] * 2,
        [(0.1, 0.2, 0.3), (1.0, None, None)],
    )


def test_sum_amounts_is_exact_and_ignores_null_and_nan(spark):
    amounts_df = spark.range(1_000_000, numPartitions=7).selectExpr(
        "(id % 1000) / 100 as amount"
    )
    assert amounts_df.agg(amounts.sum_amounts("amount")).first()[0] == 4_995_000.0
    missing_df = create_local_dataframe(spark, [(None,), (NAN,)], "amount double")
    assert missing_df.agg(amounts.sum_amounts("amount")).first()[0] == 0.0


def test_rf_scores_map_to_default_segments(check):
    grid = {
        5: "new_customers potential_loyalists potential_loyalists champions champions",
        4: "promising potential_loyalists potential_loyalists loyal_customers loyal_customers",
        3: "about_to_sleep about_to_sleep need_attention loyal_customers loyal_customers",
        2: "hibernating hibernating at_risk at_risk cant_loose",
        1: "hibernating hibernating at_risk at_risk cant_loose",
    }
    cases = [
        (r, f, label)
        for r, labels in grid.items()
        for f, label in enumerate(labels.split(), start=1)
    ]
    check(segments.segment_label, ["int"] * 2, [*cases, (None, 3, None)])
    check(segments.rf_code, ["int"] * 2, [(5, 1, "51"), (None, 1, None)])


def test_segment_label_uses_first_matching_rule_or_falls_back_to_rf_code(check):
    rules = [("55", "best"), ("5[1-5]", "recent"), ("1", "covers no whole code")]
    cases = [(5, 5, "best"), (5, 2, "recent"), (1, 1, "11")]
    check(lambda r, f: segments.segment_label(r, f, rules), ["int"] * 2, cases)


def test_category_functions(check):
    cases = [
        ("[AKTIFCOCUK]", True),
        ("[cocuk]", False),
        ("[A.C]", True),
        ("[ABC]", False),
        (None, False),
    ]
    check(
        lambda text: categories.contains_any(text, ["COCUK", "A.C"]), ["string"], cases
    )
    check(
        categories.category_tags,
        ["string"],
        [('[ "A b",\n A b , ,C]\t', ["A b", "C"]), ("[]", []), (None, None)],
    )
    check(
        categories.category_text,
        ["array<string>"],
        [(["b", "A"], "[A, b]"), ([], "[]"), (None, "[]")],
    )


def test_csv_header_parsing(check):
    cases = [
        ('a,"b,""c""", d ,,""', ["a", 'b,"c"', " d ", None, None]),
        ('\ufeffa"b,c"', ['a"b', 'c"']),
        ('"a', None),
        ('"a"b', None),
        ('"a""', None),
        ("", None),
    ]
    check(csv_fields.header_names, ["string"], cases)


def test_prepare_customers_preserves_extra_columns(shop):
    prepared_df = prepare_customers(
        shop.selectExpr("*", "'2020-01-01' as signup_date", "7 as store")
    )
    assert collect_rows(prepared_df.select("signup_date", "store").distinct()) == [
        (datetime(2020, 1, 1), 7)
    ]
    assert analysis_date(prepared_df) == "2021-06-02 00:00:00"
    assert analysis_date(prepared_df.limit(0)) is None


def test_convert_date_columns_accepts_date_types_and_explicit_columns(spark):
    schema = "birth_date date, joined string, updated_by string"
    df = create_local_dataframe(
        spark, [(date(2022, 9, 11), "2022-01-02", "ann")], schema
    )
    converted_df = convert_date_columns(df, ["birth_date", "joined"])
    assert collect_rows(converted_df) == [
        (datetime(2022, 9, 11), datetime(2022, 1, 2), "ann")
    ]


def test_missing_column_error_includes_column_name(shop):
    assert select_renamed(
        shop, {"master_id": "id", "order_channel": "via"}
    ).columns == ["id", "via"]
    with pytest.raises(MissingColumnError, match="last_order_date"):
        prepare_customers(shop.drop("last_order_date"))
