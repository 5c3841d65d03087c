"""Shared helpers for the SQL definitions. Each function returns a SQL expression or subquery as a string.

The definitions favour readability over performance: they use global windows, decimals and each formula as published.
"""

from patronlens.functions.segments import STANDARD_RULES
from patronlens.queries.inputs import SAVED_MODELS
from patronlens.schema import (
    DATE_COLUMNS,
    NUMERIC_COLUMNS,
    OFFLINE_ORDERS,
    OFFLINE_SPEND,
    ONLINE_ORDERS,
    ONLINE_SPEND,
    SNAPSHOT_COLUMNS,
)

SNAPSHOT_COLUMNS_SQL = ", ".join(SNAPSHOT_COLUMNS)


def expand_template(
    template: str, columns=NUMERIC_COLUMNS, separator: str = ", "
) -> str:
    """Render the template for each column, replacing ``@`` with its name, and join the results."""
    return separator.join(template.replace("@", column) for column in columns)


def number(column: str) -> str:
    return f"(case when not isnan({column}) then {column} end)"


def decimal_sql(column: str) -> str:
    return f"{number(column)}::decimal(18, 2)"


def exact_sum_sql(column: str, where: str = "true") -> str:
    return f"coalesce(sum({decimal_sql(column)}) filter ({where}), 0)::double"


def parse_timestamp_sql(column: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?"
    return f"""(case when regexp_full_match({column}, '{pattern}') and {column} not like '0000%'
                     then try_strptime({column}, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S']) end)"""


def days(start: str, end: str) -> str:
    return f"floor((epoch_us({end}) - epoch_us({start})) / 86400e6)::bigint"


def quantile_bin_sql(
    column: str, n_bins: int, partition_by: str = "1", tiebreaker: str | None = None
) -> str:
    order_by = f"{column} nulls last" + (f", {tiebreaker}" if tiebreaker else "")
    zero_based_rank = (
        f"(rank() over (partition by {partition_by} order by {order_by}) - 1)"
    )
    denominator = f"greatest(count({column}) over (partition by {partition_by}) - 1, 1)"
    return f"(case when {column} is not null then greatest(1, ceil({n_bins} * {zero_based_rank} / {denominator})) end)::int"


def with_segment_sql(scores: str) -> str:
    when_clauses = " ".join(
        f"when regexp_full_match(rf_score, '{pattern}') then '{segment}'"
        for pattern, segment in STANDARD_RULES
    )
    return f"(select *, recency_score || '' || frequency_score as rf_score, case {when_clauses} end as segment from {scores})"


def cast_columns_sql(source: str = "customer_snapshot") -> str:
    return f"(select * replace ({expand_template(parse_timestamp_sql('@') + ' as @', DATE_COLUMNS)}, {expand_template(number('@') + ' as @')}) from {source})"


def with_totals_sql(source: str) -> str:
    return f"""(select *, ({decimal_sql(ONLINE_ORDERS)} + {decimal_sql(OFFLINE_ORDERS)})::double as total_order_num,
                          ({decimal_sql(ONLINE_SPEND)} + {decimal_sql(OFFLINE_SPEND)})::double as total_customer_value
                from {source})"""


def rfm_metrics_sql(
    prepared: str, grain: str = "master_id", date_partition_by: str = "1"
) -> str:
    return f"""(
        select {grain}, analysis_date, {days("max(last_order_date)", "analysis_date")} as recency,
               {exact_sum_sql("total_order_num")} as frequency, {exact_sum_sql("total_customer_value")} as monetary
        from (select *, max(last_order_date) over (partition by {date_partition_by}) + interval 2 day as analysis_date
              from {prepared})
        where master_id is not null
        group by {grain}, analysis_date having monetary > 0)"""


def rfm_scores_sql(customers: str, partition_by: str = "1") -> str:
    return with_segment_sql(f"""(
        select *, 6 - {quantile_bin_sql("recency", 5, partition_by)} as recency_score,
               {quantile_bin_sql("frequency", 5, partition_by, "master_id")} as frequency_score,
               {quantile_bin_sql("monetary", 5, partition_by)} as monetary_score
        from {customers})""")


PREPARED_SNAPSHOT = with_totals_sql(cast_columns_sql())
CUSTOMER_METRICS = rfm_metrics_sql(PREPARED_SNAPSHOT)
SCORED_CUSTOMERS = rfm_scores_sql(CUSTOMER_METRICS)
DISTINCT_ORDERS = "(select distinct on (order_id) * from order_log)"

_FENCE_TEMPLATE = f"""select '@' as column_name, quantile_cont({number("@")}, 0.01) as p01,
                    quantile_cont({number("@")}, 0.99) as p99 from customer_snapshot"""
FENCES = f"""(
    select *, round_even(round(p01 - 1.5 * (p99 - p01), 6), 0)::bigint as low_limit,
              round_even(round(p99 + 1.5 * (p99 - p01), 6), 0)::bigint as up_limit
    from ({expand_template(_FENCE_TEMPLATE, separator=" union all ")}))"""


def cap_outliers_sql(source: str) -> str:
    """Build a subquery that clamps the four numeric columns of ``source`` to the main snapshot's outlier fences."""
    lower, upper = (
        f"(select {limit} from fences where column_name = '@')"
        for limit in ("low_limit", "up_limit")
    )
    clamp_template = f"case when @ < {lower} then {lower} when @ > {upper} then {upper} else @ end as @"
    n_capped_expr = expand_template(
        f"coalesce(@ < {lower} or @ > {upper}, false)::int", separator=" + "
    )
    return f"(with fences as {FENCES} select * replace ({expand_template(clamp_template)}), {n_capped_expr} as n_capped from {cast_columns_sql(source)})"


def features(
    source: str = "customer_snapshot",
    as_of: str = "max(last_order_date) over ()",
    carry: str = "",
) -> str:
    return f"""(
        select {carry} master_id as customer_id,
               {days("first_order_date", "last_order_date")} / 7 as recency_cltv_weekly,
               {days("first_order_date", "analysis_date")} / 7 as t_weekly,
               (trunc({ONLINE_ORDERS}) + trunc({OFFLINE_ORDERS}))::bigint as frequency,
               ({decimal_sql(ONLINE_SPEND)} + {decimal_sql(OFFLINE_SPEND)})::double / frequency as monetary_cltv_avg
        from (select *, {as_of} + interval 2 day as analysis_date from {cap_outliers_sql(source)})
        where frequency > 1 and monetary_cltv_avg > 0 and last_order_date between first_order_date and analysis_date)"""


FEATURES = features()
FEATURE_COLUMNS = (
    "customer_id, recency_cltv_weekly, t_weekly, frequency, monetary_cltv_avg"
)
MODEL_PARAMETERS_SQL = ", ".join(
    f"{value}::double as {name}"
    for model in SAVED_MODELS
    for name, value in model._asdict().items()
)


def forecasts(source: str, horizon_weeks: str) -> str:
    """Add ``p_alive``, ``exp_average_value`` and ``expected``, a list of cumulative expected orders per horizon."""
    return f"""(
        with histories as (select *, {MODEL_PARAMETERS_SQL}, frequency as x from {source}),
        points as (
            select distinct x, t_weekly, t, r, a, b, a + b + x - 1 as c, t / (alpha + t_weekly + t) as z
            from (select *, unnest({horizon_weeks})::double as t from histories)),
        steps as (select *, unnest(range(((3 * (r + x) * z + 60) / (1 - z))::bigint)) as j from points),
        terms as (
            select *, coalesce(sum(ln((r + x + j) * (b + x + j) * z / ((c + j) * (j + 1)))) over (
                partition by x, t_weekly, t order by j rows between unbounded preceding and 1 preceding), 0) as log_term
            from steps),
        series as (
            select x, t_weekly, t, c / (a - 1) * (1 - kahan_sum(exp((r + x) * ln(1 - z) + log_term))) as if_alive
            from terms group by x, t_weekly, t, a, c)
        select *, 1 / (1 + a / (b + x - 1) * pow((alpha + t_weekly) / (alpha + recency_cltv_weekly), r + x)) as p_alive,
               [orders * p_alive for orders in if_alive] as expected,
               p * (v + x * monetary_cltv_avg) / (p * x + q - 1) as exp_average_value
        from histories
        join (select x, t_weekly, list(if_alive order by t) as if_alive from series group by all)
        using (x, t_weekly))"""


def month_ends_sql(months: int) -> str:
    return f"[4.345 * i for i in generate_series(1, {months})]"


def discounted_value_sql(months: str | int = 6, discount_pct: str | int = 1) -> str:
    """Build the discounted lifetime value expression for a row of ``forecasts(source, month_ends_sql(...))``."""
    return f"""exp_average_value * list_sum([(expected[i] - coalesce(expected[i - 1], 0)) / pow(1 + {discount_pct} / 100, i)
                                             for i in generate_series(1, {months})])"""


def tier(partition_by: str = "1") -> str:
    return f"['D', 'C', 'B', 'A'][{quantile_bin_sql('cltv', 4, partition_by)}]"


CLTV_PREDICTIONS = f"""(
    select *, {tier()} as cltv_segment
    from (select order_channel, {FEATURE_COLUMNS}, exp_average_value, {discounted_value_sql()} as cltv
          from {forecasts(features(carry="order_channel,"), month_ends_sql(6))}))"""


def top_k_sql(source: str, order_by: str, k: int) -> str:
    return f"select (row_number() over (order by {order_by}))::int as place, * from {source} order by place limit {k}"


def describe_sql(source: str, columns, extra_aggs: str = "") -> str:
    stats_template = f"""
        select '@' as column_name, count(@) as n_values, avg(@) as mean_value, stddev_samp(@) as std_value,
               min(@)::double as min_value, quantile_cont(@, 0.25) as p25, quantile_cont(@, 0.5) as p50,
               quantile_cont(@, 0.75) as p75, max(@)::double as max_value {extra_aggs}
        from described"""
    return f"with described as {source} {expand_template(stats_template, columns, ' union all ')}"
