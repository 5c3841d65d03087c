"""SQL definitions of the analyses in :mod:`patronlens.queries.valuation`."""

from patronlens.queries.inputs_sql import (
    SCORED_CUSTOMERS,
    FEATURE_COLUMNS,
    FEATURES,
    DISTINCT_ORDERS,
    MODEL_PARAMETERS_SQL,
    PREPARED_SNAPSHOT,
    CLTV_PREDICTIONS,
    describe_sql,
    discounted_value_sql,
    forecasts,
    top_k_sql,
    month_ends_sql,
    tier,
    exact_sum_sql,
)

LIFETIME_FEATURES = f"select * from {FEATURES}"

LIFETIME_FEATURE_PROFILE = describe_sql(
    FEATURES,
    ["recency_cltv_weekly", "t_weekly", "frequency", "monetary_cltv_avg"],
    """, case when min(@) < max(@) and min(frequency) < max(frequency)
              then corr(@, frequency) end as corr_with_frequency""",
)

REPEAT_PURCHASE_FEATURES = f"""
    with purchases as (
        select master_id, ordered_at::date as on_day, {exact_sum_sql("amount")} as worth,
               row_number() over (partition by master_id order by ordered_at::date) as purchase_no
        from {DISTINCT_ORDERS} where master_id is not null and amount > 0 and not isnan(amount)
        group by master_id, ordered_at::date)
    select master_id as customer_id, (max(on_day) - min(on_day)) / 7 as recency_cltv_weekly,
           ((select max(ordered_at)::date + 2 from order_log) - min(on_day)) / 7 as t_weekly,
           count(*) - 1 as frequency, coalesce(avg(worth) filter (purchase_no > 1), 0) as monetary_cltv_avg
    from purchases group by master_id"""

EXPECTED_PURCHASES = f"""
    select {FEATURE_COLUMNS}, p_alive, expected[1] as exp_sales_3_month, expected[2] as exp_sales_6_month
    from {forecasts(FEATURES, "[12, 24]")}"""

CLTV_WITH_SAVED_MODELS = f"select * exclude (order_channel) from {CLTV_PREDICTIONS}"

TOP_CUSTOMERS_BY_CLTV = top_k_sql(
    f"({CLTV_WITH_SAVED_MODELS})", "cltv desc nulls last, customer_id nulls last", 20
)

CLTV_SCENARIOS = f"""
    with scenarios as (
        select *, unnest([0, 1, 2]) as discount_pct
        from (select *, unnest([3, 6, 12, 24]) as horizon_months
              from (select *, row_number() over () as row_no from {forecasts(FEATURES, month_ends_sql(24))}))),
    tiered as (
        select *, {tier("horizon_months, discount_pct")} as cltv_segment
        from (select row_no, horizon_months, discount_pct, {discounted_value_sql("horizon_months", "discount_pct")} as cltv
              from scenarios)),
    compared as (
        select *, max(cltv_segment) filter (horizon_months = 6 and discount_pct = 1) over (partition by row_no) as usual
        from tiered)
    select horizon_months, discount_pct, cltv_segment, count(*) as n_rows, sum(cltv) as total_cltv,
           count(*) filter (cltv_segment != usual) as n_moved
    from compared group by all"""

MODEL_FIT_MONITOR = f"""
    with terms as (
        select *, -(r + x) * ln(alpha + t_weekly) as here,
               ln(a / (b + x - 1)) - (r + x) * ln(alpha + recency_cltv_weekly) as gone
        from (select *, {MODEL_PARAMETERS_SQL}, frequency as x, monetary_cltv_avg as m from {FEATURES}))
    select floor(t_weekly / 13)::int as age_band, count(*) as n_rows,
           avg(lgamma(r + x) - lgamma(r) + r * ln(alpha) + lgamma(a + b) + lgamma(b + x) - lgamma(b) - lgamma(a + b + x)
               + greatest(here, gone) + ln(1 + exp(-abs(here - gone)))) as purchase_ll,
           avg(lgamma(p * x + q) - lgamma(p * x) - lgamma(q) + q * ln(v) + (p * x - 1) * ln(m) + p * x * ln(x)
               - (p * x + q) * ln(v + x * m)) as spend_ll
    from terms group by all"""

TIER_ACTION_LISTS = f"""
    select customer_id, case cltv_segment when 'A' then 'vip' else 'reactivation' end as list_name, order_channel, cltv
    from {CLTV_PREDICTIONS} where customer_id is not null
    qualify row_number() over (partition by customer_id order by cltv desc, order_channel nulls last) = 1
            and cltv_segment in ('A', 'D')"""

SEGMENT_TIER_MATRIX = f"""
    select *, n_rows / sum(n_rows) over (partition by segment) as share_of_segment
    from (select coalesce(segment, 'none') as segment, cltv_segment, count(*) as n_rows,
                 count(distinct customer_id) as n_customers, sum(cltv) as total_cltv
          from {CLTV_PREDICTIONS} left join {SCORED_CUSTOMERS} on customer_id = master_id group by all)"""

COHORT_SEGMENT_MIX = f"""
    with cohorts as (
        select master_id, date_trunc('month', min(first_order_date))::date as cohort_month from {PREPARED_SNAPSHOT} group by 1),
    worth as (select customer_id as master_id, sum(cltv) as cltv from {CLTV_PREDICTIONS} group by 1)
    select cohort_month, segment, count(*) as n_customers,
           count(*) / sum(count(*)) over (partition by cohort_month) as cohort_share,
           {exact_sum_sql("monetary")} as total_monetary, coalesce(sum(cltv), 0) as total_cltv
    from {SCORED_CUSTOMERS} join cohorts using (master_id) left join worth using (master_id)
    where segment is not null and cohort_month is not null group by cohort_month, segment"""

VALUE_AT_RISK = f"""
    with active as (
        select customer_id as master_id, p_alive, {discounted_value_sql()} as if_active
        from (select * replace (if_alive as expected) from {forecasts(FEATURES, month_ends_sql(6))}))
    select segment, count(distinct master_id) as n_customers, sum(if_active) as value_if_active,
           sum((1 - p_alive) * if_active) as value_at_risk, value_at_risk / value_if_active as share_at_risk
    from active join {SCORED_CUSTOMERS} using (master_id) where segment is not null group by segment"""
