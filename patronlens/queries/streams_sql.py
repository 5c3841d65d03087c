"""SQL definitions of the output of the jobs in :mod:`patronlens.queries.streams` after all input is processed."""

from patronlens.queries.deliveries_sql import CLASSIFIED_LINES
from patronlens.queries.inputs_sql import (
    SCORED_CUSTOMERS,
    FEATURE_COLUMNS,
    DISTINCT_ORDERS,
    discounted_value_sql,
    expand_template,
    features,
    forecasts,
    rfm_metrics_sql,
    month_ends_sql,
    rfm_scores_sql,
    exact_sum_sql,
    cast_columns_sql,
)
from patronlens.queries.snapshots_sql import LATEST_CHANGES
from patronlens.schema import SNAPSHOT_COLUMNS, SPEND_COLUMNS

_LINE_SPEND = expand_template(
    "coalesce(try_cast(@ as decimal(28, 8)), 0)", SPEND_COLUMNS, " + "
)
STREAM_CSV_INGEST = f"""
    select file_name, count(*) filter (line_no != 1) as n_lines, count(*) filter (status = 'empty') as n_empty,
           count(*) filter (status = 'accepted') as n_accepted, n_lines - n_empty - n_accepted as n_refused,
           round(coalesce(sum({_LINE_SPEND}) filter (status = 'accepted'), 0), 2)::double as accepted_spend
    from {CLASSIFIED_LINES} group by file_name"""

_ORDER_LEVEL_TOTALS = f"""(
    select master_id, ordered_at as last_order_date, 1.0 as total_order_num, amount as total_customer_value
    from {DISTINCT_ORDERS})"""
STREAM_RFM_SEGMENTS = f"""
    select master_id, last_order_at, recency, frequency::bigint as frequency, monetary,
           recency_score, frequency_score, monetary_score, segment
    from {rfm_scores_sql(rfm_metrics_sql(_ORDER_LEVEL_TOTALS))}
    join (select master_id, max(ordered_at) as last_order_at from order_log group by 1) using (master_id)"""

STREAM_CHANNEL_DAILY = f"""
    select ordered_at::date as order_day, order_channel,
           count(*) filter (not is_late) as n_orders, {exact_sum_sql("amount", "not is_late")} as revenue,
           count(*) filter (is_late) as n_late, {exact_sum_sql("amount", "is_late")} as late_revenue
    from (select *, received_at > ordered_at + interval 72 hour as is_late from {DISTINCT_ORDERS})
    where order_channel is not null group by 1, 2"""

STREAM_SNAPSHOT_UPSERT = f"""
    select master_id, {expand_template("case when change_type = 'upsert' then @ end as @", SNAPSHOT_COLUMNS[1:])},
           change_id, changed_at, change_type = 'delete' as is_deleted
    from {cast_columns_sql(LATEST_CHANGES)}"""

_UPSERTS = """(
    select distinct on (change_id) * from snapshot_changes where change_type = 'upsert' and master_id is not null)"""
STREAM_CLTV_SCORING = f"""
    with changed as {features(_UPSERTS, as_of="changed_at", carry="change_id,")},
    sales as (
        select change_id, expected[1] as exp_sales_3_month, expected[2] as exp_sales_6_month
        from {forecasts("changed", "[12, 24]")})
    select change_id, {FEATURE_COLUMNS}, exp_sales_3_month, exp_sales_6_month, exp_average_value,
           {discounted_value_sql()} as cltv
    from {forecasts("changed", month_ends_sql(6))} join sales using (change_id)"""

STREAM_WINBACK_ALERTS = f"""
    select master_id, segment, order_id, ordered_at, amount from {SCORED_CUSTOMERS} join order_log using (master_id)
    where segment in ('hibernating', 'at_risk', 'cant_loose') and amount > 0 and not isnan(amount)
    qualify row_number() over (partition by master_id order by ordered_at, order_id) = 1"""

STREAM_LAPSE_ALERTS = """
    select master_id, ordered_at as last_order_at, ordered_at + interval 90 day as lapsed_at,
           lead(ordered_at) over (partition by master_id order by ordered_at) as returned_at
    from (select distinct master_id, ordered_at from order_log where master_id is not null)
    qualify coalesce(returned_at, (select max(ordered_at) from order_log)) > lapsed_at"""
