"""SQL definitions of the analyses in :mod:`patronlens.queries.history`."""

from patronlens.queries.inputs_sql import (
    SCORED_CUSTOMERS,
    DISTINCT_ORDERS,
    rfm_metrics_sql,
    rfm_scores_sql,
    exact_sum_sql,
    cast_columns_sql,
    with_totals_sql,
)
from patronlens.queries.segmentation_sql import AUDIENCE_CONDITIONS
from patronlens.queries.snapshots_sql import (
    TOTALS_INCREMENTS,
    APPLY_SNAPSHOT_CHANGES,
    MERGE_ORDERS_INTO_SNAPSHOT,
    TOTALS_AGG_EXPRS,
)


def _audience_members_sql(snapshot: str) -> str:
    scored_snapshot = f"{rfm_scores_sql(rfm_metrics_sql(with_totals_sql(cast_columns_sql(snapshot))))} join {snapshot} using (master_id)"
    return " union ".join(
        f"select '{name}' as audience, master_id from {scored_snapshot} where {condition}"
        for name, condition in AUDIENCE_CONDITIONS.items()
    )


AUDIENCE_DELTA = f"""
    with changed as ({APPLY_SNAPSHOT_CHANGES}),
    earlier as ({_audience_members_sql("customer_snapshot")}),
    later as ({_audience_members_sql("changed")})
    select *, 'add' as delta from (from later except from earlier)
    union all
    select *, 'remove' from (from earlier except from later)"""

SEGMENT_MIGRATION = f"""
    select *, n_customers / sum(n_customers) over (partition by from_segment) as from_share
    from (select coalesce(earlier.segment, 'none') as from_segment, coalesce(later.segment, 'none') as to_segment,
                 count(*) as n_customers
          from {SCORED_CUSTOMERS} earlier
          full join {rfm_scores_sql(rfm_metrics_sql(with_totals_sql(f"({MERGE_ORDERS_INTO_SNAPSHOT})")))} later using (master_id)
          where earlier.segment is not null or later.segment is not null group by all)"""

_MONTHLY_CTES = f"""
    months as (
        select month_start, row_number() over by_time as month_no, lead(month_start) over by_time as next_month
        from (select distinct date_trunc('month', ordered_at)::date as month_start from order_log)
        window by_time as (order by month_start)),
    totals as (
        select month_start, master_id, {TOTALS_AGG_EXPRS}
        from (select *, unnest((select list(month_start) from months)) as month_start from {TOTALS_INCREMENTS})
        where master_id is not null and (ordered_at is null or ordered_at < month_start + interval 1 month)
        group by month_start, master_id),
    monthly as (
        select * from {rfm_scores_sql(rfm_metrics_sql(with_totals_sql("totals"), "month_start, master_id", "month_start"), "month_start")}
        where segment is not null)"""

MONTHLY_SEGMENT_BACKFILL = f"""
    with {_MONTHLY_CTES}
    select month_start, segment, count(*) as n_customers, avg(recency) as recency_mean,
           {exact_sum_sql("monetary")} as total_monetary
    from monthly group by all"""

SEGMENT_HISTORY = f"""
    with {_MONTHLY_CTES},
    marked as (
        select *, (lag(segment) over own, lag(month_no) over own + 1) is distinct from (segment, month_no) as begins
        from monthly join months using (month_start) window own as (partition by master_id order by month_no)),
    numbered as (select *, sum(begins::int) over (partition by master_id order by month_no) as stay_no from marked)
    select master_id, min(month_start) as valid_from, last(next_month order by month_no) as valid_to, segment,
           count(*)::int as n_months
    from numbered group by master_id, segment, stay_no"""

COHORT_RETENTION = f"""
    with members as (
        select master_id, date_trunc('month', first_order_date)::date as cohort_month
        from ({MERGE_ORDERS_INTO_SNAPSHOT})),
    placed as (select *, date_trunc('month', ordered_at)::date as month_start from {DISTINCT_ORDERS}),
    figures as (
        select cohort_month, month_start, date_diff('month', cohort_month, month_start)::int as months_since,
               count(distinct master_id) as n_customers,
               count(distinct master_id) filter (order_id is not null) as n_buyers,
               count(order_id) as n_orders, {exact_sum_sql("amount")} as revenue
        from members
        join (select distinct month_start from placed) on month_start >= cohort_month
        left join placed using (master_id, month_start)
        group by cohort_month, month_start)
    select *, n_buyers / n_customers as retention,
           sum(revenue) over (partition by cohort_month order by month_start) / n_customers as cumulative_value
    from figures"""
