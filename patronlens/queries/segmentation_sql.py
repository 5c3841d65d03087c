"""SQL definitions of the analyses in :mod:`patronlens.queries.segmentation`."""

from patronlens.queries.deliveries_sql import LOAD_SNAPSHOT_CSV
from patronlens.queries.inputs_sql import (
    SCORED_CUSTOMERS,
    CUSTOMER_METRICS,
    DISTINCT_ORDERS,
    PREPARED_SNAPSHOT,
    expand_template,
    rfm_metrics_sql,
    rfm_scores_sql,
    exact_sum_sql,
    with_segment_sql,
    with_totals_sql,
)

_METRIC_COLUMNS = ("recency", "frequency", "monetary")
_RFM_COLUMNS_SQL = (
    "recency, frequency, monetary, recency_score, frequency_score, monetary_score"
)
_DELIVERED_METRICS = rfm_metrics_sql(with_totals_sql(f"({LOAD_SNAPSHOT_CSV})"))

AUDIENCE_CONDITIONS = {
    "new_brand": """segment in ('champions', 'loyal_customers') and monetary > 250
                    and contains(interested_in_categories_12, 'KADIN')""",
    "discount": """segment in ('cant_loose', 'hibernating', 'new_customers')
                   and regexp_matches(interested_in_categories_12, 'ERKEK|COCUK')""",
}

RFM_SEGMENTATION_JOB = f"""
    select master_id, {_RFM_COLUMNS_SQL}, rf_score, segment, interested_in_categories_12
    from {SCORED_CUSTOMERS} join customer_snapshot using (master_id)"""

RFM_SEGMENT_SUMMARY = f"""
    select segment, {expand_template("avg(@) as @_mean, count(@) as @_count", _METRIC_COLUMNS)}
    from {SCORED_CUSTOMERS} where segment is not null group by segment"""

AUDIENCE_NEW_BRAND = f"select master_id from ({RFM_SEGMENTATION_JOB}) where {AUDIENCE_CONDITIONS['new_brand']}"

AUDIENCE_DISCOUNT = f"select master_id from ({RFM_SEGMENTATION_JOB}) where {AUDIENCE_CONDITIONS['discount']}"

CAMPAIGN_EXPORT_JOB = " union all ".join(
    f"select '{name}' as output_name, count(*) as n_rows, count(distinct {key}) as n_keys from ({query})"
    for name, key, query in (
        ("rfm", "master_id", RFM_SEGMENTATION_JOB),
        ("segment_summary", "segment", RFM_SEGMENT_SUMMARY),
        ("new_brand", "master_id", AUDIENCE_NEW_BRAND),
        ("discount", "master_id", AUDIENCE_DISCOUNT),
    )
)

RFM_METRICS = f"select * from {CUSTOMER_METRICS}"

FREQUENCY_RANK = f"""
    select master_id, frequency, row_number() over (order by frequency, master_id) as ordinal_rank,
           rank() over (order by frequency) as shared_rank
    from {CUSTOMER_METRICS}"""

_QUINTILES_TEMPLATE = "select '@' as metric, quantile_cont(@::double, [0, 0.2, 0.4, 0.6, 0.8, 1]) as found from base"
RFM_SCORE_EDGES = f"""
    with base as {CUSTOMER_METRICS},
    edges as (
        select metric, edge_no::int as edge_no, round(found[edge_no + 1], 3) as edge_value
        from (select *, unnest(range(6)) as edge_no from ({expand_template(_QUINTILES_TEMPLATE, _METRIC_COLUMNS, " union all ")})))
    select *, coalesce(edge_value = lag(edge_value) over (partition by metric order by edge_no), false) as coincides
    from edges"""

_INNER_EDGES_CTE = (
    f"inner_edges as (select * from ({RFM_SCORE_EDGES}) where edge_no between 1 and 4)"
)
_BIN_TEMPLATE = (
    "(select 1 + sum((edge_value < @)::int) from inner_edges where metric = '@')::int"
)

RFM_WITH_SAVED_EDGES = f"""
    with {_INNER_EDGES_CTE},
    bins as (select *, {expand_template(f"{_BIN_TEMPLATE} as @_score", _METRIC_COLUMNS)} from {_DELIVERED_METRICS})
    select master_id, {_RFM_COLUMNS_SQL}, segment
    from {with_segment_sql("(select * replace (6 - recency_score as recency_score) from bins)")}"""

SNAPSHOT_DRIFT = f"""
    with {_INNER_EDGES_CTE},
    sides as (select false as is_new, * from {CUSTOMER_METRICS} union all select true, * from {_DELIVERED_METRICS}),
    bins as ({expand_template(f"select is_new, '@' as metric, {_BIN_TEMPLATE} as bin_no from sides", _METRIC_COLUMNS, " union all ")}),
    every_bin as (select metric, unnest([1, 2, 3, 4, 5]) as bin_no from inner_edges where edge_no = 1),
    counts as (
        select metric, bin_no, count(*) filter (not is_new) as n_base, count(*) filter (is_new) as n_new
        from every_bin left join bins using (metric, bin_no) group by all),
    shares as (
        select *, n_base / nullif(sum(n_base) over same, 0) as base_share,
               n_new / nullif(sum(n_new) over same, 0) as new_share
        from counts window same as (partition by metric))
    select *, case when n_base > 0 and n_new > 0 then (new_share - base_share) * ln(new_share / base_share) end as drift
    from shares"""

SEGMENTS_BY_RULE_SET = f"""
    select master_id, rule_set, rf_score,
           coalesce((select first(segment_name order by rule_order, rule_id) from segment_rules
                     where segment_rules.rule_set = coded.rule_set and regexp_full_match(rf_score, code_pattern)),
                    rf_score) as segment
    from (select master_id, rf_score, unnest((select list(distinct rule_set) from segment_rules)) as rule_set
          from {SCORED_CUSTOMERS}) coded"""

_CHANNEL_METRICS = f"(select * from {rfm_metrics_sql(PREPARED_SNAPSHOT, 'order_channel, master_id')} where order_channel is not null)"
RFM_BY_CHANNEL = f"select order_channel, master_id, {_RFM_COLUMNS_SQL}, segment from {rfm_scores_sql(_CHANNEL_METRICS, 'order_channel')}"

_WAREHOUSE_ORDERS = """(
    select o_custkey as master_id, o_orderdate::timestamp as last_order_date, 1.0 as total_order_num,
           o_totalprice as total_customer_value
    from orders)"""
RFM_FROM_ORDER_TABLE = f"""
    select * replace (frequency::bigint as frequency)
    from (select master_id as o_custkey, {_RFM_COLUMNS_SQL}, segment from {rfm_scores_sql(rfm_metrics_sql(_WAREHOUSE_ORDERS))})"""

VALUE_CONCENTRATION = f"""
    with ranked as (
        select monetary as min_monetary, row_number() over leading_ones as n_customers,
               (sum(monetary::decimal(18, 2)) over leading_ones)::double as total_monetary,
               (sum(monetary::decimal(18, 2)) over ())::double as everything
        from {CUSTOMER_METRICS} window leading_ones as (order by monetary desc, master_id)),
    cuts as (
        select range::int as top_pct, ceil((select count(*) from ranked) * range / 100)::bigint as n_customers
        from range(1, 101))
    select top_pct, n_customers, total_monetary, min_monetary, total_monetary / everything as spend_share
    from cuts join ranked using (n_customers)"""

SEGMENT_CATEGORY_AFFINITY = rf"""
    with members as (
        select master_id, segment, count(*) over (partition by segment) as in_segment, count(*) over () as in_all
        from {SCORED_CUSTOMERS} where segment is not null),
    pieces as (
        select master_id,
               unnest(string_split(regexp_replace(interested_in_categories_12, '[\[\]"]', '', 'g'), ',')) as piece
        from customer_snapshot),
    tags as (select distinct master_id, regexp_replace(piece, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') as tag from pieces)
    select segment, tag, count(*) as n_customers, count(*) / in_segment as tag_share,
           tag_share / (sum(count(*)) over (partition by tag) / in_all) as lift
    from members join tags using (master_id) where tag != ''
    group by segment, tag, in_segment, in_all"""

SEGMENT_BACKTEST = f"""
    select segment, count(distinct known.master_id) as n_customers, count(distinct placed.master_id) as n_buyers,
           count(order_id) as n_orders, {exact_sum_sql("amount")} as revenue,
           n_buyers / n_customers as buyer_share, revenue / n_customers as revenue_per_customer
    from {SCORED_CUSTOMERS} known
    left join {DISTINCT_ORDERS} placed on placed.master_id = known.master_id
         and ordered_at > analysis_date and ordered_at <= analysis_date + interval 12 week
    where segment is not null group by segment"""
