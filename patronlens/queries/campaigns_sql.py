"""Reference SQL for the queries in :mod:`patronlens.queries.campaigns`."""

from patronlens.queries.inputs_sql import (
    SCORED_CUSTOMERS,
    DISTINCT_ORDERS,
    CLTV_PREDICTIONS,
    exact_sum_sql,
)

CAMPAIGN_AUDIENCES = f"""
    select distinct campaign_id, master_id, segment, monetary
    from {SCORED_CUSTOMERS}
    join customer_snapshot using (master_id)
    join (select *, unnest(segments) as segment from campaigns) using (segment)
    where (min_spend is null or isnan(min_spend) or monetary > min_spend)
      and (category_words is null or len([word for word in string_split(category_words, '|')
                                          if word != '' and contains(interested_in_categories_12, word)]) > 0)"""

AUDIENCE_OVERLAP = f"""
    with members as (
        select campaign_id, master_id, starts_on, ends_on, count(*) over (partition by campaign_id) as n
        from ({CAMPAIGN_AUDIENCES}) join campaigns using (campaign_id))
    select a.campaign_id as campaign_a, b.campaign_id as campaign_b, a.n as n_a, b.n as n_b, count(*) as n_shared,
           count(*) / (a.n + b.n - count(*)) as jaccard,
           bool_and(a.starts_on <= b.ends_on and b.starts_on <= a.ends_on) as same_time
    from members a join members b on a.master_id = b.master_id and a.campaign_id < b.campaign_id
    group by 1, 2, 3, 4"""

CAMPAIGN_CONTACT_LISTS = f"""
    with worth as (select customer_id as master_id, sum(cltv) as cltv from {CLTV_PREDICTIONS} group by all)
    select campaign_id, master_id, coalesce(cltv, 0) as customer_cltv
    from ({CAMPAIGN_AUDIENCES}) join campaigns using (campaign_id) left join worth using (master_id)
    qualify row_number() over (partition by campaign_id order by customer_cltv desc, master_id)
            <= ceil(count(*) over (partition by campaign_id) * contact_percent / 100)"""

CAMPAIGN_RESULTS = f"""
    select campaign_id, count(distinct members.master_id) as n_audience, count(distinct placed.master_id) as n_buyers,
           count(order_id) as n_orders, {exact_sum_sql("amount")} as revenue, n_buyers / nullif(n_audience, 0) as response_rate
    from campaigns
    left join ({CAMPAIGN_AUDIENCES}) members using (campaign_id)
    left join {DISTINCT_ORDERS} placed on placed.master_id = members.master_id and ordered_at::date between starts_on and ends_on
    group by campaign_id"""
