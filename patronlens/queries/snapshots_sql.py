"""SQL definitions of the analyses in :mod:`patronlens.queries.snapshots`."""

from patronlens.queries.inputs_sql import (
    SNAPSHOT_COLUMNS_SQL,
    DISTINCT_ORDERS,
    PREPARED_SNAPSHOT,
    expand_template,
    parse_timestamp_sql,
    number,
    exact_sum_sql,
    cast_columns_sql,
)
from patronlens.schema import (
    CATEGORIES,
    CHANNEL,
    DATE_COLUMNS,
    CUSTOMER_KEY,
    ORDER_COUNT_COLUMNS,
    SPEND_COLUMNS,
)

_NAN_TO_NULL_EXPRS = expand_template(number("@") + " as @")

PREPARE_CUSTOMERS = f"select * from {PREPARED_SNAPSHOT}"

EXPORT_TABLE_CSV = f"""select * replace ({expand_template("nullif(@, '') as @", [CUSTOMER_KEY, CHANNEL, CATEGORIES])}) from {PREPARED_SNAPSHOT}"""

_CHECKS = {
    "null_key": "master_id is null",
    "repeated_key": "key_rows > 1",
    "repeated_row": "copy_no > 1",
    "null_channel": "order_channel is null",
    "null_date": expand_template("@ is null", DATE_COLUMNS, " or "),
    "unreadable_date": expand_template(
        f"@ is not null and {parse_timestamp_sql('@')} is null", DATE_COLUMNS, " or "
    ),
    "first_after_last": expand_template(parse_timestamp_sql("@"), DATE_COLUMNS, " > "),
    "null_count": expand_template("@ is null", ORDER_COUNT_COLUMNS, " or "),
    "bad_count": expand_template("@ < 0 or @ != floor(@)", ORDER_COUNT_COLUMNS, " or "),
    "null_spend": expand_template("@ is null", SPEND_COLUMNS, " or "),
    "negative_spend": expand_template("@ < 0", SPEND_COLUMNS, " or "),
}
VALIDATE_SNAPSHOT = f"""
    with checked as (
        select *, count(master_id) over (partition by master_id) as key_rows,
               row_number() over (partition by {SNAPSHOT_COLUMNS_SQL}) as copy_no
        from (select * replace ({_NAN_TO_NULL_EXPRS}) from customer_snapshot))
    """ + " union all ".join(
    f"select '{name}' as check_name, count(*) as n_rows, count(*) filter ({failure_condition}) as n_failed from checked"
    for name, failure_condition in _CHECKS.items()
)

_LATEST_NON_NULL_TEMPLATE = (
    "first(@ order by last_order_date desc nulls last, @) filter (@ is not null) as @"
)
CONSOLIDATE_CUSTOMERS = f"""
    with cleaned as (
        select distinct * replace (
            translate(regexp_replace(master_id, '^ +| +$', '', 'g'),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as master_id, {_NAN_TO_NULL_EXPRS})
        from customer_snapshot)
    select master_id, {expand_template(_LATEST_NON_NULL_TEMPLATE, [CHANNEL])},
           min(first_order_date) as first_order_date, max(last_order_date) as last_order_date,
           {expand_template(exact_sum_sql("@") + " as @")}, {expand_template(_LATEST_NON_NULL_TEMPLATE, [CATEGORIES])}, count(*) as n_rows
    from {cast_columns_sql("cleaned")} where master_id != '' group by master_id"""

SNAPSHOT_FROM_ORDERS = f"""
    with tags as (
        select distinct master_id, unnest(categories) as tag from order_log
        where ordered_at > (select max(ordered_at) - interval 12 month from order_log)),
    interests as (select master_id, string_agg(tag, ', ' order by tag) as listed from tags group by master_id)
    select master_id, first(order_channel order by ordered_at, order_id) as order_channel,
           min(ordered_at) as first_order_date, max(ordered_at) as last_order_date,
           (count(*) filter (is_online))::double as order_num_total_ever_online,
           (count(*) filter (not is_online))::double as order_num_total_ever_offline,
           {exact_sum_sql("amount", "is_online")} as customer_value_total_ever_online,
           {exact_sum_sql("amount", "not is_online")} as customer_value_total_ever_offline,
           concat('[', any_value(listed), ']') as interested_in_categories_12
    from {DISTINCT_ORDERS} left join interests using (master_id)
    where master_id is not null group by master_id"""

# Union snapshot rows and orders as increments to each customer's totals; ordered_at is null for snapshot rows.
TOTALS_INCREMENTS = f"""(
    select master_id, null::timestamp as ordered_at, first_order_date, last_order_date, {expand_template("@")} from {cast_columns_sql()}
    union all
    select master_id, ordered_at, ordered_at, ordered_at, is_online::double, (not is_online)::double,
           case when is_online then amount end, case when not is_online then amount end
    from {DISTINCT_ORDERS})"""
TOTALS_AGG_EXPRS = f"""min(first_order_date) as first_order_date, max(last_order_date) as last_order_date,
             {expand_template(exact_sum_sql("@") + " as @")}"""

MERGE_ORDERS_INTO_SNAPSHOT = f"""
    select master_id, {TOTALS_AGG_EXPRS} from {TOTALS_INCREMENTS} where master_id is not null group by master_id"""

LATEST_CHANGES = """(
    select * from snapshot_changes where master_id is not null and change_type in ('upsert', 'delete')
    qualify row_number() over (partition by master_id order by changed_at desc, change_id desc) = 1)"""

APPLY_SNAPSHOT_CHANGES = f"""
    with winners as {LATEST_CHANGES}
    select * replace ({_NAN_TO_NULL_EXPRS}) from (
        select {SNAPSHOT_COLUMNS_SQL}, null::bigint as change_id from customer_snapshot anti join winners using (master_id)
        union all
        select {SNAPSHOT_COLUMNS_SQL}, change_id from winners where change_type = 'upsert')"""
