"""SQL definitions of the analyses in :mod:`patronlens.queries.exploration`."""

from patronlens.queries.inputs_sql import (
    FENCES,
    SNAPSHOT_COLUMNS_SQL,
    PREPARED_SNAPSHOT,
    cap_outliers_sql,
    describe_sql,
    expand_template,
    top_k_sql,
    number,
    quantile_bin_sql,
    exact_sum_sql,
)
from patronlens.schema import (
    NUMERIC_COLUMNS,
    SNAPSHOT_COLUMNS,
    TOTAL_ORDERS,
    TOTAL_SPEND,
)

_SNAPSHOT_WITHOUT_NAN = f"(select * replace ({expand_template(number('@') + ' as @')}) from (select {SNAPSHOT_COLUMNS_SQL} from customer_snapshot))"

PREVIEW_CUSTOMERS = top_k_sql(
    _SNAPSHOT_WITHOUT_NAN, expand_template("@ nulls last", SNAPSHOT_COLUMNS), 10
)

PROFILE_COLUMNS = " union all ".join(
    f"""select '{name}' as column_name, {position} as column_no, '{"double" if name in NUMERIC_COLUMNS else "string"}' as data_type,
               count(*) as n_rows, {len(SNAPSHOT_COLUMNS)} as n_columns, count({name}) as n_present,
               count(*) - count({name}) as n_missing
        from {_SNAPSHOT_WITHOUT_NAN}"""
    for position, name in enumerate(SNAPSHOT_COLUMNS, start=1)
)

PROFILE_NUMERIC = describe_sql(_SNAPSHOT_WITHOUT_NAN, NUMERIC_COLUMNS)

CHANNEL_SUMMARY = f"""
    select order_channel, count(master_id) as customer_count,
           {exact_sum_sql(TOTAL_ORDERS)} as total_order_num, {exact_sum_sql(TOTAL_SPEND)} as total_customer_value
    from {PREPARED_SNAPSHOT} where order_channel is not null group by order_channel"""

TOP_CUSTOMERS_BY_SPEND = top_k_sql(
    f"(select master_id, {TOTAL_SPEND} from {PREPARED_SNAPSHOT})",
    f"{TOTAL_SPEND} desc nulls last, master_id nulls last",
    10,
)

TOP_CUSTOMERS_BY_ORDERS = top_k_sql(
    f"(select master_id, {TOTAL_ORDERS} from {PREPARED_SNAPSHOT})",
    f"{TOTAL_ORDERS} desc nulls last, master_id nulls last",
    10,
)

_PERCENTILES_TEMPLATE = f"select '@' as column_name, quantile_cont(@, {[pct / 100 for pct in range(101)]}) as curve from prepared"
EXACT_QUANTILES = f"""
    with prepared as {PREPARED_SNAPSHOT},
    curves as ({expand_template(_PERCENTILES_TEMPLATE, [*NUMERIC_COLUMNS, TOTAL_ORDERS, TOTAL_SPEND], " union all ")})
    select column_name, pct::int as pct, curve[pct + 1] as quantile_value
    from (select *, unnest(range(101)) as pct from curves)"""

SPEND_DECILES = f"select master_id, {TOTAL_SPEND}, {quantile_bin_sql(TOTAL_SPEND, 10)} as decile from {PREPARED_SNAPSHOT}"

_UNPIVOT_TEMPLATE = (
    f"select '@' as column_name, {number('@')} as amount from customer_snapshot"
)
OUTLIER_FENCES = f"""
    select fences.*, count(*) filter (amount < low_limit) as n_below, count(*) filter (amount > up_limit) as n_above
    from {FENCES} fences left join ({expand_template(_UNPIVOT_TEMPLATE, separator=" union all ")}) using (column_name)
    group by all"""

CAP_OUTLIERS = f"select master_id, {expand_template('@')}, n_capped from {cap_outliers_sql('customer_snapshot')}"
