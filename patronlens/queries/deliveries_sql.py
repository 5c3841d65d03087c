"""SQL definitions of the analyses in :mod:`patronlens.queries.deliveries`."""

from patronlens.queries.inputs_sql import (
    SNAPSHOT_COLUMNS_SQL,
    expand_template,
    parse_timestamp_sql,
)
from patronlens.schema import DATE_COLUMNS, SNAPSHOT_COLUMNS

_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",][^,]*|'
_DECIMAL_PATTERN = r"'-?\d+(\.\d+)?'"
_INTEGER_PATTERN = r"'-?\d{1,18}'"

_SPLIT_FIELDS_CTES = f"""
    texts as (
        select *, case when line_no = 1 then regexp_replace(line_text, '^' || chr(65279), '') else line_text end as body
        from export_lines),
    split as (
        select *, case when body != '' and regexp_full_match(body, '({_FIELD_PATTERN})(,({_FIELD_PATTERN}))*')
                       then [nullif(case when raw like '"%' then replace(raw[2:-2], '""', '"') else raw end, '')
                             for raw in regexp_extract_all(body || ',', '({_FIELD_PATTERN}),', 1)] end as fields
        from texts),
    headers as (select file_name, fields as header from split where line_no = 1)"""

CLASSIFIED_LINES = f"""(
    with {_SPLIT_FIELDS_CTES},
    named as (
        select *, {expand_template("fields[list_position(header, '@')] as @", SNAPSHOT_COLUMNS)}
        from split left join headers using (file_name))
    select file_name, line_no, line_text, {SNAPSHOT_COLUMNS_SQL},
           case when line_no = 1 then 'header'
                when line_text = '' then 'empty'
                when header is null or {expand_template("len([n for n in header if n = '@']) != 1", SNAPSHOT_COLUMNS, " or ")}
                    then 'bad_header'
                when fields is null then 'bad_quotes'
                when len(fields) != len(header) then 'field_count'
                when {expand_template(f"not regexp_full_match(@, {_DECIMAL_PATTERN})", separator=" or ")} then 'bad_number'
                when {expand_template(f"@ is not null and {parse_timestamp_sql('@')} is null", DATE_COLUMNS, " or ")} then 'bad_date'
                else 'accepted' end as status
    from named)"""

LOAD_SNAPSHOT_CSV = f"""
    select * exclude (line_text, status)
             replace ({expand_template(parse_timestamp_sql("@") + " as @", DATE_COLUMNS)}, {expand_template("try_cast(@ as double) as @")})
    from {CLASSIFIED_LINES} where status = 'accepted'"""

CSV_REJECTS = f"""
    select file_name, line_no, line_text, status as reason from {CLASSIFIED_LINES}
    where status not in ('header', 'empty', 'accepted')"""

_COLUMN_PROFILES = f"""(
    with {_SPLIT_FIELDS_CTES},
    header_fields as (
        select file_name, len(header) as width, generate_subscripts(header, 1)::int as column_no,
               unnest(header) as column_name
        from headers),
    cells as (
        select header_fields.*, line_no, fields[column_no] as cell
        from header_fields
        left join split on split.file_name = header_fields.file_name and line_no != 1 and len(fields) = width)
    select file_name, column_no, column_name, count(cell) as n_values, count(line_no) - count(cell) as n_nulls,
           case when count(line_no) = 0 then 'string'
                when n_nulls = 0 and bool_and(regexp_full_match(cell, {_INTEGER_PATTERN})) then 'bigint'
                when coalesce(bool_and(regexp_full_match(cell, {_DECIMAL_PATTERN})), true) then 'double'
                else 'string' end as inferred_type,
           count(line_no) as n_records, any_value(width)::int as n_columns,
           avg(x) as mean_value, stddev_samp(x) as std_value, min(x) as min_value, quantile_cont(x, 0.25) as p25,
           quantile_cont(x, 0.5) as p50, quantile_cont(x, 0.75) as p75, max(x) as max_value
    from (select *, case when regexp_full_match(cell, {_DECIMAL_PATTERN}) then cell::double end as x from cells)
    group by file_name, column_no, column_name)"""

INFER_CSV_TYPES = f"""
    select file_name, column_no, column_name, n_values, n_nulls, inferred_type from {_COLUMN_PROFILES}"""

_STATISTICS = ("mean_value", "std_value", "min_value", "p25", "p50", "p75", "max_value")
CSV_PROFILE_JOB = f"""
    select file_name, column_no, column_name, inferred_type, n_records, n_columns, n_values, n_nulls,
           {expand_template("case when inferred_type != 'string' then @ end as @", _STATISTICS)}
    from {_COLUMN_PROFILES}"""
