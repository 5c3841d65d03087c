"""Validation and parsing of CSV deliveries whose column layout varies between files.

The input is a table of lines (``file_name``, ``line_no``, ``line_text``). Each line is validated independently
against its file's header, so one large file parallelises as well as many small ones.
"""

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronlens.functions.amounts import sum_amounts
from patronlens.functions.csv_fields import (
    field_count,
    field_value,
    header_names,
    is_decimal_string,
    is_integer_string,
    split_raw_fields,
)
from patronlens.functions.dates import parse_timestamp
from patronlens.functions.expressions import with_pushdown_barrier
from patronlens.operators.joins import join_small
from patronlens.operators.quantiles import compute_grouped_quantiles
from patronlens.schema import (
    DATE_COLUMNS,
    LINE_SCHEMA,
    NUMERIC_COLUMNS,
    SNAPSHOT_COLUMNS,
    SPEND_COLUMNS,
)
from patronlens.sources.scratch import materialize

ACCEPTED = "accepted"
HEADER = "header"
EMPTY = "empty"
REJECTION_REASONS = (
    "bad_header",
    "bad_quotes",
    "field_count",
    "bad_number",
    "bad_date",
)

_COLUMN_KEY = ["file_name", "column_no"]
_SUMMARY_AGGREGATES = {
    "mean_value": F.avg,
    "std_value": F.stddev_samp,
    "min_value": F.min,
    "max_value": F.max,
}
_QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add a ``status`` and the nine typed snapshot columns to each line. The values are valid only if it is accepted.

    The status is ``header``, ``empty``, ``accepted`` or the first of :data:`REJECTION_REASONS` that applies.
    """
    line_columns = LINE_SCHEMA.names
    split_lines = join_small(
        lines, _resolve_column_layouts(lines), ["file_name"], "left"
    ).withColumn("fields", with_pushdown_barrier(split_raw_fields(F.col("line_text"))))
    raw_values = split_lines.select(
        *line_columns,
        "width",
        field_count(F.col("line_text"), F.col("fields")).alias("n_fields"),
        *(
            field_value(F.expr(f"try_element_at(fields, places[{i}])")).alias(name)
            for i, name in enumerate(SNAPSHOT_COLUMNS)
        ),
    )
    typed_columns = {name: F.col(name) for name in SNAPSHOT_COLUMNS}
    typed_columns |= {name: parse_timestamp(F.col(name)) for name in DATE_COLUMNS}
    typed_columns |= {name: F.col(name).try_cast("double") for name in NUMERIC_COLUMNS}
    status = (
        F.when(F.col("line_no") == 1, HEADER)
        .when(F.col("line_text") == "", EMPTY)
        .when(F.isnull("width"), "bad_header")
        .when(F.isnull("n_fields"), "bad_quotes")
        .when(F.col("n_fields") != F.col("width"), "field_count")
        .when(
            reduce(or_, (~is_decimal_string(F.col(name)) for name in NUMERIC_COLUMNS)),
            "bad_number",
        )
        .when(
            reduce(
                or_,
                (
                    F.isnotnull(name) & typed_columns[name].isNull()
                    for name in DATE_COLUMNS
                ),
            ),
            "bad_date",
        )
        .otherwise(ACCEPTED)
    )
    classified = raw_values.withColumn("status", with_pushdown_barrier(status))
    return classified.select(
        *line_columns,
        "status",
        *(value.alias(name) for name, value in typed_columns.items()),
    )


def select_accepted_rows(classified: DataFrame) -> DataFrame:
    """Return the accepted lines as typed snapshot rows, with their source file and line number."""
    return classified.filter(F.col("status") == ACCEPTED).select(
        "file_name", "line_no", *SNAPSHOT_COLUMNS
    )


def refused_lines(classified: DataFrame) -> DataFrame:
    """Return the rejected lines unchanged, with the rejection reason, for the sender to fix."""
    rejected = classified.filter(F.col("status").isin(*REJECTION_REASONS))
    return rejected.select(*LINE_SCHEMA.names, F.col("status").alias("reason"))


def summarise_files(classified: DataFrame) -> DataFrame:
    """Count each file's non-header lines, in total and by status, and sum the spend of the accepted ones."""
    status = F.col("status")
    online, offline = (F.zeroifnull(name) for name in SPEND_COLUMNS)
    return classified.groupBy("file_name").agg(
        F.count_if(status != HEADER).alias("n_lines"),
        F.count_if(status == EMPTY).alias("n_empty"),
        F.count_if(status == ACCEPTED).alias("n_accepted"),
        F.count_if(status.isin(*REJECTION_REASONS)).alias("n_refused"),
        sum_amounts(F.when(status == ACCEPTED, online + offline)).alias(
            "accepted_spend"
        ),
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type (bigint, double or string) that fits all values, per file and column."""
    columns = _describe_columns(_parse_headers(lines), _fields(lines))
    return columns.select(
        *_COLUMN_KEY, "column_name", "n_values", "n_nulls", "inferred_type"
    )


def profile_files(lines: DataFrame) -> DataFrame:
    """Profile each file and column without a declared schema: shape, inferred type, nulls and numeric statistics.

    The lines are split only once. A column with any non-numeric value gets null statistics.
    """
    fields = materialize(_fields(lines))
    quartiles = compute_grouped_quantiles(fields, "number", _QUARTILES, _COLUMN_KEY)
    columns = _describe_columns(_parse_headers(lines), fields).join(
        quartiles, _COLUMN_KEY, "left"
    )
    statistics = [
        F.when(F.col("inferred_type") != "string", F.col(name)).alias(name)
        for name in ("mean_value", "std_value", "min_value", *_QUARTILES, "max_value")
    ]
    count_columns = "n_records", "n_columns", "n_values", "n_nulls"
    return columns.select(
        *_COLUMN_KEY, "column_name", "inferred_type", *count_columns, *statistics
    )


def _fields(lines: DataFrame) -> DataFrame:
    """Explode lines into one parsed row per field, skipping lines with bad quoting or the wrong field count."""
    header_widths = _parse_headers(lines).select(
        "file_name", F.size("names").alias("width")
    )
    value = F.col("value")
    return (
        join_small(
            lines.filter("line_no != 1 and line_text != ''"),
            header_widths,
            ["file_name"],
        )
        .withColumn(
            "fields", with_pushdown_barrier(split_raw_fields(F.col("line_text")))
        )
        .filter(field_count(F.col("line_text"), F.col("fields")) == F.col("width"))
        .select("file_name", F.posexplode("fields").alias("place", "raw"))
        .withColumn("value", field_value(F.col("raw")))
        .select(
            "file_name",
            (F.col("place") + 1).alias("column_no"),
            value.isNotNull().alias("is_present"),
            is_integer_string(value).alias("is_whole"),
            F.when(is_decimal_string(value), value.cast("double")).alias("number"),
        )
    )


def _describe_columns(headers: DataFrame, fields: DataFrame) -> DataFrame:
    column_stats = fields.groupBy(_COLUMN_KEY).agg(
        F.count("*").alias("n_records"),
        F.count_if("is_present").alias("n_values"),
        F.count_if("is_whole").alias("n_whole"),
        F.count("number").alias("n_plain"),
        *(
            agg_func("number").alias(name)
            for name, agg_func in _SUMMARY_AGGREGATES.items()
        ),
    )
    exploded_headers = headers.select(
        "file_name", F.size("names").alias("n_columns"), F.posexplode("names")
    )
    columns = exploded_headers.selectExpr(
        "file_name", "n_columns", "pos + 1 as column_no", "col as column_name"
    )
    type_sql = "case when n_whole = n_records then 'bigint' when n_plain = n_values then 'double' else 'string' end"
    typed = columns.join(column_stats, _COLUMN_KEY, "left").withColumn(
        "inferred_type", F.expr(type_sql)
    )
    return typed.fillna(0, ["n_records", "n_values"]).withColumn(
        "n_nulls", F.expr("n_records - n_values")
    )


def _parse_headers(lines: DataFrame) -> DataFrame:
    names = with_pushdown_barrier(header_names(F.col("line_text"))).alias("names")
    return (
        lines.filter("line_no = 1")
        .select("file_name", names)
        .filter("names is not null")
    )


def _resolve_column_layouts(lines: DataFrame) -> DataFrame:
    """Return the header width and snapshot column positions of files that list each snapshot column exactly once."""

    def appears_once(name: str) -> Column:
        return F.size("names") - F.size(F.array_remove("names", name)) == 1

    positions = F.array(
        *(F.array_position("names", name) for name in SNAPSHOT_COLUMNS)
    ).cast("array<int>")
    valid_headers = _parse_headers(lines).filter(
        reduce(and_, map(appears_once, SNAPSHOT_COLUMNS))
    )
    return valid_headers.select(
        "file_name", F.size("names").alias("width"), positions.alias("places")
    )
