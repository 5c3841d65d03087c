"""Strict parsing of a single CSV line.

Spark's CSV reader silently repairs unclosed quotes and pads short lines. The load job must reject such
lines with a reason, so it validates them against these patterns. The quantifiers are possessive, so matching
takes linear time and constant stack space regardless of line length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_CSV_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|(?!")[^,]*+),'
_DECIMAL_PATTERN = r"\A-?\d++(?:\.\d++)?\z"
_INTEGER_PATTERN = r"\A-?\d{1,18}\z"


def split_raw_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes and stopping before the first field with malformed quoting."""
    matched = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_CSV_FIELD_PATTERN), 1
    )
    return F.when(line.contains('"'), matched).otherwise(F.split(line, ","))


def field_count(line: Column, fields: Column) -> Column:
    """Count the fields from :func:`split_raw_fields`. Return null if malformed quoting left part of the line unparsed."""
    return F.when(F.concat_ws(",", fields) == line, F.size(fields))


def field_value(raw: Column) -> Column:
    """Unquote and unescape a raw field. Return null if it is empty, whether quoted or not."""
    unquoted = F.replace(
        F.substring(raw, F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(raw.isin("", '""'), None)
        .when(raw.startswith('"'), unquoted)
        .otherwise(raw)
    )


def header_names(line: Column) -> Column:
    """Parse the column names from a header line. Return null if the line is empty or has malformed quoting."""
    header = F.regexp_replace(line, "\\A\ufeff", "")
    fields = split_raw_fields(header)
    return F.when(
        (header != "") & field_count(header, fields).isNotNull(),
        F.transform(fields, field_value),
    )


def is_decimal_string(text: Column) -> Column:
    """Check whether the text is digits with an optional minus sign and an optional fractional part."""
    return text.rlike(_DECIMAL_PATTERN)


def is_integer_string(text: Column) -> Column:
    """Check whether the text is at most 18 digits with an optional minus sign, which always fits in a bigint."""
    return text.rlike(_INTEGER_PATTERN)
