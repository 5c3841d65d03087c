"""Matching, parsing and formatting of category strings such as ``[KADIN, COCUKSPOR]``."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def contains_any(text: Column, keywords: Sequence[str]) -> Column:
    """Check whether the text contains any keyword as a literal, case-sensitive substring. Never returns null."""
    return text.isNotNull() & reduce(
        or_, (text.contains(keyword) for keyword in keywords), F.lit(False)
    )


def category_tags(text: Column) -> Column:
    """Parse comma-separated text into distinct tags, stripping brackets, quotes and surrounding whitespace."""
    stripped = F.regexp_replace(text, r'[\[\]"]', "")
    tag_pattern = r"[^, \t\r\n](?:[^,]*[^, \t\r\n])?"
    return F.array_distinct(F.regexp_extract_all(stripped, F.lit(tag_pattern), 0))


def category_text(tags: Column) -> Column:
    """Format tags as a snapshot category string, sorted by code point. Return ``[]`` if there are none."""
    return F.concat(F.lit("["), F.concat_ws(", ", F.sort_array(tags)), F.lit("]"))
