"""Helpers for building column expressions."""

import json
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def quoted(name: str) -> str:
    """Quote a data-derived column name so that it is safe to use even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def nested_literal(value: Any, data_type: DataType | str) -> Column:
    """Build a single literal from nested lists and dicts, instead of one expression per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` so that downstream operators read the computed column instead of re-evaluating it.

    Spark pushes a filter below a projection by inlining the projected expression wherever the filter
    references it. It cannot do that through a generator, so this uses one that yields exactly one row.
    """
    return F.explode(F.array(value))
