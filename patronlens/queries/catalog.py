"""Catalog of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from patronlens.queries import (
    campaigns,
    deliveries,
    exploration,
    history,
    modelling,
    segmentation,
    snapshots,
    streams,
    valuation,
)

type Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    exploration,
    snapshots,
    deliveries,
    segmentation,
    campaigns,
    valuation,
    modelling,
    history,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: query
        for module in _QUERY_MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
