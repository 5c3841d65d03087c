"""Intermediate tables, kept in the shared folder that ``spark.checkpoint.dir`` names.

A table that several passes read is written there once as Parquet. Unlike a cache it survives the loss of
executors, and each pass reads only the columns it needs. Every application works in a folder of its own
making, which it removes when it ends.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from patronlens.errors import ConfigurationError
from patronlens.sources.files import resolve_hadoop_path

_application_dirs: dict[str, str] = {}
_scope_dir: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to the temp directory."""
    spark_context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark_context.master.partition("[")[0] != "local":
        raise ConfigurationError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return Path(tempfile.gettempdir()).as_uri()


def _get_application_dir(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_dirs:
        app_dir = f"{get_shared_dir(spark)}/patronlens-{uuid.uuid4().hex}"
        filesystem, path = resolve_hadoop_path(spark, app_dir)
        filesystem.mkdirs(path)
        filesystem.deleteOnExit(path)
        _application_dirs[app_id] = app_dir
    return _application_dirs[app_id]


def new_scratch_location(spark: SparkSession) -> str:
    """Return a unique scratch path that is cleaned up when the current scope or the application ends."""
    return f"{_scope_dir.get() or _get_application_dir(spark)}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate tables created in this context. Required for long-running applications."""
    scope_dir = new_scratch_location(spark)
    token = _scope_dir.set(scope_dir)
    try:
        yield
    finally:
        _scope_dir.reset(token)
        filesystem, path = resolve_hadoop_path(spark, scope_dir)
        filesystem.delete(path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to scratch Parquet and read them back, truncating the lineage."""
    spark = rows.sparkSession
    location = new_scratch_location(spark)
    rows.write.parquet(location)
    return spark.read.schema(rows.schema).parquet(location)


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Call :func:`materialize` on ``rows`` and collect global aggregates as observed metrics in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return materialized_df, observation.get
