"""Helpers for creating Spark sessions and running independent jobs concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording a call site for every column expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs run many short stages. These two settings improve codegen cache reuse and speed up compilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session configured for non-interactive runs. The jobs also work with any other session."""
    builder = SparkSession.builder.appName("patronlens").config(
        map={**_DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def with_session_conf(df: DataFrame, key: str, value: str | int) -> DataFrame:
    """Rebind ``df`` to an isolated session with one config override, leaving concurrent jobs unaffected."""
    spark = df.sparkSession
    view_name = f"rows_{uuid4().hex}"
    isolated_session = spark.newSession()
    for conf_key, conf_value in (
        spark.conf.getAll.items() - isolated_session.conf.getAll.items()
    ):
        isolated_session.conf.set(conf_key, conf_value)
    isolated_session.conf.set(key, value)
    df.createGlobalTempView(view_name)
    try:
        return isolated_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order.

    Overlapping one job's final tasks with another's first tasks keeps the cluster from idling between jobs.
    """
    with_job_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, with_job_properties(action))
            for action in actions
        ]
        return [future.result() for future in futures]
