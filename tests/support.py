"""Shared test helpers."""

import csv
import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from importlib import import_module
from importlib.util import find_spec
from itertools import count
from pathlib import Path
from unittest import mock
from uuid import uuid4

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from patronlens.queries.catalog import Query, all_queries
from patronlens.sources import files
from patronlens.sources.store import Store
from patronlens.tuning import BROADCAST_ROWS, HOT_KEY_ROWS, WINDOW_ROWS

# Lower every size threshold so that small tables exercise the query plans meant for very large ones.
HUGE_TABLE_SETTINGS = {
    WINDOW_ROWS.key: 4,
    HOT_KEY_ROWS.key: 5,
    BROADCAST_ROWS.key: 7,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def get_queries_with_sql() -> dict[str, tuple[Query, str]]:
    """Return ``(query, sql)`` by name for every catalog query that has reference SQL."""
    queries_with_sql = {}
    for name, query in all_queries().items():
        sql_module = f"{query.__module__}_sql"
        if find_spec(sql_module) and (
            sql := getattr(import_module(sql_module), name.upper(), None)
        ):
            queries_with_sql[name] = (query, sql)
    return queries_with_sql


def run_sql(data_dir: str, sql: str):
    """Run SQL in DuckDB against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            parquet_glob = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            conn.execute(
                f"create view {table_path.stem} as from read_parquet('{parquet_glob}')"
            )
        return conn.sql(sql).to_arrow_table()


def create_derived_folder(data_dir: str, sql: str, folder: Path) -> str:
    """Run SQL against ``data_dir``, write the result as the customer snapshot in ``folder`` and return that folder."""
    pq.write_table(run_sql(data_dir, sql), folder / "customer_snapshot.parquet")
    return str(folder)


def collect_rows(table) -> list[tuple]:
    """Collect the rows of a DataFrame or Arrow table as plain tuples."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(
    actual: Iterable[tuple], expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a relative tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = all(
            _values_match(left, right, tolerance)
            for left, right in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"{actual_row} != {expected_row}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    expected = run_sql(data_dir, sql)
    assert df.columns == expected.column_names
    assert_same_rows(collect_rows(df), collect_rows(expected))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Override Spark config values, restoring the originals on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the physical plan of every query run in the block."""

    def get_recent_executions() -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        status_store = spark._jsparkSession.sharedState().statusStore()
        recent = status_store.executionsList(
            max(0, status_store.executionsCount() - 200), 200
        )
        return [recent.apply(i) for i in range(recent.size())]

    plans = []
    baseline_id = max(
        (execution.executionId() for execution in get_recent_executions()), default=-1
    )
    yield plans
    plans += filter(
        None,
        (
            run.physicalPlanDescription()
            for run in get_recent_executions()
            if run.executionId() > baseline_id
        ),
    )


@contextmanager
def shuffled_rows(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the rows written by each shuffle in the block, oldest first."""
    sc = spark.sparkContext
    job_tag = uuid4().hex
    row_counts = []
    sc.addJobTag(job_tag)
    try:
        yield row_counts
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    )
    # Ignore stages evicted from the status store. In a long session, skipped stages are evicted first.
    stages = filter(
        sc.statusTracker().getStageInfo,
        sorted({stage for job in jobs for stage in job.stageIds}),
    )
    row_counts += filter(
        None,
        (
            jvm_sc.statusStore().lastStageAttempt(stage).shuffleWriteRecords()
            for stage in stages
        ),
    )


def read_csv_export(store: Store, name: str) -> list[dict[str, str]]:
    """Read an export with the standard library's CSV reader."""
    csv.field_size_limit(2**30)
    records = []
    for path in sorted(Path(store.folders(name)[0]).rglob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    return records


@contextmanager
def stopping_before_release(number: int, publish_first: bool = False) -> Iterator[None]:
    """Inject a failure just before the ``number``-th release is committed, and expect the block to raise.

    All of the release's data has been written by then. With ``publish_first``, fail just after the commit instead.
    """
    original_create_text = files.create_text
    release_counter = count(1)

    def create_text_or_fail(spark: SparkSession, location: str, text: str) -> bool:
        if "_manifests" not in location or next(release_counter) != number:
            return original_create_text(spark, location, text)
        if publish_first:
            original_create_text(spark, location, text)
        raise RuntimeError("stopped by the test")

    with mock.patch.object(files, "create_text", create_text_or_fail), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def _sort_key(row: tuple) -> tuple:
    exact_key = tuple(
        "float" if isinstance(value, float) else repr(value) for value in row
    )
    return exact_key, tuple(
        float(f"{value:.8g}") for value in row if isinstance(value, float)
    )


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, int | float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=1e-12)
    return left == right
