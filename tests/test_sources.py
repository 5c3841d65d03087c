"""Tests for input readers, CSV handling, intermediate tables and publishing."""

import csv
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from patronlens.errors import ConfigurationError, MissingColumnError, StoreError
from patronlens.schema import SNAPSHOT_COLUMNS
from patronlens.session import with_session_conf
from patronlens.sources.csv import read_csv
from patronlens.sources.lines import fingerprint, read_delivery
from patronlens.sources.scratch import materialize, scratch_scope, get_shared_dir
from patronlens.sources.store import MergedTable, Store
from patronlens.sources.tables import create_local_dataframe, read_snapshot
from tests import made_up
from tests.support import assert_same_rows, read_csv_export, collect_rows, settings


def write_file(path: Path, rows) -> str:
    path.parent.mkdir(exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows(rows)
    return str(path)


def test_snapshot_is_identical_from_csv_parquet_and_catalog(spark, shop, tmp_path):
    write_file(
        tmp_path / "csv" / "a.csv",
        [SNAPSHOT_COLUMNS[::-1], *(row[::-1] for row in made_up.SHOP_ROWS[:5])],
    )
    write_file(
        tmp_path / "csv" / "b.txt",
        [SNAPSHOT_COLUMNS[::-1], *(row[::-1] for row in made_up.SHOP_ROWS[5:])],
    )
    shop.write.parquet(str(tmp_path / "parquet"))
    shop.createOrReplaceTempView("shop_customers")
    for source in (
        str(tmp_path / "csv"),
        str(tmp_path / "parquet"),
        "shop_customers",
        shop,
    ):
        assert_same_rows(
            collect_rows(read_snapshot(spark, source).select(*SNAPSHOT_COLUMNS)),
            made_up.SHOP_ROWS,
        )


def test_csv_snapshot_error_names_missing_column(spark, tmp_path):
    with pytest.raises(MissingColumnError, match="interested_in_categories_12"):
        read_snapshot(spark, write_file(tmp_path / "a.csv", [SNAPSHOT_COLUMNS[:-1]]))


def test_csv_snapshot_raises_on_malformed_number(spark, tmp_path):
    path = write_file(
        tmp_path / "a.csv",
        [SNAPSHOT_COLUMNS, ("k", "web", "", "", "many", "", "1", "nan", "")],
    )
    with settings(spark, {"spark.sql.ansi.enabled": False}), pytest.raises(
        Exception, match="online is not a number"
    ):
        read_snapshot(spark, path).collect()


def test_rejects_csv_files_with_mismatched_headers(spark, tmp_path):
    write_file(tmp_path / "a.csv", [("x", "y"), (1, 2)])
    write_file(tmp_path / "b.csv", [("y", "x"), (2, 1)])
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path)).collect()


def test_csv_types_can_be_inferred(spark, tmp_path):
    path = write_file(
        tmp_path / "a.csv", [("n", "x", "s"), (1, 2.5, "a"), (2, "", "3")]
    )
    assert read_csv(spark, path, infer_types=True).dtypes == [
        ("n", "int"),
        ("x", "double"),
        ("s", "string"),
    ]


def test_export_round_trips_through_spark_and_external_csv_reader(spark, output):
    texts = [
        "a,b",
        'say "a"',
        "back\\",
        '\\"',
        " edge ",
        "a\nb",
        "a\r\nb",
        "a\rb",
        "#",
        "\ufeffç",
    ]
    texts += ["NULL", "x" * 2_000_000]
    timestamp = datetime(2022, 9, 11, 0, 30, 0, 123456)
    rows = [(text, timestamp, 12345678.91) for text in texts] + [(None, None, None)]
    store = Store(spark, output)
    with store.publish() as release:
        release.export(
            "table",
            create_local_dataframe(
                spark, rows, "text string, at timestamp_ntz, amount double"
            ),
        )
    assert_same_rows(collect_rows(store.read("table")), rows)
    records = read_csv_export(store, "table")
    assert sorted(record["text"] for record in records) == sorted(["", *texts])
    assert {(record["at"], float(record["amount"] or 0)) for record in records} == {
        (str(timestamp), 12345678.91),
        ("", 0),
    }


def test_single_column_export_preserves_keys_resembling_blank_lines_comments_or_headers(
    spark, output
):
    keys = ["", " ", "\t", "#1", "key", "\n", "\x00a"]
    store = Store(spark, output)
    with store.publish() as release:
        release.export(
            "keys", create_local_dataframe(spark, zip(keys), "key string").coalesce(1)
        )
    assert [record["key"] for record in read_csv_export(store, "keys")] == keys
    assert collect_rows(store.read("keys")) == [(key or None,) for key in keys]


def test_empty_export_includes_header(spark, output):
    store = Store(spark, output)
    with store.publish() as release:
        release.export("nobody", spark.range(5).filter("id < 0"))
    [file] = Path(store.folders("nobody")[0]).glob("*.csv")
    assert file.read_text() == "id\n"


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    files = {
        "large ş+%20.csv": [f"line {i}" * (i % 3) for i in range(900)],
        "small.csv": ["only"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes("\r\n".join(lines).encode())
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 700,
            "spark.sql.files.openCostInBytes": 1,
        },
    ):
        actual = collect_rows(read_delivery(spark, str(tmp_path)))
    expected = [
        (name, line_no, text)
        for name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    ("pattern", "prefix"), [("in ş", ""), ("in ş/*", ""), ("*/d?/*.csv", "in ş/")]
)
def test_same_named_files_are_distinguished_by_relative_path(
    spark, tmp_path, pattern, prefix
):
    (tmp_path / "in ş").mkdir()
    for folder in ("d1", "d2"):
        write_file(tmp_path / "in ş" / folder / "export.csv", [("x",), (folder,)])
    expected = [
        (f"{prefix}{name}/export.csv", *line)
        for name in ("d1", "d2")
        for line in ((1, "x"), (2, name))
    ]
    assert (
        sorted(collect_rows(read_delivery(spark, f"{tmp_path}/{pattern}"))) == expected
    )
    assert (
        read_delivery(spark, f"{tmp_path}/in ş/d1/export.csv").first().file_name
        == "export.csv"
    )


def test_store_resolves_latest_version(spark, output):
    store = Store(spark, output)
    for version in range(20):
        assert Store(spark, output).version == version
        store.save_notes()


def test_fingerprint_changes_when_files_change(spark, tmp_path):
    write_file(tmp_path / "a.csv", [("x",)])
    original_fingerprint = fingerprint(spark, str(tmp_path))
    assert fingerprint(spark, str(tmp_path)) == original_fingerprint
    write_file(tmp_path / "a.csv", [("y",)])
    assert fingerprint(spark, str(tmp_path)) != original_fingerprint


def test_publish_is_atomic(spark, output):
    with Store(spark, output).publish() as release:
        release.replace("a", spark.range(1))
        release.export("b", spark.range(1))
    with pytest.raises(KeyboardInterrupt), Store(spark, output).publish() as release:
        release.replace("a", spark.range(2))
        release.notes["half"] = "done"
        raise KeyboardInterrupt
    store = Store(spark, output)
    assert (store.read("a").count(), store.read("b").count(), store.notes) == (1, 1, {})

    with store.publish() as release:
        release.replace("a", spark.range(3))
    assert (Store(spark, output).read("a").count(), store.read("b").count()) == (3, 1)
    assert len(store.superseded()) == 2
    assert not set(store.superseded()) & {*store.folders("a"), *store.folders("b")}
    with pytest.raises(StoreError, match="no published table"):
        store.read("c")


def test_rejects_conflicting_concurrent_commit(spark, output):
    first_store = Store(spark, output)
    second_store = Store(spark, output)
    first_store.save_notes(winner=1)
    with pytest.raises(StoreError, match="another run"):
        second_store.save_notes(winner=2)
    assert Store(spark, output).note("winner") == 1


def test_replace_partitions_overwrites_only_listed_partitions(spark, output):
    days = [date(2024, 1, day) for day in (1, 2, 3)]
    store = Store(spark, output)
    with store.publish() as release:
        release.replace_partitions(
            "t",
            create_local_dataframe(
                spark, [(day, 1) for day in days], "day date, x int"
            ),
            "day",
            days,
        )
    with store.publish() as release:
        release.replace_partitions(
            "t",
            create_local_dataframe(spark, [(days[1], 2)], "day date, x int"),
            "day",
            days[1:],
        )
    assert_same_rows(collect_rows(store.read("t")), [(days[0], 1), (days[1], 2)])


@pytest.mark.parametrize("own_limit", [None, "1"])
def test_replace_parts_preserves_session_conf_even_on_failure(spark, output, own_limit):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    df = spark.range(3)
    with settings(spark, {conf_key: own_limit} if own_limit else {}), Store(
        spark, output
    ).publish() as release:
        release.replace_parts("t", df, "id", [0, 1, 2])
        with pytest.raises(Exception, match="stopped by the test"):
            release.replace_parts(
                "t",
                df.filter(F.raise_error("stopped by the test").isNull()),
                "id",
                [0, 1, 2],
            )
        assert spark.conf.get(conf_key, None) == own_limit
    assert collect_rows(Store(spark, output).read_parts("t", [1])) == [(1,)]


def test_with_session_conf_isolates_override_and_inherits_other_settings(spark):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    inherited_conf = {
        "spark.sql.session.timeZone": "Asia/Tokyo",
        "fs.example.region": "north",
    }
    with settings(spark, inherited_conf):
        df = with_session_conf(spark.range(3), conf_key, 4)
    assert (df.sparkSession.conf.get(conf_key), spark.conf.get(conf_key, None)) == (
        "4",
        None,
    )
    assert {
        name: df.sparkSession.conf.get(name) for name in inherited_conf
    } == inherited_conf
    assert collect_rows(df) == [(0,), (1,), (2,)]
    assert spark.sql("show views in global_temp like 'rows_*'").isEmpty()


def test_compaction_preserves_merged_table_contents(spark, output, monkeypatch):
    monkeypatch.setattr("patronlens.sources.store._COMPACTED_TOGETHER", 2)
    table = MergedTable("sums", lambda df: df.groupBy("id").agg(F.sum("x").alias("x")))
    store = Store(spark, output)
    for step, expected_folder_count in enumerate([1, 2, 2, 3, 2, 3], start=1):
        with store.publish() as release:
            table.update(release, spark.range(step).selectExpr("id", "1L as x"))
        assert len(store.folders("sums")) == expected_folder_count
        assert_same_rows(
            collect_rows(table.read(store)), [(key, step - key) for key in range(step)]
        )


def test_intermediate_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_scope_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scratch_file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert scratch_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert not scratch_file.exists()
    assert outer_scope_df.count() == 3


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        get_shared_dir(session)
