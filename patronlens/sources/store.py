"""Atomic publishing of a job's output tables.

Spark's overwrite mode deletes the old output before the new one exists, and it covers one directory at a time.
Here every write goes to a new directory, and a run commits by adding one small manifest::

    <location>/rfm/000002-5c0e91ab/part-*.csv
    <location>/segment_summary/000002-77d2c310/part-*.csv
    <location>/_manifests/000002.json

The latest manifest lists the current directories, so a successful run replaces the previous output atomically, and
an interrupted run leaves it unchanged. Nothing is ever deleted; :meth:`Store.superseded` lists the directories that
can be cleaned up, and manifests must be retained. A location supports only one writer at a time.
"""

import copy
import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from patronlens.errors import StoreError
from patronlens.functions.expressions import quoted
from patronlens.session import run_concurrently, with_session_conf
from patronlens.sources import files
from patronlens.sources.csv import read_csv, write_csv

# Maps a table's directories, oldest first, to the number of appended batches each contains.
type Folders = dict[str, int]
type Merge = Callable[[DataFrame], DataFrame]

# Every partition repeats the keys, and Spark's default codec compresses random strings such as UUIDs poorly.
_PART_CODEC = "zstd"
# Total row group buffer shared by a task's open files. By default Parquet allows 128 MB per file.
_OPEN_ROW_GROUP_BYTES = 32 * 1024**2
_COMPACTED_TOGETHER = 8
_VERSION_DIR_PATTERN = re.compile(r"(?P<version>\d{6,})-[0-9a-f]{8}")


class Store:
    """The published tables of one output location, and their metadata (``notes``, plain JSON values)."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self.version = self._latest_version()
        manifest = (
            json.loads(files.read_text(spark, self._manifest(self.version)))
            if self.version
            else {}
        )
        self.tables: dict[str, dict[str, Any]] = manifest.get("tables", {})
        self.notes: dict[str, Any] = manifest.get("notes", {})

    def folders(self, name: str) -> list[str]:
        """Return the paths of the table's current data directories."""
        return self._locations(name, self._table(name)["folders"])

    def read(self, name: str) -> DataFrame:
        return self._read(name, self._table(name))

    def read_parts(self, name: str, values: Iterable[Any]) -> DataFrame:
        """Read the given partitions of a table without listing or opening files in any other partition."""
        requested_partitions = {f"part={value}" for value in values}
        table = self._table(name)
        matched_dirs = []
        for folder in table["folders"]:
            root, _, partition = folder.partition("/")
            partitions = (
                [partition]
                if partition
                else files.list_names(self.spark, f"{self.location}/{name}/{root}")
            )
            matched_dirs += [
                f"{root}/{partition}"
                for partition in partitions
                if partition in requested_partitions
            ]
        return self._read(name, {**table, "folders": matched_dirs})

    def note(self, name: str) -> Any:
        if name not in self.notes:
            raise StoreError(f"{self.location} has no saved {name}")
        return self.notes[name]

    def superseded(self) -> list[str]:
        """List directories from earlier or interrupted runs, which can be deleted once they have no readers."""
        stale_paths = []
        for name in sorted(files.list_names(self.spark, self.location)):
            if name.startswith("_"):
                continue
            current_dirs = {
                folder.partition("/")[0]
                for folder in self.tables.get(name, {}).get("folders", ())
            }
            for folder in sorted(
                set(files.list_names(self.spark, f"{self.location}/{name}"))
                - current_dirs
            ):
                version_match = _VERSION_DIR_PATTERN.fullmatch(folder)
                if version_match and int(version_match["version"]) <= self.version:
                    stale_paths.append(f"{self.location}/{name}/{folder}")
        return stale_paths

    @contextmanager
    def publish(self) -> Iterator["Release"]:
        """Stage writes in a release, and commit them atomically if the block exits without an error."""
        release = Release(self)
        yield release
        manifest = json.dumps(
            {"tables": release.tables, "notes": release.notes}, indent=1
        )
        if not files.create_text(self.spark, self._manifest(release.version), manifest):
            raise StoreError(
                f"another run has published to {self.location} in the meantime"
            )
        self.version, self.tables, self.notes = (
            release.version,
            release.tables,
            json.loads(manifest)["notes"],
        )

    def save_notes(self, **notes: Any) -> None:
        """Commit a metadata-only update."""
        with self.publish() as release:
            release.notes.update(notes)

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are consecutive, so no listing is needed."""

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._manifest(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _manifest(self, version: int) -> str:
        return f"{self.location}/_manifests/{version:06d}.json"

    def _table(self, name: str) -> dict[str, Any]:
        if name not in self.tables:
            raise StoreError(f"{self.location} has no published table {name!r}")
        return self.tables[name]

    def _locations(self, name: str, folders: Iterable[str]) -> list[str]:
        return [f"{self.location}/{name}/{folder}" for folder in folders]

    def _read(self, name: str, table: dict[str, Any]) -> DataFrame:
        locations = self._locations(name, table["folders"])
        schema = StructType.fromJson(table["schema"])
        if table["format"] == "csv":
            return read_csv(self.spark, locations, schema, line_end="\n").select(
                *map(quoted, schema.names)
            )
        return self.spark.read.schema(schema).parquet(
            *locations, recursiveFileLookup=True
        )


class Release:
    """The staged, uncommitted next version of a store."""

    def __init__(self, store: Store):
        self.store = store
        self.version = store.version + 1
        self.tables = copy.deepcopy(store.tables)
        self.notes = copy.deepcopy(store.notes)

    def read(self, name: str) -> DataFrame:
        """Read a table, including this release's uncommitted writes."""
        return self.store._read(name, self.tables[name])

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a Parquet table and return the written rows."""
        return self._write_parquet(name, df, kept={}, batches=0)

    def append(
        self,
        name: str,
        df: DataFrame,
        merge: Merge = lambda df: df,
        part: Column | None = None,
    ) -> DataFrame:
        """Append a batch to a Parquet table, partitioned by ``part`` if given, and return the written rows.

        Uses tiered compaction: once enough of the newest directories hold the same number of batches, they are first
        compacted into one with ``merge``. Both directory count and write amplification grow only logarithmically.
        """
        while dirs_to_compact := _select_dirs_to_compact(self._folders(name)):
            older_dirs = {
                folder: batches
                for folder, batches in self._folders(name).items()
                if folder not in dirs_to_compact
            }
            compacted_df = merge(
                self.store._read(
                    name, {**self.tables[name], "folders": dirs_to_compact}
                )
            )
            self._write_parquet(
                name,
                compacted_df,
                kept=older_dirs,
                batches=sum(dirs_to_compact.values()),
                part=part,
            )
        return self._write_parquet(
            name, df, kept=self._folders(name), batches=1, part=part
        )

    def replace_partitions(
        self, name: str, df: DataFrame, column: str, values: Sequence[Any]
    ) -> None:
        """Overwrite the partitions of a Parquet table whose ``column`` (a date or an integer) is in ``values``."""
        folder, location = self._new_folder(name)
        df.withColumn("part", df[column]).write.parquet(
            location, partitionBy="part", compression=_PART_CODEC
        )
        self._record_parts(name, df, folder, values)

    def replace_parts(
        self, name: str, df: DataFrame, column: str, values: Sequence[Any]
    ) -> None:
        """Like :meth:`replace_partitions` for a few partitions. Tasks keep one writer open for each to avoid a sort."""
        folder, location = self._new_folder(name)
        partitioned_df = df.withColumn("part", df[column])
        # Spark falls back to sorting as soon as this many files are open.
        unsorted_df = with_session_conf(
            partitioned_df, "spark.sql.maxConcurrentOutputFileWriters", len(values) + 1
        )
        writer = unsorted_df.write.option(
            "parquet.block.size", _OPEN_ROW_GROUP_BYTES // len(values)
        )
        writer.parquet(location, partitionBy="part", compression=_PART_CODEC)
        self._record_parts(name, df, folder, values)

    def export(self, name: str, df: DataFrame) -> None:
        """Write CSV with a header, replacing the previous export."""
        folder, location = self._new_folder(name)
        write_csv(df, location)
        self._record(name, "csv", df, {folder: 0})

    def export_all(self, **exports: DataFrame) -> None:
        """Write several CSV exports concurrently."""
        run_concurrently(
            self.store.spark,
            *(partial(self.export, name, df) for name, df in exports.items()),
        )

    def export_lists(
        self, name: str, df: DataFrame, column: str, values: Sequence[int]
    ) -> None:
        """Export CSV partitioned by ``column``. Any of ``values`` without rows gets a header-only file."""
        folder, location = self._new_folder(name)
        write_csv(df, location, partition_by=[column])
        written_partitions = set(files.list_names(self.store.spark, location))
        header = (
            ",".join(col_name for col_name in df.columns if col_name != column) + "\n"
        )
        for empty_partition in {
            f"{column}={value}" for value in values
        } - written_partitions:
            files.create_text(
                self.store.spark, f"{location}/{empty_partition}/part-00000.csv", header
            )
        self._record(name, "csv", df, {folder: 0})

    def _write_parquet(
        self,
        name: str,
        df: DataFrame,
        kept: Folders,
        batches: int,
        part: Column | None = None,
    ) -> DataFrame:
        folder, location = self._new_folder(name)
        if part is None:
            df.write.parquet(location)
        else:
            df.withColumn("part", part).hint("rebalance", "part").write.parquet(
                location, partitionBy="part"
            )
        self._record(name, "parquet", df, {**kept, folder: batches})
        return self.store._read(name, {**self.tables[name], "folders": [folder]})

    def _record_parts(
        self, name: str, df: DataFrame, folder: str, values: Iterable[Any]
    ) -> None:
        [location] = self.store._locations(name, [folder])
        replaced_partitions = {f"part={value}" for value in values}
        written_partitions = sorted(
            replaced_partitions.intersection(
                files.list_names(self.store.spark, location)
            )
        )
        retained_dirs = [
            path
            for path in self._folders(name)
            if path.partition("/")[2] not in replaced_partitions
        ]
        self._record(
            name,
            "parquet",
            df,
            dict.fromkeys(
                [*retained_dirs, *(f"{folder}/{part}" for part in written_partitions)],
                0,
            ),
        )

    def _folders(self, name: str) -> Folders:
        return self.tables.get(name, {}).get("folders", {})

    def _new_folder(self, name: str) -> tuple[str, str]:
        folder = f"{self.version:06d}-{uuid.uuid4().hex[:8]}"
        return folder, f"{self.store.location}/{name}/{folder}"

    def _record(
        self, name: str, file_format: str, df: DataFrame, folders: Folders
    ) -> None:
        self.tables[name] = {
            "format": file_format,
            "folders": folders,
            "schema": df.schema.jsonValue(),
        }


@dataclass(frozen=True)
class MergedTable:
    """A merge-on-read table with one row per key, which a batch can update without a full rewrite.

    Each update appends the batch's rows, one per key, and ``merge`` (an associative grouped aggregate)
    combines the rows for each key on read and during compaction.
    """

    name: str
    merge: Merge

    def read(self, store: Store) -> DataFrame:
        df = store.read(self.name)
        return self.merge(df) if len(store.folders(self.name)) > 1 else df

    def update(
        self, release: Release, df: DataFrame, part: Column | None = None
    ) -> DataFrame:
        return release.append(self.name, df, self.merge, part)


def _select_dirs_to_compact(folders: Folders) -> Folders:
    newest_dirs = dict(list(folders.items())[-_COMPACTED_TOGETHER:])
    return (
        newest_dirs
        if len(newest_dirs) == _COMPACTED_TOGETHER
        and len(set(newest_dirs.values())) == 1
        else {}
    )
