"""Helpers for small files and directories on any Hadoop-compatible file system."""

import re
import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    filesystem, path = resolve_hadoop_path(spark, location)
    return filesystem.exists(path)


def get_root_depth(spark: SparkSession, location: str) -> int:
    """Return the number of path segments in the base directory of a file, directory or glob pattern."""
    filesystem, path = resolve_hadoop_path(spark, location)
    segments = [
        segment
        for segment in filesystem.makeQualified(path).toUri().getPath().split("/")
        if segment
    ]
    wildcard_depths = (
        depth
        for depth, segment in enumerate(segments)
        if re.search(r"[*?\[{]", segment)
    )
    return next(wildcard_depths, len(segments) - filesystem.isFile(path))


def is_file(spark: SparkSession, location: str) -> bool:
    filesystem, path = resolve_hadoop_path(spark, location)
    return filesystem.isFile(path)


def contains_parquet(spark: SparkSession, location: str) -> bool | None:
    """Return whether the first data file at a path or glob pattern is Parquet, or None if there are no data files."""
    filesystem, pattern = resolve_hadoop_path(spark, location)

    def iter_data_files(status):
        if status.isFile():
            if status.getLen():
                yield status.getPath()
            return
        children = filesystem.listStatusIterator(status.getPath())
        while children.hasNext():
            child = children.next()
            if not child.getPath().getName().startswith(("_", ".")):
                yield from iter_data_files(child)

    first_file = next(
        (
            path
            for match in filesystem.globStatus(pattern) or ()
            for path in iter_data_files(match)
        ),
        None,
    )
    if first_file is None:
        return None
    with closing(filesystem.open(first_file)) as stream:
        return bytes(stream.readNBytes(4)) == b"PAR1"


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    filesystem, path = resolve_hadoop_path(spark, folder)
    if not filesystem.exists(path):
        return []
    return [status.getPath().getName() for status in filesystem.listStatus(path)]


def read_text(spark: SparkSession, location: str) -> str:
    filesystem, path = resolve_hadoop_path(spark, location)
    with closing(filesystem.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_text(spark: SparkSession, location: str, text: str) -> bool:
    """Create a text file atomically by renaming a temporary file. Return False if the path already exists."""
    filesystem, path = resolve_hadoop_path(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
    with closing(filesystem.create(temp_path, False)) as stream:
        stream.write(text.encode())
    return not filesystem.exists(path) and filesystem.rename(temp_path, path)
