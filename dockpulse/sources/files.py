"""File utilities for any Hadoop-compatible file system."""

import json
import time
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_mounted(spark: SparkSession, path: str) -> bool:
    """Return whether a path is on a local or network mount rather than HDFS or object storage."""
    fs, _ = _resolve(spark, path)
    return fs.getUri().getScheme() == "file"


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of a folder's contents."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a folder's immediate subfolders."""
    fs, hadoop_path = _resolve(spark, path)
    entries = fs.listStatus(hadoop_path)
    return sorted(entry.getPath().getName() for entry in entries if entry.isDirectory())


def list_data_files(spark: SparkSession, path: str) -> list[str]:
    """List the part files that a single write produced in a folder, in partition order."""
    fs, pattern = _resolve(spark, f"{path}/part-*")
    names = [entry.getPath().getName() for entry in fs.globStatus(pattern)]
    return [
        f"{path}/{name}" for name in sorted(names, key=lambda name: (len(name), name))
    ]


def set_increasing_mtimes(spark: SparkSession, paths: Sequence[str]) -> None:
    """Set increasing modification times so that streams read the files in the given order."""
    base_mtime = int(time.time()) - len(paths)
    for mtime, path in enumerate(paths, base_mtime):
        fs, hadoop_path = _resolve(spark, path)
        fs.setTimes(hadoop_path, mtime * 1_000, -1)
        if (
            mtime == base_mtime
            and fs.getFileStatus(hadoop_path).getModificationTime()
            != base_mtime * 1_000
        ):
            raise OSError(f"the file system of {path} cannot set modification times")


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a folder, creating parent folders as needed. The destination must not exist."""
    fs, source_path = _resolve(spark, source)
    _, destination_path = _resolve(spark, destination)
    fs.mkdirs(destination_path.getParent())
    if fs.exists(destination_path) or not fs.rename(source_path, destination_path):
        raise OSError(f"cannot move {source} to {destination}")


@contextmanager
def draft_folder(spark: SparkSession, table: str) -> Iterator[str]:
    """Yield a new staging path that is hidden from the table's readers and deleted on exit."""
    path = f"{table}/_drafts/{uuid.uuid4().hex}"
    try:
        yield path
    finally:
        remove_owned_folder(spark, path)


def remove_owned_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder. Use only for folders that the caller created in this run."""
    fs, hadoop_path = _resolve(spark, path)
    fs.delete(hadoop_path, True)


def read_json_file(spark: SparkSession, path: str, default: Any = None) -> Any:
    """Parse a small JSON file, or return ``default`` if it does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        return default
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_note(spark: SparkSession, path: str, value: Any) -> None:
    """Write a small JSON file atomically, so readers never see a partial value."""
    fs, hadoop_path = _resolve(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}")
    stream = fs.create(temp_path)
    try:
        stream.write(json.dumps(value).encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        hadoop = spark._jvm.org.apache.hadoop.fs
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
        context.rename(temp_path, hadoop_path, options)


def _resolve(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
