"""File utilities built on the Hadoop FileSystem API, so they work on every file system that Spark supports."""

from __future__ import annotations

import re
import uuid
from functools import cache

from pyspark import SparkContext
from pyspark.sql import SparkSession


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths matching `pattern`, relative to `folder`."""
    fs, path = _resolve_path(spark, f"{escape_glob(folder)}/{pattern}")
    matches = [status.getPath().toString() for status in fs.globStatus(path) or ()]
    return [
        "/".join(location.split("/")[-pattern.count("/") - 1 :]) for location in matches
    ]


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so that `location` is matched literally."""
    return re.sub(r"[][{}*?]", r"\\\g<0>", location)


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve_path(spark, location)
    return fs.exists(path)


def read_text(spark: SparkSession, file: str) -> str:
    fs, path = _resolve_path(spark, file)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, file: str, text: str) -> None:
    """Create a text file atomically by writing a temporary file and renaming it."""
    temp_file = f"{file.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    fs, path = _resolve_path(spark, temp_file)
    stream = fs.create(path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename(spark, temp_file, file)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to `target`, which must not already exist."""
    fs, source_path = _resolve_path(spark, source)
    _, target_path = _resolve_path(spark, target)
    if fs.exists(target_path) or not (
        fs.mkdirs(target_path.getParent()) and fs.rename(source_path, target_path)
    ):
        raise OSError(f"Could not move {source} to {target}")


def list_partition_columns(spark: SparkSession, folder: str) -> list[str]:
    """Infer the partition columns from Hive-style `name=value` subdirectories, outermost first."""
    columns = []
    while partition_dirs := glob(spark, folder, "*=*/" * len(columns) + "*=*"):
        columns = [
            segment.partition("=")[0] for segment in partition_dirs[0].split("/")
        ]
    return columns


def make_dir(spark: SparkSession, folder: str) -> None:
    fs, path = _resolve_path(spark, folder)
    fs.mkdirs(path)


def delete_dir(spark: SparkSession, own_folder: str) -> None:
    """Recursively delete a directory. Use only on directories that the caller created during this run."""
    fs, path = _resolve_path(spark, own_folder)
    fs.delete(path, True)


def delete_on_exit(spark: SparkSession, own_folder: str) -> None:
    fs, path = _resolve_path(spark, own_folder)
    fs.deleteOnExit(path)


def _resolve_path(spark: SparkSession, location: str):
    path_class, hadoop_conf = _get_hadoop_handles(spark.sparkContext)
    path = path_class(location)
    return path.getFileSystem(hadoop_conf), path


@cache
def _get_hadoop_handles(context: SparkContext):
    return (
        getattr(context._jvm, "org.apache.hadoop.fs.Path"),
        context._jsc.hadoopConfiguration(),
    )
