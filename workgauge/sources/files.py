"""Utilities for paths and small files on any Hadoop-compatible file system."""

import re
import threading
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from workgauge.errors import InvalidInput, NotFound

_rename_lock = threading.Lock()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def require_path(spark: SparkSession, path: str) -> str:
    """Return `path`, or raise `NotFound` if it does not exist."""
    if not exists(spark, path):
        raise NotFound(f"no such file or folder: {path}")
    return path


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = resolve_hadoop_path(spark, require_path(spark, path))
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8-sig")
    finally:
        stream.close()


def create_text_file(spark: SparkSession, path: str, text: str) -> bool:
    """Atomically create a small UTF-8 file. Return False without overwriting if `path` already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.pending")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()
    with _rename_lock:
        if not fs.exists(hadoop_path) and fs.rename(temp_path, hadoop_path):
            return True
    fs.delete(temp_path, False)
    if not fs.exists(hadoop_path):
        raise OSError(f"could not create {path}")
    return False


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to `target`, which must not already exist."""
    (fs, source_path), (_, target_path) = resolve_hadoop_path(
        spark, source
    ), resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def validate_folder_name(name: str) -> str:
    """Return `name`, or raise `InvalidInput` if it is not safe to use as a single directory name."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", name):
        raise InvalidInput(
            f"{name!r} must consist of letters, digits, dots, dashes and underscores"
        )
    return name


def extract_partition_value(path_col: str, key: str, default: object = None) -> Column:
    """Extract the `<key>=<value>` partition value from a path column. Fail if it is missing and has no default."""
    partition_value = F.nullif(
        F.regexp_extract(path_col, f".*/{key}=([^/]*)/", 1), F.lit("")
    )
    missing_partition_error = F.raise_error(
        F.concat(F.lit(f"no {key}=... folder in "), path_col)
    )
    return F.coalesce(
        partition_value,
        missing_partition_error if default is None else F.lit(str(default)),
    )


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
