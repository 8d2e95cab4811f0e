"""Path and marker file utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace

from salesloom.errors import SourceError

SUCCESS = "_SUCCESS"
IN_PROGRESS = "_temporary"
RECEIPT = "_RECEIPT"

MANIFEST_SCHEMA = "file string, row_count bigint"

# Name patterns for Spark part files, workbook part files, marker files and their checksum files.
_UUID = "[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}"
_PART_FILE_PATTERN = rf"part-[0-9]{{5,}}-{_UUID}[-.]c[0-9]{{3,}}(?:\.\w+)+|part-[0-9]{{6}}-[0-9]{{4}}\.xlsx"
_MANAGED_FILE_PATTERN = f"(?:{_PART_FILE_PATTERN}|{SUCCESS}|{IN_PROGRESS}|{RECEIPT})"
_MANAGED_FILE_OR_CRC_PATTERN = (
    rf"(?:{_MANAGED_FILE_PATTERN}|\.{_MANAGED_FILE_PATTERN}\.crc)"
)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as an absolute path with a scheme, so it resolves the same way on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_within(spark: SparkSession, path: str, folder: str) -> bool:
    """Return whether `path` is `folder` or is nested under it."""
    return f"{qualify_path(spark, path)}/".startswith(
        f"{qualify_path(spark, folder).rstrip('/')}/"
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is an existing file or directory, or a glob that matches one."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) or bool(fs.globStatus(hadoop_path))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the directory has a `_SUCCESS` marker, meaning Spark finished writing it."""
    return exists(spark, f"{path}/{SUCCESS}")


def manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest: the `file` and `row_count` of each file that tasks wrote directly to `folder`."""
    return (
        spark.read.schema(MANIFEST_SCHEMA)
        .option("pathGlobFilter", "part-*.json")
        .json(folder)
    )


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise SourceError unless `path` is safe to overwrite: it holds only part, marker and manifest-listed files."""
    names = list_dir(spark, path)
    unmanaged = [
        name for name in names if not re.fullmatch(_MANAGED_FILE_OR_CRC_PATTERN, name)
    ]
    if 0 < len(unmanaged) < len(names) and not any(
        name.startswith(("_", ".")) for name in unmanaged
    ):
        unmanaged = [row.file for row in _unlisted_files(spark, path).take(1)]
    if unmanaged:
        raise SourceError(
            f"{path} is not an earlier output, as it holds {unmanaged[0]}; choose another path"
        )


def _unlisted_files(spark: SparkSession, folder: str) -> DataFrame:
    """Find unmanaged files not in the manifest. Uses an anti join, as an output may hold millions of files."""
    depth = qualify_path(spark, folder).rstrip("/").count("/") + 1
    relative_path = regexp_replace("path", f"^(?:[^/]*/){{{depth}}}", "")
    files_df = (
        spark.read.option("recursiveFileLookup", True)
        .load(folder, "binaryFile")
        .select(relative_path.alias("file"))
    )
    return files_df.where(
        ~col("file").rlike(f"(?:^|/){_MANAGED_FILE_OR_CRC_PATTERN}$")
    ).join(manifest(spark, folder), "file", "left_anti")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, overwriting any existing one."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
