"""File sink for outputs Spark cannot write natively: workbooks and sets of files with different columns.

Tasks write the files and yield a manifest, which Spark saves to the same directory. The directory therefore
behaves like any Spark output: a rerun overwrites it, and `_SUCCESS` appears once all files are written.
Each file is staged in Spark's temporary directory and moved to a deterministic name based on its rows,
so task retries leave no duplicate or partial files.
"""

from __future__ import annotations

import csv
import io
import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter
from typing import IO, NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, concat, count, lit

from salesloom import storage
from salesloom.sources import xlsx


class TableFile(NamedTuple):
    """An output file whose extension determines its format."""

    name: str
    header: Sequence[str]
    rows: Iterable[xlsx.Row]


def _write_csv(
    target: IO[bytes], header: Sequence[str], rows: Iterable[xlsx.Row]
) -> int:
    text_stream = io.TextIOWrapper(target, encoding="utf-8", newline="")
    writer = csv.writer(text_stream)
    row_count = 0
    writer.writerow(header)
    for row_count, (cells, _) in enumerate(rows, start=1):
        writer.writerow(cells)
    text_stream.detach()
    return row_count


def resolve_file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and path that tasks use to access a fully qualified `folder`."""
    scheme, _, path = folder.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + path.lstrip("/")
    return fs.FileSystem.from_uri(f"s3:{path}" if scheme in ("s3a", "s3n") else folder)


@contextmanager
def whole_file(
    folder: str, name: str, work_folder: str = storage.IN_PROGRESS
) -> Iterator[IO[bytes]]:
    """Open a temporary output file under a fully qualified `folder` and rename it to `name` on success."""
    file_system, root = resolve_file_system(folder)
    temp_path = posixpath.join(root, work_folder, f"_{uuid.uuid4().hex}")
    final_path = posixpath.join(root, name)
    for path in (temp_path, final_path):
        file_system.create_dir(posixpath.dirname(path))
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 16
    ) as target:
        yield target
    file_system.move(temp_path, final_path)


def write_file_atomically(
    folder: str, file: TableFile, work_folder: str = storage.IN_PROGRESS
) -> int:
    """Atomically write one table under a fully qualified `folder` and return its data row count."""
    write_fn = xlsx.write_sheet if file.name.lower().endswith(".xlsx") else _write_csv
    with whole_file(folder, file.name, work_folder) as target:
        return write_fn(target, file.header, file.rows)


def write_files(
    df: DataFrame,
    folder: str,
    build_files: Callable[[Iterator[tuple]], Iterator[TableFile]],
) -> int:
    """Write the files that `build_files` yields from each partition's string rows and return the file count."""
    spark = df.sparkSession
    storage.require_replaceable(spark, folder)
    target = storage.qualify_path(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        column_batches = (
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            for batch in batches
        )
        rows = (row for batch in column_batches for row in zip(*batch))
        for file in build_files(rows):
            yield pa.RecordBatch.from_pydict(
                {
                    "file": [file.name],
                    "row_count": [write_file_atomically(target, file)],
                }
            )

    observation = Observation()
    manifest_df = df.mapInArrow(write_partition, storage.MANIFEST_SCHEMA).observe(
        observation, count("*").alias("files")
    )
    manifest_df.write.mode("overwrite").json(folder)
    return observation.get["files"]


def write_table_files(
    rows: DataFrame, folder: str, order: Sequence[Column | str]
) -> None:
    """Write one file per distinct `file` value, containing its rows of `cells` sorted by `order`.

    Each file requires one row with the column names in `header`. Workbook rows also require `kinds`.
    """

    def build_files(records: Iterator[tuple]) -> Iterator[TableFile]:
        for name, group in groupby(records, itemgetter(0)):
            yield TableFile(
                name, header=next(group)[1], rows=map(itemgetter(2, 3), group)
            )

    if "kinds" not in rows.columns:
        rows = rows.withColumn("kinds", lit(None).cast("string"))
    partitioned_df = rows.repartition("file").sortWithinPartitions(
        "file", col("header").isNull(), *order
    )
    write_files(
        partitioned_df.select("file", "header", "cells", "kinds"), folder, build_files
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `path` and `row_count` of every file written to `folder`."""
    manifest_df = storage.manifest(spark, folder)
    return manifest_df.select(
        concat(lit(f"{folder}/"), "file").alias("path"), "row_count"
    )
