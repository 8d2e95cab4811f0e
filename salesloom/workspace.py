"""Persist intermediate results to shared storage so that completed work survives executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import broadcast, count_if, lit

from salesloom import storage
from salesloom.errors import SourceError
from salesloom.session import with_settings

T = TypeVar("T")

# Target compressed bytes per task for compute-heavy work.
_BYTES_PER_TASK = 128 << 10

# Broadcast threshold for narrow rows (a few short values each), equivalent to tens of megabytes.
MAX_BROADCAST_ROWS = 500_000

# The size that Spark reports for a table whose size is unknown.
_UNKNOWN_BYTES = 2**63 - 1

# Once a task has this many files open, it falls back to sorting its remaining rows by output partition.
_MAX_OPEN_FILES = 8

_SPLIT_COLUMN = "_apart"

_SHARED_FOLDER_LOCK = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    Only a local session may leave that setting out. It then gets a temporary folder that lasts
    as long as the process.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _SHARED_FOLDER_LOCK:
        current_dir = sc.getCheckpointDir()
        if current_dir is None or (
            configured_dir and not storage.is_within(spark, current_dir, configured_dir)
        ):
            sc.setCheckpointDir(configured_dir or _local_folder(sc.master))
        return sc.getCheckpointDir()


def _local_folder(master: str) -> str:
    if not master.startswith("local"):
        raise SourceError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="salesloom-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path on shared storage."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return `out_dir` if given, otherwise a new output path on shared storage."""
    return out_dir or new_folder(spark, "output")


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialize `frame` as a reliable checkpoint, preserving its partitioning and ordering."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def stage(frame: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize `frame` as a Parquet table and read it back.

    Unlike `checkpoint`, this does not preserve ordering, but downstream steps benefit from column and
    partition pruning, and the optimizer knows the table's actual size when it chooses a join strategy.
    """
    spark = frame.sparkSession
    path = new_folder(spark, "stage")
    frame.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def partitioned_writer(frame: DataFrame, partition_column: str) -> DataFrameWriter:
    """Return a writer partitioned by `partition_column`, for tasks that each see only a few distinct values.

    By default, each task buffers and sorts all its rows first. This writer keeps one file open per value instead.
    """
    settings = {"spark.sql.maxConcurrentOutputFileWriters": str(_MAX_OPEN_FILES)}
    return with_settings(frame, settings).write.partitionBy(partition_column)


def stage_with_split(
    frame: DataFrame, condition: Column
) -> tuple[DataFrame, DataFrame]:
    """Stage `frame` partitioned by `condition` and return (all rows, matching rows)."""
    spark = frame.sparkSession
    flagged = frame.withColumn(_SPLIT_COLUMN, condition)
    path = new_folder(spark, "stage")
    partitioned_writer(flagged, _SPLIT_COLUMN).parquet(path)
    staged = spark.read.schema(flagged.schema).parquet(path)
    return staged.drop(_SPLIT_COLUMN), staged.where(_SPLIT_COLUMN).drop(_SPLIT_COLUMN)


def stage_with_count_if(frame: DataFrame, condition: Column) -> tuple[DataFrame, int]:
    """Stage `frame` and, in the same pass, count the rows that match `condition`."""
    observation = Observation()
    staged = stage(frame.observe(observation, count_if(condition).alias("rows")))
    return staged, observation.get["rows"]


def stage_with_count(frame: DataFrame) -> tuple[DataFrame, int]:
    """Stage `frame` and, in the same pass, count all its rows."""
    return stage_with_count_if(frame, lit(True))


def broadcast_if_small(narrow_df: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint if `max_rows`, an upper bound on the row count, is within `MAX_BROADCAST_ROWS`."""
    return broadcast(narrow_df) if max_rows <= MAX_BROADCAST_ROWS else narrow_df


def estimated_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate for `frame`, based on its file sizes. Does not trigger a job."""
    return int(str(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def estimate_scan_bytes(frame: DataFrame) -> int:
    """Sum the known on-disk sizes of the tables that `frame` scans. Not inflated by joins. Does not trigger a job."""
    leaves = frame._jdf.queryExecution().analyzed().collectLeaves()
    tables = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    ]
    return sum(
        size
        for table in tables
        if (size := table.relation().sizeInBytes()) < _UNKNOWN_BYTES
    )


def repartition_if_small(scan: DataFrame) -> DataFrame:
    """Repartition a scan before compute-heavy work if most cores would otherwise be idle. Large scans are unchanged."""
    num_partitions = min(
        scan.sparkSession.sparkContext.defaultParallelism,
        estimated_bytes(scan) // _BYTES_PER_TASK,
    )
    return (
        scan.repartition(num_partitions)
        if num_partitions > 2 and num_partitions > 2 * scan.rdd.getNumPartitions()
        else scan
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
