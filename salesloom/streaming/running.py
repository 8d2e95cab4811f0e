"""Start streaming jobs and backfill them from a stored table."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from salesloom import storage
from salesloom.workspace import estimated_bytes

# A sale may be redelivered months later, so state never expires and must be kept off the JVM heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_PARTITIONS = "spark.sql.shuffle.partitions"
# Every state partition is opened and committed in every micro-batch, so small backfills use few partitions.
_BYTES_PER_STATE_PARTITION = 32 << 20

_QUERY_START_LOCK = threading.Lock()


@contextmanager
def _temporary_settings(
    session: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A query copies them on start, so they can be restored right after."""
    with _QUERY_START_LOCK:
        original_settings = {key: session.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                session.conf.set(key, value)
            yield
        finally:
            for key, value in original_settings.items():
                if value is None:
                    session.conf.unset(key)
                else:
                    session.conf.set(key, value)


@dataclass(frozen=True)
class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint under `folder`."""

    spark: SparkSession
    folder: str

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the job's stream writer for `stream_df` without starting it."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's main table as of the last completed micro-batch."""

    def start(
        self, stream_df: DataFrame, state_partitions: int | None = None, **trigger
    ) -> StreamingQuery:
        """Start or resume the job. Without a `trigger`, it processes all available data and stops.

        State is stored in RocksDB unless the session configures another provider. The first run fixes
        the number of `state_partitions`, which defaults to the session's shuffle partition count.
        """
        writer = self.writer(stream_df).option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        session = stream_df.sparkSession
        settings = {
            key: session.conf.get(key, default)
            for key, default in _STATE_SETTINGS.items()
        }
        if state_partitions:
            settings[_PARTITIONS] = str(state_partitions)
        with _temporary_settings(session, settings):
            return writer.trigger(**(trigger or {"availableNow": True})).start()

    def settle(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Materialize a micro-batch under `batches` and read it back as a static DataFrame.

        This makes the stateful operators run exactly once, even in a replay whose results are already
        stored. It also lets downstream queries use adaptive query execution (AQE), which is disabled in
        the stream's own session and matters for skewed join keys.
        """
        path = f"{self.folder}/batches/{batch_id:010d}"
        batch_df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(batch_df.schema).parquet(path)


def replay(
    job: StreamJob, source_df: DataFrame, arrival: str, deliveries: int = 3
) -> DataFrame:
    """Backfill a job from a stored table and return its result.

    Rows are range-partitioned on the `arrival` column into `deliveries` slices of similar size. For each
    slice, the job resumes from its checkpoint, catches up and stops, like a scheduled run. The slices
    are persisted in the job's `inbox`, so rerunning an interrupted backfill completes it.
    """
    spark = job.spark
    inbox_path = f"{job.folder}/inbox"
    if not storage.is_complete(spark, inbox_path):
        storage.require_replaceable(spark, inbox_path)
        sliced_df = source_df.withColumn(
            "delivery", _slice_number(source_df, arrival, deliveries)
        )
        sliced_df.write.mode("overwrite").partitionBy("delivery").parquet(inbox_path)
    # Ensure that an empty table still triggers one micro-batch, so the job's outputs are created.
    source_df.limit(0).write.mode("ignore").parquet(f"{inbox_path}/delivery=0")
    target_partitions = max(
        spark.sparkContext.defaultParallelism,
        estimated_bytes(source_df) // _BYTES_PER_STATE_PARTITION,
    )
    state_partitions = min(target_partitions, int(spark.conf.get(_PARTITIONS)))
    for num_delivered in range(1, deliveries + 1):
        delivery_ids = ",".join(map(str, range(num_delivered)))
        stream_df = spark.readStream.schema(source_df.schema).parquet(
            f"{inbox_path}/delivery={{{delivery_ids}}}"
        )
        job.start(stream_df, state_partitions).awaitTermination()
    return job.result()


def _slice_number(df: DataFrame, arrival: str, num_slices: int) -> Column:
    """Return each row's 0-based `arrival` quantile. Boundaries are collected as strings to avoid time zone shifts."""
    percentiles = [i / num_slices for i in range(1, num_slices + 1)]
    bounds = (
        df.agg(percentile_approx(arrival, percentiles).cast("array<string>")).first()[0]
        or []
    )
    exceeds_bounds = [
        col(arrival) > lit(bound).cast(df.schema[arrival].dataType)
        for bound in bounds[:-1]
    ]
    return sum((condition.cast("int") for condition in exceeds_bounds), lit(0))
