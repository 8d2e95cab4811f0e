"""Streaming ingestion and cleaning of uploaded files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, explode, expr
from pyspark.sql.streaming import DataStreamWriter

from salesloom.operators.joins import null_safe_join
from salesloom.sources.formats import save
from salesloom.sources.keyed_table import KeyedTable
from salesloom.streaming.running import StreamJob
from salesloom.uploads.cleaning import clean_rows, cleaning_counts
from salesloom.uploads.merging import resolve_join_keys
from salesloom.uploads.opening import IS_READABLE, Uploads
from salesloom.workspace import run_concurrently, repartition_if_small


class UploadIngestJob(StreamJob):
    """Cleans each uploaded file once and maintains one status row per upload set in the `sets` table.

    `cleaned_rows`, `quarantine` and `files` are partitioned by batch, and a replayed batch overwrites
    its partition. A set is `ready` if none of its files is rejected and each shares a column with the
    previous file. The status row also lists the batches that ingested the set's files, so a new batch
    reads only the partitions of the sets it affects.
    """

    def _sets(self) -> KeyedTable:
        count_fields = "file_count bigint, rejected_files bigint, rows_read bigint, rows_kept bigint"
        schema = f"set_id bigint, {count_fields}, ready boolean, batches array<bigint>"
        return KeyedTable(self.spark, f"{self.folder}/sets", schema, ["set_id"])

    def _files_so_far(self, new_files_df: DataFrame, batch_id: int) -> DataFrame:
        """Return all files ingested for the sets in `new_files_df`, each with its `batch_no`."""
        set_ids_df = new_files_df.select("set_id").distinct()
        # IDs mostly increase over time, so a range predicate lets Parquet skip most of the stored sets.
        in_range = col("set_id").between(
            *set_ids_df.agg(F.min("set_id"), F.max("set_id")).first()
        )
        existing_df = (
            self._sets()
            .read(before=batch_id)
            .where(in_range)
            .join(set_ids_df, "set_id", "left_semi")
        )
        batch_ids = [
            batch_id,
            *(
                b
                for (b,) in existing_df.select(explode("batches")).distinct().collect()
            ),
        ]
        reader = self.spark.read.schema(
            f"{new_files_df.schema.toDDL()}, batch_no bigint"
        )
        partition_paths = [f"{self.folder}/files/batch_no={b}" for b in batch_ids]
        files_df = reader.option("basePath", f"{self.folder}/files").parquet(
            *partition_paths
        )
        return null_safe_join(files_df, set_ids_df, ["set_id"], "left_semi")

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self.add_batch)

    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Clean or quarantine the files in a micro-batch and upsert the status of their sets."""

        def write_partition(table_name: str, df: DataFrame) -> DataFrame:
            return save(df, f"{self.folder}/{table_name}/batch_no={batch_id}").read(
                self.spark
            )

        uploads = Uploads.open(repartition_if_small(batch_df))
        tables = {
            "cleaned_rows": clean_rows(uploads.rows),
            "quarantine": uploads.rejected,
        }
        cleaned_df, _ = run_concurrently(
            self.spark, [partial(write_partition, *table) for table in tables.items()]
        )
        new_files_df = write_partition(
            "files", cleaning_counts(uploads.files, cleaned_df)
        )

        is_joinable = (
            "previous_file_id IS NULL OR coalesce(array_size(shared_columns), 0) > 0"
        )
        status_df = (
            resolve_join_keys(self._files_so_far(new_files_df, batch_id))
            .groupBy("set_id")
            .agg(
                count("*").alias("file_count"),
                expr(f"count_if(NOT ({IS_READABLE}))").alias("rejected_files"),
                F.sum("rows_read").alias("rows_read"),
                F.sum("rows_kept").alias("rows_kept"),
                expr(f"bool_and({IS_READABLE} AND ({is_joinable}))").alias("ready"),
                collect_set("batch_no").alias("batches"),
            )
        )
        self._sets().upsert(batch_id, status_df)

    def result(self) -> DataFrame:
        return self._sets().read().drop("batches")
