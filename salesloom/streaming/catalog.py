"""Maintain the latest catalog state from a change data capture (CDC) stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count
from pyspark.sql.streaming import DataStreamWriter

from salesloom.operators.changes import IS_DELETE, get_latest_per_key
from salesloom.operators.cleaning import tidy
from salesloom.operators.filters import drop_incomplete_rows
from salesloom.sources.keyed_table import KeyedTable
from salesloom.sources.tables import CATALOG_VALUES, SCHEMAS
from salesloom.streaming.running import StreamJob


class CatalogChanges(StreamJob):
    """Maintains the `catalog` table with each product's latest update and update count.

    Deleted products are kept as tombstones, so an older, late-arriving update cannot restore them.
    """

    def _catalog(self) -> KeyedTable:
        cdc_fields = "deleted boolean, update_id bigint, changed_at timestamp_ntz, update_count bigint"
        return KeyedTable(
            self.spark,
            f"{self.folder}/catalog",
            f"{SCHEMAS['products']}, {cdc_fields}",
            ["product_id"],
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        updates_df = drop_incomplete_rows(tidy(stream_df), ["product_id"])
        update_count = count("*").alias("update_count")
        latest_df = get_latest_per_key(
            updates_df, ["product_id"], ["changed_at", "update_id"], update_count
        ).selectExpr(
            "product_id",
            *(f"if({IS_DELETE}, NULL, {name}) AS {name}" for name in CATALOG_VALUES),
            f"{IS_DELETE} AS deleted",
            "update_id",
            "changed_at",
            "update_count",
        )
        return latest_df.writeStream.outputMode("update").foreachBatch(self.add_batch)

    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the latest state of the products updated in a micro-batch."""
        self._catalog().upsert(batch_id, self.settle(batch_df, batch_id))

    def result(self) -> DataFrame:
        return self._catalog().read()
