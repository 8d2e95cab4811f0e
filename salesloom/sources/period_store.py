"""A Parquet table partitioned by period and loaded incrementally."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from salesloom import storage
from salesloom.errors import ColumnError


@dataclass(frozen=True)
class PeriodPartitionedTable:
    """A table partitioned by `period`, with each row tagged with the `load_no` that wrote it."""

    spark: SparkSession
    path: str

    def load(self, df: DataFrame, load_no: int) -> None:
        """Store `rows` in place of what the store holds for their periods.

        Other periods' files are not touched, and repeating a load adds no rows. The first load fixes
        the columns; a load with other columns is refused.
        """
        df = df.withColumn("load_no", lit(load_no))
        stored_schema = self._schema()
        if stored_schema is None:
            storage.write_text(self.spark, self._schema_file, df.schema.json() + "\n")
        elif stored_schema.simpleString() != df.schema.simpleString():
            raise ColumnError(
                f"the store holds {stored_schema.simpleString()}, but the load has {df.schema.simpleString()}"
            )
        # Rebalance so that a small period is written as one file and a large one is split across tasks.
        writer = df.hint("rebalance", "period").write.partitionBy("period")
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.path
        )

    def read(self) -> DataFrame:
        """Read all rows. Filters on `period` use partition pruning."""
        return self.spark.read.schema(self._schema()).parquet(self.path)

    @property
    def _schema_file(self) -> str:
        return f"{self.path}/_SCHEMA"

    def _schema(self) -> StructType | None:
        schema_json = storage.read_text(self.spark, self._schema_file) or ""
        return (
            StructType.fromJson(json.loads(schema_json))
            if schema_json.endswith("\n")
            else None
        )
