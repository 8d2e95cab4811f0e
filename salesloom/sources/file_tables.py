"""Decode a DataFrame of binary files into rows of string cells.

The files vary in format and columns, so no single Spark reader can handle them. Each is decoded in a
Python task, which emits its rows in small blocks that Spark can then distribute.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from salesloom.sources.decoding import OK, decode_file
from salesloom.workspace import stage

_RECORDS_PER_BATCH = 256
_ROWS_PER_BLOCK = 128
_CELLS_PER_BLOCK = 1024
# Only rows beyond this per-file threshold are repartitioned, so small files avoid a shuffle.
_MAX_INLINE_ROWS = 8192

_DECODED = """status string, columns array<string>, row_count bigint, rejected_bytes binary,
    row_no bigint, block array<struct<row_no: bigint, cells: array<string>, kinds: string>>"""
_CELLS = """file_id bigint,
    block array<struct<row_no: bigint, col_no: int, column_name: string, text: string, kind: string>>"""


def flat_map_files(
    files_df: DataFrame, map_fn: Callable[[dict], Iterator[dict]], schema: StructType
) -> DataFrame:
    """Apply `map_fn` to one file at a time and emit the resulting records in small Arrow batches."""
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = (
            batch.slice(index, 1).to_pylist()[0]
            for batch in batches
            for index in range(batch.num_rows)
        )
        records = (record for file in files for record in map_fn(file))
        while chunk := list(islice(records, _RECORDS_PER_BATCH)):
            yield from pa.Table.from_pylist(chunk, arrow_schema).to_batches()

    return files_df.mapInArrow(map_partition, schema)


def decode_files(
    files_df: DataFrame, with_rows: bool = True, as_table: bool = False
) -> DataFrame:
    """Decode a DataFrame with `file_id`, `file_name`, `file_bytes` and any passthrough columns.

    Each file produces one metadata record with `row_no` 0, containing its other columns, its `status`, and
    either its `columns` and `row_count` or, if it was rejected, its `rejected_bytes`. With `with_rows`,
    subsequent records each hold a `block` of data rows, which `extract_data_rows` explodes.

    By default, rows absent from a sparse sheet are counted but not materialized, and its dates are truncated
    to the day. With `as_table`, absent rows are emitted as nulls and dates keep their time component.
    """

    def decode_records(file: dict) -> Iterator[dict]:
        file_bytes = file.pop("file_bytes")
        decoded = decode_file(file["file_name"], file_bytes, keep_time=as_table)
        metadata = {
            "status": decoded.status,
            "columns": decoded.columns,
            "row_count": decoded.row_count,
        }
        yield {
            **file,
            **metadata,
            "row_no": 0,
            "rejected_bytes": None if decoded.status == OK else file_bytes,
        }
        if with_rows and decoded.status == OK:
            rows = decoded.numbered_rows(with_absent=as_table)
            while block := list(islice(rows, _ROWS_PER_BLOCK)):
                yield {
                    "file_id": file["file_id"],
                    "row_no": block[0][0],
                    "block": block,
                }

    passthrough_schema = files_df.drop("file_bytes").schema.toNullable()
    return flat_map_files(
        files_df,
        decode_records,
        StructType([*passthrough_schema, *StructType.fromDDL(_DECODED)]),
    )


def extract_data_rows(decoded_df: DataFrame) -> DataFrame:
    """Explode decoded blocks into rows of `file_id`, 1-based `row_no`, `cells` and workbook cell types (`kinds`)."""
    return decoded_df.selectExpr("file_id", "inline(block)")


def extract_workbook_cells(workbooks_df: DataFrame) -> DataFrame:
    """Return `file_id`, `row_no`, `col_no`, `column_name`, `text` and `kind` for each non-header cell.

    Unreadable sheets are skipped. Cost scales with the number of stored cells, however sparse the sheet is.
    """

    def decode_cells(file: dict) -> Iterator[dict]:
        decoded = decode_file(file["file_name"], file["file_bytes"])
        data_rows = (
            (row_no - 1, row)
            for row_no, row in (decoded.sheet or {}).items()
            if row_no > 1
        )
        cells = (
            (row_no, col_no, decoded.columns[col_no - 1], *cell)
            for row_no, row in data_rows
            for col_no, cell in row.items()
        )
        while block := list(islice(cells, _CELLS_PER_BLOCK)):
            yield {"file_id": file["file_id"], "block": block}

    return extract_data_rows(
        flat_map_files(workbooks_df, decode_cells, StructType.fromDDL(_CELLS))
    )


@dataclass(frozen=True)
class DecodedFiles:
    """Files decoded once and staged, with the small file metadata partitioned separately from the bulk row data."""

    decoded: DataFrame

    @classmethod
    def open(
        cls, files_df: DataFrame, with_rows: bool = True, as_table: bool = False
    ) -> Self:
        """Decode files and stage the result on shared storage. Header-only jobs can disable `with_rows`."""
        part_expr = f"CASE WHEN row_no = 0 THEN 'file' WHEN row_no <= {_MAX_INLINE_ROWS} THEN 'rows' ELSE 'overflow' END"
        return cls(
            stage(
                decode_files(files_df, with_rows, as_table).withColumn(
                    "part", expr(part_expr)
                ),
                ["part"],
            )
        )

    @property
    def verdicts(self) -> DataFrame:
        """The same metadata as `files`, plus `rejected_bytes` for rejected files."""
        return self._part("file").drop("row_no", "block")

    @property
    def files(self) -> DataFrame:
        """One row per file with its `status`, plus `columns` and `row_count` for readable files."""
        return self.verdicts.drop("rejected_bytes")

    @property
    def rows(self) -> DataFrame:
        """Data rows of readable files (see `extract_data_rows`), with large files repartitioned across tasks."""
        return extract_data_rows(
            self._part("rows").unionByName(
                self._part("overflow").repartition("file_id", "row_no")
            )
        )

    def _part(self, name: str) -> DataFrame:
        return self.decoded.where(col("part") == name).drop("part")
