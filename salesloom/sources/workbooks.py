"""Read and write tables in parallel as directories of Excel workbooks."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import BooleanType, DataType, DateType, NumericType, StructType

from salesloom import storage
from salesloom.errors import ReportError, SourceError
from salesloom.functions.names import require_unique_names
from salesloom.sources import xlsx
from salesloom.sources.decoding import OK
from salesloom.sources.file_sink import TableFile, write_file_atomically, write_files
from salesloom.sources.file_tables import DecodedFiles, extract_data_rows, decode_files


def _read_workbook_files(spark: SparkSession, path: str) -> DataFrame:
    files_df = spark.read.options(
        pathGlobFilter="*.[xX][lL][sS][xX]", recursiveFileLookup=True
    ).load(path, "binaryFile")
    return files_df.selectExpr(
        "xxhash64(path) AS file_id", "path AS file_name", "content AS file_bytes"
    )


def read_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """Read the first sheet of a workbook, or of all workbooks in a directory or glob, as string columns.

    Row 1 is the header and must match across all workbooks.
    """
    decoded = DecodedFiles.open(_read_workbook_files(spark, path), as_table=True)
    header_groups = (
        decoded.files.groupBy("status", "columns").agg(F.min("file_name")).take(2)
    )
    for status, _, sample_file in header_groups:
        if status != OK:
            raise SourceError(f"{sample_file} is not a readable workbook")
    if not header_groups:
        raise SourceError(f"{path} holds no workbook")
    if len(header_groups) > 1:
        raise SourceError(
            f"{header_groups[0][2]} and {header_groups[1][2]} have different headers"
        )
    columns = header_groups[0]["columns"]
    require_unique_names(spark, columns)
    return decoded.rows.selectExpr(
        *(f"cells[{index}]" for index in range(len(columns)))
    ).toDF(*columns)


def read_workbook_export(
    spark: SparkSession, path: str, schema: StructType, file_column: str | None = None
) -> DataFrame:
    """Read the output of `write_workbooks`. If set, `file_column` adds a column with a numeric workbook ID."""
    validated_block = f"if(status != '{OK}', raise_error(concat(file_name, ' is not a readable workbook')), block)"
    types = [field.dataType.simpleString() for field in schema]
    cast_exprs = [
        f"CAST(nullif(cells[{index}], '') AS {dtype})"
        for index, dtype in enumerate(types)
    ]
    df = extract_data_rows(
        decode_files(_read_workbook_files(spark, path), as_table=True).withColumn(
            "block", expr(validated_block)
        )
    )
    if file_column:
        return df.selectExpr(*cast_exprs, "file_id").toDF(*schema.names, file_column)
    return df.selectExpr(*cast_exprs).toDF(*schema.names)


def _cell_kind(data_type: DataType) -> str:
    type_mapping = (
        (NumericType, xlsx.NUMBER),
        (BooleanType, xlsx.BOOLEAN),
        (DateType, xlsx.DATE),
    )
    return next(
        (
            kind
            for spark_type, kind in type_mapping
            if isinstance(data_type, spark_type)
        ),
        xlsx.TEXT,
    )


def _folder_name(value_expr: str) -> str:
    """Build SQL for a short, portable directory name. The hash distinguishes case and accent variants."""
    slug = f"substr(regexp_replace(coalesce({value_expr}, ''), '[^A-Za-z0-9]+', '-'), 1, 60)"
    return f"concat({slug}, '-', md5(to_json(array({value_expr}))), '/')"


def write_workbooks(
    df: DataFrame,
    folder: str,
    split_by: str | None = None,
    max_rows: int = xlsx.MAX_DATA_ROWS,
) -> None:
    """Write single-sheet workbooks and their manifest, overwriting any previous export.

    Each partition writes its own workbooks, rolling over to a new file after `max_rows` rows. For a
    sorted DataFrame, file names follow the sort order. With `split_by`, each value of that column is
    written to its own subdirectory, and large groups are still distributed across tasks.
    """
    header = df.columns
    if len(header) > xlsx.MAX_COLUMNS or not 0 < max_rows <= xlsx.MAX_DATA_ROWS:
        raise ReportError(
            f"a sheet holds at most {xlsx.MAX_COLUMNS} columns and {xlsx.MAX_DATA_ROWS} data rows"
        )
    cell_kinds = "".join(_cell_kind(field.dataType) for field in df.schema)
    aliases = [f"c{index}" for index in range(len(header))]
    df = df.toDF(*aliases)
    subfolder_expr = "''"
    if split_by is not None:
        split_key = aliases[header.index(split_by)]
        df = df.orderBy(split_key, *(alias for alias in aliases if alias != split_key))
        subfolder_expr = _folder_name(f"CAST({split_key} AS STRING)")

    def build_files(records: Iterator[tuple]) -> Iterator[TableFile]:
        partition_id = TaskContext.get().partitionId()
        for prefix, group in groupby(records, itemgetter(0)):
            rows = ((record[1:], cell_kinds) for record in group)
            for file_index, first_row in enumerate(rows):
                name = f"{prefix}part-{partition_id:06d}-{file_index:04d}.xlsx"
                yield TableFile(
                    name, header, chain([first_row], islice(rows, max_rows - 1))
                )

    string_df = df.selectExpr(
        f"{subfolder_expr} AS subfolder",
        *(f"CAST({alias} AS STRING) AS {alias}" for alias in aliases),
    )
    if write_files(string_df, folder, build_files) == 0:
        header_only_file = TableFile("part-000000-0000.xlsx", header, ())
        write_file_atomically(
            storage.qualify_path(df.sparkSession, folder),
            header_only_file,
            work_folder="",
        )
