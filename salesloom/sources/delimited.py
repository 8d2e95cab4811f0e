"""Read and write CSV files and directories with Spark's native CSV source, using the spreadsheet dialect.

This dialect escapes quotes by doubling them, allows multiline quoted fields and treats backslashes as literals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, first
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from salesloom import storage
from salesloom.errors import SourceError
from salesloom.functions.amounts import format_amount
from salesloom.functions.names import quoted, require_unique_names, with_sql_columns
from salesloom.functions.text import stripped
from salesloom.sources.headers import normalize_headers

# Exports may contain multiline fields, which makes part files non-splittable on read, so keep them small.
_ROWS_PER_PART = 1_000_000

# Unless charToEscapeQuoteEscaping is set, Spark's parser uses NUL for it and drops NUL characters from the data.
_DIALECT = {"header": True, "escape": '"', "charToEscapeQuoteEscaping": '"'}
# Set the line separator explicitly so the reader does not infer it from a line break inside the header.
_EXPORT_DIALECT = {**_DIALECT, "lineSep": "\n"}
_RAW_LINE = "_raw_line"
_QUOTED_FIELD = r'(?<![^,])"(?:[^"]++|"")*+"'
_CLOSED_FIELD = rf'(?:{_QUOTED_FIELD}|(?!"))[^,]*+'
_CLOSED_LINE = rf"\A{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+\z"
_BLANK_LINE = r"\A[ \t]*+\z"


def read_csv(
    spark: SparkSession, path: str, multiline: bool | None = None
) -> DataFrame:
    """Read a CSV file, directory or glob with all columns as strings.

    Empty fields and missing trailing fields are read as null. A row with too many fields fails the
    job. A non-UTF-8 file or a header mismatch between files raises a `SourceError` naming the file.

    Spark can only split a file across tasks and handle mixed line endings if it has no multiline fields.
    `multiline` specifies whether there are any. If omitted, it is detected during the validation scan.
    """
    non_utf8_file, has_multiline_fields, first_lines_differ = _scan_lines(spark, path)
    if non_utf8_file:
        raise SourceError(
            f"{non_utf8_file} is not UTF-8 text; save it in that encoding"
        )
    options = {
        **_DIALECT,
        "multiLine": bool(has_multiline_fields) if multiline is None else multiline,
    }
    first_row = spark.read.options(**options).option("header", False).csv(path).first()
    if first_row is None:
        raise SourceError(f"{path} has no header")
    if first_lines_differ or any(set(cell or "") & set("\r\n") for cell in first_row):
        _require_matching_headers(spark, path, options, len(first_row))
    columns = normalize_headers(first_row)
    require_unique_names(spark, columns)

    reader = spark.read.options(
        **options, columnNameOfCorruptRecord=_RAW_LINE, columnPruning=False
    )
    return (
        reader.csv(path, _string_schema([*columns, _RAW_LINE]))
        .where(_is_data_row(columns))
        .drop(_RAW_LINE)
    )


def _string_schema(columns: list[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in columns])


def _scan_lines(spark: SparkSession, path: str) -> Row:
    """Return a non-UTF-8 file (if any), whether any field is multiline and whether first lines differ.

    Runs as one parallel scan. The first multiline field always starts on a line with an unclosed quote.
    """
    lines_df = spark.read.text(path).selectExpr(
        "value",
        "_metadata.file_path AS file",
        "if(_metadata.file_block_start = 0 AND trim(value) != '', monotonically_increasing_id(), NULL) AS place",
    )
    file_stats_df = lines_df.groupBy("file").agg(
        expr("bool_and(is_valid_utf8(value)) AS is_utf8"),
        expr(
            f"""bool_or(contains(value, '"') AND value NOT RLIKE r'{_CLOSED_LINE}') AS spans_lines"""
        ),
        expr("min_by(xxhash64(value), place) AS first_line"),
    )
    mismatch_expr = "min(first_line) < max(first_line)"
    return file_stats_df.selectExpr(
        "min(if(is_utf8, NULL, file))", "bool_or(spans_lines)", mismatch_expr
    ).first()


def _require_matching_headers(
    spark: SparkSession, path: str, options: dict, width: int
) -> None:
    """Check that parsed headers match, as raw quoting and padding may differ. An extra column detects longer ones."""
    columns = [f"c{index}" for index in range(width + 1)]
    df = (
        spark.read.options(**options)
        .option("header", False)
        .csv(path, _string_schema(columns))
    )
    header = array(*(expr(f"coalesce({stripped(column)}, '')") for column in columns))
    first_splits = df.where("_metadata.file_block_start = 0").groupBy(
        col("_metadata.file_path").alias("file")
    )
    headers = (
        first_splits.agg(first(header).alias("header"))
        .groupBy("header")
        .agg(F.min("file"))
        .take(2)
    )
    if len(headers) > 1:
        raise SourceError(f"{headers[0][1]} and {headers[1][1]} have different headers")


def _is_data_row(columns: list[str]) -> str:
    """Build a SQL filter that skips blank lines and raises on rows with too many fields.

    The raw line column is only populated for rows with the wrong field count.
    """
    delimiter_count = (
        f"regexp_count(regexp_replace({_RAW_LINE}, r'{_QUOTED_FIELD}', ''), ',')"
    )
    is_single_blank_field = (
        f"{quoted(columns[0])} RLIKE r'{_BLANK_LINE}'" if len(columns) == 1 else "false"
    )
    return f"""CASE
        WHEN {_RAW_LINE} IS NULL THEN ({is_single_blank_field}) IS NOT TRUE
        WHEN {delimiter_count} >= {len(columns)}
            THEN raise_error(concat('row with more fields than the header: ', {_RAW_LINE}))
        ELSE {_RAW_LINE} NOT RLIKE r'{_BLANK_LINE}' END"""


def write_csv(df: DataFrame, path: str) -> None:
    """Write a directory of CSV part files, each with a header, overwriting any previous export.

    Values are written unchanged; nulls and empty strings both become empty fields. For a sorted
    DataFrame, part file names follow the sort order.
    """
    storage.require_replaceable(df.sparkSession, path)
    # Unquoted, a row with a single empty field would be a blank line, which readers skip.
    empty_value = '""' if len(df.columns) == 1 else ""
    schema = _disambiguate_schema(df.schema)
    amount_exprs = {
        field.name: format_amount(quoted(field.name))
        for field in schema
        if isinstance(field.dataType, DoubleType)
    }
    (
        with_sql_columns(df.toDF(*schema.names), amount_exprs)
        .toDF(*df.columns)
        .write.mode("overwrite")
        .options(**_EXPORT_DIALECT, nullValue=empty_value, emptyValue=empty_value)
        .options(
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            maxRecordsPerFile=_ROWS_PER_PART,
        )
        .csv(path)
    )


def read_csv_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of `write_csv` using its original schema."""
    return (
        spark.read.options(**_EXPORT_DIALECT, multiLine=True)
        .csv(path, _disambiguate_schema(schema))
        .toDF(*schema.names)
    )


def _disambiguate_schema(schema: StructType) -> StructType:
    """Return the schema, using positional names if any columns differ only by case, e.g. after a pivot."""
    if len({name.lower() for name in schema.names}) == len(schema):
        return schema
    return StructType(
        [StructField(f"c{index}", field.dataType) for index, field in enumerate(schema)]
    )
