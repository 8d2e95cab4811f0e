"""Select a reader or writer based on the file extension."""

from __future__ import annotations

import posixpath
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from salesloom import storage
from salesloom.errors import SourceError
from salesloom.operators.cleaning import clean, nullify_missing, strip_headers
from salesloom.operators.inference import (
    detect_column_types,
    convert_columns,
    enforce_schema,
    infer_types,
)
from salesloom.sources.delimited import read_csv, read_csv_export, write_csv
from salesloom.sources.workbooks import (
    read_workbook_export,
    read_workbooks,
    write_workbooks,
)
from salesloom.workspace import run_concurrently

CSV, XLSX, PARQUET = "csv", "xlsx", "parquet"
REPORT_FORMATS = (CSV, XLSX)


def detect_format(path: str) -> str:
    """Return the file format for a path's extension (case-insensitive)."""
    _, dot, extension = path.rstrip("/").lower().rpartition(".")
    if not dot or extension not in (CSV, XLSX, PARQUET):
        hint = (
            "save it as .xlsx" if extension == "xls" else "use .csv, .xlsx or .parquet"
        )
        raise SourceError(f"unsupported file format: {path}; {hint}")
    return extension


@dataclass(frozen=True)
class Source:
    """An input file, directory or glob whose extension determines its format.

    CSV and workbook column types are inferred unless `schema` is given. Columns omitted from the
    schema remain strings, which preserves leading zeros in codes. For a source known to be clean,
    `clean=False` skips cleaning and avoids the largest shuffle. See `read_csv` for
    `multiline` and `clean` for `blank_as_null`.
    """

    path: str
    schema: StructType | str | None = None
    clean: bool = True
    blank_as_null: bool = False
    multiline: bool | None = None

    @classmethod
    def of(cls, source: Source | str) -> Source:
        """Wrap a path in a `Source`, or return an existing `Source` unchanged."""
        return source if isinstance(source, Source) else cls(str(source))

    @property
    def name(self) -> str:
        """The path's basename, with glob characters replaced by `_`."""
        return posixpath.basename(self.path.rstrip("/")).translate(
            dict.fromkeys(map(ord, "*?[]{}"), "_")
        )

    def check(self, spark: SparkSession) -> None:
        """Raise `SourceError` if the extension is unsupported or the path does not exist."""
        detect_format(self.path)
        if not storage.exists(spark, self.path):
            raise SourceError(f"no such file or folder: {self.path}")

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the raw data. All columns are strings unless the source is Parquet."""
        self.check(spark)
        file_format = detect_format(self.path)
        if file_format == PARQUET:
            return spark.read.load(self.path, PARQUET, self.schema)
        return (
            read_csv(spark, self.path, self.multiline)
            if file_format == CSV
            else read_workbooks(spark, self.path)
        )

    def load(self, spark: SparkSession) -> DataFrame:
        """Read the source and apply column types without cleaning."""
        return self._typed(self.read(spark))

    def load_clean(self, spark: SparkSession) -> DataFrame:
        """Read the source, apply column types and clean it."""
        return self.cleaned(self.read(spark))

    def cleaned(self, raw_df: DataFrame) -> DataFrame:
        """Apply column types and cleaning to the output of `read`.

        Inferred types are applied before deduplication, so `1.0` and `1.00` count as duplicates. Columns
        that only parse as numeric or boolean after trimming are cast afterwards.
        """
        if not self.clean:
            return nullify_missing(strip_headers(self._typed(raw_df)))
        if not self._is_untyped:
            return clean(self._typed(raw_df), self.blank_as_null)
        types = detect_column_types(raw_df)
        post_trim_types = {
            name: dtype
            for name, dtype in types.stripped.items()
            if dtype != types.raw[name]
        }
        return convert_columns(
            clean(convert_columns(raw_df, types.raw), self.blank_as_null),
            post_trim_types,
        )

    @property
    def _is_untyped(self) -> bool:
        return self.schema is None and detect_format(self.path) != PARQUET

    def _typed(self, raw_df: DataFrame) -> DataFrame:
        if self._is_untyped:
            return infer_types(raw_df)
        if detect_format(self.path) == PARQUET:
            return raw_df
        return enforce_schema(
            raw_df,
            (
                StructType.fromDDL(self.schema)
                if isinstance(self.schema, str)
                else self.schema
            ),
        )


def cleaned_file_names(sources: Sequence[Source]) -> list[str]:
    """Return `clean_<name>` for each source, adding its 1-based index to resolve name collisions."""
    name_counts = Counter(source.name.lower() for source in sources)
    indexed_names = [
        f"clean_{index}_{source.name}" for index, source in enumerate(sources, start=1)
    ]
    names = [
        f"clean_{source.name}" if name_counts[source.name.lower()] == 1 else name
        for source, name in zip(sources, indexed_names)
    ]
    return (
        names if len({name.lower() for name in names}) == len(names) else indexed_names
    )


def validate_paths(
    spark: SparkSession,
    sources: Sequence[Source],
    out_dir: str,
    output_names: Sequence[str],
) -> None:
    """Check that all sources exist and that no output would overwrite a source or an unrelated file."""
    for source in sources:
        source.check(spark)
        if any(
            storage.is_within(spark, source.path, f"{out_dir}/{name}")
            for name in output_names
        ):
            raise SourceError(
                f"{source.path} would be replaced by an output; choose another folder"
            )
    for name in output_names:
        storage.require_replaceable(spark, f"{out_dir}/{name}")


def load_tables(
    spark: SparkSession, sources: Sequence[Source | str]
) -> list[DataFrame]:
    """Validate all paths, then load the sources concurrently and return them in input order."""
    sources = [Source.of(source) for source in sources]
    for source in sources:
        source.check(spark)
    return run_concurrently(spark, [partial(source.load, spark) for source in sources])


@dataclass(frozen=True)
class SavedTable:
    """The path, format and schema needed to read a saved table back exactly."""

    path: str
    format: str
    schema: StructType

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table using its original schema."""
        if self.format == CSV:
            return read_csv_export(spark, self.path, self.schema)
        if self.format == XLSX:
            return read_workbook_export(spark, self.path, self.schema)
        return spark.read.schema(self.schema).parquet(self.path)


def save(frame: DataFrame, path: str, file_format: str = PARQUET) -> SavedTable:
    """Write a table as a directory of part files, overwriting any previous output."""
    if file_format == CSV:
        write_csv(frame, path)
    elif file_format == XLSX:
        write_workbooks(frame, path)
    elif file_format == PARQUET:
        storage.require_replaceable(frame.sparkSession, path)
        frame.write.mode("overwrite").parquet(path)
    else:
        raise SourceError(f"unsupported file format: {file_format}")
    return SavedTable(path, file_format, frame.schema)


def save_tables(folder: str, **tables: DataFrame) -> dict[str, SavedTable]:
    """Write tables concurrently as Parquet, each to `<folder>/<name>`."""
    write_jobs = [partial(save, df, f"{folder}/{name}") for name, df in tables.items()]
    return dict(
        zip(
            tables,
            run_concurrently(next(iter(tables.values())).sparkSession, write_jobs),
        )
    )


def clean_files(
    spark: SparkSession, sources: Sequence[Source | str], out_dir: str
) -> list[SavedTable]:
    """Clean each source and save it in its original format under `out_dir`, named by `cleaned_file_names`."""
    sources = [Source.of(source) for source in sources]
    output_names = cleaned_file_names(sources)
    validate_paths(spark, sources, out_dir, output_names)

    def clean_and_save(source: Source, name: str) -> SavedTable:
        return save(
            source.load_clean(spark), f"{out_dir}/{name}", detect_format(source.path)
        )

    return run_concurrently(
        spark, [partial(clean_and_save, *args) for args in zip(sources, output_names)]
    )


def clean_file(spark: SparkSession, source: Source | str, out_dir: str) -> SavedTable:
    """Clean one source and save it in its original format as `clean_<name>` under `out_dir`."""
    return clean_files(spark, [source], out_dir)[0]


def require_report_format(output_format: str) -> None:
    """Raise `SourceError` if the format is not supported for report exports."""
    if output_format not in REPORT_FORMATS:
        raise SourceError(
            f"the output format must be one of {REPORT_FORMATS}, not {output_format!r}"
        )


def export_report(
    report_df: DataFrame,
    out_dir: str,
    name: str,
    output_format: str = CSV,
    drop_columns: Sequence[str] = (),
) -> SavedTable:
    """Write a report to `<name>.csv` or `<name>.xlsx`, preserving row order. `drop_columns` excludes key columns."""
    require_report_format(output_format)
    return save(
        report_df.drop(*drop_columns) if drop_columns else report_df,
        f"{out_dir}/{name}.{output_format}",
        output_format,
    )
