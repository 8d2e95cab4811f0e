"""End-to-end job that cleans the sources, joins them in sequence and exports the three sales reports."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.errors import ColumnError, ReportError, PivotTooWideError
from salesloom.functions.names import (
    quoted,
    require_unique_names,
    require_numeric,
    with_sql_columns,
    text_columns,
)
from salesloom.functions.values import as_number
from salesloom.operators import reports
from salesloom.operators.cleaning import strip_headers
from salesloom.operators.derive import (
    MONTH,
    TOTAL,
    YEAR,
    build_date_expression,
    with_month_year,
    with_total,
)
from salesloom.operators.filters import drop_incomplete_rows, filter_without_pushdown
from salesloom.operators.joins import MergeChain, stack
from salesloom.operators.measures import STATS, stats
from salesloom.operators.pivot import collect_pivot_labels
from salesloom.operators.reports import (
    DETAILED_REPORT,
    MONTHLY_REPORT,
    REPORTS,
    SELLERS_REPORT,
    ReportColumns,
)
from salesloom.session import case_sensitive_session, is_case_sensitive
from salesloom.sources.formats import (
    CSV,
    PARQUET,
    SavedTable,
    Source,
    cleaned_file_names,
    detect_format,
    require_report_format,
    validate_paths,
)
from salesloom.sources.receipts import Outputs, run_fingerprint
from salesloom.workspace import run_concurrently, stage, stage_with_split

REJECTS = "rejects"
MEASURES = ("price", "total")

_UNREADABLE = "_unreadable"


@dataclass(frozen=True)
class ReportRun:
    """The saved outputs of a run, keyed by name. `reused` names the outputs reused from an earlier run.

    `merged` is the joined table behind the reports, including `Total`, `Month` and `Year`. The reports
    do not need row-level data, so it is only computed if the caller uses it.
    """

    cleaned: dict[str, SavedTable]
    reports: dict[str, SavedTable]
    rejects: SavedTable
    merged: DataFrame
    reused: frozenset[str]

    @property
    def rejected_rows(self) -> int:
        """The number of rows with an unparseable price or date, counted from `rejects`."""
        return self.rejects.read(self.merged.sparkSession).count()


class _CleanedSource(NamedTuple):
    """A source's cleaned `rows` and the subset (`suspects`) that may have an unparseable price or date."""

    rows: DataFrame
    suspects: DataFrame

    @classmethod
    def unchecked(cls, df: DataFrame) -> _CleanedSource:
        return cls(df, df)


class _PreparedSales(NamedTuple):
    """The join `chain` ready for reporting, its parse error flag columns, its joined rows and the raw invalid rows."""

    chain: MergeChain
    flags: list[str]
    merged: DataFrame
    unreadable: DataFrame


@dataclass(frozen=True)
class ReportJob:
    """Configuration and entry point for a report job.

    `sources` are in join order, and a report column may come from any of them. `keys` has one entry per join.
    If an entry or the whole list is None, the join key is the single column that two consecutive sources share.
    Column names that differ only in case are rejected unless the session or the job is `case_sensitive`.

    By default, the reports sum unit prices and aggregate each month across years. Set `measure="total"`
    to report revenue, and `by_year` to also group by year.

    An unparseable price or date is treated as null, and the source row is copied to `rejects` under
    `out_dir`. With `strict`, the job fails instead. Amount columns must be numeric or empty unless
    `text_amounts` is set to allow strings.
    """

    sources: Sequence[Source | str]
    columns: ReportColumns
    out_dir: str
    keys: Sequence[str | None] | None = None
    output_format: str = CSV
    measure: str = "price"
    by_year: bool = False
    date_format: str | None = None
    text_amounts: bool = False
    strict: bool = False
    match_nulls: bool = True
    save_cleaned: bool = True
    case_sensitive: bool = False

    def run(
        self, spark: SparkSession, only: Sequence[str] = REPORTS, resume: bool = False
    ) -> ReportRun:
        """Write the cleaned sources and the reports named in `only`, overwriting existing outputs.

        With `resume`, each output gets a completion marker, and outputs already completed by a run
        with the same arguments and input files are skipped. The remaining reports are built from
        that run's staged aggregates, if they are still on shared storage.

        Join keys and report columns are validated before anything is written. If the sellers report
        is too wide, the other reports are written before the error is raised.
        """
        spark = case_sensitive_session(spark) if self.case_sensitive else spark
        sources = [Source.of(source) for source in self.sources]
        self._check(spark, sources, only)
        arguments = repr(replace(self, sources=sources))
        paths = [source.path for source in sources]
        outputs = Outputs(
            spark,
            self.out_dir,
            run_fingerprint(spark, arguments, paths) if resume else None,
        )

        cleaned_writers, cleaned_sources = self._clean(outputs, sources)
        chain = self._chain([cleaned.rows for cleaned in cleaned_sources], sources)
        reject_candidates = self._chain(
            [cleaned.suspects for cleaned in cleaned_sources], sources
        )
        report_columns = self.columns.bind(chain.columns)
        period_columns = self._periods(report_columns)
        if not is_case_sensitive(spark):
            chain = _drop_conflicting_columns(chain, report_columns)
            reject_candidates = _drop_conflicting_columns(
                reject_candidates, report_columns
            )
        sales = self._derive(chain, reject_candidates)
        report_names = [
            name
            for name in REPORTS
            if name in only and (period_columns or name != MONTHLY_REPORT)
        ]
        export = partial(self._export, outputs, sales, period_columns, report_names)
        (*saved_reports, rejects), *saved_sources = run_concurrently(
            spark, [export, *cleaned_writers.values()]
        )
        saved = dict(zip(cleaned_writers, saved_sources)), dict(
            zip(report_names, saved_reports)
        )
        return ReportRun(*saved, rejects, sales.merged, frozenset(outputs.reused))

    def _check(
        self, spark: SparkSession, sources: list[Source], only: Sequence[str]
    ) -> None:
        require_report_format(self.output_format)
        if self.measure not in MEASURES:
            raise ReportError(
                f"the measure must be one of {MEASURES}, not {self.measure!r}"
            )
        if not set(only) <= set(REPORTS):
            raise ReportError(f"the reports are {REPORTS}, not {tuple(only)}")
        if self.by_year and self.columns.date is None:
            raise ColumnError("keeping years apart needs a date column")
        require_unique_names(
            spark, [*{self.columns.seller, self.columns.category}, *STATS]
        )

        cleaned_names = cleaned_file_names(sources) if self.save_cleaned else []
        validate_paths(
            spark,
            sources,
            self.out_dir,
            [*cleaned_names, *map(self._file_name, only), REJECTS],
        )

    def _file_name(self, report: str) -> str:
        return f"{report}.{self.output_format}"

    def _chain(
        self, tables: Sequence[DataFrame], sources: Sequence[Source]
    ) -> MergeChain:
        return MergeChain.of(
            tables, self.keys, [source.name for source in sources], self.match_nulls
        )

    def _clean(
        self, outputs: Outputs, sources: list[Source]
    ) -> tuple[dict[str, Callable[[], SavedTable]], list[_CleanedSource]]:
        """Validate join keys and report columns, then return writers keyed by file name and the cleaned sources.

        Text files and workbooks are parsed, cleaned and staged as Parquet once, then reused for all outputs.
        """
        spark = outputs.spark
        file_specs = list(
            zip(
                cleaned_file_names(sources),
                (detect_format(source.path) for source in sources),
            )
        )
        completed = [
            outputs.finished(*file_spec) if self.save_cleaned else None
            for file_spec in file_specs
        ]
        input_tables = run_concurrently(
            spark,
            [
                partial((saved or source).read, spark)
                for saved, source in zip(completed, sources)
            ],
        )
        header_tables = [
            with_sql_columns(df, dict.fromkeys(df.columns, "''"))
            for df in map(strip_headers, input_tables)
        ]
        header_chain = self._chain(header_tables, sources)
        self.columns.bind(header_chain.columns)

        def clean_source(index: int) -> _CleanedSource:
            source = sources[index]
            df = input_tables[index]
            file_spec = file_specs[index]
            if completed[index]:
                return _CleanedSource.unchecked(df)
            if file_spec[1] != PARQUET:
                return self._stage(
                    source.cleaned(df), header_chain.tables[index].columns
                )
            if not self.save_cleaned:
                return _CleanedSource.unchecked(source.cleaned(df))
            return _CleanedSource.unchecked(
                outputs.write(*file_spec, partial(source.cleaned, df)).read(spark)
            )

        def write_cleaned(
            file_spec: tuple[str, str], cleaned: _CleanedSource
        ) -> SavedTable:
            return outputs.write(*file_spec, lambda: cleaned.rows)

        cleaned_sources = run_concurrently(
            spark, [partial(clean_source, index) for index in range(len(sources))]
        )
        cleaned_writers = {
            file_spec[0]: partial(write_cleaned, file_spec, cleaned)
            for file_spec, cleaned in zip(file_specs, cleaned_sources)
            if self.save_cleaned
        }
        return cleaned_writers, cleaned_sources

    def _stage(self, df: DataFrame, merged_names: Sequence[str]) -> _CleanedSource:
        """Stage a cleaned table. `merged_names` are its post-join column names, which the report columns refer to.

        If it has the date column and the format is explicit, unparseable rows are split out during staging,
        which avoids a full scan for rejects. An auto-detected format is not yet known at this point.
        """
        source_names = dict(zip(merged_names, df.columns))
        date_column = source_names.get(self.columns.date)
        if date_column is None or not (
            self.date_format and isinstance(self.date_format, str)
        ):
            return _CleanedSource.unchecked(stage(df))
        measure_columns = [source_names.get(name) for name in self._measured_columns()]
        parse_exprs = {
            name: as_number(quoted(name))
            for name in text_columns(df)
            if name in measure_columns
        }
        parse_exprs[date_column] = build_date_expression(
            df, date_column, self.date_format
        )
        return _CleanedSource(
            *stage_with_split(df, F.expr(_any_unreadable(parse_exprs)))
        )

    def _periods(self, report_columns: Sequence[str]) -> list[str]:
        if self.columns.date is None:
            return [MONTH] if MONTH in report_columns else []
        return [YEAR, MONTH] if self.by_year else [MONTH]

    def _measured_columns(self) -> list[str]:
        columns = self.columns
        if self.measure == "price":
            return [columns.price]
        return [columns.total] if columns.total else [columns.price, columns.quantity]

    def _derive(
        self, chain: MergeChain, reject_candidates: MergeChain
    ) -> _PreparedSales:
        """Parse the amounts and the date, and derive `Total`, `Month` and `Year`, each in its source table.

        Only the tables in `reject_candidates` are scanned for unparseable rows.
        """
        columns = self.columns
        measure_columns = self._measured_columns()
        derived_columns = [
            *([] if columns.total else [TOTAL]),
            *([MONTH, YEAR] if columns.date else []),
        ]
        input_columns = {columns.price, columns.quantity, columns.total, columns.date}
        if {*input_columns, *derived_columns} & {*chain.keys} or input_columns & {
            *derived_columns
        }:
            # Join first, because parsing or deriving would overwrite a join key or another report column.
            chain = reject_candidates = MergeChain((chain.rows(),))

        tables, error_conditions = [], {}
        for index, df in enumerate(chain.tables):
            parse_exprs = self._parsed(df)
            exprs_to_validate = {
                name: expr
                for name, expr in parse_exprs.items()
                if name in (*measure_columns, columns.date)
            }
            if exprs_to_validate:
                error_conditions[index] = _any_unreadable(exprs_to_validate)
                parse_exprs[f"{_UNREADABLE}{index}"] = error_conditions[index]
            tables.append(
                self._extended(with_sql_columns(df, parse_exprs), derived_columns)
            )
        sales = replace(chain, tables=tuple(tables))
        for name in measure_columns:
            require_numeric(tables[chain.holder(name)], [name])

        flag_names = [f"{_UNREADABLE}{index}" for index in error_conditions]
        merged = sales.rows().drop(*flag_names)
        if TOTAL in derived_columns and TOTAL not in merged.columns:
            merged = with_total(merged, columns.price, columns.quantity)
        invalid_rows = stack(
            filter_without_pushdown(reject_candidates.tables[index], condition)
            for index, condition in (error_conditions or {0: "false"}).items()
        )
        return _PreparedSales(sales, flag_names, merged, invalid_rows)

    def _parsed(self, df: DataFrame) -> dict[str, str]:
        """Return SQL expressions that parse the amount and date columns present in `df`."""
        columns = self.columns
        amount_columns = [
            name
            for name in text_columns(df)
            if name in (columns.price, columns.quantity, columns.total)
        ]
        parse_exprs = {
            name: as_number(quoted(name))
            for name in amount_columns
            if self.text_amounts or drop_incomplete_rows(df, [name]).isEmpty()
        }
        if columns.date in df.columns:
            parse_exprs[columns.date] = build_date_expression(
                df, columns.date, self.date_format
            )
        return parse_exprs

    def _extended(self, df: DataFrame, derived_columns: Sequence[str]) -> DataFrame:
        """Add the `derived_columns` that can be computed from `df`, and drop existing columns named like the rest."""
        columns = self.columns
        columns_to_drop = set(derived_columns)
        if TOTAL in derived_columns and {columns.price, columns.quantity} <= set(
            df.columns
        ):
            df = with_total(df, columns.price, columns.quantity)
            columns_to_drop = columns_to_drop - {TOTAL}
        if columns.date in df.columns:
            df = with_month_year(df, columns.date)
            columns_to_drop = columns_to_drop - {MONTH, YEAR}
        return df.drop(*columns_to_drop)

    def _parts(self, chain: MergeChain, group_keys: Sequence[str]) -> DataFrame:
        """Compute partial aggregates per group. No source has `Total` if price and quantity are in different sources."""
        columns = self.columns
        value_column = (
            columns.price if self.measure == "price" else columns.total or TOTAL
        )
        if value_column not in chain.columns:
            return chain.product_parts(group_keys, columns.price, columns.quantity)
        return chain.parts(
            group_keys, stats(quoted(value_column)), measured=chain.holder(value_column)
        )

    def _export(
        self,
        outputs: Outputs,
        sales: _PreparedSales,
        period_columns: list[str],
        report_names: list[str],
    ) -> list[SavedTable]:
        """Write the requested reports and the rejects, which are returned last. Sales are aggregated only once."""
        file_specs = {
            name: (self._file_name(name), self.output_format) for name in report_names
        } | {REJECTS: (REJECTS, CSV)}
        completed = [outputs.finished(*file_spec) for file_spec in file_specs.values()]
        if all(completed):
            return completed

        seller = self.columns.seller
        category = self.columns.category
        partial_aggregates = self._parts(
            sales.chain, [seller, category, *period_columns, *sales.flags]
        )
        aggregates, has_rejects = outputs.staged(
            "cells", partial_aggregates, F.expr(" OR ".join(sales.flags) or "false")
        )
        if has_rejects and self.strict:
            rejects = outputs.write(REJECTS, CSV, lambda: sales.unreadable)
            raise ReportError(
                f"some prices or dates are unreadable; their rows are in {rejects.path}"
            )

        builders = {
            MONTHLY_REPORT: partial(
                reports.monthly_report, aggregates, category, period_columns
            ),
            DETAILED_REPORT: partial(
                reports.detailed_sellers_report, aggregates, seller, category
            ),
            REJECTS: lambda: (
                sales.unreadable if has_rejects else sales.unreadable.limit(0)
            ),
        }

        def write_outputs() -> list[SavedTable]:
            writers = [
                partial(outputs.write, *file_specs[name], builders[name])
                for name in file_specs
                if name in builders
            ]
            return run_concurrently(outputs.spark, writers)

        if SELLERS_REPORT in report_names:
            try:
                categories = collect_pivot_labels(aggregates, seller, category)
            except PivotTooWideError:
                write_outputs()
                raise
            builders[SELLERS_REPORT] = partial(
                reports.sellers_report, aggregates, seller, category, categories
            )
        return write_outputs()


def _any_unreadable(parse_exprs: Mapping[str, str]) -> str:
    """Build a SQL predicate that is true if any column in `parse_exprs` has a non-null value that fails to parse."""
    return " OR ".join(
        f"{quoted(name)} IS NOT NULL AND {expr} IS NULL"
        for name, expr in parse_exprs.items()
    )


def _drop_conflicting_columns(
    chain: MergeChain, report_columns: Sequence[str]
) -> MergeChain:
    """Drop unused columns that collide case-insensitively with derived columns, such as `total` with `Total`."""
    derived_columns = {TOTAL, MONTH, YEAR}
    conflicts = {name for name in chain.columns if name.title() in derived_columns} - {
        *derived_columns,
        *report_columns,
        *chain.keys,
    }
    return (
        replace(chain, tables=tuple(df.drop(*conflicts) for df in chain.tables))
        if conflicts
        else chain
    )
