"""Command-line interface. All options are passed as arguments, so runs can be scheduled and reproduced."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from salesloom.errors import SalesloomError
from salesloom.operators.joins import shared_columns
from salesloom.operators.reports import ReportColumns
from salesloom.plans.directory import discover_jobs
from salesloom.report_job import MEASURES, ReportJob
from salesloom.session import build_session, case_sensitive_session
from salesloom.sources.formats import (
    CSV,
    REPORT_FORMATS,
    Source,
    clean_files,
    load_tables,
    save,
)

AUTO_JOIN_KEY = "-"


def _get_session(args: argparse.Namespace) -> SparkSession:
    spark = build_session(args.master)
    return case_sensitive_session(spark) if args.case_sensitive else spark


def _build_sources(args: argparse.Namespace) -> list[Source]:
    multiline = False if args.single_line else None
    return [
        Source(path, blank_as_null=args.blank_as_null, multiline=multiline)
        for path in args.sources
    ]


def _report(args: argparse.Namespace) -> None:
    job = ReportJob(
        _build_sources(args),
        ReportColumns(
            args.category, args.seller, args.price, args.quantity, args.total, args.date
        ),
        args.out,
        keys=args.keys and [None if key == AUTO_JOIN_KEY else key for key in args.keys],
        output_format=args.format,
        measure=args.measure,
        by_year=args.by_year,
        date_format=args.date_format,
        text_amounts=args.text_amounts,
        strict=args.strict,
        match_nulls=not args.no_null_matches,
    )
    run = job.run(_get_session(args), resume=args.resume)
    for output in run.reports.values():
        print(output.path)
    if rejected_count := run.rejected_rows:
        print(
            f"salesloom: rows with an unreadable price or date: {rejected_count}, in {run.rejects.path}",
            file=sys.stderr,
        )


def _clean(args: argparse.Namespace) -> None:
    for output in clean_files(_get_session(args), _build_sources(args), args.out):
        print(output.path)


def _print_columns(args: argparse.Namespace) -> None:
    tables = load_tables(_get_session(args), _build_sources(args))
    for index, (path, table) in enumerate(zip(args.sources, tables)):
        print(
            f"{path}: " + ", ".join(f"{name} ({dtype})" for name, dtype in table.dtypes)
        )
        if index:
            print(
                "  possible keys: "
                + (", ".join(shared_columns(tables[index - 1], table)) or "none")
            )


def _get_job(name: str) -> Callable[..., DataFrame]:
    job = discover_jobs().get(name)
    if job is None:
        raise SalesloomError(
            f"there is no job named {name!r}; the command `jobs` lists them"
        )
    return job


def _list_jobs(args: argparse.Namespace) -> None:
    if args.job:
        print(inspect.getdoc(_get_job(args.job)))
        return
    for name, job in sorted(discover_jobs().items()):
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _run_job(args: argparse.Namespace) -> None:
    job = _get_job(args.job)
    options = (
        {"out_dir": args.out} if "out_dir" in inspect.signature(job).parameters else {}
    )
    print(
        save(
            job(build_session(args.master), args.data_dir, **options),
            f"{args.out}/{args.job}.parquet",
        ).path
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="salesloom", description="Clean, merge and report on sales data."
    )
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    input_parser = argparse.ArgumentParser(add_help=False)
    input_parser.add_argument(
        "sources",
        nargs="+",
        help=".csv, .xlsx or .parquet files, folders or globs, in merge order",
    )
    input_parser.add_argument(
        "--blank-as-null",
        action="store_true",
        help="treat a cell of spaces as null from the start",
    )
    input_parser.add_argument(
        "--single-line",
        action="store_true",
        help="read each line of a CSV file as one row",
    )
    input_parser.add_argument(
        "--case-sensitive",
        action="store_true",
        help="allow column names that differ only in case",
    )
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument("--out", required=True, help="folder for the outputs")

    def add_command(
        name: str, action, summary: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(action=action)
        return subparser

    report = add_command(
        "report",
        _report,
        "clean and merge the sources and export the three reports",
        input_parser,
        output_parser,
    )
    for role in ("category", "seller", "price", "quantity"):
        report.add_argument(f"--{role}", required=True, help=f"the {role} column")
    report.add_argument(
        "--total", help="an existing total column; default: price times quantity"
    )
    report.add_argument(
        "--date",
        help="the date column; without it the monthly report needs a Month column",
    )
    report.add_argument("--date-format", help="such as d/M/yyyy; default: detected")
    report.add_argument(
        "--keys",
        nargs="+",
        help=f"one key per join; {AUTO_JOIN_KEY} takes the only shared column",
    )
    report.add_argument("--format", choices=REPORT_FORMATS, default=CSV)
    report.add_argument(
        "--measure",
        choices=MEASURES,
        default="price",
        help="add up unit prices or line totals",
    )
    report.add_argument(
        "--by-year",
        action="store_true",
        help="keep the same month of different years apart",
    )
    report.add_argument(
        "--text-amounts",
        action="store_true",
        help="read amounts from text columns where possible",
    )
    report.add_argument(
        "--strict", action="store_true", help="fail on an unreadable price or date"
    )
    report.add_argument(
        "--no-null-matches", action="store_true", help="let a missing key match nothing"
    )
    report.add_argument(
        "--resume",
        action="store_true",
        help="keep the outputs that an earlier --resume run finished",
    )

    add_command(
        "clean",
        _clean,
        "save a cleaned copy of each source",
        input_parser,
        output_parser,
    )
    add_command(
        "columns",
        _print_columns,
        "show each source's columns and possible merge keys",
        input_parser,
    )
    add_command(
        "jobs", _list_jobs, "list the ready-made jobs, or describe one"
    ).add_argument("job", nargs="?")
    run = add_command(
        "run",
        _run_job,
        "run a ready-made job and save its result as Parquet",
        output_parser,
    )
    run.add_argument("job")
    run.add_argument("data_dir", help="the folder that holds the tables")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. On invalid input, print an error message and return exit status 2."""
    args = _build_parser().parse_args(argv)
    try:
        args.action(args)
    except SalesloomError as error:
        print(f"salesloom: {error}", file=sys.stderr)
        return 2
    return 0
