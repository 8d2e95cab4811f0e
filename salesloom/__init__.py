"""Clean, merge and report on sales data from multiple sources with Spark."""

import sys

from pyspark import cloudpickle

from salesloom.operators.cleaning import clean, tidy
from salesloom.operators.joins import MergeChain, chained_join, left_join
from salesloom.operators.reports import ReportColumns
from salesloom.report_job import ReportJob, ReportRun
from salesloom.session import build_session
from salesloom.sources.formats import (
    Source,
    clean_file,
    clean_files,
    export_report,
    load_tables,
)

# Pickle the few helpers that run inside tasks by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "MergeChain",
    "ReportColumns",
    "ReportJob",
    "ReportRun",
    "Source",
    "build_session",
    "chained_join",
    "clean",
    "clean_file",
    "clean_files",
    "export_report",
    "left_join",
    "load_tables",
    "tidy",
]
