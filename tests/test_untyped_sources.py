"""Test loading files with no declared schema. All data is synthetic, and some is deliberately malformed."""

import datetime
import re
from collections import defaultdict
from decimal import Decimal

import pytest

from salesloom import Source, left_join
from salesloom.errors import ColumnError, SourceError
from salesloom.functions import dates
from salesloom.functions.text import NULL_MARKERS
from salesloom.operators.derive import parse_dates
from salesloom.plans import loading
from salesloom.sources.delimited import read_csv
from salesloom.sources.tables import SCHEMAS
from tests.by_hand import tidied
from tests.support import assert_same_rows, rows, read_table_rows, write_file

# Spark date format -> (validation regex, equivalent `strptime` format).
DATE_FORMATS = {
    "yyyy-MM-dd": (r"\d{4}-\d\d-\d\d", "%Y-%m-%d"),
    "M/d/yyyy": (r"\d\d?/\d\d?/\d{4}", "%m/%d/%Y"),
    "d/M/yyyy": (r"\d\d?/\d\d?/\d{4}", "%d/%m/%Y"),
    "M/d/yyyy h:mm a": (r"\d\d?/\d\d?/\d{4} \d\d?:\d\d \w\w", "%m/%d/%Y %I:%M %p"),
    "dd-MMM-yy": (r"\d\d-\w{3}-\d\d", "%d-%b-%y"),
    "yyyyMMdd": (r"\d{8}", "%Y%m%d"),
    "yyyy-MM": (r"\d{4}-\d\d", "%Y-%m"),
}


def try_parse_date(date_format, value):
    regex, pattern = DATE_FORMATS[date_format]
    try:
        return (
            datetime.datetime.strptime(value, pattern).date()
            if re.fullmatch(regex, value or "", re.ASCII)
            else None
        )
    except ValueError:
        return None


def test_null_markers_match_expected_list():
    expected = "|#N/A|#N/A N/A|#NA|-1.#IND|-1.#QNAN|-NaN|-nan|1.#IND|1.#QNAN|<NA>|N/A|NA|NULL|NaN|None|n/a|nan|null"
    assert list(NULL_MARKERS) == expected.split("|")


@pytest.mark.parametrize(
    "first, second",
    [
        (",p,q", ",q,p"),
        ("a,a,b", "a,b,a"),
        ("a,b,c", "a,b,c,d"),
        ('"a\nb",p,q', '"a\nb",q,p'),
    ],
)
def test_mismatched_headers_are_rejected_regardless_of_column_names(
    spark, tmp_path, first, second
):
    write_file(tmp_path, "all.csv/1.csv", f"{first}\n0,100,2\n")
    write_file(tmp_path, "all.csv/2.csv", f"{second}\n0,2,100\n")
    with pytest.raises(SourceError, match=r"[12]\.csv have different headers"):
        read_csv(spark, f"{tmp_path}/all.csv")


def test_headers_may_differ_in_quoting_and_whitespace(spark, tmp_path):
    write_file(tmp_path, "all.csv/1.csv", ",a,b\n0,1,2\n")
    write_file(tmp_path, "all.csv/2.csv", '\n"","a", b\n0,3,4\n')
    assert_same_rows(
        read_csv(spark, f"{tmp_path}/all.csv"), [("0", "1", "2"), ("0", "3", "4")]
    )


@pytest.mark.parametrize("encoding, multiline", [("cp1252", None), ("utf-16", True)])
def test_non_utf8_file_raises_error_with_file_name(
    spark, tmp_path, encoding, multiline
):
    write_file(tmp_path, "all.csv/good.csv", "name\nPeña\n")
    write_file(tmp_path, "all.csv/bad.csv", "name\nPeña\nPeía\n".encode(encoding))
    with pytest.raises(SourceError, match=r"bad\.csv is not UTF-8"):
        read_csv(spark, f"{tmp_path}/all.csv", multiline)


@pytest.mark.parametrize(
    "stem, exact", [("940011120621385123", Decimal), ("9" * 45, str)]
)
def test_long_ids_preserve_precision_through_cleaning_and_joining(
    spark, tmp_path, stem, exact
):
    lines_path = write_file(
        tmp_path,
        "lines.csv",
        f"id,n\n{stem}45,1\n{stem}46,1\n{stem}47,1\n0{stem}47.0,1\n",
    )
    owners_path = write_file(tmp_path, "owners.csv", f"id,owner\n{stem}46,Ana\n")
    joined_df = left_join(
        *(Source(path).load_clean(spark) for path in (lines_path, owners_path))
    )
    assert_same_rows(
        joined_df,
        [
            (exact(f"{stem}{suffix}"), 1, "Ana" if suffix == 46 else None)
            for suffix in (45, 46, 47)
        ],
    )


@pytest.mark.parametrize(
    "cells, expected",
    [
        (
            ["1/5/2026 3:45 PM", "1/5/2026 12:05 am"],
            [(2026, 1, 5, 15, 45), (2026, 1, 5, 0, 5)],
        ),
        (
            ["05-Jan-26", "31-DEC-69", "01-may-70"],
            [(2026, 1, 5), (2069, 12, 31), (1970, 5, 1)],
        ),
        (["2026-01"], [(2026, 1, 1)]),
        (["20260105"], [(2026, 1, 5)]),
    ],
)
def test_common_date_formats_are_detected(spark, tmp_path, cells, expected):
    df = Source(write_file(tmp_path, "a.csv", "\n".join(["day", *cells]))).load(spark)
    assert_same_rows(
        parse_dates(df, "day"),
        [(datetime.datetime(*date_parts),) for date_parts in expected],
    )


def test_column_with_no_parseable_dates_is_rejected_unless_all_null(spark):
    df = spark.createDataFrame([("soon",), (None,)], "day string")
    with pytest.raises(ColumnError, match="no known date format"):
        parse_dates(df, "day", strict=False)
    assert rows(parse_dates(df.where("day IS NULL"), "day")) == [(None,)]


@pytest.mark.parametrize("tables", ["small_tables", "awkward_folder", "empty_folder"])
def test_detected_date_formats_and_monthly_stats_match_reference(
    spark, request, tables
):
    folder = request.getfixturevalue(tables)
    expected = []
    assert tuple(DATE_FORMATS) == dates.SYSTEM_FORMATS
    for table, date_columns in loading.DATE_COLUMNS.items():
        values_by_column = dict(
            zip(
                re.findall(r"(\w+) \w+", SCHEMAS[table]),
                zip(*read_table_rows(folder, table)),
            )
        )
        for column in date_columns:
            values, periods = list(
                map(tidied, values_by_column.get(column, ()))
            ), defaultdict(list)
            best_format = max(
                DATE_FORMATS,
                key=lambda fmt: sum(
                    try_parse_date(fmt, value) is not None for value in values
                ),
            )
            for value in values:
                day = try_parse_date(best_format, value)
                periods[
                    (
                        "missing"
                        if value is None
                        else day.isoformat()[:7] if day else "unreadable"
                    )
                ].append(day)
            for period, days in periods.items():
                expected.append(
                    (
                        table,
                        column,
                        period,
                        best_format,
                        len(days),
                        days[0] and min(days),
                        days[0] and max(days),
                    )
                )
    assert_same_rows(loading.detect_date_forms(spark, folder), expected)
