"""Test cell-level rules and table cleaning against pure-Python references. All test data is synthetic."""

import datetime
import itertools
import sys
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from salesloom.errors import ColumnError
from salesloom.functions import dates, text, values
from salesloom.operators import cleaning, derive, inference
from salesloom.plans import steps
from tests import by_hand
from tests.support import assert_same_rows, rows, session_with, read_table_rows

NUMBER_LIKE = [
    *map(
        "".join,
        itertools.product(["", "1", "0", ".", "e", "-", "+", " ", "d"], repeat=4),
    ),
    *(
        "9223372036854775807",
        "9223372036854775808",
        "-9223372036854775808",
        "1e400",
        "12,50",
        "0x1F",
        "Infinity",
    ),
    *("\t7\r", "\v7\f", "\x1f7", "7\xa0", "7\n\n", "\N{ARABIC-INDIC DIGIT ONE}", None),
]


def make_text_df(spark, cells):
    return spark.createDataFrame([(cell,) for cell in cells], "cell string")


def test_whitespace_constant_matches_str_isspace():
    assert set(text.WHITESPACE) == set(
        filter(str.isspace, map(chr, range(sys.maxunicode + 1)))
    )


def test_strip_text_removes_only_surrounding_whitespace(spark):
    chars = [
        *map(chr, range(256)),
        *text.WHITESPACE,
        "\N{ZERO WIDTH SPACE}",
        "\N{WRAPPED PRESENT}",
    ]
    cells = [
        template.format(char)
        for char in chars
        for template in ("{0}", "{0}a b", "a{0}b{0}", "{0} é{0}")
    ]
    assert_same_rows(
        cleaning.strip_text(make_text_df(spark, cells)),
        [(cell.strip(),) for cell in cells],
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_numeric_parsing_matches_reference(spark, ansi):
    df = make_text_df(
        session_with(spark, {"spark.sql.ansi.enabled": ansi}), NUMBER_LIKE
    )
    result_df = df.selectExpr(
        "cell", values.as_integer("cell"), values.as_number("cell")
    )
    assert_same_rows(
        result_df,
        [(cell, by_hand.integer(cell), by_hand.number(cell)) for cell in NUMBER_LIKE],
    )


def test_date_parsing_requires_valid_date_and_exact_format(spark):
    years = ["0000", "0001", "1582", "1900", "2000", "23", "12023"]
    parts = ["0", "2", "02", "10", "13", "29", "31"]
    cells = [
        *map("-".join, itertools.product(years, parts, parts)),
        "2023-01-05\n",
        "2023-01-05T00",
        "2023",
        None,
    ]
    valid_date = "2023-11-15"
    for i, j in itertools.combinations(range(len(valid_date)), 2):
        for a, b in itertools.product("1-+ T\té", repeat=2):
            cells.append(
                valid_date[:i] + a + valid_date[i + 1 : j] + b + valid_date[j + 1 :]
            )
    result_df = make_text_df(spark, cells).selectExpr(
        "cell", dates.as_numeric_date("cell")
    )
    assert_same_rows(result_df, [(cell, by_hand.day(cell)) for cell in cells])


def test_normalize_text_matches_reference(spark):
    cells = [
        "Ána \t PAZ",
        "A\N{COMBINING ACUTE ACCENT}na\xa0Paz",
        "İSTANBUL",
        "ΟΔΟΣ",
        "Straße",
        "Ø",
        "",
    ]
    result_df = make_text_df(spark, [*cells, None]).select(
        "cell", text.normalize_text("cell")
    )
    assert_same_rows(
        result_df, [*((cell, by_hand.folded(cell)) for cell in cells), (None, None)]
    )


CELLS = st.sampled_from([None, "", " ", "NA", " NA", "a", "a ", "\ta", "A"])
AMOUNTS = st.sampled_from([None, float("nan"), 0.0, -0.0, 1.5])


@settings(max_examples=15, deadline=None, derandomize=True)
@given(table=st.lists(st.tuples(CELLS, CELLS, AMOUNTS), max_size=60))
def test_clean_matches_reference_and_removes_duplicates(spark, table):
    df = spark.createDataFrame(table * 2, "a string, b string, amount double")
    assert_same_rows(cleaning.clean(df), by_hand.cleaned(table))


def test_blank_differs_from_null_unless_blank_as_null_is_set(spark):
    df = spark.createDataFrame(
        [("a", None), ("a", " "), (None, None), (" ", " ")], "x string, y string"
    )
    assert_same_rows(cleaning.clean(df), [("a", None), ("a", None), (None, None)])
    assert_same_rows(cleaning.clean(df, blank_as_null=True), [("a", None)])


def test_column_names_are_stripped_and_must_be_unique(spark):
    df = spark.createDataFrame([(" x", "y")], [" a.b\xa0", "c`d "])
    assert cleaning.clean(df).first().asDict() == {"a.b": "x", "c`d": "y"}
    with pytest.raises(ColumnError, match="clash"):
        cleaning.clean(df.toDF("a", " a"))
    with pytest.raises(ColumnError, match="only in case"):
        cleaning.clean(df.toDF("id", "ID"))


def test_infers_narrowest_type_that_fits_all_values(spark):
    columns = {
        "a": ["007", "NA"],
        "b": ["1", "1.5"],
        "c": ["1d", "2"],
        "d": ["TRUE", "false"],
        "e": ["y", "n"],
    }
    df = spark.createDataFrame(list(zip(*columns.values())), list(columns))
    typed_df = inference.infer_types(df)
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "bigint",
        "double",
        "string",
        "boolean",
        "string",
    ]
    assert_same_rows(
        typed_df, [(7, 1.0, "1d", True, "y"), (None, 1.5, "2", False, "n")]
    )


def test_infers_shop_export_types(spark, awkward_folder):
    parsers = {
        "integer": int,
        "float": float,
        "boolean": lambda cell: cell.lower() == "true",
        "text": str,
    }
    columns = [
        list(map(by_hand.tidied, column))
        for column in zip(*read_table_rows(awkward_folder, "shop_exports"))
    ]
    column_parsers = [
        Decimal if "9" * 20 in column else parsers[by_hand.infer_type(column)]
        for column in columns
    ]
    typed_columns = [
        [cell and parse(cell) for cell in column]
        for parse, column in zip(column_parsers, columns)
    ]
    assert_same_rows(steps.infer_types(spark, awkward_folder), zip(*typed_columns))


def test_declared_schema_is_enforced(spark):
    schema = StructType.fromDDL("cell double")
    valid_df = inference.enforce_schema(
        make_text_df(spark, ["1.5 ", "NaN", None, "-Infinity"]), schema
    )
    assert_same_rows(valid_df, [(1.5,), (None,), (None,), (float("-inf"),)])
    with pytest.raises(PySparkException, match="cannot hold the value 7d"):
        rows(inference.enforce_schema(make_text_df(spark, ["7d"]), schema))
    with pytest.raises(ColumnError, match="absent"):
        inference.flag_bad_cells(
            make_text_df(spark, []), StructType.fromDDL("absent int")
        )


@pytest.mark.parametrize(
    "cells, expected",
    [
        (["2026-01-05", "2026-1-6 10:30"], [(2026, 1, 5), (2026, 1, 6, 10, 30)]),
        (["1/5/2026", "2/3/2026"], [(2026, 1, 5), (2026, 2, 3)]),
        (["1/5/2026", "25/3/2026"], [(2026, 5, 1), (2026, 3, 25)]),
        (["31.12.2025"], [(2025, 12, 31)]),
        (
            ["2026-01-31T23:30:00-03:00", "2026-02-01T00:10:00Z"],
            [(2026, 1, 31, 23, 30), (2026, 2, 1, 0, 10)],
        ),
        (["May 5, 2026", "June 12, 2026"], [(2026, 5, 5), (2026, 6, 12)]),
        (["13/2/26"], [(2026, 2, 13)]),
    ],
)
def test_parse_dates_detects_format(spark, cells, expected):
    result_df = derive.parse_dates(make_text_df(spark, [*cells, None]), "cell")
    assert_same_rows(
        result_df, [*((datetime.datetime(*parts),) for parts in expected), (None,)]
    )


def test_parse_dates_accepts_custom_spark_pattern(spark):
    result_df = derive.parse_dates(
        make_text_df(spark, ["5 Jan 2026 at 09"]), "cell", "d MMM yyyy 'at' HH"
    )
    assert rows(result_df) == [(datetime.datetime(2026, 1, 5, 9),)]


def test_invalid_date_raises_or_is_flagged(spark):
    df = make_text_df(spark, ["2023-02-29", None])
    with pytest.raises(PySparkException, match="unreadable date: 2023-02-29"):
        rows(derive.parse_dates(df, "cell", dates.ISO_FORMAT))
    flagged_df = derive.parse_dates(
        df, "cell", dates.ISO_FORMAT, strict=False, flag="bad"
    )
    assert_same_rows(flagged_df, [(None, True), (None, False)])


def test_derived_columns_overwrite_existing_columns_and_validate_types(spark):
    df = spark.createDataFrame(
        [(2.5, 4, "old", datetime.date(2024, 3, 9))], ["p", "q", "Total", "day"]
    )
    derived_df = derive.with_month_year(derive.with_total(df, "p", "q"), "day")
    assert rows(derived_df.drop("day")) == [(2.5, 4, 10, 3, 2024)]
    with pytest.raises(ColumnError, match="must be numeric"):
        derive.with_total(df, "Total", "q")
    with pytest.raises(ColumnError, match="dates or text"):
        derive.parse_dates(df, "q")
    with pytest.raises(ColumnError, match="only in case"):
        derive.with_total(df.withColumnRenamed("Total", "total"), "p", "q")
