"""Test reading and writing CSV files and workbooks. All test data is synthetic, and some is deliberately corrupted."""

import datetime
import itertools
import zipfile
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import spark_partition_id

from salesloom import Source, clean_file
from salesloom.errors import SourceError
from salesloom.plans import reporting
from salesloom.sources import xlsx
from salesloom.sources.decoding import decode_file
from salesloom.sources.delimited import read_csv
from salesloom.sources.file_sink import TableFile, write_file_atomically, read_manifest
from salesloom.sources.file_tables import DecodedFiles
from salesloom.sources.formats import save
from salesloom.sources.workbooks import read_workbooks, write_workbooks
from tests.by_hand import ReferenceFile
from tests.support import (
    assert_same_rows,
    exported_records,
    rows,
    session_with,
    write_file,
)
from tests.workbook_samples import raw_workbook, sheet_cells, workbook

BOM = "\N{BYTE ORDER MARK}"
SPECIAL_TOKENS = [
    "",
    "a",
    " ",
    ",",
    '"',
    "\\",
    "\n",
    "\r",
    "#",
    "\x00",
    "<&",
    "_x0041_",
    BOM,
    "\N{WRAPPED PRESENT}",
]
EDGE_CASE_TEXTS = sorted(
    {"".join(tokens) for tokens in itertools.product(SPECIAL_TOKENS, repeat=3)}
    | {"NA", "x" * 50_000}
)
SPARK_ERRORS = (PySparkException, Py4JJavaError)


@pytest.mark.parametrize("file_format", ["csv", "xlsx"])
def test_edge_case_text_round_trips(spark, tmp_path, file_format):
    records = [(cell, cell[::-1]) for cell in EDGE_CASE_TEXTS] + [
        (None, None),
        (None, None),
    ]
    df = spark.createDataFrame(records, "a string, b string")
    saved = save(df, f"{tmp_path}/export.{file_format}", file_format)
    assert_same_rows(saved.read(spark), [(a or None, b or None) for a, b in records])
    if file_format == "csv":
        assert sorted(exported_records(saved.path)[1:]) == sorted(
            [a or "", b or ""] for a, b in records
        )
        assert_same_rows(
            read_csv(spark, saved.path), [(a or None, b or None) for a, b in records]
        )


def test_large_amounts_are_exported_without_scientific_notation(spark, tmp_path):
    amounts = [12345678.5, -2e7, 10000000.123456789, 123456789012345.67, 0.25]
    saved = save(
        spark.createDataFrame(zip(amounts), "amount double"), f"{tmp_path}/a.csv", "csv"
    )
    assert exported_records(saved.path)[1:] == [[repr(amount)] for amount in amounts]


@pytest.mark.parametrize(
    "plain_up_to, version", [(1 << 20, 20), (1000, 45)], ids=["plain", "zip64"]
)
def test_only_large_sheets_use_zip64(tmp_path, monkeypatch, plain_up_to, version):
    monkeypatch.setattr(xlsx, "_PLAIN_ZIP_BYTES", plain_up_to)
    records = [[str(number)] for number in range(100)]
    assert (
        write_file_atomically(
            tmp_path.as_uri(),
            TableFile("a.xlsx", ["n"], [(row, "n") for row in records]),
        )
        == 100
    )
    assert (
        ReferenceFile(0, 0, 0, "a.xlsx", None, (tmp_path / "a.xlsx").read_bytes()).rows
        == records
    )
    with zipfile.ZipFile(tmp_path / "a.xlsx") as archive:
        assert max(entry.extract_version for entry in archive.infolist()) == version


@pytest.mark.parametrize("multiline", [True, False])
def test_csv_dialect(spark, tmp_path, multiline):
    content = (
        BOM
        + ' a ,a,,b\r\n27","say ""hi"", ok",\\,\r\n\r\n \t\r\n1\r\n"x,y,z,w,v"\r\n,,,\r\n'
    )
    df = read_csv(spark, write_file(tmp_path, "a.csv", content), multiline)
    assert df.columns == ["a", "a.1", "Unnamed: 2", "b"]
    padded_rows = [
        (first_cell, None, None, None) for first_cell in ("1", "x,y,z,w,v", None)
    ]
    assert_same_rows(df, [('27"', 'say "hi", ok', "\\", None), *padded_rows])


@pytest.mark.parametrize(
    "content",
    [
        BOM + "a,b\n1,2\n",
        BOM + 'a,b\n"1\n",2\n',
        BOM + '"a",b\r1,2\r3,4',
        "\n  \na,b\n1,2\n",
        "a,b\n1,2\r\n3,4\r5,6\n",
        "a,b\r\n1,2\n3,4\r\n",
        'a\n1\n \n""\n',
        "#a,b\n#1,2\n#a,b\n",
        'a,b\n "x", "y\n',
    ],
)
def test_spark_csv_reader_matches_upload_decoder(spark, tmp_path, content):
    df = read_csv(spark, write_file(tmp_path, "a.csv", content))
    decoded = decode_file("a.csv", content.encode())
    assert df.columns == decoded.columns
    assert_same_rows(df, [cells for cells, _ in decoded.rows])


def test_spark_csv_reader_known_differences_from_upload_decoder(spark, tmp_path):
    def write_and_read(name, content):
        return rows(read_csv(spark, write_file(tmp_path, name, content)))

    assert write_and_read("text_after_quote.csv", 'a,b\n"p" q,2\n') == [('"p" q', "2")]
    assert write_and_read("line_end_in_field.csv", 'a,b\r\n"p\r\nq",2\r\n') == [
        ("p\nq", "2")
    ]
    assert write_and_read("lone_quoted_space.csv", 'a\n" "\n') == []
    with pytest.raises(SPARK_ERRORS):
        write_and_read("tab_before_header.csv", "\t\na,b\n1,2\n")


@pytest.mark.parametrize(
    "field, is_split",
    [('27"', True), ('"a"",b"', True), ('"a\n7,b"', False), ('"""\n"', False)],
)
def test_large_csv_is_split_unless_it_has_multiline_fields(
    spark, tmp_path, field, is_split
):
    content = "n,text\n" + "".join(f"{number},{field}\n" for number in range(500))
    session = session_with(spark, {"spark.sql.files.maxPartitionBytes": "1000"})
    df = read_csv(session, write_file(tmp_path, "a.csv", content))
    assert (df.rdd.getNumPartitions() > 1) == is_split
    assert_same_rows(df, ReferenceFile(0, 0, 0, "a.csv", None, content.encode()).rows)


@pytest.mark.parametrize("line", ["3,4,5", "3,4,", '"3\n",4,5'])
def test_row_with_extra_fields_fails_despite_column_pruning(spark, tmp_path, line):
    with pytest.raises(SPARK_ERRORS, match="more fields than the header"):
        rows(
            read_csv(
                spark, write_file(tmp_path, "a.csv", f"a,b\n1,2\n{line}\n")
            ).select("a")
        )


def test_rejects_folder_with_mismatched_headers(spark, tmp_path):
    for name, header in (("1", ["a", "b"]), ("2", ["b", "a"])):
        write_file(tmp_path, f"all.csv/{name}.csv", ",".join(header) + "\n1,2\n")
        write_file(tmp_path, f"all.xlsx/{name}.xlsx", workbook([header, [1, 2]]))
    with pytest.raises(SourceError, match="different headers"):
        read_csv(spark, f"{tmp_path}/all.csv")
    with pytest.raises(SourceError, match="different headers"):
        read_workbooks(spark, f"{tmp_path}/all.xlsx")


@pytest.mark.parametrize(
    "name, complaint", [("a.csv", "no header"), ("a.xlsx", "not a readable workbook")]
)
def test_rejects_file_without_tabular_data(spark, tmp_path, name, complaint):
    with pytest.raises(SourceError, match=complaint):
        Source(write_file(tmp_path, name, "\n")).load(spark)


def test_clean_file_deduplicates_typed_values_and_infers_types_after_stripping(
    spark, tmp_path
):
    path = write_file(tmp_path, "in/A.CSV", "n,late\n1.0,2\n1.00,2\n3, NA\n")
    cleaned = clean_file(spark, path, f"{tmp_path}/out")
    assert cleaned.path == f"{tmp_path}/out/clean_A.CSV"
    assert_same_rows(cleaned.read(spark), [(1.0, 2), (3.0, None)])


@pytest.mark.parametrize("file_format", ["csv", "xlsx", "parquet"])
def test_save_overwrites_only_previous_exports(spark, tmp_path, file_format):
    path = f"{tmp_path}/export.{file_format}"
    save(spark.range(20), path, file_format)
    save(spark.range(0), path, file_format)
    overwritten_df = Source(path).load(spark)
    assert (overwritten_df.columns, rows(overwritten_df)) == (["id"], [])

    unrelated_file = write_file(tmp_path, "letters/precious.txt", "keep me")
    for target in (unrelated_file, f"{tmp_path}/letters"):
        with pytest.raises(SourceError, match="not an earlier output"):
            save(spark.range(1), target, file_format)
    assert Path(unrelated_file).read_text() == "keep me"


@pytest.mark.parametrize("padding", [0, 5 << 20], ids=["parsed whole", "streamed"])
def test_decodes_all_workbook_cell_types(padding):
    shared_strings = '<si><r><t xml:space="preserve">rich </t></r><r><t>text_x000D_</t></r><rPh><t>hint</t></rPh></si>'
    cells = [
        ('<c t="s"><v>0</v></c>', "rich text\r"),
        ('<c t="inlineStr"><is><t>inline</t></is></c>', "inline"),
        ('<c t="b"><v>0</v></c>', "False"),
        ('<c s="1"><v>45351</v></c>', "2024-02-29"),
        ('<c s="2"><v>59.75</v></c>', "1900-02-28"),
        ('<c s="3"><v>1.50</v></c>', "1.50"),
        ('<c t="str"><f>A1</f><v>computed</v></c>', "computed"),
        ('<c s="1"/>', None),
        ('<c t="e"><v>#N/A</v></c>', "#N/A"),
    ]
    sheet = f'<row r="3">{"".join(xml for xml, _ in cells)}</row>'
    decoded = decode_file(
        "a.XLSX", raw_workbook(sheet + " " * padding, shared_strings + " " * padding)
    )
    assert (decoded.columns[:2], decoded.row_count) == (["Unnamed: 0", "Unnamed: 1"], 2)
    assert list(decoded.rows) == [
        ([None] * 9, " " * 9),
        ([cell for _, cell in cells], "ttbddnt t"),
    ]


def test_workbook_dates_in_1904_system_preserve_time(spark, tmp_path):
    content = raw_workbook(
        '<row r="2"><c s="2"><v>1.5</v></c></row>',
        settings='<workbookPr date1904="1"/>',
    )
    assert rows(read_workbooks(spark, write_file(tmp_path, "a.xlsx", content))) == [
        ("1904-01-02 12:00:00",)
    ]


def test_write_workbooks_preserves_cell_types(spark, tmp_path):
    row = (
        1,
        2.5,
        float("inf"),
        True,
        datetime.date(2024, 2, 29),
        datetime.date(1800, 1, 1),
        "007",
    )
    write_workbooks(
        spark.createDataFrame([row], list("abcdefg")), str(tmp_path / "out")
    )
    (path,) = (tmp_path / "out").glob("*.xlsx")
    assert [
        cell
        for (row_no, _), cell in sheet_cells(path.read_bytes()).items()
        if row_no == 2
    ] == [
        ("number", "1"),
        ("number", "2.5"),
        ("text", "Infinity"),
        ("boolean", "True"),
        ("date", "2024-02-29"),
        ("text", "1800-01-01"),
        ("text", "007"),
    ]


def test_corrupt_export_raises_instead_of_returning_partial_data(spark, tmp_path):
    saved = save(spark.range(20), f"{tmp_path}/export.xlsx", "xlsx")
    next(Path(saved.path).glob("*.xlsx")).write_bytes(b"damaged on purpose")
    with pytest.raises(SPARK_ERRORS, match="not a readable workbook"):
        rows(saved.read(spark))


def test_large_file_is_distributed_across_partitions(as_if_large):
    content = "\n".join(map(str, range(50_001))).encode()
    files_df = as_if_large.createDataFrame(
        [(1, "a.csv", content)], "file_id long, file_name string, file_bytes binary"
    )
    correctly_numbered_df = DecodedFiles.open(files_df).rows.where(
        "cells[0] = string(row_no)"
    )
    partition_sizes = [
        size
        for _, size in rows(
            correctly_numbered_df.withColumn("task", spark_partition_id())
            .groupBy("task")
            .count()
        )
    ]
    assert sum(partition_sizes) == 50_000 and max(partition_sizes) < 10_000


def test_failed_write_leaves_no_workbook_and_retries_are_idempotent(tmp_path):
    def generate_failing_rows():
        yield ["1"], "n"
        raise OSError("executor lost")

    with pytest.raises(OSError):
        write_file_atomically(
            tmp_path.as_uri(), TableFile("a.xlsx", ["n"], generate_failing_rows())
        )
    assert not list(tmp_path.rglob("*.xlsx"))
    for _ in range(2):
        write_file_atomically(
            tmp_path.as_uri(), TableFile("a.xlsx", ["n"], [(["1"], "n")])
        )
    assert [path.name for path in tmp_path.rglob("*.xlsx")] == ["a.xlsx"]


def test_region_workbooks_split_at_row_limit_and_match_manifest(
    spark, small_tables, tmp_path
):
    unsplit_summary = rows(
        reporting.export_region_workbooks(spark, small_tables, str(tmp_path))
    )
    split_summary = rows(
        reporting.export_region_workbooks(
            spark, small_tables, str(tmp_path), max_rows=4
        )
    )
    assert_same_rows(
        [row[:-1] for row in split_summary], [row[:-1] for row in unsplit_summary]
    )

    workbooks = {
        str(path): ReferenceFile(0, 0, 0, path.name, None, path.read_bytes())
        for path in tmp_path.rglob("*.xlsx")
    }
    assert (
        len(workbooks) == sum(row[-1] for row in split_summary) > len(unsplit_summary)
    )
    assert all(
        len(wb.rows) <= 4 and len(set(wb.column("region_name"))) == 1
        for wb in workbooks.values()
    )
    manifest = read_manifest(spark, f"{tmp_path}/region_workbooks")
    assert_same_rows(manifest, [(path, len(wb.rows)) for path, wb in workbooks.items()])
