"""One CSV file or workbook as a header and rows of text cells, for use inside tasks."""

from __future__ import annotations

import csv
import io
import zipfile
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from salesloom.sources import xlsx
from salesloom.sources.headers import normalize_headers

OK = "ok"
UNSUPPORTED, BAD_WORKBOOK = "unsupported", "bad_workbook"
BAD_ENCODING, OPEN_QUOTE, EMPTY, LONG_ROW = (
    "bad_encoding",
    "open_quote",
    "empty",
    "long_row",
)

_MAX_FIELD_SIZE = 2**31 - 1

Cells = list[str | None]

# The text and kind of each cell that a sheet stores, by row and column from 1.
Sheet = dict[int, dict[int, tuple[str | None, str]]]


class DecodedFile(NamedTuple):
    """One file: its status and, if that is `ok`, its table. A workbook also has the `sheet` behind its rows."""

    status: str
    columns: list[str] | None = None
    row_count: int | None = None
    rows: Iterator[xlsx.Row] | None = None
    sheet: Sheet | None = None

    def numbered_rows(
        self, with_absent: bool
    ) -> Iterator[tuple[int, Cells, str | None]]:
        """(row number from 1, cells, kinds). A sheet's rows without any cell are built only on request."""
        if with_absent or self.sheet is None:
            return ((number, *row) for number, row in enumerate(self.rows, start=1))
        width = len(self.columns)
        return (
            (number - 1, *_sheet_row(self.sheet, number, width))
            for number in sorted(self.sheet)
            if number > 1
        )


class UnclosedQuoteError(Exception):
    """A quoted field runs to the end of the file. `line_no`, counted from 0, is where its row starts."""

    def __init__(self, line_no: int):
        super().__init__(line_no)
        self.line_no = line_no


def parse_csv_records(lines: Iterable[str]) -> Iterator[list[str]]:
    """The fields of each row. Lines that hold nothing but spaces and tabs are skipped."""
    csv.field_size_limit(_MAX_FIELD_SIZE)
    last_line: str | None = ""

    def remembered() -> Iterator[str]:
        nonlocal last_line
        for last_line in lines:
            yield last_line
        last_line = None

    reader = csv.reader(remembered())
    start = 0
    for fields in reader:
        if last_line is None:
            raise UnclosedQuoteError(start)
        if len(fields) > 1 or last_line.strip(" \t\r\n"):
            yield fields
        start = reader.line_num


def padded(fields: list[str], width: int) -> Cells:
    """A row with null for its empty fields and for those it lacks."""
    return [field or None for field in fields] + [None] * (width - len(fields))


def _decode_csv(data: bytes) -> DecodedFile:
    """Check the file in one pass and stream its rows in another, so that they are never all in memory."""

    def records() -> Iterator[list[str]]:
        return parse_csv_records(
            io.TextIOWrapper(io.BytesIO(data), encoding="utf-8-sig", newline="")
        )

    def rows() -> Iterator[tuple[Cells, None]]:
        body = records()
        width = len(next(body))
        for fields in body:
            yield padded(fields, width), None

    try:
        body = records()
        header = next(body, None)
        row_count = widest = 0
        for row_count, fields in enumerate(body, start=1):
            widest = max(widest, len(fields))
    except UnicodeDecodeError:
        return DecodedFile(BAD_ENCODING)
    except UnclosedQuoteError:
        return DecodedFile(OPEN_QUOTE)
    if header is None:
        return DecodedFile(EMPTY)
    return (
        DecodedFile(LONG_ROW)
        if widest > len(header)
        else DecodedFile(OK, normalize_headers(header), row_count, rows())
    )


def _sheet_row(sheet: Sheet, number: int, width: int) -> tuple[Cells, str]:
    texts, kinds = [None] * width, [" "] * width
    for column_no, (text, kind) in sheet.get(number, {}).items():
        texts[column_no - 1], kinds[column_no - 1] = text, kind
    return texts, "".join(kinds)


def sheet_to_table(cells: Iterable[tuple[int, int, str | None, str]]) -> DecodedFile:
    """A sheet's cells as a table, up to its last used row and column."""
    sheet: Sheet = defaultdict(dict)
    for row_no, column_no, text, kind in cells:
        sheet[row_no][column_no] = text, kind
    if not sheet:
        return DecodedFile(BAD_WORKBOOK)
    height = max(sheet)
    width = max(map(max, sheet.values()))
    rows = (_sheet_row(sheet, number, width) for number in range(2, height + 1))
    return DecodedFile(
        OK, normalize_headers(_sheet_row(sheet, 1, width)[0]), height - 1, rows, sheet
    )


def _decode_workbook(data: bytes, keep_time: bool) -> DecodedFile:
    def intact_cells(archive: zipfile.ZipFile):
        for cell in xlsx.first_sheet_cells(
            xlsx.make_element_reader(archive), keep_time
        ):
            if cell[2] is None:
                raise LookupError("shared string not found")
            yield cell

    try:
        with zipfile.ZipFile(io.BytesIO(data)) as archive:
            return sheet_to_table(intact_cells(archive))
    except xlsx.CORRUPTION_ERRORS:
        return DecodedFile(BAD_WORKBOOK)


def decode_file(name: str, data: bytes, keep_time: bool = False) -> DecodedFile:
    """Decode one file by its ending, in any case. A broken file has a status and no rows."""
    if name.lower().endswith(".csv"):
        return _decode_csv(data)
    if name.lower().endswith(".xlsx"):
        return _decode_workbook(data, keep_time)
    return DecodedFile(UNSUPPORTED)
