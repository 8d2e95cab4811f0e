"""Read and write the cell values of a single `.xlsx` file (ECMA-376) inside Spark tasks.

A workbook is zipped XML, and Spark has no built-in data source for it. Only values are supported:
no formulas, merged cells or styling.
"""

from __future__ import annotations

import datetime
import posixpath
import re
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import suppress
from typing import IO
from xml.etree import ElementTree
from xml.sax.saxutils import escape

TEXT, NUMBER, BOOLEAN, DATE = "t", "n", "b", "d"
KIND_NAMES = {TEXT: "text", NUMBER: "number", BOOLEAN: "boolean", DATE: "date"}

# Worksheet size limits. The first row is reserved for the header.
MAX_DATA_ROWS = 1_048_575
MAX_COLUMNS = 16_384

# Exceptions that can be raised when reading a corrupt, encrypted or non-XLSX archive.
CORRUPTION_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    TypeError,
    ValueError,
)

# IDs of the built-in number formats that display a date.
_DATE_FORMAT_IDS = {*range(14, 18), 22, *range(27, 32), *range(34, 37), *range(50, 59)}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^]]*]|[\\_*].')
_ESCAPED = re.compile("_x((?![Dd][89A-Fa-f])[0-9A-Fa-f]{4})_")
_NEEDS_ESCAPE = re.compile(
    r"[\x00-\x08\x0b-\x1f\U0000fffe\U0000ffff]|_(?=x[0-9A-Fa-f]{4})"
)

# Parts up to this size are parsed in memory, which is faster than streaming them.
_SMALL_PART_BYTES = 4 << 20
# Sheets up to this size are written without the Zip64 extension, which some spreadsheet programs handle poorly.
_PLAIN_ZIP_BYTES = 256 << 20

Row = tuple[Sequence[str | None], str | None]
"""A row's cell values as strings and, for workbooks, a one-letter type code per cell."""

ElementReader = Callable[[str, str], Iterator[ElementTree.Element]]
"""Yields the elements with a given tag from a named part of a workbook."""


def _namespace(element: ElementTree.Element) -> str:
    """Return the `{namespace}` prefix of the element's tag, which differs between Strict and Transitional OOXML."""
    return element.tag[: element.tag.rfind("}") + 1]


def iter_xml_elements(stream: IO[bytes], tag: str) -> Iterator[ElementTree.Element]:
    """Stream the elements named `tag`, in any namespace, clearing each after use to free memory."""
    for _, element in ElementTree.iterparse(stream):
        if element.tag.rpartition("}")[2] == tag:
            yield element
            element.clear()


def make_element_reader(archive: zipfile.ZipFile) -> ElementReader:
    """Create an element reader for an intact workbook. Missing parts yield no elements."""
    part_sizes = {entry.filename: entry.file_size for entry in archive.infolist()}

    def read_elements(part: str, tag: str) -> Iterator[ElementTree.Element]:
        if part not in part_sizes:
            return
        with archive.open(part) as stream:
            if part_sizes[part] <= _SMALL_PART_BYTES:
                root = ElementTree.fromstring(stream.read())
                yield from root.iter(_namespace(root) + tag)
            else:
                yield from iter_xml_elements(stream, tag)

    return read_elements


def _related_parts(read_elements: ElementReader, source_part: str) -> dict[str, str]:
    """Return the paths of the parts that `source_part` references, keyed by both relationship ID and type."""
    folder, name = posixpath.split(source_part)
    parts = {}
    for rel in read_elements(
        posixpath.join(folder, "_rels", f"{name}.rels"), "Relationship"
    ):
        target = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        parts[rel.attrib["Id"]] = parts[posixpath.basename(rel.attrib["Type"])] = target
    return parts


def _is_date_format(format_code: str) -> bool:
    letters = set(_FORMAT_LITERALS.sub("", format_code).lower())
    return bool(letters & {"d", "y"}) or ("m" in letters and not letters & {"h", "s"})


def _date_styles(read_elements: ElementReader, part: str) -> set[str]:
    style_ids = set()
    for stylesheet in read_elements(part, "styleSheet"):
        is_date_by_id = dict.fromkeys(map(str, _DATE_FORMAT_IDS), True)
        for custom_format in stylesheet.iterfind("{*}numFmts/{*}numFmt"):
            is_date_by_id[custom_format.get("numFmtId")] = _is_date_format(
                custom_format.get("formatCode", "")
            )
        format_ids = [
            style.get("numFmtId") for style in stylesheet.iterfind("{*}cellXfs/{*}xf")
        ]
        style_ids = {
            str(index)
            for index, format_id in enumerate(format_ids)
            if is_date_by_id.get(format_id)
        }
    return style_ids


def _parse_string_item(item: ElementTree.Element) -> str:
    """Concatenate and unescape a string item's text runs, skipping phonetic hints."""
    namespace = _namespace(item)
    text = "".join(
        [
            run.findtext(namespace + "t", "")
            for run in (item, *item.findall(namespace + "r"))
        ]
    )
    return (
        _ESCAPED.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _parse_serial_date(
    serial: str, is_1904_epoch: bool, keep_time: bool
) -> tuple[str, str]:
    days = float(serial) + (1462 if is_1904_epoch else 0)
    # Excel's 1900 date system incorrectly treats 1900 as a leap year.
    epoch = datetime.datetime(1899, 12, 31 if 0 < days < 60 else 30)
    try:
        timestamp = epoch + datetime.timedelta(milliseconds=round(days * 86_400_000))
    except (OverflowError, ValueError):
        return serial, NUMBER
    return (str(timestamp) if keep_time and days % 1 else str(timestamp.date())), DATE


def _column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def first_sheet_cells(
    read_elements: ElementReader, keep_time: bool = False
) -> Iterator[tuple[int, int, str | None, str]]:
    """Yield (row, column, text, kind) for each cell with a value on the first sheet. Indexes are 1-based.

    The text is None if the cell references a shared string that is missing from the workbook.
    """
    workbook = _related_parts(read_elements, "").get(
        "officeDocument", "xl/workbook.xml"
    )
    parts = _related_parts(read_elements, workbook)
    sheet_rel_ids = [
        next(v for k, v in sheet.items() if k.endswith("}id"))
        for sheet in read_elements(workbook, "sheet")
    ]
    is_1904_epoch = any(
        props.get("date1904") in ("1", "true")
        for props in read_elements(workbook, "workbookPr")
    )
    shared_strings = dict(
        enumerate(
            map(
                _parse_string_item,
                read_elements(parts.get("sharedStrings", "xl/sharedStrings.xml"), "si"),
            )
        )
    )
    date_styles = _date_styles(read_elements, parts.get("styles", "xl/styles.xml"))

    def parse_cell(cell: ElementTree.Element) -> tuple[str | None, str] | None:
        namespace = _namespace(cell)
        cell_type = cell.get("t", "n")
        raw_value = cell.findtext(namespace + "v")
        if not raw_value:
            inline_string = cell.find(namespace + "is")
            return (
                None
                if inline_string is None
                else (_parse_string_item(inline_string), TEXT)
            )
        if cell_type == "s":
            return shared_strings.get(int(raw_value)), TEXT
        if cell_type == "b":
            return str(raw_value in ("1", "true")), BOOLEAN
        if cell_type == "d":
            return (raw_value if keep_time else raw_value.partition("T")[0]), DATE
        if cell_type != "n":
            return raw_value, TEXT
        return (
            _parse_serial_date(raw_value, is_1904_epoch, keep_time)
            if cell.get("s", "0") in date_styles
            else (raw_value, NUMBER)
        )

    row_no = 0
    for row in read_elements(parts[sheet_rel_ids[0]], "row"):
        row_no = int(row.get("r", row_no + 1))
        column_no = 0
        for cell in row:
            column_no = _column_number(cell.get("r", "")) or column_no + 1
            if not (0 < row_no <= MAX_DATA_ROWS + 1 and 0 < column_no <= MAX_COLUMNS):
                raise ValueError("cell outside the sheet")
            if parsed := parse_cell(cell):
                yield row_no, column_no, *parsed


_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
_SHEET = "xl/worksheets/sheet1.xml"

# All parts of a single-sheet workbook except the sheet itself. Style 1 is the date format.
_FIXED_PARTS = {
    "[Content_Types].xml": (
        f'<Types xmlns="{_PACKAGE_NS}/content-types">'
        '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
        '<Default Extension="xml" ContentType="application/xml"/>'
        f'<Override PartName="/xl/workbook.xml" ContentType="{_CONTENT_TYPE_PREFIX}.sheet.main+xml"/>'
        f'<Override PartName="/xl/styles.xml" ContentType="{_CONTENT_TYPE_PREFIX}.styles+xml"/>'
        f'<Override PartName="/{_SHEET}" ContentType="{_CONTENT_TYPE_PREFIX}.worksheet+xml"/></Types>'
    ),
    "_rels/.rels": (
        f'<Relationships xmlns="{_PACKAGE_NS}/relationships">'
        f'<Relationship Id="rId1" Type="{_RELATIONSHIPS_NS}/officeDocument" Target="xl/workbook.xml"/></Relationships>'
    ),
    "xl/workbook.xml": (
        f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}">'
        '<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>'
    ),
    "xl/_rels/workbook.xml.rels": (
        f'<Relationships xmlns="{_PACKAGE_NS}/relationships">'
        f'<Relationship Id="rId1" Type="{_RELATIONSHIPS_NS}/worksheet" Target="worksheets/sheet1.xml"/>'
        f'<Relationship Id="rId2" Type="{_RELATIONSHIPS_NS}/styles" Target="styles.xml"/></Relationships>'
    ),
    "xl/styles.xml": (
        f'<styleSheet xmlns="{_MAIN_NS}"><fonts count="1"><font><sz val="11"/><name val="Calibri"/></font></fonts>'
        '<fills count="1"><fill><patternFill patternType="none"/></fill></fills>'
        '<borders count="1"><border/></borders><cellStyleXfs count="1"><xf/></cellStyleXfs>'
        '<cellXfs count="2"><xf/><xf numFmtId="14" applyNumberFormat="1"/></cellXfs>'
        '<cellStyles count="1"><cellStyle name="Normal" xfId="0" builtinId="0"/></cellStyles></styleSheet>'
    ),
}


def _column_letters(number: int) -> str:
    quotient, remainder = divmod(number - 1, 26)
    return (_column_letters(quotient) if quotient else "") + chr(ord("A") + remainder)


def _cell_xml(address: str, text: str, kind: str) -> str:
    """Serialize a cell. Values Excel cannot store as numbers, such as infinity or pre-1900 dates, become text."""
    if kind == NUMBER and text.rstrip(".")[-1:].isdigit():
        return f'<c r="{address}"><v>{text}</v></c>'
    if kind == BOOLEAN:
        return f'<c r="{address}" t="b"><v>{int(text.lower() == "true")}</v></c>'
    if kind == DATE and text >= "1900-03-01":
        with suppress(ValueError):
            serial = (
                datetime.date.fromisoformat(text) - datetime.date(1899, 12, 30)
            ).days
            return f'<c r="{address}" s="1"><v>{serial}</v></c>'
    escaped = _NEEDS_ESCAPE.sub(lambda match: f"_x{ord(match[0]):04X}_", escape(text))
    return f'<c r="{address}" t="inlineStr"><is><t xml:space="preserve">{escaped}</t></is></c>'


def write_sheet(target: IO[bytes], header: Sequence[str], rows: Iterable[Row]) -> int:
    """Stream a single-sheet workbook to `target` and return the data row count. Null cells are omitted."""
    letters = [_column_letters(number) for number in range(1, len(header) + 1)]

    def serialize_row(number: int, cells: Sequence[str | None], kinds: str) -> bytes:
        xml_cells = [
            _cell_xml(f"{col}{number}", c, kind)
            for col, c, kind in zip(letters, cells, kinds)
            if c is not None
        ]
        # A sheet ends at its last cell, so write an empty string to preserve an all-null row.
        content = "".join(xml_cells) or _cell_xml(f"A{number}", "", TEXT)
        return f'<row r="{number}">{content}</row>'.encode()

    buffer = bytearray(
        f'{_DECLARATION}<worksheet xmlns="{_MAIN_NS}"><sheetData>'.encode()
    )
    buffer += serialize_row(1, header, TEXT * len(header))
    row_count = 0
    numbered_rows = enumerate(rows, start=1)
    for row_count, (cells, kinds) in numbered_rows:
        buffer += serialize_row(row_count + 1, cells, kinds)
        if len(buffer) > _PLAIN_ZIP_BYTES:
            break

    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as archive:
        for name, xml in _FIXED_PARTS.items():
            archive.writestr(name, _DECLARATION + xml)
        with archive.open(
            _SHEET, "w", force_zip64=len(buffer) > _PLAIN_ZIP_BYTES
        ) as sheet:
            sheet.write(buffer)
            for row_count, (cells, kinds) in numbered_rows:
                sheet.write(serialize_row(row_count + 1, cells, kinds))
            sheet.write(b"</sheetData></worksheet>")
    return row_count
