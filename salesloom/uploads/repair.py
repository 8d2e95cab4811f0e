"""Recover rows from corrupt files. Cell values are never fabricated, and every heuristic is recorded in `repairs`."""

from __future__ import annotations

import codecs
import io
import struct
import zlib
from collections.abc import Iterator
from contextlib import suppress
from itertools import chain, islice

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from salesloom.sources import decoding, xlsx
from salesloom.sources.file_tables import flat_map_files
from salesloom.sources.headers import normalize_headers

RECOVERY_SCHEMA = (
    "file_id bigint, status string, row_no bigint, columns array<string>, cells array<string>, "
    "extra_cells array<string>, repairs array<string>"
)

# ZIP local file header: signature, compression method, compressed size, file name length and extra field length.
_ZIP_ENTRY = "<4s4xH8xI4xHH"

RecoveredRows = Iterator[tuple[list[str | None], list[str]]]
"""A file's rows, header first, each paired with the repairs applied to it."""


def _decode_with_fallback(data: bytes) -> tuple[str, list[str]]:
    """Decode as UTF-16 if the BOM indicates it, otherwise as UTF-8 with a per-line fallback to Windows-1252."""
    if data.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return data.decode("utf-16", errors="replace"), ["read_as_utf16"]
    lines, repairs = [], []
    for line in data.removeprefix(codecs.BOM_UTF8).splitlines(keepends=True):
        try:
            lines.append(line.decode())
        except UnicodeDecodeError:
            lines.append(line.decode("cp1252", errors="replace"))
            repairs = ["read_as_windows_1252"]
    return "".join(lines), repairs


def _recover_csv(data: bytes) -> RecoveredRows:
    """Parse CSV rows, closing any unterminated quote at the end of its row's first line and resuming from there."""
    text, repairs = _decode_with_fallback(data)
    lines = io.StringIO(text, newline="").readlines()
    start = 0
    while start < len(lines):
        try:
            yield from (
                (fields, repairs)
                for fields in decoding.parse_csv_records(islice(lines, start, None))
            )
            return
        except decoding.UnclosedQuoteError as error:
            start += error.line_no + 1
            repaired_line = lines[start - 1].rstrip("\r\n") + '"'
            yield from (
                (fields, [*repairs, "closed_quote"])
                for fields in decoding.parse_csv_records([repaired_line])
            )


def _recover_zip_entries(data: bytes) -> dict[str, bytes]:
    """Extract ZIP entries by scanning local file headers, since a truncated archive has no central directory."""
    entries, offset = {}, 0
    with suppress(struct.error, zlib.error):
        while (offset := data.find(b"PK\x03\x04", offset)) >= 0:
            _, method, size, name_length, extra_length = struct.unpack_from(
                _ZIP_ENTRY, data, offset
            )
            offset += struct.calcsize(_ZIP_ENTRY)
            name = data[offset : offset + name_length].decode(errors="replace")
            offset += name_length + extra_length
            entries[name] = (
                zlib.decompressobj(-zlib.MAX_WBITS).decompress(data[offset:])
                if method
                else data[offset : offset + size]
            )
            offset += size if offset + size <= len(data) else 0
    return entries


def _recover_workbook(data: bytes) -> RecoveredRows:
    """Yield the complete rows of a corrupt workbook. Cells whose shared string was lost to truncation are null."""
    entries = _recover_zip_entries(data)
    cells = []

    def iter_elements(entry_name: str, tag: str):
        with suppress(*xlsx.CORRUPTION_ERRORS):
            yield from xlsx.iter_xml_elements(io.BytesIO(entries[entry_name]), tag)

    with suppress(*xlsx.CORRUPTION_ERRORS):
        for cell in xlsx.first_sheet_cells(iter_elements):
            cells.append(cell)
    sheet = decoding.sheet_to_table(cells)
    if sheet.status != decoding.OK:
        return
    has_styles = any(
        True
        for name in entries
        if name.endswith("styles.xml")
        for _ in iter_elements(name, "styleSheet")
    )
    repairs = ["read_without_directory", *([] if has_styles else ["date_formats_lost"])]
    incomplete_rows = {row_no for row_no, _, text, _ in cells if text is None}
    for row_no, row in enumerate(
        chain([sheet.columns], (row for row, _ in sheet.rows)), start=1
    ):
        yield row, [*repairs, *(["strings_lost"] if row_no in incomplete_rows else [])]


def _recover_file(file: dict) -> Iterator[dict]:
    status = decoding.decode_file(file["file_name"], file["file_bytes"]).status
    if status in (decoding.OK, decoding.UNSUPPORTED):
        return
    rows = (_recover_workbook if status == decoding.BAD_WORKBOOK else _recover_csv)(
        file["file_bytes"]
    )
    columns = normalize_headers(next(rows, ([], []))[0])
    metadata = {"file_id": file["file_id"], "status": status, "columns": columns}
    num_columns = len(columns)
    row_no = 0
    for row_no, (fields, repairs) in enumerate(rows, start=1):
        extra = fields[num_columns:]
        values = {
            "cells": decoding.padded(fields[:num_columns], num_columns),
            "extra_cells": extra,
        }
        yield {
            **metadata,
            **values,
            "row_no": row_no,
            "repairs": [*repairs, *(["set_extra_cells_aside"] if extra else [])],
        }
    if row_no == 0:
        yield {**metadata, "repairs": ["nothing_to_salvage"]}


def recover_rows(uploads: DataFrame) -> DataFrame:
    """Return the rows that can be recovered from the corrupt files in `uploads`.

    `status` identifies the file's error and `repairs` lists the repairs applied to the row. Fields beyond
    the last header column are kept in `extra_cells`. A corrupt file with no recoverable rows
    appears once, with a null `row_no`.
    """
    files = uploads.select("file_id", "file_name", "file_bytes")
    return flat_map_files(files, _recover_file, StructType.fromDDL(RECOVERY_SCHEMA))
