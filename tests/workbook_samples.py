"""XLSX builders that mimic spreadsheet application output, and a reference reader independent of the library."""

import datetime
import io
import re
import zipfile
from xml.dom import minidom
from xml.sax.saxutils import escape

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

# Styles: 1 = built-in date, 2 = custom date, 3 = number with date format characters in a quoted literal, 4 = time.
STYLES = (
    '<numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy\\ hh:mm"/>'
    '<numFmt numFmtId="165" formatCode="[Red]0.00&quot; days&quot;"/></numFmts>'
    '<cellStyleXfs><xf numFmtId="14"/></cellStyleXfs><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/>'
    '<xf numFmtId="164"/><xf numFmtId="165"/><xf numFmtId="20"/></cellXfs>'
)


def raw_workbook(rows_xml, strings_xml="", settings=""):
    """Build XLSX bytes from XML fragments. The first tab is stored second in the archive, after a dummy sheet."""
    relationships = [
        ("worksheet", "worksheets/sheet1.xml"),
        ("worksheet", "/xl/worksheets/sheet2.xml"),
    ]
    relationships += [("sharedStrings", "sharedStrings.xml"), ("styles", "styles.xml")]
    relationships_xml = "".join(
        f'<Relationship Id="r{index}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for index, (rel_type, target) in enumerate(relationships)
    )
    dummy_xml = "<row><c><v>1</v></c></row>"
    sheets_xml = '<sheet name="Data" sheetId="9" r:id="r1"/><sheet name="Notes" sheetId="1" r:id="r0"/>'
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{MAIN_NS}" xmlns:r="{RELATIONSHIPS_NS}">{settings}<sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{PACKAGE_NS}">{relationships_xml}</Relationships>',
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{MAIN_NS}"><sheetData>{dummy_xml}</sheetData></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{MAIN_NS}"><sheetData>{rows_xml}</sheetData></worksheet>',
        "xl/sharedStrings.xml": f'<sst xmlns="{MAIN_NS}">{strings_xml}</sst>',
        "xl/styles.xml": f'<styleSheet xmlns="{MAIN_NS}">{STYLES}</styleSheet>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def workbook(table):
    """Build XLSX bytes from rows of Python values, storing text as shared strings and omitting None cells."""
    shared_strings, rows = [], []
    for row_num, row in enumerate(table, start=1):
        cells = []
        for letter, value in zip("ABCDEFGHIJKLMNOPQRSTUVWXYZ", row):
            if isinstance(value, str):
                shared_strings.append(
                    f'<si><t xml:space="preserve">{escape(value)}</t></si>'
                )
                cells.append(
                    f'<c r="{letter}{row_num}" t="s"><v>{len(shared_strings) - 1}</v></c>'
                )
            elif isinstance(value, bool):
                cells.append(f'<c r="{letter}{row_num}" t="b"><v>{int(value)}</v></c>')
            elif isinstance(value, datetime.date):
                cells.append(
                    f'<c r="{letter}{row_num}" s="1"><v>{(value - datetime.date(1899, 12, 30)).days}</v></c>'
                )
            elif value is not None:
                cells.append(f'<c r="{letter}{row_num}"><v>{value}</v></c>')
        rows.append(f'<row r="{row_num}">{"".join(cells)}</row>')
    return raw_workbook("".join(rows), "".join(shared_strings))


def sheet_cells(workbook_bytes):
    """Read a simple workbook's first sheet as {(row, column): (type, text)}. Assumes style 1 is the date style."""
    archive = zipfile.ZipFile(io.BytesIO(workbook_bytes))

    def find_elements(part, tag):
        return (
            minidom.parseString(archive.read(part)).getElementsByTagName(tag)
            if part in archive.namelist()
            else []
        )

    def get_text(node, tag):
        raw_text = "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )
        return re.sub(
            "_x([0-9A-F]{4})_", lambda match: chr(int(match[1], 16)), raw_text
        )

    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    sheet_path = "xl/" + targets[
        find_elements("xl/workbook.xml", "sheet")[0].getAttribute("r:id")
    ].removeprefix("/xl/")
    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    cells = {}
    for cell in find_elements(sheet_path, "c"):
        letters, digits = re.fullmatch(
            "([A-Z]+)([0-9]+)", cell.getAttribute("r")
        ).groups()
        position = int(digits), sum(
            (ord(letter) - 64) * 26**power
            for power, letter in enumerate(reversed(letters))
        )
        cell_type = cell.getAttribute("t")
        raw_value = get_text(cell, "v")
        if cell_type in ("s", "inlineStr"):
            cells[position] = "text", (
                shared_strings[int(raw_value)]
                if cell_type == "s"
                else get_text(cell, "t")
            )
        elif cell_type == "b":
            cells[position] = "boolean", str(raw_value == "1")
        elif cell.getAttribute("s") == "1":
            cells[position] = "date", str(
                datetime.date(1899, 12, 30) + datetime.timedelta(int(float(raw_value)))
            )
        else:
            cells[position] = "number", raw_value
    return cells
