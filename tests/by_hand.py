"""The upload rules in plain Python, one file and one set at a time, to check the distributed jobs against."""

import datetime
import re
import unicodedata
import zipfile
from collections import defaultdict
from dataclasses import dataclass
from decimal import Decimal

from salesloom.functions.text import NULL_MARKERS
from tests.workbook_samples import sheet_cells


def is_number(text):
    return (
        re.fullmatch(
            r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?",
            text.strip(" \t\n\v\f\r"),
        )
        is not None
    )


def integer(text):
    whole = text is not None and re.fullmatch("[+-]?[0-9]+", text.strip(" \t\n\v\f\r"))
    return int(text) if whole and -(2**63) <= int(text) < 2**63 else None


def number(text):
    return float(text) if text is not None and is_number(text) else None


def day(text):
    try:
        return (
            datetime.date.fromisoformat(text)
            if re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", text or "")
            else None
        )
    except ValueError:
        return None


def unmarked(text):
    return None if text in NULL_MARKERS else text


def tidied(text):
    return None if text is None else unmarked(text.strip())


def folded(text):
    bare = "".join(
        c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c) != "Mn"
    )
    return re.sub(r"\s+", " ", bare.lower())


def cleaned(table):
    """The five cleaning steps on rows of Python values."""

    def each_text(rule, row):
        return tuple(
            rule(cell) if isinstance(cell, str) else None if cell != cell else cell
            for cell in row
        )

    stripped = [each_text(str.strip, each_text(unmarked, row)) for row in table]
    return [
        each_text(unmarked, row)
        for row in dict.fromkeys(stripped)
        if any(cell is not None for cell in row)
    ]


def left_joined(left, key_place, lookup):
    """Rows left-joined to a lookup whose key comes first. None matches None."""
    partners = defaultdict(list)
    for key, *others in lookup:
        partners[key].append(others)
    unmatched = [[None] * (len(lookup[0]) - 1)]
    return [
        (*row, *partner)
        for row in left
        for partner in partners.get(row[key_place], unmatched)
    ]


def edit_distance(a, b):
    above = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        row = [i]
        for j, y in enumerate(b, start=1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
        above = row
    return above[-1]


def infer_type(cells):
    values = [cell for cell in cells if unmarked(cell) is not None]
    if not values:
        return "empty"
    if all(integer(value) is not None for value in values):
        return "integer"
    if all(map(is_number, values)):
        return "float"
    return (
        "boolean"
        if all(value.lower() in ("true", "false") for value in values)
        else "text"
    )


def split_csv(text):
    """Rows of fields, character by character; None if a quote stays open."""
    records, at = [], 0
    while at < len(text):
        start, fields = at, []
        while True:
            field = ""
            if text.startswith('"', at):
                while text.startswith('"', at):
                    closing = text.find('"', at + 1)
                    if closing < 0:
                        return None
                    field += text[at + 1 : closing] + (
                        '"' if text.startswith('""', closing) else ""
                    )
                    at = closing + 1
            while at < len(text) and text[at] not in ",\r\n":
                field, at = field + text[at], at + 1
            fields.append(field)
            if not text.startswith(",", at):
                break
            at += 1
        if text[start:at].strip(" \t"):
            records.append(fields)
        at += 1
    return records


def _read(name, data):
    if name.lower().endswith(".xlsx"):
        try:
            cells = sheet_cells(data)
        except zipfile.BadZipFile:
            cells = {}
        if not cells:
            return "bad_workbook", None
        height, width = (max(axis) for axis in zip(*cells))
        return "ok", [
            [cells.get((r + 1, c + 1), (None, None))[1] for c in range(width)]
            for r in range(height)
        ]
    if not name.lower().endswith(".csv"):
        return "unsupported", None
    try:
        records = split_csv(data.decode("utf-8-sig"))
    except UnicodeDecodeError:
        return "bad_encoding", None
    if not records:
        return "open_quote" if records is None else "empty", None
    width = len(records[0])
    if max(map(len, records)) > width:
        return "long_row", None
    return "ok", [
        [field or None for field in record] + [None] * (width - len(record))
        for record in records
    ]


@dataclass
class ReferenceFile:
    file_id: int
    set_id: int
    file_no: int
    name: str
    merge_key: str | None
    data: bytes

    def __post_init__(self):
        self.status, table = _read(self.name, self.data)
        self.readable = self.status == "ok"
        headers = [
            (cell or "").strip() or f"Unnamed: {place}"
            for place, cell in enumerate(table[0] if table else [])
        ]
        repeats = [
            headers[:place].count(header) for place, header in enumerate(headers)
        ]
        self.columns = [
            f"{header}.{repeat}" if repeat else header
            for header, repeat in zip(headers, repeats)
        ]
        self.rows = table[1:] if table else []
        self.filled = [
            row for row in self.rows if any(unmarked(cell) is not None for cell in row)
        ]
        self.cleaned = self._cleaned()

    def column(self, name):
        return [row[self.columns.index(name)] for row in self.rows]

    def _cleaned(self):
        by_value = {"integer": Decimal, "float": Decimal, "boolean": str.lower}
        readers = [
            by_value.get(infer_type(self.column(name)), str) for name in self.columns
        ]
        firsts = {}
        for row in self.filled:
            key = tuple(
                None if unmarked(cell) is None else read(cell.strip())
                for read, cell in zip(readers, row)
            )
            firsts.setdefault(key, [tidied(cell) for cell in row])
        return list(firsts.values())


def group_by_set(files):
    sets = defaultdict(list)
    for file in sorted(files, key=lambda file: (file.file_no, file.file_id)):
        sets[file.set_id].append(file)
    return sets


def resolve_join_key(earlier, later):
    """(shared names, status, key) of two consecutive files."""
    if not (earlier.readable and later.readable):
        return None, "unreadable", None
    shared = [name for name in earlier.columns if name in later.columns]
    if not shared:
        return shared, "no_shared_column", None
    if later.merge_key is not None:
        return (
            (shared, "chosen", later.merge_key)
            if later.merge_key in shared
            else (shared, "wrong_key", None)
        )
    return (
        (shared, "detected", shared[0])
        if len(shared) == 1
        else (shared, "ambiguous", None)
    )


def merge(files):
    """(columns, rows) of a set of readable files, or None if it does not merge."""
    columns, rows = files[0].columns, files[0].cleaned
    for earlier, later in zip(files, files[1:]):
        key = resolve_join_key(earlier, later)[2]
        if key not in columns:
            return None
        left, right, partners = (
            columns.index(key),
            later.columns.index(key),
            defaultdict(list),
        )
        for row in later.cleaned:
            partners[row[right]].append(row[:right] + row[right + 1 :])
        added = [name for name in later.columns if name != key]
        rows = [
            row + partner
            for row in rows
            for partner in partners.get(row[left], [[None] * len(added)])
        ]
        suffixed = [name + "_y" * (name in columns) for name in added]
        columns = [name + "_x" * (name in added) for name in columns] + suffixed
        if len(set(columns)) < len(columns):
            return None
    return columns, rows


def missing_roles(columns):
    present = {*columns, *(["Price"] if "Price_x" in columns else [])}
    return [
        role
        for role in ("Category", "SellerName", "Price", "Quantity")
        if role not in present
    ]


def compute_reports(sales):
    """Rows of (report, key1, key2, sum, count, max) from (seller, category, month, price)."""
    groups = defaultdict(list)
    for seller, category, month, price in sales:
        prices = [] if price is None else [price]
        if category is not None and month is not None:
            groups["monthly", category, str(month)] += prices
        if category is not None and seller is not None:
            groups["detailed", seller, category] += prices
    figures = [
        (*key, float(sum(prices)), len(prices), max(prices, default=None))
        for key, prices in groups.items()
    ]
    cells = {key[1:]: prices for key, prices in groups.items() if key[0] == "detailed"}
    covered = defaultdict(list)
    for (seller, category), prices in cells.items():
        for key in (
            (seller, category),
            (seller, "All"),
            ("All", category),
            ("All", "All"),
        ):
            covered[key] += prices
    for seller in {seller for seller, _ in covered}:
        for category in {category for _, category in covered}:
            prices = covered.get((seller, category), [])
            unpriced = category == "All" and seller != "All" and not prices
            figures.append(
                (
                    "sellers",
                    seller,
                    category,
                    None if unpriced else float(sum(prices)),
                    None,
                    None,
                )
            )
    return figures


def compute_set_reports(files):
    """A set's report rows, or None if it cannot be reported."""
    merged = merge(files) if all(file.readable for file in files) else None
    if merged is None or missing_roles(merged[0]):
        return None
    sales = []
    for row in (dict(zip(merged[0], cells)) for cells in merged[1]):
        price, date = row.get("Price", row.get("Price_x")), row.get("SaleDate")
        bad_amount = any(
            text is not None and not is_number(text)
            for text in (price, row["Quantity"])
        )
        if (
            bad_amount
            or (date and not day(date))
            or "All" in (row["SellerName"], row["Category"])
        ):
            return None
        month = (
            (date and day(date).month)
            if "SaleDate" in row
            else integer(row.get("Month"))
        )
        sales.append((row["SellerName"], row["Category"], month, number(price)))
    return compute_reports(sales)
