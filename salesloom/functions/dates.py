"""Strict date parsing. Invalid dates and strings that do not exactly match the format parse to null."""

from __future__ import annotations

import re

ISO_FORMAT = "yyyy-MM-dd"
MONTH_FIRST_FORMAT = "M/d/yyyy"

# Formats to try when none is specified, in priority order: 1/2/2024 parses as 2 January.
COMMON_FORMATS = (
    "yyyy-M-d",
    "yyyy/M/d",
    "yyyy.M.d",
    "yyyyMMdd",
    MONTH_FIRST_FORMAT,
    "M-d-yyyy",
    "M.d.yyyy",
    "M/d/yy",
    "MMM d, yyyy",
    "MMMM d, yyyy",
    "d/M/yyyy",
    "d-M-yyyy",
    "d.M.yyyy",
    "d/M/yy",
    "d MMM yyyy",
    "d MMMM yyyy",
    "d-MMM-yyyy",
    "M/d/yyyy h:mm a",
    "d/M/yyyy h:mm a",
    "M/d/yyyy h:mm:ss a",
    "d-MMM-yy",
    "yyyy-MM",
)

# Date formats written by the marketplace's own systems, in priority order.
SYSTEM_FORMATS = (
    ISO_FORMAT,
    MONTH_FIRST_FORMAT,
    "d/M/yyyy",
    "M/d/yyyy h:mm a",
    "dd-MMM-yy",
    "yyyyMMdd",
    "yyyy-MM",
)

UNDATED = "undated"

_NUMERIC_FIELD_PATTERNS = {
    "yyyy": "((?!0000)[0-9]{4})",
    "MM": "([0-9]{2})",
    "M": "([0-9]{1,2})",
    "dd": "([0-9]{2})",
    "d": "([0-9]{1,2})",
}
_NUMERIC_FIELD_TOKEN_PATTERN = "|".join(_NUMERIC_FIELD_PATTERNS)
_MONTH_NAMES = "jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec"
_ALL_FIELD_PATTERNS = _NUMERIC_FIELD_PATTERNS | {
    "yy": "([0-9]{2})",
    "MMM": f"({_MONTH_NAMES})",
    "h": "(0?[1-9]|1[0-2])",
    "mm": "([0-5][0-9])",
    "ss": "([0-5][0-9])",
    "a": "([ap])m",
}
_TIME_PATTERN = r"[ T][0-9]{1,2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,9})?)?"
_TIMEZONE_PATTERN = "Z| ?[+-][0-9]{2}:?[0-9]{2}"


def is_numeric_date_format(date_format: str) -> bool:
    """Return whether the format has only a numeric year, month and day, as `as_numeric_date` requires."""
    fields = re.findall(_NUMERIC_FIELD_TOKEN_PATTERN, date_format)
    separators = re.sub(_NUMERIC_FIELD_TOKEN_PATTERN, "", date_format)
    return sorted(field[0] for field in fields) == ["M", "d", "y"] and set(
        separators
    ) <= set("-/. ")


def _build_date_regex(date_format: str) -> str:
    return re.sub(
        _NUMERIC_FIELD_TOKEN_PATTERN,
        lambda match: _NUMERIC_FIELD_PATTERNS[match.group()],
        date_format.replace(".", r"\."),
    )


def as_numeric_date(text: str, date_format: str = ISO_FORMAT) -> str:
    """Return SQL that parses `text` as a date in `date_format`, or null if invalid."""
    if date_format == ISO_FORMAT:
        return _parse_iso_date(text)
    pattern = rf"r'\A{_build_date_regex(date_format)}\z'"
    iso = f"regexp_replace({text}, {pattern}, '{_build_iso_replacement(date_format)}')"
    return f"if({text} RLIKE {pattern}, try_cast({iso} AS DATE), NULL)"


def _parse_iso_date(text: str) -> str:
    """Return SQL that strictly parses a `yyyy-MM-dd` date, or null if invalid.

    Spark's cast validates the digits and the calendar date, but also accepts shorter, longer and padded
    strings. Rejecting those with byte comparisons is several times cheaper than with a regex.
    """
    fifth_byte, eighth_byte, last_byte = (
        f"substr(CAST({text} AS BINARY), {position}, 1)" for position in (5, 8, 10)
    )
    has_dashes = f"{fifth_byte} = X'2D' AND {eighth_byte} = X'2D'"
    is_iso_format = f"octet_length({text}) = 10 AND {has_dashes} AND {text} >= '0001' AND {last_byte} >= X'30' AND {last_byte} <= X'39'"
    return f"if({is_iso_format}, try_cast({text} AS DATE), NULL)"


def as_moment(text: str, date_format: str) -> str:
    """Return SQL that parses `text` as a TIMESTAMP_NTZ using any Spark datetime pattern, or null if invalid.

    A numeric date may be followed by a time and then a UTC offset. The offset is dropped, so a sale
    keeps its local date.
    """
    if not is_numeric_date_format(date_format):
        if parse_expr := _parse_date_fields(text, date_format):
            return parse_expr
        escaped_format = date_format.replace("\\", "\\\\").replace("'", "\\'")
        return f"CAST(try_to_timestamp({text}, '{escaped_format}') AS TIMESTAMP_NTZ)"
    pattern = rf"r'\A{_build_date_regex(date_format)}(?:({_TIME_PATTERN})(?:{_TIMEZONE_PATTERN})?)?\z'"
    iso = (
        f"regexp_replace({text}, {pattern}, '{_build_iso_replacement(date_format)}$4')"
    )
    return f"if({text} RLIKE {pattern}, try_cast({iso} AS TIMESTAMP_NTZ), NULL)"


def as_written(text: str, date_format: str) -> str:
    """Return SQL that parses `text` as a DATE or TIMESTAMP_NTZ, or null unless the whole string matches `date_format`."""
    return (
        as_numeric_date(text, date_format)
        if is_numeric_date_format(date_format)
        else as_moment(text, date_format)
    )


def _parse_date_fields(text: str, date_format: str) -> str | None:
    """Return SQL that parses `text` field by field, or None if the format is unsupported.

    The format must include a year and month and use only `_ALL_FIELD_PATTERNS` fields and separators.
    Spark's own parser would map `yy` to 2000-2099 instead of 1970-2069, and shift times that fall in
    a DST gap of the session time zone. The day defaults to the first of the month.
    """
    tokens = [match.group() for match in re.finditer(r"(.)\1*", date_format)]
    fields = [token for token in tokens if token.strip("-/.,: ")]
    if not set(fields) <= set(_ALL_FIELD_PATTERNS) or not {"y", "M"} <= {
        field[0] for field in fields
    }:
        return None
    pattern = rf"r'(?i)\A{''.join(_ALL_FIELD_PATTERNS.get(token) or re.escape(token) for token in tokens)}\z'"
    field_exprs = {
        field: f"regexp_extract({text}, {pattern}, {index})"
        for index, field in enumerate(fields, start=1)
    }

    def extract_int(*names: str, default: int = 0) -> str:
        return next(
            (f"int({field_exprs[name]})" for name in names if name in field_exprs),
            str(default),
        )

    year = (
        f"1970 + ({extract_int('yy')} + 30) % 100"
        if "yy" in field_exprs
        else extract_int("yyyy")
    )
    month = (
        f"int(instr('{_MONTH_NAMES}', lower({field_exprs['MMM']})) DIV 4 + 1)"
        if "MMM" in field_exprs
        else extract_int("MM", "M")
    )
    hour = (
        f"{extract_int('h')} % 12 + if({field_exprs['a']} IN ('p', 'P'), 12, 0)"
        if "a" in field_exprs
        else extract_int("h")
    )
    parts = ", ".join(
        (
            year,
            month,
            extract_int("dd", "d", default=1),
            hour,
            extract_int("mm"),
            extract_int("ss"),
        )
    )
    return f"if({text} RLIKE {pattern}, try_make_timestamp_ntz({parts}), NULL)"


def _build_iso_replacement(date_format: str) -> str:
    field_order = [
        field[0] for field in re.findall(_NUMERIC_FIELD_TOKEN_PATTERN, date_format)
    ]
    return "-".join(f"${field_order.index(field) + 1}" for field in "yMd")


def period(date_expr: str) -> str:
    """Return SQL that formats a date as `yyyy-MM`, or `undated` if it is null."""
    return f"coalesce(substr(CAST(CAST({date_expr} AS DATE) AS STRING), 1, 7), '{UNDATED}')"
