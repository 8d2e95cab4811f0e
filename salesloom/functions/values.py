"""Parsing and type inference for integers, numbers and booleans stored as strings.

Every cast is guarded by a regex, because Spark's casts are too permissive: they accept `7d` as a double
and `y` as a boolean. The results are the same with ANSI mode on or off.
"""

from __future__ import annotations

from salesloom.functions.text import is_mark

_PADDING_PATTERN = r"[ \t-\r]*+"
_INTEGER_PATTERN = rf"\A{_PADDING_PATTERN}[+-]?[0-9]++{_PADDING_PATTERN}\z"
_NUMBER_PATTERN = rf"\A{_PADDING_PATTERN}[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?{_PADDING_PATTERN}\z"

# Cell type bit flags. Their bitwise OR over a column gives the set of types it contains.
MISSING = 0
INTEGER = 1
FLOAT = 2
BOOLEAN = 4
TEXT = 8


def is_number(text: str) -> str:
    """Return SQL that checks whether `text` is digits with an optional sign, decimal point and exponent."""
    return f"({text} RLIKE r'{_NUMBER_PATTERN}')"


def as_integer(text: str) -> str:
    """Return SQL that parses `text` as a 64-bit integer, or null if invalid."""
    return f"if({text} RLIKE r'{_INTEGER_PATTERN}', try_cast({text} AS BIGINT), NULL)"


def as_number(text: str) -> str:
    """Return SQL that parses `text` as a double, or null if invalid."""
    return f"if({is_number(text)}, try_cast({text} AS DOUBLE), NULL)"


def as_boolean(text: str) -> str:
    """Return SQL that parses `true` or `false` (case-insensitive) as a boolean, or null if invalid."""
    return rf"if({text} RLIKE r'(?i)\A(?:true|false)\z', try_cast({text} AS BOOLEAN), NULL)"


def canonical_number(text: str) -> str:
    """Return SQL that canonicalizes a trimmed numeric string, so that `12`, `012` and `12.0` compare equal.

    Integers keep every digit, so long codes that would collide as doubles remain distinct.
    """
    value = f"try_cast({text} AS DOUBLE)"
    return rf"""CASE
        WHEN {value} = 0 THEN '0'
        WHEN {text} RLIKE r'\A[+-]?[0-9]++(?:\.0*+)?\z' THEN regexp_replace({text}, r'\A\+?(-?)0*+|\.0*+\z', '$1')
        WHEN {value} = rint({value}) AND abs({value}) < 1e37 THEN CAST(try_cast({value} AS DECIMAL(38, 0)) AS STRING)
        ELSE CAST({value} AS STRING) END"""


def infer_cell_type(text: str) -> str:
    """Return SQL that infers a cell's type flag. First-character and length checks skip the regexes for most text."""
    return f"""CASE
        WHEN {text} IS NULL OR {is_mark(text)} THEN {MISSING}
        WHEN {text} < 'A' AND {is_number(text)} THEN if({as_integer(text)} IS NULL, {FLOAT}, {INTEGER})
        WHEN octet_length({text}) <= 5 AND {as_boolean(text)} IS NOT NULL THEN {BOOLEAN}
        ELSE {TEXT} END"""


def infer_column_type(type_mask: str) -> str:
    """Return SQL for the narrowest type name that fits a column, given the bitwise OR of its cell type flags."""
    return f"""CASE {type_mask}
        WHEN {MISSING} THEN 'empty'
        WHEN {INTEGER} THEN 'integer'
        WHEN {FLOAT} THEN 'float'
        WHEN {INTEGER | FLOAT} THEN 'float'
        WHEN {BOOLEAN} THEN 'boolean'
        ELSE 'text' END"""
