"""Whitespace trimming, null marker handling and text normalization."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# The 29 characters treated as whitespace. Spark's own trim removes only U+0020.
WHITESPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Strings that spreadsheets and exports use for null. Matched case-sensitively against the whole cell.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_NULL_MARKERS_SQL = ", ".join(f"'{marker}'" for marker in NULL_MARKERS)
_MAX_NULL_MARKER_LENGTH = max(map(len, NULL_MARKERS))


def is_mark(text: str) -> str:
    """Return SQL that checks whether `text` exactly matches a null marker."""
    return f"(octet_length({text}) <= {_MAX_NULL_MARKER_LENGTH} AND {text} IN ({_NULL_MARKERS_SQL}))"


def unmarked(text: str) -> str:
    """Return SQL that replaces `text` with null if it is a null marker."""
    return f"if({is_mark(text)}, NULL, {text})"


def stripped(text: str) -> str:
    """Return SQL that trims leading and trailing whitespace from `text`.

    Most values start and end with a visible ASCII character. Detecting those with byte comparisons is
    several times cheaper than trimming against a character set.
    """
    last_byte = f"substr(CAST({text} AS BINARY), -1)"
    is_trimmed = f"{text} >= '!' AND {text} < '~' AND {last_byte} >= X'21' AND {last_byte} <= X'7E'"
    return f"if({is_trimmed}, {text}, btrim({text}, '{WHITESPACE}'))"


def normalized(text: str) -> str:
    """Return SQL that maps exact null markers to null and trims other values. Deduplication compares this form."""
    return f"if({is_mark(text)}, NULL, {stripped(text)})"


def clean_text_array(array_expr: str) -> str:
    """Return SQL that trims each string in an array, then replaces null markers with null."""
    return f"transform(transform({array_expr}, c -> {stripped('c')}), c -> {unmarked('c')})"


def loose_name(name: str) -> str:
    """Return SQL that lowercases a column name and removes whitespace and underscores."""
    return f"translate(lower({name}), '_{WHITESPACE}', '')"


def _strip_accents(text: str) -> str:
    return "".join(
        c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c) != "Mn"
    )


def _normalize_text_series(texts: pd.Series) -> pd.Series:
    unaccented_by_text = {
        text: text if text.isascii() else _strip_accents(text)
        for text in set(texts.dropna())
    }
    unaccented = texts.map(unaccented_by_text.get).astype("string")
    return unaccented.str.lower().str.replace(f"[{WHITESPACE}]+", " ", regex=True)


def normalize_text(text: Column | str) -> Column:
    """Strip accents from `text`, lowercase it and collapse consecutive whitespace to a single space.

    Spark has no Unicode decomposition, so this uses a pandas UDF. Apply it to distinct names or
    aggregated rows, not to every sales row.
    """
    return pandas_udf(_normalize_text_series, StringType())(text)
