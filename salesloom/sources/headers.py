"""Derive column names from a header row."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable

from salesloom.functions.text import WHITESPACE


def normalize_headers(header: Iterable[str | None]) -> list[str]:
    """Trim headers, name empty ones `Unnamed: <index>`, and rename duplicates of `a` to `a.1`, `a.2`."""
    names: dict[str, None] = {}
    duplicate_counts: Counter[str] = Counter()
    for index, cell in enumerate(header):
        name = base_name = (cell or "").strip(WHITESPACE) or f"Unnamed: {index}"
        while name in names:
            duplicate_counts[base_name] += 1
            name = f"{base_name}.{duplicate_counts[base_name]}"
        names[name] = None
    return list(names)
