"""Rounding and formatting for monetary amounts aggregated as doubles."""

from __future__ import annotations


def cents(amount: str) -> str:
    """Return SQL that rounds `amount` to the nearest cent, treating null as 0."""
    return f"round(coalesce({amount}, 0), 2)"


def format_amount(amount: str) -> str:
    """Return SQL that formats a double as a string that round-trips. A plain cast prints twelve million as `1.2E7`."""
    digits = rf"regexp_replace(CAST(try_cast({amount} AS DECIMAL(38, 10)) AS STRING), r'(?<!\.)0+\z', '')"
    return f"if(abs({amount}) >= 1e7 AND abs({amount}) < 1e15, {digits}, CAST({amount} AS STRING))"


def round_float_noise(amount: str) -> str:
    """Return SQL that removes floating-point summation error from `amount`.

    The low-order bits of a sum depend on how the rows were partitioned. A sum within tolerance of
    a whole number of cents is rounded to it, so reruns export identical figures. Any other amount
    keeps its full precision, and no value changes by more than a tenth of a cent.
    """
    rounded = f"rint({amount} * 1e2) / 1e2 + 0e0"
    return f"if(abs({amount} - ({rounded})) <= least(1e-9 + 1e-11 * abs({amount}), 1e-3), {rounded}, {amount})"
