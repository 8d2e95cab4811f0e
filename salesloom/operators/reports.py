"""The three sales reports, each derived from one set of aggregated cells.

Cells have a `sum`, a `count` and a `max` for every combination of seller, category and month,
including nulls. Each report drops only the cells with a null in its own grouping keys, so a sale
without a date still counts towards its seller.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.functions.names import column, require_columns
from salesloom.operators.derive import MONTH
from salesloom.operators.measures import roll_up
from salesloom.operators.pivot import Pivot

MONTHLY_REPORT = "Monthly_Report"
SELLERS_REPORT = "Sellers_Report"
DETAILED_REPORT = "Detailed_Sellers_Report"
REPORTS = (MONTHLY_REPORT, SELLERS_REPORT, DETAILED_REPORT)


@dataclass(frozen=True)
class ReportColumns:
    """Mapping from report roles to columns of the merged table. A column may have several roles.

    Without `total`, price times quantity is added as `Total`. Without `date`, the monthly report
    uses an existing `Month` column, or is skipped.
    """

    category: str
    seller: str
    price: str
    quantity: str
    total: str | None = None
    date: str | None = None

    def bind(self, available_cols: Sequence[str]) -> list[str]:
        """Return the distinct columns that the reports read, raising if any is missing from `available_cols`."""
        month_col = MONTH if self.date is None and MONTH in available_cols else None
        role_cols = (
            self.category,
            self.seller,
            self.price,
            self.quantity,
            self.total,
            self.date,
            month_col,
        )
        required_cols = [name for name in dict.fromkeys(role_cols) if name is not None]
        require_columns(available_cols, required_cols)
        return required_cols


def select_report_columns(df: DataFrame, columns: ReportColumns) -> DataFrame:
    """Select the columns that the reports read from a merged table."""
    return df.select(*map(column, columns.bind(df.columns)))


def sort_monthly(report: DataFrame, category: str, periods: Sequence[str]) -> DataFrame:
    """Sort by period, then by sum (rounded to cents) ascending, then by category."""
    return report.orderBy(*map(column, periods), F.round("sum", 2), column(category))


def sort_detailed(report: DataFrame, seller: str, category: str) -> DataFrame:
    """Sort by seller descending, then by sum (rounded to cents) descending, then by category."""
    return report.orderBy(
        column(seller).desc(), F.round("sum", 2).desc(), column(category)
    )


def monthly_report(
    cells: DataFrame, category: str, periods: Sequence[str] = (MONTH,)
) -> DataFrame:
    """Compute the sum, count and maximum by category and period. Grouping by month alone combines all years."""
    return sort_monthly(
        roll_up(cells, list(dict.fromkeys([category, *periods]))), category, periods
    )


def sellers_report(
    cells: DataFrame,
    seller: str,
    category: str,
    categories: Sequence[str] | None = None,
) -> DataFrame:
    """Pivot the sums to one row per seller and one column per category, with totals labelled `All`."""
    return Pivot.of(cells, seller, category, categories).table()


def detailed_sellers_report(cells: DataFrame, seller: str, category: str) -> DataFrame:
    """Compute the sum, count and maximum for each seller and category pair in the data."""
    return sort_detailed(
        roll_up(cells, list(dict.fromkeys([seller, category]))), seller, category
    )
