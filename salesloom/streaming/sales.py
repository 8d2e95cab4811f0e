"""Streaming jobs for the sales feed, which has at-least-once delivery and late, out-of-order events.

None of the jobs uses a watermark: sales are counted and duplicates are detected no matter how late
they arrive.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, month, to_date
from pyspark.sql.streaming import DataStreamWriter

from salesloom.functions.amounts import cents
from salesloom.functions.names import any_not_null, with_sql_columns
from salesloom.operators.cleaning import drop_duplicate_rows, tidy
from salesloom.operators.filters import drop_incomplete_rows, filter_without_pushdown
from salesloom.operators.joins import MergeChain, null_safe_join, stack
from salesloom.operators.measures import (
    PRICE_STATS,
    Measure,
    roll_up,
    row_count,
    summarize,
    total,
)
from salesloom.operators.reports import MONTHLY_REPORT, sort_monthly
from salesloom.sources.formats import export_report
from salesloom.sources.keyed_table import KeyedTable
from salesloom.sources.tables import SALE_COLUMNS, SALE_SCHEMA
from salesloom.streaming.running import StreamJob

_STATS_SCHEMA = "sum double, count bigint, max double"


def _clean_events(events_df: DataFrame) -> DataFrame:
    # The state store compares keys as bytes, so -0.0 and 0.0 would differ; adding zero normalizes them.
    return filter_without_pushdown(
        tidy(events_df), any_not_null(SALE_COLUMNS)
    ).withColumn("price", col("price") + 0.0)


def distinct_sales(events_df: DataFrame) -> DataFrame:
    """Deduplicate sales, ignoring surrounding whitespace and event IDs."""
    return drop_duplicate_rows(_clean_events(events_df).select(*SALE_COLUMNS))


def _upsert_totals(
    table: KeyedTable, version: int, totals_df: DataFrame, measures: Sequence[Measure]
) -> None:
    """Merge a batch's totals into the affected groups. Idempotent, as a replay reads the same prior version."""
    existing_df = null_safe_join(
        table.read(before=version),
        totals_df.select(*table.keys),
        table.keys,
        "left_semi",
    )
    table.upsert(
        version, roll_up(stack([existing_df, totals_df]), table.keys, measures)
    )


class CleanFeed(StreamJob):
    """Appends each sale exactly once to the Parquet table `sales`."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            distinct_sales(stream_df)
            .writeStream.format("parquet")
            .option("path", f"{self.folder}/sales")
        )

    def result(self) -> DataFrame:
        return self.spark.read.schema(SALE_SCHEMA).parquet(f"{self.folder}/sales")


@dataclass(frozen=True)
class LiveMonthlyReport(StreamJob):
    """Keeps the monthly report of the feed, and exports it as `Monthly_Report.csv` after every batch."""

    products: DataFrame

    def _report(self) -> KeyedTable:
        schema = f"category string, month int, {_STATS_SCHEMA}"
        return KeyedTable(
            self.spark, f"{self.folder}/report", schema, ["category", "month"]
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return distinct_sales(stream_df).writeStream.foreachBatch(self.add_batch)

    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch of new sales into the report and export it."""
        report = self._report()
        sales_df = self.settle(batch_df, batch_id).withColumn("month", month("sold_at"))
        _upsert_totals(
            report,
            batch_id,
            MergeChain.of([sales_df, self.products]).totals(report.keys, PRICE_STATS),
            PRICE_STATS,
        )
        export_report(
            sort_monthly(report.read(), "category", ["month"]),
            self.folder,
            MONTHLY_REPORT,
        )

    def result(self) -> DataFrame:
        return self._report().read()


@dataclass(frozen=True)
class SellerTotals(StreamJob):
    """Maintains the detailed sellers report over historical and streamed sales.

    `feed_count` is the portion of `count` that came from the stream.
    """

    products: DataFrame
    sellers: DataFrame

    def _report(self) -> KeyedTable:
        schema = (
            f"seller_name string, category string, {_STATS_SCHEMA}, feed_count bigint"
        )
        return KeyedTable(
            self.spark, f"{self.folder}/report", schema, ["seller_name", "category"]
        )

    def _totals(self, sales_df: DataFrame, measures: Sequence[Measure]) -> DataFrame:
        return MergeChain.of([sales_df, self.products, self.sellers]).totals(
            ["seller_name", "category"], measures
        )

    def load_past(self, history_df: DataFrame) -> None:
        """Seed the report with historical sales before the first micro-batch. No-op if the report exists."""
        report = self._report()
        if report.next_version() == 0:
            report.replace(
                0,
                self._totals(
                    history_df, [*PRICE_STATS, row_count("feed_count", "false")]
                ),
            )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return distinct_sales(stream_df).writeStream.foreachBatch(self.add_batch)

    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch of new sales into the report."""
        measures = [*PRICE_STATS, row_count("feed_count", "price IS NOT NULL")]
        _upsert_totals(
            self._report(),
            batch_id + 1,
            self._totals(self.settle(batch_df, batch_id), measures),
            measures,
        )

    def result(self) -> DataFrame:
        return self._report().read()


@dataclass(frozen=True)
class DailyRegionClose(StreamJob):
    """Maintains daily line counts and revenue per region, split into on-time and late-arriving sales.

    Each day's cutoff is `closing_hour` on the following day. Late sales are also stored in the
    `late_sales` table. A sale's arrival time is the earliest among its duplicates. If an on-time
    duplicate is processed after a late one, the sale is reclassified from late to on time.
    """

    products: DataFrame
    sellers: DataFrame
    closing_hour: int = 6

    def _days(self) -> KeyedTable:
        measure_fields = "on_time_lines bigint, on_time_revenue double, late_lines bigint, late_revenue double"
        schema = f"region_name string, sale_date date, {measure_fields}"
        return KeyedTable(
            self.spark, f"{self.folder}/days", schema, ["region_name", "sale_date"]
        )

    def late_sales(self) -> KeyedTable:
        """Return the table of sales that arrived after their daily cutoff."""
        return KeyedTable(
            self.spark, f"{self.folder}/late_sales", SALE_SCHEMA, SALE_COLUMNS
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        cutoff_expr = f"CAST(CAST(sold_at AS DATE) AS TIMESTAMP_NTZ) + INTERVAL {24 + self.closing_hour} HOURS"
        # Each event emits a false row (sale exists), plus a true row if on time. Deduplication keeps one of each per sale.
        flag_expr = f"explode(if(received_at < {cutoff_expr}, array(false, true), array(false))) AS says_on_time"
        flagged_df = drop_duplicate_rows(
            drop_incomplete_rows(_clean_events(stream_df), ["sold_at"]).selectExpr(
                *SALE_COLUMNS, flag_expr
            )
        )
        return flagged_df.writeStream.foreachBatch(self.add_batch)

    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch as deltas: a new sale counts as late until an on-time row reclassifies it."""
        delta_measures = [
            row_count("on_time", "says_on_time"),
            total("late", "if(says_on_time, -1, 1)"),
        ]
        daily_table = self._days()
        deltas_df = self.settle(
            summarize(batch_df, SALE_COLUMNS, delta_measures), batch_id
        )
        measures = [
            total("on_time_lines", "on_time"),
            total("on_time_revenue", "nullif(on_time, 0) * price * quantity"),
            total("late_lines", "late"),
            total("late_revenue", "nullif(late, 0) * price * quantity"),
        ]
        chain = MergeChain.of(
            [
                deltas_df.withColumn("sale_date", to_date("sold_at")),
                self.products,
                self.sellers,
            ]
        )
        _upsert_totals(
            daily_table, batch_id, chain.totals(daily_table.keys, measures), measures
        )
        self.late_sales().upsert(
            batch_id, deltas_df.where("late != 0"), deleted="late < 0"
        )

    def result(self) -> DataFrame:
        return with_sql_columns(
            self._days().read(),
            {name: cents(name) for name in ("on_time_revenue", "late_revenue")},
        )


@dataclass(frozen=True)
class OrderSessions(StreamJob):
    """Sessionizes each order's sales into the `sessions` table, allowing at most `gap_minutes` between sales."""

    gap_minutes: int = 30

    def _sessions(self) -> KeyedTable:
        schema = "order_id string, started_at timestamp_ntz, ended_at timestamp_ntz, line_count bigint, revenue double"
        return KeyedTable(self.spark, f"{self.folder}/sessions", schema, ["order_id"])

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return drop_incomplete_rows(
            distinct_sales(stream_df), ["order_id", "sold_at"]
        ).writeStream.foreachBatch(self.add_batch)

    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge new sales into their orders' existing sessions. A late sale can merge two sessions into one.

        Sales in the same `gap_minutes` time bucket always share a session, so they are pre-aggregated.
        This limits even the largest order to one new row per bucket.
        """
        table = self._sessions()
        gap = self.gap_minutes
        time_bounds = [
            Measure("started_at", "min(started_at)"),
            Measure("ended_at", "max(ended_at)"),
        ]
        measures = [
            *time_bounds,
            total("line_count", "line_count"),
            total("revenue", "revenue"),
        ]
        epoch_minute_expr = "unix_date(CAST(sold_at AS DATE)) * 1440L + hour(sold_at) * 60 + minute(sold_at)"
        sales_df = self.settle(batch_df, batch_id).selectExpr(
            "order_id",
            "sold_at AS started_at",
            "sold_at AS ended_at",
            "1 AS line_count",
            "price * quantity AS revenue",
            f"floor(({epoch_minute_expr}) / {gap}) AS slot",
        )
        buckets_df = summarize(sales_df, ["order_id", "slot"], measures).drop("slot")
        existing_df = null_safe_join(
            table.read(before=batch_id),
            sales_df.select("order_id").distinct(),
            ["order_id"],
            "left_semi",
        )

        order_window = Window.partitionBy("order_id").orderBy("started_at", "ended_at")
        max_previous_end = F.max("ended_at").over(
            order_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_session = col("started_at") > max_previous_end + expr(
            f"INTERVAL {gap} MINUTES"
        )
        intervals_df = stack([existing_df, buckets_df]).withColumn(
            "opens", is_new_session
        )
        sessionized_df = intervals_df.withColumn(
            "session_no", count_if("opens").over(order_window)
        )
        table.upsert(
            batch_id, summarize(sessionized_df, ["order_id", "session_no"], measures)
        )

    def result(self) -> DataFrame:
        return with_sql_columns(self._sessions().read(), {"revenue": cents("revenue")})
