"""Forecast monthly counts for many series at once with a multiplicative level, trend and seasonality model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    cos,
    count,
    expr,
    greatest,
    lag,
    lit,
    map_from_entries,
    pi,
    sin,
    struct,
    try_divide,
    when,
)

from salesloom.workspace import stage

# Event counts at which a series' own estimate and its prior get equal weight.
_TREND_CREDIBILITY = 3000
_HARMONIC_CREDIBILITY = 20
_MONTH_CREDIBILITY = 1000

# Training uses the full history. Beyond this many recent months, weights decay with a one-year half-life.
_RECENT_MONTHS = 36


def forecast_counts(counts: DataFrame, holdout_months: int, horizon: int) -> DataFrame:
    """Return `actual` and `forecast` per `series` for the last `holdout_months` and the next `horizon` months.

    `counts` has `series`, `month_no` (12 * year + zero-based month) and `events`.
    Training uses all months before the holdout, with older months down-weighted. Low-volume series shrink
    toward the pooled growth rate and a smooth annual harmonic; high-volume series follow their own
    growth and monthly pattern. Each window partition holds only the months of a single series.
    """
    latest_month = counts.agg(F.max("month_no")).scalar()
    series = counts.groupBy("series").agg(
        F.min("month_no").alias("first"),
        map_from_entries(collect_list(struct("month_no", "events"))).alias("by_month"),
    )
    month_range = f"sequence(first, cutoff + {holdout_months + horizon})"
    months = (
        series.withColumn("cutoff", latest_month - holdout_months)
        .where("first <= cutoff")
        .selectExpr("*", f"explode({month_range}) AS month_no")
        .selectExpr(
            "series",
            "month_no",
            "month_no % 12 AS month",
            f"if(month_no <= cutoff + {holdout_months}, coalesce(try_element_at(by_month, month_no), 0), NULL) AS actual",
            "if(month_no <= cutoff, coalesce(try_element_at(by_month, month_no), 0), NULL) AS known",
            "day(last_day(make_date(CAST(month_no DIV 12 AS INT), month_no % 12 + 1, 1))) AS days",
            f"if(month_no <= cutoff, pow(0.5, greatest(cutoff - month_no - {_RECENT_MONTHS}, 0) / 12), 0) AS weight",
        )
    )
    forecasts = _with_seasonality(_with_trend(months))
    return forecasts.where("known IS NULL").select(
        "series", "month_no", "actual", "forecast"
    )


def _with_trend(months: DataFrame) -> DataFrame:
    """Add `exposure`: the days in the month, scaled by a linear trend estimated from year-over-year changes."""
    series_window = Window.partitionBy("series")
    observed = col("known")
    weight = col("weight")

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value).over(series_window) / F.sum(weight).over(
            series_window
        )

    gain = (
        weight
        * (observed - lag(observed, 12).over(series_window.orderBy("month_no")))
        / 12
    )
    months = stage(
        months.withColumns(
            {
                "gain": gain,
                "base": when(gain.isNotNull(), weight * weighted_mean(observed)),
            }
        )
    )
    pooled_growth = months.agg(
        coalesce(try_divide(F.sum("gain"), F.sum("base")), lit(0.0))
    ).scalar()
    series_gain, series_base = (
        coalesce(F.sum(name).over(series_window), lit(0.0)) for name in ("gain", "base")
    )
    growth = (series_gain + col("common") * _TREND_CREDIBILITY) / (
        series_base + _TREND_CREDIBILITY
    )
    centered_month = col("month_no") - weighted_mean(col("month_no"))
    exposure = col("days") * greatest(1 + growth * centered_month, lit(0.05))
    return months.withColumn("common", pooled_growth).withColumn("exposure", exposure)


def _with_seasonality(months: DataFrame) -> DataFrame:
    """Add `forecast`: the exposure times the calendar month's rate, shrunk toward the annual harmonic."""
    series_window = Window.partitionBy("series")
    month_window = Window.partitionBy("series", "month")
    is_training = col("known").isNotNull()
    months = months.repartition("series").withColumns(
        {
            "month_events": coalesce(
                F.sum(expr("weight * known")).over(month_window), lit(0)
            ),
            "month_exposure": F.sum(expr("weight * exposure")).over(month_window),
            "share": when(
                is_training, 1 / greatest(count("known").over(month_window), lit(1))
            ),
            "angle": col("month") * pi() / 6,
        }
    )
    rate = try_divide("month_events", "month_exposure")

    def mean_rate(factor: Column | float) -> Column:
        return F.sum(col("share") * rate * factor).over(series_window) / F.sum(
            "share"
        ).over(series_window)

    events = F.sum("known").over(series_window)
    credibility = when(
        count("known").over(series_window) >= 12,
        events / (events + _HARMONIC_CREDIBILITY),
    ).otherwise(0)
    harmonic = sum(
        2 * mean_rate(basis("angle")) * basis("angle") for basis in (sin, cos)
    )
    months = months.withColumn(
        "smooth", greatest(mean_rate(1) + credibility * harmonic, mean_rate(0.05))
    )
    correction = f"(month_events + {_MONTH_CREDIBILITY}) / (smooth * month_exposure + {_MONTH_CREDIBILITY})"
    return months.withColumn("forecast", expr(f"exposure * smooth * {correction}"))
