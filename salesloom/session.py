"""Spark session configuration tuned for the library's jobs. The jobs also run on any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join keys across tasks, even if that adds a shuffle downstream.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One compressed megabyte can hold over 100,000 sales rows, enough to justify its own task.
    "spark.sql.files.openCostInBytes": "1m",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Most jobs begin with the same cleaning stages, so let them share compiled code via the codegen cache.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit `master` when running under `spark-submit`."""
    builder = SparkSession.builder.appName("salesloom").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def with_settings(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Return `df` bound to a copy of its session with the SQL `settings` applied. The original session is unchanged."""
    new_session = df.sparkSession.newSession()
    for key, value in {
        **df.sparkSession.conf.getAll,
        **settings,
    }.items() - new_session.conf.getAll.items():
        new_session.conf.set(key, value)
    # A union runs in the session of its first DataFrame.
    return new_session.createDataFrame([], df.schema).limit(0).union(df)


def is_case_sensitive(spark: SparkSession) -> bool:
    """Return whether the session resolves column names case-sensitively."""
    return spark.conf.get("spark.sql.caseSensitive").lower() == "true"


def case_sensitive_session(spark: SparkSession) -> SparkSession:
    """Create a case-sensitive session with the SQL settings of `spark`. The original session is unchanged."""
    new_session = spark.newSession()
    for key, value in {**spark.conf.getAll, "spark.sql.caseSensitive": "true"}.items():
        if new_session.conf.isModifiable(key):
            new_session.conf.set(key, value)
    return new_session
