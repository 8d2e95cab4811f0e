"""Tests for every job's physical plans and task metrics on skewed data, using Spark's event log.

The skew is synthetic: one product, one order and the duplicates of one line each account for a
large share of the sample's sales. Automatic broadcast joins are disabled to mimic production-scale data.
"""

import json
import time
from collections import defaultdict
from pathlib import Path
from types import SimpleNamespace

import pytest

from salesloom.plans.directory import discover_jobs
from salesloom.sources.tables import SCHEMAS, read_table, table_path
from tests.support import run_ahead, session_with

JOBS = discover_jobs()
PARTITIONS = 12

# Spark's thresholds, scaled down to match the test data.
SMALL_CLUSTER = {
    "spark.sql.shuffle.partitions": str(PARTITIONS),
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}

# A hot key has about 20,000 of the 60,000 lines. A task reading at least MANY_ROWS shuffle rows must not be an outlier.
MANY_ROWS = 12_000

# Rows added to the smaller tables so that each also has a hot key or a heavily duplicated row.
TIMESTAMP_EXPR = "TIMESTAMP_NTZ '2023-01-01' + id * INTERVAL 1 MINUTE"
SKEWED_ROWS = {
    "products": "md5(string(id)), 'Tea ' || md5(string(id)), 'Tea', 'S00000001'",
    "sellers": "md5(string(id)), 'Same Name', 'North'",
    "shop_exports": "'O0000000001', 'P00000001', 'Tea', 'Same Nam', '1', string(id), '1', '1/1/2023', '', '', uuid()",
    "price_list": "'P00000001', double(id)",
    "till_exports": "string(id), 'P00000001', '1', '9.5', 'true', '1/5/2024 3:45 PM', '', '', '20240105', uuid()",
    "product_renames": "md5(string(-id)), 'P00000001', DATE '2023-01-01'",
    "uploads": "-id, 1L, int(id), md5(string(id)), string(NULL), binary('')",
    "sale_feed": "0L, TIMESTAMP_NTZ '2025-03-01', 'O1', 'P00000001', 1L, 9.5D, TIMESTAMP_NTZ '2025-03-01'",
    "order_corrections": f"-id, 'O0000000001', 'P00000001', 'upsert', id, 9.5D, '2023-05-01', {TIMESTAMP_EXPR}",
    "product_updates": f"-id, 'P00000001', 'upsert', md5(string(id)), 'Tea', 'S00000001', {TIMESTAMP_EXPR}",
}


@pytest.fixture(scope="module")
def skewed_folder(spark, medium_tables, tmp_path_factory):
    folder = tmp_path_factory.mktemp("skewed")
    for name in SCHEMAS.keys() - {"order_lines", *SKEWED_ROWS}:
        Path(table_path(folder, name)).symlink_to(table_path(medium_tables, name))
    lines_df = read_table(spark, medium_tables, "order_lines").selectExpr(
        "if(pmod(hash(*), 3) = 0, 'O0000000001', order_id) AS order_id",
        "if(pmod(xxhash64(*), 3) = 0, 'P00000001', product_id) AS product_id",
        "quantity",
        "price",
        "sale_date",
    )
    duplicates_df = spark.range(30_000).selectExpr(
        "'O0000000002'", "'P00000002'", "1L", "9.5D", "'2023-05-01'"
    )
    lines_df.union(duplicates_df).repartition(PARTITIONS).write.parquet(
        table_path(folder, "order_lines")
    )
    for name, select_list in SKEWED_ROWS.items():
        skewed_df = read_table(spark, medium_tables, name).union(
            spark.sql(f"SELECT {select_list} FROM range(45000)")
        )
        skewed_df.repartition(PARTITIONS).write.parquet(table_path(folder, name))
    return str(folder)


class EventLog:
    """Tails the application's event log and indexes its plans and stages by job tag."""

    def __init__(self, spark):
        (self.path,) = Path(spark.conf.get("spark.eventLog.dir")).glob("local-*")
        self.position = self.path.stat().st_size
        self.plans = defaultdict(list)
        self.stages = defaultdict(set)
        self.rows_read = defaultdict(list)

    def wait_for(self, tag):
        """Poll the log until a Spark job with this tag has started."""
        deadline = time.monotonic() + 60
        while tag not in self.stages:
            assert time.monotonic() < deadline
            with self.path.open("rb") as log:
                log.seek(self.position)
                for line in log:
                    if line.endswith(b"\n"):
                        self.position += len(line)
                        self._note(
                            json.loads(line) if line.startswith(b'{"Event"') else {}
                        )

    def _note(self, event):
        if plan := event.get("physicalPlanDescription"):
            for tag in event["jobTags"]:
                self.plans[tag].append(plan)
        if event.get("Event") == "SparkListenerJobStart":
            for tag in event["Properties"].get("spark.job.tags", "").split(","):
                self.stages[tag].update(event["Stage IDs"])
        if metrics := event.get("Task Metrics"):
            self.rows_read[event["Stage ID"]].append(
                metrics["Shuffle Read Metrics"]["Total Records Read"]
            )


@pytest.fixture(scope="module")
def recorded(request, spark, skewed_folder):
    """Yield a function that maps a job name to its physical plans and each stage's shuffle rows read per task."""
    session = session_with(spark, SMALL_CLUSTER)
    log = EventLog(spark)
    sc = spark.sparkContext

    def run_job(name):
        sc.clearJobTags()
        sc.addJobTag(name)
        JOBS[name](session, skewed_folder).write.format("noop").mode("overwrite").save()
        sc.addJobTag(f"after {name}")
        session.range(1).collect()

    def get_job_profile(name):
        futures[name].result()
        log.wait_for(f"after {name}")
        return SimpleNamespace(
            plans=log.plans[name],
            stages=[log.rows_read[stage] for stage in log.stages[name]],
        )

    with run_ahead(request, run_job) as futures:
        yield get_job_profile


@pytest.mark.parametrize("name", JOBS)
def test_hot_keys_do_not_cause_task_skew(recorded, name):
    for rows_per_task in filter(None, recorded(name).stages):
        assert max(rows_per_task) < max(
            MANY_ROWS, 2.5 * sum(rows_per_task) / PARTITIONS
        ), rows_per_task


@pytest.mark.parametrize("name", JOBS)
def test_plans_avoid_cross_joins_python_udfs_and_repeated_trims(recorded, name):
    plans = recorded(name).plans
    assert len(plans) > 1
    for plan in plans:
        assert not any(
            op in plan
            for op in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
        )
        conditions = [node for node in plan.split("\n\n(") if "\nCondition : " in node]
        assert all(condition.count("trim(") <= 4 for condition in conditions)
