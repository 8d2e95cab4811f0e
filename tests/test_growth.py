"""Scalability tests on small synthetic inputs that would be very expensive under a naive query plan."""

import datetime
import random
from pathlib import Path

from salesloom.operators.similarity import find_candidate_pairs, find_fuzzy_matches
from salesloom.plans import maintenance
from salesloom.sources.tables import SCHEMAS
from salesloom.streaming.inbox import UploadIngestJob
from tests.support import assert_same_rows, rows, write_tables


def company_names(
    spark,
    column,
    count,
    seed,
    alphabet="abcdefghijklmnopqrstuvwxyz",
    suffix_lengths=(12,),
):
    rng = random.Random(seed)
    names = {
        "distribuidora comercial "
        + "".join(rng.choices(alphabet, k=rng.choice(suffix_lengths)))
        for _ in range(count)
    }
    return spark.createDataFrame(zip(names), f"{column} string")


def test_long_common_prefix_does_not_cause_quadratic_candidate_pairs(spark):
    probes_df = company_names(spark, "probe", 3_000, 1)
    targets_df = company_names(spark, "target", 3_000, 2)
    assert find_candidate_pairs(probes_df, targets_df, 2).count() < 3_000


def test_fuzzy_matching_finds_all_matches_with_common_prefix(spark):
    probes_df, targets_df = (
        company_names(spark, side, 300, side, "ab", (7, 8, 9, 10, 11))
        for side in ("probe", "target")
    )
    probes_df = probes_df.union(probes_df.selectExpr("substr(probe, 2)"))
    all_pairs_df = probes_df.crossJoin(targets_df).selectExpr(
        "*", "levenshtein(probe, target) AS distance"
    )
    assert_same_rows(
        find_fuzzy_matches(probes_df, targets_df, 2),
        rows(all_pairs_df.where("distance <= 2")),
    )


def test_second_restatement_shuffles_only_affected_months(spark, tmp_path, monkeypatch):
    folder = write_tables(
        tmp_path,
        order_lines=[
            (f"O{n}", "P1", 1, float(n), f"2024-0{1 + n % 6}-01") for n in range(60)
        ],
        products=[("P1", None, "Tea", None)],
        order_corrections=[
            (
                1,
                "O1",
                "P1",
                "upsert",
                1,
                7.0,
                "2024-03-09",
                datetime.datetime(2024, 7, 1),
            )
        ],
    )
    first_run_rows = rows(
        maintenance.restate_monthly_report(spark, folder, f"{tmp_path}/out")
    )
    shuffled_rows = []
    deduplicate = maintenance.deduplicate
    monkeypatch.setattr(
        maintenance,
        "deduplicate",
        lambda df: shuffled_rows.extend(rows(df)) or deduplicate(df),
    )
    assert_same_rows(
        maintenance.restate_monthly_report(spark, folder, f"{tmp_path}/out"),
        first_run_rows,
    )
    assert {row[4] for row in shuffled_rows} == {"2024-02-01", "2024-03-01"}


def test_later_batch_reads_only_files_of_affected_upload_sets(spark, tmp_path):
    job = UploadIngestJob(spark, str(tmp_path))

    def ingest_batch(batch_no, set_id):
        upload = (batch_no, set_id, batch_no, "a.csv", None, b"a\n1\n")
        job.add_batch(
            spark.createDataFrame([upload], SCHEMAS["uploads"]).coalesce(1), batch_no
        )

    ingest_batch(0, set_id=1)
    ingest_batch(1, set_id=2)
    for part_file in Path(tmp_path, "files/batch_no=1").glob("*.parquet"):
        part_file.write_bytes(b"damaged on purpose")
    ingest_batch(2, set_id=1)
    assert_same_rows(job.result(), [(1, 2, 0, 2, 2, True), (2, 1, 0, 1, 1, True)])
