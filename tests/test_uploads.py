"""Test the upload jobs against a pure-Python reference implementation, using sample and edge-case uploads."""

from collections import defaultdict
from types import SimpleNamespace

import pytest

from salesloom.plans import backfills
from tests import by_hand
from tests.by_hand import ReferenceFile, tidied
from tests.support import assert_same_rows, rows, read_table_rows


@pytest.fixture(
    scope="module", params=["medium_tables", "awkward_folder", "empty_folder"]
)
def case(request):
    """Return a data folder and its uploads parsed by the reference reader. Edge-case data uses large-table plans."""
    folder = request.getfixturevalue(request.param)
    files = [ReferenceFile(*row) for row in read_table_rows(folder, "uploads")]
    return SimpleNamespace(
        spark=request.getfixturevalue(
            "as_if_large" if request.param == "awkward_folder" else "spark"
        ),
        folder=folder,
        files=files,
        readable=[file for file in files if file.readable],
        sets=by_hand.group_by_set(files),
    )


def read_output_file(path):
    return ReferenceFile(0, 0, 0, path.name, None, path.read_bytes())


def test_upload_inbox_stream_matches_reference(case, tmp_path):
    expected = []
    for set_id, files in case.sets.items():
        rejected_count = sum(not file.readable for file in files)
        is_ready = not rejected_count and all(
            by_hand.resolve_join_key(*pair)[0] for pair in zip(files, files[1:])
        )
        row_counts = sum(len(file.rows) for file in files), sum(
            len(file.cleaned) for file in files
        )
        expected.append((set_id, len(files), rejected_count, *row_counts, is_ready))
    assert_same_rows(
        backfills.stream_upload_inbox(case.spark, case.folder, str(tmp_path)), expected
    )
    stored_df = case.spark.read.parquet(f"{tmp_path}/cleaned_rows").select(
        "file_id", "cells"
    )
    assert_same_rows(
        stored_df,
        [(file.file_id, row) for file in case.readable for row in file.cleaned],
    )
    assert case.spark.read.parquet(f"{tmp_path}/quarantine").count() == len(
        case.files
    ) - len(case.readable)


def expected_recovered_set(files):
    """Return an upload set's joined rows, as dicts keyed by normalized column name, and its file join order.

    Return None if a file cannot be joined or a required column is missing.
    """

    def normalize(name):
        return name and "".join(name.lower().replace("_", "").split())

    def to_records(file):
        return [
            dict(reversed(list(zip(map(normalize, file.columns), row))))
            for row in file.cleaned
        ]

    def find_join_key(file):
        shared = columns & set(map(normalize, file.columns))
        return (
            normalize(file.merge_key)
            if normalize(file.merge_key) in shared
            else min(shared) if len(shared) == 1 else None
        )

    columns, joined, join_order = (
        set(map(normalize, files[0].columns)),
        to_records(files[0]),
        [files[0].file_id],
    )
    while file := next(
        (
            f
            for f in files
            if f.file_id not in join_order and find_join_key(f) is not None
        ),
        None,
    ):
        join_key, rows_by_key = find_join_key(file), defaultdict(list)
        for row in to_records(file):
            rows_by_key[row[join_key]].append(row)
        null_rows = [dict.fromkeys(map(normalize, file.columns))]
        joined = [
            right_row | row
            for row in joined
            for right_row in rows_by_key.get(row[join_key], null_rows)
        ]
        columns, join_order = columns | set(null_rows[0]), [*join_order, file.file_id]
    return (
        (joined, join_order)
        if len(join_order) == len(files)
        and columns >= {"sellername", "category", "price"}
        else None
    )
