"""Test helpers for comparing results and writing small datasets."""

import csv
import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from salesloom.sources.tables import SCHEMAS, table_path

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def session_with(spark, settings):
    """Return a new session with the given SQL settings, leaving those of `spark` unchanged."""
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


@contextmanager
def run_ahead(request, action):
    """Submit `action(name)` for each `name` parameter of the module's selected tests and yield the futures by name.

    A job on small tables uses at most one core, so several run concurrently.
    """
    tests = [
        test
        for test in request.session.items
        if test.module is request.module and "name" in test.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(action, name)
            for name in dict.fromkeys(t.callspec.params["name"] for t in tests)
        }
        pool.shutdown(cancel_futures=True)


def write_file(folder, name, content):
    path = Path(folder, name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode() if isinstance(content, str) else content)
    return str(path)


def write_tables(folder, **tables):
    """Write the given rows as Parquet tables and return the folder path. Omitted tables are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            [
                (column, ARROW_TYPES[dtype])
                for column, dtype in map(str.split, ddl.split(", "))
            ]
        )
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(records, schema), table_path(folder, name))
    return str(folder)


def arrow_rows(table):
    return list(zip(*(column.to_pylist() for column in table.columns)))


def read_parquet_rows(path):
    """Read the rows of a Parquet file or folder without Spark."""
    return arrow_rows(pq.read_table(path))


def read_table_rows(folder, name):
    return read_parquet_rows(table_path(folder, name))


def run_sql(folder, sql):
    """Run a DuckDB query against the tables in `folder` and return an Arrow table."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(table_path(folder, name)).create_view(name)
        return pa.table(conn.sql(sql))


def rows(df):
    return [tuple(row) for row in df.collect()]


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        math.inf if math.isnan(value) else value
        for value in row
        if isinstance(value, float)
    ]


def _is_close(found, expected):
    if isinstance(found, float) and isinstance(expected, float):
        both_nan = math.isnan(found) and math.isnan(expected)
        return both_nan or math.isclose(found, expected, rel_tol=1e-12, abs_tol=1e-9)
    return found == expected


def assert_same_rows(found, expected):
    """Assert that the rows are equal as multisets, with a float tolerance for differences in summation order."""
    found = found if isinstance(found, list) else rows(found)
    found = sorted(found, key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for found_row, expected_row in zip(found, expected):
        assert len(found_row) == len(expected_row) and all(
            map(_is_close, found_row, expected_row)
        ), f"found {found_row}, expected {expected_row}"
    assert len(found) == len(
        expected
    ), f"surplus {found[len(expected) :][:3]}, missing {expected[len(found) :][:3]}"


def get_file_mtimes(folder):
    """Map each file under `folder` to its modification time, so tests can detect writes."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def exported_records(folder):
    """Read the records of a CSV export in file order, without Spark. All part files must have the same header."""
    parts = []
    for path in sorted(Path(folder).glob("part-*.csv")):
        with path.open(encoding="utf-8", newline="") as csv_file:
            parts.append(list(csv.reader(csv_file)))
    assert all(part[0] == parts[0][0] for part in parts)
    return parts[0][:1] + [record for part in parts for record in part[1:]]


def exported_lines(folder):
    return [",".join(record) for record in exported_records(folder)]
