"""Reference implementations of the jobs in plain DuckDB SQL over the raw tables.

The statements favor clarity over scalability, and the tests compare each job against its reference
statement. A statement may use the views in `shared/`, the views `normal_<table>`, `clean_<table>`
and `tidy_<table>`, and the SQL macros below, invoked as `@macro(column)`.
"""

from __future__ import annotations

import re
from importlib import resources

from salesloom.functions.text import NULL_MARKERS, WHITESPACE
from salesloom.sources.tables import SCHEMAS

_SPACES = " || ".join(f"chr({ord(char)})" for char in WHITESPACE)
_NULL_MARKERS = ", ".join(f"'{marker}'" for marker in NULL_MARKERS)
_PADDING = r"[ \t-\r]*"
_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

# `$` is the placeholder for the macro's argument.
_SQL_MACROS = {
    "strip": f"trim($, {_SPACES})",
    "is_mark": f"coalesce($ IN ({_NULL_MARKERS}), false)",
    "integer": f"CASE WHEN regexp_full_match($, '{_PADDING}[+-]?[0-9]+{_PADDING}') THEN try_cast($ AS BIGINT) END",
    "number": f"CASE WHEN regexp_full_match($, '{_PADDING}{_NUMBER_PATTERN}{_PADDING}') THEN try_cast($ AS DOUBLE) END",
    "boolean": "CASE lower($) WHEN 'true' THEN true WHEN 'false' THEN false END",
    "iso_day": (
        "CASE WHEN regexp_full_match($, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND $ NOT LIKE '0000%' "
        "THEN try_cast($ AS DATE) END"
    ),
    "month_first_day": (
        "CASE WHEN regexp_full_match($, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND $ NOT LIKE '%/0000' "
        "THEN CAST(try_strptime($, '%m/%d/%Y') AS DATE) END"
    ),
    "period": "coalesce(strftime($, '%Y-%m'), 'undated')",
    "sum": "(round(coalesce(sum($), 0), 6) + 0)",
    "cents": "(round(coalesce(sum($), 0), 2) + 0)",
    "stats": 'round(coalesce(sum($), 0), 6) + 0 AS "sum", count($) AS "count", max($) AS "max"',
}


def _build_table_views(table: str, schema: str) -> dict[str, str]:
    columns = [column.split() for column in schema.split(", ")]

    def build_select_list(**template_by_type: str) -> str:
        return ", ".join(
            f"{template_by_type.get(data_type, '$').replace('$', name)} AS {name}"
            for name, data_type in columns
        )

    nullified = build_select_list(
        string="CASE WHEN NOT @is_mark($) THEN $ END",
        double="CASE WHEN NOT isnan($) THEN $ END",
    )
    stripped = build_select_list(string="@strip($)")
    has_value = " OR ".join(f"{name} IS NOT NULL" for name, _ in columns)
    return {
        f"tidy_{table}": f"SELECT {nullified} FROM (SELECT {stripped} FROM {table})",
        f"normal_{table}": f"SELECT {stripped} FROM (SELECT {nullified} FROM {table}) WHERE {has_value}",
        f"clean_{table}": f"SELECT {nullified} FROM (SELECT DISTINCT * FROM normal_{table})",
    }


def _load_statements(folder) -> dict[str, str]:
    files = (file for file in folder.iterdir() if file.name.endswith(".sql"))
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }


def list_sql_jobs() -> list[str]:
    """Return the names of the jobs that have a reference SQL statement."""
    return sorted(_load_statements(resources.files(__name__)))


def build_statement(job: str) -> str:
    """Build a self-contained SQL statement that computes the expected result of `job`."""
    folder = resources.files(__name__)
    views = _load_statements(folder / "shared")
    for table, schema in SCHEMAS.items():
        views |= _build_table_views(table, schema)
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\w+", sql):
            if name in views and name not in ctes:
                collect_dependencies(views[name])
                ctes[name] = views[name]

    query = (folder / f"{job}.sql").read_text(encoding="utf-8")
    collect_dependencies(query)
    if ctes:
        definitions = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
        query = f"WITH {definitions}\nSELECT * FROM (\n{query})"
    return re.sub(
        r"@(\w+)\(([^()]*)\)",
        lambda match: _SQL_MACROS[match[1]].replace("$", match[2]),
        query,
    )
