"""Reference implementations of the queries in plain SQL that DuckDB can run.

Each package has one ``sql/<name>.sql`` file per result. A file may select from the raw tables and from other
files' results. A ``-- With a as b.`` directive substitutes result a for b in the file and all its dependencies.
The tests compare every query with its reference SQL.
"""

import re
from pathlib import Path

_SOURCE_NAME = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
_SOURCE_SUBSTITUTION = re.compile(r"^-- With (\w+) as (\w+)\.$", re.MULTILINE)


def load_statements(*extra_folders: Path) -> dict[str, str]:
    """Load all SQL statements, keyed by name, with their dependencies prepended as CTEs."""
    folders = (Path(__file__).parent, *extra_folders)
    sql_by_name = {
        file.stem: file.read_text()
        for folder in folders
        for file in folder.glob("*/sql/*.sql")
    }
    return {name: _build_standalone_sql(name, sql_by_name) for name in sql_by_name}


def _build_standalone_sql(name: str, sql_by_name: dict[str, str]) -> str:
    overrides = {
        alias: _build_standalone_sql(source, sql_by_name)
        for source, alias in _SOURCE_SUBSTITUTION.findall(sql_by_name[name])
    }
    cte_names = dict.fromkeys(
        _resolve_dependencies(name, sql_by_name | dict.fromkeys(overrides, ""))
    )
    ctes = ",\n".join(
        f"{cte_name} AS (\n{(sql_by_name | overrides)[cte_name]})"
        for cte_name in cte_names
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str, sql_by_name: dict[str, str]) -> list[str]:
    sources = (
        source
        for source in _SOURCE_NAME.findall(sql_by_name[name])
        if source in sql_by_name
    )
    return [
        *(
            dependency
            for source in sources
            for dependency in _resolve_dependencies(source, sql_by_name)
        ),
        name,
    ]
