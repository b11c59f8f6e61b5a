"""Catalog views that expose warehouse tables to SQL users.

The catalog can replace only one view at a time, but the fact table is valid only with the dimensions it was
built with. The three star schema views therefore have fixed definitions. They select from a single view that
unions all three tables, so replacing that view swaps the whole star schema atomically. The optimizer prunes
the union branches that a query does not read.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import SparkSession

from starloom.parallel import parallel_map
from starloom.schemas import GOLD_SCHEMAS, SOURCE_TABLES
from starloom.sources.paths import HadoopPath
from starloom.sources.tables import TableFiles

STAR_TABLES = {f"gold.{name}": schema for name, schema in GOLD_SCHEMAS.items()}
STAR_SOURCES = tuple(f"silver.{table}" for table in SOURCE_TABLES)
STAR_STATUS = "gold.star_status"

_STAR_UNION_VIEW = "gold.dwh_star"


def outdated_star_sources(tables: Mapping[str, TableFiles]) -> list[str]:
    """Return the silver tables that have changed since the star schema was built from them."""
    source_versions = {
        source
        for name in STAR_TABLES
        if name in tables
        for source in tables[name].sources
    }
    return sorted(
        {name for name, version in source_versions if tables[name].version != version}
    )


class Catalog:
    """Manages a warehouse's views in the Spark catalog, named ``<prefix><layer>.<table>``."""

    def __init__(self, spark: SparkSession, folder: HadoopPath, prefix: str):
        self._spark = spark
        self._folder = folder
        self._prefix = prefix
        self._has_star_views = False

    def publish(self, tables: Mapping[str, TableFiles], names: Collection[str]) -> None:
        """Point the named views at the files of ``tables``. The star schema stays consistent if interrupted."""
        updates_star = not STAR_TABLES.keys().isdisjoint(names)
        makes_star_stale = not STAR_TABLES.keys().isdisjoint(tables) and not set(
            STAR_SOURCES
        ).isdisjoint(names)
        view_batches = []
        if updates_star:
            view_batches.append({_STAR_UNION_VIEW: _star_union_sql(tables)})
        if updates_star or makes_star_stale:
            view_batches.append({STAR_STATUS: _star_status_sql(tables)})
        view_batches.append(
            {name: tables[name].as_sql() for name in names if name not in STAR_TABLES}
        )
        if updates_star and not self._has_star_views:
            view_batches[-1] |= {name: self._part_of_star(name) for name in STAR_TABLES}

        for layer in {
            name.partition(".")[0] for views in view_batches for name in views
        }:
            self._spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self._prefix}{layer} LOCATION :folder",
                args={"folder": str(self._folder / layer)},
            )
        for views in view_batches:
            statements = [
                f"CREATE OR REPLACE VIEW {self._prefix}{name} AS {sql}"
                for name, sql in views.items()
            ]
            parallel_map(self._spark, self._spark.sql, statements)
        self._has_star_views |= updates_star

    def _part_of_star(self, name: str) -> str:
        columns = ", ".join(STAR_TABLES[name].names)
        return f"SELECT {columns} FROM {self._prefix}{_STAR_UNION_VIEW} WHERE dwh_table = '{name}'"


def _star_union_sql(tables: Mapping[str, TableFiles]) -> str:
    types = {
        field.name: field.dataType.simpleString()
        for schema in STAR_TABLES.values()
        for field in schema
    }
    selects = []
    for name, schema in STAR_TABLES.items():
        columns = (
            f"CAST({col if col in schema.names else 'NULL'} AS {dtype}) AS {col}"
            for col, dtype in types.items()
        )
        table_sql = tables.get(name, TableFiles(schema)).as_sql()
        selects.append(
            f"SELECT '{name}' AS dwh_table, {', '.join(columns)} FROM ({table_sql})"
        )
    return " UNION ALL ".join(selects)


def _star_status_sql(tables: Mapping[str, TableFiles]) -> str:
    outdated_sources = outdated_star_sources(tables)
    values_sql = ", ".join(
        f"('{name}', {name not in outdated_sources})" for name in STAR_SOURCES
    )
    return f"SELECT * FROM VALUES {values_sql} AS status(source_table, is_current)"
