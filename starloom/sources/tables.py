"""Metadata for the Parquet directories that make up a stored table."""

from __future__ import annotations

import posixpath
from collections.abc import Iterable
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starloom.errors import WarehouseError
from starloom.sources.paths import as_pattern

# Spark's placeholder for a null partition value in directory names.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class TableFiles:
    """A table's schema and data directories: ``<table>/load=<id>``, or ``.../<column>=<value>`` if partitioned.

    If ``sort_by`` is set, rows are rebalanced by partition and sorted before writing. ``hidden`` columns are visible
    only to internal jobs. ``origin`` identifies the last full overwrite, ``revision`` counts data changes since
    then, and ``sources`` holds the name and ``version`` of each upstream table.
    """

    schema: StructType
    folders: tuple[str, ...] = ()
    partition_by: str | None = None
    sort_by: str | None = None
    hidden: tuple[str, ...] = ()
    origin: str = ""
    revision: int = 0
    sources: tuple[tuple[str, str], ...] = ()

    @classmethod
    def from_json(cls, data: dict[str, Any]) -> TableFiles:
        """Deserialize table metadata produced by ``to_json``."""
        kwargs = {name: _to_hashable(value) for name, value in data.items()}
        return cls(**kwargs | {"schema": StructType.fromJson(data["schema"])})

    def to_json(self) -> dict[str, Any]:
        """Serialize the table metadata for a commit file."""
        return vars(self) | {"schema": self.schema.jsonValue()}

    @property
    def version(self) -> str:
        """The version identifier of the table's data. Compaction does not change it."""
        return f"{self.origin}+{self.revision}"

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows and columns. Filters on the partition column benefit from partition pruning."""
        if not self.folders:
            return spark.sql(replace(self, hidden=()).as_sql())
        reader = spark.read.schema(self.schema)
        if self.partition_by is None:
            return reader.parquet(*map(as_pattern, self.folders))
        df = reader.option("basePath", self._table_folder()).parquet(
            *map(as_pattern, self.folders)
        )
        return df.select(*self.schema.names)

    def as_sql(self) -> str:
        """Build a SQL query that selects all rows, excluding hidden columns."""
        visible_fields = (
            field for field in self.schema if field.name not in self.hidden
        )
        column_types = {
            f"`{field.name}`": field.dataType.simpleString() for field in visible_fields
        }
        if not self.folders:
            null_columns = (
                f"CAST(NULL AS {data_type}) AS {name}"
                for name, data_type in column_types.items()
            )
            return f"SELECT {', '.join(null_columns)} WHERE false"
        options = (
            f" WITH ('basePath' = {self._table_folder()!r})"
            if self.partition_by
            else ""
        )
        columns = ", ".join(
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in column_types.items()
        )
        return f"SELECT {columns} FROM parquet.`{self._pattern()}`{options}"

    def partitions(self) -> dict[str | None, list[str]]:
        """Map each partition value, as a string, to its directories."""
        folders_by_partition: dict[str | None, list[str]] = {}
        for folder in self.folders:
            folders_by_partition.setdefault(parse_partition_value(folder), []).append(
                folder
            )
        return folders_by_partition

    def loads(self) -> set[str]:
        """Return the ``load=<id>`` directories that contain the table's files."""
        return {
            (
                folder
                if posixpath.basename(folder).startswith("load=")
                else posixpath.dirname(folder)
            )
            for folder in self.folders
        }

    def only(self, partition_values: Iterable[Any]) -> TableFiles:
        """Return a copy restricted to the given partitions."""
        selected = {None if value is None else str(value) for value in partition_values}
        return replace(
            self,
            folders=tuple(
                folder
                for folder in self.folders
                if parse_partition_value(folder) in selected
            ),
        )

    def without(self, partition_values: Iterable[Any]) -> TableFiles:
        """Return a copy that excludes the given partitions."""
        excluded_folders = set(self.only(partition_values).folders)
        return self._changed_to(
            tuple(folder for folder in self.folders if folder not in excluded_folders)
        )

    def plus(self, new_files: TableFiles) -> TableFiles:
        """Return a copy with ``new_files`` appended. The schema and partitioning must match."""
        expected = self._layout()
        actual = new_files._layout()
        if expected != actual:
            raise WarehouseError(
                "SCHEMA_MISMATCH", f"Cannot add {actual} to a table of {expected}."
            )
        return self._changed_to(self.folders + new_files.folders)

    def _changed_to(self, folders: tuple[str, ...]) -> TableFiles:
        return replace(
            self, folders=folders, revision=self.revision + (folders != self.folders)
        )

    def _layout(self) -> str:
        partitioning = f" by {self.partition_by}" if self.partition_by else ""
        return self.schema.simpleString() + partitioning

    def _pattern(self) -> str:
        if len(self.folders) == 1:
            return as_pattern(self.folders[0])
        parent = posixpath.dirname(posixpath.commonprefix(self.folders))
        alternatives = ",".join(
            as_pattern(folder.removeprefix(f"{parent}/")) for folder in self.folders
        )
        return f"{as_pattern(parent)}/{{{alternatives}}}"

    def _table_folder(self) -> str:
        return self.folders[0].rpartition("/load=")[0]


def parse_partition_value(folder: str) -> str | None:
    """Return the partition value in a directory path as a string, or ``None`` for the null partition."""
    value = folder.rpartition("=")[2]
    return None if value == _NULL_PARTITION else value


def _to_hashable(value: Any) -> Any:
    return tuple(map(_to_hashable, value)) if isinstance(value, list) else value
