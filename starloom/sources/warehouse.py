"""A warehouse of Parquet tables with atomic multi-table commits.

Overwriting a Parquet directory in place loses the table if the job fails. Instead, every write goes
to a new directory, and a small numbered commit file in ``_commits`` lists the directories of each
table. Readers use the latest commit, so they never see a partially written table. Commit files also
store *marks*: progress metadata that must be updated atomically with the tables.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.errors import WarehouseError
from starloom.sources.catalog import Catalog
from starloom.sources.paths import ManagedFolder, HadoopPath
from starloom.sources.scratch import get_scratch_root
from starloom.sources.tables import TableFiles


@dataclass(frozen=True)
class WarehouseState:
    """A snapshot of a warehouse's tables and marks at one commit."""

    number: int = 0
    tables: Mapping[str, TableFiles] = field(default_factory=dict)
    marks: Mapping[str, Any] = field(default_factory=dict)

    def files(self, name: str) -> TableFiles:
        """Return the files of the table named ``<layer>.<table>``."""
        if name not in self.tables:
            raise WarehouseError("MISSING_TABLE", f"The warehouse has no table {name}.")
        return self.tables[name]


class Warehouse:
    """A directory of tables named ``<layer>.<table>``, exposed as SQL views with the same names.

    ``catalog_prefix`` is prepended to each layer name in the Spark catalog, so that multiple
    warehouses can share one catalog.
    """

    def __init__(self, spark: SparkSession, folder: str, catalog_prefix: str = ""):
        self.spark = spark
        self.root = HadoopPath(spark, folder)
        self.catalog_prefix = catalog_prefix
        self._known = WarehouseState()
        self._catalog = Catalog(spark, self.root / "_catalog", catalog_prefix)
        self._unpublished: set[str] = set()
        self._timer: threading.Timer | None = None
        self._publishing = threading.Lock()
        self._scheduling = threading.Lock()

    @classmethod
    def sandbox(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared scratch directory, with a unique catalog prefix."""
        name = f"sandbox_{uuid.uuid4().hex[:12]}"
        return cls(
            spark, str(get_scratch_root(spark) / name), catalog_prefix=f"{name}_"
        )

    def state(self) -> WarehouseState:
        """Return the latest committed state, using exponential search to avoid listing the commit log."""
        cached_state = self._known
        commit_number, step = cached_state.number, 1
        while step:
            if self._commit_file(commit_number + step).exists():
                commit_number = commit_number + step
                step = step * 2
            else:
                step //= 2
        if commit_number != cached_state.number:
            commit_data = json.loads(self._commit_file(commit_number).read_text())
            tables = {
                name: TableFiles.from_json(files)
                for name, files in commit_data["tables"].items()
            }
            cached_state = self._known = WarehouseState(
                commit_number, tables, commit_data["marks"]
            )
        return cached_state

    def table(self, name: str, *include_hidden: str) -> DataFrame:
        """Read a table's current snapshot, including the given hidden columns. Later commits do not affect it."""
        files = self.state().files(name)
        return files.read(self.spark).drop(
            *set(files.hidden).difference(include_hidden)
        )

    def view(self, name: str) -> DataFrame:
        """Read a table through its view in the Spark catalog, as SQL users do."""
        return self.spark.table(self.catalog_prefix + name)

    def update(self, view_delay: float = 0) -> Update:
        """Begin a transaction for a ``with`` block. Views refresh within ``view_delay`` seconds of the commit."""
        return Update(self, view_delay)

    def publish(self, names: Iterable[str] | None = None) -> None:
        """Refresh the catalog views of the given tables, or of all tables by default."""
        with self._publishing:
            tables = self.state().tables
            self._catalog.publish(tables, list(tables if names is None else names))

    def publish_later(self, names: Iterable[str], delay_seconds: float) -> None:
        """Schedule a background view refresh within ``delay_seconds``, batching all requests made until then."""
        with self._scheduling:
            self._unpublished.update(names)
            if self._unpublished and self._timer is None:
                self._timer = threading.Timer(delay_seconds, self.publish_pending)
                self._timer.daemon = True
                self._timer.start()

    def publish_pending(self) -> None:
        """Immediately refresh the views queued by ``publish_later``."""
        with self._scheduling:
            if self._timer:
                self._timer.cancel()
            names, self._unpublished, self._timer = self._unpublished, set(), None
        self.publish(names)

    def unused_folders(self) -> list[str]:
        """List directories from superseded or aborted loads that no table references.

        Readers and running jobs may still be using them, so deletion is left to the warehouse owner.
        """
        referenced = {
            load for files in self.state().tables.values() for load in files.loads()
        }
        return [
            folder
            for folder in self.root.glob("*/*/load=*")
            if folder not in referenced
        ]

    def advance(self, state: WarehouseState) -> bool:
        """Try to commit ``state``. Return ``False`` if another writer has already used its commit number."""
        tables = {name: files.to_json() for name, files in state.tables.items()}
        payload = json.dumps({"tables": tables, "marks": state.marks})
        return self._commit_file(state.number).write_new(payload)

    def _commit_file(self, commit_number: int) -> HadoopPath:
        return self.root / "_commits" / f"{commit_number:012d}.json"


class Update:
    """An atomic set of changes to tables and marks.

    Reads see the snapshot from the start of the transaction, plus the transaction's own writes.
    Exiting the ``with`` block commits and publishes the changes; an exception rolls them back.
    """

    def __init__(self, warehouse: Warehouse, view_delay: float = 0):
        self.warehouse = warehouse
        self._view_delay = view_delay
        self.spark = warehouse.spark
        self.changed: dict[str, TableFiles] = {}
        self._base = warehouse.state()
        self._marks: dict[str, Any] = {}
        self._folders: list[ManagedFolder] = []
        self._opened: dict[TableFiles, DataFrame] = {}

    def __enter__(self) -> Update:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_value is not None:
            self.discard()
            return
        self.commit()
        if self._view_delay:
            self.warehouse.publish_later(self.changed, self._view_delay)
        else:
            self.warehouse.publish(self.changed)

    @property
    def state(self) -> WarehouseState:
        """The base snapshot with this transaction's changes applied."""
        return self._applied_to(self._base)

    def table(self, name: str, partitions: Iterable[Any] | None = None) -> DataFrame:
        """Read a table or selected partitions within this transaction, including hidden columns."""
        files = (
            self.state.files(name)
            if partitions is None
            else self.state.files(name).only(partitions)
        )
        # Reuse the DataFrame to avoid listing the table's files again.
        if files not in self._opened:
            self._opened[files] = files.read(self.spark)
        return self._opened[files]

    def mark(self, name: str, value: Any) -> None:
        """Store a JSON-serializable value in the commit metadata."""
        self._marks[name] = value

    def adopt(self, name: str, files: TableFiles) -> None:
        """Register existing Parquet files as a table's entire contents, without copying them."""
        self.changed[name] = replace(files, origin=uuid.uuid4().hex, revision=0)

    def create_if_missing(self, name: str, layout: TableFiles) -> None:
        """Create an empty table if it does not exist."""
        if name not in self.state.tables:
            self.adopt(name, layout)

    def replace(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> None:
        """Overwrite a table, creating it if it does not exist."""
        self.rebuild(name, rows, TableFiles(rows.schema, partition_by=partition_by))

    def rebuild(
        self,
        name: str,
        rows: DataFrame,
        layout: TableFiles,
        rebalance: bool = True,
        metrics: Observation | None = None,
    ) -> None:
        """Overwrite a table like ``replace``, using an explicit schema and layout.

        If ``rebalance`` is false, a sorted table is not shuffled: each task sorts and writes its own rows.
        ``metrics`` records the output row count as ``rows``.
        """
        self.adopt(
            name, layout.plus(self._write(name, rows, layout, rebalance, metrics))
        )

    def rewrite(self, name: str, subset: TableFiles) -> None:
        """Compact a subset of a table's directories into a new one. The data and version are unchanged."""
        files = self.state.files(name)
        folders_to_compact = set(subset.folders)
        retained = tuple(
            folder for folder in files.folders if folder not in folders_to_compact
        )
        self.changed[name] = replace(
            files,
            folders=retained
            + self._write(name, subset.read(self.spark), files).folders,
        )

    def record_sources(self, name: str, sources: Iterable[str]) -> None:
        """Record the current versions of ``sources`` as the table's lineage."""
        state = self.state
        versions = tuple((source, state.files(source).version) for source in sources)
        self.changed[name] = replace(state.files(name), sources=versions)

    def append(self, name: str, rows: DataFrame) -> None:
        """Append rows to a table."""
        self.replace_partitions(name, [], rows)

    def replace_partitions(
        self, name: str, partition_values: Iterable[Any], rows: DataFrame
    ) -> None:
        """Drop the given partitions, then append ``rows``. All other files are left unchanged."""
        files = self.state.files(name)
        self.changed[name] = files.without(partition_values).plus(
            self._write(name, rows, files)
        )

    def split(
        self,
        rows: DataFrame,
        is_good: Column,
        good: tuple[str, Sequence[str]],
        bad: tuple[str, Sequence[str]],
        append: bool = False,
    ) -> TableFiles:
        """Route rows to two tables, each given as (name, columns), in one pass. Return the valid rows' files."""
        folder = self._new_folder(good[0])
        labeled_df = rows.withColumn(
            "verdict", F.when(is_good, "good").otherwise("bad")
        )
        _create_writer(labeled_df).partitionBy("verdict").parquet(str(folder))
        register_files = self._extend if append else self.adopt
        for label, (name, columns) in {"bad": bad, "good": good}.items():
            schema = StructType([rows.schema[column] for column in columns])
            output_files = TableFiles(schema, tuple(folder.glob(f"verdict={label}")))
            register_files(name, output_files)
        return output_files

    def commit(self) -> None:
        """Commit the changes, or fail if a concurrent writer has modified the same tables or marks."""
        while self.changed or self._marks:
            latest_state = self.warehouse.state()
            conflicts = [
                *(
                    name
                    for name in self.changed
                    if latest_state.tables.get(name) != self._base.tables.get(name)
                ),
                *(
                    name
                    for name in self._marks
                    if latest_state.marks.get(name) != self._base.marks.get(name)
                ),
            ]
            if conflicts:
                self.discard()
                raise WarehouseError(
                    "CONCURRENT_CHANGE",
                    f"Another job has changed {', '.join(conflicts)}.",
                )
            # The commit file may exist from here on, so a later error must not delete these directories.
            staged_folders, self._folders = self._folders, []
            if self.warehouse.advance(self._applied_to(latest_state)):
                return
            self._folders = staged_folders

    def discard(self) -> None:
        """Roll back uncommitted changes and delete their staged directories."""
        self.changed, self._marks = {}, {}
        while self._folders:
            self._folders.pop().remove()

    def _applied_to(self, state: WarehouseState) -> WarehouseState:
        tables = {**state.tables, **self.changed}
        return WarehouseState(state.number + 1, tables, {**state.marks, **self._marks})

    def _extend(self, name: str, files: TableFiles) -> None:
        existing_files = self.state.tables.get(name)
        self.changed[name] = existing_files.plus(files) if existing_files else files

    def _new_folder(self, name: str) -> HadoopPath:
        timestamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
        folder = (self.warehouse.root / name.replace(".", "/")).new_folder(
            f"load={timestamp}"
        )
        self._folders.append(folder)
        return folder.path

    def _write(
        self,
        name: str,
        rows: DataFrame,
        layout: TableFiles,
        rebalance: bool = True,
        metrics: Observation | None = None,
    ) -> TableFiles:
        folder = self._new_folder(name)
        partition_by = layout.partition_by
        if partition_by and layout.sort_by and rebalance:
            # Rebalance so that small partitions produce one file and large ones are split across many.
            rows = rows.hint("rebalance", partition_by)
        if metrics is not None:
            # Count after the last shuffle, because upstream tasks may be retried and would double-count.
            rows = rows.observe(metrics, F.count("*").alias("rows"))
        if partition_by is None:
            _create_writer(rows).parquet(str(folder))
            return TableFiles(rows.schema, (str(folder),))
        if layout.sort_by:
            rows = rows.sortWithinPartitions(partition_by, layout.sort_by)
        _create_writer(rows).partitionBy(partition_by).parquet(str(folder))
        return TableFiles(
            rows.schema, tuple(folder.glob(f"{partition_by}=*")), partition_by
        )


def _create_writer(rows: DataFrame) -> DataFrameWriter:
    """Create a writer that uses the session's compression codec if set, and Zstandard otherwise."""
    codec = rows.sparkSession.conf.get("spark.sql.parquet.compression.codec", None)
    return rows.write.option("compression", codec or "zstd")
