"""Run the steps of a load: write tables in parallel, commit them in order and log each one.

A step's table and its completion marker are committed atomically. After a failure or a crash, the
tables before the failed step are updated and all others are unchanged.
"""

import time
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, fields
from datetime import datetime, timezone
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation

from starloom.errors import LoadFailed, DataRejectedError, error_code
from starloom.loads.log import write_log
from starloom.sources.scratch import short_lived_results
from starloom.sources.tables import TableFiles
from starloom.sources.warehouse import Update, Warehouse

# Staging layer for completed tables that await a later step; a load does not publish them.
PENDING_LAYER = "pending"


@dataclass(frozen=True)
class RowCounts:
    """Row counts that a step reports to the load log."""

    rows_written: int
    rows_read: int | None = None
    rows_rejected: int = 0
    rows_discarded: int = 0


@dataclass(frozen=True)
class Step:
    """A unit of work that rebuilds the table ``<layer>.<table>`` within a transaction."""

    name: str
    build: Callable[[Update], RowCounts]


# Called with a step's name and transaction just before the commit. Raising aborts the load at that step.
ValidationHook = Callable[[str, Update], None]


def rebuild_and_count(
    update: Update, name: str, df: DataFrame, layout: TableFiles, gather: bool = True
) -> int:
    """Overwrite a table using ``Transaction.rebuild`` and return the row count observed during the write."""
    observation = Observation()
    update.rebuild(name, df, layout, gather, observation)
    return observation.get["rows"]


class LoadAttempt:
    """A single attempt at a load. Steps completed by an earlier attempt are not rerun."""

    def __init__(
        self,
        warehouse: Warehouse,
        load_id: str,
        run_no: int,
        gate: ValidationHook | None = None,
    ):
        self._warehouse = warehouse
        self._load_id = load_id
        self._run_no = run_no
        self._gate = gate
        self._job_tag = f"starloom-{load_id}-{run_no}"
        self._open_steps: dict[str, int] = {}
        self._totals = {field.name: 0 for field in fields(RowCounts)}
        self.visible_tables: list[str] = []

    def execute(self, phases: Sequence[Sequence[Step]]) -> None:
        """Run phases of mutually independent steps. Raises ``LoadFailed`` on the first failure."""
        start_time = time.monotonic()
        markers = self._warehouse.state().marks
        self._open_steps = {
            step.name: step_no
            for step_no, step in enumerate(
                (step for phase in phases for step in phase), start=1
            )
            if markers.get(_completion_marker(step)) != self._load_id
        }
        try:
            for phase in phases:
                self._run_phase(
                    [step for step in phase if step.name in self._open_steps]
                )
        except LoadFailed as error:
            for name in list(self._open_steps):
                self._close_step(name, status="skipped")
            self._log(
                seconds=time.monotonic() - start_time,
                **(_error_log_fields(error) | self._totals),
            )
            raise
        self._log(
            seconds=time.monotonic() - start_time, status="loaded", **self._totals
        )

    def _run_phase(self, steps: Sequence[Step]) -> None:
        spark = self._warehouse.spark
        start_time = time.monotonic()
        updates = [self._warehouse.update() for _ in steps]
        pool = ThreadPoolExecutor(max(len(steps), 1))
        try:
            futures = [
                pool.submit(inheritable_thread_target(spark)(self._build), step, update)
                for step, update in zip(steps, updates)
            ]
            for step, update, future in zip(steps, updates, futures):
                try:
                    log_fields = future.result()
                    self._commit(step, update)
                except Exception as error:
                    self._close_step(
                        step.name,
                        seconds=time.monotonic() - start_time,
                        **_error_log_fields(error),
                    )
                    raise LoadFailed(self._load_id, step.name, error) from error
                self._close_step(step.name, **log_fields)
        finally:
            # Any job still running or transaction still uncommitted belongs to a failed or skipped step.
            spark.sparkContext.cancelJobsWithTag(self._job_tag)
            pool.shutdown()
            for update in updates:
                update.discard()

    def _build(self, step: Step, update: Update) -> dict[str, Any]:
        start_time = time.monotonic()
        update.spark.sparkContext.addJobTag(self._job_tag)
        update.spark.sparkContext.setJobDescription(f"Load {step.name}")
        with short_lived_results():
            counts = step.build(update)
        return {
            "status": "loaded",
            "seconds": time.monotonic() - start_time,
            **asdict(counts),
        }

    def _commit(self, step: Step, update: Update) -> None:
        if self._gate:
            self._gate(step.name, update)
        update.mark(_completion_marker(step), self._load_id)
        update.commit()
        self.visible_tables += [
            name for name in update.changed if not name.startswith(f"{PENDING_LAYER}.")
        ]

    def _close_step(self, name: str, **log_fields: Any) -> None:
        layer, _, table = name.partition(".")
        for metric in self._totals:
            self._totals[metric] += log_fields.get(metric) or 0
        self._log(
            step_no=self._open_steps.pop(name),
            layer=layer,
            table_name=table,
            **log_fields,
        )

    def _log(self, **entry: Any) -> None:
        now = (
            datetime.now(timezone.utc)
            .replace(tzinfo=None)
            .isoformat(timespec="milliseconds")
        )
        run_fields = {
            "load_id": self._load_id,
            "run_no": self._run_no,
            "logged_at_utc": now,
        }
        write_log(self._warehouse, {**run_fields, **entry})


def _completion_marker(step: Step) -> str:
    return f"loaded_by/{step.name}"


def _error_log_fields(error: Exception) -> dict[str, Any]:
    return {
        "status": "failed",
        "error_code": error_code(error),
        "error_message": str(error),
        "rows_rejected": (
            error.rows_rejected if isinstance(error, DataRejectedError) else None
        ),
    }
