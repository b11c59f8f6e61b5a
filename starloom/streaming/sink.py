"""Write a stream to the warehouse with exactly-once semantics.

Spark may replay a micro-batch after a failure. Each batch ID is therefore committed atomically
with its data, and batches that are already committed are skipped.

A full load that overwrites a stream's target table also removes the streamed rows. Idempotent streams
then restart from the beginning of their source. All other streams fail until they are explicitly rewound.
"""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starloom.errors import WarehouseError
from starloom.sources.paths import HadoopPath
from starloom.sources.scratch import short_lived_results
from starloom.sources.tables import TableFiles
from starloom.sources.warehouse import WarehouseState, Update, Warehouse

# Refreshing a view lists all of the table's files, so streams do it in the background, at most once per interval.
VIEW_DELAY_SECONDS = 60


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that applies each micro-batch of ``rows`` to a ``table`` with the given ``layout``.

    ``kept_in`` names the table that is the source of truth for the streamed rows, if it is not ``table``.
    """

    warehouse: Warehouse
    table: str
    layout: TableFiles
    rows: DataFrame
    apply: Callable[[Update, DataFrame], None]
    output_mode: str = "append"
    kept_in: str | None = None
    is_repeatable: bool = False

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run, and return the target table."""
        try:
            self._start(availableNow=True).awaitTermination()
        finally:
            self.warehouse.publish_pending()
        return self.warehouse.table(self.table)

    def follow(self, interval: str) -> StreamingQuery:
        """Start a long-running query with a processing-time trigger ``interval``, such as ``"1 minute"``."""
        return self._start(processingTime=interval)

    def rewind(self) -> None:
        """Reset progress so that the next run reprocesses its source from the beginning with a new checkpoint."""
        with self.warehouse.update() as update:
            update.mark(
                self._mark, {"rewinds": self._progress(update.state)["rewinds"] + 1}
            )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch unless it has already been committed."""
        query_id = json.loads((self._checkpoint() / "metadata").read_text())["id"]
        with self.warehouse.update(view_delay=VIEW_DELAY_SECONDS) as update:
            progress = self._progress(update.state)
            if progress.get("query_id", query_id) != query_id:
                raise WarehouseError(
                    "CHECKPOINT_LOST",
                    f"The checkpoint of {self.table} is not the one that it was written from.",
                )
            self._require_same_table(update.state)
            if batch_id <= progress["batch_id"]:
                # A replayed batch must still be executed so that Spark commits its aggregation state.
                batch_df.write.format("noop").mode("append").save()
                return
            with short_lived_results():
                self.apply(update, batch_df)
            metadata = {
                "origin": self._origin(update.state),
                "tables": sorted({*progress["tables"], *update.changed}),
            }
            update.mark(
                self._mark,
                progress | metadata | {"query_id": query_id, "batch_id": batch_id},
            )

    @property
    def _mark(self) -> str:
        return f"stream/{self.table}"

    def _progress(self, state: WarehouseState) -> dict:
        return {"rewinds": 0, "batch_id": -1, "tables": []} | state.marks.get(
            self._mark, {}
        )

    def _origin(self, state: WarehouseState) -> str:
        return state.files(self.kept_in or self.table).origin

    def _was_replaced(self, state: WarehouseState) -> bool:
        progress = self._progress(state)
        return "origin" in progress and progress["origin"] != self._origin(state)

    def _require_same_table(self, state: WarehouseState) -> None:
        if self._was_replaced(state):
            message = f"{self.kept_in or self.table} was replaced, and the streamed rows with it. Rewind the stream."
            raise WarehouseError("TABLE_REPLACED", message)

    def _checkpoint(self) -> HadoopPath:
        rewind_count = self._progress(self.warehouse.state())["rewinds"]
        return (
            self.warehouse.root
            / "_streams"
            / (f"{self.table}.{rewind_count}" if rewind_count else self.table)
        )

    def _start(self, **trigger_options) -> StreamingQuery:
        if self.is_repeatable and self._was_replaced(self.warehouse.state()):
            self.rewind()
        with self.warehouse.update(view_delay=VIEW_DELAY_SECONDS) as update:
            self._require_same_table(update.state)
            update.create_if_missing(self.table, self.layout)
        # The previous run may have stopped before refreshing the views for its final batches.
        self.warehouse.publish_later(
            self._progress(update.state)["tables"], VIEW_DELAY_SECONDS
        )
        return (
            self.rows.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", str(self._checkpoint()))
            .foreachBatch(self.write_batch)
            .trigger(**trigger_options)
            .start()
        )
