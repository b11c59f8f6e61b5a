"""Run numpy and Arrow code inside tasks, a bounded amount of text at a time."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Working arrays take some tens of bytes per byte of text, so this keeps a task's memory small.
SLICE_BYTES = 2**20

Annotator = Callable[[pa.Array], Mapping[str, Any]]
BatchAggregator = Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]]


def annotate(
    docs: DataFrame,
    column: str,
    added: str,
    make_annotator: Callable[[], Annotator],
    slice_bytes: int = SLICE_BYTES,
    row_bytes: int = 0,
) -> DataFrame:
    """Add the columns ``added`` (in DDL) to every row, without a shuffle.

    Each task calls ``make_annotator`` once. The annotator gets slices of the string or binary
    ``column``, with null as empty, and returns the values of each added column by name. Input columns
    that have the name of an added one are replaced, and all others pass through.
    """
    fields = StructType.fromDDL(added)
    added_schema = to_arrow_schema(fields)
    kept = docs.drop(*fields.names).schema
    kept_places = [
        place for place, name in enumerate(docs.columns) if name in kept.names
    ]
    source = docs.columns.index(column)

    def annotate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        annotator = None
        for rows, texts in iter_text_slices(batches, source, slice_bytes, row_bytes):
            annotator = annotator or make_annotator()
            values = annotator(texts)
            columns = [
                pa.array(values[field.name], field.type) for field in added_schema
            ]
            yield pa.record_batch(
                [*rows.select(kept_places).columns, *columns],
                [*kept.names, *fields.names],
            )

    return rename_columns_by_position(docs).mapInArrow(
        annotate_partition, StructType([*kept, *fields])
    )


def sum_arrays(rows: DataFrame, size: int, tally: BatchAggregator) -> np.ndarray:
    """The sum of all arrays of a fixed ``size`` that ``tally`` yields in any task.

    A task adds up its own arrays, so it sends at most ``size`` rows, and at most that many are fetched.
    """

    def tally_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(tally(batches), np.zeros(size))
        yield pa.record_batch(
            {"slot": np.flatnonzero(total), "value": total[total != 0]}
        )

    partial = rows.mapInArrow(tally_partition, "slot long, value double")
    totals = partial.groupBy("slot").agg(F.sum("value").alias("value")).toArrow()
    return np.bincount(totals["slot"].to_numpy(), totals["value"].to_numpy(), size)


def rename_columns_by_position(df: DataFrame) -> DataFrame:
    """The table with its columns named ``_0``, ``_1`` and so on, which need no quoting and clash with nothing."""
    return df.toDF(*(f"_{place}" for place in range(len(df.columns))))


def iter_text_slices(
    batches: Iterable[pa.RecordBatch],
    column: str | int,
    slice_bytes: int = SLICE_BYTES,
    row_bytes: int = 0,
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Runs of whole rows of about ``slice_bytes``, each with its texts, in which null is empty.

    ``row_bytes`` is added to every row's size, for callers whose memory also grows with the rows.
    """
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy()
        for start, stop in chunk_by_size(
            sizes.astype(np.int64) + row_bytes, slice_bytes
        ):
            rows = batch.slice(start, stop - start)
            yield rows, rows.column(column).fill_null("")


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Cut positions into ranges whose sizes add up to at most ``limit``; a larger one stands alone."""
    ends = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] - sizes[start] + limit, "right")),
        )
        yield start, stop
        start = stop


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Regroup batches that are sorted by the integer ``key``, so that no key's rows are split.

    Each batch comes with the offsets of its groups. The caller must bound the size of a group.
    """
    pending: list[pa.RecordBatch] = []

    def joined() -> tuple[pa.RecordBatch, np.ndarray]:
        rows = pa.concat_batches(pending)
        return rows, run_offsets(rows.column(key).to_numpy())

    for batch in filter(len, batches):
        keys = batch.column(key)
        last_group = int(run_offsets(keys.to_numpy())[-2])
        if last_group or (pending and pending[-1].column(key)[-1] != keys[0]):
            pending.append(batch.slice(0, last_group))
            yield joined()
            pending = []
        pending.append(batch.slice(last_group))
    if pending:
        yield joined()


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts, followed by the number of values."""
    changes = np.ones(len(values) + 1, bool)
    changes[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(changes)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of several lists starts when they are laid end to end, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For lists laid end to end, the number of the list that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """An Arrow list column from lists laid end to end."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
