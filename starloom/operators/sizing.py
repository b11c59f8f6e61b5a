"""Size partitions so the number of rows per task stays bounded as tables grow.

Spark sizes tasks by compressed bytes and never exceeds the session's shuffle partition count. A sales
line takes about 10 bytes in Parquet but over 100 in a sort or hash table, so default-sized tasks
grow to gigabytes and spill. These settings affect only speed, memory and disk usage.
"""

import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.skew import input_sizes, shuffle_partition_count

TASK_BYTES_SETTING = "spark.starloom.taskInputBytes"
DEFAULT_TASK_BYTES = 8 * 2**20

_MAX_TASKS = 100_000

# Contexts may overlap across threads. The first to enter saves the session's settings; the last to exit restores them.
_lock = threading.Lock()
_active_contexts: Counter[SparkSession] = Counter()
_original_settings: dict[SparkSession, dict[str, str | None]] = {}


def task_count(df: DataFrame) -> int:
    """Return the target task count for ``df`` based on its input file sizes, ignoring inputs of unknown size."""
    unknown_size = (
        df.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    known_bytes = sum(size for size in input_sizes(df) if size < unknown_size)
    return min(known_bytes // _task_bytes(df.sparkSession) + 1, _MAX_TASKS)


def join_partition_count(df: DataFrame) -> int | None:
    """Return the partition count for a join that shuffles ``df``, or ``None`` if Spark's default is sufficient."""
    target = task_count(df)
    current = shuffle_partition_count(df)
    # Adaptive query execution coalesces partitions but keeps roughly one per core.
    return (
        max(target, current)
        if target > min(current, df.sparkSession.sparkContext.defaultParallelism)
        else None
    )


@contextmanager
def bounded_tasks(df: DataFrame) -> Iterator[None]:
    """Temporarily tune scan and shuffle partitioning for a table the size of ``df``.

    Unlike ``repartition``, this adds no shuffle and preserves partial aggregation. Finer-grained settings are kept.
    """
    spark, num_tasks = df.sparkSession, task_count(df)
    if num_tasks == 1:
        yield
        return
    with _lock:
        settings = _partition_settings(
            spark, max(num_tasks, shuffle_partition_count(df))
        )
        _original_settings.setdefault(
            spark, {key: spark.conf.get(key, None) for key in settings}
        )
        _active_contexts[spark] += 1
        _apply_settings(spark, settings)
    try:
        yield
    finally:
        with _lock:
            _active_contexts[spark] -= 1
            if not _active_contexts[spark]:
                del _active_contexts[spark]
                _apply_settings(spark, _original_settings.pop(spark))


def _partition_settings(spark: SparkSession, width: int) -> dict[str, str | None]:
    as_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    task_bytes = _task_bytes(spark)
    limits = {
        "spark.sql.files.maxPartitionBytes": task_bytes,
        "spark.sql.files.openCostInBytes": task_bytes // 64,
        # Rows are larger in shuffle files than in Parquet.
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": task_bytes * 2,
    }
    sizes = {
        key: str(min(limit, as_bytes(spark.conf.get(key, None) or str(limit))))
        for key, limit in limits.items()
    }
    return {
        **sizes,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(width),
    }


def _apply_settings(spark: SparkSession, settings: dict[str, str | None]) -> None:
    for key, value in settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def _task_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES)))
