"""Store intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starloom.errors import WarehouseError
from starloom.sources.paths import ManagedFolder, HadoopPath, as_pattern

_scoped_folders: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "short_lived", default=None
)


def get_scratch_root(spark: SparkSession) -> HadoopPath:
    """This application's folder below ``spark.checkpoint.dir``.

    Only a local session may leave the setting unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and sc.master.partition("[")[0] != "local":
            raise WarehouseError(
                "NO_CHECKPOINT_DIR",
                "Set spark.checkpoint.dir to a folder that all executors share.",
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="starloom-"))
    return HadoopPath(spark, sc.getCheckpointDir())


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet in scratch storage and read it back.

    Besides truncating lineage, this gives Spark accurate size statistics for choosing between
    broadcast and shuffle joins, and lets later scans prune columns.
    """
    spark = df.sparkSession
    folder = get_scratch_root(spark).new_folder("stage")
    df.write.parquet(str(folder.path))
    if (scoped_folders := _scoped_folders.get()) is None:
        folder.remove_at_exit()
    else:
        scoped_folders.append(folder)
    return spark.read.schema(df.schema).parquet(as_pattern(folder.path))


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with the row count observed during the write."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, F.count("*").alias("rows")))
    return materialized_df, observation.get["rows"]


@contextmanager
def short_lived_results() -> Iterator[None]:
    """Delete the data this thread materializes inside the block on block exit instead of application exit.

    Use for work that persists its results to the warehouse, such as a micro-batch of a long-running stream.
    """
    folders: list[ManagedFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, preserving its partitions and their row order."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()
