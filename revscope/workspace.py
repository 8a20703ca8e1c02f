"""Storage for intermediate results that tolerates executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from revscope import filesystem
from revscope.session import is_local, session_settings

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_STEP_SETTINGS = {
    # Once a step's table is written, its upstream shuffle files are no longer needed.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Spark regenerates the plan description after each stage and retains those of the last 1,000 executions.
    "spark.sql.ui.explainMode": "simple",
}


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless the session is local."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="revscope-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def output_folder(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    """Return ``out_dir/name``, or a unique path under the shared directory if ``out_dir`` is not given."""
    if out_dir:
        return filesystem.join(out_dir, name)
    return filesystem.join(
        shared_folder(spark), "revscope", f"{name}-{uuid.uuid4().hex}"
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory, truncating its lineage."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(
    rows: DataFrame, *partition_by: str, add_to: str | None = None
) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, as an alternative to ``checkpoint``.

    A checkpoint inherits its plan's size estimate, which every join multiplies. A Parquet table gives
    the optimizer accurate size statistics and allows column pruning in downstream steps.
    With ``add_to``, the rows are appended to the table at that path and the full table is returned.
    """
    path = add_to or output_folder(rows.sparkSession, "step")
    rows.write.partitionBy(*partition_by).parquet(
        path, mode="append" if add_to else None
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def release_freed_memory() -> None:
    """Release unused memory to the OS. The allocators would otherwise hold their peak for the rest of a long job."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


class IntermediateTables:
    """Manages and cleans up a job's large intermediate tables.

    Use as a context manager. A step's shuffle files are deleted as soon as its table is written, and
    the tables are deleted on exit, except those written with ``keep``.
    """

    def __init__(self, spark: SparkSession, job: str):
        self._spark = spark
        self._root = output_folder(spark, job)
        self._folders = filesystem.ManagedDirectories(spark, self._root)
        self._kept: list[str] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._folders.keep_only(self._kept)
        release_freed_memory()

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize a DataFrame as a table that is deleted when the context exits."""
        return self._write(rows, self._folders.new_name())

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize a DataFrame as a table that is retained after the context exits."""
        self._kept.append(self._folders.new_name())
        return self._write(rows, self._kept[-1])

    def _write(self, rows: DataFrame, name: str) -> DataFrame:
        path = filesystem.join(self._root, name)
        release_freed_memory()
        with session_settings(self._spark, _STEP_SETTINGS):
            rows.write.parquet(path, compression="zstd")
        return self._spark.read.schema(rows.schema).parquet(path)
