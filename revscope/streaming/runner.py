"""Read the log as a stream and write streams to tables with exactly-once semantics."""

import posixpath
import threading
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from revscope import filesystem
from revscope.session import is_local, session_settings
from revscope.sinks.tables import VersionedTable
from revscope.sources.tables import SCHEMAS

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# A query copies the session config on startup, so jobs that share a session must start one at a time.
_START_LOCK = threading.Lock()


def read_log_stream(
    spark: SparkSession, path: str, max_files_per_batch: int = 1000
) -> DataFrame:
    """Stream raw records from a directory of incoming Parquet files, or from a single file."""
    if filesystem.is_file(spark, path):
        # The file source rejects a plain file path but accepts a glob that matches one file.
        parent_dir, filename = posixpath.split(path)
        path = filesystem.join(parent_dir, f"{{{filename}}}")
    reader = spark.readStream.schema(SCHEMAS["revision_log"]).option(
        "maxFilesPerTrigger", max_files_per_batch
    )
    return reader.parquet(path)


class StreamRunner:
    """Runs a job's streaming queries, storing their tables and checkpoints under one directory.

    A job restarted on the same directory resumes from its checkpoints. By default it processes all available
    data and exits; with a trigger interval in ``every``, such as ``"1 minute"``, it runs until stopped.
    """

    def __init__(self, spark: SparkSession, out_dir: str, every: str | None = None):
        self._spark = spark
        self._out_dir = out_dir
        self._trigger = {"processingTime": every} if every else {"availableNow": True}
        self._writers: dict[str, DataStreamWriter] = {}

    def table(self, name: str, schema: StructType | str) -> VersionedTable:
        """Get or create a table for upserts or overwrites. It is readable even before the first batch."""
        table = VersionedTable(self._spark, filesystem.join(self._out_dir, name))
        table.create_if_missing(
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        return table

    def append(self, name: str, df: DataFrame) -> Callable[[], DataFrame]:
        """Append a stream to a Parquet table. Returns a function that reads the committed rows."""
        path = filesystem.join(self._out_dir, name)
        self._writers[name] = df.writeStream.format("parquet").option("path", path)
        return lambda: self._spark.read.schema(df.schema).parquet(path)

    def upsert(
        self, name: str, df: DataFrame, keys: Sequence[str]
    ) -> Callable[[], DataFrame]:
        """Upsert a streaming aggregate into a table. Returns a function that reads the table.

        Each batch contains the new totals for the keys it changed, so replays are idempotent.
        """
        table = self.table(name, df.schema)
        self.on_change(name, df, lambda updates_df: table.upsert(updates_df, keys))
        return table.read

    def on_change(
        self, name: str, df: DataFrame, process_batch: Callable[[DataFrame], None]
    ) -> None:
        """Pass each batch of updated aggregate rows to ``process_batch``, which must be idempotent."""
        self._writers[name] = df.writeStream.outputMode("update").foreachBatch(
            lambda batch_df, _: process_batch(batch_df)
        )

    def add_batches(
        self,
        name: str,
        df: DataFrame,
        table: VersionedTable,
        process_batch: Callable[[DataFrame, int], None],
    ) -> None:
        """Pass each batch of a stateless stream and its ID to ``process_batch``, skipping committed batches.

        ``process_batch`` must finish by upserting into ``table`` with that ID, so replays are not applied twice.
        """

        def process_if_new(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id > table.last_stream_batch:
                process_batch(batch_df, batch_id)

        self._writers[name] = df.writeStream.foreachBatch(process_if_new)

    def run(self) -> None:
        """Start the queries and await termination. If one fails, the others are stopped too."""
        queries: list[StreamingQuery] = []
        try:
            with _START_LOCK, session_settings(
                self._spark, _stream_settings(self._spark)
            ):
                for name, writer in self._writers.items():
                    checkpoint_dir = filesystem.join(self._out_dir, "checkpoints", name)
                    queries.append(
                        writer.trigger(**self._trigger).start(
                            checkpointLocation=checkpoint_dir
                        )
                    )
            running = queries
            while running:
                running = [query for query in running if not query.awaitTermination(1)]
        finally:
            for query in queries:
                query.stop()


def _stream_settings(spark: SparkSession) -> dict[str, str]:
    """Return the startup config for streaming queries. Values set on the session override the defaults."""
    defaults = dict(_STATE_SETTINGS)
    if is_local(spark):
        # Each shuffle partition has its own state store, and Spark's default of 200 overloads a single machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return {key: spark.conf.get(key, default) for key, default in defaults.items()}
