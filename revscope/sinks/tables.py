"""Parquet sinks: plain tables and versioned tables that remain readable during writes."""

import json
import operator
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from revscope import filesystem
from revscope.operators.frames import union_all
from revscope.operators.sifting import prefilter_by_keys, anti_join_keys
from revscope.operators.sizing import MIN_PREFILTER_BYTES, limit

# Minimum number of layers merged in one compaction.
COMPACTION_THRESHOLD = 4


def publish_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet table and read it back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@dataclass(frozen=True)
class _Commit:
    number: int = 0
    schema: dict | None = None
    keys: list[str] = field(default_factory=list)
    layers: list[str] = field(default_factory=list)
    batches: list[str] = field(default_factory=list)
    last_stream_batch: int = -1


class VersionedTable:
    """A single-writer Parquet table with atomic commits.

    Overwriting a directory deletes the old data before the new data is durable. Instead, each change
    is written to a new directory, and a small commit file, written last, lists the table's directories.
    If a job fails at any point, readers see either the previous version or the new one.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root
        self._commits = filesystem.join(root, "commits")
        self._folders = filesystem.ManagedDirectories(spark, root)
        self._commit = self._newest_commit()

    @property
    def exists(self) -> bool:
        """Whether the table has at least one commit."""
        return self._commit.number > 0

    @property
    def finished_batches(self) -> list[str]:
        """The batch IDs committed by ``replace``."""
        return list(self._commit.batches)

    @property
    def last_stream_batch(self) -> int:
        """The latest micro-batch ID committed by ``upsert``, or -1 if there is none."""
        return self._commit.last_stream_batch

    def unused_folders(self) -> list[str]:
        """List data directories not referenced by the current version.

        Each run cleans up only its own directories, so those from earlier runs remain.
        """
        data_dirs = filesystem.matches(
            self._spark, filesystem.join(self._root, "rows-*")
        )
        return [
            path
            for path in data_dirs
            if path.rpartition("/")[2] not in self._commit.layers
        ]

    def create_if_missing(self, schema: StructType) -> None:
        """Create an empty table if it does not already exist."""
        if not self.exists:
            self._publish(schema=schema.jsonValue())

    def read(
        self, predicate: Column | None = None, *, replaced: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of the latest commit loaded or written by this instance.

        ``predicate`` is pushed down to the scan of every layer. If it matches a row, it must also match
        the rows that supersede it. To skip the key lookup, pass ``replaced`` with the exact set of
        superseded keys in the base layer. These keys must be non-null.
        """
        if not self.exists:
            raise FileNotFoundError(f"no table has been committed at {self._root}")
        schema = StructType.fromJson(self._commit.schema)
        return self._merged(
            self._commit.layers, schema, self._commit.keys, predicate, replaced
        )

    def replace(self, rows: DataFrame, batch_id: str | None = None) -> None:
        """Overwrite the table with ``rows``, which may be derived from ``read()``.

        If given, ``batch_id`` is marked as finished in the same commit, keeping it consistent with the data.
        """
        batches = self.finished_batches + ([batch_id] if batch_id else [])
        self._publish(
            schema=rows.schema.jsonValue(),
            keys=[],
            layers=[self._write(rows)],
            batches=batches,
        )

    def upsert(
        self, rows: DataFrame, keys: Sequence[str], stream_batch_id: int = -1
    ) -> None:
        """Idempotently insert or replace the rows for each key in ``rows``, leaving other keys unchanged.

        Only the changes are written, as a new delta layer. A layer is compacted only once newer layers
        total at least half its size, so the layer count stays logarithmic and small updates do not
        rewrite a large table. Compacted layers are sorted by key to enable data skipping.
        """
        layers = [*self._commit.layers, self._write(rows)]
        sizes = [
            filesystem.size(self._spark, filesystem.join(self._root, name))
            for name in layers
        ]
        for start in range(len(layers) - COMPACTION_THRESHOLD + 1):
            if 2 * sum(sizes[start + 1 :]) >= sizes[start]:
                layers[start:] = [
                    self._write(
                        self._merged(layers[start:], rows.schema, keys).sort(*keys)
                    )
                ]
                break
        last_batch_id = max(stream_batch_id, self.last_stream_batch)
        self._publish(
            schema=rows.schema.jsonValue(),
            keys=list(keys),
            layers=layers,
            last_stream_batch=last_batch_id,
        )

    def _merged(
        self,
        layer_names: Sequence[str],
        schema: StructType,
        keys: Sequence[str],
        predicate: Column | None = None,
        replaced: DataFrame | None = None,
    ) -> DataFrame:
        reader = self._spark.read.schema(schema)
        layers = [
            reader.parquet(filesystem.join(self._root, name)) for name in layer_names
        ] or [reader.parquet()]
        delta_bytes = sum(
            filesystem.size(self._spark, filesystem.join(self._root, name))
            for name in layer_names[1:]
        )
        use_prefilter = delta_bytes >= limit(self._spark, MIN_PREFILTER_BYTES)
        filtered_layers = [
            layer if predicate is None else layer.where(predicate) for layer in layers
        ]
        return _latest_per_key(filtered_layers, keys, use_prefilter, replaced)

    def _write(self, rows: DataFrame) -> str:
        layer_name = self._folders.new_name()
        rows.write.parquet(filesystem.join(self._root, layer_name))
        return layer_name

    def _publish(self, **changes) -> None:
        previous = self._commit
        commit = replace(previous, number=previous.number + 1, **changes)
        path = filesystem.join(self._commits, f"{commit.number:012d}.json")
        filesystem.publish_text(self._spark, path, json.dumps(asdict(commit)))
        self._commit = commit
        # Retain the previous version for in-flight reads.
        self._folders.keep_only([*previous.layers, *commit.layers])

    def _newest_commit(self) -> _Commit:
        path = filesystem.find_last_match(
            self._spark, filesystem.join(self._commits, "*.json")
        )
        return (
            _Commit(**json.loads(filesystem.read_text(self._spark, path)))
            if path
            else _Commit()
        )


def _latest_per_key(
    layers: Sequence[DataFrame],
    keys: Sequence[str],
    use_prefilter: bool,
    replaced: DataFrame | None,
) -> DataFrame:
    """Merge layers, taking each key's rows from the latest layer that contains it.

    The base layer is only filtered by the changed keys, so it needs no shuffle when there are few.
    For large deltas, prefiltering limits the shuffle to rows that may have been superseded.
    """
    base, *deltas = layers
    if not deltas:
        return base
    changes = union_all(
        layer.withColumn("_layer", F.lit(index)) for index, layer in enumerate(deltas)
    )
    if replaced is None:
        join_cond = reduce(
            operator.and_,
            (F.col(f"old.{key}").eqNullSafe(F.col(f"new.{key}")) for key in keys),
        )
        replaced = (
            base.select(*keys)
            .alias("old")
            .join(changes.alias("new"), join_cond, "left_semi")
        )
        *unmatched, candidates = (
            prefilter_by_keys(base, replaced, keys) if use_prefilter else [base]
        )
        unchanged = union_all(
            [
                *unmatched,
                candidates.alias("old").join(
                    changes.alias("new"), join_cond, "left_anti"
                ),
            ]
        )
    else:
        unchanged = anti_join_keys(base, replaced, keys)
    if len(deltas) > 1:
        newest_first = Window.partitionBy(*keys).orderBy(F.desc("_layer"))
        changes = changes.withColumn("_age", F.rank().over(newest_first)).where(
            "_age = 1"
        )
    return unchanged.union(changes.select(base.columns))
