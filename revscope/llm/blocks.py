"""Helpers for running vectorized NumPy and Arrow code on size-bounded blocks inside Spark tasks."""

import math
from collections.abc import Callable, Iterator, Mapping
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from revscope.session import shuffle_partitions

Columns = Mapping[str, np.ndarray | pa.Array]

BLOCK_BYTES = 2 * 2**20
PACKED_SCHEMA = "group bigint, records binary"

# Use several groups per partition so that hash partitioning distributes them evenly.
_GROUPS_PER_PARTITION = 4


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
    size_func: Callable[[pa.RecordBatch], int] = attrgetter("nbytes"),
) -> DataFrame:
    """Apply ``func`` to each block of rows. Only single-row blocks can exceed ``block_bytes``.

    For compressed rows, pass a ``size_func`` that returns the uncompressed size in bytes.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in _split_batch(batch, block_bytes, size_func):
                yield _to_record_batch(func(block))

    return df.mapInArrow(process_batches, schema)


def compute_num_groups(
    spark: SparkSession, n_records: int, records_per_group: int
) -> int:
    """Return a group count that averages at most ``records_per_group`` records and keeps all tasks busy."""
    return max(
        math.ceil(n_records / records_per_group),
        _GROUPS_PER_PARTITION * shuffle_partitions(spark),
    )


def pack_records(records: np.ndarray, group_ids: np.ndarray) -> Columns:
    """Pack fixed-width records into one ``PACKED_SCHEMA`` row per group for a much faster shuffle."""
    order = np.argsort(group_ids)
    unique_ids, start_indices = np.unique(group_ids[order], return_index=True)
    offsets = (np.append(start_indices, len(order)) * records.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(records.take(order).view(np.uint8)),
    ]
    return {
        "group": unique_ids.astype(np.int64),
        "records": pa.Array.from_buffers(pa.binary(), len(unique_ids), buffers),
    }


def map_groups(
    packed: DataFrame,
    dtype: np.dtype,
    func: Callable[[np.ndarray], Columns],
    schema: str,
) -> DataFrame:
    """Shuffle packed records and apply ``func`` to each group. The caller must keep group sizes bounded."""

    def process_group(group: pa.Table) -> pa.Table:
        records = np.frombuffer(b"".join(group["records"].to_pylist()), dtype)
        return pa.Table.from_batches([_to_record_batch(func(records))])

    return packed.groupBy("group").applyInArrow(process_group, schema)


def to_arrow_array(values: np.ndarray | pa.Array) -> pa.Array:
    """Convert to a Spark-compatible Arrow array, mapping uint64 hashes to int64 and matrix rows to lists."""
    if isinstance(values, pa.Array):
        return values
    flat = np.ascontiguousarray(values).ravel()
    column = pa.array(flat.view(np.int64) if flat.dtype == np.uint64 else flat)
    if values.ndim == 1:
        return column
    return pa.ListArray.from_arrays(
        np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], column
    )


def _split_batch(
    batch: pa.RecordBatch, block_bytes: int, size_func: Callable[[pa.RecordBatch], int]
) -> Iterator[pa.RecordBatch]:
    if batch.num_rows > 1 and size_func(batch) > block_bytes:
        yield from _split_batch(batch[: batch.num_rows // 2], block_bytes, size_func)
        yield from _split_batch(batch[batch.num_rows // 2 :], block_bytes, size_func)
    elif batch.num_rows:
        yield batch


def _to_record_batch(columns: Columns) -> pa.RecordBatch:
    return pa.record_batch(
        {name: to_arrow_array(values) for name, values in columns.items()}
    )
