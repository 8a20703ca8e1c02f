"""Document keys and helpers for joining operator results back to the input rows.

A ``doc_id`` may be null or duplicated, so a document's ``key`` also includes a hash of its text. Rows
with the same id and text share a key. Keys sort by id, with null ids last.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revscope.operators.joins import join_summary

KEY_TYPE = "struct<id: bigint, variant: int>"
KEY_SCHEMA = f"key {KEY_TYPE}"
KEY_FIELDS = [("id", "<i8"), ("variant", "<i4")]

_MAX_ID = 2**63 - 1


def document_key() -> Column:
    """Build the ``key`` column from ``doc_id`` and ``text``."""
    non_null_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_MAX_ID))
    return F.struct(non_null_id.alias("id"), F.hash("text").alias("variant")).alias(
        "key"
    )


def select_keyed_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``(key, doc_id, text)`` and ``extra_cols``, dropping other input columns to avoid name collisions."""
    return docs.select(
        document_key(), F.col("doc_id").cast("bigint"), "text", *extra_cols
    )


def join_results(texts: DataFrame, results: DataFrame, how: str = "inner") -> DataFrame:
    """Join results with one row per ``key`` to wide rows, using the same plan regardless of data size.

    Results grow with the corpus and their compressed size understates their memory footprint, so they
    are never broadcast. A shuffle hash join avoids sorting the texts.
    """
    return join_summary(texts, results.hint("shuffle_hash"), "key", how)


def with_results(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join results to documents, nesting the original document columns in a ``row`` struct."""
    return join_results(
        docs.select(document_key(), F.struct("*").alias("row")), results, how
    )


def drop_by_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop documents whose ``key`` appears in ``keys``, preserving all columns."""
    return with_results(docs, keys.select("key").distinct(), "left_anti").select(
        "row.*"
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if it is used inside an array function."""
    return F.transform(F.array(value), func)[0]


def allocate_records(
    dtype: np.dtype, keys: pa.StructArray, rows: np.ndarray
) -> np.ndarray:
    """Allocate a structured array and fill its leading ``KEY_FIELDS`` with the keys of the given rows."""
    records = np.empty(len(rows), dtype)
    for name, _ in KEY_FIELDS:
        records[name] = keys.field(name).to_numpy()[rows]
    return records


def extract_keys(records: np.ndarray) -> pa.StructArray:
    """Extract the ``KEY_FIELDS`` of a structured array as an Arrow ``key`` column."""
    names = [name for name, _ in KEY_FIELDS]
    return pa.StructArray.from_arrays(
        [np.ascontiguousarray(records[name]) for name in names], names
    )
