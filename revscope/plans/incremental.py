"""Incrementally update edit totals per article and per registered editor, one batch at a time.

A batch is one calendar quarter of deliveries. It is finished once a later quarter begins, and is then permanently
merged into the totals. Until then, its edits are kept in a staging table that can still receive new edits.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revscope import filesystem
from revscope.functions.times import day_of
from revscope.operators.edits import explode_edits_by_kind, parse_edits
from revscope.sinks.tables import VersionedTable
from revscope.workspace import IntermediateTables

_DELIVERY_COLUMNS = ["record_id", "received_at"]


def batch_totals(edits: DataFrame) -> DataFrame:
    """Aggregate one batch of edits to ``(kind, name, n_edits, first_day, last_day, n_batches)``."""
    return (
        explode_edits_by_kind(edits, "day")
        .groupBy("kind", "name")
        .agg(
            F.count("*").alias("n_edits"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.lit(1).cast("long").alias("n_batches"),
        )
    )


def update_edit_totals(log: DataFrame, table_path: str) -> DataFrame:
    """Merge unprocessed deliveries into the table, oldest quarter first, and return the totals.

    The log may contain only new deliveries or also replay earlier ones. Deliveries in a finished quarter
    are ignored, and those in the open quarter count once even if replayed. The log is read once,
    and each quarter is committed separately.
    """
    spark = log.sparkSession
    totals, staging = _open_tables(spark, table_path)
    batched = log.withColumn(
        "batch", F.trunc(day_of("received_at"), "quarter").cast("string")
    )
    with IntermediateTables(spark, "edit-totals") as intermediates:
        new_edits = intermediates.store(
            parse_edits(
                _filter_pending_batches(batched, totals),
                "batch",
                *_DELIVERY_COLUMNS,
                "title",
                "editor",
                "day"
            )
        )
        staged_edits = (
            _filter_pending_batches(staging.read(), totals)
            if staging.exists
            else new_edits.limit(0)
        )
        staged_batches = _list_batches(staged_edits)
        pending_batches = sorted({*_list_batches(new_edits), *staged_batches})
        for batch in pending_batches:
            edits = new_edits.where(F.col("batch") == batch)
            if batch < max(pending_batches + totals.finished_batches):
                if batch in staged_batches:
                    edits = edits.unionByName(
                        staged_edits.join(edits, _DELIVERY_COLUMNS, "left_anti")
                    )
                totals.replace(_merge_totals(totals, edits), batch)
            elif batch in staged_batches:
                staging.upsert(edits, _DELIVERY_COLUMNS)
            else:
                staging.replace(edits)
        staging.create_if_missing(new_edits.schema)
    return read_edit_totals(spark, table_path)


def read_edit_totals(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the stored totals, including the staged edits of the open quarter."""
    totals, staging = _open_tables(spark, table_path)
    return (
        _merge_totals(totals, _filter_pending_batches(staging.read(), totals))
        if staging.exists
        else totals.read()
    )


def _open_tables(
    spark: SparkSession, table_path: str
) -> tuple[VersionedTable, VersionedTable]:
    return VersionedTable(spark, table_path), VersionedTable(
        spark, filesystem.join(table_path, "open_quarter")
    )


def _filter_pending_batches(df: DataFrame, totals: VersionedTable) -> DataFrame:
    return df.where(~F.col("batch").isin(totals.finished_batches))


def _list_batches(edits: DataFrame) -> list[str]:
    return [row.batch for row in edits.select("batch").distinct().collect()]


def _merge_totals(totals: VersionedTable, edits: DataFrame) -> DataFrame:
    if not totals.exists:
        return batch_totals(edits)
    return (
        totals.read()
        .unionByName(batch_totals(edits))
        .groupBy("kind", "name")
        .agg(
            F.sum("n_edits").alias("n_edits"),
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            F.sum("n_batches").alias("n_batches"),
        )
    )
