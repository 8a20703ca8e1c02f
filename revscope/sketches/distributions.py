"""Approximate percentiles and heavy hitters for long-tailed distributions."""

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope.functions.times import year_of
from revscope.operators.edits import explode_edits_by_kind, parse_edits
from revscope.operators.revisions import timestamped_revisions
from revscope.workspace import materialize

PERCENTILES = (25, 50, 75, 90, 99)


def activity_quantiles(
    revisions: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate yearly percentiles of edits per account, edits per article and article size.

    Each estimate is an observed value, with a relative rank error of at most ``1 / accuracy``.
    """
    edits = timestamped_revisions(
        revisions, year_of().alias("year"), "title", "editor", "text_size"
    )
    counts = (
        explode_edits_by_kind(edits, "year")
        .groupBy("year", "kind", "name")
        .count()
        .select("year", F.concat(F.lit("edits_per_"), "kind"), "count")
    )
    measures = counts.union(edits.select("year", F.lit("text_size"), "text_size")).toDF(
        "year", "measure", "value"
    )
    quantiles = F.percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        measures.groupBy("year", "measure")
        .agg(F.count("value").alias("n_values"), quantiles.alias("quantiles"))
        .select("*", F.posexplode("quantiles").alias("place", "approx_value"))
        .withColumn("percentile", F.get(F.lit(list(percentiles)), "place"))
        .select("year", "measure", "percentile", "n_values", "approx_value")
    )


def heavy_hitters(
    records: DataFrame, min_share: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Find articles, editors and categories whose estimated share of all edits is at least ``min_share``.

    Uses single-pass lossy counting (Manku and Motwani, 2002). Within each Arrow batch, every count is
    decremented by ``max_error`` times the batch size and only positive counts are emitted, so the long
    tail is never shuffled. Adding all decrements back gives an estimate that never undercounts and
    overcounts by at most ``max_error`` of all edits, regardless of the number of categories per edit.
    """
    if not 0 < max_error <= min_share / 2:
        raise ValueError("max_error must be positive and at most half of min_share")

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            decrement = math.floor(batch.num_rows * max_error)
            yield pa.record_batch(
                {
                    "kind": ["total"] * 2,
                    "name": ["edits", "allowance"],
                    "n": [len(batch), decrement],
                }
            )
            for kind in batch.column_names:
                names, counts = batch[kind].flatten().value_counts().flatten()
                columns = {
                    "kind": pa.repeat(kind, len(names)),
                    "name": names,
                    "n": pc.subtract(counts, decrement),
                }
                yield pa.record_batch(columns).filter(pc.greater(counts, decrement))

    name_arrays = parse_edits(records, "title", "editor", "categories").selectExpr(
        "array(title) AS article",
        "array(editor) AS editor",
        "array_distinct(categories) AS category",
    )
    partial_counts = name_arrays.mapInArrow(
        compute_partial_counts, "kind string, name string, n bigint"
    )
    merged_counts = materialize(
        partial_counts.groupBy("kind", "name").agg(F.sum("n").alias("n"))
    )
    totals = {"edits": 0, "allowance": 0} | dict(
        merged_counts.where("kind = 'total'").select("name", "n").collect()
    )
    return (
        merged_counts.where("kind != 'total'")
        .select(
            "kind", "name", (F.col("n") + totals["allowance"]).alias("approx_edits")
        )
        .withColumn("n_total", F.lit(totals["edits"]).cast("long"))
        .where(F.try_divide("approx_edits", "n_total") >= min_share)
    )
