"""Streaming running totals: leaderboards and distinct category counts per editor."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope.operators.edits import explode_edits_by_kind, parse_edits
from revscope.operators.frames import explode_names
from revscope.operators.ranking import TOP_K, top_per_group
from revscope.reports.categories import is_focused
from revscope.streaming.runner import StreamRunner


def leaderboards(log: DataFrame, runner: StreamRunner, k: int = TOP_K) -> DataFrame:
    """Maintain the top ``k`` articles and accounts in ``leaders``. State holds one count per name.

    Counts increase monotonically, so the new top ``k`` can be computed from the previous top ``k`` and
    the names updated in the micro-batch, without rescanning all totals.
    """
    table = runner.table(
        "leaders", "kind string, rank int, name string, n_edits bigint"
    )

    def update_top_k(updated_counts: DataFrame) -> None:
        candidates = updated_counts.unionByName(table.read().drop("rank"))
        totals = candidates.groupBy("kind", "name").agg(
            F.max("n_edits").alias("n_edits")
        )
        top_k = top_per_group(totals, ["kind"], [F.desc("n_edits"), "name"], k)
        table.replace(top_k.select("kind", "rank", "name", "n_edits"))

    edits_by_kind = explode_edits_by_kind(parse_edits(log, "title", "editor"))
    runner.on_change(
        "leaders",
        edits_by_kind.groupBy("kind", "name").agg(F.count("*").alias("n_edits")),
        update_top_k,
    )
    runner.run()
    return table.read()


def editor_breadth(log: DataFrame, runner: StreamRunner) -> DataFrame:
    """Maintain edit and distinct category counts in ``editors`` for editors with at least one category.

    State holds one row per editor-category pair rather than a set per editor. This distributes a bot's
    categories across tasks to avoid skew, and each edit accesses only the state for its own pairs.
    """
    edits = parse_edits(log, "editor", "categories")
    new_pairs = _deduplicate_within_blocks(
        explode_names(edits, "categories", "category", "editor")
    ).dropDuplicates()
    editor_counts = (
        new_pairs.unionByName(edits.select("editor"), allowMissingColumns=True)
        .groupBy("editor")
        .agg(
            F.count_if(F.col("category").isNull()).alias("n_edits"),
            F.count("category").alias("n_categories"),
        )
        .where(F.col("n_categories") > 0)
        .withColumn("is_focused", is_focused())
    )
    read_result = runner.upsert("editors", editor_counts, ["editor"])
    runner.run()
    return read_result()


def _deduplicate_within_blocks(rows: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow batch, since streaming deduplication has no map-side combine."""

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return rows.mapInArrow(deduplicate, rows.schema)
