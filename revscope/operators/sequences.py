"""Skew-aware window functions over ordered rows, for keys that may be far too large for one task.

``Window.partitionBy("title")`` sends all of an article's revisions to one task. This module instead
range-partitions each hot key into contiguous chunks of roughly equal size. Boundaries come from a
sample, so chunks stay balanced however the rows are distributed over time. Windows are evaluated per
chunk, and the result is materialized and then corrected where values cross a chunk boundary. Sampling
affects only load balancing: results are exact for any boundaries, and without hot keys the plan is a
plain window.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from revscope.operators.sizing import CHUNKS_PER_PARTITION, hot_key_threshold
from revscope.workspace import materialize

CHUNK_COLUMN = "_piece"

_SAMPLES_PER_CHUNK = 25


class Sequences:
    """Window operations over each key's rows in a given order.

    The key and ordering columns must be non-null and together identify a row, apart from duplicates.
    The constructor eagerly counts and samples those columns, and the methods accept any DataFrame that
    has them. Results may include ``CHUNK_COLUMN``, which lets the next step reuse the shuffle and is
    safe to drop. Broadcast data has one entry per chunk, so only a few per shuffle partition.
    """

    def __init__(self, df: DataFrame, key: str, order_by: Sequence[str]):
        self._key = key
        self._order = tuple(order_by)
        self._cuts: DataFrame | None = None
        self._hot_keys: list = []
        self._has_many_copies = False
        self._max_cuts = 0

        n_rows = df.count()
        hot_threshold = hot_key_threshold(df.sparkSession, n_rows)
        if n_rows < hot_threshold:
            return
        boundaries = self._choose_cuts(df, hot_threshold)
        # Collect the boundaries to keep them stable, since re-evaluating the sample could change them.
        if collected := boundaries.toArrow():
            self._cuts = df.sparkSession.createDataFrame(
                collected, boundaries.schema
            ).select(key, "_cuts")
            self._hot_keys = collected[key].to_pylist()
            self._has_many_copies = any(collected["repeats_a_cut"].to_pylist())
            self._max_cuts = max(collected["n_cuts"].to_pylist())

    def presorted(self, df: DataFrame) -> DataFrame:
        """Sort within partitions before the shuffle. Wide rows compress far better when similar rows are adjacent."""
        return self._with_piece(df).sortWithinPartitions(self._key, *self._order)

    def without_copies(self, df: DataFrame) -> DataFrame:
        """Deduplicate rows. Duplicates are adjacent once sorted, so this normally needs no extra shuffle."""
        if self._has_many_copies:
            # Duplicates of a row cannot be split across chunks, so drop them before they reach a single task.
            return df.distinct()
        sort_key = F.struct(*self._order)
        is_duplicate = sort_key.eqNullSafe(F.lag(sort_key).over(self._within_piece()))
        return (
            self._with_piece(df)
            .withColumn("_is_copy", is_duplicate)
            .where("NOT _is_copy")
            .drop("_is_copy")
        )

    def with_neighbours(
        self,
        df: DataFrame,
        columns: Mapping[str, Column],
        *,
        reach: int = 1,
        within: Sequence[str] = (),
    ) -> DataFrame:
        """Add ``lag`` and ``lead`` columns, passed without a window spec, with offsets of up to ``reach`` rows.

        ``within`` lists additional columns to partition the window by.
        """
        chunk_window = self._within_piece(within)
        if self._cuts is None:
            return df.withColumns(
                {name: column.over(chunk_window) for name, column in columns.items()}
            )

        def apply_window(window: WindowSpec) -> Column:
            return F.struct(
                *[column.over(window).alias(name) for name, column in columns.items()]
            )

        def is_near_boundary(distance: int) -> Column:
            before = F.lag(CHUNK_COLUMN, distance).over(chunk_window)
            after = F.lead(CHUNK_COLUMN, distance).over(chunk_window)
            return self._is_hot() & (before.isNull() | after.isNull())

        # Recompute rows near a boundary with a per-key window over just those rows and the ones they can reference.
        temp_columns = {
            "_found": apply_window(chunk_window),
            "_at_cut": is_near_boundary(reach),
            "_seen": is_near_boundary(2 * reach),
        }
        flagged = materialize(self._with_piece(df).withColumns(temp_columns))
        key_window = Window.partitionBy(self._key, *within).orderBy(*self._order)
        boundary_rows = (
            flagged.where("_seen")
            .withColumn("_found", apply_window(key_window))
            .where("_at_cut")
        )
        corrected = flagged.where("NOT _at_cut").unionByName(boundary_rows)
        return corrected.withColumns(
            {name: F.col("_found")[name] for name in columns}
        ).drop(*temp_columns)

    def with_running_total(self, df: DataFrame, name: str, amount: Column) -> DataFrame:
        """Add a per-key running total of a non-null amount, up to and including the current row."""
        return self.with_running_totals(df, {name: amount})

    def with_running_totals(
        self, df: DataFrame, amounts: Mapping[str, Column]
    ) -> DataFrame:
        """Add several running totals in one pass. ``amounts`` maps each output column name to the value to sum."""
        amount_cols, offset_cols = (
            {name: f"_{prefix}_{name}" for name in amounts}
            for prefix in ("amount", "carried")
        )
        running_window = self._within_piece().rowsBetween(Window.unboundedPreceding, 0)
        totals = self._with_piece(df).withColumns(
            {amount_cols[name]: amount for name, amount in amounts.items()}
        )
        totals = totals.withColumns(
            {name: F.sum(amount_cols[name]).over(running_window) for name in amounts}
        )
        if self._cuts is None:
            return totals.drop(*amount_cols.values())
        totals = materialize(totals)
        prior_chunks = (
            Window.partitionBy(self._key)
            .orderBy(CHUNK_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        chunk_offsets = (
            totals.where(self._is_hot())
            .groupBy(self._key, CHUNK_COLUMN)
            .agg(*[F.sum(column).alias(column) for column in amount_cols.values()])
            .select(
                self._key,
                CHUNK_COLUMN,
                *[
                    F.sum(amount_cols[name]).over(prior_chunks).alias(offset_cols[name])
                    for name in amounts
                ],
            )
        )
        return (
            totals.join(F.broadcast(chunk_offsets), [self._key, CHUNK_COLUMN], "left")
            .withColumns(
                {
                    name: F.col(name) + F.coalesce(offset_cols[name], F.lit(0))
                    for name in amounts
                }
            )
            .drop(*amount_cols.values(), *offset_cols.values())
        )

    def with_position(self, df: DataFrame, name: str = "position") -> DataFrame:
        """Add a 1-based row number within each key."""
        return self.with_running_total(df, name, F.lit(1))

    def _is_hot(self) -> Column:
        return F.col(self._key).isin(self._hot_keys)

    def _choose_cuts(self, df: DataFrame, hot_threshold: int) -> DataFrame:
        """Sample chunk boundaries for each hot key, about ``CHUNKS_PER_PARTITION`` per partition in total."""
        chunk_size = math.ceil(hot_threshold / CHUNKS_PER_PARTITION)
        samples_per_chunk = min(chunk_size, _SAMPLES_PER_CHUNK)
        sample = df.select(self._key, F.struct(*self._order).alias("place")).sample(
            samples_per_chunk / chunk_size, seed=0
        )
        row_number = F.row_number().over(Window.partitionBy(self._key).orderBy("place"))
        return (
            sample.withColumn("number", row_number)
            .where(F.col("number") % samples_per_chunk == 0)
            .groupBy(self._key)
            .agg(
                F.sort_array(F.collect_set("place")).alias("_cuts"),
                F.count("*").alias("n_cuts"),
            )
            .where(F.col("n_cuts") * chunk_size >= hot_threshold)
            .withColumn("repeats_a_cut", F.size("_cuts") < F.col("n_cuts"))
        )

    def _with_piece(self, df: DataFrame) -> DataFrame:
        if self._cuts is None or CHUNK_COLUMN in df.columns:
            return df
        sort_key = F.struct(*self._order)

        def advance_index(index: Column, stride: Column) -> Column:
            return F.when(
                F.get("_cuts", index + stride - 1) <= sort_key, index + stride
            ).otherwise(index)

        # Binary search for the number of boundaries at or before the row's sort key.
        strides = [2**power for power in reversed(range(self._max_cuts.bit_length()))]
        n_prior_boundaries = F.aggregate(F.lit(strides), F.lit(0), advance_index)
        chunk_id = F.when(F.col("_cuts").isNull(), 0).otherwise(n_prior_boundaries)
        return (
            df.join(F.broadcast(self._cuts), self._key, "left")
            .withColumn(CHUNK_COLUMN, chunk_id)
            .drop("_cuts")
        )

    def _within_piece(self, within: Sequence[str] = ()) -> WindowSpec:
        chunk_cols = [] if self._cuts is None else [CHUNK_COLUMN]
        return Window.partitionBy(self._key, *chunk_cols, *within).orderBy(*self._order)
